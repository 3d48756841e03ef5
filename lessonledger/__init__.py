"""Lesson ingestion and multi-currency revenue reporting on Apache Spark."""

__version__ = "0.1.0"
