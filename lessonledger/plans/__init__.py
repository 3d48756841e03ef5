"""Jobs that perform I/O: lesson ingestion, report publishing and nightly runs."""
