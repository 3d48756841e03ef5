"""Readers and writers for tables, uploaded files, databases, the lesson store and reports."""
