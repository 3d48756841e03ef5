"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries never modify the data directory. All output goes to a new scratch directory, so running a
query is also a safe dry run of the underlying job.

Where a result can be expressed in SQL, a DuckDB reference query is defined alongside it as
``<NAME>_SQL``. It shares no code with the Spark job, and the tests compare their results.
"""
