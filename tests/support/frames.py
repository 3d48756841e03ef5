"""Helpers to create Spark sessions, build small input tables and collect results as Python values."""

import json
import os
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lessonledger.schemas import TABLE_SCHEMAS
from lessonledger.session import build_session

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

day = date.fromisoformat


def utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_local_session(temp_dir: Path):
    os.environ["LC_ALL"] = "C.UTF-8"
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _to_arrow_table(schema, records):
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, r, strict=True)) for r in records], arrow_schema
    )


def create_df(spark, schema, records):
    """Create a DataFrame from tuples; ``schema`` is an input table name or a DDL string."""
    return spark.createDataFrame(_to_arrow_table(schema, records))


def append_to_table(data_dir, table_name, records):
    """Append records to a table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, records), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(data_dir, tables):
    for table_name, records in tables.items():
        append_to_table(data_dir, table_name, records)
    return str(data_dir)


def to_tuples(table: pa.Table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_input_rows(data_dir, table_name):
    """Read an input table as tuples without using Spark."""
    return to_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def rows(df):
    return to_tuples(df.toArrow())


def row_multiset(df):
    return Counter(rows(df))


def make_rate_response(**changes):
    """Build a successful exchange rate API response, defaulting to round-number rates."""
    rates = {"EUR": 1, "USD": 1.25, "RUB": 100, "KRW": 1500} | changes
    return json.dumps({"success": True, "rates": rates})
