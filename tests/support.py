"""Helpers for building and comparing small tables."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfstream.operators.skew import HOT_KEY_ROWS_CONF
from shelfstream.sources.stored import KEY_BUCKETS, BatchLog
from shelfstream.sources.tables import TABLE_SCHEMAS, get_table_path

CRASH_MESSAGE = "crash staged by the test"

# Treat keys with only a few rows as hot and disable automatic broadcast joins.
FORCE_SKEW_HANDLING_CONFIG = {
    HOT_KEY_ROWS_CONF: "2",
    KEY_BUCKETS: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def table(spark, schema, rows):
    """Create a DataFrame from tuples, filling missing trailing fields with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), StructType.fromDDL(schema)
    )


def append_parquet(spark, schema, rows, directory):
    """Append rows to a Parquet directory and return its path."""
    table(spark, schema, rows).write.mode("append").parquet(str(directory))
    return str(directory)


def sort_rows(rows):
    def sort_key(row):
        return [
            (value is not None, round(value, 9) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted((tuple(row) for row in rows), key=sort_key)


def collect_tuples(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    return sort_rows((df.selectExpr(*columns) if columns else df).collect())


def approx_rows(rows):
    """Return sorted tuples with floats wrapped in `pytest.approx` to tolerate rounding errors."""
    return [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sort_rows(rows)
    ]


def assert_same_rows(df, expected):
    assert collect_tuples(df) == approx_rows(expected)


def connect_duckdb(warehouse_dir):
    """Open an in-process DuckDB connection with the warehouse tables registered as views."""
    connection = duckdb.connect(config={"threads": 1})
    for name in TABLE_SCHEMAS:
        connection.read_parquet(get_table_path(str(warehouse_dir), name)).create_view(
            name
        )
    return connection


def write_files(directory, contents):
    """Write files from a `{relative path: text}` mapping and return the directory path."""
    for name, text in contents.items():
        path = Path(directory, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(directory)


def read_data_files(directory):
    """Return the text of each Spark part file in a directory."""
    return [
        path.read_bytes().decode() for path in sorted(Path(directory).glob("part-*"))
    ]


@contextmanager
def setting(spark, key, value):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(key)
            if previous_value is None
            else spark.conf.set(key, previous_value)
        )


@contextmanager
def crashing_writes():
    """Inject a failure immediately after a job appends a new batch to any table."""
    original_append = BatchLog.append

    def append_and_crash(log, df, batch_id):
        is_new = batch_id not in log.batches
        original_append(log, df, batch_id)
        if is_new:
            raise OSError(CRASH_MESSAGE)

    with patch.object(BatchLog, "append", append_and_crash):
        yield


def retry_until_success(func):
    """Call `func` until it succeeds, retrying only on failures injected by `crashing_writes`."""
    while True:
        try:
            return func()
        except Exception as error:
            if CRASH_MESSAGE not in str(error):
                raise
