"""Store intermediate results on the cluster's shared storage so that they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfstream.sources.files import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_block", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's shared scratch directory."""
    app_id = spark.sparkContext.applicationId
    path = f"{_get_scratch_root(spark)}/shelfstream/{app_id}/{label}-{uuid.uuid4().hex}"
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="shelfstream-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def materialize(
    rows: DataFrame,
    compression: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `rows` to a scratch table and read it back to truncate lineage. `options` are Parquet writer options.

    Unlike an RDD checkpoint, a Parquet table gives downstream steps column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.options(**(options or {})).parquet(path, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Only results of `materialize` are accepted."""
    for table in tables:
        Location(table.sparkSession, _materialized_paths.pop(table)).delete()


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Track scratch directories created inside the `with` block and delete them on exit."""
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            Location(spark, path).delete()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the `with` block exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
