"""Spark session setup for the CLI. Every job also accepts a caller-provided session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution coalesce the partitions of cached micro-batches to write fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streaming counts never expire, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Micro-batches and iterations reuse the same plans, which overflow the default 100-class codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `overrides` applied on top of `SPARK_CONFIG`."""
    builder = SparkSession.builder.appName("shelfstream").config(
        map=SPARK_CONFIG | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def by_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set config `key` to `value`, unless it is already set in the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
