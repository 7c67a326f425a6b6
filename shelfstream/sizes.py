"""Table size estimates for choosing between broadcast and shuffle joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# On-disk size limit for broadcasting file metadata. At about 30 bytes per 128 MiB split, this covers over 128 TiB.
MAX_BROADCAST_FILE_BYTES = 2**25


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `df.explain("cost")`, without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Whether the table is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized file or split metadata, unless it exceeds `MAX_BROADCAST_FILE_BYTES`.

    This limit is above Spark's auto-broadcast threshold because the alternative is to shuffle the file contents.
    """
    return (
        F.broadcast(df) if estimate_size_bytes(df) <= MAX_BROADCAST_FILE_BYTES else df
    )
