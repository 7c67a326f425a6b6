"""Restore archived input to its original format for reprocessing.

The warehouse stores deliveries, snapshots, texts and logs as tables. To rerun a job on them,
these functions restore the rows as files or replay them as consecutive streaming batches.
"""

import uuid
from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfstream.session import get_shuffle_partitions
from shelfstream.sources.files import Location

# Number of batches used to replay an archived log.
REPLAY_BATCHES = "spark.shelfstream.replayBatches"
DEFAULT_REPLAY_BATCHES = 2

# Exceeds Spark's parallel partition discovery threshold, so top-level directories are listed in one parallel job.
_MIN_SHARDS = 40


def restore_delivery(
    lines: DataFrame, folder: str, lines_per_piece: int = 500_000
) -> None:
    """Append `(file_name, line_no, line)` rows to `folder` as CSV files, writing large files in parallel chunks."""
    chunks_df = lines.selectExpr(
        "url_encode(file_name) AS file",
        f"min(line_no) OVER (PARTITION BY file_name, line_no DIV {lines_per_piece}) AS first_line",
        "line_no",
        "line",
    )
    # Readers strip a file's leading byte order mark (BOM) and a line's trailing carriage return, so double them.
    escaped_line_expr = r"""concat(
        IF(line_no = first_line AND startswith(line, '\uFEFF'), '\uFEFF', ''),
        line,
        IF(endswith(line, '\r'), '\r', '')
    )"""
    sorted_df = chunks_df.withColumn(
        "line", F.expr(escaped_line_expr)
    ).sortWithinPartitions("file", "first_line", "line_no")
    writer = (
        sorted_df.drop("line_no").write.mode("append").option("maxRecordsPerFile", 0)
    )
    writer.partitionBy("file", "first_line").text(folder)


def restore_snapshot(files: DataFrame, folder: str) -> None:
    """Write each `(file_name, content)` row as a separate file under `folder`, which must not exist yet.

    Tasks write through PyArrow to the underlying file system, bypassing any mount table. Spark's writer is only a
    fallback for file systems that require Hadoop: it creates a directory and a checksum per file, and spawns a
    process for each of these when Hadoop's native library is unavailable.
    """
    target = Location(files.sparkSession, folder)
    if target.exists():
        raise FileExistsError(
            f"Not restoring a snapshot into {folder}: it exists already"
        )
    n_partitions = get_shuffle_partitions(files.sparkSession)
    shard_expr = f"pmod(xxhash64(file_name), {max(n_partitions, _MIN_SHARDS)}) AS shard"
    sharded_df = files.selectExpr(
        shard_expr, "ifnull(url_encode(file_name), '') AS file", "content"
    )
    # Assign shards round-robin: hash partitioning so few keys would cause skew and leave some tasks idle.
    partitioned_df = sharded_df.repartitionById(
        n_partitions, F.col("shard").cast("int")
    )
    target.make_folder()
    try:
        fs, root = pyarrow.fs.FileSystem.from_uri(
            quote(target.resolved_uri(), safe="/:@")
        )
    except (pa.ArrowException, OSError):
        partitioned_df.write.mode("append").partitionBy("shard", "file").text(folder)
        return

    def write_partition(rows: Iterator[Row]) -> None:
        for shard_id, shard_rows in groupby(rows, lambda row: row.shard):
            fs.create_dir(shard_dir := f"{root}/shard={shard_id}")
            # Readers skip hidden files, so a failed or retried task never exposes a partial file.
            staging_path = f"{shard_dir}/.writing-{uuid.uuid4().hex}"
            for name, file_rows in groupby(shard_rows, lambda row: row.file):
                with fs.open_output_stream(staging_path, compression=None) as file:
                    file.writelines(row.content for row in file_rows)
                fs.move(staging_path, f"{shard_dir}/file={quote(name, safe='+')}")

    encoded_df = partitioned_df.withColumn(
        "content", F.expr(r"binary(concat(ifnull(content, ''), '\n'))")
    )
    encoded_df.sortWithinPartitions("shard", "file").foreachPartition(write_partition)


def restore_text(lines: DataFrame, folder: str) -> None:
    """Write the `line` column as text files."""
    # Any line could end up first in a file, where readers would treat a leading U+FEFF as a BOM.
    lines.selectExpr(
        r"IF(startswith(line, '\uFEFF'), concat(' ', line), line)"
    ).write.text(folder)


def split_by_size(df: DataFrame, position: str) -> list[DataFrame]:
    """Split a log into consecutive batches of similar size by `position`, a non-null numeric or time column."""
    n_batches = int(
        df.sparkSession.conf.get(REPLAY_BATCHES, str(DEFAULT_REPLAY_BATCHES))
    )
    if n_batches == 1:
        return [df]
    probabilities = [i / n_batches for i in range(1, n_batches)]
    quantiles = F.percentile_approx(position, probabilities, 100 * n_batches).cast(
        "array<string>"
    )
    position_type = df.schema[position].dataType
    boundaries = [
        F.lit(value).cast(position_type)
        for value in dict.fromkeys(df.agg(quantiles).first()[0] or [])
    ]
    return _split_at_boundaries(df, position, boundaries)


def split_by_period(
    df: DataFrame, position: str, time_col: str, period: str
) -> list[DataFrame]:
    """Split a log after the maximum `position` in each week, month, quarter or year of `time_col`."""
    period_ends = sorted(
        df.groupBy(F.trunc(F.to_date(time_col), period)).agg(F.max(position)).collect()
    )
    return _split_at_boundaries(
        df,
        position,
        list(dict.fromkeys(accumulate((end for _, end in period_ends), max)))[:-1],
    )


def _split_at_boundaries(
    df: DataFrame, position: str, boundaries: list
) -> list[DataFrame]:
    return [
        df.filter(F.lit(True) if low is None else F.col(position) > low).filter(
            F.lit(True) if high is None else F.col(position) <= high
        )
        for low, high in pairwise([None, *boundaries, None])
    ]


def append_to_inbox(df: DataFrame, input_dir: str) -> None:
    """Append `df` to a streaming job's input directory, writing enough files to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
    partitioned_df.write.mode("append").parquet(input_dir)
