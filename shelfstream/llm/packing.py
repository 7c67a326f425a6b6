"""Best-fit bin packing of token pieces into fixed-length sequences, in bulk-synchronous steps.

Each step range-partitions and sorts the pending pieces together with the gaps (free space) of all open
sequences, largest first. In that order, gaps are pushed onto a stack and each piece pops the top one: its
successor, the smallest fitting gap not taken by a higher-ranked piece. As in bracket matching, this needs only
the stack depth, which is a prefix sum, so all partitions are swept in parallel. The gaps are then updated for
the next step. Real corpora need about ten steps, regardless of size.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfstream.llm.columns import unique_column_name
from shelfstream.llm.tasks import configure_workers
from shelfstream.scratch import materialize, release_scratch_tables

_PIECE = -1
_SUMMARY = 0
_SWEEP_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("id", "size", "change", "depth", "part")}
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack `pieces` by `length`, adding a `sequence_id` and an `offset`. Sequences are filled contiguously from 0.

    Every row is placed, including duplicates, and pieces of equal length are interchangeable. Raises `ValueError`
    if a length is null, below 1 or above `capacity`. The two new columns replace existing columns of the same name.
    Empty input produces no sequences.
    """
    spark = pieces.sparkSession
    key_col = unique_column_name(pieces, "piece_key")
    configure_workers(spark)
    keyed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            key_col, F.monotonically_increasing_id()
        )
    )
    pending = keyed.selectExpr(f"{key_col} AS id", "bigint(length) AS size")
    gaps = spark.range(0).selectExpr("id", "id AS size")
    steps, n_sequences = [], 0
    while True:
        pending_counts, gap_counts = _size_counts(pending, gaps, capacity)
        if not pending_counts.any():
            break
        min_length, max_length = np.flatnonzero(pending_counts)[[0, -1]]
        n_required = n_sequences + _min_new_sequences(pending_counts, gap_counts)
        new_gaps = spark.range(n_sequences, n_required).selectExpr(
            "id", f"{capacity}L AS size"
        )
        gaps = gaps.where(f"size >= {min_length}").union(new_gaps)
        steps.append(_place_pieces(pending, gaps, max_length, capacity))
        pending = (
            steps[-1].where("sequence_id IS NULL").selectExpr("piece AS id", "size")
        )
        gaps = (
            steps[-1]
            .where("piece IS NULL")
            .selectExpr("sequence_id AS id", f"{capacity} - offset AS size")
        )
        n_sequences = n_required

    empty = spark.range(0).selectExpr(
        "id AS piece", "id AS sequence_id", "id AS offset"
    )
    placements = reduce(
        DataFrame.union, (step.select(*empty.columns).dropna() for step in steps), empty
    )
    return keyed.join(
        placements.withColumnRenamed("piece", key_col).hint("shuffle_hash"), key_col
    ).drop(key_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed `token_pieces` into `(sequence_id, ids, doc_ids, offsets)`, with a start offset per piece."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumn("ids", concatenated_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def _size_counts(pending: DataFrame, gaps: DataFrame, capacity: int) -> np.ndarray:
    """Return histograms of piece sizes and gap sizes, up to `capacity`."""
    piece_sizes = pending.selectExpr(
        "0 AS kind", f"IF(size BETWEEN 1 AND {capacity}, size, 0) AS size"
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    all_sizes = piece_sizes.union(gaps.selectExpr("1 AS kind", "size"))
    for kind, size, n in (
        all_sizes.groupBy("kind", "size").count().coalesce(1).collect()
    ):
        counts[kind, size] = n
    if counts[0, 0]:
        raise ValueError(f"{counts[0, 0]} pieces have no length from 1 to {capacity}")
    return counts


def _min_new_sequences(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed for the pending pieces, so none is opened unnecessarily.

    Pieces of length k or more only fit gaps of size k or more, which bounds both their token count and piece count.
    """

    def suffix_sum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    capacity = len(pending_counts) - 1
    token_slack = suffix_sum(
        (gap_counts - pending_counts) * np.arange(capacity + 1)
    ).min()
    pieces = suffix_sum(pending_counts)
    gaps = suffix_sum(gap_counts)
    slot_slack = (
        (gaps[size::size].sum() - pieces[size]) // (capacity // size)
        for size in np.flatnonzero(pending_counts)
    )
    return -int(min(0, token_slack // capacity, *slot_slack))


def _place_pieces(
    pending: DataFrame, gaps: DataFrame, max_length: int, capacity: int
) -> DataFrame:
    """Run one packing step and return `(piece, size, sequence_id, offset)`.

    Rows with a null `sequence_id` are still pending. Rows with a null `piece` give the new offset of a sequence's gap.
    """
    # A gap that fits the longest piece several times is pushed onto the stack that many times.
    entries = gaps.selectExpr(
        "id", "size", f"greatest(1, size DIV {max_length}) AS change"
    )
    entries = entries.union(pending.selectExpr("id", "size", f"{_PIECE}L"))
    order = (F.desc("size"), F.desc("change"), "id")
    sorted_entries = entries.repartitionByRange(*order).sortWithinPartitions(*order)
    with_depth = materialize(
        sorted_entries.mapInArrow(_sweep, from_arrow_schema(_SWEEP_SCHEMA))
    )

    # Gaps and pieces alternate within a stack level, so each piece is assigned to the preceding gap.
    prev_gap_id = F.lag(F.expr(f"IF(change = {_PIECE}, NULL, id)")).over(
        Window.partitionBy("level").orderBy(*order)
    )
    matched = (
        _stack_levels(with_depth)
        .withColumn("sequence_id", prev_gap_id)
        .where(f"change = {_PIECE}")
    )
    contents = matched.selectExpr("id AS piece", "size", "sequence_id").union(
        gaps.selectExpr("NULL", "size", "id")
    )
    window = Window.partitionBy(F.expr("ifnull(sequence_id, -1 - piece)")).orderBy(
        F.asc_nulls_last("piece")
    )
    gap_size = F.last("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    offset_in_gap = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    placements = materialize(
        contents.withColumn("offset", capacity - gap_size + offset_in_gap)
    )
    release_scratch_tables(with_depth)
    return placements


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the stack depth after each entry, relative to the start of the partition.

    A trailing summary row holds the partition's final depth and, in `size`, the minimum depth after any piece.
    """
    partition_id = TaskContext.get().partitionId()
    depth = 0
    min_depths = []
    for batch in batches:
        changes = batch["change"].to_numpy()
        depths = depth + np.cumsum(changes)
        depth = depths[-1]
        if (changes == _PIECE).any():
            min_depths.append(depths[changes == _PIECE].min())
        yield pa.record_batch(
            [*batch.columns, depths, pa.repeat(partition_id, len(batch))], _SWEEP_SCHEMA
        )
    summary = {
        "id": None,
        "size": min(min_depths, default=None),
        "change": _SUMMARY,
        "depth": depth,
        "part": partition_id,
    }
    yield pa.RecordBatch.from_pylist([summary], _SWEEP_SCHEMA)


def _stack_levels(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per global stack `level` it pushes or pops, skipping levels no piece reaches."""
    summaries = {
        row.part: row for row in entries.where(f"change = {_SUMMARY}").collect()
    }
    offsets = np.cumsum(
        [
            0,
            *(
                summaries[part].depth if part in summaries else 0
                for part in range(max(summaries))
            ),
        ]
    )
    min_depth = min(
        offsets[part] + summary.size
        for part, summary in summaries.items()
        if summary.size is not None
    )
    levels = f"IF(change = {_PIECE}, array(depth + 1), sequence(greatest(depth - change, {min_depth}) + 1, depth))"
    return (
        entries.withColumn(
            "depth", F.expr(f"depth + array({', '.join(map(str, offsets))})[part]")
        )
        .where(f"change = {_PIECE} OR change > 0 AND depth > {min_depth}")
        .selectExpr("id", "size", "change", f"explode({levels}) AS level")
    )
