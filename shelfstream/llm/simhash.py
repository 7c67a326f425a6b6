"""Near-duplicate detection using 64-bit SimHash fingerprints and a self-join of binary tries.

A single trie over all fingerprints prunes poorly near the root, where the full error budget remains. By the
pigeonhole principle, two fingerprints within Hamming distance k match on at least one of k + 1 bit blocks.
We therefore build one trie per choice of prefix block and require an exact match on that prefix. The subtries
below it are independent, so Spark shuffles them to tasks for pairwise traversal (see `hamming_trie`).
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.columns import unique_column_name
from shelfstream.llm.hamming_trie import find_hamming_components
from shelfstream.llm.tasks import configure_workers, iter_chunks, make_text_udf
from shelfstream.llm.words import Words, from_bits, hash_bits, ragged_indices
from shelfstream.operators.graphs import connected_components
from shelfstream.operators.skew import salted_join
from shelfstream.scratch import materialize, release_scratch_tables

_SEED = 42
_LEAVES_PER_SUBTRIE = 64
_SHINGLES_PER_BATCH = 2**16 - 1
_SUBTRIE_KEY = ["mask", "path"]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute the SimHash of each row and return `(doc_id, fingerprint)`.

    A fingerprint bit is set if it is set in more than half of the XXH64 shingle hashes. Words are split on
    ASCII whitespace, and A-Z is lowercased. Every occurrence of a shingle is counted. Text shorter than
    `shingle_words` forms a single shingle. Null text and text with no words have fingerprint 0.
    """
    simhash_udf = make_text_udf(
        docs.sparkSession,
        partial(_fingerprint_texts, shingle_words=shingle_words),
        "bigint",
    )
    return docs.select("doc_id", simhash_udf(F.col("text")).alias("fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicates and return `(doc_id, fingerprint, component_id)` for each row.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the minimum `doc_id`
    in the connected component, and is null only if all of the component's IDs are null.

    Fingerprints are deduplicated before the join, so any number of exact copies costs the same as one document.
    Duplicate rows are preserved, other columns are ignored, and text is never truncated. Empty input produces
    empty output.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_hamming_edges(distinct.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(
        distinct.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = salted_join(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    release_scratch_tables(distinct, edges)
    return salted_join(fingerprints, labelled, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the lowest `doc_id` (nulls last) in each group from `near_duplicate_groups`.

    All columns are preserved. Rows with the same ID and text are deduplicated to one row.
    """
    rank_col = unique_column_name(docs, "rank")
    ranked = docs.withColumn(
        rank_col,
        F.expr("(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"),
    )
    groups = near_duplicate_groups(
        ranked.select(F.col(rank_col).alias("doc_id"), "text"),
        shingle_words,
        max_distance,
    )
    canonical_keys = groups.filter("doc_id = component_id").select(
        F.col("doc_id").alias(rank_col)
    )
    return (
        ranked.join(canonical_keys.hint("shuffle_hash"), rank_col, "semi")
        .dropDuplicates([rank_col])
        .drop(rank_col)
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_subtrie_size: int = 20_000
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as the graph of all pairs within `max_distance`.

    Expects distinct `fingerprint` values. A subtrie with more than `max_subtrie_size` leaves, such as a large
    near-duplicate cluster, is not sent to a single task. It is partitioned further by applying the pigeonhole
    principle to the remaining bits.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("The distance must be from 0 to 15 bits")
    configure_workers(fingerprints.sparkSession)
    masks = _initial_masks(fingerprints.count(), max_distance)
    leaves = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    edge_dfs = []
    child_masks = {0: masks}
    while True:
        map_entries = ", ".join(
            f"{_sql_long_literal(mask)}, array({', '.join(map(_sql_long_literal, children))})"
            for mask, children in child_masks.items()
        )
        leaves = leaves.selectExpr(
            "fingerprint", f"explode(map({map_entries})[mask]) AS mask"
        )
        leaves = leaves.selectExpr("*", "fingerprint & mask AS path")
        sizes = leaves.groupBy(*_SUBTRIE_KEY).count()
        skewed_keys = materialize(
            sizes.filter(
                F.col("count") > max(max_subtrie_size, 2**max_distance)
            ).select(*_SUBTRIE_KEY)
        )
        child_masks = {
            row.mask: _refine_masks(row.mask, max_distance)
            for row in skewed_keys.select("mask").distinct().collect()
        }
        unskewed_leaves = (
            salted_join(leaves, skewed_keys, _SUBTRIE_KEY, "anti")
            if child_masks
            else leaves
        )
        subtries = unskewed_leaves.groupBy(*_SUBTRIE_KEY).agg(
            F.sort_array(F.collect_set("fingerprint")).alias("leaves")
        )
        edges = (
            subtries.select("leaves")
            .filter("size(leaves) > 1")
            .mapInArrow(
                partial(_join_subtries, budget=max_distance), "a bigint, b bigint"
            )
        )
        edge_dfs.append(edges)
        if not child_masks:
            return materialize(reduce(DataFrame.union, edge_dfs))
        leaves = materialize(
            salted_join(leaves, skewed_keys, _SUBTRIE_KEY, "semi").distinct()
        )


def _fingerprint_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.between_spaces(texts)
    sizes = np.minimum(words.counts, shingle_words)
    n_shingles = words.counts - sizes + (sizes > 0)
    text_idx, shingle_idx = ragged_indices(n_shingles)
    first_word = words.first[text_idx] + shingle_idx
    spans = map(
        slice,
        memoryview(words.starts[first_word]),
        memoryview(words.ends[first_word + sizes[text_idx] - 1]),
    )
    shingles = map(words.data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(first_word)
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    batch_starts = np.flatnonzero(shingle_idx % _SHINGLES_PER_BATCH == 0).tolist()
    for start, end in pairwise([*batch_starts, len(hashes)]):
        bit_counts[text_idx[start]] += hash_bits(hashes[start:end]).sum(
            axis=0, dtype=np.uint16
        )
    return from_bits(2 * bit_counts > n_shingles[:, None]).view(np.int64)


def _initial_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return an exact-match prefix mask per block combination, using the fewest blocks that keep subtries small."""
    for n_blocks in count(max_distance + 1):
        n_exact = n_blocks - max_distance
        if n_fingerprints <= _LEAVES_PER_SUBTRIE * 2 ** (64 * n_exact / n_blocks):
            return [
                sum(blocks)
                for blocks in combinations(_split_bit_blocks(0, n_blocks), n_exact)
            ]


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    return [mask | block for block in _split_bit_blocks(mask, max_distance + 1)]


def _split_bit_blocks(mask: int, n_blocks: int) -> list[int]:
    """Distribute the bits outside `mask` round-robin into `n_blocks` blocks of nearly equal size."""
    bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [sum(bits[block::n_blocks]) for block in range(n_blocks)]


def _sql_long_literal(mask: int) -> str:
    return f"{(mask + 2**63) % 2**64 - 2**63}L"


def _join_subtries(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root leaf to its component's root, so edges never outnumber leaves."""
    for batch in batches:
        for subtries in iter_chunks(
            batch["leaves"],
            32 * batch["leaves"].value_lengths().to_numpy().astype(np.int64),
        ):
            leaves = subtries.flatten().to_numpy()
            offsets = subtries.offsets.to_numpy()
            # Flip the sign bit to map Spark's signed sort order to unsigned order. Hamming distances are unchanged.
            keys = leaves.view(np.uint64) ^ np.uint64(2**63)
            roots = leaves[
                find_hamming_components(keys, offsets[:-1] - offsets[0], budget)
            ]
            yield pa.record_batch(
                {"a": leaves[leaves != roots], "b": roots[leaves != roots]}
            )
