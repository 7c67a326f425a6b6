"""Detect exact and near-duplicate occurrences of benchmark items in documents.

A weighted SimHash fingerprint is computed for sliding windows of each item size over every document. A
multi-index over 16-bit blocks (Norouzi et al., "Fast search in Hamming space with multi-index hashing",
2012) returns every item of that size within a Hamming radius. Candidates are then verified using the exact
weighted Jaccard similarity of their shingles. Documents are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.tasks import make_text_udf
from shelfstream.llm.words import HashTable, Words, from_bits, hash_bits, ragged_indices
from shelfstream.operators.skew import salted_join
from shelfstream.scratch import materialize, release_scratch_tables

_MATCHES_TYPE = "array<struct<item_id bigint, start bigint, end bigint, similarity double, distance int>>"
_N_BLOCKS = 4
_MAX_STORED_FLIPS = 2
_WEIGHT_UNIT = 16
_WINDOWS_PER_BATCH = 2**13


@dataclass(frozen=True)
class MatchRules:
    """Criteria for matching a document window to a benchmark item.

    At a similarity of 0.8, fingerprints differ by about 10 bits, and by more than 19 in 0.1% of cases.
    `skip_hopeless` prunes windows that provably cannot reach `min_similarity`; it does not affect results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 19
    skip_hopeless: bool = True


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rules: MatchRules = MatchRules(),
    report: str = "matches",
    shard_items: int = 8_000,
    shard_words: int = 10**6,
) -> DataFrame:
    """Add a `report` column to `docs` with the best window in `text` for each matching item `(item_id, text)`.

    Each match has the window's `start` and `end` as 0-based code point offsets, its `similarity` and the Hamming
    `distance` between fingerprints. Ties go to the earliest window. Case and punctuation are ignored. Null
    texts and items shorter than one shingle never match, and duplicate items are reported once. Texts are never
    truncated. Duplicate documents are preserved and an existing `report` column is overwritten. Empty `docs`
    produces empty output, and empty `items` produces no matches.

    Only one shard of about `shard_items` items or `shard_words` words is broadcast at a time. Larger
    benchmarks require one pass over the documents per shard.
    """
    spark = docs.sparkSession
    result = docs.withColumn(report, F.array().cast(_MATCHES_TYPE))
    broadcast_index = None
    checkpoints = []
    for index in _build_index_shards(items, rules, shard_items, shard_words):
        if broadcast_index:
            checkpoints.append(result := materialize(result))
            release_scratch_tables(*checkpoints[-2:-1])
            broadcast_index.destroy()
        broadcast_index = spark.sparkContext.broadcast(index)
        search_udf = make_text_udf(
            spark, partial(_search, broadcast_index), _MATCHES_TYPE
        )
        result = result.withColumn(
            report, F.sort_array(F.concat(report, search_udf(F.col("text"))))
        )
    return result


def _search(index: Broadcast, texts: pa.Array) -> list[list[tuple]]:
    return index.value.search(texts)


def _build_index_shards(
    items: DataFrame, rules: MatchRules, shard_items: int, shard_words: int
) -> Iterator["_Index"]:
    """Yield one index per shard. Shingles are IDF-weighted across all items to downweight shared instructions."""

    def compute_shingles(texts: pa.Array) -> list[np.ndarray]:
        words = Words.without_punctuation(texts)
        hashes = words.shingle_hashes(rules.shingle_words).view(np.int64)
        return [
            hashes[start:][: max(0, n - rules.shingle_words + 1)]
            for start, n in zip(words.first, words.counts)
        ]

    shingles = make_text_udf(items.sparkSession, compute_shingles, "array<bigint>")(
        F.col("text")
    )
    shingled_items = materialize(
        items.select("item_id", shingles.alias("shingles"))
        .filter("size(shingles) > 0")
        .distinct()
    )
    n_items, n_shingles = shingled_items.selectExpr(
        "count(*)", "ifnull(sum(size(shingles)), 0)"
    ).first()
    n_shards = max(-(-n_items // shard_items), -(-n_shingles // shard_words))
    shingle_counts = (
        shingled_items.selectExpr("explode(array_distinct(shingles)) AS shingle")
        .groupBy("shingle")
        .count()
    )
    common_shingles = materialize(shingle_counts.filter("count > 1"))

    def compute_idf(doc_freq: np.ndarray | int) -> np.ndarray:
        return np.rint(_WEIGHT_UNIT * (1 + np.log(n_items / doc_freq))).astype(np.int32)

    for shard_id in range(n_shards):
        shard = shingled_items.filter(
            f"pmod(xxhash64(item_id, shingles), {n_shards}) = {shard_id}"
        )
        shard_table = shard.toArrow()
        if not len(shard_table):
            continue
        common_counts = salted_join(
            common_shingles,
            shard.selectExpr("explode(shingles) AS shingle"),
            ["shingle"],
            "semi",
        ).toArrow()
        item_shingles = [
            item.values.to_numpy().view(np.uint64) for item in shard_table["shingles"]
        ]
        vocab = np.unique(np.concatenate(item_shingles))
        doc_freq = np.ones(len(vocab))
        doc_freq[
            np.searchsorted(vocab, common_counts["shingle"].to_numpy().view(np.uint64))
        ] = common_counts["count"].to_numpy()
        yield _Index(
            shard_table["item_id"].to_pylist(),
            item_shingles,
            HashTable(vocab, compute_idf(doc_freq)),
            int(compute_idf(1)),
            rules,
        )
    release_scratch_tables(shingled_items, common_shingles)


class HammingIndex:
    """Index for finding all fingerprints within a Hamming radius of a query.

    Two fingerprints within r bits have at least one block that differs by at most r // 4 bits. Up to two of
    those bit flips are precomputed in the index, and the rest are probed at query time.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        n_stored_flips = min(radius // _N_BLOCKS, _MAX_STORED_FLIPS)
        self._tried = _bit_flip_masks(radius // _N_BLOCKS - n_stored_flips)
        keys = self._keys(fingerprints, _bit_flip_masks(n_stored_flips))
        order = np.argsort(keys, axis=None)
        self._sorted_keys = keys.ravel()[order]
        self._owners = (order // keys.shape[1]).astype(np.int32)

    @staticmethod
    def _keys(fingerprints: np.ndarray, flip_masks: np.ndarray) -> np.ndarray:
        blocks = fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS) + (
            np.arange(_N_BLOCKS, dtype=np.int32) << 16
        )
        return (blocks[:, :, None] ^ flip_masks).reshape(
            len(fingerprints), _N_BLOCKS * len(flip_masks)
        )

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, fingerprint indices and Hamming distances of all pairs within the radius."""
        keys = self._keys(queries, self._tried)
        is_indexed = np.zeros(_N_BLOCKS << 16, bool)
        is_indexed[self._sorted_keys] = True
        probes = np.flatnonzero(is_indexed.take(keys))
        start, end = (
            np.searchsorted(self._sorted_keys, keys.take(probes), side)
            for side in ("left", "right")
        )
        probe_idx, offset = ragged_indices(end - start)
        query_idx = probes[probe_idx] // keys.shape[1]
        fingerprint_idx = self._owners[start[probe_idx] + offset]
        in_radius = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[fingerprint_idx])
            <= self._radius
        )
        n_fingerprints = len(self._fingerprints)
        query_idx, fingerprint_idx = np.divmod(
            np.unique(
                query_idx[in_radius] * n_fingerprints + fingerprint_idx[in_radius]
            ),
            n_fingerprints,
        )
        return (
            query_idx,
            fingerprint_idx,
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[fingerprint_idx]),
        )


def _bit_flip_masks(max_bits: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(2**16)) <= max_bits).astype(
        np.int32
    )


def _weighted_bit_votes(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each shingle's SimHash votes: +weight for set hash bits and -weight for unset bits."""
    return (2 * hash_bits(shingles).view(np.int8) - 1) * weights[:, None]


class _Index:
    """Index over one shard of benchmark items, with a `HammingIndex` per item size."""

    def __init__(
        self,
        ids: list,
        shingles: list[np.ndarray],
        weights: HashTable,
        max_weight: int,
        rules: MatchRules,
    ):
        self._ids = ids
        self._shingles = shingles
        self._rules = rules
        self._weights = weights
        self._top_weight = max_weight
        self._item_weights = [weights.find(item)[1] for item in shingles]
        fingerprints = from_bits(
            np.array(
                [
                    _weighted_bit_votes(*item).sum(axis=0) > 0
                    for item in zip(shingles, self._item_weights)
                ]
            )
        )
        sizes = np.array([len(item) for item in shingles])
        self._members = {
            size: np.flatnonzero(sizes == size) for size in np.unique(sizes).tolist()
        }
        self._by_size = {
            size: HammingIndex(fingerprints[members], rules.radius)
            for size, members in self._members.items()
        }

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the list of matches for each text."""
        words = Words.without_punctuation(texts)
        shingles = words.shingle_hashes(self._rules.shingle_words)
        in_vocab = np.zeros(len(shingles), bool)
        weights = np.full(len(shingles), self._top_weight, np.int32)
        hit_positions, hit_weights = self._weights.find(shingles)
        in_vocab[hit_positions], weights[hit_positions] = True, hit_weights

        best_matches = {}
        for distance, start, text_idx, item_idx in self._candidates(
            words, shingles, weights, in_vocab
        ):
            current_best = best_matches.get(
                (text_idx, item_idx), (self._rules.min_similarity, -len(shingles))
            )
            if current_best[0] < 1:
                window = slice(start, start + len(self._shingles[item_idx]))
                similarity = self._similarity(
                    item_idx, shingles[window], weights[window]
                )
                if (similarity, -start) > current_best[:2]:
                    best_matches[text_idx, item_idx] = (
                        similarity,
                        -start,
                        window.stop + self._rules.shingle_words - 1,
                        distance,
                    )

        matches = [[] for _ in range(len(texts))]
        spans = np.array(
            [(-neg_start, end) for _, neg_start, end, _ in best_matches.values()],
            np.int64,
        ).reshape(-1, 2)
        for ((text_idx, item_idx), (similarity, _, _, distance)), start, end in zip(
            best_matches.items(), *words.characters(*spans.T)
        ):
            matches[text_idx].append(
                (self._ids[item_idx], start, end, similarity, distance)
            )
        return matches

    def _candidates(
        self,
        words: Words,
        shingles: np.ndarray,
        weights: np.ndarray,
        in_vocab: np.ndarray,
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield `(distance, start shingle, text index, item index)` for same-size window-item pairs within the radius.

        Neighbouring windows are sorted by Hamming distance, so an exact match skips verification of the rest.
        """
        max_size = max(self._by_size)
        # Out-of-vocabulary shingles have the maximum weight, so a match needs at least this in-vocabulary ratio.
        min_hit_ratio = self._rules.min_similarity if self._rules.skip_hopeless else 0
        cum_hits = np.r_[0, np.cumsum(in_vocab)]
        padded_hits = np.pad(cum_hits, max_size, "edge")
        positions = np.flatnonzero(
            (padded_hits[2 * max_size + 1 :] - padded_hits[: len(in_vocab)])
            / min(self._by_size)
            >= min_hit_ratio
        )
        for batch_start in range(0, len(positions), _WINDOWS_PER_BATCH):
            batch = positions[batch_start : batch_start + _WINDOWS_PER_BATCH + max_size]
            cum_votes = np.pad(
                np.cumsum(
                    _weighted_bit_votes(shingles[batch], weights[batch]), 0, np.int32
                ),
                ((1, 0), (0, 0)),
            )
            starts = batch[:_WINDOWS_PER_BATCH]
            text_idx = words.text_of(starts)
            n_remaining = (
                words.first[text_idx + 1] - starts - (self._rules.shingle_words - 1)
            )
            for size, index in self._by_size.items():
                has_enough_hits = (
                    cum_hits.take(starts + size, mode="clip") - cum_hits[starts]
                ) / size >= min_hit_ratio
                windows = np.flatnonzero(has_enough_hits & (n_remaining >= size))
                if len(windows):
                    query_idx, member_idx, distance = index.near(
                        from_bits(cum_votes[windows + size] > cum_votes[windows])
                    )
                    candidates = (
                        distance,
                        starts[windows[query_idx]],
                        text_idx[windows[query_idx]],
                        self._members[size][member_idx],
                    )
                    yield from sorted(zip(*(column.tolist() for column in candidates)))

    def _similarity(
        self, item_idx: int, shingles: np.ndarray, weights: np.ndarray
    ) -> float:
        """Compute the weighted Jaccard similarity between the shingle multisets of an item and a window."""
        unmatched = Counter(self._shingles[item_idx].tolist())
        intersection_weight = 0
        for shingle, weight in zip(shingles.tolist(), weights.tolist()):
            if unmatched[shingle]:
                unmatched[shingle] -= 1
                intersection_weight += weight
        return intersection_weight / (
            int(self._item_weights[item_idx].sum() + weights.sum())
            - intersection_weight
        )
