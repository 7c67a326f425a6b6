import random
import re

import numpy as np
import pytest
import xxhash

from shelfstream.llm.hamming_trie import find_hamming_components
from shelfstream.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_docs,
    prose,
    split_words,
)
from tests.support import table, collect_tuples


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_near_duplicate_keys(seed, n_keys, max_flips):
    """Generate keys by flipping a few bits of earlier keys, so pairs fall on both sides of the distance threshold."""
    rng = random.Random(seed)
    keys = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(keys) < n_keys:
        keys.append(
            rng.choice(keys)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips)))
        )
    return sorted(set(keys))


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_trie_join_matches_brute_force(budget):
    tries = [
        make_near_duplicate_keys(seed, size, budget + 3)[:size]
        for seed, size in enumerate([400, 1, 2, 90])
    ]
    keys = sum(tries, [])
    starts = np.cumsum([0, *map(len, tries[:-1])])
    trie_ids = [trie_id for trie_id, trie in enumerate(tries) for _ in trie]
    expected = brute_force_components(
        range(len(keys)),
        lambda a, b: trie_ids[a] == trie_ids[b]
        and (keys[a] ^ keys[b]).bit_count() <= budget,
    )
    assert (
        dict(
            enumerate(
                find_hamming_components(np.array(keys, np.uint64), starts, budget)
            )
        )
        == expected
    )


def test_dense_cluster_forms_one_component_without_enumerating_pairs():
    # Over 100 million pairs fall within the maximum Hamming distance.
    assert not find_hamming_components(
        np.arange(2**17, dtype=np.uint64), np.array([0]), 4
    ).any()


@pytest.mark.parametrize("max_subtrie", [20_000, 40])
def test_connected_components_match_brute_force_regardless_of_subtrie_size(
    spark, max_subtrie
):
    keys = [key - 2**63 for key in make_near_duplicate_keys(0, 700, 6)]
    fingerprints_df = table(spark, "fingerprint bigint", [(key,) for key in keys])
    edges = {
        frozenset(edge)
        for edge in collect_tuples(find_hamming_edges(fingerprints_df, 4, max_subtrie))
    }
    expected = brute_force_components(
        keys, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4
    )
    assert (
        brute_force_components(keys, lambda a, b: frozenset((a, b)) in edges)
        == expected
    )


def test_fingerprints_and_groups_match_reference_implementation(spark):
    base = prose(0, 300).split()
    variants = [
        " ".join(base[:pos] + ["other"] * (pos % 7) + base[pos + 1 :])
        for pos in range(0, 300, 5)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        variants[3].upper(),
        prose(1, 70_000),
        "x " * 70_000,
        "A B\tc d",
    ]
    hashes = [reference_simhash(text) for text in texts]
    groups = brute_force_components(
        range(len(texts)), lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= 4
    )
    rows = collect_tuples(near_duplicate_groups(make_docs(spark, texts)))
    assert [(value % 2**64, group_id) for _, value, group_id in rows] == [
        (hashes[n], groups[n]) for n in range(len(texts))
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b", "x", "y"),
        (2, "a b", "x", "y"),
        (3, "A  b"),
        (None, "a b"),
        (5, None),
        (6, " "),
        (7, "c"),
    ]
    rows += [(7, "d")]
    deduped_df = drop_near_duplicates(
        table(spark, f"{DOCS_SCHEMA}, fingerprint string, component_id string", rows)
    )
    assert collect_tuples(deduped_df) == [
        (2, "a b", "x", "y"),
        (5, None, None, None),
        (7, "c", None, None),
        (7, "d", None, None),
    ]
