import numpy as np
import pytest

from shelfstream.llm import queries
from shelfstream.llm.decontamination import HammingIndex, MatchRules, find_contamination
from shelfstream.llm.tables import read_corpus
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_docs, prose
from tests.support import table, collect_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def collect_matches(df):
    return collect_tuples(
        df.selectExpr("doc_id", "inline(matches)"),
        "doc_id",
        "item_id",
        "start",
        "end",
        "similarity",
    )


def brute_force_best_similarity(text, item):
    """Return the highest Jaccard similarity between the item and any window of the text.

    Shingle weights are uniform because no shingle in the test data is repeated or shared between items.
    """
    shingles, item_shingles = (
        list(zip(*(s.split()[offset:] for offset in range(5)))) for s in (text, item)
    )
    windows = (
        set(shingles[start : start + len(item_shingles)])
        for start in range(len(shingles) - len(item_shingles) + 1)
    )
    return max(
        (
            len(window & set(item_shingles)) / len(window | set(item_shingles))
            for window in windows
        ),
        default=0,
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 13, 19])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(2**64, size=60, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + n % 3 - 1])
        for n in range(600)
    ]
    probes = np.repeat(indexed, 10) ^ np.array(flip_masks, np.uint64)
    probe_ids, match_ids, _ = HammingIndex(indexed, radius).near(probes)
    assert (
        np.c_[probe_ids, match_ids].tolist()
        == np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius).tolist()
    )


def test_contamination_matches_brute_force_regardless_of_pruning_and_sharding(spark):
    items = [
        prose(f"item {size}", size, 10**6) for size in (5, 6, 14, 30, 31, 59, 120, 200)
    ]
    texts = []
    for doc_id, item in enumerate(items * 5):
        words = item.split()
        for edit in range(doc_id // len(items)):
            words[(edit * 37 + doc_id) % len(words)] = f"edit{edit}"
        texts.append(
            " ".join(
                [
                    prose(doc_id, doc_id % 3 * 40),
                    *words,
                    prose(-doc_id, doc_id % 2 * 9, 10**7),
                ]
            )
        )
    texts += [
        " ".join(items[5].split()[:30]),
        " ".join(items[5].split()[30:]),
        " ".join(items),
    ]
    docs_df = make_docs(spark, texts)
    benchmark_df = table(spark, ITEMS_SCHEMA, list(enumerate(items)))

    matches = collect_matches(find_contamination(docs_df, benchmark_df))
    scored = [
        (d, i, brute_force_best_similarity(text, item))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    assert [(d, i, similarity) for d, i, _, _, similarity in matches] == [
        pair for pair in scored if pair[2] >= 0.8
    ]
    assert (
        collect_matches(
            find_contamination(
                docs_df, benchmark_df, MatchRules(skip_hopeless=False), shard_items=3
            )
        )
        == matches
    )


def test_shared_instruction_alone_does_not_match(spark):
    instruction = prose(0, 80)
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [(item_id, f"{instruction} {prose(item_id, 8)}") for item_id in range(1, 50)],
    )
    docs_df = make_docs(
        spark, [f"{instruction} {prose(99, 8)}", f"{instruction} {prose(7, 8)}"]
    )
    assert [
        match[:2]
        for match in collect_matches(find_contamination(docs_df, benchmark_df))
    ] == [(1, 7)]


def test_returns_exact_spans_for_edge_cases_and_long_texts(spark):
    passage = "Où  est—la “GARE”,\nmon ami"
    long_text = prose(0, 300_000)
    items = [
        (1, "où est la gare, mon ami?"),
        (1, "où est la gare, mon ami?"),
        (2, None),
        (3, "a b c d"),
        (None, ""),
    ]
    rows = [(0, text, "old") for text in EDGE_CASE_TEXTS] + [
        (None, f"😂 {passage}. {passage}")
    ] * 2
    docs_df = table(
        spark, f"{DOCS_SCHEMA}, matches string", [*rows, (9, f"{long_text} {passage}")]
    )
    spans = [(None, 2), (None, 2), (9, len(long_text) + 1)]
    expected = [
        (doc_id, 1, start, start + len(passage), 1.0) for doc_id, start in spans
    ]
    assert (
        collect_matches(find_contamination(docs_df, table(spark, ITEMS_SCHEMA, items)))
        == expected
    )
    assert collect_tuples(
        find_contamination(docs_df, table(spark, ITEMS_SCHEMA, [])),
        "count(*)",
        "max(size(matches))",
    ) == [(11, 0)]


def test_finds_all_verbatim_items_in_sample_with_few_extra_matches(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    items = collect_tuples(read_corpus(spark, corpus_dir, "benchmark"))
    docs = collect_tuples(read_corpus(spark, corpus_dir, "documents"))
    verbatim = {
        (doc[0], item_id) for doc in docs for item_id, item in items if item in doc[1]
    }
    matched = {
        match[:2]
        for match in collect_matches(queries.benchmark_contamination(spark, corpus_dir))
    }
    assert verbatim and verbatim <= matched and len(matched) <= 1.2 * len(verbatim)
