import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstream.llm import queries
from shelfstream.llm.segments import maximal_segments
from shelfstream.llm.tables import read_corpus
from shelfstream.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_docs, prose
from tests.support import table, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
DUPLICATED_TEXT = prose("copied", 200, 10**6)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.none() | st.integers(-4, 4), max_size=14))
def test_maximal_segments_match_brute_force(raw_scores):
    scores = [-1 if score is None else score for score in raw_scores]
    totals = {
        (start, end): sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end)
    }

    def is_proper_subsegment(inner, outer):
        return inner != outer and outer[0] <= inner[0] and inner[1] <= outer[1]

    candidates = [
        a
        for a in totals
        if totals[a]
        > max([0, *(totals[b] for b in totals if is_proper_subsegment(b, a))])
    ]
    expected = sorted(
        (*a, totals[a])
        for a in candidates
        if not any(is_proper_subsegment(a, b) for b in candidates)
    )
    assert (
        maximal_segments(
            [pair for pair in enumerate(raw_scores) if pair[1] is not None], -1
        )
        == expected
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with two synthetic insults, hundreds of copies of one toxic text, and some invalid rows."""
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        words = prose(doc_id, 120).split()
        for _ in range(3 * (doc_id % 10 == 0)):
            words.insert(
                rng.randrange(120), rng.choice(["zorblax", f"grumk{rng.randrange(40)}"])
            )
        rows.append(
            (" ".join(words + ["grumkwell"] * (doc_id % 3 == 1)), int(doc_id % 10 == 0))
        )
    rows += [(f"zorblax {DUPLICATED_TEXT} {i}", 1) for i in range(400)]
    rows += [(None, 1), ("", 0), ("zorblax", None), ("zorblax", 7)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(rows)]
    return fit_toxicity(
        make_docs(spark, [text for text, _ in rows]),
        table(spark, LABELS_SCHEMA, [*labels, (0, 0), (None, 1)]),
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Zorblax, you grumkling zorblax", "GRUMKY zorblax grumk3"]
    text = f"é {prose(1, 100_000)} {passages[0]}! {prose(2, 100_000)} {passages[1]}"
    toxic, clean = (
        score_toxicity(make_docs(spark, [text, prose(3, 200_000)]), model)
        .sort("doc_id")
        .collect()
    )
    assert [text[passage.start : passage.end] for passage in toxic.passages] == passages
    assert toxic.score > 0.9 and clean.score < 0.1 and not clean.passages


def test_does_not_flag_duplicated_text_or_benign_words_with_toxic_stem(spark, model):
    assert (
        score_toxicity(make_docs(spark, [DUPLICATED_TEXT, "grumkwell " * 9]), model)
        .filter("score >= 0.1")
        .isEmpty()
    )


def test_edge_cases_get_minimum_score_and_conflicting_columns_are_overwritten(
    spark, model
):
    duplicated_rows = [(None, text, "old", "own") for text in EDGE_CASE_TEXTS * 2]
    docs_df = table(
        spark, f"{DOCS_SCHEMA}, score string, toxicity string", duplicated_rows
    )
    [(score, n_passages, passthrough)] = set(
        rows := collect_tuples(
            score_toxicity(docs_df, model), "score", "size(passages)", "toxicity"
        )
    )
    assert (
        len(rows) == 2 * len(EDGE_CASE_TEXTS)
        and 0 < score < 0.1
        and (n_passages, passthrough) == (0, "own")
    )


def test_model_fit_without_toxic_examples_flags_nothing(spark):
    docs_df = make_docs(spark, ["zorblax", None])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, table(spark, LABELS_SCHEMA, [(0, 0)]))
    )
    assert collect_tuples(scored_df, "score < 0.01", "size(passages)") == [
        (True, 0),
        (True, 0),
    ]


def test_classifies_held_out_sample_documents_with_few_errors(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    labeled_df = queries.toxicity_scores(spark, corpus_dir).join(
        read_corpus(spark, corpus_dir, "labels"), "doc_id"
    )
    outcomes = collect_tuples(labeled_df.filter("held_out"), "toxic", "predicted")
    assert outcomes.count((1, 1)) >= 5 * max(
        1, outcomes.count((1, 0)) + outcomes.count((0, 1))
    )
