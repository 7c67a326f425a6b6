import random
from fractions import Fraction

import pytest

from shelfstream.llm.line_dedup import dedup_lines
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_docs, prose, split_words
from tests.support import table, collect_tuples


def jaccard(a, b):
    return Fraction(len(a & b), len(a | b))


def reference_deduplicate_lines(texts, threshold):
    seen, deduped_texts = [], []
    for text in texts:
        unique_lines = []
        for line in (text or "").split("\n"):
            words = set(split_words(line))
            if not (
                words
                and any(
                    jaccard(words, other) >= Fraction(str(threshold)) for other in seen
                )
            ):
                unique_lines.append(line)
            seen.append(words)
        deduped_texts.append(text and "\n".join(unique_lines))
    return deduped_texts


def make_near_duplicate_lines(seed):
    """Generate texts from clusters of similar lines.

    Similarities fall on both sides of the threshold, and word counts are close to powers of two.
    """
    rng, lines = random.Random(seed), []
    for size in (1, 2, 3, 4, 5, 7, 8, 9, 14, 16, 18, 29, 32, 36, 60, 66, 130):
        base_words = rng.sample(range(300), size)
        for _ in range(22):
            words = rng.sample(base_words, size - rng.randint(0, size // 5))
            words += rng.sample(range(300), rng.randint(0, 1 + size // 6))
            lines.append(" ".join(map(str, words + words[: rng.randrange(2)])))
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]


@pytest.mark.parametrize(
    ("threshold", "layout"), [(0.8, None), (0.8, "split_hot_keys"), (0.6, None)]
)
def test_similarity_join_matches_brute_force(spark, request, threshold, layout):
    if layout:
        request.getfixturevalue(layout)
    texts = [
        *EDGE_CASE_TEXTS,
        *make_near_duplicate_lines(f"{threshold}{layout}"),
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(dedup_lines(make_docs(spark, texts), threshold).collect())
    assert [row.text for row in rows] == reference_deduplicate_lines(texts, threshold)
    for row in rows:
        for line_no, match_doc_id, match_line_no, similarity in row.removed_lines:
            lines = (
                texts[row.doc_id].split("\n")[line_no],
                texts[match_doc_id].split("\n")[match_line_no],
            )
            assert (match_doc_id, match_line_no) < (row.doc_id, line_no)
            assert (
                similarity
                == float(jaccard(*(set(split_words(line)) for line in lines)))
                >= threshold
            )


def test_keeps_first_occurrence_for_large_duplicate_clusters_and_long_lines(spark):
    passage = prose(0, 60)
    long_line = prose(1, 40_000, 10**9)
    texts = [f"{passage} own{i}" for i in range(4000)] + [
        "again\n" * 30_000,
        long_line,
        long_line + " more",
    ]
    remaining = collect_tuples(
        dedup_lines(make_docs(spark, texts)).filter("text <> ''"), "doc_id", "text"
    )
    assert remaining == [(0, texts[0]), (4000, "again\n"), (4001, long_line)]


def test_treats_duplicate_rows_as_one_document_and_preserves_extra_columns(spark):
    rows = [(None, "a", "x", "y"), (1, "a\nb\nb", "x", "y"), (1, "a\nb\nb", None, None)]
    deduped_df = dedup_lines(
        table(spark, f"{DOCS_SCHEMA}, doc string, repeats string", rows)
    )
    assert collect_tuples(deduped_df.drop("removed_lines")) == [
        (None, "a", "x", "y"),
        (1, "b", None, None),
        (1, "b", "x", "y"),
    ]


def test_rejects_threshold_too_low_for_candidate_filters(spark):
    with pytest.raises(ValueError, match="above 0.5"):
        dedup_lines(make_docs(spark, []), 0.5)
