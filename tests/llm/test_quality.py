import random
from collections import Counter

from pyspark.sql import functions as F

from shelfstream.llm import queries
from shelfstream.llm.quality import QualityThreshold, apply_quality_rules
from shelfstream.llm.tables import read_corpus
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_docs, prose, split_words
from tests.support import table, collect_tuples

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "é# ", "\n", "\n", "\r", "😂|\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=size)) for size in range(150)),
    ]
    texts += ["x " * 6, prose(1, 60_000) + " " + prose(1, 7), "same line\n" * 20_000]
    expected = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_tuples(
            apply_quality_rules(make_docs(spark, texts)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_each_rule_flags_expected_low_quality_text(spark):
    lines = [f"the {prose(seed, 7)} and {prose(-seed, 3)}" for seed in range(1, 9)]
    cases = {
        "\n".join(lines): [],
        "the short one": ["too_short"],
        " ".join(lines * 2): ["repeated_phrases"],
        "\n".join(line + " $$$" for line in lines): ["symbols"],
        prose(0, 80): ["few_stop_words"],
        "\n".join(f"{line}\nread more" for line in lines): ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}..." for line in lines): ["cut_off_lines"],
        "\n".join(line + "z" * 200 for line in lines): ["word_length"],
    }
    assert {
        row.text: row.failed_rules
        for row in apply_quality_rules(make_docs(spark, cases)).collect()
    } == cases


def test_threshold_is_inclusive_and_conflicting_columns_are_overwritten(spark):
    rows = [
        (1, "a # b c", "old", "own"),
        (1, "a # b c", "old", "own"),
        (None, "# # b", None, None),
    ]
    docs_df = table(spark, f"{DOCS_SCHEMA}, kept string, assessment string", rows)
    result_df = apply_quality_rules(
        docs_df, [QualityThreshold("symbols", "n_symbols", "n_words", most=0.25)]
    )
    assert collect_tuples(result_df, "doc_id", "kept", "assessment") == [
        (None, False, None),
        (1, True, "own"),
        (1, True, "own"),
    ]
    assert apply_quality_rules(make_docs(spark, [])).isEmpty()


def test_filter_plan_tokenizes_once_without_shuffle_or_python_udf(
    spark, data_dir, capsys
):
    apply_quality_rules(
        read_corpus(spark, str(data_dir / "sf0.001"), "documents")
    ).filter("kept").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(r"\S+") == 1 and "Exchange" not in plan and "Python" not in plan


def test_filter_results_agree_with_quality_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    result_df = queries.quality_verdicts(spark, corpus_dir)
    assert result_df.filter(
        "base_failed <> (n_words < 10 OR 100 * n_repeat_words > 20 * n_words)"
    ).isEmpty()
    labeled_df = result_df.join(read_corpus(spark, corpus_dir, "labels"), "doc_id")
    pass_rates = dict(
        collect_tuples(labeled_df.groupBy("quality").agg(F.expr("avg(int(kept))")))
    )
    assert pass_rates[1] > 0.93 and pass_rates[0] < 0.05
