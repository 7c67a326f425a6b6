import numpy as np
import pytest

from shelfstream.llm import queries
from shelfstream.llm.url_reputation import host_reputations, classify_urls, label_pages
from tests.llm.corpus import run_duckdb_query, prose
from tests.support import assert_same_rows, table, collect_tuples

OUTCOMES_SCHEMA = "url string, bad boolean"

EXPECTED_DECISIONS = {
    None: ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://": ("", "", None, "allow"),
    "HTTP://WWW.Example.ORG/es/x?y=/en/1#z": (
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org/en/17#": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "x://É.com/de/\n://example.org/": (
        "É.com",
        "/de/\n://example.org/",
        "com/de/",
        "block",
    ),
    "://com/fr/" + "a" * 500_000: ("com", "/fr/" + "a" * 500_000, "com/fr/", "allow"),
    "://" + "a" * 500_000 + ".b.c": ("a" * 500_000 + ".b.c", "", None, "allow"),
}


def make_outcomes(host, n_bad, n_good):
    return [(f"https://{host}/{i}", i < n_bad) for i in range(n_bad + n_good)]


def test_applies_longest_matching_rule_and_overwrites_conflicting_columns(spark):
    duplicated_rows = [(url, None, 1, 1, 1) for url in EXPECTED_DECISIONS] * 2
    pages_df = table(
        spark,
        f"{OUTCOMES_SCHEMA}, host int, verdict int, bad_rate int",
        duplicated_rows,
    )
    classified_df = classify_urls(
        pages_df, host_reputations(pages_df), queries.URL_RULES
    )
    rows = collect_tuples(classified_df, "url", "host", "path", "rule", "verdict")
    assert (
        len(rows) == 2 * len(EXPECTED_DECISIONS)
        and {row[0]: row[1:] for row in rows} == EXPECTED_DECISIONS
    )


def test_host_rate_shrinks_toward_domain_rate_only_when_labels_are_sparse(
    spark, either_layout
):
    rows = [
        ("https://new.spam.co.uk/", None),
        *make_outcomes("unlucky.good0.co.uk", 1, 0),
    ]
    rows += make_outcomes("honest.spam.co.uk", 1, 200) + make_outcomes(
        "hacked.good1.co.uk", 200, 1
    )
    for i in range(8):
        rows += make_outcomes(f"user@h{i}.spam.co.uk:8080", 19, 1)
        rows += [
            page
            for site in range(5)
            for page in make_outcomes(f"h{i}.good{site}.co.uk", 1, 19)
        ]
    pages_df = table(spark, OUTCOMES_SCHEMA, rows)
    results_by_host = {
        row.host: row
        for row in classify_urls(pages_df, host_reputations(pages_df)).collect()
    }
    assert (
        results_by_host["new.spam.co.uk"].bad_rate > 0.7
        and results_by_host["honest.spam.co.uk"].bad_rate < 0.02
    )
    expected = {"hacked.good1.co.uk", *(f"user@h{i}.spam.co.uk:8080" for i in range(8))}
    assert {
        host for host, row in results_by_host.items() if row.verdict == "block"
    } == expected


def test_estimated_rates_approximate_posterior_mean_under_true_prior(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(12, rng.beta(2, 6, size=1500)).tolist()
    rows = [
        page
        for i, n_bad in enumerate(bad_counts)
        for page in make_outcomes(f"h{i}.example.net", n_bad, 12 - n_bad)
    ]
    rates = dict(
        collect_tuples(
            host_reputations(table(spark, OUTCOMES_SCHEMA, rows)), "n_bad", "bad_rate"
        )
    )
    assert rates == pytest.approx(
        {n_bad: (2 + n_bad) / (8 + 12) for n_bad in bad_counts}, abs=0.02
    )


def test_labels_pages_by_visible_text(spark):
    article = f"<p>the {prose(0, 9)} and {prose(1, 9)}</p>"
    cases = {None: None, f"<script>casino</script>{article}": False}
    cases |= dict.fromkeys(["", f"{article}Casino", "<!--" * 10**5], True)
    assert (
        dict(
            collect_tuples(
                label_pages(table(spark, "html string", [(html,) for html in cases]))
            )
        )
        == cases
    )


def test_sample_url_rule_results_match_reference_sql(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    classified_df = queries.url_verdicts(spark, corpus_dir)
    rule_results_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(
        rule_results_df, run_duckdb_query(queries.URL_VERDICTS_SQL, corpus_dir)
    )
