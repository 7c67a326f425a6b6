"""Ingestion and quality checks count rows in a single pass and stay correct on edge-case input."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from shelfstream import schemas
from shelfstream.operators import quality, skew
from shelfstream.plans import catalogue
from shelfstream.scratch import materialize
from shelfstream.sources.deliveries import list_delivered_files, read_delivery
from tests.support import setting, append_parquet, table, collect_tuples, write_files

HOLDINGS_SCHEMA = f"row_seq bigint, {schemas.RAW_CATALOGUE_SCHEMA}"
HEADER = ",".join(schemas.CATALOGUE_COLUMNS)


@contextmanager
def writes_reading(rows):
    """Capture the DataFrames written inside the block that share input files with `rows`."""
    captured_dfs = []
    original_write = type(rows).write.fget

    def write_spy(df):
        if set(df.inputFiles()) & set(rows.inputFiles()):
            captured_dfs.append(df)
        return original_write(df)

    with patch.object(type(rows), "write", property(write_spy)):
        yield captured_dfs


def test_landing_computes_headers_and_counts_in_one_pass(spark, tmp_path):
    delivery_path = write_files(tmp_path / "in", {"a.csv": "titre,isbn\nT,1\n"})
    lines_df = materialize(read_delivery(spark, delivery_path))
    with writes_reading(lines_df) as written_dfs:
        manifest_df = catalogue.land_delivery(
            lines_df, list_delivered_files(spark, delivery_path), f"{tmp_path}/landed"
        )
    assert collect_tuples(manifest_df) == [("a.csv", 2, 1, 1, False)]
    assert len(written_dfs) == 2


def test_ingest_produces_manifest_and_records_for_malformed_files(spark, tmp_path):
    # Synthetic malformed files.
    files = {
        "blank.csv": "\n1,T\n",
        "only.csv": HEADER,
        "twice.csv": f"{HEADER}\n{HEADER}\n\n1,T\n1,T\n",
    }
    manifest_df = catalogue.ingest(
        spark, write_files(tmp_path / "in", files), landing_path := f"{tmp_path}/landed"
    )
    assert collect_tuples(manifest_df) == [
        ("blank.csv", 2, 1, 0, False),
        ("only.csv", 1, 0, 0, True),
        ("twice.csv", 5, 3, 2, True),
    ]
    assert collect_tuples(spark.read.parquet(landing_path), "row_seq", "isbn") == [
        (1, ""),
        (2, "isbn"),
        (3, "1"),
        (4, "1"),
    ]


def test_ingest_fails_when_first_chunk_is_duplicated(spark, tmp_path):
    chunks = {
        f"file=a.csv/first_line=1/{name}": "isbn\n1\n" for name in ("one", "again")
    }
    with pytest.raises(
        catalogue.LandingError, match="a.csv has 2 records but 4 landed"
    ):
        catalogue.ingest(
            spark, write_files(tmp_path / "in", chunks), f"{tmp_path}/landed"
        )


def test_quality_checks_share_one_count_and_skip_sampling(
    spark, tmp_path, split_hot_keys
):
    landing_path = append_parquet(
        spark, HOLDINGS_SCHEMA, [(seq, "a") for seq in range(9)], tmp_path / "landed"
    )
    with writes_reading(spark.read.parquet(landing_path)) as written_dfs:
        with patch.object(
            skew, "find_hot_keys", wraps=skew.find_hot_keys
        ) as find_hot_keys_spy:
            catalogue.verify(spark, landing_path, f"{tmp_path}/checks")
    assert [df.columns[0] for df in written_dfs] == ["isbn", "row_seq"]
    assert not find_hot_keys_spy.called


def test_quality_checks_handle_null_padded_and_duplicate_holdings(
    spark, tmp_path, either_layout
):
    valid_fields = ("T", "A", "C", "2001-02-03", "1", "B")
    rows = [
        (1, None),
        (2, "", *valid_fields),
        *[(3, "a", *valid_fields)] * 2,
        (4, " a ", *valid_fields),
        (5, "b", "T", "A", "C", "2001"),
    ]
    landing_path = append_parquet(spark, HOLDINGS_SCHEMA, rows, tmp_path / "landed")
    expected = [
        ("copies", 6, 2, False),
        ("dates", 6, 1, False),
        ("duplicate_isbn", 6, 5, False),
    ]
    assert (
        collect_tuples(catalogue.verify(spark, landing_path, f"{tmp_path}/checks"))
        == expected
    )
    assert (
        collect_tuples(quality.run_quality_checks(spark.read.parquet(landing_path)))
        == expected
    )
    duplicates_df = spark.read.parquet(f"{tmp_path}/checks/repeated_isbns")
    assert collect_tuples(duplicates_df, "row_seq", "n_same") == [
        (1, 2),
        (2, 2),
        (3, 3),
        (3, 3),
        (4, 3),
    ]
    assert collect_tuples(duplicates_df) == collect_tuples(
        quality.find_duplicate_isbn_rows(spark.read.parquet(landing_path))
    )


def test_empty_catalogue_passes_all_checks(spark, tmp_path):
    results_df = catalogue.verify(
        spark,
        append_parquet(spark, HOLDINGS_SCHEMA, [], tmp_path / "landed"),
        f"{tmp_path}/checks",
    )
    assert collect_tuples(results_df, "n_rows", "n_bad", "ok") == [(0, 0, True)] * 3


def test_hot_keys_are_limited_to_highest_counts(spark):
    counts_df = table(
        spark, "key string, n bigint", [(str(n), n) for n in range(1, 101)]
    )
    for row_threshold, n_hot in ((100, 0), (98, 2), (2, skew.n_skew_partitions(spark))):
        with setting(spark, skew.HOT_KEY_ROWS_CONF, str(row_threshold)):
            hot_keys = skew.get_hot_keys_from_counts(counts_df, ["key"], "n")
        assert sorted(hot_keys.sizes.values()) == list(range(101 - n_hot, 101))
    assert collect_tuples(
        counts_df.filter(hot_keys.include(["key"])), "count(*)", "min(n)"
    ) == [(n_hot, 101 - n_hot)]
