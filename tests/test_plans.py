"""Tests for batch job outputs and idempotency."""

import json
from datetime import date, datetime

import pytest

from shelfstream import cli, schemas
from shelfstream.operators.delivery import records_by_name
from shelfstream.operators.quality import date_verdict
from shelfstream.plans import catalogue, reports, serving, stock
from shelfstream.plans.library import run_library
from shelfstream.plans.words import count_folder
from shelfstream.sources.stored import KeyedTable
from shelfstream.sources.tables import get_table_path
from tests.support import (
    crashing_writes,
    read_data_files,
    setting,
    append_parquet,
    table,
    collect_tuples,
    retry_until_success,
    write_files,
)

# Synthetic delivery with data quality issues.
DELIVERY_CSV = """\
isbn,titre,auteur,categorie,date_publication,nb_exemplaires,bibliotheque
002,"Été ""bleu"", tome 1","Roy, A.",Roman,2001-03-04,2,Nord
001,Brume,Blin,Essai,2002-01-01,4,Nord
002,Autre titre,"Roy, A.",Roman,2003-05-06,3,Sud
" 001 ",Brume,Blin,Essai,2002-01-01,1,Sud
003,,Caro,Roman,2004-02-30,6,Nord
004,Givre,Dax,Essai,,2.5,Sud
"""


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return write_files(
        tmp_path_factory.mktemp("delivery"), {"export.csv": DELIVERY_CSV}
    )


@pytest.fixture(scope="module")
def landed(spark, delivery, tmp_path_factory):
    landing_dir = f"{tmp_path_factory.mktemp('landed')}/not/there/yet"
    assert collect_tuples(catalogue.ingest(spark, delivery, landing_dir)) == [
        ("export.csv", 7, 6, 5, True)
    ]
    return landing_dir


def test_ingest_overwrites_existing_output(spark, delivery, landed, tmp_path):
    landing_dir = append_parquet(spark, "left_over int", [(1,)], tmp_path)
    catalogue.ingest(spark, delivery, landing_dir)
    assert collect_tuples(spark.read.parquet(landing_dir)) == collect_tuples(
        spark.read.parquet(landed)
    )
    assert collect_tuples(
        spark.read.parquet(landing_dir), "row_seq", "line_no", "isbn"
    )[3] == (4, 5, " 001 ")


def test_ingest_fails_on_record_count_mismatch_and_preserves_existing_output(
    spark, delivery, tmp_path, monkeypatch
):
    landing_dir = append_parquet(spark, "earlier int", [(1,)], tmp_path / "landed")
    monkeypatch.setattr(
        catalogue,
        "records_by_name",
        lambda lines: records_by_name(lines).filter("row_seq > 1"),
    )
    with pytest.raises(
        catalogue.LandingError, match="export.csv has 6 records but 5 landed"
    ):
        catalogue.ingest(spark, delivery, landing_dir)
    assert collect_tuples(spark.read.parquet(landing_dir)) == [(1,)]


def test_ingest_lists_empty_file_in_manifest_and_fails_on_skipped_file(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"export.csv": DELIVERY_CSV, "empty.csv": ""}
    )
    assert collect_tuples(catalogue.ingest(spark, input_dir, f"{tmp_path}/landed"))[
        0
    ] == ("empty.csv", 0, 0, 0, False)
    with pytest.raises(OSError, match="_annexe.csv"):
        catalogue.ingest(
            spark,
            write_files(input_dir, {"nord/_annexe.csv": DELIVERY_CSV}),
            f"{tmp_path}/landed",
        )


def test_verify_reports_all_checks_and_writes_duplicate_rows(spark, landed, tmp_path):
    checks_df = catalogue.verify(spark, landed, str(tmp_path))
    assert collect_tuples(checks_df) == [
        ("copies", 6, 1, False),
        ("dates", 6, 1, False),
        ("duplicate_isbn", 6, 4, False),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/repeated_isbns"), "row_seq"
    ) == [(1,), (2,), (3,), (4,)]


def test_date_check_accepts_additional_formats(spark):
    dates = ["2001-03-04", "31/12/1999", "31/02/1999", "1999", ""]
    holdings_df = table(
        spark, schemas.RAW_CATALOGUE_SCHEMA, [("1", "", "", "", text) for text in dates]
    )
    assert collect_tuples(date_verdict(holdings_df)) == [(5, 3, False)]
    assert collect_tuples(date_verdict(holdings_df, ["dd/MM/yyyy", "yyyy"])) == [
        (5, 1, False)
    ]


def test_normalize_dates_uses_first_matching_format(spark, tmp_path):
    expected = {
        None: ("blank", None, None),
        " 1999\t": ("readable", "yyyy", date(1999, 1, 1)),
        "31/12/1999": ("readable", "dd/MM/yyyy", date(1999, 12, 31)),
        "02/02/2003": ("readable", "MM/dd/yyyy", date(2003, 2, 2)),
        "01/02/2003": ("ambiguous", "MM/dd/yyyy", date(2003, 1, 2)),
        "0001-01": ("readable", "yyyy-MM", date(1, 1, 1)),
    } | dict.fromkeys(
        ["2004-02-30", "0000", "1/2/2003", "１９９９"], ("unreadable", None, None)
    )
    holdings_dir = append_parquet(
        spark,
        "date_publication string",
        [(text,) for text in expected],
        tmp_path / "in",
    )
    normalized_df = catalogue.normalize_dates(spark, holdings_dir, f"{tmp_path}/out")
    assert {
        row[0]: row[1:] for row in collect_tuples(normalized_df.drop("date_text"))
    } == expected
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out/verdict")) == [
        (10, 4, False)
    ]


def test_clean_quarantines_invalid_rows_or_fails_in_strict_mode(
    spark, landed, tmp_path
):
    assert catalogue.clean(spark, landed, str(tmp_path)).count() == 5
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/rejected"), "isbn", "nb_exemplaires"
    ) == [("004", "2.5")]
    with pytest.raises(Exception, match="Unreadable number of copies.*Givre"):
        catalogue.clean(spark, landed, str(tmp_path), strict=True)
    assert spark.read.parquet(f"{tmp_path}/holdings").count() == 5


def test_batch_reports_writes_single_sorted_files_and_keyed_snapshot(
    spark, delivery, tmp_path
):
    reports.batch_reports(spark, delivery, str(tmp_path))
    assert read_data_files(tmp_path / reports.AUTHORS_DIR) == [
        'auteur,total_exemplaires\nCaro,6\nBlin,5\n"Roy, A.",5\n'
    ]
    assert read_data_files(tmp_path / reports.YEARS_DIR) == [
        "annee,nb_livres_distincts\n,2\n2001,1\n2002,2\n2003,1\n"
    ]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/{reports.CATEGORIES_DIR}")
    ) == [("Essai", 3, 5), ("Roman", 2, 11)]
    (snapshot,) = map(json.loads, read_data_files(tmp_path / reports.OPENING_STOCK_DIR))
    copies_by_isbn = {" 001 ": 1, "001": 4, "002": 5, "003": 6, "004": None}
    assert snapshot == {
        isbn: {"stock_initial": n, "stock_actuel": n}
        for isbn, n in copies_by_isbn.items()
    }


def test_publish_books_quarantines_invalid_holdings_and_corrupt_snapshots(
    spark, landed, tmp_path
):
    # Synthetic snapshots; the second one is truncated.
    snapshot_dir = write_files(
        tmp_path / "in",
        {"1.json": '{"001": {"stock_actuel": 3}}', "2.json": '{"001": {'},
    )
    books_df = catalogue.publish_books(spark, landed, snapshot_dir, f"{tmp_path}/out")
    assert collect_tuples(books_df, "isbn", "stock_actuel") == [
        ("001", 3),
        ("002", 0),
        ("003", 0),
    ]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out/rejected"), "isbn") == [
        ("004",)
    ]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out/unreadable_files")) == [
        ("2.json",)
    ]


def test_merge_delivery_is_idempotent_and_restores_withdrawn_books(
    spark, delivery, landed, tmp_path
):
    smaller_delivery = write_files(
        tmp_path / "in", {"new.csv": "nb_exemplaires,isbn\n9,001\n1,005\n"}
    )
    books_dir = f"{tmp_path}/books"
    merged_df = catalogue.merge_delivery(spark, landed, smaller_delivery, books_dir)
    expected = [
        ("001", 9, "updated"),
        ("002", 5, "withdrawn"),
        ("003", 6, "withdrawn"),
        ("005", 1, "inserted"),
    ]
    assert collect_tuples(merged_df, "isbn", "stock_initial", "change") == expected
    assert collect_tuples(
        catalogue.merge_delivery(spark, landed, smaller_delivery, books_dir)
    ) == collect_tuples(merged_df)
    restored_df = catalogue.merge_delivery(spark, landed, delivery, books_dir)
    assert collect_tuples(restored_df.filter("change = 'withdrawn'"), "isbn") == [
        ("005",)
    ]


def test_rebase_stock_preserves_loans_and_is_idempotent(spark, landed, tmp_path):
    opening_dir = append_parquet(
        spark,
        schemas.STOCK_SCHEMA,
        [("001", 3, 1), ("002", 5, 2), ("gone", 1, None)],
        tmp_path / "opening",
    )
    expected = [
        ("001", 5, 3, "adjusted"),
        ("002", 5, 2, "unchanged"),
        ("003", 6, 6, "inserted"),
        ("gone", 1, 0, "orphan"),
    ]
    for _ in range(2):
        assert (
            collect_tuples(
                stock.rebase_stock(spark, opening_dir, landed, f"{tmp_path}/stock")
            )
            == expected
        )


def test_merge_months_resumes_after_crashes_and_is_idempotent(spark, tmp_path):
    opening_dir = append_parquet(
        spark, schemas.STOCK_SCHEMA, [("a", 9, 9)], tmp_path / "opening"
    )
    timestamps = [datetime(2024, 12, 31), datetime(2025, 1, 1), datetime(2025, 3, 5)]
    loans = [(seq, "a", "pret", "ana", 2, ts, ts) for seq, ts in enumerate(timestamps)]
    log_dir = append_parquet(spark, schemas.MOVEMENTS_SCHEMA, loans, tmp_path / "log")

    def run_merge(today=None):
        return collect_tuples(
            stock.merge_months(spark, opening_dir, log_dir, f"{tmp_path}/out", today),
            "month_start",
            "stock_after",
        )

    assert run_merge(today=date(2025, 1, 20)) == [(date(2024, 12, 1), 7)]
    with crashing_writes():
        history = retry_until_success(run_merge)
    assert (
        history
        == run_merge()
        == [(date(2024, 12, 1), 7), (date(2025, 1, 1), 5), (date(2025, 3, 1), 3)]
    )


def test_merge_months_reprocesses_open_month_with_new_movements(spark, tmp_path):
    opening_dir = append_parquet(
        spark, schemas.STOCK_SCHEMA, [("a", 5, 5)], tmp_path / "opening"
    )
    output_dir = f"{tmp_path}/out"

    def append_and_merge(*movements):
        rows = [
            (day.toordinal(), "a", action, "ana", copies, day, day)
            for day, action, copies in movements
        ]
        history_df = stock.merge_months(
            spark,
            opening_dir,
            append_parquet(spark, schemas.MOVEMENTS_SCHEMA, rows, tmp_path / "log"),
            output_dir,
        )
        [(current_stock,)] = collect_tuples(
            KeyedTable(
                spark, f"{output_dir}/stock", schemas.STOCK_SCHEMA, ["isbn"]
            ).read(),
            "stock_actuel",
        )
        return current_stock, collect_tuples(
            history_df, "month(month_start)", "stock_before", "stock_after"
        )

    assert (
        append_and_merge((datetime(2025, 1, 5), "pret", 1))
        == append_and_merge()
        == (4, [(1, 5, 4)])
    )
    new_movements = (datetime(2025, 1, 20), "pret", 3), (
        datetime(2025, 2, 2),
        "retour",
        1,
    )
    assert append_and_merge(*new_movements) == (2, [(1, 5, 1), (2, 1, 2)])


def test_word_count_files_are_sorted_unquoted_and_disjoint(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a.txt": 'sac "dit", sac\n\n', "more/b.txt": "Sac sac a\\b é z"},
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        count_folder(spark, input_dir, f"{tmp_path}/out")
    files = [text.splitlines() for text in read_data_files(tmp_path / "out")]
    assert len(files) > 1 and all(lines == sorted(lines) for lines in files)
    assert sorted(sum(files, [])) == [
        '"dit",\t1',
        "Sac\t1",
        "a\\b\t1",
        "sac\t3",
        "z\t1",
        "é\t1",
    ]


def test_pipeline_rerun_preserves_loans(spark, delivery, tmp_path):
    def append_and_run(seq, action):
        message = (
            seq,
            "002",
            json.dumps({"isbn": "002", "action": action, "quantite": seq}),
            datetime(2026, 1, 1),
        )
        topic = append_parquet(
            spark, schemas.MESSAGES_SCHEMA, [message], tmp_path / "topic"
        )
        return collect_tuples(
            run_library(spark, delivery, topic, f"{tmp_path}/out"),
            "isbn",
            "stock_actuel",
            "disponible",
        )

    assert append_and_run(7, "pret") == [
        ("001", 4, True),
        ("002", 0, False),
        ("003", 6, True),
    ]
    assert append_and_run(8, "retour") == [
        ("001", 4, True),
        ("002", 8, True),
        ("003", 6, True),
    ]
    assert collect_tuples(
        serving.find_book(spark, f"{tmp_path}/out/books", "002"), "titre"
    ) == [('Été "bleu", tome 1',)]
    assert collect_tuples(serving.find_stock(spark, f"{tmp_path}/out/live", "002")) == [
        ("002", 5, 8)
    ]


def test_list_books_paginates_in_first_seen_order(spark, tmp_path):
    books_dir = append_parquet(
        spark, "isbn string, first_seq bigint", [("c", 1), ("a", 9), ("b", 4)], tmp_path
    )
    pages = [
        serving.list_books(spark, books_dir, page_no, 2).collect()
        for page_no in (1, 2, 2**40)
    ]
    assert [[(row.isbn, row.total) for row in page] for page in pages] == [
        [("c", 3), ("b", 3)],
        [("a", 3)],
        [],
    ]
    with pytest.raises(ValueError):
        serving.list_books(spark, books_dir, page_no=0)


def test_cli_runs_batch_jobs_streams_and_queries(
    spark, unruly, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    cli.main(["verify", get_table_path(unruly, "catalogue"), f"{tmp_path}/checks"])
    assert "duplicate_isbn" in capsys.readouterr().out
    cli.main(
        [
            "live-word-count",
            append_parquet(
                spark, schemas.DOCUMENTS_SCHEMA, [("fr", "mot")], tmp_path / "in"
            ),
            f"{tmp_path}/n",
        ]
    )
    assert "mot" in capsys.readouterr().out
    cli.main(["query", "top_authors", unruly, "--output", f"{tmp_path}/authors"])
    assert spark.read.parquet(f"{tmp_path}/authors").count() == 3


def test_cli_option_types_match_parameter_types():
    parser = cli.build_parser()
    assert parser.parse_args(
        ["merge-months", "a", "b", "c", "--today", "2025-02-03"]
    ).today == date(2025, 2, 3)
    assert parser.parse_args(["clean", "a", "b", "--strict"]).strict is True
    assert (
        parser.parse_args(
            ["verify", "a", "b", "--date-formats", "yyyy", "MM/yyyy"]
        ).date_formats[1]
        == "MM/yyyy"
    )
    assert parser.parse_args(["visits", "a", "b"]).every is None
    assert all(command in parser.format_help() for command in cli.COMMANDS)
