"""Tests for streaming job restarts, crash recovery, redelivery and continuous operation."""

import json
import os
import shutil
import time
from datetime import datetime, timedelta
from functools import partial

import pytest

from shelfstream import schemas
from shelfstream.plans.redrive import redrive
from shelfstream.plans.serving import find_book, list_books
from shelfstream.queries.index import discover_queries
from shelfstream.queries.statements import load_statements
from shelfstream.queries.warehouse import Warehouse
from shelfstream.sources import topics
from shelfstream.streaming import (
    availability,
    circulation,
    desk,
    files,
    intake,
    live_stock,
    messages,
    partitioned,
)
from shelfstream.streaming.runner import RunningJob
from tests.support import (
    assert_same_rows,
    crashing_writes,
    read_data_files,
    connect_duckdb,
    setting,
    append_parquet,
    table,
    collect_tuples,
    retry_until_success,
    write_files,
)
from tests.unruly import write_warehouse

NOON = datetime(2026, 1, 1, 12)
HOLDINGS_SCHEMA = f"row_seq bigint, {schemas.RAW_CATALOGUE_SCHEMA}"


def make_message(seq, action, day_offset=0):
    return (
        seq,
        "a",
        json.dumps({"isbn": "a", "action": action}),
        NOON + timedelta(day_offset),
    )


class FinishedJobStub(RunningJob):
    def wait(self):
        return self.finish()


@pytest.mark.parametrize(
    "name",
    [
        "desk_requests_to_stock",
        "live_book_serving",
        "stream_category_availability",
        "stream_drop_resends",
        "stream_overdue_loans",
        "stream_trending_books",
    ],
)
def test_results_are_unchanged_by_crash_after_every_write(
    spark, unruly, monkeypatch, name
):
    original_replay = Warehouse.replay

    def replay_with_restarts(warehouse, table, order, start, *inputs):
        def run_with_retries(*args):
            result = retry_until_success(lambda: start(*args).wait())
            return FinishedJobStub([], lambda: result)

        return original_replay(warehouse, table, order, run_with_retries, *inputs)

    monkeypatch.setattr(Warehouse, "replay", replay_with_restarts)
    with crashing_writes(), connect_duckdb(unruly) as connection:
        assert_same_rows(
            discover_queries()[name](spark, unruly),
            connection.sql(load_statements()[name]).fetchall(),
        )


def test_live_stock_resumes_deduplicates_and_writes_snapshot_on_stop(spark, tmp_path):
    snapshot_json = json.dumps({"a": {"stock_initial": 5, "stock_actuel": 4}})
    snapshot_dir = write_files(tmp_path / "snapshot", {"stock.json": snapshot_json})
    output_dir = tmp_path / "out"

    def append_and_run(*new_messages):
        topic = append_parquet(
            spark, schemas.MESSAGES_SCHEMA, new_messages, tmp_path / "topic"
        )
        job = live_stock.start_from_snapshot(
            spark, topic, snapshot_dir, str(output_dir)
        )
        return collect_tuples(job.wait(), "stock_actuel", "total_messages")

    # Synthetic message with a truncated payload.
    malformed = (2, "a", '{"isbn":', NOON)
    assert append_and_run(
        make_message(1, "pret"), make_message(1, "pret"), malformed
    ) == [(3, 1)]
    assert append_and_run(
        make_message(1, "pret"),
        malformed,
        make_message(3, "PRET"),
        make_message(4, "pret"),
    ) == [(2, 3)]
    assert append_and_run() == [(2, 3)]
    assert list(map(json.loads, read_data_files(output_dir / "snapshot"))) == [
        {"a": {"stock_initial": 5, "stock_actuel": 2}}
    ]
    assert (tmp_path / "snapshot" / "stock.json").read_text() == snapshot_json
    dead_letters_df = spark.read.parquet(f"{output_dir}/dead_letters")
    assert collect_tuples(dead_letters_df, "seq", "reason") == [
        (2, "malformed"),
        (3, "unknown_action"),
    ]


def test_archive_deduplicates_out_of_order_messages_by_seq(spark, tmp_path):
    for batch in (
        [make_message(5, "pret", 1)],
        [
            make_message(2, "pret"),
            make_message(5, "pret", 1),
            make_message(9, "pret", 1),
        ],
    ):
        topic = append_parquet(
            spark, schemas.MESSAGES_SCHEMA, batch, tmp_path / "topic"
        )
        manifest_df = messages.start_archive(spark, topic, f"{tmp_path}/out").wait()
    assert collect_tuples(
        manifest_df, "day(log_date)", "n_archived", "first_seq", "last_seq"
    ) == [(1, 1, 2, 2), (2, 2, 5, 9)]
    date_partitions = {
        path.name for path in tmp_path.glob("out/archive/batch=*/log_date=*")
    }
    assert date_partitions == {"log_date=2026-01-01", "log_date=2026-01-02"}


def test_job_refuses_to_start_if_batch_ids_would_reset(spark, tmp_path):
    input_dir = append_parquet(
        spark, schemas.SUBMISSIONS_SCHEMA, [(1, NOON, "{}")], tmp_path / "in"
    )
    topic = f"{tmp_path}/topic"
    intake.start_intake(spark, input_dir, topic, f"{tmp_path}/out").wait()
    with pytest.raises(FileExistsError, match="already publishes"):
        intake.start_intake(spark, input_dir, topic, f"{tmp_path}/other")
    shutil.copytree(
        tmp_path / "out", tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        intake.start_intake(spark, input_dir, topic, f"{tmp_path}/copy")


def test_late_movement_merges_two_visit_sessions(spark, tmp_path):
    def append_and_run(*minutes):
        rows = [
            (minute, "a", "pret", "ana", 1, NOON + timedelta(minutes=minute), NOON)
            for minute in minutes
        ]
        log_dir = append_parquet(
            spark, schemas.MOVEMENTS_SCHEMA, rows, tmp_path / "log"
        )
        return collect_tuples(
            circulation.start_visits(spark, log_dir, f"{tmp_path}/out").wait(),
            "n_loans",
        )

    assert append_and_run(0, 60, 1_000_000) == [(1,), (1,), (1,)]
    assert append_and_run(30) == [(1,), (3,)]


def test_book_attributes_come_from_first_file_by_name_even_if_it_arrives_late(
    spark, tmp_path
):
    input_files = {
        "b.csv": "isbn,titre,nb_exemplaires\n1,B,2\n1,X,deux",
        "a.csv": "nb_exemplaires,isbn\n3,1",
    }
    for name, text in input_files.items():
        books_df = files.start_books(
            spark, write_files(tmp_path / "in", {name: text}), f"{tmp_path}/out"
        ).wait()
    assert collect_tuples(
        books_df, "titre", "stock_initial", "n_holdings", "first_file"
    ) == [("", 5, 2, "a.csv")]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/rejected"), "file_name", "line_no"
    ) == [("b.csv", 3)]


def test_running_desk_validates_requests_against_latest_committed_stock(
    spark, tmp_path
):
    catalogue_dir = append_parquet(
        spark,
        HOLDINGS_SCHEMA,
        [(1, "a", "T", "A", "C", "", "1", "B")],
        tmp_path / "catalogue",
    )
    opening_dir = append_parquet(
        spark, schemas.STOCK_SCHEMA, [("a", 1, 1)], tmp_path / "opening"
    )
    requests_dir = tmp_path / "requests"
    output_dir = f"{tmp_path}/out"
    requests_dir.mkdir()

    def submit_and_await_commit(version, routes):
        rows = [
            (10 * version + index, NOON, route, "a")
            for index, route in enumerate(routes)
        ]
        append_parquet(
            spark, schemas.DESK_REQUESTS_SCHEMA, rows, tmp_path / f"asked{version}"
        )
        (tmp_path / f"asked{version}").rename(requests_dir / str(version))
        deadline = time.monotonic() + 120
        while (
            live_stock.get_live_stock_table(spark, f"{output_dir}/live").version
            != version
        ):
            assert time.monotonic() < deadline and all(
                query.isActive for query in job.queries
            )
            time.sleep(0.1)

    job = desk.start_desk_loop(
        spark,
        str(requests_dir),
        catalogue_dir,
        opening_dir,
        output_dir,
        every="100 milliseconds",
    )
    try:
        submit_and_await_commit(0, ["emprunter", "emprunter"])
        submit_and_await_commit(1, ["emprunter", "retourner"])
    finally:
        decisions_df = job.wait(until=lambda: True)
    assert not spark.streams.active
    assert collect_tuples(decisions_df, "request_id", "status", "stock_version") == [
        (0, "accepted", -1),
        (1, "accepted", -1),
        (10, "out_of_stock", 0),
        (11, "accepted", 0),
    ]
    published = json.loads(
        spark.read.parquet(f"{output_dir}/topic").filter("seq = 11").first().msg_value
    )
    timestamp = "2026-01-01T12:00:00.000000"
    assert published == {
        "isbn": "a",
        "action": "retour",
        "login": "user1",
        "quantite": 1,
        "timestamp": timestamp,
    }


def test_desk_replay_validates_each_month_against_previous_closing_stock(
    spark, tmp_path
):
    routes_by_month = [
        ["emprunter"] * 3,
        ["emprunter", "retourner"],
        ["emprunter"],
        ["emprunter"],
    ]
    requests = [
        (NOON.replace(month=month), route)
        for month, routes in enumerate(routes_by_month, start=1)
        for route in routes
    ]
    tables = {
        "catalogue": [(1, "a", "T", "A", "C", "", "1", "B")],
        "opening_stock": [("a", 2, 2)],
        "desk_requests": [
            (request_id, *request, "a") for request_id, request in enumerate(requests)
        ],
    }
    decisions_df = discover_queries()["live_desk_loop"](
        spark, write_warehouse(tmp_path, tables)
    )
    assert [
        row[1:]
        for row in collect_tuples(decisions_df, "request_id", "stock_version", "status")
    ] == [
        *[(-1, "accepted")] * 3,
        *[(0, "out_of_stock"), (0, "accepted"), (1, "accepted"), (2, "out_of_stock")],
    ]


def test_file_streams_read_files_with_old_modification_times(spark, tmp_path):
    for name, age in (("b", timedelta(0)), ("a", timedelta(days=10))):
        write_files(tmp_path / "csv" / name, {"export.csv": "isbn,nb_exemplaires\n1,2"})
        append_parquet(
            spark, schemas.DOCUMENTS_SCHEMA, [("fr", "mot")], tmp_path / "texts" / name
        )
        for path in tmp_path.glob(f"*/{name}/*"):
            os.utime(path, (time.time() - age.total_seconds(),) * 2)
        books_df = files.start_books(
            spark, f"{tmp_path}/csv", f"{tmp_path}/books"
        ).wait()
        counts_df = files.start_word_counts(
            spark, f"{tmp_path}/texts", f"{tmp_path}/counts"
        ).wait()
    assert (
        collect_tuples(books_df, "stock_initial"),
        collect_tuples(counts_df, "count"),
    ) == ([(4,)], [(2,)])


def test_backlog_is_committed_incrementally_and_late_message_raises(spark, tmp_path):
    actions = [
        "pret",
        "pret",
        "retour",
        "pret",
        "retour",
        "retour",
        "pret",
        "retour",
        "retour",
    ]
    backlog = [make_message(2 * seq, action) for seq, action in enumerate(actions)]
    topic = append_parquet(
        spark, schemas.MESSAGES_SCHEMA, backlog[::-1] + backlog[:2], tmp_path / "topic"
    )
    opening_dir = append_parquet(
        spark, schemas.STOCK_SCHEMA, [("a", 1, 1)], tmp_path / "opening"
    )
    output_dir = f"{tmp_path}/out"
    with setting(spark, messages.STEP_MESSAGES, "4"), crashing_writes():
        retry_until_success(
            lambda: live_stock.start_from_table(
                spark, topic, opening_dir, output_dir
            ).wait()
        )
    stock_table = live_stock.get_live_stock_table(spark, output_dir)
    version_dfs = [
        stock_table.read(before=step + 1) for step in sorted(stock_table.upserts)
    ]
    stock_by_step = [
        collect_tuples(df, "stock_actuel", "total_messages") for df in version_dfs
    ]
    assert stock_by_step == [[(1, 3)], [(2, 6)], [(3, 9)]]

    append_parquet(spark, schemas.MESSAGES_SCHEMA, [make_message(5, "pret")], topic)
    with pytest.raises(Exception, match="Movement 5 of a arrived after 16 was applied"):
        live_stock.start_from_table(spark, topic, opening_dir, output_dir).wait()


def test_kafka_record_resent_with_new_offset_is_deduplicated(
    spark, tmp_path, monkeypatch
):
    schema = "key string, value string, headers array<struct<key string, value binary>>, partition int, offset bigint"
    opening_dir = append_parquet(
        spark, schemas.STOCK_SCHEMA, [("a", 9, 9)], tmp_path / "opening"
    )
    broker_dir = f"{tmp_path}/broker"
    loans_df = table(
        spark,
        schemas.MESSAGES_SCHEMA,
        [make_message(1, "pret"), make_message(2, "pret")],
    )
    (desk_first, desk_second), (intake_first, _) = (
        topics.to_kafka_records(loans_df, producer).collect()
        for producer in ("desk", "intake")
    )
    monkeypatch.setattr(
        messages,
        "stream_topic",
        lambda *_: topics.from_kafka_records(
            topics.read_parquet_stream(
                spark, broker_dir, f"{schema}, timestamp timestamp"
            )
        ),
    )
    for offset, batch in (
        (0, [desk_first, desk_first]),
        (2, [desk_first, desk_second, intake_first]),
    ):
        append_parquet(
            spark,
            schema,
            [(*record, 0, offset + index) for index, record in enumerate(batch)],
            broker_dir,
        )
        stock_df = live_stock.start_from_table(
            spark, "kafka://broker.example/loans", opening_dir, f"{tmp_path}/out"
        ).wait()
    assert collect_tuples(stock_df, "stock_actuel") == [(6,)]


def test_partitions_resume_from_their_own_offsets_after_crashes(spark, tmp_path):
    opening_dir = append_parquet(
        spark, schemas.STOCK_SCHEMA, [("a", 9, 9)], tmp_path / "opening"
    )
    loan = make_message(0, "pret")[1:]
    for batch in (
        [(6, 0, 7, *loan), (0, 0, 8)],
        [(6, 0, 7, *loan), (6, 1, 7, *loan), (6, 2, 3, *loan), (0, 1, 8)],
    ):
        topic = append_parquet(spark, schemas.RECORDS_SCHEMA, batch, tmp_path / "topic")
        with crashing_writes():
            start_job = partial(
                partitioned.start_partitioned_stock,
                spark,
                topic,
                opening_dir,
                f"{tmp_path}/out",
            )
            outcomes_df = retry_until_success(lambda: start_job().wait())
    assert collect_tuples(
        outcomes_df, "partition_no", "record_offset", "outcome", "stock_actuel"
    ) == [
        *[(0, 0, "skipped", None), (0, 1, "repeat", None)],
        *[(6, 0, "applied", 8), (6, 1, "repeat", None), (6, 2, "applied", 7)],
    ]
    assert spark.read.parquet(f"{tmp_path}/out/dead_letters").count() == 1


def test_redrive_applies_repairs_exactly_once_despite_crashes_and_stock_job_resumes(
    spark, tmp_path
):
    # Synthetic invalid messages.
    numeric_isbn_message = (
        2,
        "a",
        '{"isbn":7,"action":"pret","quantite":2,"note":1e999}',
        NOON,
    )
    invalid_messages = [
        make_message(1, " PRÊT"),
        numeric_isbn_message,
        make_message(3, "?"),
    ]
    opening_dir = append_parquet(
        spark, schemas.STOCK_SCHEMA, [("a", 9, 9)], tmp_path / "opening"
    )
    live_dir = f"{tmp_path}/live"

    def append_and_run(*new_messages):
        topic = append_parquet(
            spark, schemas.MESSAGES_SCHEMA, new_messages, tmp_path / "topic"
        )
        return collect_tuples(
            live_stock.start_from_table(spark, topic, opening_dir, live_dir).wait(),
            "stock_actuel",
        )

    assert append_and_run(*invalid_messages) == [(9,)]
    with crashing_writes():
        dead_letters_df = retry_until_success(
            lambda: redrive(spark, live_dir, opening_dir)
        )
    assert collect_tuples(dead_letters_df, "seq", "repaired", "stock_actuel") == [
        (1, True, 8),
        (2, True, 6),
        (3, False, None),
    ]
    assert (
        '"note":1e999'
        in spark.read.parquet(f"{live_dir}/redrive/topic")
        .filter("seq = 2")
        .first()
        .msg_value
    )
    assert append_and_run(make_message(4, "pret")) == [(5,)]
    assert collect_tuples(redrive(spark, live_dir, opening_dir)) == collect_tuples(
        dead_letters_df
    ) and append_and_run() == [(5,)]


def test_book_lookup_and_listing_reflect_loan_while_stream_runs(spark, tmp_path):
    catalogue_dir = append_parquet(
        spark,
        HOLDINGS_SCHEMA,
        [(1, "a", "T", "A", "C", "", "1", "B")],
        tmp_path / "catalogue",
    )
    opening_dir = append_parquet(
        spark, schemas.STOCK_SCHEMA, [("a", 1, 1)], tmp_path / "opening"
    )
    output_dir = f"{tmp_path}/out"
    log_dir = append_parquet(spark, schemas.MOVEMENTS_SCHEMA, [], tmp_path / "log")
    requests_dir = append_parquet(
        spark, schemas.DESK_REQUESTS_SCHEMA, [], tmp_path / "requests"
    )
    job = availability.start_book_serving(
        spark,
        log_dir,
        requests_dir,
        catalogue_dir,
        opening_dir,
        output_dir,
        every="100 milliseconds",
    )
    try:
        assert collect_tuples(
            find_book(spark, f"{output_dir}/books", "a", live=output_dir), "disponible"
        ) == [(True,)]
        append_parquet(
            spark,
            schemas.MOVEMENTS_SCHEMA,
            [(1, "a", "pret", "ana", 1, NOON, NOON)],
            log_dir,
        )
        job.catch_up()
        books_dir = f"{output_dir}/books"
        for result_df in (
            find_book(spark, books_dir, "a", live=output_dir),
            list_books(spark, books_dir, live=output_dir),
        ):
            assert collect_tuples(result_df, "stock_actuel", "disponible") == [
                (0, False)
            ]
    finally:
        job.stop()


def test_pending_loan_is_written_once_and_not_read_before_due_date(spark, tmp_path):
    def append_and_run(day_offset):
        loan = (day_offset, "a", "pret", "ana", 1, NOON, NOON + timedelta(day_offset))
        log_dir = append_parquet(
            spark, schemas.MOVEMENTS_SCHEMA, [loan], tmp_path / "log"
        )
        return collect_tuples(
            circulation.start_reminders(spark, log_dir, f"{tmp_path}/out").wait(),
            "loan_seq",
        )

    assert append_and_run(0) == []
    (part_file,) = tmp_path.glob("out/waiting/*/due_day=2026-01-29/part-*")
    original_bytes = part_file.read_bytes()
    part_file.write_text(
        "corrupted by the test, so that reading it would fail the batch"
    )
    assert append_and_run(10) == []
    part_file.write_bytes(original_bytes)
    assert append_and_run(30) == [(0,)]
