"""Tests for computing stock from a partitioned topic: edge-case records and avoiding recomputation."""

import json
from datetime import datetime

from shelfstream import schemas
from shelfstream.operators.events import mark_repeats
from shelfstream.sources.stored import BatchLog
from shelfstream.streaming import partitioned
from shelfstream.streaming.live_stock import get_live_stock_table
from tests.support import append_parquet, collect_tuples

NOON = datetime(2026, 1, 1, 12)
LOAN_MESSAGE = ("a", json.dumps({"isbn": "a", "action": "pret"}), NOON)


def run(spark, base_dir, records):
    topic_path = append_parquet(
        spark, schemas.RECORDS_SCHEMA, records, base_dir / "topic"
    )
    opening_stock_path = append_parquet(
        spark, schemas.STOCK_SCHEMA, [("a", 9, 9)], base_dir / "opening"
    )
    return partitioned.start_partitioned_stock(
        spark, topic_path, opening_stock_path, f"{base_dir}/out"
    ).wait()


def test_deduplication_uses_cached_rows_without_payloads(spark, tmp_path, monkeypatch):
    calls = []

    def mark_repeats_spy(messages, *args):
        calls.append((messages.is_cached, collect_tuples(messages, "msg_value")))
        return mark_repeats(messages, *args)

    monkeypatch.setattr(partitioned, "mark_repeats", mark_repeats_spy)
    assert collect_tuples(
        run(spark, tmp_path, [(6, 0, 1, *LOAN_MESSAGE)] * 2), "outcome", "stock_actuel"
    ) == [("applied", 8)]
    assert calls == [(True, [(None,)])]


def test_outcome_and_stock_writes_do_not_rescan_stock_table(
    spark, tmp_path, monkeypatch
):
    scanned_paths = []
    original_append = BatchLog.append

    def append_spy(log, rows, batch):
        scanned_paths.extend(
            path for path in rows.inputFiles() if "/out/stock/" in path
        )
        original_append(log, rows, batch)

    monkeypatch.setattr(BatchLog, "append", append_spy)
    run(spark, tmp_path, [(6, 0, 1, *LOAN_MESSAGE)])
    assert collect_tuples(
        get_live_stock_table(spark, f"{tmp_path}/out").read(), "stock_actuel"
    ) == [(8,)]
    assert scanned_paths == []


def test_handles_nulls_duplicates_and_dead_letters(spark, tmp_path, either_layout):
    # Synthetic invalid messages.
    truncated = ("k", '{"isbn":', NOON)
    missing_action = ("", '{"isbn":""}', NOON)
    records = [
        *[(6, 0, 1, *LOAN_MESSAGE)] * 2,
        *[
            (6, 1, 1, *LOAN_MESSAGE),
            (6, 2, None, *LOAN_MESSAGE),
            (6, 3, None, *LOAN_MESSAGE),
            (6, None, 2, *LOAN_MESSAGE),
        ],
        *[
            (0, 0, 3, *truncated),
            (0, 1, 3, *truncated),
            (0, 2, 4),
            (0, 3, 5, *missing_action),
        ],
    ]
    assert collect_tuples(run(spark, tmp_path, records)) == [
        *[
            (0, 0, 3, None, "skipped", None),
            (0, 1, 3, None, "repeat", None),
            (0, 2, 4, None, "skipped", None),
        ],
        *[
            (0, 3, 5, "", "applied", 0),
            (6, 0, 1, "a", "applied", 8),
            (6, 1, 1, "a", "repeat", None),
        ],
        *[(6, 2, None, "a", "applied", 7), (6, 3, None, "a", "applied", 6)],
    ]
    dead_letters = collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/dead_letters"),
        "msg_key",
        "raw",
        "logged_at",
        "reason",
    )
    assert dead_letters == [(None, None, None, "malformed"), (*truncated, "malformed")]
    stock = get_live_stock_table(spark, f"{tmp_path}/out").read()
    assert collect_tuples(stock, "isbn", "stock_actuel", "total_messages") == [
        ("", 0, 1),
        ("a", 6, 3),
    ]
