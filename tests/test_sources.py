import json
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from shelfstream import schemas
from shelfstream.scratch import (
    materialize,
    release_scratch_tables,
    new_scratch_path,
    short_lived_scratch,
)
from shelfstream.sources import archives, snapshots, topics
from shelfstream.sources.deliveries import read_delivery
from shelfstream.sources.reports import write_csv_report, write_table
from shelfstream.sources.stored import KEY_BUCKETS, BatchLog, KeyedTable
from shelfstream.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_data_files,
    setting,
    table,
    collect_tuples,
    write_files,
)

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_read_delivery_numbers_lines_across_splits_directories_and_line_endings(
    spark, tmp_path
):
    long_file_lines = [
        f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3001)
    ]
    files = {
        "a b+c%.csv": "\n".join(long_file_lines),
        "x/same.csv": "﻿h\r\n\r\nin\rside\r\n",
        "y/same.csv": "h\n",
    }
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        lines_df = read_delivery(spark, write_files(tmp_path, files))
    expected = [
        ("a b+c%.csv", line_no, line)
        for line_no, line in enumerate(long_file_lines, start=1)
    ]
    expected += [
        ("x/same.csv", 1, "h"),
        ("x/same.csv", 2, ""),
        ("x/same.csv", 3, "in\rside"),
        ("y/same.csv", 1, "h"),
    ]
    assert_same_rows(lines_df.drop("row_seq"), expected)
    records = [line for _, line_no, line in expected if line_no > 1 and line]
    assert collect_tuples(lines_df.dropna(), "row_seq", "line") == list(
        enumerate(records, start=1)
    )
    assert collect_tuples(read_delivery(spark, f"{tmp_path}/y/same.csv")) == [
        ("same.csv", 1, "h", None)
    ]


def test_delivery_restored_in_chunks_round_trips(spark, data_dir, tmp_path):
    lines_df = read_table(spark, str(data_dir / "sf0.001"), "catalogue_lines")
    lines_df = lines_df.union(
        table(
            spark,
            lines_df.schema.toDDL(),
            [("marks.csv", 1, "\ufeffisbn"), ("marks.csv", 2, "1\r")],
        )
    )
    archives.restore_delivery(lines_df, str(tmp_path), lines_per_piece=40)
    assert collect_tuples(
        read_delivery(spark, str(tmp_path)).drop("row_seq")
    ) == collect_tuples(lines_df)


def test_snapshot_restored_as_partitions_preserves_file_names(spark, unruly, tmp_path):
    files_df = read_table(spark, unruly, "stock_files")
    archives.restore_snapshot(files_df, f"{tmp_path}/files")
    restored_df = snapshots.read_snapshot(spark, f"{tmp_path}/files")
    assert collect_tuples(restored_df) == collect_tuples(
        snapshots.snapshot_stock(snapshots.parse_snapshot_files(files_df))
    )


def test_write_snapshot_shards_json_objects_by_isbn(spark, tmp_path):
    stock_rows = [(f"{number:03}", number, None) for number in range(60)] + [
        (' "é\\\t', -1, 2**62)
    ]
    snapshots.write_snapshot(
        table(spark, schemas.STOCK_SCHEMA, stock_rows), str(tmp_path), isbns_per_file=10
    )
    shards = [json.loads(text) for text in read_data_files(tmp_path)]
    assert len(shards) == 7
    entries = [
        (isbn, entry["stock_initial"], entry["stock_actuel"])
        for shard in shards
        for isbn, entry in shard.items()
    ]
    assert sorted(entries) == sorted(stock_rows)


def test_load_snapshot_skips_and_reports_corrupt_files(spark, tmp_path):
    # Simulate interrupted snapshot writes.
    files = {
        "1.json": '{"a": {"stock_actuel": 1}}',
        "2.json": '{"a": {"stock_actuel": 2}, "b": {',
        "3.json": "",
    }
    stock_df = snapshots.load_snapshot(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/unreadable"
    )
    assert collect_tuples(stock_df) == [("a", None, 1, "1.json")]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/unreadable")) == [
        ("2.json",),
        ("3.json",),
    ]


def test_read_snapshot_handles_file_exceeding_variant_size_limit(spark, tmp_path):
    content = json.dumps(
        {
            str(number): {"stock_actuel": number, "note": "x" * 2**16}
            for number in range(2100)
        }
    )
    assert len(content) > 128 * 2**20
    stock_df = snapshots.read_snapshot(
        spark, write_files(tmp_path, {"large.json": content})
    )
    assert collect_tuples(stock_df, "count(*)", "sum(stock_actuel)") == [
        (2100, sum(range(2100)))
    ]


def test_snapshot_must_be_single_strict_json_object(spark):
    # Synthetic examples of corrupt snapshots.
    invalid_json = [
        '{"a":{},"a":{}}',
        '{"a":{"x":1,"x":2}}',
        "{'a':{}}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":{},}',
    ]
    invalid_json += ["{},{}", "{} x"]
    invalid_json += ["[]", "[{}]", "null", "7", '"{}"', " ", '{"a":{"stock_actuel":1}']
    files_df = table(
        spark,
        "file_name string, content string",
        [(text, text) for text in [*invalid_json, "{}", '{"a":null}']],
    )
    assert collect_tuples(
        snapshots.parse_snapshot_files(files_df).filter("is_readable"), "file_name"
    ) == [('{"a":null}',), ("{}",)]


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    stock_df = table(spark, schemas.STOCK_SCHEMA, [("a", 2, 1)])
    snapshot_dir = f"{tmp_path}/snapshot"
    snapshots.write_snapshot(stock_df, snapshot_dir)
    with pytest.raises(Exception, match="NULL_MAP_KEY"):
        snapshots.write_snapshot(
            table(spark, schemas.STOCK_SCHEMA, [(None, 0, 0)]), snapshot_dir
        )
    assert collect_tuples(
        snapshots.read_snapshot(spark, snapshot_dir).drop("file_name")
    ) == [("a", 2, 1)]
    assert [path.name for path in tmp_path.iterdir()] == ["snapshot"]


def test_csv_report_preserves_special_characters(spark, tmp_path):
    names = [
        None,
        "key",
        " padded\t",
        'Roy, "A."',
        "back\\",
        "two\nlines",
        "two\r\nlines",
        "#é ",
        '"',
    ]
    rows = [(name, number) for number, name in enumerate(names)] + [(None, None)]
    assert_same_rows(
        write_csv_report(
            table(spark, KEY_VALUE_SCHEMA, rows), str(tmp_path), ["value"]
        ),
        rows,
    )


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), write_files(tmp_path, {"notes.txt": "keep"}))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_batch_log_append_is_idempotent_and_atomic(spark, tmp_path):
    BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
        table(spark, KEY_VALUE_SCHEMA, [("a", 1)]), 0
    )
    batch_log = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    batch_log.append(table(spark, KEY_VALUE_SCHEMA, [("a", 99)]), 0)
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "'b' AS key", "IF(id = 3, raise_error('lost'), id) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        batch_log.append(failing_df, 1)
    assert collect_tuples(batch_log.read()) == [("a", 1)]
    assert collect_tuples(spark.read.parquet(str(tmp_path))) == [("a", 1, 0)]


def test_keyed_table_reads_are_consistent_across_compaction(spark, tmp_path):
    totals = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2
    )
    assert (totals.version, collect_tuples(totals.read())) == (None, [])
    totals.initialize(table(spark, KEY_VALUE_SCHEMA, [("idle", 5), (None, 10)]))
    for batch_id in (0, 1, 1, 2):
        totals.add(
            table(spark, KEY_VALUE_SCHEMA, [(None, 1), (f"new{batch_id}", 1)]), batch_id
        )

    reopened = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert collect_tuples(reopened.read()) == [
        (None, 13),
        ("idle", 5),
        ("new0", 1),
        ("new1", 1),
        ("new2", 1),
    ]
    assert collect_tuples(reopened.read(before=1)) == [
        (None, 11),
        ("idle", 5),
        ("new0", 1),
    ]
    assert {tuple(path.split("/")[-3:-1]) for path in reopened.read().inputFiles()} == {
        ("full", "batch=1"),
        ("changes", "batch=2"),
    }


def test_keyed_table_lookup_prunes_other_buckets(spark, tmp_path):
    with setting(spark, KEY_BUCKETS, "8"):
        initial_df = table(spark, KEY_VALUE_SCHEMA, [(str(n), n) for n in range(99)])
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).initialize(
            initial_df
        )
    totals = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    increment_df = table(spark, KEY_VALUE_SCHEMA, [("7", 1)])
    totals.add(increment_df, 0)
    (updated_bucket,) = tmp_path.glob("changes*/*/key_bucket=*")
    other_bucket_files = [
        path
        for path in tmp_path.glob("full*/*/*/part-*")
        if path.parent.name != updated_bucket.name
    ]
    for path in other_bucket_files:
        path.write_text("corrupted by the test, so that reading it would fail")
    assert len(other_bucket_files) == 7 and collect_tuples(
        totals.read(matching=increment_df.select("key"))
    ) == [("7", 8)]


def test_kafka_records_convert_to_and_from_messages(spark):
    logged_at = datetime(2026, 3, 29, 2, 30, tzinfo=timezone.utc)
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    schema += ", headers array<struct<key string, value binary>>"
    key = "é".encode()
    records = [
        (key, b"second", 0, 8, logged_at),
        (key, b"first", 0, 7, logged_at),
        (None, b"x", 1, 7, logged_at),
    ]
    messages_df = topics.from_kafka_records(table(spark, schema, records))
    assert collect_tuples(messages_df, "count(DISTINCT seq)", "max(logged_at)") == [
        (3, datetime(2026, 3, 29, 2, 30))
    ]
    producer_records = topics.to_kafka_records(messages_df, "desk").collect()
    assert [row.value for row in producer_records if row.key == "é"] == [
        "first",
        "second",
    ]
    options = topics.build_kafka_options(
        "kafka://one.example:9092,two.example:9092/loans", "subscribe"
    )
    assert options == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "loans",
    }


def test_scratch_tables_use_checkpoint_dir_and_release_rejects_other_tables(
    spark, unruly
):
    scratch_df = materialize(spark.range(3).withColumn("twice", F.col("id") * 2))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in scratch_df.inputFiles()
    )
    release_scratch_tables(scratch_df)
    with pytest.raises(KeyError):
        release_scratch_tables(read_table(spark, unruly, "catalogue"))


def test_short_lived_scratch_deletes_only_tables_created_in_scope(spark):
    def get_input_paths(df):
        return [Path(urlsplit(uri).path) for uri in df.inputFiles()]

    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        scoped_paths = get_input_paths(materialize(outer_df))
        assert scoped_paths and all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
