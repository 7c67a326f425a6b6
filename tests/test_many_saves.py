"""Tests that snapshots with many small files restore to one file per entry, with unchanged job results."""

import json
from pathlib import Path
from unittest.mock import patch

import pytest

from shelfstream.queries.desk import book_view_publish
from shelfstream.queries.warehouse import Warehouse
from shelfstream.sources import archives, snapshots
from shelfstream.sources.files import file_name, list_input_files
from shelfstream.sources.tables import TABLE_SCHEMAS, get_table_path
from shelfstream.streaming.live_stock import start_from_snapshot
from tests.support import setting, append_parquet, table, collect_tuples, write_files

SNAPSHOT_FILES = [
    (f"{i:04}.json", json.dumps({str(i % 3): {"stock_actuel": i}})) for i in range(3000)
]


def test_restore_creates_no_per_file_directory_or_checksum(spark, tmp_path):
    archives.restore_snapshot(
        table(spark, TABLE_SCHEMAS["stock_files"], SNAPSHOT_FILES[:200]),
        f"{tmp_path}/a b%20c",
    )
    created_paths = list((tmp_path / "a b%20c").rglob("*"))
    assert sorted(
        path.read_text() for path in created_paths if path.is_file()
    ) == sorted(f"{s}\n" for _, s in SNAPSHOT_FILES[:200])
    assert sum(path.is_dir() for path in created_paths) <= 40


@pytest.mark.parametrize("arrow_reaches_it", [True, False])
def test_restore_handles_edge_case_files_on_any_filesystem(
    spark, tmp_path, arrow_reaches_it
):
    # Synthetic edge-case file names and corrupt snapshot files.
    names = ["_a/b *+%41é.json", ".gz", "x.json.gz", None]
    rows = [
        (name, json.dumps({f"é{i}": {}}, ensure_ascii=False))
        for i, name in enumerate(names)
    ]
    rows += [("twice", '{"t": {}}')] * 2 + [("empty", ""), ("null", None)]
    with patch.object(archives, "pyarrow", wraps=archives.pyarrow) as pyarrow_mock:
        pyarrow_mock.fs.FileSystem.from_uri.side_effect = (
            None if arrow_reaches_it else OSError
        )
        archives.restore_snapshot(
            table(spark, TABLE_SCHEMAS["stock_files"], rows), f"{tmp_path}/files"
        )
    stock = snapshots.load_snapshot(
        spark, f"{tmp_path}/files", f"{tmp_path}/unreadable"
    )
    assert collect_tuples(stock, "isbn", "file_name") == [
        (f"é{i}", name or "") for i, name in enumerate(names)
    ]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/unreadable")) == [
        ("empty",),
        ("null",),
        ("twice",),
    ]


def test_live_stock_packs_small_files_into_few_partitions(spark, tmp_path):
    message = (1, "0", json.dumps({"isbn": "0", "action": "pret"}))
    topic = append_parquet(
        spark, TABLE_SCHEMAS["topic_messages"], [message], tmp_path / "topic"
    )
    snapshot_dir = write_files(tmp_path / "saves", dict(SNAPSHOT_FILES))
    partition_counts = []
    original_parse = snapshots._parse_scan

    def parse_spy(files, folder):
        partition_counts.append(files.rdd.getNumPartitions())
        return original_parse(files, folder)

    with patch.object(snapshots, "_parse_scan", parse_spy):
        stock = start_from_snapshot(
            spark, topic, snapshot_dir, f"{tmp_path}/live"
        ).wait()
    assert collect_tuples(stock, "isbn", "stock_actuel") == [
        ("0", 2996),
        ("1", 2998),
        ("2", 2999),
    ]
    assert sum(partition_counts) <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_publish_from_archive_creates_few_directories_and_quarantines_bad_data(
    spark, tmp_path
):
    # Synthetic bad data: a truncated snapshot file and a non-numeric copy count.
    snapshot_files = [*SNAPSHOT_FILES[:200], ("cut.json", '{"1": {')]
    append_parquet(
        spark,
        TABLE_SCHEMAS["stock_files"],
        snapshot_files,
        get_table_path(str(tmp_path), "stock_files"),
    )
    holdings = table(
        spark,
        "row_seq bigint, isbn string, nb_exemplaires string",
        [(1, "1", "4"), (2, "2", "x")],
    )
    catalogue = table(spark, TABLE_SCHEMAS["catalogue"], []).unionByName(
        holdings, allowMissingColumns=True
    )
    catalogue.write.parquet(get_table_path(str(tmp_path), "catalogue"))
    with patch.object(
        Warehouse, "scratch", lambda _, label="output": f"{tmp_path}/{label}"
    ):
        books = book_view_publish(spark, str(tmp_path))
    assert collect_tuples(books, "isbn", "stock_initial", "stock_actuel") == [
        ("1", 4, 199)
    ]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/output/unreadable_files")
    ) == [("cut.json",)]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/output/rejected"), "row_seq"
    ) == [(2,)]
    assert sum(path.is_dir() for path in Path(tmp_path, "stock_files").rglob("*")) <= 40


def test_publish_through_viewfs_creates_no_per_file_directory_or_checksum(
    spark, tmp_path
):
    append_parquet(
        spark,
        TABLE_SCHEMAS["stock_files"],
        SNAPSHOT_FILES[:200],
        get_table_path(str(tmp_path), "stock_files"),
    )
    holding = (1, "1", None, None, None, None, "4", None)
    append_parquet(
        spark,
        TABLE_SCHEMAS["catalogue"],
        [holding],
        get_table_path(str(tmp_path), "catalogue"),
    )
    mount_dir = tmp_path / "mounted"
    mount_conf_key = "fs.viewfs.mounttable.saves.link./shared"
    mount_dir.mkdir()
    spark._jsc.hadoopConfiguration().set(mount_conf_key, mount_dir.as_uri())
    try:
        with patch.object(
            Warehouse,
            "scratch",
            lambda _, label="output": f"viewfs://saves/shared/{label}",
        ):
            books = book_view_publish(spark, str(tmp_path))
        assert collect_tuples(books, "isbn", "stock_initial", "stock_actuel") == [
            ("1", 4, 199)
        ]
    finally:
        spark._jsc.hadoopConfiguration().unset(mount_conf_key)
    created_paths = list((mount_dir / "stock_files").rglob("*"))
    assert sum(path.is_dir() for path in created_paths) <= 40
    assert sorted(
        path.read_text() for path in created_paths if path.is_file()
    ) == sorted(f"{s}\n" for _, s in SNAPSHOT_FILES[:200])


def test_listed_file_names_are_decoded_on_executors(spark, tmp_path, capsys):
    snapshot_files = dict(SNAPSHOT_FILES[:20]) | {"an empty one.json": ""}
    snapshot_dir = write_files(tmp_path / "saves", snapshot_files)
    names = list_input_files(spark.read.load(snapshot_dir, "binaryFile")).select(
        file_name(spark, snapshot_dir, "uri")
    )
    assert collect_tuples(names) == [(name,) for name in snapshot_files]
    names.explain()
    assert "LocalTableScan" not in capsys.readouterr().out


def test_restore_balances_files_across_partitions(spark, tmp_path):
    snapshot_files = table(spark, TABLE_SCHEMAS["stock_files"], SNAPSHOT_FILES)
    with setting(spark, "spark.sql.shuffle.partitions", "20"):
        with patch.object(
            type(snapshot_files), "foreachPartition", autospec=True
        ) as foreach_partition_mock:
            archives.restore_snapshot(snapshot_files, f"{tmp_path}/files")
        partition_ids = foreach_partition_mock.call_args.args[0].selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            n_files for _, n_files in partition_ids.groupBy("task").count().collect()
        ]
    assert (len(partition_sizes), sum(partition_sizes)) == (20, len(SNAPSHOT_FILES))
    assert max(partition_sizes) <= 1.5 * min(partition_sizes)


def test_large_snapshot_file_is_split_across_output_files_without_shuffle(
    spark, tmp_path, capsys
):
    large_json = json.dumps({str(i): {"stock_actuel": 1} for i in range(250_000)})
    snapshot_dir = write_files(
        tmp_path / "saves",
        {"1.json": large_json, "2.json": '{"7": {"stock_actuel": 5}}'},
    )
    with patch.object(
        snapshots, "materialize", wraps=snapshots.materialize
    ) as materialize_spy:
        stock = snapshots.load_snapshot(spark, snapshot_dir, f"{tmp_path}/unreadable")
    assert collect_tuples(stock, "count(*)", "sum(stock_actuel)") == [
        (250_000, 250_004)
    ]
    assert (
        max(spark.read.parquet(file).count() for file in stock.inputFiles()) <= 100_000
    )
    materialize_spy.call_args.args[0].explain()
    assert "Exchange" not in capsys.readouterr().out
