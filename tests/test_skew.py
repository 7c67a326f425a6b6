"""Tests that splitting hot keys bounds the work per task without changing results."""

import random
from datetime import datetime, timedelta

import pytest

from shelfstream.operators.ordered import with_row_number, ordered_groups, top_k
from shelfstream.operators.skew import (
    HOT_KEY_ROWS_CONF,
    PARTITION_COLUMN,
    HotKeys,
    explode_range,
    find_hot_keys,
    salted_join,
    n_skew_partitions,
)
from tests.support import assert_same_rows, setting, table, collect_tuples


@pytest.fixture
def lopsided(spark):
    """Return 900,000 skewed rows: a third share one hot key, with very unevenly spaced positions."""
    return spark.range(900_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 10) AS key", "id * id * id AS position"
    )


def test_find_hot_keys_detects_only_skewed_key(lopsided):
    hot_keys = find_hot_keys(lopsided, ["key"])
    assert collect_tuples(
        lopsided.filter(hot_keys.include(["key"])).select("key").distinct()
    ) == [(-1,)]
    assert hot_keys.n_rows == pytest.approx(300_000, rel=0.3)
    assert not find_hot_keys(lopsided, ["position"])


def test_no_hot_keys_when_input_fits_one_task(lopsided):
    assert not find_hot_keys(lopsided.limit(200_000), ["key"])


def test_hot_group_is_split_into_balanced_range_partitions(spark, lopsided):
    groups = ordered_groups(lopsided, ["key"], ["position"])
    partition_sizes = collect_tuples(groups.hot_parts.groupBy(PARTITION_COLUMN).count())
    assert [partition_id for partition_id, _ in partition_sizes] == list(
        range(1, n_skew_partitions(spark) + 1)
    )
    assert max(size for _, size in partition_sizes) < 2 * 300_000 / n_skew_partitions(
        spark
    )
    assert collect_tuples(
        groups.parts.filter("key >= 0").select(PARTITION_COLUMN).distinct()
    ) == [(0,)]
    running_counts_df = groups.earlier(n_before=("sum", "1")).rows.filter("key = -1")
    assert running_counts_df.filter(
        "27 * n_before * n_before * n_before <> position"
    ).isEmpty()


def test_hot_key_partition_count_scales_with_row_count(spark):
    keys_df = spark.range(41)
    hashes = [
        key_hash
        for _, key_hash in collect_tuples(keys_df, "id", "xxhash64(string(id))")
    ]
    hot_keys = HotKeys(dict.fromkeys(hashes, 75_000) | {hashes[0]: 3_000_000})
    with setting(spark, "spark.sql.shuffle.partitions", "8000"):
        replicated_df = hot_keys.replicate(keys_df, ["id"])
    assert collect_tuples(replicated_df.groupBy("id").count()) == [
        (0, 16_384),
        *((key, 512) for key in range(1, 41)),
    ]


def test_salted_join_distributes_hot_key_across_tasks(spark, lopsided):
    lookup_df = lopsided.groupBy("key").count()
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "16"),
        setting(spark, HOT_KEY_ROWS_CONF, "1000"),
    ):
        rows_by_task = (
            salted_join(lopsided, lookup_df, ["key"])
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
        )
        assert (
            max(size for _, size in collect_tuples(rows_by_task.count())) < 900_000 / 8
        )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, split_hot_keys, how):
    skewed_df = table(
        spark,
        "id int, key int",
        list(enumerate([1] * 30 + [None] * 30 + [2] * 30 + [3, 4, 5])),
    )
    lookup_df = table(
        spark,
        "key bigint, name string",
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (9, "e")],
    )
    assert len(find_hot_keys(skewed_df, ["key"]).sizes) == 3
    assert collect_tuples(
        salted_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_tuples(skewed_df.join(lookup_df, "key", how))


def test_running_aggregates_match_python_reference(spark, either_layout):
    rng = random.Random(0)
    rows = [
        (
            rng.choice("aaaabc"),
            datetime(2025, 1, 1) + timedelta(microseconds=rng.randrange(9000)),
            row_id,
            value,
        )
        for row_id, value in enumerate(rng.choices([None, -5, 0, 1, 7], k=300))
    ]
    expected = []
    for row in rows:
        preceding = [
            other[3]
            for other in rows
            if other[0] == row[0] and other[:3] < row[:3] and other[3] is not None
        ]
        expected.append(
            (
                *row,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
            )
        )
    groups = ordered_groups(
        table(spark, "key string, at timestamp_ntz, id int, v int", rows),
        ["key"],
        ["at", "id"],
    )
    assert_same_rows(
        groups.earlier(total=("sum", "v"), low=("min", "v"), high=("max", "v")).rows,
        expected,
    )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_row_numbers_follow_code_point_order_without_gaps(spark, size):
    names = [f"{'aZé～🙂'[number % 5]}{number}" for number in range(size)]
    result_df = with_row_number(
        table(spark, "name string", [(name,) for name in names]), ["name"], "place"
    )
    assert collect_tuples(result_df, "place", "name") == list(
        enumerate(sorted(names), start=1)
    )


def test_top_k_limits_each_group_before_shuffle(lopsided, capsys):
    top_df = top_k(lopsided.filter("key = -1"), ["key"], ["position DESC"], 2)
    top_df.explain()
    assert "Partial" in capsys.readouterr().out
    assert collect_tuples(top_df, "rank_no", "position") == [
        (1, 899_997**3),
        (2, 899_994**3),
    ]


def test_explode_range_emits_all_values_and_drops_empty_ranges(spark):
    ranges_df = table(spark, "low bigint, high bigint", [(5, 25_004), (3, 3), (4, 3)])
    counts_df = explode_range(ranges_df, "low", "high", "n").selectExpr(
        "count(*)", "count(DISTINCT n)", "max(n)"
    )
    assert collect_tuples(counts_df) == [(25_001, 25_001, 25_004)]
