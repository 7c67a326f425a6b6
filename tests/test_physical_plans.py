"""Tests for the core queries' physical plans: column pruning, predicate pushdown, few shuffles and no Python UDFs."""

import re

import pytest

from shelfstream.operators.events import dead_letters, decode
from shelfstream.operators.skew import PARTITION_COLUMN
from shelfstream.queries.index import discover_queries
from shelfstream.sources.tables import read_table
from tests.support import setting


@pytest.fixture
def warehouse(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def count_nodes(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("author_totals", 1),
        ("catalogue_consolidate", 1),
        ("book_availability", 2),
        ("book_turnover", 2),
        ("event_validate", 0),
        ("stock_ledger", 2),
        ("stockout_periods", 2),
    ],
)
def test_each_table_is_shuffled_at_most_once(
    spark, warehouse, plan_of, name, n_shuffles
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = plan_of(discover_queries()[name](spark, warehouse))
    assert count_nodes(plan, "Exchange") == n_shuffles
    assert not re.search("Python|Pandas|Arrow|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    "name", ["stock_ledger", "stockout_periods", "peak_copies_out"]
)
def test_movement_log_is_scanned_once_when_hot_keys_are_split(
    spark, unruly, plan_of, split_hot_keys, name
):
    plan = plan_of(discover_queries()[name](spark, unruly))
    assert (
        PARTITION_COLUMN in plan
        and len(re.findall(r"ReadSchema: struct<seq:bigint,isbn", plan)) == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, warehouse, plan_of):
    plan = plan_of(discover_queries()["book_turnover"](spark, warehouse))
    assert "EqualTo(action,pret)" in plan
    assert (
        "struct<row_seq:bigint,isbn:string,categorie:string,nb_exemplaires:string>"
        in plan
    )


def test_raw_lines_are_numbered_without_shuffle_and_split_once(
    spark, warehouse, plan_of
):
    plan = plan_of(
        discover_queries()["catalogue_scan_raw"](spark, warehouse).where(
            "isbn <> '' AND titre <> ''"
        )
    )
    assert count_nodes(plan, "Exchange") == 0
    assert plan.count("regexp_extract_all") == 1


def test_message_json_is_parsed_once(spark, warehouse, plan_of):
    assert (
        plan_of(
            dead_letters(decode(read_table(spark, warehouse, "topic_messages")))
        ).count("parseJson")
        == 1
    )
