"""Stock levels under the desk's strict rule: a loan that exceeds the available stock is refused in full.

Unlike the zero floor in `operators.stock`, this rule has no closed form, because a lower starting stock can
end higher by refusing a large loan. However, stock is a running sum up to a book's first refusal, and refusing
single-copy loans is equivalent to a floor. Only books with a multi-copy loan at or after their first refusal
therefore need a sequential replay, and only from that refusal onwards.

The partitions of a hot key are replayed in parallel from estimated starting stocks. Chaining the results refines
the estimates, and only partitions whose estimate changed are replayed again. Each iteration corrects the first
wrong estimate, so the result is exact. Replays from different stocks converge quickly, so a few iterations
usually suffice.
"""

from collections.abc import Iterator
from dataclasses import replace

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.ordered import OrderedGroups, ordered_groups
from shelfstream.operators.skew import PARTITION_COLUMN, salted_join
from shelfstream.operators.stock import with_deltas
from shelfstream.scratch import materialize, release_scratch_tables

_REPLAY_KEYS = ["isbn", PARTITION_COLUMN, "start"]
_REFUSAL_COLUMNS = ("n_refused", "copies_refused")


def replay_strict(opening: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each book's final stock and its counts of granted and refused loans."""
    deltas = with_deltas(movements.where("isbn IS NOT NULL")).selectExpr(
        "isbn", "seq", "delta"
    )
    start_stocks = opening.selectExpr("isbn", "stock_actuel AS opening")
    is_overdraft = "delta < 0 AND opening + net + delta < 0"
    book_stats = materialize(
        ordered_groups(deltas, ["isbn"], ["seq"])
        .attach(start_stocks)
        .derive(opening="ifnull(opening, 0)")
        .earlier(net=("sum", "delta"), returned=("sum", "greatest(delta, 0)"))
        .rows.groupBy("isbn")
        .agg(
            F.expr("sum(delta) AS net_asked"),
            F.expr("count_if(delta < 0) AS n_loans"),
            F.expr(f"min(seq) FILTER (WHERE {is_overdraft}) AS first_refusal"),
            F.expr(
                f"min_by(opening + net, seq) FILTER (WHERE {is_overdraft}) AS stock_then"
            ),
            F.expr("max(seq) FILTER (WHERE delta < -1) AS last_large_loan"),
            F.expr(
                "max(least(opening + returned, 0) - (opening + net + delta)) FILTER (WHERE delta < 0) AS lift"
            ),
        )
    )
    replay_books = book_stats.where("last_large_loan >= first_refusal")
    replay_deltas = materialize(
        salted_join(
            deltas,
            replay_books.selectExpr("isbn", "first_refusal", "stock_then AS opening"),
            ["isbn"],
            "inner",
        )
        .where("seq >= first_refusal")
        .drop("first_refusal")
    )
    refusal_exprs = {
        column: F.expr(f"ifnull({column}, greatest(lift, 0))")
        for column in _REFUSAL_COLUMNS
    }
    return (
        book_stats.join(_count_refusals_by_replay(replay_deltas), "isbn", "left")
        .withColumns(refusal_exprs)
        .join(start_stocks, "isbn", "full")
        .fillna(0)
        .selectExpr(
            "isbn",
            "opening + net_asked + copies_refused AS stock_actuel",
            "n_loans - n_refused AS n_granted",
            *_REFUSAL_COLUMNS,
        )
    )


def _count_refusals_by_replay(deltas: DataFrame) -> DataFrame:
    books = ordered_groups(deltas, ["isbn"], ["seq"])
    replays = _walk(books.derive(start="opening"))
    if books.hot:
        replays = materialize(replays)
        replays = replays.where(f"{PARTITION_COLUMN} = 0").unionByName(
            _replay_until_converged(books, replays.where(f"{PARTITION_COLUMN} > 0"))
        )
    return replays.groupBy("isbn").agg(
        *(F.sum(column).alias(column) for column in _REFUSAL_COLUMNS)
    )


def _walk(books: OrderedGroups) -> DataFrame:
    """Replay each partition's movements in order from its `start` stock and return the totals."""

    def flag_refusals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, stock = None, 0
        for batch in batches:
            refusals = []
            columns = (
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in (*_REPLAY_KEYS, "delta")
            )
            for isbn, partition, start, delta in zip(*columns):
                if (isbn, partition) != current_key:
                    current_key, stock = (isbn, partition), start
                refused = delta < 0 and stock + delta < 0
                stock += 0 if refused else delta
                refusals.append(refused)
            yield batch.append_column("refused", pa.array(refusals, pa.bool_()))

    sorted_rows = books.sorted_parts()
    return (
        sorted_rows.mapInArrow(
            flag_refusals, f"{sorted_rows.schema.toNullable().toDDL()}, refused boolean"
        )
        .groupBy(*_REPLAY_KEYS, "opening")
        .agg(
            F.expr("sum(IF(refused, 0, delta)) AS net"),
            F.expr("count_if(refused) AS n_refused"),
            F.expr("sum(IF(refused, -delta, 0)) AS copies_refused"),
        )
    )


def _replay_until_converged(books: OrderedGroups, replays: DataFrame) -> DataFrame:
    """Replay partitions until each starts at the previous partition's ending stock, and return those replays."""
    hot_partitions = materialize(books.hot_parts)
    replays = materialize(replays)
    while True:
        start_stocks = materialize(_estimate_start_stocks(replays))
        pending = start_stocks.join(replays, _REPLAY_KEYS, "anti")
        if pending.isEmpty():
            release_scratch_tables(hot_partitions)
            return replays.join(start_stocks, _REPLAY_KEYS, "semi")
        pending_groups = replace(
            books, parts=hot_partitions.join(pending, ["isbn", PARTITION_COLUMN])
        )
        updated_replays = materialize(replays.unionByName(_walk(pending_groups)))
        release_scratch_tables(start_stocks, replays)
        replays = updated_replays


def _estimate_start_stocks(replays: DataFrame) -> DataFrame:
    """Estimate each partition's starting stock. Each book has only a few rows per partition in `replays`."""

    def propagate_stock(book_replays: pd.DataFrame) -> pd.DataFrame:
        stock = book_replays["opening"].iloc[0]
        start_stocks = []
        for partition, candidates in book_replays.groupby(PARTITION_COLUMN):
            nearest = candidates.loc[(candidates["start"] - stock).abs().idxmin()]
            start_stocks.append((nearest["isbn"], partition, stock))
            # A replay that ran out of stock is largely independent of its starting stock. Both terms
            # are exact or have no effect when the replay started from exactly this stock.
            end_if_all_granted = stock + nearest["net"] - nearest["copies_refused"]
            end_stock = nearest["start"] + nearest["net"]
            stock = max(
                end_if_all_granted,
                end_stock if nearest["n_refused"] else min(end_stock, 0),
            )
        return pd.DataFrame(start_stocks, columns=_REPLAY_KEYS)

    return replays.groupBy("isbn").applyInPandas(
        propagate_stock, replays.select(*_REPLAY_KEYS).schema
    )
