"""Per-book stock levels computed from a log of movements.

A loan decreases the stock, floored at 0, and a return increases it with no upper bound. The floor makes
the result order-dependent: starting from 1 copy, loan-loan-return ends at 1 rather than 0.

This rule is Lindley's recursion ("The theory of queues with a single server", 1952), which has a
closed form. With `net` the running sum of the deltas and `lift` the maximum `-net` after any loan,

    stock = net + max(opening, lift)

Two running aggregates therefore replace a row-by-row loop. Any segment of the log also reduces to two
values, so the partitions of a hot key can be processed independently and then combined in order.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.ordered import OrderedGroups, ordered_groups
from shelfstream.operators.skew import PARTITION_COLUMN
from shelfstream.schemas import LOAN, RETURN
from shelfstream.scratch import materialize

_SHORTFALL_EXPR = "IF(delta < 0, -(net + delta), NULL)"
_MAX_STOCK = 2**63 - 1
_WIDE_DECIMAL_TYPE = "decimal(20, 0)"

# Computes a book's new `applied_seq`. Raises on out-of-order movements, since the floor makes stock order-dependent.
SEQ_ORDER_CHECK_EXPR = """IF(first_seq <= applied_seq,
    raise_error(format_string('Movement %d of %s arrived after %d was applied', first_seq, isbn, applied_seq)),
    last_seq)"""

# Deduplication key: the columns that are identical when a producer resends a movement.
_PAYLOAD_COLUMNS = ("isbn", "action", "login", "quantite", "event_ts")


def with_deltas(movements: DataFrame) -> DataFrame:
    """Clamp `quantite` to at least 1 and add `delta`: negative for a loan, positive for a return, otherwise 0."""
    sign = f"CASE action WHEN '{LOAN}' THEN -1 WHEN '{RETURN}' THEN 1 ELSE 0 END"
    clamped = movements.withColumn("quantite", F.expr("greatest(bigint(quantite), 1)"))
    return clamped.withColumn("delta", F.expr(f"{sign} * quantite"))


def first_sendings(movements: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate movements by payload, including `event_ts`, keeping the earliest. Supports streaming input.

    `dropDuplicates` is not used because it keeps an arbitrary row rather than the first. Any
    `extra_aggs` are computed over each movement and its duplicates.
    """
    return (
        movements.groupBy(
            *_PAYLOAD_COLUMNS,
            F.expr("IF(event_ts IS NULL, seq, NULL) AS never_a_resend"),
        )
        .agg(
            F.expr("min(seq) AS seq"),
            F.expr("min_by(logged_at, seq) AS logged_at"),
            *extra_aggs,
        )
        .selectExpr("seq", "* EXCEPT (seq, never_a_resend)")
    )


def build_stock_history(
    opening: DataFrame, movements: DataFrame, delta_type: str = "bigint"
) -> OrderedGroups:
    """Return each book's movements in order, with `delta`, `stock_before`, `stock_actuel` and `stock_initial`."""
    groups = ordered_groups(_changes(movements, delta_type), ["isbn"], ["seq"])
    running_aggs = (
        groups.part_by_part()
        .earlier(net=("sum", "delta"))
        .earlier(lift=("max", _SHORTFALL_EXPR))
        .parts
    )
    start_expr = "ifnull(opening, 0)"
    if groups.hot:
        running_aggs = running_aggs.join(
            materialize(_compute_prefix_aggregates(groups)),
            ["isbn", PARTITION_COLUMN],
            "left",
        )
        start_expr = f"ifnull(net_before, 0) + greatest({start_expr}, lift_before)"
    return (
        replace(groups, parts=running_aggs)
        .attach(opening.selectExpr("isbn", "stock_initial", "stock_actuel AS opening"))
        .derive(
            stock_initial="ifnull(stock_initial, 0)",
            stock_before=f"net + greatest({start_expr}, lift)",
            stock_actuel="greatest(stock_before + delta, IF(delta < 0, 0, NULL))",
        )
    )


def _changes(movements: DataFrame, delta_type: str) -> DataFrame:
    return with_deltas(movements.filter("isbn IS NOT NULL")).withColumn(
        "delta", F.col("delta").cast(delta_type)
    )


def _compute_prefix_aggregates(groups: OrderedGroups) -> DataFrame:
    """Compute `net` and `lift` over all movements preceding each partition of a hot key."""
    preceding_window = f"OVER (PARTITION BY isbn ORDER BY {PARTITION_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        _summarize_parts(replace(groups, parts=groups.hot_parts))
        .withColumn("net_before", F.expr(f"ifnull(sum(net) {preceding_window}, 0)"))
        .selectExpr(
            "isbn",
            PARTITION_COLUMN,
            "net_before",
            f"max(least_stock - net - net_before) {preceding_window} AS lift_before",
        )
    )


def build_ledger(opening: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the book's stock immediately after each movement."""
    return build_stock_history(opening, movements).rows.selectExpr(
        "seq", "isbn", "delta", "stock_actuel"
    )


def build_message_ledger(opening: DataFrame, messages: DataFrame) -> DataFrame:
    """Return `(seq, isbn, stock_actuel)` after each decoded message, capping stock to avoid bigint overflow."""
    history = build_stock_history(
        opening,
        messages.select("seq", "isbn", "action", "quantite"),
        _WIDE_DECIMAL_TYPE,
    )
    return history.rows.selectExpr(
        "seq", "isbn", f"bigint(least(stock_actuel, {_MAX_STOCK})) AS stock_actuel"
    )


def get_stock_as_of(
    requests: DataFrame, changes: DataFrame, are_stored: bool = False
) -> OrderedGroups:
    """As-of join `requests` `(request_id, isbn, received_at)` to `changes`, adding `live_stock`.

    `live_stock` is the `stock_actuel` of the highest `seq` logged up to `received_at`, or null if there is none.
    The inputs are unioned into one timeline per book to avoid a pairwise join, and the change rows remain in
    the result with a null `request_id`. Splitting hot keys scans the timeline several times, so it is
    materialized first unless `are_stored` indicates that both inputs already are.
    """
    change_events = changes.selectExpr(
        "isbn", "logged_at AS received_at", "struct(seq, stock_actuel) AS change"
    )
    timeline = change_events.unionByName(requests, allowMissingColumns=True)
    if not are_stored:
        timeline = materialize(timeline)
    return (
        ordered_groups(
            timeline,
            ["isbn"],
            ["received_at", "change IS NULL", "ifnull(change.seq, request_id)"],
        )
        .earlier(latest=("max", "change"))
        .derive(live_stock="latest.stock_actuel")
    )


def summarize_movements(
    movements: DataFrame, keys: Sequence[str] = ("isbn",)
) -> DataFrame:
    """Aggregate the log to one row per book, from which `apply_summaries` computes the final stock.

    For any opening stock `s`, the final stock is `greatest(s + net, least_stock)`. Both columns are
    wide decimals, so client-supplied quantities cannot overflow them.
    """
    groups = ordered_groups(_changes(movements, _WIDE_DECIMAL_TYPE), keys, ["seq"])
    return (
        merge_summaries(_summarize_parts(groups), keys)
        if groups.hot
        else _summarize_parts(groups)
    )


def merge_summaries(summaries: DataFrame, keys: Sequence[str] = ("isbn",)) -> DataFrame:
    """Merge the summaries of consecutive log segments into one summary per key."""
    net_after_expr = (
        f"sum(net) OVER (PARTITION BY {', '.join(keys)} ORDER BY first_seq DESC) - net"
    )
    return (
        summaries.withColumn("net_after", F.expr(net_after_expr))
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"sum({column}) AS {column}")
                for column in ("n_movements", "n_loans", "n_returns")
            ),
            F.expr("min(first_seq) AS first_seq"),
            F.expr("max(last_seq) AS last_seq"),
            F.expr("sum(net) AS net"),
            F.expr("max(least_stock + net_after) AS least_stock"),
        )
    )


def _summarize_parts(groups: OrderedGroups) -> DataFrame:
    partitions = groups.part_by_part()
    return (
        partitions.earlier(net=("sum", "delta"))
        .parts.groupBy(*partitions.keys)
        .agg(
            F.expr("count(*) AS n_movements"),
            F.expr("count_if(delta < 0) AS n_loans"),
            F.expr("count_if(delta > 0) AS n_returns"),
            F.expr("min(seq) AS first_seq"),
            F.expr("max(seq) AS last_seq"),
            F.expr("sum(delta) AS net"),
            F.expr(f"sum(delta) + max({_SHORTFALL_EXPR}) AS least_stock"),
        )
    )


def apply_summaries(
    stock: DataFrame, summaries: DataFrame, how: str = "right"
) -> DataFrame:
    """Apply the summarized movements to `stock_actuel`, keeping the previous value as `stock_before`.

    `how` is the join type from `stock` to `summaries`; the default returns only books with movements.
    Books missing from `stock` start at 0. Stock that exceeds the bigint range is capped at the maximum and
    flagged as `overflowed`.
    """
    stock_after = F.expr("greatest(stock_before + ifnull(net, 0), least_stock)")
    return (
        stock.join(summaries, "isbn", how)
        .withColumn("stock_before", F.expr("ifnull(stock_actuel, 0)"))
        .withColumn(
            "stock_actuel", F.least(stock_after, F.lit(_MAX_STOCK)).cast("bigint")
        )
        .withColumn("overflowed", stock_after > _MAX_STOCK)
    )


def replay(opening: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the stock after the full log. Books found only in the log are flagged `registered` with 0 copies owned."""
    known_books = opening.withColumn("known", F.lit(True))
    return apply_summaries(
        known_books, summarize_movements(movements), "full"
    ).selectExpr(
        "isbn",
        "ifnull(stock_initial, 0) AS stock_initial",
        "stock_actuel",
        "known IS NULL AS registered",
    )


def add_unknown_isbns(stock: DataFrame, movements: DataFrame) -> DataFrame:
    """Add a zero-stock row for each logged ISBN that is missing from `stock`, regardless of action."""
    logged_isbns = movements.filter("isbn IS NOT NULL").select("isbn").distinct()
    return stock.join(logged_isbns, "isbn", "full").fillna(
        0, ["stock_initial", "stock_actuel"]
    )


def find_availability_changes(history: DataFrame) -> DataFrame:
    """Return the `build_stock_history` rows where a book goes out of stock or comes back in stock."""
    alert_expr = "IF(stock_before > 0, 'out_of_stock', 'back_in_stock') AS alert"
    changes = history.filter("(stock_before > 0) <> (stock_actuel > 0)")
    return changes.selectExpr("seq", "isbn", "logged_at", alert_expr, "stock_actuel")


def compute_rebase_upserts(current_stock: DataFrame, books: DataFrame) -> DataFrame:
    """Return the upserts that align `current_stock` with the catalogue's copy counts, preserving outstanding loans.

    `change` records a row's latest status: `inserted`, `adjusted`, `orphan` (not in the catalogue, but
    retained) or `unchanged`. Rows that need no update are omitted, so the merge is idempotent.
    """
    totals = books.filter("isbn <> ''").selectExpr("isbn", "stock_initial AS total")
    change = """CASE WHEN stock_initial IS NULL THEN 'inserted' WHEN total IS NULL THEN 'orphan'
                     WHEN total = stock_initial THEN 'unchanged' ELSE 'adjusted' END"""
    new_stock = """CASE change WHEN 'inserted' THEN total
                              WHEN 'adjusted' THEN greatest(stock_actuel + total - stock_initial, 0)
                              ELSE stock_actuel END AS stock_actuel"""
    return (
        current_stock.join(totals, "isbn", "full")
        .filter(
            "IF(change = 'orphan', total IS NOT NULL, total IS DISTINCT FROM stock_initial)"
        )
        .withColumn("change", F.expr(change))
        .selectExpr(
            "isbn", "ifnull(total, stock_initial) AS stock_initial", new_stock, "change"
        )
    )
