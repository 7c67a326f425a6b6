"""Accept or reject borrow and return requests, and convert the accepted ones to events.

A request is rejected as `blank_isbn` (returns only), `unknown_isbn` or `out_of_stock` (loans only).
ISBNs entered in the return form are trimmed, whereas a loan's ISBN must match exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.casts import stamp
from shelfstream.functions.text import trimmed
from shelfstream.operators.ordered import ordered_groups
from shelfstream.operators.skew import salted_join
from shelfstream.schemas import BORROW_ROUTE, LOAN, RETURN, RETURN_ROUTE, SHARED_LOGIN

# `on_shelf` is null for an ISBN that is not in the catalogue.
_STATUS_SQL = f"""
    CASE WHEN route = '{RETURN_ROUTE}' AND isbn = '' THEN 'blank_isbn'
         WHEN on_shelf IS NULL THEN 'unknown_isbn'
         WHEN route = '{BORROW_ROUTE}' AND on_shelf <= 0 THEN 'out_of_stock'
         ELSE 'accepted' END
"""


def available_stock(books: DataFrame, stock: DataFrame | None = None) -> DataFrame:
    """Return `(isbn, stock_actuel)` for every book with an ISBN. `stock` is not needed to process returns."""
    isbns = books.filter("isbn <> ''").select("isbn")
    if stock is None:
        return isbns.selectExpr("isbn", "0L AS stock_actuel")
    return isbns.join(stock.selectExpr("isbn", "stock_actuel"), "isbn", "left").fillna(
        0, "stock_actuel"
    )


def filter_desk_requests(requests: DataFrame) -> DataFrame:
    """Keep only borrow and return requests, trimming the ISBN on returns."""
    normalized_isbn = F.when(F.col("route") == RETURN_ROUTE, trimmed("isbn")).otherwise(
        F.col("isbn")
    )
    return (
        requests.filter(f"route IN ('{BORROW_ROUTE}', '{RETURN_ROUTE}')")
        .withColumn("isbn", normalized_isbn)
        .selectExpr("request_id", "received_at", "route", "isbn", "login")
    )


def decide_against_snapshot(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Evaluate requests independently against one `available_stock` snapshot; two readers may get the last copy.

    Accepted requests have their event fields set: `action`, `login`, `quantite` and `event_ts`.
    """
    event_fields = {
        "action": f"IF(route = '{BORROW_ROUTE}', '{LOAN}', '{RETURN}')",
        "login": f"ifnull(login, '{SHARED_LOGIN}')",
        "quantite": "1",
        "event_ts": "received_at",
    }
    event_exprs = (
        f"IF(status = 'accepted', {value}, NULL) AS {name}"
        for name, value in event_fields.items()
    )
    return (
        salted_join(
            filter_desk_requests(requests),
            stock.selectExpr("isbn", "stock_actuel AS on_shelf"),
            ["isbn"],
        )
        .withColumn("status", F.expr(_STATUS_SQL))
        .selectExpr("request_id", "route", "isbn", "status", *event_exprs)
    )


def decide_sequentially(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Evaluate requests in `request_id` order against the running stock balance.

    Uses the closed form from `operators.stock` with one difference: a rejected loan leaves negative
    stock unchanged, so the lower bound stays below 0 until returns have offset the opening deficit.
    """
    lower_bound = "least(opening + returned, 0)"
    return (
        ordered_groups(
            filter_desk_requests(requests).fillna("", "isbn"), ["isbn"], ["request_id"]
        )
        .attach(stock.selectExpr("isbn", "stock_actuel AS opening"))
        .derive(delta=f"IF(route = '{BORROW_ROUTE}', -1, 1)")
        .earlier(net=("sum", "delta"), returned=("sum", "greatest(delta, 0)"))
        .earlier(lift=("max", f"IF(delta < 0, {lower_bound} - (net + delta), NULL)"))
        .derive(
            on_shelf="IF(opening IS NULL, NULL, net + greatest(opening, lift))",
            status=_STATUS_SQL,
            stock_actuel="on_shelf + IF(status = 'accepted', delta, 0)",
        )
        .rows.selectExpr("request_id", "route", "isbn", "status", "stock_actuel")
    )


def decisions_to_messages(decisions: DataFrame) -> DataFrame:
    """Convert accepted decisions from `decide_against_snapshot` to topic messages keyed by ISBN."""
    event = F.struct(
        "isbn", "action", "login", "quantite", stamp("event_ts").alias("timestamp")
    )
    return (
        decisions.filter("status = 'accepted'")
        .withColumn("msg_value", F.to_json(event))
        .selectExpr(
            "request_id AS seq", "isbn AS msg_key", "msg_value", "event_ts AS logged_at"
        )
    )
