"""Audits for issues masked by the stock rules: overdrafts, stockouts, stale responses and snapshot drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.identity import with_canonical_isbn
from shelfstream.operators.ordered import ordered_groups
from shelfstream.operators.serving import book_view
from shelfstream.operators.skew import salted_join
from shelfstream.operators.stock import (
    apply_summaries,
    first_sendings,
    replay,
    get_stock_as_of,
    build_stock_history,
    summarize_movements,
    with_deltas,
)
from shelfstream.schemas import BORROW_ROUTE
from shelfstream.scratch import materialize


def find_snapshot_drift(
    opening: DataFrame, movements: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return the books whose stock in `snapshot` differs from a replay of the log."""
    finding = """CASE WHEN saved IS NULL THEN 'not_saved' WHEN replayed IS NULL THEN 'not_replayed'
                      ELSE 'differs' END AS finding"""
    return (
        replay(opening, movements)
        .selectExpr("isbn", "stock_actuel AS replayed")
        .join(
            snapshot.selectExpr("isbn", "ifnull(stock_actuel, 0) AS saved"),
            "isbn",
            "full",
        )
        .filter("saved IS DISTINCT FROM replayed")
        .selectExpr("isbn", finding, "replayed", "saved", "saved - replayed AS drift")
    )


def find_resend_drift(opening: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the books whose final stock is wrong because duplicate movements were applied."""
    deduped_stock = replay(
        opening,
        materialize(first_sendings(movements).drop("login", "event_ts", "logged_at")),
    )
    return (
        replay(opening, movements)
        .join(
            deduped_stock.selectExpr("isbn", "stock_actuel AS without_resends"), "isbn"
        )
        .selectExpr(
            "isbn",
            "stock_actuel",
            "without_resends",
            "stock_actuel - without_resends AS drift",
        )
        .filter("drift <> 0")
    )


def replay_by_canonical_isbn(opening: DataFrame, movements: DataFrame) -> DataFrame:
    """Recompute stock with valid ISBNs normalized to their canonical form; other keys are unchanged.

    The log is replayed because per-variant stocks cannot simply be summed: a loan under a rare variant
    with no copies would have been lost to the zero floor.
    """
    raw_isbns = (
        opening.select("isbn").union(movements.select("isbn")).dropna().distinct()
    )
    isbn_map = materialize(
        with_canonical_isbn(raw_isbns).selectExpr(
            "isbn", "ifnull(canonical, isbn) AS book"
        )
    )
    merged_opening = (
        isbn_map.join(opening, "isbn", "left")
        .fillna(0)
        .groupBy(F.expr("book AS isbn"))
        .agg(
            F.expr("count(*) AS n_spellings"),
            F.expr("sum(stock_initial) AS stock_initial"),
            F.expr("sum(stock_actuel) AS stock_actuel"),
        )
    )
    log = salted_join(
        movements.selectExpr("seq", "isbn", "action", "quantite"),
        isbn_map.filter("book <> isbn"),
        ["isbn"],
    )
    normalized_log = materialize(
        log.selectExpr("seq", "ifnull(book, isbn) AS isbn", "action", "quantite")
    )
    return apply_summaries(
        merged_opening, summarize_movements(normalized_log), "left"
    ).selectExpr(*merged_opening.columns)


def compute_peak_demand(books: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each book's peak number of copies on loan, when it was first reached, and the shortfall in copies owned.

    Copies on loan mirror the stock: loans increase the count and returns decrease it, floored at 0.
    """
    peaks = (
        ordered_groups(
            with_deltas(movements.filter("isbn IS NOT NULL")), ["isbn"], ["seq"]
        )
        .earlier(net=("sum", "delta"))
        .earlier(surplus=("max", "net + delta"))
        .derive(copies_out="greatest(surplus, 0) - (net + delta)")
        .rows.filter("delta < 0")
        .groupBy("isbn")
        .agg(
            F.expr("max(copies_out) AS peak_out"),
            F.expr("min_by(logged_at, (-copies_out, seq)) AS peak_at"),
        )
    )
    return (
        books.selectExpr("isbn", "stock_initial AS copies")
        .join(peaks, "isbn", "left")
        .fillna(0, "peak_out")
        .withColumn(
            "copies_short", F.expr("greatest(peak_out - greatest(copies, 0), 0)")
        )
    )


def flag_stock_violations(history: DataFrame) -> DataFrame:
    """Flag `build_stock_history` rows where a loan exceeds the stock or a return raises it above the copies owned."""
    return history.selectExpr(
        "*",
        "delta < 0 AND stock_before + delta < 0 AS is_overdraft",
        "delta > 0 AND stock_actuel > stock_initial AS is_excess_return",
    )


def summarize_overdrafts(opening: DataFrame, movements: DataFrame) -> DataFrame:
    """For each book with a violation, count overdrafts, excess returns and copies not deducted due to the floor."""
    return (
        flag_stock_violations(build_stock_history(opening, movements).rows)
        .filter("is_overdraft OR is_excess_return")
        .groupBy("isbn")
        .agg(
            F.expr("count_if(is_overdraft) AS n_overdrafts"),
            F.expr("sum(stock_actuel - stock_before - delta) AS copies_forgotten"),
            F.expr("count_if(is_excess_return) AS n_excess_returns"),
            F.expr("min(seq) AS first_seq"),
        )
    )


def find_stockouts(opening: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each book's out-of-stock periods, with the number of loans logged during each."""
    return (
        build_stock_history(opening, movements)
        .derive(
            opens="stock_before > 0 AND stock_actuel = 0",
            closes="stock_before <= 0 AND stock_actuel > 0",
        )
        .earlier(last_opened=("max", "IF(opens, seq, NULL)"))
        .derive(
            start_seq="CASE WHEN opens THEN seq WHEN stock_before <= 0 THEN last_opened END"
        )
        .rows.filter("start_seq IS NOT NULL")
        .groupBy("start_seq", "isbn")
        .agg(
            F.expr("max(logged_at) FILTER (WHERE opens) AS started_at"),
            F.expr("max(seq) FILTER (WHERE closes) AS end_seq"),
            F.expr("max(logged_at) FILTER (WHERE closes) AS ended_at"),
            F.expr("count_if(delta < 0 AND NOT opens) AS n_loans_during"),
        )
    )


def compute_daily_category_stock(
    books: DataFrame, opening: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return each category's closing stock and number of available books for every day of the log.

    To avoid a cross join of books and days, each book contributes only the days on which it has
    movements, and the deltas are summed per category. Both windows have at most one row per key and day.
    """
    start_stocks = book_view(books, opening).selectExpr(
        "isbn", "categorie", "stock_actuel AS start"
    )
    book_window = "OVER (PARTITION BY isbn ORDER BY stock_date)"
    daily_deltas = (
        build_stock_history(opening, movements)
        .rows.groupBy("isbn", F.expr("date(logged_at) AS stock_date"))
        .agg(F.expr("max(seq) AS seq"), F.expr("max_by(stock_actuel, seq) AS stock"))
        .join(start_stocks, "isbn")
        .withColumn("closing", F.expr(f"max_by(stock, seq) {book_window}"))
        .withColumn("previous", F.expr(f"ifnull(lag(closing) {book_window}, start)"))
        .groupBy("categorie", "stock_date")
        .agg(
            F.expr("sum(closing - previous) AS more_copies"),
            F.expr("count_if(closing > 0) - count_if(previous > 0) AS more_books"),
        )
    )
    days = movements.selectExpr(
        "sequence(date(min(logged_at)), date(max(logged_at)))"
    ).scalar()
    category_window = "OVER (PARTITION BY categorie ORDER BY stock_date)"
    return (
        start_stocks.groupBy("categorie")
        .agg(F.expr("sum(start) AS copies"), F.expr("count_if(start > 0) AS books"))
        .withColumn("days", days)
        .selectExpr("categorie", "copies", "books", "explode(days) AS stock_date")
        .join(daily_deltas, ["categorie", "stock_date"], "left")
        .selectExpr(
            "categorie",
            "stock_date",
            f"copies + sum(ifnull(more_copies, 0)) {category_window} AS copies_on_shelf",
            f"books + sum(ifnull(more_books, 0)) {category_window} AS n_available",
        )
    )


def audit_stale_admissions(
    requests: DataFrame, opening: DataFrame, movements: DataFrame
) -> DataFrame:
    """Compare each borrow request's decision under the opening snapshot with the actual stock at request time."""
    borrows = requests.filter(f"route = '{BORROW_ROUTE}' AND isbn IS NOT NULL").select(
        "request_id", "isbn", "received_at"
    )
    return (
        get_stock_as_of(borrows, build_stock_history(opening, movements).rows)
        .attach(opening.selectExpr("isbn", "stock_actuel AS start"))
        .derive(
            snapshot_stock="ifnull(start, 0)",
            live_stock="ifnull(live_stock, snapshot_stock)",
            verdict="""CASE WHEN (snapshot_stock > 0) = (live_stock > 0) THEN 'same'
                            WHEN snapshot_stock > 0 THEN 'wrongly_accepted' ELSE 'wrongly_refused' END""",
        )
        .rows.filter("request_id IS NOT NULL")
        .select("request_id", "isbn", "snapshot_stock", "live_stock", "verdict")
    )
