"""Batch responses to the library desk's read requests, computed for a whole DataFrame of requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.operators.ordered import with_row_number
from shelfstream.operators.skew import explode_range, find_hot_keys, salted_join
from shelfstream.operators.stock import get_stock_as_of
from shelfstream.schemas import BOOK_ATTRIBUTES, BOOK_ROUTE, PAGE_ROUTE, STOCK_ROUTE
from shelfstream.scratch import materialize

# Placeholders shown on a display card when the title or author is empty.
UNKNOWN_TITLE = "Titre inconnu"
UNKNOWN_AUTHOR = "Inconnu"

# Pagination defaults for requests that omit the page number or size.
DEFAULT_PAGE_NO = 1
DEFAULT_PAGE_SIZE = 10

_VIEW_COLUMNS = (*BOOK_ATTRIBUTES, "stock_initial", "stock_actuel")


def book_view(books: DataFrame, stock: DataFrame) -> DataFrame:
    """Join books to their current stock, defaulting to 0 for books missing from `stock`."""
    return (
        books.join(stock.selectExpr("isbn", "stock_actuel"), "isbn", "left")
        .fillna(0, "stock_actuel")
        .selectExpr("isbn", *_VIEW_COLUMNS, "first_seq")
    )


def display_cards(view: DataFrame) -> DataFrame:
    """Return the display fields and availability flag for each book."""
    return view.selectExpr(
        "isbn",
        f"IF(titre = '', '{UNKNOWN_TITLE}', titre) AS titre",
        f"IF(auteur = '', '{UNKNOWN_AUTHOR}', auteur) AS auteur",
        "stock_actuel",
        "stock_actuel > 0 AS disponible",
    )


def serve_stock_requests(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Look up the stored stock counts for each stock request by exact ISBN match."""
    return _lookup_by_isbn(
        requests, STOCK_ROUTE, stock.selectExpr("isbn", "stock_initial", "stock_actuel")
    )


def serve_book_requests(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Look up the book for each single-book request by exact ISBN match."""
    return _lookup_by_isbn(
        requests, BOOK_ROUTE, view.selectExpr("isbn", *_VIEW_COLUMNS)
    )


def _lookup_by_isbn(requests: DataFrame, route: str, lookup: DataFrame) -> DataFrame:
    route_requests = requests.filter(f"route = '{route}'").selectExpr(
        "request_id", "isbn"
    )
    responses = salted_join(
        route_requests,
        lookup.filter("isbn <> ''").withColumn("found", F.lit(True)),
        ["isbn"],
    )
    return responses.selectExpr(
        "request_id", "isbn", "found IS NOT NULL AS found", *lookup.columns[1:]
    )


def get_page(
    view: DataFrame, page_no: int = DEFAULT_PAGE_NO, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one sorted page of books, with the overall book count as `total`. Pages past the end are empty."""
    if min(page_no, page_size) < 1:
        raise ValueError("Page number and page size start at 1")
    total = view.count()
    offset = (page_no - 1) * page_size
    n_books = min(page_size, total - offset)
    page = (
        view.orderBy("first_seq").offset(offset).limit(n_books)
        if n_books > 0
        else view.limit(0)
    )
    return page.withColumn("total", F.lit(total))


def _page_requests(requests: DataFrame) -> DataFrame:
    return (
        requests.filter(f"route = '{PAGE_ROUTE}'")
        .fillna({"page_no": DEFAULT_PAGE_NO, "page_size": DEFAULT_PAGE_SIZE})
        .selectExpr(
            "request_id",
            "received_at",
            "page_no",
            "page_size",
            "page_no >= 1 AND page_size >= 1 AS is_valid",
            "bigint(page_no) * page_size AS page_end",
        )
    )


def page_contents(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Return the books for each page request, numbered by first appearance in the catalogue."""
    books = materialize(view)
    page_books = _join_page_books(
        requests, with_row_number(books, ["first_seq"], "book_no"), books.count()
    )
    return page_books.selectExpr("request_id", "book_no", "isbn", *_VIEW_COLUMNS)


def _join_page_books(
    requests: DataFrame, numbered_books: DataFrame, n_books: int
) -> DataFrame:
    """Join page requests to books, exploding pages into book numbers to turn a range join into an equi-join."""
    pages = _page_requests(requests).filter("is_valid")
    exploded = explode_range(
        pages, "page_end - page_size + 1", f"least(page_end, {n_books})", "book_no"
    )
    # Every number matches a book. A left join stops Spark broadcasting the exploded rows, whose size it underestimates.
    return salted_join(
        exploded.select("request_id", "received_at", "book_no"),
        numbered_books,
        ["book_no"],
    )


def answer_as_of(requests: DataFrame, view: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the books for each book or page request, with their stock as of the request time.

    `view` holds the stock before any of the `changes`, and both must already be materialized. Requests that match
    no book get `book_no` 0.
    """
    numbered_books = materialize(with_row_number(view, ["first_seq"], "book_no"))
    book_numbers = numbered_books.select("book_no", "isbn")
    book_requests = requests.filter(f"route = '{BOOK_ROUTE}' AND isbn <> ''").select(
        "request_id", "received_at", "isbn"
    )
    page_books = _join_page_books(requests, book_numbers, view.count())
    requested_books = materialize(
        salted_join(book_requests, book_numbers, ["isbn"], "inner").unionByName(
            page_books
        )
    )
    with_stock = get_stock_as_of(requested_books, changes, are_stored=True).rows.filter(
        "request_id IS NOT NULL"
    )
    # `with_stock` has the same join keys, but sampling it would compute the whole timeline.
    hot = find_hot_keys(requested_books.select("request_id", "book_no"), ["book_no"])
    joined = salted_join(
        with_stock.select("request_id", "book_no", "live_stock"),
        numbered_books,
        ["book_no"],
        hot=hot,
    )
    return (
        requests.filter(f"route IN ('{BOOK_ROUTE}', '{PAGE_ROUTE}')")
        .select("request_id", "route")
        .join(
            joined.withColumn("stock_actuel", F.coalesce("live_stock", "stock_actuel")),
            "request_id",
            "left",
        )
        .fillna(0, "book_no")
        .selectExpr(
            "request_id",
            "route",
            "book_no",
            "isbn",
            *_VIEW_COLUMNS,
            "stock_actuel > 0 AS disponible",
        )
    )


def page_summaries(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Return the total book count, page count and previous/next flags for each page request."""
    return (
        _page_requests(requests)
        .withColumn("total", books.selectExpr("count(*)").scalar())
        .selectExpr(
            "request_id",
            "page_no",
            "page_size",
            "is_valid",
            "total",
            "IF(is_valid, (total + page_size - 1) DIV page_size, NULL) AS n_pages",
            "IF(is_valid, page_no > 1, NULL) AS has_prev",
            "IF(is_valid, page_end < total, NULL) AS has_next",
        )
    )
