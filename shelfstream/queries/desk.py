"""Queries for serving books and handling desk requests."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream.operators import serving
from shelfstream.operators.desk import decide_against_snapshot, available_stock
from shelfstream.plans.catalogue import publish_books
from shelfstream.plans.library import run_library
from shelfstream.queries.warehouse import Warehouse
from shelfstream.schemas import BORROW_ROUTE, DESK_REQUESTS_SCHEMA, RETURN_ROUTE
from shelfstream.sources.archives import append_to_inbox, split_by_period
from shelfstream.sources.files import Location
from shelfstream.sources.stored import BatchLog
from shelfstream.streaming import availability, desk
from shelfstream.streaming.runner import RestartedJob


def library_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, validate and report on the delivery, consume the topic, and return the book view."""
    data = Warehouse(spark, folder)
    topic = data.scratch("topic")
    append_to_inbox(data.table("topic_messages"), topic)
    return run_library(spark, data.delivery_folder(), topic, data.scratch()).drop(
        "first_seq"
    )


def book_view_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the book view, with stock from the saved JSON snapshot."""
    data = Warehouse(spark, folder)
    return publish_books(
        spark, data.path("catalogue"), data.snapshot_folder(), data.scratch()
    )


def catalogue_with_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Build the book view, with stock from the opening stock table."""
    data = Warehouse(spark, folder)
    return serving.book_view(data.books(), data.table("opening_stock"))


def book_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Build each book's display card, showing whether it can be borrowed."""
    return serving.display_cards(catalogue_with_stock(spark, folder))


def stock_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each stock request."""
    data = Warehouse(spark, folder)
    return serving.serve_stock_requests(
        data.table("desk_requests"), data.table("opening_stock")
    )


def book_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each single-book request."""
    requests = Warehouse(spark, folder).table("desk_requests")
    return serving.serve_book_requests(requests, catalogue_with_stock(spark, folder))


def books_page(spark: SparkSession, folder: str) -> DataFrame:
    """List the books for each page request."""
    requests = Warehouse(spark, folder).table("desk_requests")
    return serving.page_contents(requests, catalogue_with_stock(spark, folder))


def page_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return pagination metadata for each page request: total, page count and previous/next flags."""
    data = Warehouse(spark, folder)
    return serving.page_summaries(data.table("desk_requests"), data.books())


def borrow_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each borrow request against the catalogue and opening stock, adding a loan event if accepted."""
    data = Warehouse(spark, folder)
    requests = data.table("desk_requests").filter(f"route = '{BORROW_ROUTE}'")
    return decide_against_snapshot(
        requests, available_stock(data.books(), data.table("opening_stock"))
    ).drop("route")


def return_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each return request against the catalogue, adding a return event if accepted."""
    data = Warehouse(spark, folder)
    requests = data.table("desk_requests").filter(f"route = '{RETURN_ROUTE}'")
    return decide_against_snapshot(requests, available_stock(data.books())).drop(
        "route"
    )


def desk_requests_to_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stock after streamed requests are validated against the opening stock, published and applied."""
    data = Warehouse(spark, folder)
    inputs = data.path("catalogue"), data.path("opening_stock")
    return data.replay(
        "desk_requests", "request_id", desk.start_desk_to_stock, *inputs
    ).selectExpr(
        "isbn",
        "stock_initial",
        "stock_actuel",
        "total_loans AS n_loans",
        "total_returns AS n_returns",
    )


def live_desk_loop(
    spark: SparkSession, folder: str, period: str = "month"
) -> DataFrame:
    """Run the desk and stock jobs together and return each request's decision. Stock catches up once per `period`."""
    data = Warehouse(spark, folder)
    inbox = data.scratch("requests")
    request_log = BatchLog(spark, inbox, DESK_REQUESTS_SCHEMA)
    Location(spark, inbox).make_folder()
    inputs = data.path("catalogue"), data.path("opening_stock")
    job = desk.start_desk_loop(
        spark, inbox, *inputs, data.scratch(), every="50 milliseconds"
    )
    try:
        for batch_id, batch in enumerate(
            split_by_period(
                data.table("desk_requests"), "request_id", "received_at", period
            )
        ):
            request_log.append(batch, batch_id)
            job.catch_up()
    finally:
        decisions = job.stop()
    return decisions


def live_book_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Serve each book and page request using the stock from the movement stream as of the request time."""
    data = Warehouse(spark, folder)
    inputs = map(data.path, ("desk_requests", "catalogue", "opening_stock"))
    job = RestartedJob(availability.start_book_serving)
    data.replay("movements", "seq", job.start, *inputs)
    return job.finish()


def stream_live_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each streamed request based on the stock remaining after all earlier requests."""
    data = Warehouse(spark, folder)
    inputs = data.path("catalogue"), data.path("opening_stock")
    return data.replay(
        "desk_requests", "request_id", desk.start_live_admission, *inputs
    )
