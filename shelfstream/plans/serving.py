"""Point lookups and pagination. Key filters are pushed down to the Parquet scan, and pages avoid a full sort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators.serving import DEFAULT_PAGE_NO, DEFAULT_PAGE_SIZE, get_page
from shelfstream.streaming.live_stock import get_live_stock_table


def find_book(
    spark: SparkSession, books: str, isbn: str, live: str | None = None
) -> DataFrame:
    """Look up a published book by exact ISBN. `live` is the output path of a stock job, which may be running."""
    return _with_live_stock(
        spark.read.parquet(books).filter(F.col("isbn") == isbn), live
    )


def find_stock(spark: SparkSession, live: str, isbn: str) -> DataFrame:
    """Return the live stock job's latest saved counters for this exact ISBN, or no rows if there are none."""
    stock = get_live_stock_table(spark, live).read(
        matching=spark.range(1).select(F.lit(isbn).alias("isbn"))
    )
    return stock.filter(F.col("isbn") == isbn).select(
        "isbn", "stock_initial", "stock_actuel"
    )


def list_books(
    spark: SparkSession,
    books: str,
    page_no: int = DEFAULT_PAGE_NO,
    page_size: int = DEFAULT_PAGE_SIZE,
    live: str | None = None,
) -> DataFrame:
    """Return a page of published books with the total book count on each row, using current stock if `live` is set."""
    return _with_live_stock(
        get_page(spark.read.parquet(books), page_no, page_size), live
    )


def _with_live_stock(books_df: DataFrame, live: str | None) -> DataFrame:
    if live is None:
        return books_df
    stock = get_live_stock_table(books_df.sparkSession, live).read(
        matching=books_df.select("isbn")
    )
    joined = books_df.drop("stock_actuel").join(
        stock.select("isbn", "stock_actuel"), "isbn", "left"
    )
    return (
        joined.fillna(0, "stock_actuel")
        .withColumn("disponible", F.col("stock_actuel") > 0)
        .orderBy("first_seq")
    )
