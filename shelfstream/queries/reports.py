"""Reporting queries over the holdings."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream.operators import holdings
from shelfstream.operators.identity import totals_by_canonical_author
from shelfstream.plans import reports
from shelfstream.plans.catalogue import sketch_branches
from shelfstream.queries.warehouse import Warehouse


def catalogue_batch_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the category, author, year and opening stock reports from the delivered CSV files."""
    data = Warehouse(spark, folder)
    return reports.batch_reports(spark, data.delivery_folder(), data.scratch())


def category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the Parquet report of distinct books and total copies per category."""
    data = Warehouse(spark, folder)
    return reports.refresh_categories(spark, data.path("catalogue"), data.scratch())


def author_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum copies per author across all branches."""
    return holdings.author_totals(Warehouse(spark, folder).holdings())


def merged_author_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum copies per author, grouping name variants under the canonical name."""
    return totals_by_canonical_author(Warehouse(spark, folder).table("catalogue"))


def top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three authors by copy count."""
    return holdings.top_authors(Warehouse(spark, folder).holdings())


def top_authors_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Write the author report as CSV and serve the statistics page from that file."""
    data = Warehouse(spark, folder)
    output = data.scratch()
    reports.refresh_authors(spark, data.path("catalogue"), output)
    return reports.serve_top_authors(spark, output)


def books_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the CSV report of distinct books per publication year."""
    data = Warehouse(spark, folder)
    return reports.refresh_years(spark, data.path("catalogue"), data.scratch())


def initial_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the JSON snapshot of opening stock per ISBN."""
    data = Warehouse(spark, folder)
    return reports.refresh_opening_stock(spark, data.path("catalogue"), data.scratch())


def holdings_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate books and copies by branch, category and year, with all subtotals."""
    return holdings.cube(Warehouse(spark, folder).holdings())


def branch_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the collection overlap between each pair of branches."""
    return holdings.branch_overlap(Warehouse(spark, folder).table("catalogue"))


def approx_catalogue_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct books per branch, category and year from stored sketches."""
    data = Warehouse(spark, folder)
    return sketch_branches(spark, data.path("catalogue"), data.scratch())
