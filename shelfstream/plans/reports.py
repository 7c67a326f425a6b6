"""Jobs for the four catalogue outputs: categories, top authors, years and the opening stock.

The outputs share one directory. They can be written together from a delivery or refreshed individually
from the ingested table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstream.operators import holdings as reports
from shelfstream.operators.catalogue import typed_holdings
from shelfstream.operators.delivery import bind_by_position
from shelfstream.scratch import short_lived_scratch
from shelfstream.sources.deliveries import read_records
from shelfstream.sources.reports import read_csv_report, write_csv_report, write_table
from shelfstream.sources.snapshots import read_snapshot, write_snapshot

CATEGORIES_DIR = "categories"
AUTHORS_DIR = "top_authors"
YEARS_DIR = "years"
OPENING_STOCK_DIR = "opening_stock"

_AUTHORS_SCHEMA = "auteur string, total_exemplaires bigint"
_YEARS_SCHEMA = "annee string, nb_livres_distincts bigint"


def batch_reports(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """Write all reports and the opening snapshot from CSV files, and return their union."""
    with short_lived_scratch(spark):
        write_all_reports(
            read_records(
                spark,
                delivery,
                lambda lines: select_report_columns(bind_by_position(lines)),
            ),
            output,
        )
    report_dfs = {
        "categorie": spark.read.parquet(f"{output}/{CATEGORIES_DIR}").toDF(
            "label", "n_isbns", "copies"
        ),
        "auteur": read_csv_report(
            spark, f"{output}/{AUTHORS_DIR}", _AUTHORS_SCHEMA
        ).toDF("label", "copies"),
        "annee": read_csv_report(spark, f"{output}/{YEARS_DIR}", _YEARS_SCHEMA).toDF(
            "label", "n_isbns"
        ),
        "stock": _read_opening_stock(spark, output).selectExpr(
            "isbn AS label", "stock_initial AS copies"
        ),
    }
    combined, *others = (
        df.withColumn("report", F.lit(name)) for name, df in report_dfs.items()
    )
    for df in others:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.selectExpr("report", "label", "n_isbns", "copies")


def select_report_columns(holdings: DataFrame) -> DataFrame:
    """Drop the holdings columns that no report uses."""
    return holdings.drop("titre", "bibliotheque")


def write_all_reports(holdings: DataFrame, output: str) -> None:
    """Overwrite the four outputs from typed holdings. Each output scans the input, so materialize it first."""
    for write in (
        _write_categories,
        _write_authors,
        _write_years,
        _write_opening_stock,
    ):
        write(holdings, output)


def refresh_categories(spark: SparkSession, catalogue: str, output: str) -> DataFrame:
    """Overwrite the Parquet report of distinct books and copies per category."""
    return _write_categories(_read_landed_holdings(spark, catalogue), output)


def refresh_authors(spark: SparkSession, catalogue: str, output: str) -> DataFrame:
    """Overwrite the CSV report of the top three authors by copy count."""
    return _write_authors(_read_landed_holdings(spark, catalogue), output)


def refresh_years(spark: SparkSession, catalogue: str, output: str) -> DataFrame:
    """Overwrite the CSV report of distinct books per publication year."""
    return _write_years(_read_landed_holdings(spark, catalogue), output)


def refresh_opening_stock(
    spark: SparkSession, catalogue: str, output: str
) -> DataFrame:
    """Overwrite the opening stock JSON snapshot, in which every copy is available."""
    _write_opening_stock(_read_landed_holdings(spark, catalogue), output)
    return _read_opening_stock(spark, output)


def serve_top_authors(spark: SparkSession, output: str) -> DataFrame:
    """Rank the stored author report for the statistics page, excluding authors with a null total."""
    return (
        read_csv_report(spark, f"{output}/{AUTHORS_DIR}", _AUTHORS_SCHEMA)
        .filter("total_exemplaires IS NOT NULL")
        .withColumn(
            "rank_no", F.row_number().over(Window.orderBy(*reports.author_sort_order()))
        )
        .selectExpr("rank_no", "auteur", "total_exemplaires AS nb_exemplaires")
    )


def _read_landed_holdings(spark: SparkSession, catalogue: str) -> DataFrame:
    return typed_holdings(spark.read.parquet(catalogue))


def _write_categories(holdings: DataFrame, output: str) -> DataFrame:
    return write_table(reports.category_totals(holdings), f"{output}/{CATEGORIES_DIR}")


def _write_authors(holdings: DataFrame, output: str) -> DataFrame:
    return write_csv_report(
        reports.top_authors(holdings),
        f"{output}/{AUTHORS_DIR}",
        reports.author_sort_order(),
    )


def _write_years(holdings: DataFrame, output: str) -> DataFrame:
    return write_csv_report(
        reports.year_totals(holdings), f"{output}/{YEARS_DIR}", ["annee"]
    )


def _write_opening_stock(holdings: DataFrame, output: str) -> None:
    write_snapshot(reports.opening_stock(holdings), f"{output}/{OPENING_STOCK_DIR}")


def _read_opening_stock(spark: SparkSession, output: str) -> DataFrame:
    return read_snapshot(spark, f"{output}/{OPENING_STOCK_DIR}").drop("file_name")
