"""End-to-end pipeline from a catalogue delivery and a message topic to the books serving table."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream.operators.catalogue import consolidate_holdings
from shelfstream.operators.delivery import records_by_position
from shelfstream.operators.serving import book_view
from shelfstream.plans import catalogue, reports
from shelfstream.scratch import materialize, short_lived_scratch
from shelfstream.sources.deliveries import list_delivered_files, read_delivery
from shelfstream.sources.reports import write_table
from shelfstream.streaming.live_stock import start_from_snapshot


def run_library(
    spark: SparkSession, delivery: str, topic: str, output: str
) -> DataFrame:
    """Ingest and validate a delivery, write the reports, process the topic backlog and publish the books.

    Each batch step overwrites its output and the live stock stream resumes from its checkpoint, so an
    interrupted run can be restarted safely. The stream loads the opening snapshot only on the first
    run, so later runs preserve outstanding loans.
    """
    landed = f"{output}/catalogue"
    with short_lived_scratch(spark):
        lines = read_delivery(spark, delivery)
        write_table(
            catalogue.land_delivery(
                lines, list_delivered_files(spark, delivery), landed
            ),
            f"{output}/manifest",
        )
        catalogue.verify(spark, landed, f"{output}/checks")
        reports.write_all_reports(
            materialize(reports.select_report_columns(records_by_position(lines))),
            f"{output}/reports",
        )

    opening_path = f"{output}/reports/{reports.OPENING_STOCK_DIR}"
    stock = start_from_snapshot(spark, topic, opening_path, f"{output}/live").wait()
    view = book_view(consolidate_holdings(spark.read.parquet(landed)), stock)
    return write_table(
        view.selectExpr("*", "stock_actuel > 0 AS disponible"), f"{output}/books"
    )
