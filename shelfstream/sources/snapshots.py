"""Stock snapshots as JSON files: `{"<isbn>": {"stock_initial": 3, "stock_actuel": 2}, ...}`.

Each file is validated as a whole, so a single task parses all its entries. Snapshots are therefore
written as multiple files of bounded size.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.json_values import json_integer, with_large_json_members
from shelfstream.scratch import cached, materialize
from shelfstream.session import by_default
from shelfstream.sources.files import Location, file_name, list_input_files, replacing
from shelfstream.sources.reports import write_table

COUNTER_COLUMNS = ("stock_initial", "stock_actuel")

# Spark's default open cost is 4 MiB per file, which would launch a task for every 32 small snapshot files.
_FILE_OPEN_COST = "64k"

# Split a large snapshot's entries across files so that downstream tasks run in parallel without a shuffle.
_CHUNKED_WRITE_OPTIONS = {"maxRecordsPerFile": "100000"}


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read stock from the JSON files under `folder`, with the source `file_name` of each entry."""
    return snapshot_stock(_parse_scan(*_scan(spark, folder)))


def load_snapshot(spark: SparkSession, folder: str, unreadable: str) -> DataFrame:
    """Read stock like `read_snapshot`, and write the names of unreadable files to the table at `unreadable`."""
    files, root = _scan(spark, folder)
    with by_default(spark, "spark.sql.files.openCostInBytes", _FILE_OPEN_COST):
        parsed_df = materialize(
            _parse_scan(files, root), options=_CHUNKED_WRITE_OPTIONS
        )
    # Use the file listing, because the scan skips zero-byte files left by interrupted writes.
    file_names_df = list_input_files(files).select(
        file_name(spark, root, "uri").alias("file_name")
    )
    readable_df = parsed_df.filter("is_readable").select("file_name").distinct()
    write_table(file_names_df.join(readable_df, "file_name", "anti"), unreadable)
    return snapshot_stock(parsed_df)


def _scan(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Read whole files under `folder` and return them with the resolved root URI of their paths."""
    # Listing through a mount table also fetches file permissions, which can spawn a process per file.
    root = Location(spark, folder).resolved_uri()
    # `binaryFile` is several times faster per file than the text reader's `wholetext` mode.
    return spark.read.load(root, "binaryFile", recursiveFileLookup=True), root


def _parse_scan(files: DataFrame, folder: str) -> DataFrame:
    name_col = file_name(files.sparkSession, folder, "_metadata.file_path")
    return parse_snapshot_files(
        files.select(name_col, F.expr("string(content)")).toDF("file_name", "content")
    )


def parse_snapshot_files(files: DataFrame) -> DataFrame:
    """Parse `(file_name, content)` rows into `(file_name, is_readable, isbn, counters)`.

    A file that yields no entries produces one row with a null `isbn`.
    """
    entries_df = with_large_json_members(files, "content").selectExpr(
        "file_name", "members IS NOT NULL AS is_readable", "members"
    )
    counters = (json_integer(F.col(name)).alias(name) for name in COUNTER_COLUMNS)
    return (
        entries_df.selectExpr(
            "file_name", "is_readable", "explode_outer(members) AS (isbn, entry)"
        )
        # Extract each counter into a column to avoid copying it from the entry twice, for its type and its value.
        .withColumns(
            {
                name: F.try_variant_get("entry", f"$.{name}", "variant")
                for name in COUNTER_COLUMNS
            }
        ).select(
            "file_name", "is_readable", "isbn", F.struct(*counters).alias("counters")
        )
    )


def snapshot_stock(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate parsed entries by ISBN, keeping the one whose file name sorts last."""
    return (
        parsed_df.filter("isbn IS NOT NULL")
        .groupBy("isbn")
        .agg(
            F.expr("max_by(counters, file_name) AS counters"),
            F.expr("max(file_name) AS file_name"),
        )
        .selectExpr("isbn", "counters.*", "file_name")
    )


def write_snapshot(
    stock: DataFrame, folder: str, isbns_per_file: int = 100_000
) -> None:
    """Overwrite the snapshot. Each ISBN is written to exactly one file, and small inputs produce a single file."""
    entries = F.expr(
        f"sort_array(collect_list(struct(isbn, struct({', '.join(COUNTER_COLUMNS)}))))"
    )
    with cached(stock.selectExpr("isbn", *COUNTER_COLUMNS)) as cached_df:
        n_files = max(1, math.ceil(cached_df.count() / isbns_per_file))
        json_df = cached_df.groupBy(F.expr(f"pmod(xxhash64(isbn), {n_files})")).agg(
            F.to_json(F.map_from_entries(entries), {"ignoreNullFields": "false"}).alias(
                "content"
            )
        )
        with replacing(stock.sparkSession, folder) as staging_dir:
            json_df.select("content").write.option("maxRecordsPerFile", 1).text(
                staging_dir
            )
