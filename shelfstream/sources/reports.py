"""Report storage: Parquet for reports that grow with the data, a single CSV file for small ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from shelfstream.sources.files import replacing

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in `folder` and read it back."""
    with replacing(df.sparkSession, folder) as staging_dir:
        df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_csv_report(
    df: DataFrame, folder: str, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Overwrite `folder` with a single sorted CSV file and read it back.

    A single task writes the file, so use this only for reports of bounded size, such as a top-k or one row per year.
    """
    sorted_df = df.repartition(1).sortWithinPartitions(*sort_cols)
    with replacing(df.sparkSession, folder) as staging_dir:
        sorted_df.write.options(**_CSV_OPTIONS).csv(staging_dir)
    return read_csv_report(df.sparkSession, folder, df.schema.toDDL())


def read_csv_report(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the CSV report in `folder`, regardless of its file name."""
    return spark.read.schema(schema).options(multiLine=True, **_CSV_OPTIONS).csv(folder)
