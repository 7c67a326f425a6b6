"""Read plain text and store word counts as `word<TAB>count` lines."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream.sources.files import replacing


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files under `folder` into one row per `line`."""
    return spark.read.text(folder, recursiveFileLookup=True).toDF("line")


def write_word_counts(counts_df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with TSV files, each sorted by word. Words contain no tabs, so need no quoting or escaping."""
    lines_df = counts_df.sortWithinPartitions("word").selectExpr(
        r"concat(word, '\t', count)"
    )
    with replacing(counts_df.sparkSession, folder) as staging_dir:
        lines_df.write.text(staging_dir)


def read_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `(word, count)` rows written by `write_word_counts`."""
    return spark.read.text(folder).selectExpr(
        r"split_part(value, '\t', 1) AS word",
        r"bigint(split_part(value, '\t', 2)) AS count",
    )
