"""Word counts. With map-side aggregation, even the most frequent word is shuffled only once per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.text import words
from shelfstream.operators.ordered import top_k


def explode_words(
    df: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode `text_col` into one row per `word`, retaining `keep_cols`."""
    return df.select(*keep_cols, F.explode(words(text_col)).alias("word"))


def count_words(
    df: DataFrame, text_col: str = "line", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each word, optionally grouped by `group_cols`. Supports streaming input."""
    return explode_words(df, text_col, group_cols).groupBy(*group_cols, "word").count()


def get_top_title_words(books: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` most frequent title words per category, with the number of books containing each."""
    counts = (
        explode_words(books, "titre", ["categorie", "isbn"])
        .groupBy("categorie", "word")
        .agg(
            F.expr("count(*) AS n_occurrences"),
            F.expr("count(DISTINCT isbn) AS n_books"),
        )
    )
    ranked = top_k(counts, ["categorie"], ["n_occurrences DESC", "word"], k)
    return ranked.selectExpr("categorie", "rank_no", "word", "n_occurrences", "n_books")
