"""Column helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace (space and U+0009 to U+000D)."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def has_word(text: Column) -> Column:
    """Check whether `split_words` would find a word. The first character usually suffices, which avoids decoding."""
    return (text >= "!") | text.rlike(r"\S")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
