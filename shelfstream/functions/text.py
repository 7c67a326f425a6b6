"""Trimming and splitting on Unicode whitespace. Spark's built-in `trim` only strips ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the separators U+001C to U+001F. `_WORD` matches sequences of any other characters.
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " "           " "    　"
_WORD = r"(?U)[^\s\x1c-\x1f]+"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Null becomes an empty string."""
    return F.ifnull(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def words(text: Column | str) -> Column:
    """Split text on whitespace, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def folded(text: Column | str) -> Column:
    """Lowercase and trim text, collapsing whitespace to single spaces."""
    return F.array_join(words(F.lower(text)), " ")


def name_form(name: Column | str) -> Column:
    """Normalize case, commas and word order in a person's name, so that "Roy, Anne" matches "anne ROY"."""
    return F.array_join(F.sort_array(words(F.translate(F.lower(name), ",", " "))), " ")
