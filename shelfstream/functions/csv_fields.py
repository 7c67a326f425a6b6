"""CSV line parsing for files whose column count and order are known only from the header."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma followed by a quoted or unquoted field. The closing quote may be missing.
_FIELD_PATTERN = r',"?+((?<=")[^"]*(?:""[^"]*)*+|[^,]*)[^,]*'


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into fields for use with `field_at`. An unclosed quote extends to the end of the line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))


def unescape_field(field: Column | str) -> Column:
    """Unescape doubled quotes in a field returned by `split_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def field_at(fields: Column | str, position: Column | str | int) -> Column:
    """Return the unescaped field at a 0-based position, or an empty string if the position is null or out of range."""
    return F.ifnull(unescape_field(F.get(fields, position)), F.lit(""))
