"""Strict conversions between strings and typed values. Unparseable input becomes null.

Spark's casts accept padding, fractions and partial dates, so each conversion validates the format first.
Timestamps are UTC values stored as `timestamp_ntz`, and nothing here depends on the session time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = _INTEGER + r"(\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"

# Timestamp format used in published events.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _cast_if_matches(pattern: str, text: Column | str, data_type: str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def as_text(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def as_int(text: Column | str) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    return _cast_if_matches(_INTEGER, text, "int")


def as_bigint(text: Column | str) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    return _cast_if_matches(_INTEGER, text, "bigint")


def as_double(text: Column | str) -> Column:
    """Parse a double from an integer of any size with an optional fractional part."""
    return _cast_if_matches(_DECIMAL, text, "double")


def as_date(text: Column | str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _cast_if_matches(_DATE, text, "date")


def as_date_with_format(text: Column, date_format: str) -> Column:
    """Parse a date using a format of `yyyy`, `MM`, `dd` and separators. An omitted `MM` or `dd` defaults to 1."""
    if not re.fullmatch(r"(?=.*yyyy)(?:(yyyy|MM|dd)(?!.*\1)|[^A-Za-z])+", date_format):
        raise ValueError(f"Not a date format of yyyy, MM and dd: {date_format}")
    positions = {field: date_format.find(field) + 1 for field in ("yyyy", "MM", "dd")}
    fields = (
        F.substring(text, pos, len(field)) if pos else F.lit("01")
        for field, pos in positions.items()
    )
    pattern = re.sub("[yMd]", "[0-9]", re.escape(date_format))
    return F.when(text.rlike(rf"\A{pattern}\z"), as_date(F.concat_ws("-", *fields)))


def as_timestamp(text: Column | str) -> Column:
    """Parse a valid timestamp in yyyy-MM-ddTHH:mm:ss format, with up to six fractional digits."""
    return _cast_if_matches(_TIMESTAMP, text, "timestamp_ntz")


def stamp(time: Column | str) -> Column:
    """Format a timestamp using `TIMESTAMP_FORMAT`. Avoids `date_format`, which shifts times in a DST gap."""
    return F.to_csv(F.struct(time), {"timestampNTZFormat": TIMESTAMP_FORMAT})


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which shifts times in a DST gap."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )
