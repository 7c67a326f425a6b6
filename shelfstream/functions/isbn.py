"""ISBN check digit validation and normalization (ISO 2108)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfstream.functions.text import WHITE_SPACE

_ISBN13_PATTERN = r"\A97[89][0-9]{10}\z"
_ISBN10_PATTERN = r"\A[0-9]{9}[0-9Xx]\z"
_ISBN13_WEIGHTS = (1, 3) * 6 + (1,)
_ISBN10_WEIGHTS = tuple(range(10, 0, -1))


def compact_isbn(isbn: Column | str) -> Column:
    """Remove whitespace and hyphens from an ISBN."""
    return F.translate(isbn, f"-{WHITE_SPACE}", "")


def _weighted_sum(digits: Column, weights: Sequence[int]) -> Column:
    def apply_weight(weight: Column, index: Column) -> Column:
        # Only the ISBN-10 check digit X fails the cast, and it represents 10.
        return weight * F.ifnull(
            F.substring(digits, index + 1, 1).try_cast("int"), F.lit(10)
        )

    return F.aggregate(
        F.transform(F.lit(list(weights)), apply_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def isbn_status(digits: Column) -> Column:
    """Classify a compact ISBN as `isbn13`, `isbn10`, `bad_check_digit` or `bad_format`."""

    def validate_checksum(status: str, weights: Sequence[int], modulus: int) -> Column:
        return F.when(_weighted_sum(digits, weights) % modulus == 0, status).otherwise(
            "bad_check_digit"
        )

    return (
        F.when(
            digits.rlike(_ISBN13_PATTERN),
            validate_checksum("isbn13", _ISBN13_WEIGHTS, 10),
        )
        .when(
            digits.rlike(_ISBN10_PATTERN),
            validate_checksum("isbn10", _ISBN10_WEIGHTS, 11),
        )
        .otherwise("bad_format")
    )


def isbn10_to_isbn13(digits: Column) -> Column:
    """Convert a compact ISBN-10 to ISBN-13."""
    base_digits = F.concat(F.lit("978"), F.substring(digits, 1, 9))
    return F.concat(
        base_digits,
        F.pmod(-_weighted_sum(base_digits, _ISBN13_WEIGHTS[:12]), 10).cast("string"),
    )
