import csv
import sys
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfstream.functions import casts, isbn, json_values
from shelfstream.functions.csv_fields import split_fields, unescape_field
from shelfstream.functions.text import WHITE_SPACE, folded, name_form, trimmed, words
from tests.support import table


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to `values` and return `{value: result}`."""
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function(F.col("value"))).collect())


def assert_column_results(spark, function, expected, data_type="string"):
    assert apply_column_function(spark, function, expected, data_type) == expected


def test_whitespace_handling_matches_python(spark):
    assert WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        f"{chr(code)}a{chr(code)}b{chr(code)}"
        for code in [*range(0x3100), 0xFEFF, 0x1F642]
    ]
    assert_column_results(spark, words, {text: text.split() for text in texts})
    assert_column_results(
        spark,
        trimmed,
        {text: text.strip() for text in texts} | {None: "", WHITE_SPACE: ""},
    )


def test_normalization_preserves_accents_and_sorts_name_tokens(spark):
    assert_column_results(spark, folded, {" L'ÉTÉ   bleu ": "l'été bleu", "": ""})
    assert_column_results(
        spark,
        name_form,
        {"Roy, Anne": "anne roy", "anne  ROY": "anne roy", "Élie Zed": "zed élie"},
    )


def test_integer_casts_accept_only_optional_sign_and_ascii_digits(spark):
    invalid_cases = dict.fromkeys(
        ["", " 2", "2\n", "2.0", "1e3", "1_0", "٣", "+", "2147483648", None]
    )
    assert_column_results(
        spark,
        casts.as_int,
        {"02": 2, "+3": 3, "-2147483648": -(2**31), "0" * 30 + "7": 7} | invalid_cases,
    )
    assert_column_results(
        spark, casts.as_bigint, {"2147483648": 2**31, str(2**63): None}
    )


def test_date_and_timestamp_casts_reject_invalid_or_partial_values(spark):
    invalid_dates = dict.fromkeys(
        ["2004-02-30", "1999", "2001-3-4", "0000-01-01", " 2001-03-04", "2001-03-04T"]
    )
    assert_column_results(
        spark,
        casts.as_date,
        {"2004-02-29": date(2004, 2, 29), "1582-10-10": date(1582, 10, 10)}
        | invalid_dates,
    )
    valid_timestamps = {
        "2026-03-29T02:30:00.5": datetime(2026, 3, 29, 2, 30, 0, 500_000)
    }
    invalid_timestamps = [
        "2026-01-01T24:00:00",
        "2026-01-01T00:00:60",
        "2026-01-01 00:00:00",
        "2026-01-01T00:00:00Z",
    ]
    assert_column_results(
        spark, casts.as_timestamp, valid_timestamps | dict.fromkeys(invalid_timestamps)
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_timestamp = datetime(2025, 3, 30, 2, 30)
    assert_column_results(
        spark,
        casts.stamp,
        {gap_timestamp: "2025-03-30T02:30:00.000000"},
        "timestamp_ntz",
    )
    assert_column_results(
        spark,
        casts.hour_start,
        {gap_timestamp: datetime(2025, 3, 30, 2)},
        "timestamp_ntz",
    )


def all_fields(line):
    return F.transform(split_fields(line), lambda field: unescape_field(field))


quoted_field = st.text('a,"\\ 🙂', max_size=6).map(
    lambda text: '"' + text.replace('"', '""') + '"'
)
csv_lines = st.lists(
    quoted_field | st.text("a\\ é", max_size=3), min_size=1, max_size=6
).map(",".join)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(csv_lines, min_size=20, max_size=30))
def test_parsing_truncated_csv_lines_matches_csv_module(spark, lines):
    truncated_lines = {line[:end] for line in lines for end in range(1, len(line) + 1)}
    assert_column_results(
        spark, all_fields, {line: next(csv.reader([line])) for line in truncated_lines}
    )


def test_long_quoted_field_does_not_cause_stack_overflow(spark):
    assert_column_results(
        spark, all_fields, {'"' + 'a""' * 100_000 + '",b': ['a"' * 100_000, "b"]}
    )


def test_json_members_require_single_strictly_valid_object(spark):
    # Synthetic malformed JSON.
    invalid = [
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},2',
        '{"a":1,"a":2}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":01}',
    ]
    expected = {' {"a":null}\n': ["a"], "{}": []} | dict.fromkeys(
        [*invalid, "[{}]", '"{}"', "null", "", None]
    )
    parsed = json_values.with_json_members(
        table(spark, "text string", [(text,) for text in expected]), "text"
    )
    assert dict(parsed.select("text", F.map_keys("members")).collect()) == expected


def test_json_functions_distinguish_value_types(spark):
    def on_json(function):
        return lambda text: function(F.parse_json(text))

    assert_column_results(
        spark,
        on_json(json_values.json_string),
        {'"7"': "7", "7": None, "null": None, '["7"]': None},
    )
    assert_column_results(
        spark,
        on_json(json_values.json_integer),
        {"-7": -7, "7.0": None, "7e0": None, str(2**63): None},
    )
    number_cases = {
        "2.9": 2,
        "29e-1": 2,
        str(2**63 - 1): 2**63 - 1,
        "9.223372036854775808e18": None,
        "true": None,
    }
    assert_column_results(spark, on_json(json_values.json_whole_part), number_cases)
    empty_cases = dict.fromkeys(
        ["null", '""', "0", "-0", "0.00", "0e5", "-0e0", "false", "[ ]", "{ }"], True
    )
    assert_column_results(
        spark,
        on_json(json_values.is_empty_json),
        empty_cases | dict.fromkeys(['" "', '"0"', "[0]", "0.1"], False),
    )


def test_isbn_check_digits(spark):
    statuses = {
        "978-0-306-40615-7": "isbn13",
        "9780306406158": "bad_check_digit",
        "0 8044 2957 x": "isbn10",
        "0804429570": "bad_check_digit",
        "9770306406157": "bad_format",
        "": "bad_format",
    }
    assert_column_results(
        spark, lambda text: isbn.isbn_status(isbn.compact_isbn(text)), statuses
    )
    assert_column_results(
        spark,
        isbn.isbn10_to_isbn13,
        {"0306406152": "9780306406157", "080442957X": "9780804429573"},
    )
