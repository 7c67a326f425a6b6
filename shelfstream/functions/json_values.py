"""Strict parsing of JSON with arbitrarily typed fields, built on Spark's variant type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.evaluation import evaluate_once

# Serialized forms of the variant values treated as empty; the last two come from 0e0 and -0e0.
_EMPTY_VALUES = ("null", '""', "false", "[]", "{}", "0", "0.0", "-0.0")

# Matches a string literal, a bracket, brace or comma, or a sequence of any other characters.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},]|[^"\[\]{},]+'


def with_json_members(df: DataFrame, json_col: str) -> DataFrame:
    """Parse the JSON object in `json_col` into a `members` column of type `map<string, variant>`, null if invalid.

    Objects with duplicate keys are invalid. Spark stops parsing after the first value and would accept
    `{} junk`, so the input is wrapped in an array with its own hash as a trailing sentinel. The hash is
    parsed as the second element only if the input is exactly one JSON value.
    """
    wrapped = F.expr(
        f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
    )
    is_valid = f"try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64({json_col})"
    members = F.expr(
        f"IF({is_valid}, try_variant_get(_sealed, '$[0]', 'map<string, variant>'), NULL)"
    )
    return (
        df.withColumn("_sealed", wrapped)
        .withColumn("members", evaluate_once(members))
        .drop("_sealed")
    )


def with_large_json_members(df: DataFrame, json_col: str) -> DataFrame:
    """Like `with_json_members`, but parse each value separately to support objects over the 128 MiB variant limit."""
    sentinel = f"string(xxhash64({json_col}))"
    wrapped = F.from_json(
        F.expr(
            f"""concat('{{"sealed":[', {json_col}, ',{{"', {sentinel}, '":0}}]}}')"""
        ),
        "sealed array<map<string, variant>>, fault string",
        {
            "columnNameOfCorruptRecord": "fault",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    is_valid = f"""_parsed.fault IS NULL AND map_contains_key(get(_parsed.sealed, 1), {sentinel})
                 AND size(array_distinct(map_keys(_parsed.sealed[0]))) = size(_parsed.sealed[0])"""
    parsed = df.withColumn("_parsed", evaluate_once(wrapped))
    return parsed.withColumn(
        "members", F.expr(f"IF({is_valid}, _parsed.sealed[0], NULL)")
    ).drop("_parsed")


def set_members(text: Column, **values: Column) -> Column:
    """Add or replace top-level members in `text`, a valid JSON object. All other members are preserved verbatim."""

    def track_delimiters(acc: Column, token: Column) -> Column:
        depth = (
            acc.depth
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        offset = acc.place + F.length(token)
        is_delimiter = (F.least(depth, acc.depth) == 0) & (depth != acc.depth) | (
            depth == 1
        ) & (token == ",")
        delimiter_offsets = F.when(
            is_delimiter, F.array_append(acc.borders, offset)
        ).otherwise(acc.borders)
        return F.struct(
            depth.alias("depth"),
            offset.alias("place"),
            delimiter_offsets.alias("borders"),
        )

    def split_members(acc: Column) -> Column:
        return F.transform(
            acc.borders,
            lambda start, i: text.substr(
                start + 1, F.get(acc.borders, i + 1) - start - 1
            ),
        )

    def should_keep(member: Column) -> Column:
        return ~F.get(
            F.json_object_keys(F.concat(F.lit("{"), member, F.lit("}"))), 0
        ).isin(*values)

    initial = F.expr("(0 AS depth, 0 AS place, CAST(array() AS ARRAY<INT>) AS borders)")
    unchanged = F.filter(
        F.aggregate(
            F.regexp_extract_all(text, F.lit(_TOKEN), 0),
            initial,
            track_delimiters,
            split_members,
        ),
        should_keep,
    )
    updates = F.to_json(
        F.struct(*(value.alias(name) for name, value in values.items()))
    )
    return F.concat(
        F.lit("{"), F.concat_ws(",", unchanged, F.substr(updates, F.lit(2)))
    )


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return the value if it is a 64-bit JSON integer with no fraction or exponent, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_whole_part(value: Column) -> Column:
    """Truncate a JSON number to a bigint. Return null for non-numeric values or on overflow."""
    data_type = F.schema_of_variant(value)
    in_range = (data_type == "DOUBLE") & (F.abs(value.try_cast("double")) < 2.0**63)
    return F.when(
        data_type.rlike("^(BIGINT|DECIMAL)") | in_range, value.try_cast("bigint")
    )


def is_empty_json(value: Column) -> Column:
    """Check whether the JSON value is null, "", zero, false, [] or {}."""
    return F.to_json(value).isin(*_EMPTY_VALUES)
