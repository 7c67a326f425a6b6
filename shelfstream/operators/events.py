"""Validate JSON loan and return events submitted by clients, and decode messages from the topic."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.casts import as_bigint, as_timestamp, stamp
from shelfstream.functions.json_values import (
    is_empty_json,
    json_string,
    json_whole_part,
    set_members,
    with_json_members,
)
from shelfstream.functions.text import trimmed
from shelfstream.operators.skew import salted_join
from shelfstream.operators.stock import with_deltas
from shelfstream.schemas import LOAN, RETURN

# Required fields of a submitted event, in the order they are reported in a rejection.
REQUIRED_FIELDS = ("isbn", "action", "login")


def _member(name: str) -> Column:
    return F.expr(f"members['{name}']")


def _failing_required_fields(is_invalid: Callable[[Column], Column]) -> Column:
    invalid_fields = (
        F.when(is_invalid(_member(name)), name) for name in REQUIRED_FIELDS
    )
    return F.nullif(F.concat_ws(", ", *invalid_fields), F.lit(""))


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Add each submission's validation `status`, its missing or empty `fields` and, if accepted, its message.

    The message keeps all of the body's fields, but its `timestamp` is set to the time of receipt.
    This does not check that the action is supported or that the book exists.
    """
    timestamp_prepended = F.expr(
        """concat('{"timestamp":"', stamp, '",', substr(body, instr(body, '{') + 1))"""
    )
    timestamp_replaced = set_members(F.col("body"), timestamp=F.col("stamp"))
    payload = F.when(F.col("status") != "accepted", None).when(
        F.isnull(_member("timestamp")), timestamp_prepended
    )
    status = """
        CASE WHEN members IS NULL THEN 'malformed'
             WHEN size(members) = 0 THEN 'no_data'
             WHEN missing IS NOT NULL THEN 'missing_fields'
             WHEN blank IS NOT NULL THEN 'empty_fields'
             WHEN isbn IS NULL THEN 'bad_isbn'
             ELSE 'accepted' END
    """
    validation_columns = {
        "missing": _failing_required_fields(F.isnull),
        "blank": _failing_required_fields(is_empty_json),
        "isbn": json_string(_member("isbn")),
        "stamp": stamp("received_at"),
    }
    return (
        with_json_members(submissions, "body")
        .withColumns(validation_columns)
        .withColumn("status", F.expr(status))
        .withColumn("msg_value", payload.otherwise(timestamp_replaced))
        .selectExpr(
            *submissions.columns,
            "status",
            "IF(status IN ('missing_fields', 'empty_fields'), ifnull(missing, blank), NULL) AS fields",
            "IF(status = 'accepted', isbn, NULL) AS msg_key",
            "IF(status = 'accepted', stamp, NULL) AS stamp",
            "msg_value",
        )
    )


def accepted_messages(validated: DataFrame) -> DataFrame:
    """Convert accepted submissions to topic messages, preserving submission order in `seq`."""
    accepted = validated.filter("status = 'accepted'")
    return accepted.selectExpr(
        "submission_id AS seq", "msg_key", "msg_value", "received_at AS logged_at"
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message into movement columns, setting `reason` if the stock job cannot apply it.

    `isbn` is null for `malformed` and `bad_isbn`, but is still populated for `unknown_action`.
    """
    quantity = _member("quantite")
    fields = {name: json_string(_member(name)) for name in REQUIRED_FIELDS} | {
        "quantite": F.coalesce(
            json_whole_part(quantity), as_bigint(trimmed(json_string(quantity)))
        ),
        "event_ts": as_timestamp(json_string(_member("timestamp"))),
    }
    reason = f"""
        CASE WHEN members IS NULL THEN 'malformed'
             WHEN isbn IS NULL THEN 'bad_isbn'
             WHEN action IS NULL OR action NOT IN ('{LOAN}', '{RETURN}') THEN 'unknown_action' END
    """
    decoded = (
        with_json_members(messages, "msg_value")
        .withColumns(fields)
        .withColumn("reason", F.expr(reason))
    )
    return with_deltas(decoded.drop("members"))


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that cannot be applied to stock, with their raw value and rejection reason."""
    return decoded.filter("reason IS NOT NULL").selectExpr(
        "seq", "msg_value AS raw", "reason", "msg_key", "logged_at"
    )


def mark_repeats(
    messages: DataFrame, history: DataFrame, dedup_keys: Sequence[str]
) -> DataFrame:
    """Flag a message as `repeated` if a lower `seq` in `messages` or `history` has the same non-null `dedup_keys`."""
    occurrences = (
        messages.select("seq", *dedup_keys)
        .union(history.select("seq", *dedup_keys))
        .dropna()
    )
    seq_ranges = occurrences.groupBy(*dedup_keys).agg(
        F.expr("min(seq) AS first_sent"), F.expr("max(seq) AS last_sent")
    )
    joined = salted_join(
        messages, seq_ranges.filter("last_sent > first_sent"), dedup_keys
    )
    return joined.selectExpr(
        *messages.columns, "(seq > first_sent) IS TRUE AS repeated"
    )


def repair_dead_letters(
    failed_messages: DataFrame, known_books: DataFrame
) -> DataFrame:
    """Add a `repair_key` and `repair_value` for republishing dead letters; both are null if unrecoverable.

    A message without a usable ISBN falls back to its key, if that is an `isbn` in `known_books`. The action
    is trimmed, lowercased and stripped of its circumflex. All other fields are unchanged.
    """
    known_keys = known_books.selectExpr("isbn AS msg_key", "isbn AS known_key")
    isbn = F.coalesce(json_string(_member("isbn")), F.col("known_key"))
    action = F.regexp_replace(
        F.lower(trimmed(json_string(_member("action")))), "\u00ea|e\u0302", "e"
    )
    is_repairable = (F.col("isbn") != "") & F.col("action").isin(LOAN, RETURN)
    repaired = set_members(F.col("raw"), isbn=F.col("isbn"), action=F.col("action"))
    return (
        with_json_members(salted_join(failed_messages, known_keys, ["msg_key"]), "raw")
        .withColumns({"isbn": isbn, "action": action})
        .withColumns(
            {
                "repair_key": F.when(is_repairable, F.col("isbn")),
                "repair_value": F.when(is_repairable, repaired),
            }
        )
        .select(*failed_messages.columns, "repair_key", "repair_value")
    )


def daily_health_metrics(
    messages: DataFrame, late_threshold: str = "1 hour"
) -> DataFrame:
    """Count distinct, redelivered, dead-letter, incorrectly keyed and late messages per arrival date.

    Incorrect keys matter because the broker only guarantees message order within a key.
    """
    return (
        decode(messages.groupBy(*messages.columns).count())
        .groupBy(F.expr("date(logged_at) AS log_date"))
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("sum(count - 1) AS n_redelivered"),
            F.expr("count(reason) AS n_dead_letters"),
            F.expr(
                "count(isbn) FILTER (WHERE isbn IS DISTINCT FROM msg_key) AS n_wrong_key"
            ),
            F.expr(
                f"count_if(logged_at > event_ts + INTERVAL {late_threshold}) AS n_late"
            ),
        )
    )
