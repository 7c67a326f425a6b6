"""Tests for event validation, decoding and publishing. All payloads, including the corrupt ones, are synthetic."""

import json
from datetime import datetime

from shelfstream import schemas
from shelfstream.operators.events import decode, validate_submissions
from shelfstream.queries import events
from shelfstream.queries.statements import load_statements
from shelfstream.sources.tables import read_table
from tests.support import assert_same_rows, connect_duckdb, table, collect_tuples

NOW = datetime(2026, 1, 2, 3, 4, 5)

VALIDATION_CASES = {
    None: ("malformed", None),
    '{"isbn":': ("malformed", None),
    "[1]": ("malformed", None),
    '{"isbn":"1","isbn":"1","action":"pret","login":"u"}': ("malformed", None),
    "{}": ("no_data", None),
    '{"isbn":"","Action":"pret","x":{"login":"u"}}': (
        "missing_fields",
        "action, login",
    ),
    '{"login":null,"isbn":"1","action":""}': ("empty_fields", "action, login"),
    '{"isbn":0e0,"action":[],"login":false}': ("empty_fields", "isbn, action, login"),
    '{"isbn":7,"action":"pret","login":"u"}': ("bad_isbn", None),
    '{"isbn":"0","action":"autre","login":" "}': ("accepted", None),
}

QUANTITY_CASES = {
    "3": 3,
    '"3"': 3,
    '" 4 "': 4,
    '"+2"': 2,
    "2.9": 2,
    "1e2": 100,
    "5000000000": 5_000_000_000,
}
QUANTITY_CASES |= dict.fromkeys(
    ['"2.9"', '"deux"', '"1_0"', "null", "true", "0", "-3", "0.5", "[2]", str(2**63)], 1
)


def test_first_matching_validation_rule_sets_status(spark):
    submissions = table(
        spark,
        schemas.SUBMISSIONS_SCHEMA,
        [(i, NOW, body) for i, body in enumerate(VALIDATION_CASES)],
    )
    assert {
        row.body: (row.status, row.fields)
        for row in validate_submissions(submissions).collect()
    } == VALIDATION_CASES


def test_decode_coerces_quantity_to_positive_integer(spark):
    messages = [
        (
            1,
            raw_quantity,
            '{"isbn":"1","action":"pret","quantite":' + raw_quantity + "}",
            NOW,
        )
        for raw_quantity in QUANTITY_CASES
    ]
    decoded = decode(table(spark, schemas.MESSAGES_SCHEMA, messages))
    assert dict(collect_tuples(decoded, "msg_key", "-delta")) == QUANTITY_CASES


def test_replacing_timestamp_preserves_other_fields_verbatim(spark):
    other_fields = [
        '"isbn":"1"',
        '"action":"pret"',
        '"login":"u"',
        f'"n":{"7" * 43}',
        r'"s":"\ud83d\",{😂"',
        '"e":1e999',
    ]
    other_fields += ['"inner": {"timestamp": [1, {}]}']
    timestamp_fields = [
        r'"timestamp" : {"a":"}"}',
        '"timestamp":null',
        '"timestamp":"x"',
    ]
    bodies = [
        " {" + ",".join([*other_fields[:i], field, *other_fields[i:]]) + "}\n"
        for i, field in zip((0, 3, 7), timestamp_fields)
    ]
    published = validate_submissions(
        table(spark, schemas.SUBMISSIONS_SCHEMA, [(0, NOW, body) for body in bodies])
    )
    expected = (
        "{" + ",".join(other_fields) + ',"timestamp":"2026-01-02T03:04:05.000000"}'
    )
    assert collect_tuples(published, "msg_value") == [(expected,)] * 3


def test_published_messages_match_payloads_with_updated_timestamp(spark, unruly):
    outcomes = events.event_intake(spark, unruly)
    with connect_duckdb(unruly) as connection:
        expected_statuses = connection.sql(
            load_statements()["event_validate"]
        ).fetchall()
    assert_same_rows(
        outcomes.select("submission_id", "status", "fields"), expected_statuses
    )

    for row in outcomes.join(
        read_table(spark, unruly, "submissions"), "submission_id"
    ).collect():
        if row.status == "accepted":
            assert row.stamp == row.received_at.isoformat(timespec="microseconds")
            assert json.loads(row.msg_value) == json.loads(row.body) | {
                "timestamp": row.stamp
            }
            assert row.msg_key == json.loads(row.body)["isbn"]
        else:
            assert (row.msg_key, row.stamp, row.msg_value) == (None, None, None)

    streamed_messages = collect_tuples(
        outcomes.filter("status = 'accepted'"), "submission_id", "msg_key", "msg_value"
    )
    assert (
        collect_tuples(
            events.event_publish(spark, unruly), "seq", "msg_key", "msg_value"
        )
        == streamed_messages
    )
