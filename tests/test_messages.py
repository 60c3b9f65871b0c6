"""Tests for parsing and serializing message payloads. All payloads, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.compare import assert_tables_equal
from tests.rows import parse_utc, events, create_raw_messages_df, sale, values
from tillflow.feeds import FEEDS, SALES
from tillflow.operators.messages import encode_events, parse_payloads
from tillflow.plans.ingestion import publish_events
from tillflow.sources.dataset import Dataset

FIELDS = {
    "id": "bigint",
    "size": "int",
    "name": "string",
    "time": "timestamp",
    "part": {"id": "bigint", "day": "date"},
}


def parse_non_null_fields(spark, payloads):
    """Parse the payloads and return the non-null fields of each, in input order."""
    rows = (
        parse_payloads(create_raw_messages_df(spark, *payloads), FIELDS)
        .toArrow()
        .to_pylist()
    )
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


def test_payload_that_is_not_a_single_json_object_parses_to_nulls(spark):
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "17",
            '"text"',
            "not json",
            '[{"id": 1}]',
            "{'id': 1}",
            '{"id": 1,}',
        ),
        *(
            '{"id": 1} x',
            '{"id": 1}}',
            '{"id": 1}]',
            '{"id": 1}{"id": 2}',
            '{"id": 1}, {"id": 2}',
            '{"id": 1}, "x": 2',
        ),
        *(
            '{"id": 1, "size": NaN}',
            '{"id": 1, "size": 01}',
            '{"id": 1, "part": {"id": }}',
            '{"id": 1, "x": [1,]}',
        ),
        *(
            '{"id": 1, "name": "a\nb"}',
            '{"id": 1, "x": "\\q"}',
            '{"id": 1, "part": {"id": 2,}, "size": 3}',
        ),
    ]
    assert dict(zip(payloads, parse_non_null_fields(spark, payloads))) == dict.fromkeys(
        payloads, {}
    )


def test_json_injection_cannot_escape_parser_wrapper(spark):
    suffixes = [
        '],"x":[1',
        '],"complete":true} junk',
        ',{"_seal":"1"}]} junk',
        '],"sent":[{"_seal":"1"},{"id": 1}',
    ]
    payloads = ['{"id": 1}' + suffix for suffix in suffixes] + [
        '1],"sent":[{"_seal":"1"},{"id": 1},{"_seal":"1"}]}'
    ]
    assert dict(zip(payloads, parse_non_null_fields(spark, payloads))) == dict.fromkeys(
        payloads, {}
    )


def test_duplicate_key_with_type_mismatch_preserves_other_fields(spark):
    assert parse_non_null_fields(
        spark, ['{"id":1,"note":1,"note":2,"size":"x","name":4}']
    ) == [{"id": 1}]


def test_truncated_payload_parses_to_nulls(spark):
    payload = '{"id": 1, "part": {"id": 2, "day": "2026-01-05"}, "name": "a}]", "time": "2026-01-05 10:00:00"}'
    truncated_payloads = [payload[:end] for end in range(len(payload))] + [
        payload[start:] for start in range(1, len(payload))
    ]
    assert parse_non_null_fields(spark, truncated_payloads) == [{}] * len(
        truncated_payloads
    )


def test_type_mismatch_preserves_other_fields(spark):
    invalid_values_by_field = {
        "size": ['"3"', '""', "1.5", "true", "[3]", '{"id": 9}', "2147483648"],
        "name": ["17", "-1.5e3", "false", '["a"]', '{"a": "b"}'],
        "time": [
            "1767225600",
            '"2026"',
            '"2026-02-30 10:00:00"',
            '"2026-01-05 25:00:00"',
            '"now"',
            '""',
        ],
        "part": ['"text"', "17", '[{"id": 9}]'],
    }
    invalid_fields = [
        f'"{name}": {value}'
        for name, invalid_values in invalid_values_by_field.items()
        for value in invalid_values
    ]
    payloads = [
        payload
        for field in invalid_fields
        for payload in (f'{{{field}, "id": 1}}', f'{{"id": 1, {field}}}')
    ]
    assert dict(zip(payloads, parse_non_null_fields(spark, payloads))) == dict.fromkeys(
        payloads, {"id": 1}
    )


def test_well_formed_fields_are_parsed_unchanged(spark):
    leap_day = date(2024, 2, 29)
    expected = {
        ' {\n"extra": {"id": [1]}, "id" : 9007199254740993 }\t': {
            "id": 9007199254740993
        },
        '{"name": "17", "ID": 1, "size": null}': {"name": "17"},
        '{"name": " {\\"Zo\\u00eb\\"} \\ud83d\\ude00"}': {"name": ' {"Zoë"} 😀'},
        '{"time": "2026-01-05 10:00:00.000001"}': {
            "time": parse_utc("10:00:00.000001")
        },
        '{"part": {"id": "2", "day": "2024-02-29"}, "id": 1}': {
            "id": 1,
            "part": {"id": None, "day": leap_day},
        },
        '{"complete": false, "flawed": "x", "sent": 1, "id": 1}': {"id": 1},
    }
    assert dict(zip(expected, parse_non_null_fields(spark, expected))) == expected


def test_null_id_is_encoded_with_null_message_key(spark):
    messages = encode_events(
        events(spark, SALES, sale(2**40), sale(None)), SALES, "dev"
    )
    assert values(messages, "topic", "string(msg_key)") == [
        ("sales_topic_dev", str(2**40)),
        ("sales_topic_dev", None),
    ]


@pytest.mark.parametrize("folder", ["small", "odd"], indirect=True)
def test_published_events_round_trip(spark, folder):
    published = publish_events(spark, folder, env="stage")
    for feed in FEEDS:
        messages = published.filter(f"topic = '{feed.entity}_topic_stage'")
        expected = (
            Dataset(spark, folder)
            .events(feed)
            .selectExpr(f"string({feed.key}) AS msg_key", "*")
        )
        assert_tables_equal(
            parse_payloads(messages, feed.payload, ["msg_key"]), expected
        )
        assert {
            tuple(json.loads(payload)) for payload in values(messages, "msg_value")
        } == {tuple(feed.payload)}
