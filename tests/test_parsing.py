"""Tests for parsing topic messages. Payloads are synthetic, and most are deliberately corrupted."""

import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException

from playtally import schemas
from playtally.operators import parsing
from tests.building import START, make_df, make_message
from tests.comparing import assert_rows, values


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        schemas.MESSAGES,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def with_id(members: str) -> str:
    return f'{{"event_id": "e", {members}}}'


def test_fields_are_parsed_exactly(spark):
    cases = [
        ('"level": 7', "level", 7),
        ('"level": " +7 "', "level", 7),
        ('"level": ""', "level", None),
        ('"level": null', "level", None),
        ('"Level": 7, "more": {"level": 8}', "level", None),
        ('"level": "x", "level": 2', "level", 2),
        ('"level": 2, "level": null', "level", None),
        ('"l\\u0065vel": 3', "level", 3),
        ('"event_ts": -9223372036854775808', "event_ts", -(2**63)),
        ('"revenue_usd": 4.99e-1', "revenue_usd", Decimal("0.499")),
        ('"revenue_usd": 0.0000005', "revenue_usd", Decimal("0.000001")),
        ('"revenue_usd": 1.00000049999999999999999', "revenue_usd", Decimal(1)),
        (
            '"revenue_usd"\n:\n999999999999.999999',
            "revenue_usd",
            Decimal("999999999999.999999"),
        ),
        ('"app_version": 3.10', "app_version", "3.10"),
        ('"app_version": "3.10"', "app_version", "3.10"),
        ('"app_version": 1e400', "app_version", "1e400"),
        (
            '"user_id": 123456789012345678901234567890',
            "user_id",
            "123456789012345678901234567890",
        ),
        ('"result": true', "result", "true"),
        ('"device_model": {"a":[1,null]}', "device_model", '{"a":[1,null]}'),
        (
            '"device_model": "\\"level\\": 1.50", "app_version": 1.0',
            "device_model",
            '"level": 1.50',
        ),
        ('"platform": "\\t IOS\\n\\ud83c\\udfae"', "platform", "\t IOS\n\U0001f3ae"),
        ('"country": ""', "country", ""),
        (
            '"revenue_usd": 0.0005, "device_model": {"level":1.5}',
            "device_model",
            '{"level":1.5}',
        ),
        ('"app_version": [3.10,1e2,"1.50",-0]', "app_version", '[3.10,1e2,"1.50",-0]'),
        (
            '"app_version": {"a":12345678901234567890.5}',
            "app_version",
            '{"a":12345678901234567890.5}',
        ),
        (
            '"revenue\\u005fusd": 123456789012.123456',
            "revenue_usd",
            Decimal("123456789012.123456"),
        ),
        (f'"extra": {"7" * 1200}, "level": 4', "level", 4),
        ('"broken": "x", "items": 1, "level": 1', "level", 1),
    ]
    events_df, rejected_df = parsing.parse_events(
        make_messages_df(spark, [with_id(members) for members, _, _ in cases])
    )
    assert rejected_df.collect() == []
    for row, (members, field, expected) in zip(
        events_df.orderBy("msg_offset").collect(), cases, strict=True
    ):
        assert row[field] == expected, members


def test_invalid_messages_are_rejected_with_raw_payload_and_reason(spark):
    valid = with_id('"level": 1')
    malformed = [
        "",
        " ",
        "null",
        "7",
        '"e"',
        f"[{valid}]",
        valid[:-1],
        valid + "x",
        valid + valid,
        f"{valid},{valid}",
    ]
    malformed += [
        valid + "]}",
        "{'event_id': 'e'}",
        *map(with_id, ("", '"a": NaN', '"a": 01', '"a": "\t"')),
    ]
    malformed += [
        '{"event_id":"x"},{"event_id":"36"}]}',
        with_id("7" * 1200 + ": 1"),
        with_id('"a": 0' + "7" * 1200),
    ]
    expected_reasons = {
        None: "no payload",
        **dict.fromkeys(malformed, "not one well-formed JSON object"),
        "{}": "no event_id",
        '{"event_id": null}': "no event_id",
        with_id('"event_ts": ""'): "invalid number in event_ts",
        with_id('"updated_at": 9223372036854775808'): "invalid number in updated_at",
        with_id(
            '"level": 1.0, "duration_sec": [1]'
        ): "invalid number in duration_sec, level",
        with_id('"level": 1e2'): "invalid number in level",
        with_id('"revenue_usd": " "'): "invalid number in revenue_usd",
        with_id('"revenue_usd": 1e400'): "invalid number in revenue_usd",
    }
    events_df, rejected_df = parsing.parse_events(
        make_messages_df(spark, expected_reasons)
    )
    assert events_df.collect() == []
    assert values(rejected_df, "payload", "reason") == expected_reasons


def parse_payload_in_python(payload: str) -> tuple | None:
    """Return (event_id, updated_at, level, revenue_usd), or None if the payload is invalid."""

    def parse_number(text, pattern: str, limit: int, precision: str = "1"):
        if text is None:
            return None
        value = Decimal(re.fullmatch(pattern, text)[0]).quantize(
            Decimal(precision), ROUND_HALF_UP
        )
        assert abs(value) < limit
        return value

    int_pattern = " *[+-]?[0-9]+ *"
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    try:
        fields = json.loads(payload, parse_int=str, parse_float=str)
        level, amount = (
            None if fields.get(name) == "" else fields.get(name)
            for name in ("level", "revenue_usd")
        )
        int_values = parse_number(
            fields.get("updated_at"), int_pattern, 2**63
        ), parse_number(level, int_pattern, 2**31)
        assert fields["event_id"] is not None
        return (
            fields["event_id"],
            *int_values,
            parse_number(amount, decimal_pattern, 10**12, "0.000001"),
        )
    except (
        ArithmeticError,
        AssertionError,
        AttributeError,
        KeyError,
        TypeError,
        ValueError,
    ):
        return None


def test_fuzzed_payloads_match_python_reference_parser(spark):
    valid = with_id(
        '"updated_at": 17, "level": "3", "x": [{"y": null}], "revenue_usd": 10.0000015'
    )
    rng, payloads = random.Random(0), []
    for _ in range(40_000):
        chars = list(valid)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(
                ["", *'0059.eE+-" \n\\/,:{}[]']
            )
        payloads.append("".join(chars))
    events_df, _ = parsing.parse_events(make_messages_df(spark, payloads))
    expected = [
        (offset, *row)
        for offset, payload in enumerate(payloads)
        if (row := parse_payload_in_python(payload))
    ]
    assert 5000 < len(expected) < 15_000
    assert_rows(
        events_df.select(
            "msg_offset", "event_id", "updated_at", "level", "revenue_usd"
        ),
        expected,
    )


def test_deduplicates_redelivered_messages_but_keeps_all_event_versions(spark):
    messages_df = make_messages_df(
        spark, [with_id('"level": 1'), with_id('"level": 1'), "{"]
    )
    events_df, rejected_df = parsing.parse_events(messages_df.union(messages_df))
    assert (events_df.count(), rejected_df.count()) == (2, 1)


def test_strict_parsing_fails_on_a_rejected_message(spark):
    assert (
        parsing.parse_events(make_messages_df(spark, [{"event_id": "e"}]), strict=True)[
            0
        ].count()
        == 1
    )
    events_df, _ = parsing.parse_events(
        make_messages_df(spark, [{"event_id": "e"}, "{}"]), strict=True
    )
    with pytest.raises(PySparkException, match="message 1 is rejected: no event_id"):
        events_df.collect()


def test_payload_profiling_distinguishes_json_types_and_field_names(spark):
    fields = [
        ('"level": 7, "level": "7"', "level", "string"),
        ('"n": -1.5e400', "n", "number"),
        ('"quoted": "true"', "quoted", "string"),
        ('"blank": ""', "blank", "string"),
        ('"": false', "", "boolean"),
        ('" n": null', " n", "null"),
        ('"a\\" b": [""]', 'a" b', "array"),
        ('"c\\u0022 d": {"x": 1, "x": 2}', 'c" d', "object"),
    ]
    payload = "{" + ", ".join(members for members, _, _ in fields) + "}"
    profile_df = parsing.profile_payload_fields(
        make_messages_df(spark, [payload, '{"cut": 1', '[{"listed": 1}]', None])
    )
    assert_rows(
        profile_df,
        [
            (name, json_type, 1, START, START, name == "level")
            for _, name, json_type in fields
        ],
    )


def test_enforce_schema_casts_backfill_numbers_and_lists_invalid_columns(spark):
    rows = [
        {"line_no": 1, "level": " -3 ", "duration_sec": "", "revenue_usd": "-1e1"},
        {"line_no": 2, "level": "12.0", "duration_sec": "x", "revenue_usd": "NaN"},
    ]
    typed_df = parsing.enforce_schema(make_df(spark, schemas.BACKFILL_EVENTS, rows))
    assert_rows(
        typed_df.select("line_no", *parsing.MEASURE_FIELDS, "bad_columns"),
        [
            (1, -3, None, -10, []),
            (2, None, None, None, ["duration_sec", "level", "revenue_usd"]),
        ],
    )
