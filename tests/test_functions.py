"""Unit tests for the shared column expressions."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from playtally import schemas
from playtally.functions import text, times
from playtally.functions.arithmetic import percent
from tests.building import make_df
from tests.comparing import values


def assert_maps(spark, column_fn, cases: dict, data_type=schemas.TEXT) -> None:
    input_df = make_df(
        spark, schemas.schema(given=data_type), [{"given": value} for value in cases]
    )
    assert (
        values(
            input_df.withColumn("result", column_fn(F.col("given"))), "given", "result"
        )
        == cases
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    cases = {
        "\t a b\r\n": "a b",
        "\u00a0\u2003\x1fa\x85\u3000": "a",
        "\u200ba": "\u200ba",
        " ": "",
        None: None,
    }
    assert_maps(spark, text.strip, cases)


def test_case_conversion_ignores_locale(spark):
    assert_maps(spark, text.lower, {"IOS": "ios", "WÏN I": "wïn i"})
    assert_maps(spark, text.upper, {"in": "IN", "äi": "ÄI"})


def test_from_epoch_ms_returns_null_outside_supported_range(spark):
    limit = times.MAX_EPOCH_MS
    cases = {
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_000),
        1_772_937_000_123: datetime(2026, 3, 8, 2, 30, 0, 123_000),
        limit: datetime(2262, 4, 11, 23, 47, 16, 854_000),
        -limit: datetime(1677, 9, 21, 0, 12, 43, 146_000),
    }
    invalid = [None, limit + 1, -limit - 1, 2**63 - 1, -(2**63)]
    assert_maps(
        spark, times.from_epoch_ms, cases | dict.fromkeys(invalid), schemas.LONG
    )


def test_epoch_ms_rounds_down_before_and_after_epoch(spark):
    cases = {
        datetime(1970, 1, 1, 0, 0, 0, 1999): 1,
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
    }
    assert_maps(spark, times.epoch_ms, cases, schemas.UTC_TIME)


def test_from_text_accepts_only_documented_timestamp_formats(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-01-01T01:00:00+03:00": datetime(2025, 12, 31, 22),
        "2026-01-01T00:00:00-00:30": datetime(2026, 1, 1, 0, 30),
        "1969-12-31T23:59:59.999999999Z": datetime(1969, 12, 31, 23, 59, 59, 999_999),
        "2262-04-12T00:00:00+01:00": datetime(2262, 4, 11, 23),
    }
    invalid = [
        None,
        "",
        "now",
        "1767225600000",
        "2026-02-29",
        "2026-1-1",
        "2026-01-01Z",
        " 2026-01-01",
        "2262-04-12",
    ]
    invalid += [
        f"2026-01-01T{suffix}"
        for suffix in ("24:00:00", "10:00", "10:00:60", "10:00:00.", "10:00:00+0100")
    ]
    assert_maps(spark, times.from_text, valid | dict.fromkeys(invalid))


def test_percent_rounds_exact_value_half_up(spark):
    counts_df = spark.range(1, 161).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    for whole, part, result in counts_df.withColumn(
        "result", percent(F.col("part"), F.col("whole"), 1)
    ).collect():
        assert result == float(
            (Decimal(100 * part) / whole).quantize(Decimal("0.1"), ROUND_HALF_UP)
        )
