"""Helpers for UTC timestamps stored as ``TIMESTAMP_NTZ``.

All helpers use interval arithmetic from the epoch. Spark's ``timestamp_millis``,
``timestampdiff`` and ``date_trunc`` depend on the session time zone and are off by an hour around
daylight saving time (DST) transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.arithmetic import integer_divide

# The range of 64-bit nanosecond timestamps, years 1677 to 2262. Values outside it are invalid.
MAX_EPOCH_MS = 9_223_372_036_854
MICROS_PER_SECOND = 1_000_000

_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:\z|[T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,9}})?))"
    rf"(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
)
_UTC_OFFSET_PATTERN = rf"([+-]{_HOUR_MINUTE_PATTERN})\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_interval(seconds: Column) -> Column:
    """Convert a number of seconds to an interval."""
    return F.expr("INTERVAL '1' SECOND") * seconds


def from_epoch_ms(ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null if out of range."""
    return F.when(
        ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS),
        _epoch() + F.expr("INTERVAL '0.001' SECOND") * ms,
    )


def from_text(text: Column) -> Column:
    """Parse an ISO date or datetime as a UTC timestamp floored to microseconds, or null if invalid.

    The time follows ``T`` or a space and may have up to nine fractional digits, then ``Z`` or an offset.
    Values without a time zone are treated as UTC.
    """
    local_ts = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    offset = F.nullif(F.regexp_extract(text, _UTC_OFFSET_PATTERN, 1), F.lit(""))
    utc_ts = local_ts - F.coalesce(offset, F.lit("00:00")).cast(
        "interval hour to minute"
    )
    return F.when(
        utc_ts.between(
            from_epoch_ms(F.lit(-MAX_EPOCH_MS)), from_epoch_ms(F.lit(MAX_EPOCH_MS))
        ),
        utc_ts,
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return integer_divide(end - start, F.expr("INTERVAL '0.000001' SECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def _periods_since_epoch(time: Column, period_micros: int) -> Column:
    micros = micros_between(_epoch(), time)
    return integer_divide(micros - F.pmod(micros, F.lit(period_micros)), period_micros)


def epoch_ms(time: Column) -> Column:
    """Convert ``time`` to epoch milliseconds, rounding down."""
    return _periods_since_epoch(time, 1000)


def period_index(time: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``time``, counted from the epoch."""
    return _periods_since_epoch(time, period_seconds * MICROS_PER_SECOND)


def truncate_to_hour(time: Column) -> Column:
    """Truncate ``time`` to the start of the hour."""
    return _epoch() + seconds_interval(period_index(time, 3600) * 3600)
