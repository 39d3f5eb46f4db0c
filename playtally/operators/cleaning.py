"""Clean raw events into the staging schema. Every step is a narrow transformation, with no shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from playtally import schemas
from playtally.functions import text, times
from playtally.operators.parsing import TIME_FIELDS

REQUIRED_FIELDS = ("event_id", "user_id", "updated_at")

# Columns to trim, grouped by target case. IDs are never modified.
LOWER_CASE_FIELDS = ("event_name", "platform", "result")
UPPER_CASE_FIELDS = ("country", "currency")
FREE_TEXT_FIELDS = ("app_version", "device_model")


def normalize_timestamps(events: DataFrame) -> DataFrame:
    """Convert both time columns to UTC timestamps and add ``event_date``.

    Numeric columns are parsed as epoch milliseconds and string columns as ISO timestamps. Invalid
    values become null and their rows are kept.
    """
    converted = {}
    for name in TIME_FIELDS:
        data_type = events.schema[name].dataType
        if isinstance(data_type, NumericType):
            converted[name] = times.from_epoch_ms(F.col(name))
        elif isinstance(data_type, StringType):
            converted[name] = times.from_text(F.col(name))
    return events.withColumns(converted).withColumn(
        "event_date", F.col("event_ts").cast("date")
    )


def normalize_strings(events: DataFrame) -> DataFrame:
    """Trim the descriptive columns and normalize their case. Nulls are preserved and blank strings become empty."""
    return events.withColumns(
        {name: text.lower(text.strip(F.col(name))) for name in LOWER_CASE_FIELDS}
        | {name: text.upper(text.strip(F.col(name))) for name in UPPER_CASE_FIELDS}
        | {name: text.strip(F.col(name)) for name in FREE_TEXT_FIELDS}
    )


def sanitize_revenue(events: DataFrame) -> DataFrame:
    """Replace null amounts with 0 and negative amounts with null. Not idempotent: a second pass gives 0 for both."""
    amount = F.col("revenue_usd")
    return events.withColumn(
        "revenue_usd",
        F.when(amount.isNull(), 0).when(amount >= 0, amount).cast(schemas.MONEY),
    )


def is_complete(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Return whether all ``required`` columns are non-null. Empty strings are accepted."""
    return reduce(and_, (F.col(name).isNotNull() for name in required))


def drop_incomplete(
    events: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop rows with a null in any ``required`` column."""
    return events.filter(is_complete(required))


def clean_values(events: DataFrame) -> DataFrame:
    """Clean timestamps, strings and revenue without dropping rows. Extra columns follow the staging columns."""
    cleaned = (
        events.transform(normalize_timestamps)
        .transform(normalize_strings)
        .transform(sanitize_revenue)
    )
    staging_columns = schemas.STAGED_EVENTS.names
    return cleaned.select(
        *staging_columns,
        *(name for name in events.columns if name not in staging_columns)
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Clean events for staging, dropping those without an ``event_id``, a ``user_id`` or a valid ``updated_at``."""
    return drop_incomplete(clean_values(events))
