"""Standalone parsing, type casting, cleaning and deduplication steps."""

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.times import MAX_EPOCH_MS
from playtally.operators import cleaning, parsing, versions
from playtally.plans import inputs
from playtally.plans import shared_sql as sql
from playtally.plans.workspace import create_scratch_warehouse
from playtally.runtime import cached, repartition_small_scan
from playtally.sources.merge import insert_missing_rows


def parse_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid topic message into the fifteen typed event fields."""
    events, _ = parsing.parse_events(
        repartition_small_scan(inputs.topic_messages(spark, data_dir))
    )
    return events


PARSE_EVENT_MESSAGES_SQL = sql.ACCEPTED_EVENTS


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store invalid messages unmodified with a rejection reason, and return the quarantine table."""
    quarantine = create_scratch_warehouse(spark, data_dir).rejected_messages()
    parsed_messages = parsing.parse_messages(
        repartition_small_scan(inputs.topic_messages(spark, data_dir))
    )
    with cached(
        parsing.rejected_messages(parsed_messages), eager=True
    ) as rejected_messages:
        insert_missing_rows(quarantine, rejected_messages)
    return quarantine.read()


QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT msg_offset, msg_key, payload, received_at,
    CASE WHEN payload IS NULL THEN 'no payload' WHEN doc IS NULL THEN 'not one well-formed JSON object'
        WHEN invalid <> '' THEN 'invalid number in ' || invalid ELSE 'no event_id' END AS reason
FROM (
    SELECT *, concat_ws(', ',
        CASE WHEN texts.duration_sec <> '' AND duration_sec IS NULL THEN 'duration_sec' END,
        CASE WHEN texts.event_ts IS NOT NULL AND event_ts IS NULL THEN 'event_ts' END,
        CASE WHEN texts.level <> '' AND level IS NULL THEN 'level' END,
        CASE WHEN texts.revenue_usd <> '' AND revenue_usd IS NULL THEN 'revenue_usd' END,
        CASE WHEN texts.updated_at IS NOT NULL AND updated_at IS NULL THEN 'updated_at' END) AS invalid
    FROM {sql.PARSED_MESSAGES} WHERE NOT accepted)"""


def enforce_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the backfill's numeric columns from strings and list the columns that fail to cast in each row."""
    return parsing.enforce_schema(inputs.backfill_events(spark, data_dir))


ENFORCE_EVENT_SCHEMA_SQL = f"""
SELECT * REPLACE (
        {sql.parse_integer("d.level", "INTEGER")} AS level, {sql.parse_integer("d.duration_sec", "INTEGER")} AS duration_sec,
        {sql.parse_amount("d.revenue_usd")} AS revenue_usd),
    flatten([
        CASE WHEN d.duration_sec <> '' AND {sql.parse_integer("d.duration_sec", "INTEGER")} IS NULL THEN ['duration_sec'] END,
        CASE WHEN d.level <> '' AND {sql.parse_integer("d.level", "INTEGER")} IS NULL THEN ['level'] END,
        CASE WHEN d.revenue_usd <> '' AND {sql.parse_amount("d.revenue_usd")} IS NULL THEN ['revenue_usd'] END
    ]) AS bad_columns
FROM backfill_events d"""


def normalize_text_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the backfill's timestamp strings (mixed formats and time zones) to UTC and derive the event date."""
    normalized_events = cleaning.normalize_timestamps(
        inputs.backfill_events(spark, data_dir)
    )
    return normalized_events.select(
        "line_no", "event_id", "event_ts", "event_date", "updated_at"
    )


def _text_time_sql(column: str) -> str:
    hh_mm_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]"
    pattern = rf"\d{{4}}-\d\d-\d\d([T ]{hh_mm_pattern}:[0-5]\d(\.\d{{1,9}})?(Z|[+-]{hh_mm_pattern})?)?"
    micros = rf"""(
        epoch_us(try_cast({column}[:19] AS TIMESTAMP))
        + rpad(regexp_extract({column}, '\.(\d{{1,6}})', 1), 6, '0')::BIGINT
        - 3600000000 * coalesce(try_cast(regexp_extract({column}, '([+-]\d\d):\d\d$', 1) AS BIGINT), 0)
        - 60000000 * coalesce(try_cast(regexp_replace({column}, '.*([+-])\d\d:(\d\d)$', '\1\2') AS BIGINT), 0))"""
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') THEN
        CASE WHEN abs({micros}) <= {MAX_EPOCH_MS}000 THEN make_timestamp({micros}) END END"""


TEXT_TIMES = f"{_text_time_sql('event_ts')} AS event_ts, {_text_time_sql('updated_at')} AS updated_at"
NORMALIZE_TEXT_TIMESTAMPS_SQL = f"""
SELECT line_no, event_id, event_ts, event_ts::DATE AS event_date, updated_at
FROM (SELECT * REPLACE ({TEXT_TIMES}) FROM backfill_events)"""


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw table's epoch times to UTC timestamps and derive the event date."""
    return cleaning.normalize_timestamps(inputs.raw_events(spark, data_dir))


NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT *, event_ts::DATE AS event_date FROM (SELECT * REPLACE ({sql.EPOCH_TIMES}) FROM raw_events)"""


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace and normalize case in the raw table's categorical columns."""
    return cleaning.normalize_strings(inputs.raw_events(spark, data_dir))


NORMALIZE_STRINGS_SQL = f"SELECT * REPLACE ({sql.CLEAN_TEXT}) FROM raw_events"


def sanitize_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events with missing revenue set to 0 and negative revenue set to null."""
    return cleaning.sanitize_revenue(inputs.raw_events(spark, data_dir))


SANITIZE_REVENUE_SQL = f"SELECT * REPLACE ({sql.CLEAN_REVENUE}) FROM raw_events"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feed rows with a null `event_id`, `user_id` or `updated_at`."""
    return cleaning.drop_incomplete(inputs.event_batches(spark, data_dir))


DROP_INCOMPLETE_SQL = """
SELECT * FROM event_batches WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND updated_at IS NOT NULL"""


def clean_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the full raw table and conform it to the staging schema."""
    return cleaning.clean_events(inputs.raw_events(spark, data_dir))


CLEAN_RAW_EVENTS_SQL = sql.clean_events("FROM raw_events")


def dedup_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the latest version of each event and add its version count."""
    return versions.latest_with_version_count(inputs.event_batches(spark, data_dir))


DEDUP_LATEST_EVENTS_SQL = f"""
SELECT {sql.EVENT_FIELDS}, feed_offset, versions
FROM ({sql.select_latest_versions("FROM event_batches", "feed_offset")})
JOIN (SELECT event_id, count(DISTINCT feed_offset) AS versions FROM event_batches GROUP BY event_id) USING (event_id)"""


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed: select each event's latest version, then clean it or drop it if incomplete."""
    return versions.stage_events(inputs.event_batches(spark, data_dir), "feed_offset")


STAGE_EVENTS_SQL = sql.clean_events(
    sql.select_latest_versions("FROM event_batches", "feed_offset")
)
