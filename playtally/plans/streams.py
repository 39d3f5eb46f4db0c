"""Streaming jobs replayed over a snapshot, with a stop and restart partway through."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import shared_sql as sql
from playtally.plans.inputs import table_path
from playtally.plans.marts import MART_CHURN_DAILY_SQL, MART_DAILY_KPIS_SQL
from playtally.plans.preparation import STAGE_EVENTS_SQL
from playtally.plans.workspace import create_scratch_warehouse
from playtally.streaming.behaviour import PlayVisits, SessionPairing
from playtally.streaming.ingest import (
    FeedToRaw,
    IngestHealth,
    TopicToLanding,
    TopicToStaging,
)
from playtally.streaming.lifecycle import LapseAlerts, LiveChurn
from playtally.streaming.metrics import CorrectedRevenue, LiveActivity, LiveKpis
from playtally.streaming.replay import replay


def land_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unparsed topic messages to an empty landing table and return that table."""
    return replay(
        TopicToLanding(create_scratch_warehouse(spark, data_dir)),
        table_path(data_dir, "topic_messages"),
    )


LAND_TOPIC_MESSAGES_SQL = "SELECT * FROM topic_messages"


def stream_topic_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the staging table, refreshing the marts, and return the staging table."""
    job = TopicToStaging(create_scratch_warehouse(spark, data_dir, staging=True))
    return replay(job, table_path(data_dir, "topic_messages"))


_USABLE_MESSAGES = sql.clean_events(
    sql.ACCEPTED_EVENTS, kept=f"{sql.STAGED_COLUMNS}, msg_offset"
)
STREAM_TOPIC_TO_STAGING_SQL = sql.upsert_events(
    "staged_events",
    sql.select_latest_versions(_USABLE_MESSAGES, "msg_offset"),
    sql.STAGED_COLUMNS,
)


def stream_raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's stream of event versions into the raw table and return that table."""
    return replay(
        FeedToRaw(create_scratch_warehouse(spark, data_dir, raw=True)),
        table_path(data_dir, "event_batches"),
    )


STREAM_RAW_UPSERT_SQL = sql.upsert_events(
    "raw_events",
    sql.select_latest_versions("FROM event_batches", "feed_offset"),
    sql.EVENT_FIELDS,
)


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly topic metrics: volume, redeliveries, and rejected and late messages."""
    return replay(
        IngestHealth(create_scratch_warehouse(spark, data_dir)),
        table_path(data_dir, "topic_messages"),
    )


STREAM_INGEST_HEALTH_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
    count(*) FILTER (NOT accepted) AS rejected, count(*) FILTER (delay > 300000) AS late, max(delay) AS max_delay_ms
FROM (
    SELECT *, CASE WHEN accepted AND updated_at > 0
        THEN epoch_us(date_trunc('millisecond', received_at)) // 1000 - updated_at END AS delay
    FROM {sql.PARSED_MESSAGES})
JOIN (SELECT msg_offset, count(*) AS copies FROM topic_messages GROUP BY msg_offset) USING (msg_offset)
GROUP BY 1"""


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily KPI mart from the staged event stream."""
    return replay(
        LiveKpis(create_scratch_warehouse(spark, data_dir)),
        table_path(data_dir, "staged_events"),
    )


STREAM_DAILY_KPIS_SQL = MART_DAILY_KPIS_SQL


def stream_cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the churn mart from the staged event stream."""
    return replay(
        LiveChurn(create_scratch_warehouse(spark, data_dir)),
        table_path(data_dir, "staged_events"),
    )


STREAM_COHORT_CHURN_SQL = MART_CHURN_DAILY_SQL


def stream_corrected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue by country and source, applying event corrections from the feed."""
    return replay(
        CorrectedRevenue(create_scratch_warehouse(spark, data_dir)),
        table_path(data_dir, "event_batches"),
    )


STREAM_CORRECTED_REVENUE_SQL = f"""
SELECT event_date, country, event_name, count(*) AS events, coalesce(sum(revenue_usd), 0)::DOUBLE AS revenue
FROM ({STAGE_EVENTS_SQL}) WHERE {sql.IS_REVENUE_EVENT} GROUP BY ALL"""


def stream_live_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, purchases and revenue by platform in one-hour windows sliding every 15 minutes."""
    return replay(
        LiveActivity(create_scratch_warehouse(spark, data_dir)),
        table_path(data_dir, "staged_events"),
    )


STREAM_LIVE_ACTIVITY_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(earlier) AS window_start, platform, count(*) AS events,
    count(*) FILTER (event_name = 'session_start') AS sessions,
    count(*) FILTER (event_name = 'iap_purchase') AS purchases,
    coalesce(sum(revenue_usd) FILTER ({sql.IS_REVENUE_EVENT}), 0)::DOUBLE AS revenue_usd
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM staged_events WHERE event_ts IS NOT NULL) GROUP BY 1, 2"""


def stream_play_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's events into visits by inactivity gap, ignoring client session IDs."""
    return replay(
        PlayVisits(create_scratch_warehouse(spark, data_dir)),
        table_path(data_dir, "staged_events"),
    )


STREAM_PLAY_VISITS_SQL = f"""
WITH gaps AS (
    SELECT *,
        epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS gap
    FROM staged_events WHERE event_ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS visit_no
    FROM gaps)
SELECT user_id, min(event_ts) AS visit_start, max(event_ts) AS visit_end, count(*) AS events,
    coalesce(sum(revenue_usd) FILTER ({sql.IS_REVENUE_EVENT}), 0)::DOUBLE AS revenue_usd
FROM numbered GROUP BY user_id, visit_no"""


def stream_session_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session start to its end event, with nulls if the session never closed."""
    return replay(
        SessionPairing(create_scratch_warehouse(spark, data_dir)),
        table_path(data_dir, "staged_events"),
    )


STREAM_SESSION_PAIRING_SQL = """
SELECT s.event_id AS start_event_id, s.session_id, s.user_id, e.event_id AS end_event_id,
    e.duration_sec AS reported_sec, (epoch_us(e.event_ts) - epoch_us(s.event_ts)) / 1000000 AS measured_sec
FROM (FROM staged_events WHERE event_name = 'session_start' AND session_id <> '' AND event_ts IS NOT NULL) s
LEFT JOIN (FROM staged_events WHERE event_name = 'session_end') e
    ON e.session_id = s.session_id AND e.event_ts BETWEEN s.event_ts AND s.event_ts + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY e.event_ts, e.event_id) = 1"""


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a player is inactive for seven days, with their return date if any."""
    return replay(
        LapseAlerts(create_scratch_warehouse(spark, data_dir)),
        table_path(data_dir, "staged_events"),
    )


STREAM_LAPSE_ALERTS_SQL = f"""
SELECT user_id, active_date AS last_active_date, active_date + 7 AS alert_date,
    lead(active_date) OVER (PARTITION BY user_id ORDER BY active_date) AS returned_date
FROM {sql.ACTIVITY}
QUALIFY (returned_date IS NULL OR returned_date > alert_date) AND alert_date <= {sql.LATEST_EVENT_DATE}"""
