"""Data quality checks and audits for the warehouse layers and loaders."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import schemas
from playtally.jobs import marts
from playtally.jobs.warehouse import RAW_LOADER, STAGING_LOADER
from playtally.operators import cursor, health, parsing, quality, versions
from playtally.plans import inputs
from playtally.plans import shared_sql as sql
from playtally.plans.marts import (
    MART_CHURN_DAILY_SQL,
    MART_DAILY_KPIS_SQL,
    MART_LEVEL_FUNNEL_DAILY_SQL,
)
from playtally.runtime import repartition_small_scan
from playtally.sources.load_state import get_watermark


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw table, the staging table and the three marts."""
    staged = inputs.staged_events(spark, data_dir)
    mart_dfs = {name: mart.build(staged) for name, mart in marts.MARTS.items()}
    return marts.row_counts(inputs.raw_events(spark, data_dir), staged, mart_dfs)


WAREHOUSE_ROW_COUNTS_SQL = f"""
SELECT 'raw.game_events' AS tbl, count(*) AS "rows" FROM raw_events
UNION ALL SELECT 'staging.game_events', count(*) FROM staged_events
UNION ALL SELECT 'marts.daily_kpis', count(*) FROM ({MART_DAILY_KPIS_SQL})
UNION ALL SELECT 'marts.level_funnel_daily', count(*) FROM ({MART_LEVEL_FUNNEL_DAILY_SQL})
UNION ALL SELECT 'marts.churn_daily', count(*) FROM ({MART_CHURN_DAILY_SQL})"""


def loader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each loader's watermark as a timestamp and its lag behind the latest watermark."""
    return health.loader_lag(inputs.load_state(spark, data_dir))


LOADER_LAG_SQL = f"""
SELECT asset_key, date_trunc('second', {sql.from_epoch_ms("mark")}) AS mark_time, lag_ms / 1000 AS lag_sec,
    CASE WHEN mark IS NULL THEN 'Not started yet' WHEN lag_ms < 60000 THEN 'in sync'
        ELSE (lag_ms // 60000) || 'm behind' END AS status
FROM (
    SELECT asset_key, CASE WHEN last_updated_at > 0 THEN last_updated_at END AS mark,
        max(last_updated_at) OVER () - mark AS lag_ms
    FROM load_state)"""


def event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged events by event name, most frequent first."""
    return health.event_distribution(inputs.staged_events(spark, data_dir))


EVENT_DISTRIBUTION_SQL = (
    "SELECT event_name, count(*) AS cnt FROM staged_events GROUP BY event_name"
)

_CHECKED_TABLES = (inputs.staged_events, inputs.raw_events, inputs.event_batches)


def check_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null and uniqueness checks on the keys of the staging table and its upstream layers."""
    checks = (
        quality.check_keys(read_table(spark, data_dir)).select(
            F.lit(read_table.__name__).alias("table_name"), "*"
        )
        for read_table in _CHECKED_TABLES
    )
    return reduce(DataFrame.unionByName, checks)


CHECK_EVENT_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{read_table.__name__}' AS table_name, '{check}' AS check_name, '{column}' AS column_name,
        {violations} AS violations, violations = 0 AS passed
    FROM {read_table.__name__}"""
    for read_table in _CHECKED_TABLES
    for check, column, violations in (
        ("not_null", "event_id", "count(*) - count(event_id)"),
        ("not_null", "user_id", "count(*) - count(user_id)"),
        ("unique", "event_id", "count(event_id) - count(DISTINCT event_id)"),
    )
)


def reconcile_raw_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw events that are missing or have a different version in staging, and flag those that will load."""
    watermark = get_watermark(inputs.load_state(spark, data_dir), STAGING_LOADER)
    raw = inputs.raw_events(spark, data_dir)
    staged = inputs.staged_events(spark, data_dir)
    return versions.reconcile(raw, staged, cursor.cursor_position(watermark))


RECONCILE_RAW_STAGING_SQL = f"""
SELECT *, status IN ('missing', 'outdated') AND raw_updated_at > {sql.loader_watermark(STAGING_LOADER)} AS will_load FROM (
    SELECT r.event_id,
        CASE WHEN r.user_id IS NULL OR r.version IS NULL THEN 'unusable' WHEN s.event_id IS NULL THEN 'missing'
            WHEN s.updated_at < r.version THEN 'outdated' WHEN s.updated_at > r.version THEN 'ahead' END AS status,
        r.updated_at AS raw_updated_at, s.updated_at AS staged_updated_at
    FROM (SELECT *, {sql.from_epoch_ms("updated_at")} AS version FROM raw_events) r
    LEFT JOIN staged_events s ON s.event_id = r.event_id)
WHERE status IS NOT NULL"""


def cursor_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the watermark advances per batch and how many late rows each lookback window would skip."""
    watermark = get_watermark(inputs.load_state(spark, data_dir), RAW_LOADER)
    return cursor.cursor_loss_audit(inputs.event_batches(spark, data_dir), watermark)


_RAW_MARK = sql.mark(RAW_LOADER)
CURSOR_LOSS_AUDIT_SQL = f"""
WITH keyed AS (SELECT DISTINCT * FROM event_batches WHERE event_id IS NOT NULL),
marked AS (
    SELECT batch_no, updated_at, unnest([0, 300000, 3600000, 86400000])::BIGINT AS lookback_ms,
        greatest({_RAW_MARK}, (SELECT max(updated_at) FROM keyed WHERE batch_no < k.batch_no)) AS mark_before,
        greatest({_RAW_MARK}, (SELECT max(updated_at) FROM keyed WHERE batch_no <= k.batch_no)) AS mark_after
    FROM keyed k)
SELECT batch_no, lookback_ms, mark_before, mark_after,
    count(*) FILTER (updated_at > greatest(0, mark_before - lookback_ms)) AS rows_loaded,
    count(*) FILTER (updated_at > 0) - rows_loaded AS rows_late,
    count(*) FILTER (coalesce(updated_at, 0) <= 0) AS rows_unversioned
FROM marked GROUP BY batch_no, lookback_ms, mark_before, mark_after"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's JSON fields, their types and when they were seen, to detect schema drift."""
    return parsing.profile_payload_fields(
        repartition_small_scan(inputs.topic_messages(spark, data_dir))
    )


PAYLOAD_FIELD_CENSUS_SQL = f"""
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen,
    field_name IN {schemas.EVENT_FIELDS} AS is_declared
FROM (
    SELECT received_at, field.key AS field_name, field.type AS kind FROM {sql.JSON_OBJECTS}, json_each(doc) field
    QUALIFY row_number() OVER (PARTITION BY msg_offset, field.key ORDER BY field.id DESC) = 1)
GROUP BY 1, 2"""


def event_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged events that pass the key checks but violate an event validation rule."""
    return quality.event_rule_audit(inputs.staged_events(spark, data_dir))


_PLAYS = f"({sql.IS_REVENUE_EVENT} OR event_name IN ('session_start', 'session_end', 'level_start', 'level_complete'))"
EVENT_RULE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT event_id, '{rule}' AS rule FROM staged_events e WHERE {violation_condition}"
    for rule, violation_condition in {
        "unknown_name": f"event_name IS NULL OR NOT ({_PLAYS} OR event_name IN ('user_register', 'user_churn'))",
        "no_time": "event_ts IS NULL",
        "no_session": f"{_PLAYS} AND coalesce(session_id, '') = ''",
        "bad_level": "event_name IN ('level_start', 'level_complete') AND (level IS NULL OR level < 1)",
        "bad_result": "event_name = 'level_complete' AND (result IS NULL OR result NOT IN ('win', 'fail'))",
        "bad_duration": "event_name IN ('session_end', 'level_complete') AND (duration_sec >= 1) IS NOT TRUE",
        "bad_revenue": f"coalesce({sql.IS_REVENUE_EVENT}, false) <> coalesce(revenue_usd > 0, false)",
        "not_registered": f"""{_PLAYS} AND event_ts IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM staged_events r
            WHERE r.event_name = 'user_register' AND r.user_id = e.user_id AND r.event_ts <= e.event_ts)""",
    }.items()
)


def double_fired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate events sent under different ids and their excess revenue, per day and event name."""
    return quality.double_fired_events(inputs.staged_events(spark, data_dir))


DOUBLE_FIRED_EVENTS_SQL = f"""
SELECT event_date, event_name, count(*) AS surplus_events, count(DISTINCT user_id) AS users,
    coalesce(sum(revenue_usd) FILTER ({sql.IS_REVENUE_EVENT}), 0)::DOUBLE AS surplus_revenue_usd
FROM (
    SELECT * FROM staged_events WHERE event_ts IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY event_date, event_name, user_id, session_id, event_ts, level, result, duration_sec, revenue_usd
    ) > 1)
GROUP BY event_date, event_name"""


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of days from event date to last update, showing when a day's data is final."""
    return health.event_lateness(inputs.staged_events(spark, data_dir))


EVENT_LATENESS_SQL = f"""
SELECT days_late, count(*) AS events, coalesce(sum(revenue_usd) FILTER ({sql.IS_REVENUE_EVENT}), 0)::DOUBLE AS revenue_usd,
    max(share) AS final_share
FROM (
    SELECT *, greatest(updated_at::DATE - event_date, 0)::INTEGER AS days_late,
        cume_dist() OVER (ORDER BY days_late) AS share
    FROM staged_events WHERE event_date IS NOT NULL)
GROUP BY days_late"""
