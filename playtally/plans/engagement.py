"""Exact and approximate engagement and session reports."""

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs.marts import refresh_audiences
from playtally.operators import engagement, funnels, sessions, sketches
from playtally.plans import shared_sql as sql
from playtally.plans.inputs import staged_events
from playtally.plans.workspace import create_scratch_warehouse


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's streaks of consecutive active days and the gaps between them."""
    return engagement.activity_streaks(staged_events(spark, data_dir))


ACTIVITY_STREAKS_SQL = f"""
SELECT user_id, min(active_date) AS start_date, max(active_date) AS end_date, count(*)::INTEGER AS streak_days,
    (min(active_date) - lag(max(active_date)) OVER (PARTITION BY user_id ORDER BY island) - 1)::INTEGER
        AS idle_days_before
FROM (
    SELECT *, active_date - (row_number() OVER (PARTITION BY user_id ORDER BY active_date))::INTEGER AS island
    FROM {sql.ACTIVITY})
GROUP BY user_id, island"""


def active_user_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (DAU/MAU) for each day."""
    return engagement.active_user_stickiness(staged_events(spark, data_dir))


ACTIVE_USER_STICKINESS_SQL = f"""
SELECT *, {sql.safe_ratio("dau", "mau")} AS stickiness FROM (
    SELECT event_date, count(DISTINCT user_id) FILTER (active_date = event_date) AS dau,
        count(DISTINCT user_id) FILTER (active_date > event_date - 7) AS wau, count(DISTINCT user_id) AS mau
    FROM (SELECT DISTINCT event_date FROM staged_events WHERE event_date IS NOT NULL)
    LEFT JOIN {sql.ACTIVITY} ON active_date BETWEEN event_date - 29 AND event_date GROUP BY event_date)"""


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the weekly change in active users into new, retained, returning and lapsed players."""
    return engagement.weekly_growth_accounting(staged_events(spark, data_dir))


WEEKLY_GROWTH_ACCOUNTING_SQL = f"""
WITH weeks AS (
    SELECT *, min(week_start) OVER (PARTITION BY user_id) AS first_week
    FROM (SELECT DISTINCT user_id, date_trunc('week', active_date)::DATE AS week_start FROM {sql.ACTIVITY}))
SELECT week_start, count(first_week) AS active_users, count(*) FILTER (first_week = week_start) AS first_time_users,
    count(first_week) FILTER (was_active) AS retained_users,
    count(*) FILTER (first_week < week_start AND was_active IS NULL) AS returning_users,
    count(*) FILTER (first_week IS NULL) AS lapsed_users
FROM weeks
FULL JOIN (SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM weeks) USING (user_id, week_start)
WHERE week_start <= {sql.LATEST_EVENT_DATE} GROUP BY week_start"""


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of active users on each app version per day and platform."""
    return engagement.app_version_adoption(staged_events(spark, data_dir))


APP_VERSION_ADOPTION_SQL = """
SELECT event_date, platform, app_version, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date, platform) AS share
FROM (
    SELECT * FROM staged_events WHERE event_name = 'session_start' AND event_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_date, user_id ORDER BY event_ts DESC NULLS LAST, event_id DESC) = 1)
GROUP BY event_date, platform, app_version"""


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered onboarding funnel: registration, first session, level start, win and first purchase."""
    return funnels.onboarding_funnel(staged_events(spark, data_dir))


def _funnel_step_sql(step_no: int, condition: str) -> str:
    return f"""step{step_no} AS (
    SELECT {step_no} AS step_no, user_id, began, min(event_ts) AS reached
    FROM step{step_no - 1} p JOIN staged_events USING (user_id)
    WHERE {condition} AND event_ts >= p.reached GROUP BY user_id, began)"""


ONBOARDING_FUNNEL_SQL = f"""
WITH step1 AS (
    SELECT 1 AS step_no, user_id, min(event_ts) AS began, min(event_ts) AS reached
    FROM staged_events WHERE event_name = 'user_register' AND event_ts IS NOT NULL GROUP BY user_id),
{_funnel_step_sql(2, "event_name = 'session_start'")},
{_funnel_step_sql(3, "event_name = 'level_start'")},
{_funnel_step_sql(4, "event_name = 'level_complete' AND result = 'win'")},
{_funnel_step_sql(5, "event_name = 'iap_purchase'")}
SELECT step_no, step, count(user_id) AS users,
    count(user_id) / nullif(lag(count(user_id)) OVER (ORDER BY step_no), 0) AS step_rate,
    median(epoch_us(reached) - epoch_us(began)) / 1000000 AS median_sec
FROM (VALUES (1, 'user_register'), (2, 'session_start'), (3, 'level_start'), (4, 'level_win'), (5, 'iap_purchase'))
    steps(step_no, step)
LEFT JOIN ({" UNION ALL ".join(f"FROM step{n}" for n in range(1, 6))}) USING (step_no) GROUP BY step_no, step"""


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time range, reported duration, level counts, revenue and completeness."""
    return sessions.summarize_sessions(staged_events(spark, data_dir))


SESSION_SUMMARIES_SQL = f"""
SELECT session_id, first(user_id ORDER BY event_ts NULLS LAST, event_id) AS user_id, count(*) AS events,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts,
    max(duration_sec) FILTER (event_name = 'session_end' AND duration_sec > 0) AS reported_sec,
    count(*) FILTER (event_name = 'level_start') AS levels_started,
    count(*) FILTER (event_name = 'level_complete' AND result = 'win') AS levels_won,
    coalesce(sum(revenue_usd) FILTER ({sql.IS_REVENUE_EVENT}), 0)::DOUBLE AS revenue_usd,
    count(DISTINCT event_name) FILTER (event_name IN ('session_start', 'session_end')) = 2 AS is_complete
FROM staged_events WHERE session_id <> '' GROUP BY session_id"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour."""
    return sessions.compute_peak_concurrent_sessions(staged_events(spark, data_dir))


PEAK_CONCURRENT_SESSIONS_SQL = """
WITH spans AS (
    SELECT event_ts - to_seconds(duration_sec) AS begins, event_ts AS ends, date_trunc('hour', begins) AS hour_start
    FROM staged_events WHERE event_name = 'session_end' AND event_ts IS NOT NULL AND duration_sec > 0),
instants AS (SELECT hour_start, begins AS instant FROM spans UNION SELECT hour_start, hour_start FROM spans),
levels AS (
    SELECT i.hour_start, count(*) AS sessions_open
    FROM instants i JOIN spans ON begins <= instant AND instant < ends GROUP BY i.hour_start, instant)
SELECT hour_start, sessions_begun, max(sessions_open) AS peak_open
FROM (SELECT hour_start, count(*) AS sessions_begun FROM spans GROUP BY hour_start) JOIN levels USING (hour_start)
GROUP BY hour_start, sessions_begun"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per day and country, and use them to estimate DAU, WAU and MAU."""
    return sketches.estimate_active_users(
        refresh_audiences(create_scratch_warehouse(spark, data_dir, staging=True))
    )


def approx_weekly_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in active players for each pair of weeks."""
    return sketches.weekly_overlap(staged_events(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of session and level durations per day and platform."""
    return sketches.duration_percentiles(staged_events(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy hitters: users who generate a disproportionate share of events."""
    return sketches.heavy_users(staged_events(spark, data_dir))
