"""Retention and churn reports."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import churn, retention
from playtally.plans import shared_sql as sql
from playtally.plans.inputs import staged_events
from playtally.plans.marts import MART_CHURN_DAILY_SQL


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retained players and the retention rate per install cohort for days 0 to 14."""
    return retention.cohort_retention(staged_events(spark, data_dir))


COHORT_RETENTION_SQL = f"""
SELECT install_date AS cohort_date, (active_date - install_date)::INTEGER AS day_n, count(*) AS retained, cohort_size,
    {sql.percent("count(*)", "cohort_size", 1)} AS retention_pct
FROM (SELECT *, count(*) OVER (PARTITION BY install_date) AS cohort_size FROM {sql.INSTALLS})
JOIN {sql.ACTIVITY} USING (user_id)
WHERE active_date - install_date BETWEEN 0 AND 14 GROUP BY install_date, active_date, cohort_size"""


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each install cohort that has day-0 activity."""
    return retention.get_cohort_sizes(cohort_retention(spark, data_dir))


COHORT_SIZES_SQL = (
    f"SELECT cohort_date, cohort_size FROM ({COHORT_RETENTION_SQL}) WHERE day_n = 0"
)


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retention percentages into a cohort-by-day matrix."""
    return retention.retention_matrix(cohort_retention(spark, data_dir))


RETENTION_MATRIX_SQL = f"""
SELECT cohort_date, {", ".join(f"min(retention_pct) FILTER (day_n = {n}) AS d{n}" for n in range(15))}
FROM ({COHORT_RETENTION_SQL}) GROUP BY cohort_date"""


def recent_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention curves of the five latest cohorts."""
    return retention.recent_cohorts(cohort_retention(spark, data_dir))


RECENT_COHORTS_SQL = f"""
WITH curves AS ({COHORT_RETENTION_SQL})
SELECT * FROM curves WHERE cohort_date IN (SELECT DISTINCT cohort_date FROM curves ORDER BY cohort_date DESC LIMIT 5)"""


def retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-1, day-7 and day-30 retention by registration platform and country."""
    return retention.compute_retention_by_segment(staged_events(spark, data_dir))


RETENTION_BY_SEGMENT_SQL = f"""
SELECT platform, country, day_n, count(*) AS eligible_users, count(active_date) AS retained,
    {sql.percent("count(active_date)", "count(*)", 1)} AS retention_pct
FROM (SELECT *, unnest([1, 7, 30]) AS day_n FROM {sql.INSTALLS} JOIN {sql.REGISTRATIONS} USING (user_id)) u
LEFT JOIN {sql.ACTIVITY} a ON a.user_id = u.user_id AND active_date = install_date + day_n
WHERE install_date + day_n <= {sql.LATEST_EVENT_DATE} GROUP BY platform, country, day_n"""

_LIFETIMES = f"""(
    SELECT (last_active_date - install_date)::INTEGER AS lifetime_days, {sql.LATEST_EVENT_DATE} - last_active_date AS idle_days
    FROM {sql.INSTALLS} JOIN {sql.LAST_ACTIVE_DATES} USING (user_id) WHERE last_active_date >= install_date)"""


def player_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve, treating players who are still active as right-censored."""
    return retention.compute_survival_curve(staged_events(spark, data_dir))


PLAYER_SURVIVAL_CURVE_SQL = f"""
SELECT *, product(1 - churned / at_risk) OVER (ORDER BY lifetime_days) AS survival FROM (
    SELECT lifetime_days, (SELECT count(*) FROM {_LIFETIMES} o WHERE o.lifetime_days >= l.lifetime_days) AS at_risk,
        count(*) FILTER (idle_days >= 7) AS churned, count(*) FILTER (idle_days < 7) AS censored
    FROM {_LIFETIMES} l GROUP BY lifetime_days)"""


def time_to_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of days from install to last session for players not active on the latest day."""
    return churn.time_to_churn(staged_events(spark, data_dir))


TIME_TO_CHURN_SQL = f"""
SELECT lifetime_days AS days_to_churn, count(*) AS user_count FROM {_LIFETIMES} WHERE idle_days > 0 GROUP BY 1"""


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate (never played, or idle for 7+ days) by registration platform and country."""
    return churn.churn_by_segment(staged_events(spark, data_dir))


CHURN_BY_SEGMENT_SQL = f"""
SELECT *, {sql.percent("churned_users", "total_users", 1)} AS churn_pct, platform || ' / ' || country AS label FROM (
    SELECT platform, country, count(*) AS total_users,
        count(*) - count(*) FILTER (last_active_date + 7 > {sql.LATEST_EVENT_DATE}) AS churned_users
    FROM {sql.REGISTRATIONS} LEFT JOIN {sql.LAST_ACTIVE_DATES} USING (user_id) GROUP BY platform, country)"""


def rolling_churn_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of the previous week's active players who were inactive in the latest week."""
    return churn.rolling_churn(staged_events(spark, data_dir))


ROLLING_CHURN_7D_SQL = f"""
WITH base AS (SELECT DISTINCT user_id FROM {sql.ACTIVITY} WHERE {sql.LATEST_EVENT_DATE} - active_date BETWEEN 7 AND 13),
gone AS (FROM base EXCEPT SELECT user_id FROM {sql.ACTIVITY} WHERE {sql.LATEST_EVENT_DATE} - active_date < 7)
SELECT *, {sql.percent("churned_7d", "base_users", 2)} AS churn_rate_7d
FROM (SELECT (SELECT count(*) FROM base) AS base_users, (SELECT count(*) FROM gone) AS churned_7d)"""


def churn_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest mature day-1 and day-7 churn with deltas, plus the latest installs and rolling churn."""
    events = staged_events(spark, data_dir)
    return churn.churn_headline(churn.churn_daily(events), churn.rolling_churn(events))


CHURN_HEADLINE_SQL = f"""
WITH mart AS ({MART_CHURN_DAILY_SQL})
{sql.headline_metric("d1_churn_pct", "d1_churn_pct")} UNION ALL
{sql.headline_metric("d7_churn_pct", "d7_churn_pct")} UNION ALL
{sql.headline_metric("latest_installs", "installs", with_delta=False)} UNION ALL
SELECT 'rolling_churn_7d', coalesce(churn_rate_7d, 0), NULL FROM ({ROLLING_CHURN_7D_SQL})"""


def churn_signal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare client-reported churn events with churn inferred from session inactivity."""
    return churn.churn_signal_audit(staged_events(spark, data_dir))


CHURN_SIGNAL_AUDIT_SQL = f"""
SELECT *, {sql.percent("idle_players", "players", 1)} AS idle_pct FROM (
    SELECT CASE WHEN declared >= last_active_date THEN 'declared' WHEN declared IS NULL THEN 'none'
            ELSE 'returned' END AS signal,
        count(*) AS players, count(*) FILTER (last_active_date + 7 <= {sql.LATEST_EVENT_DATE}) AS idle_players
    FROM {sql.LAST_ACTIVE_DATES}
    LEFT JOIN (
        SELECT user_id, max(event_date) AS declared FROM staged_events WHERE event_name = 'user_churn' GROUP BY user_id
    ) USING (user_id)
    GROUP BY 1)"""
