"""The three materialized marts, their derived metrics and their exports."""

from pyspark.sql import DataFrame, SparkSession

from playtally import schemas
from playtally.jobs import marts
from playtally.operators import health, kpis, players
from playtally.plans import shared_sql as sql
from playtally.plans.inputs import staged_events
from playtally.plans.workspace import create_scratch_warehouse
from playtally.runtime import new_scratch_path
from playtally.sources.csv import read_export


def _rebuild_and_read_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, staging=True)
    marts.rebuild_marts(warehouse, [name])
    return marts.read_mart(warehouse, name)


def mart_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the daily KPI mart: active users, sessions, new users, payers and revenue."""
    return _rebuild_and_read_mart(spark, data_dir, "daily_kpis")


_DAILY_TOTALS = f"""(
    SELECT event_date,
        count(DISTINCT user_id) FILTER (event_name = 'session_start') AS dau,
        count(*) FILTER (event_name = 'session_start') AS sessions,
        count(DISTINCT user_id) FILTER (event_name = 'user_register') AS new_users,
        count(DISTINCT user_id) FILTER (event_name = 'iap_purchase') AS payers,
        sum(revenue_usd) FILTER (event_name = 'iap_purchase') AS iap,
        sum(revenue_usd) FILTER (event_name = 'ad_impression') AS ads,
        sum(revenue_usd) FILTER ({sql.IS_REVENUE_EVENT}) AS total,
        avg(duration_sec) FILTER (event_name = 'session_end' AND duration_sec > 0) AS seconds
    FROM staged_events GROUP BY event_date)"""
MART_DAILY_KPIS_SQL = f"""
SELECT event_date, dau, sessions, new_users, payers,
    iap::DOUBLE AS iap_revenue_usd, ads::DOUBLE AS ad_revenue_usd, total::DOUBLE AS total_revenue_usd,
    {sql.safe_ratio("total", "dau")} AS arpdau, {sql.safe_ratio("iap", "payers")} AS arppu,
    {sql.safe_ratio("sessions", "dau")} AS sessions_per_user, coalesce(seconds, 0) AS avg_session_duration_sec
FROM {_DAILY_TOTALS}"""


def mart_level_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the funnel mart: users who started, completed, won and failed, per date and level."""
    return _rebuild_and_read_mart(spark, data_dir, "level_funnel_daily")


FUNNEL_RATES = f"""
    {sql.safe_ratio("level_complete_users", "level_start_users")} AS completion_rate,
    {sql.safe_ratio("win_users", "win_users + fail_users")} AS win_rate"""
MART_LEVEL_FUNNEL_DAILY_SQL = f"""
SELECT *, {FUNNEL_RATES} FROM (
    SELECT event_date, level,
        count(DISTINCT user_id) FILTER (event_name = 'level_start') AS level_start_users,
        count(DISTINCT user_id) FILTER (event_name = 'level_complete') AS level_complete_users,
        count(DISTINCT user_id) FILTER (event_name = 'level_complete' AND result = 'win') AS win_users,
        count(DISTINCT user_id) FILTER (event_name = 'level_complete' AND result = 'fail') AS fail_users
    FROM staged_events WHERE event_name IN ('level_start', 'level_complete') AND level IS NOT NULL
    GROUP BY event_date, level)"""


def mart_churn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the churn mart: day-1, day-7 and day-30 churn per install cohort."""
    return _rebuild_and_read_mart(spark, data_dir, "churn_daily")


def _milestone_sql(n: int) -> str:
    active = f"CASE WHEN install_date + {n} <= {sql.LATEST_EVENT_DATE} THEN count(*) FILTER (active_date - install_date = {n}) END"
    return f"{active} AS d{n}_active, {sql.percent(f'installs - {active}', 'installs', 2)} AS d{n}_churn_pct"


MART_CHURN_DAILY_SQL = f"""
SELECT install_date AS event_date, count(DISTINCT user_id) AS installs, {", ".join(map(_milestone_sql, (1, 7, 30)))}
FROM {sql.INSTALLS} LEFT JOIN {sql.ACTIVITY} USING (user_id) GROUP BY install_date"""


def export_marts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all three marts to CSV, then read back and return the level funnel export."""
    warehouse = create_scratch_warehouse(spark, data_dir, staging=True)
    marts.rebuild_marts(warehouse)
    for name in marts.MARTS:
        marts.export_mart(warehouse, name, f"{warehouse.root}/exports")
    return read_export(
        spark,
        f"{warehouse.root}/exports",
        "level_funnel_daily",
        schemas.LEVEL_FUNNEL_DAILY,
    )


EXPORT_MARTS_CSV_SQL = MART_LEVEL_FUNNEL_DAILY_SQL


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most recently updated staged events, newest first."""
    return health.latest_events(staged_events(spark, data_dir))


LATEST_EVENTS_SQL = (
    "SELECT * FROM staged_events ORDER BY updated_at DESC, event_id LIMIT 1000"
)


def export_latest_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 1,000 most recently updated events to CSV, then read back and return the export."""
    export_dir = new_scratch_path(spark, "latest-events")
    marts.export_latest_events(staged_events(spark, data_dir), export_dir)
    return read_export(spark, export_dir, "latest_events", schemas.STAGED_EVENTS)


_EMPTY_TEXT_AS_NULL = ", ".join(
    f"nullif({field.name}, '') AS {field.name}"
    for field in schemas.STAGED_EVENTS
    if field.dataType == schemas.TEXT
)
EXPORT_LATEST_EVENTS_CSV_SQL = (
    f"SELECT * REPLACE ({_EMPTY_TEXT_AS_NULL}) FROM ({LATEST_EVENTS_SQL})"
)


def payer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily paying users as a percentage of active users."""
    return kpis.payer_conversion(kpis.daily_kpis(staged_events(spark, data_dir)))


PAYER_CONVERSION_SQL = f"""
SELECT event_date, dau, payers, {sql.safe_ratio("100 * payers", "dau")} AS conversion_pct FROM {_DAILY_TOTALS}"""


def kpi_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's KPIs and their deltas from the previous day with data."""
    return kpis.kpi_headline(
        kpis.daily_kpis(players.filter_latest_dates(staged_events(spark, data_dir), 2))
    )


KPI_HEADLINE_SQL = f"""
WITH mart AS ({MART_DAILY_KPIS_SQL})
{sql.headline_metric("dau", "dau")} UNION ALL
{sql.headline_metric("sessions", "sessions")} UNION ALL
{sql.headline_metric("total_revenue_usd", "coalesce(total_revenue_usd, 0)")} UNION ALL
{sql.headline_metric("arpdau", "coalesce(arpdau, 0)")} UNION ALL
{sql.headline_metric("new_users", "new_users")} UNION ALL
{sql.headline_metric("payer_pct", sql.safe_ratio("100 * payers", "dau"), with_delta=False)}"""


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact KPIs for every combination of date, platform and country, including all subtotals."""
    return kpis.kpi_cube(staged_events(spark, data_dir))


KPI_CUBE_SQL = f"""
SELECT grouping(event_date) = 0 AS by_date, grouping(platform) = 0 AS by_platform, grouping(country) = 0 AS by_country,
    event_date, platform, country,
    count(DISTINCT user_id) FILTER (event_name = 'session_start') AS active_users,
    count(*) FILTER (event_name = 'session_start') AS sessions,
    count(DISTINCT user_id) FILTER (event_name = 'user_register') AS new_users,
    count(DISTINCT user_id) FILTER (event_name = 'iap_purchase') AS payers,
    (sum(revenue_usd) FILTER ({sql.IS_REVENUE_EVENT}))::DOUBLE AS total_revenue_usd
FROM staged_events GROUP BY CUBE (event_date, platform, country) HAVING count(*) > 0"""


def kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in daily active users, sessions or revenue against the trailing 7-day median."""
    return kpis.detect_kpi_anomalies(staged_events(spark, data_dir))


KPI_ANOMALIES_SQL = f"""
WITH figures AS (
    SELECT event_date, unnest(['dau', 'sessions', 'total_revenue_usd']) AS metric,
        unnest([dau, sessions, coalesce(total, 0)]::DECIMAL(28, 6)[]) AS value
    FROM {_DAILY_TOTALS} WHERE event_date IS NOT NULL),
calendar AS (SELECT DISTINCT event_date + n::INTEGER AS event_date, metric FROM figures, range(8) days(n)),
weeks AS (
    SELECT c.event_date, c.metric, list(coalesce(f.value, 0) ORDER BY n) AS week
    FROM calendar c CROSS JOIN range(8) days(n)
    LEFT JOIN figures f ON f.metric = c.metric AND f.event_date = c.event_date - n::INTEGER
    WHERE c.event_date <= {sql.LATEST_EVENT_DATE} GROUP BY c.event_date, c.metric)
SELECT event_date, metric, own::DOUBLE AS value, usual::DOUBLE AS baseline,
    CASE WHEN usual <= 0 THEN 'no_baseline' WHEN 2 * own > 3 * usual THEN 'spike'
        WHEN 2 * own < usual THEN 'drop' ELSE 'normal' END AS flag
FROM (SELECT event_date, metric, week[1] AS own, list_sort(week[2:])[4] AS usual FROM weeks)"""
