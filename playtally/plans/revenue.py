"""Revenue reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators import revenue
from playtally.plans import shared_sql as sql
from playtally.plans.inputs import staged_events


def _load_revenue_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_segment(staged_events(spark, data_dir))


def _revenue_sql(*group_keys: str) -> str:
    return f"""
    SELECT {", ".join(group_keys)}, coalesce(sum(revenue_usd), 0)::DOUBLE AS revenue FROM staged_events
    WHERE {sql.IS_REVENUE_EVENT} AND {" AND ".join(f"{key} IS NOT NULL" for key in group_keys)} GROUP BY ALL"""


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and distinct players by day, platform, country and revenue source."""
    return _load_revenue_segments(spark, data_dir).withColumn(
        "revenue", F.col("revenue").cast("double")
    )


REVENUE_BY_SEGMENT_SQL = f"""
SELECT event_date, platform, country, event_name, sum(revenue_usd)::DOUBLE AS revenue, count(DISTINCT user_id) AS users
FROM staged_events WHERE {sql.IS_REVENUE_EVENT} GROUP BY ALL"""


def revenue_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day and platform."""
    return revenue.revenue_by_platform(_load_revenue_segments(spark, data_dir))


REVENUE_BY_PLATFORM_SQL = _revenue_sql("event_date", "platform")


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time revenue by country, highest first."""
    return revenue.revenue_by_country(_load_revenue_segments(spark, data_dir))


REVENUE_BY_COUNTRY_SQL = _revenue_sql("country")


def revenue_by_country_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time revenue by country and source (in-app purchases or ads)."""
    return revenue.revenue_by_country_source(_load_revenue_segments(spark, data_dir))


REVENUE_BY_COUNTRY_SOURCE_SQL = _revenue_sql("country", "event_name")


def payers_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payers per day and platform by summing the per-country counts."""
    return revenue.payers_by_platform(_load_revenue_segments(spark, data_dir))


PAYERS_BY_PLATFORM_SQL = """
SELECT event_date, platform, count(*) AS users
FROM (SELECT DISTINCT event_date, platform, country, user_id FROM staged_events WHERE event_name = 'iap_purchase')
WHERE event_date IS NOT NULL AND platform IS NOT NULL GROUP BY ALL"""


def revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time revenue by source (in-app purchases or ads)."""
    return revenue.revenue_split(staged_events(spark, data_dir))


REVENUE_SPLIT_SQL = """
SELECT 'IAP' AS source, coalesce(sum(revenue_usd), 0)::DOUBLE AS revenue
FROM staged_events WHERE event_name = 'iap_purchase'
UNION ALL SELECT 'Ad', coalesce(sum(revenue_usd), 0)::DOUBLE FROM staged_events WHERE event_name = 'ad_impression'"""


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of daily revenue."""
    return revenue.cumulative_revenue(staged_events(spark, data_dir))


CUMULATIVE_REVENUE_SQL = f"""
SELECT event_date, total::DOUBLE AS total_revenue_usd,
    (CASE WHEN total IS NOT NULL THEN sum(total) OVER (ORDER BY event_date NULLS LAST) END)::DOUBLE AS cum_revenue
FROM (SELECT event_date, sum(revenue_usd) FILTER ({sql.IS_REVENUE_EVENT}) AS total FROM staged_events GROUP BY event_date)"""


def cohort_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's cumulative revenue per install for days 0 to 30."""
    return revenue.cohort_ltv_curve(staged_events(spark, data_dir))


COHORT_LTV_CURVE_SQL = f"""
WITH grid AS (
    SELECT install_date, cohort_size, unnest(range(31))::INTEGER AS day_n
    FROM (SELECT install_date, count(*) AS cohort_size FROM {sql.INSTALLS} GROUP BY install_date)),
earned AS (
    SELECT install_date, event_date - install_date AS day_n, sum(revenue_usd) AS amount
    FROM staged_events JOIN {sql.INSTALLS} USING (user_id) WHERE {sql.IS_REVENUE_EVENT} GROUP BY ALL)
SELECT install_date AS cohort_date, grid.day_n, cohort_size, coalesce(amount, 0)::DOUBLE AS revenue,
    (sum(coalesce(amount, 0)) OVER (PARTITION BY install_date ORDER BY grid.day_n))::DOUBLE AS cum_revenue,
    cum_revenue / cohort_size AS ltv
FROM grid LEFT JOIN earned USING (install_date, day_n) WHERE install_date + grid.day_n <= {sql.LATEST_EVENT_DATE}"""


def first_purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payer counts, time to first purchase and repeat payer counts per install cohort."""
    return revenue.compute_first_purchase_conversion(staged_events(spark, data_dir))


FIRST_PURCHASE_CONVERSION_SQL = f"""
SELECT install_date AS cohort_date, count(*) AS installs, count(wait) AS payers,
    count(*) FILTER (wait = 0) AS day0_payers, count(*) FILTER (purchases >= 2) AS repeat_payers,
    median(wait)::DOUBLE AS median_days_to_purchase
FROM (
    SELECT i.user_id, install_date, count(event_id) AS purchases, min(event_date) - install_date AS wait
    FROM {sql.INSTALLS} i
    LEFT JOIN staged_events e ON e.user_id = i.user_id AND event_name = 'iap_purchase' AND event_date >= install_date
    WHERE install_date IS NOT NULL GROUP BY i.user_id, install_date)
GROUP BY install_date"""


def payer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payers by lifetime spend, including recency, frequency and cumulative revenue share."""
    return revenue.payer_spend_ranking(staged_events(spark, data_dir))


PAYER_SPEND_RANKING_SQL = f"""
SELECT user_id, purchases, spend::DOUBLE AS spend_usd, ({sql.LATEST_EVENT_DATE} - last_date)::INTEGER AS days_since_purchase,
    rank() OVER (ORDER BY spend DESC) AS spend_rank,
    (sum(spend) OVER (ORDER BY spend DESC))::DOUBLE / nullif(sum(spend) OVER (), 0)::DOUBLE AS cum_share
FROM (
    SELECT user_id, count(*) AS purchases, coalesce(sum(revenue_usd), 0) AS spend, max(event_date) AS last_date
    FROM staged_events WHERE event_name = 'iap_purchase' GROUP BY user_id)"""


def purchase_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase to the player's latest level result at or before it (an as-of join)."""
    return revenue.purchase_triggers(staged_events(spark, data_dir))


PURCHASE_TRIGGERS_SQL = """
SELECT p.event_id, p.user_id, p.revenue_usd, t.event_id AS trigger_event_id, t.level AS trigger_level,
    t.result AS trigger_result, (epoch_us(p.event_ts) - epoch_us(t.event_ts)) / 1000000 AS gap_sec
FROM (FROM staged_events WHERE event_name = 'iap_purchase') p
LEFT JOIN (FROM staged_events WHERE event_name = 'level_complete') t
    ON t.user_id = p.user_id AND t.event_ts <= p.event_ts
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY t.event_ts DESC, t.event_id DESC) = 1"""


def price_point_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, payers, repeat payers and revenue by price point."""
    return revenue.price_point_mix(staged_events(spark, data_dir))


PRICE_POINT_MIX_SQL = """
SELECT revenue_usd AS price_usd, count(*) AS purchases, count(DISTINCT user_id) AS payers,
    count(*) FILTER (purchase_no = 2) AS repeat_payers, sum(revenue_usd)::DOUBLE AS revenue,
    sum(revenue_usd)::DOUBLE / (sum(sum(revenue_usd)) OVER ())::DOUBLE AS revenue_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, revenue_usd) AS purchase_no
    FROM staged_events WHERE event_name = 'iap_purchase' AND revenue_usd > 0)
GROUP BY revenue_usd"""


def ad_monetization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ad viewers, impressions per active user and eCPM by day and platform."""
    return revenue.ad_monetization(staged_events(spark, data_dir))


AD_MONETIZATION_SQL = f"""
SELECT *, {sql.safe_ratio("impressions", "active_users")} AS impressions_per_user,
    {sql.safe_ratio("1000 * revenue", "impressions")} AS ecpm
FROM (
    SELECT event_date, platform, count(DISTINCT user_id) FILTER (event_name = 'session_start') AS active_users,
        count(DISTINCT user_id) FILTER (event_name = 'ad_impression') AS viewers,
        count(*) FILTER (event_name = 'ad_impression') AS impressions,
        coalesce(sum(revenue_usd) FILTER (event_name = 'ad_impression'), 0)::DOUBLE AS revenue
    FROM staged_events WHERE event_name IN ('session_start', 'ad_impression') AND event_date IS NOT NULL
    GROUP BY event_date, platform)"""
