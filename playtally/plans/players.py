"""Player-level tables."""

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs.marts import rebuild_players
from playtally.operators import players
from playtally.plans import shared_sql as sql
from playtally.plans.inputs import staged_events
from playtally.plans.workspace import create_scratch_warehouse


def data_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event date, which every report uses as its as-of date."""
    return players.data_horizon(staged_events(spark, data_dir))


DATA_HORIZON_SQL = f"SELECT {sql.LATEST_EVENT_DATE} AS latest"


def user_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered player's install date."""
    return players.user_installs(staged_events(spark, data_dir))


USER_INSTALLS_SQL = f"SELECT * FROM {sql.INSTALLS}"


def user_activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each player started a session."""
    return players.user_activity_days(staged_events(spark, data_dir))


USER_ACTIVITY_DAYS_SQL = f"SELECT * FROM {sql.ACTIVITY}"


def user_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each player's last session."""
    return players.user_last_seen(staged_events(spark, data_dir))


USER_LAST_SEEN_SQL = f"SELECT * FROM {sql.LAST_ACTIVE_DATES}"


def first_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform and country of each player's first registration."""
    return players.first_registration(staged_events(spark, data_dir))


FIRST_REGISTRATION_SQL = f"SELECT * FROM {sql.REGISTRATIONS}"


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the materialized player table with install, activity, progression and revenue columns."""
    return rebuild_players(create_scratch_warehouse(spark, data_dir, staging=True))


PLAYER_PROFILES_SQL = f"""
SELECT user_id, install_date, platform, country, sessions, active_days, last_active_date,
    ({sql.LATEST_EVENT_DATE} - last_active_date)::INTEGER AS days_idle, max_level_won, iap_revenue_usd, ad_revenue_usd
FROM (
    SELECT user_id, count(*) FILTER (event_name = 'session_start') AS sessions,
        count(DISTINCT event_date) FILTER (event_name = 'session_start') AS active_days,
        max(level) FILTER (event_name = 'level_complete' AND result = 'win') AS max_level_won,
        coalesce(sum(revenue_usd) FILTER (event_name = 'iap_purchase'), 0)::DOUBLE AS iap_revenue_usd,
        coalesce(sum(revenue_usd) FILTER (event_name = 'ad_impression'), 0)::DOUBLE AS ad_revenue_usd
    FROM staged_events GROUP BY user_id)
LEFT JOIN {sql.INSTALLS} USING (user_id)
LEFT JOIN {sql.REGISTRATIONS} USING (user_id)
LEFT JOIN {sql.LAST_ACTIVE_DATES} USING (user_id)"""


def player_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each player's platform, country and app version, with validity intervals."""
    return players.build_attribute_history(staged_events(spark, data_dir))


PLAYER_ATTRIBUTE_HISTORY_SQL = """
WITH flagged AS (
    SELECT *, lag([platform, country, app_version]) OVER (PARTITION BY user_id ORDER BY event_ts, event_id)
        IS DISTINCT FROM [platform, country, app_version] AS differs
    FROM staged_events WHERE event_name = 'session_start' AND event_ts IS NOT NULL),
numbered AS (
    SELECT *, (sum(differs::INTEGER) OVER (PARTITION BY user_id ORDER BY event_ts, event_id))::INTEGER AS version_no
    FROM flagged)
SELECT user_id, version_no, platform, country, app_version, count(*) AS sessions, min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY user_id ORDER BY version_no) AS valid_to
FROM numbered GROUP BY user_id, version_no, platform, country, app_version"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked directly or transitively by shared sessions."""
    return players.linked_accounts(staged_events(spark, data_dir))


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE members AS (
    SELECT DISTINCT user_id, session_id FROM staged_events WHERE user_id <> '' AND session_id <> ''),
links AS (SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM members a JOIN members b USING (session_id)),
reached AS (
    SELECT DISTINCT user_id, user_id AS other FROM staged_events
    UNION SELECT reached.user_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id"""
