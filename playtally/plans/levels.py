"""Level reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import levels
from playtally.plans import shared_sql as sql
from playtally.plans.inputs import staged_events
from playtally.plans.marts import FUNNEL_RATES, MART_LEVEL_FUNNEL_DAILY_SQL


def level_funnel_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the level funnel across all dates. Counts are in player-days."""
    return levels.level_funnel_overall(
        levels.level_funnel_daily(staged_events(spark, data_dir))
    )


LEVEL_FUNNEL_OVERALL_SQL = f"""
SELECT *, {FUNNEL_RATES} FROM (
    SELECT level, {", ".join(f"sum({name})::BIGINT AS {name}" for name in levels.FUNNEL_COUNTS)}
    FROM ({MART_LEVEL_FUNNEL_DAILY_SQL}) GROUP BY level)"""


def level_funnel_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted dates that have level funnel data, for use as date filter options."""
    return levels.level_funnel_dates(
        staged_events(spark, data_dir).filter(levels.is_level_play())
    )


LEVEL_FUNNEL_DATES_SQL = f"""
SELECT event_date, count(*) AS levels FROM ({MART_LEVEL_FUNNEL_DAILY_SQL}) WHERE event_date IS NOT NULL GROUP BY 1"""


def level_funnel_for_date(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the level funnel for `day`, defaulting to the latest date on which a level was played."""
    events = staged_events(spark, data_dir)
    return levels.level_funnel_for_date(
        levels.level_funnel_daily(events), day or levels.last_level_play_date(events)
    )


LEVEL_FUNNEL_FOR_DATE_SQL = f"""
SELECT * FROM ({MART_LEVEL_FUNNEL_DAILY_SQL}) QUALIFY event_date = max(event_date) OVER ()"""


def completion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the level-by-date completion rate matrix, used to spot a level that broke on a given day."""
    return levels.completion_matrix(
        levels.level_funnel_daily(staged_events(spark, data_dir))
    )


COMPLETION_MATRIX_SQL = f"""
WITH funnel AS (FROM ({MART_LEVEL_FUNNEL_DAILY_SQL}) WHERE event_date IS NOT NULL),
grid AS (SELECT level, unnest((SELECT list(DISTINCT event_date) FROM funnel)) AS event_date FROM funnel GROUP BY level)
SELECT level, list(struct_pack(event_date, completion_rate) ORDER BY event_date) AS cells
FROM grid LEFT JOIN funnel USING (level, event_date) GROUP BY level"""


def level_attempts_to_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts to first win per level, and count the players who have not won yet."""
    return levels.attempts_to_win(staged_events(spark, data_dir))


LEVEL_ATTEMPTS_TO_WIN_SQL = """
WITH attempts AS (
    SELECT user_id, level, result, row_number() OVER (PARTITION BY user_id, level ORDER BY event_ts, event_id) AS try_no
    FROM staged_events
    WHERE event_name = 'level_complete' AND result IN ('win', 'fail') AND level IS NOT NULL AND event_ts IS NOT NULL)
SELECT level, count(*) AS players, count(tries) AS winners, count(*) FILTER (tries = 1) AS first_try_winners,
    count(*) - count(tries) AS stuck_players, avg(tries) AS avg_tries, max(tries) AS max_tries
FROM (SELECT user_id, level, min(try_no) FILTER (result = 'win') AS tries FROM attempts GROUP BY user_id, level)
GROUP BY level"""


def level_quit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player drop-off per level, split by whether they quit after a win, after a fail or mid-level."""
    return levels.quit_points(staged_events(spark, data_dir))


LEVEL_QUIT_POINTS_SQL = f"""
WITH last_plays AS (
    SELECT *, user_id NOT IN (SELECT user_id FROM {sql.ACTIVITY} WHERE active_date > {sql.LATEST_EVENT_DATE} - 7) AS quit
    FROM staged_events
    WHERE event_name IN ('level_start', 'level_complete') AND level IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC) = 1)
SELECT level, count(*) AS players, count(*) FILTER (quit) AS quitters,
    count(*) FILTER (quit AND event_name = 'level_complete' AND result = 'win') AS quit_after_win,
    count(*) FILTER (quit AND event_name = 'level_complete' AND result = 'fail') AS quit_after_fail,
    count(*) FILTER (quit AND event_name = 'level_start') AS quit_mid_level, quitters / players AS quit_rate
FROM last_plays GROUP BY level"""


def level_progression_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from install to first win per level, to help plan when new levels are needed."""
    return levels.progression_speed(staged_events(spark, data_dir))


LEVEL_PROGRESSION_SPEED_SQL = f"""
SELECT level, count(*) AS winners, round(quantile_cont(days, 0.1), 1) AS fastest_tenth_days, median(days) AS median_days
FROM (
    SELECT level, min(event_date) - install_date AS days FROM staged_events JOIN {sql.INSTALLS} USING (user_id)
    WHERE event_name = 'level_complete' AND result = 'win' AND level IS NOT NULL GROUP BY user_id, level, install_date)
WHERE days >= 0 GROUP BY level"""
