"""Models fitted on a snapshot. Models with a holdout period log their evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from playtally.models import (
    forecast,
    lifetime_value,
    markov,
    propensity,
    ratings,
    releases,
    segments,
    suspicion,
)
from playtally.models.fitting import ModelOutput
from playtally.plans import shared_sql as sql
from playtally.plans.inputs import staged_events

log = logging.getLogger(__name__)


def _log_and_get_result(log_prefix: str, model_output: ModelOutput) -> DataFrame:
    for row in model_output.report.collect():
        log.info("%s: %s", log_prefix, row.asDict())
    return model_output.result


def skill_and_difficulty_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate level difficulty and player skill so that neither biases the other."""
    return ratings.estimate_skill_and_difficulty(staged_events(spark, data_dir))


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a session reaches a purchase from each gameplay state."""
    return markov.purchase_reach_probability(staged_events(spark, data_dir))


def lifecycle_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the current player base 30 days ahead across the active, idle and churned states."""
    return markov.lifecycle_projection(staged_events(spark, data_dir))


LIFECYCLE_PROJECTION_SQL = f"""
WITH RECURSIVE states AS (
    SELECT user_id, days_ago,
        CASE WHEN max(active_date) = day THEN 'active' WHEN day - max(active_date) <= 6 THEN 'idle'
            ELSE 'churned' END AS state
    FROM (SELECT days_ago, {sql.LATEST_EVENT_DATE} - days_ago::INTEGER AS day FROM range(29) days(days_ago))
    JOIN {sql.ACTIVITY} ON active_date <= day GROUP BY user_id, days_ago, day),
rates AS (
    SELECT a.state, b.state AS next_state, count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS rate
    FROM states a JOIN states b ON b.user_id = a.user_id AND b.days_ago = a.days_ago - 1 GROUP BY a.state, b.state),
projected AS (
    SELECT 0 AS day_ahead, state, count(*)::DOUBLE AS users FROM states WHERE days_ago = 0 GROUP BY state
    UNION ALL
    SELECT day_ahead + 1, coalesce(next_state, state), sum(users * coalesce(rate, 1))
    FROM projected LEFT JOIN rates USING (state) WHERE day_ahead < 30 GROUP BY 1, 2)
SELECT day_ahead, state, coalesce(users, 0) AS expected_users
FROM (SELECT n::INTEGER AS day_ahead, unnest(['active', 'idle', 'churned']) AS state FROM range(31) days(n))
LEFT JOIN projected USING (day_ahead, state)"""


def predict_player_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-week churn model on past weeks and score the holdout week's player base."""
    return _log_and_get_result(
        "churn model on the held-out week",
        propensity.predict_churn(staged_events(spark, data_dir)),
    )


def predict_next_week_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-week purchase propensity model on past weeks and score the holdout week's player base."""
    return _log_and_get_result(
        "payer model on the held-out week",
        propensity.predict_payers(staged_events(spark, data_dir)),
    )


def predict_player_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's revenue for the rest of their first 30 days from first-week features."""
    model_output = lifetime_value.predict_lifetime_value(staged_events(spark, data_dir))
    return _log_and_get_result(
        "lifetime value model on the held-out cohorts", model_output
    )


def cluster_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five segments by engagement, progression, ad views and purchases."""
    return _log_and_get_result(
        "player segment", segments.cluster_players(staged_events(spark, data_dir))
    )


def forecast_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily active users per country for the holdout week."""
    return _log_and_get_result(
        "forecast of the held-out week",
        forecast.forecast_active_users(staged_events(spark, data_dir)),
    )


def detect_suspicious_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every player for bot-like or cheating behaviour and include the reasons."""
    return suspicion.detect_suspicious_players(staged_events(spark, data_dir))


def estimate_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each release's effect on retention and revenue, adjusted for early-adopter selection bias."""
    return releases.estimate_release_impact(staged_events(spark, data_dir))
