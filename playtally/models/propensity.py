"""Next-week churn and purchase propensity models.

Weeks are counted back from the latest event date, and week 0 is the holdout. Players active in week 1
are scored by a model trained on all earlier weeks, each labeled with the following week's outcome.
No data from after week 1 leaks into training or scoring.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.arithmetic import zero_if_null
from playtally.models.fitting import ModelOutput, fit_logistic, evaluate_ranking
from playtally.operators import players
from playtally.runtime import materialize

SCORED_WEEK = 1


def build_player_week_features(events: DataFrame) -> DataFrame:
    """Build one row per player and active week, with point-in-time features and next-week labels."""
    days_ago = F.col("days_ago")
    is_session_start = ev.has_event_name(ev.SESSION_START)
    player_weeks = (
        events.filter(F.col("event_date").isNotNull())
        .withColumn("days_ago", F.datediff(players.latest_date(events), "event_date"))
        .groupBy("user_id", F.floor(days_ago / 7).alias("week"))
        .agg(
            F.count_if(is_session_start).alias("sessions"),
            F.bit_count(
                F.bit_or(F.when(is_session_start, F.expr("shiftleft(1, days_ago % 7)")))
            ).alias("active_days"),
            F.min(F.when(is_session_start, days_ago)).alias("last_session"),
            F.max(days_ago).alias("first_event"),
            F.count_if(ev.completed_with(ev.WIN)).alias("wins"),
            F.count_if(ev.completed_with(ev.FAIL)).alias("fails"),
            F.count_if(ev.has_event_name(ev.AD)).alias("ads"),
            F.count_if(ev.has_event_name(ev.PURCHASE)).alias("purchases"),
            F.count_if(ev.has_event_name(ev.CHURN)).alias("goodbyes"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy(F.desc("week"))
    prev_week = user_window.rangeBetween(-1, -1)
    next_week = user_window.rangeBetween(1, 1)
    return player_weeks.withColumns(
        {
            "idle_days": F.col("last_session") - 7 * F.col("week"),
            "tenure_days": F.max("first_event").over(user_window) - 7 * F.col("week"),
            "earlier_active_days": zero_if_null(F.sum("active_days").over(prev_week)),
            **{
                f"lifetime_{name}": F.sum(name).over(user_window)
                for name in ("sessions", "ads", "purchases")
            },
            "churned": zero_if_null(F.sum("sessions").over(next_week)) == 0,
            "paid_after": zero_if_null(F.sum("purchases").over(next_week)) > 0,
        }
    ).filter((F.col("sessions") > 0) & (F.col("week") >= SCORED_WEEK))


def _feature_columns() -> list[Column]:
    count_cols = (
        "sessions",
        "active_days",
        "earlier_active_days",
        "tenure_days",
        "purchases",
        "goodbyes",
    )
    return [
        *map(F.log1p, (*count_cols, "lifetime_sessions", "lifetime_purchases")),
        F.col("idle_days"),
        F.col("idle_days") * F.log1p("sessions"),
        F.signum("lifetime_purchases"),
        (F.col("wins") + 1) / (F.col("wins") + F.col("fails") + 2),
        F.log1p("lifetime_ads") - F.log1p("lifetime_sessions"),
    ]


def _predict(
    events: DataFrame, label_col: str, probability_col: str, *extra_cols: Column
) -> ModelOutput:
    features_df = materialize(build_player_week_features(events), "player-weeks")
    probability = fit_logistic(
        features_df.filter(F.col("week") > SCORED_WEEK),
        _feature_columns(),
        F.col(label_col),
    )
    predictions = features_df.filter(F.col("week") == SCORED_WEEK).select(
        "user_id", *extra_cols, label_col, probability.alias(probability_col)
    )
    return ModelOutput(
        predictions, evaluate_ranking(predictions, F.col(label_col), probability_col)
    )


def predict_churn(events: DataFrame) -> ModelOutput:
    """Return each scored player's ``churn_probability`` and whether they were inactive in the holdout week."""
    return _predict(events, "churned", "churn_probability")


def predict_payers(events: DataFrame) -> ModelOutput:
    """Return each scored player's ``purchase_probability`` and whether they paid in the holdout week."""
    paid_before = (F.col("lifetime_purchases") > 0).alias("paid_before")
    return _predict(events, "paid_after", "purchase_probability", paid_before)
