"""Use each player's first week to predict their revenue over the rest of their first 30 days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.arithmetic import sum_money, zero_if_null
from playtally.models.fitting import (
    PRIOR_EXAMPLES,
    ModelOutput,
    fit_logistic,
    evaluate_ranking,
)
from playtally.operators import players
from playtally.runtime import materialize

LAST_OBSERVED_DAY = 6
LAST_PREDICTED_DAY = 29
HOLDOUT_COHORTS = 7
# Thresholds for bucketing players by first-week revenue.
SPEND_TIERS_USD = (1, 5, 25, 100)


def build_first_week_features(events: DataFrame) -> DataFrame:
    """Build features, later revenue and a ``split`` for each player with a complete first week.

    The most recent cohorts with a known outcome form the ``test`` split, and older ones ``train``. The
    rest form the ``score`` split, where ``later_usd`` is null.
    """
    event_filters = {
        "sessions": ev.has_event_name(ev.SESSION_START),
        "wins": ev.completed_with(ev.WIN),
        "ads": ev.has_event_name(ev.AD),
        "purchases": ev.has_event_name(ev.PURCHASE),
        "goodbyes": ev.has_event_name(ev.CHURN),
    }
    day, age = F.col("day_n"), F.col("age")
    in_first_week = day <= LAST_OBSERVED_DAY
    is_active_day = in_first_week & (F.col("sessions") > 0)
    split = F.when(age < LAST_PREDICTED_DAY, "score").when(
        age < LAST_PREDICTED_DAY + HOLDOUT_COHORTS, "test"
    )
    return (
        events.filter(F.col("event_date").isNotNull())
        .groupBy("user_id", "event_date")
        .agg(
            players.install_date(),
            F.sum(ev.revenue()).alias("revenue"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in event_filters.items()
            ),
        )
        .withColumn(
            "install_date", F.min("install_date").over(Window.partitionBy("user_id"))
        )
        .withColumn("day_n", F.datediff("event_date", "install_date"))
        .filter(day.between(0, LAST_PREDICTED_DAY))
        .groupBy("user_id", "install_date")
        .agg(
            *(
                F.sum(F.when(in_first_week, F.col(name))).alias(name)
                for name in event_filters
            ),
            F.count_if(is_active_day).alias("active_days"),
            zero_if_null(F.max(F.when(is_active_day, day + 1))).alias(
                "days_to_last_session"
            ),
            sum_money(F.when(in_first_week, F.col("revenue"))).alias("week1_usd"),
            sum_money(F.when(~in_first_week, F.col("revenue"))).alias("later_usd"),
        )
        .withColumn("age", F.datediff(players.latest_date(events), "install_date"))
        .filter(age >= LAST_OBSERVED_DAY)
        .withColumn("split", split.otherwise("train"))
        .withColumn("later_usd", F.when(age >= LAST_PREDICTED_DAY, F.col("later_usd")))
    )


def _clip_at_zero(amount_col: str) -> Column:
    return F.greatest(amount_col, F.lit(0.0))


def _fit_amount(monetized_players: DataFrame) -> Column:
    """Estimate the mean ``later_usd`` for a player's spend tier, shrinking sparse tiers toward the tier below."""
    tier = sum(
        (F.col("week1_usd") >= threshold).cast("int") for threshold in SPEND_TIERS_USD
    )
    totals = {
        tier_idx: sums
        for tier_idx, *sums in monetized_players.groupBy(tier)
        .agg(F.count("*"), F.sum("later_usd"))
        .collect()
    }
    means = []
    for tier_idx in range(len(SPEND_TIERS_USD) + 1):
        count, revenue = totals.get(tier_idx, (0, 0.0))
        prior_mean = means[-1] if means else 0.0
        prior_weight = PRIOR_EXAMPLES if prior_mean else 0
        means.append(
            (revenue + prior_weight * prior_mean) / max(count + prior_weight, 1)
        )
    return F.lit(means)[tier]


def predict_lifetime_value(events: DataFrame) -> ModelOutput:
    """Return each player's ``predicted_usd``, with metrics on the holdout cohorts as the report.

    Revenue is zero for most players and very high for a few, so this is a hurdle model. The probability
    of any revenue and the conditional amount are fitted separately, and their product is calibrated to
    the training cohorts' actual total.
    """
    features_df = materialize(build_first_week_features(events), "first-weeks")
    train_df = features_df.filter("split = 'train'")
    has_revenue = F.col("later_usd") > 0
    cols_to_log = (
        _clip_at_zero("week1_usd"),
        "sessions",
        "wins",
        "ads",
        "goodbyes",
        "active_days",
    )
    probability = fit_logistic(
        train_df,
        [
            *map(F.log1p, cols_to_log),
            F.signum("purchases"),
            F.col("days_to_last_session"),
        ],
        has_revenue,
    )
    amount = _fit_amount(train_df.filter(has_revenue))
    (scale,) = train_df.agg(
        F.try_divide(F.sum(_clip_at_zero("later_usd")), F.sum(probability * amount))
    ).first()

    predicted_usd = (probability * amount * (scale or 0.0)).alias("predicted_usd")
    predictions = features_df.select(
        "user_id", "split", "week1_usd", "later_usd", predicted_usd
    )
    test_df = predictions.filter("split = 'test'")
    mean_actual = test_df.agg(F.avg("later_usd")).scalar()
    return ModelOutput(
        predictions,
        evaluate_ranking(test_df, has_revenue, "predicted_usd").withColumn(
            "mean_actual_usd", mean_actual
        ),
    )
