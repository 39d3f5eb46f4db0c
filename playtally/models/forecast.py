"""Forecast daily active users (DAU) per country, one week ahead."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.arithmetic import zero_if_null
from playtally.models.fitting import ModelOutput
from playtally.operators import players
from playtally.runtime import materialize

DAYS_PER_WEEK = 7
SHARE_HALF_LIFE_DAYS = 5


def forecast_active_users(events: DataFrame) -> ModelOutput:
    """Forecast the latest week from earlier data. Return forecast and actual DAU, with the error as the report.

    Most countries are too small to estimate their own weekly seasonality, so the total is forecast as
    a recent level times a weekday factor, then allocated to countries by their recent shares.
    The level and factors are medians over days with data, which makes them robust to outages and holidays.
    """
    cutoff = F.date_sub(players.latest_date(events), DAYS_PER_WEEK)
    country_dau = materialize(
        players.filter_dated_session_starts(events)
        .filter(F.col("country").isNotNull())
        .groupBy("country", "event_date")
        .agg(F.count_distinct("user_id").alias("dau"))
        .withColumn("cutoff", cutoff)
        .withColumn("day", F.datediff("event_date", "cutoff")),
        "country-days",
    )
    day, is_history = F.col("day"), F.col("day") <= 0
    weight = F.sum(
        F.when(is_history, F.col("dau") * F.pow(2.0, day / SHARE_HALF_LIFE_DAYS))
    )
    actuals = F.map_from_entries(
        F.collect_list(F.when(~is_history, F.struct("day", "dau")))
    )
    share = F.try_divide("weight", country_dau.agg(weight).scalar())
    forecast = (
        country_dau.groupBy("country", "cutoff")
        .agg(weight.alias("weight"), actuals.alias("actuals"))
        .filter(F.col("weight").isNotNull())
        .withColumns(
            {
                "share": share,
                "totals": _total_by_weekday(country_dau.filter(is_history)).scalar(),
            }
        )
        .withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(DAYS_PER_WEEK))))
        .select(
            "country",
            F.date_add("cutoff", day).alias("event_date"),
            zero_if_null(F.col("actuals")[day]).alias("actual_dau"),
            zero_if_null(F.col("share") * F.col("totals")[day % DAYS_PER_WEEK]).alias(
                "forecast_dau"
            ),
        )
    )
    error = F.try_divide(
        F.sum(F.abs(F.col("forecast_dau") - F.col("actual_dau"))), F.sum("actual_dau")
    )
    totals = (F.sum(name).alias(name) for name in ("actual_dau", "forecast_dau"))
    return ModelOutput(forecast, forecast.agg(*totals, error.alias("relative_error")))


def _total_by_weekday(history: DataFrame) -> DataFrame:
    """Return one row with an array of expected total DAU per weekday, starting at the cutoff's weekday."""
    total = F.col("total")
    weekday = F.pmod("day", F.lit(DAYS_PER_WEEK))
    daily_totals = (
        history.groupBy("day")
        .agg(F.sum("dau").alias("total"))
        .withColumn("week", F.ceil(F.col("day") / DAYS_PER_WEEK))
        .withColumn(
            "against_week", total / F.median(total).over(Window.partitionBy("week"))
        )
        .withColumn(
            "factor", F.median("against_week").over(Window.partitionBy(weekday))
        )
        .withColumn(
            "level", F.median(total / F.col("factor")).over(Window.partitionBy("week"))
        )
    )
    factors = (
        F.coalesce(F.max(F.when(weekday == n, F.col("factor"))), F.lit(1.0))
        for n in range(DAYS_PER_WEEK)
    )
    return daily_totals.agg(
        F.array(*(F.max_by("level", "day") * factor for factor in factors))
    )
