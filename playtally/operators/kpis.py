"""Daily engagement and revenue KPIs, and the reports derived from them.

Distinct counts are exact. Events are aggregated per player, with partial aggregation before the
shuffle, and players are then counted. Multiple ``count_distinct`` calls would instead duplicate
every event once per count.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally import schemas
from playtally.functions import events as ev
from playtally.functions.arithmetic import zero_if_null, safe_divide
from playtally.operators.headlines import period_delta

REVENUE_METRICS = ("iap_revenue_usd", "ad_revenue_usd", "total_revenue_usd")
PUBLISHED_METRICS = ("dau", "sessions", "new_users", "payers", *REVENUE_METRICS)


def player_totals(events: DataFrame) -> DataFrame:
    """Aggregate counts and sums per date and player. The totals are additive across sets of events."""
    session_length = F.when(
        ev.has_event_name(ev.SESSION_END) & (F.col("duration_sec") > 0),
        F.col("duration_sec"),
    )
    return events.groupBy("event_date", "user_id").agg(
        F.count_if(ev.has_event_name(ev.SESSION_START)).alias("sessions"),
        F.count_if(ev.has_event_name(ev.REGISTER)).alias("registrations"),
        F.count_if(ev.has_event_name(ev.PURCHASE)).alias("purchases"),
        F.sum(ev.revenue(ev.PURCHASE)).alias("iap_revenue_usd"),
        F.sum(ev.revenue(ev.AD)).alias("ad_revenue_usd"),
        F.sum(session_length).alias("session_seconds"),
        F.count(session_length).alias("timed_sessions"),
    )


def _daily_totals(player_days: DataFrame) -> DataFrame:
    """Aggregate exact totals per date, keeping revenue as decimals."""
    iap_revenue = F.sum("iap_revenue_usd")
    ad_revenue = F.sum("ad_revenue_usd")
    return player_days.groupBy("event_date").agg(
        F.count_if(F.col("sessions") > 0).alias("dau"),
        F.sum("sessions").alias("sessions"),
        F.count_if(F.col("registrations") > 0).alias("new_users"),
        F.count_if(F.col("purchases") > 0).alias("payers"),
        iap_revenue.alias("iap_revenue_usd"),
        ad_revenue.alias("ad_revenue_usd"),
        F.coalesce(iap_revenue + ad_revenue, iap_revenue, ad_revenue).alias(
            "total_revenue_usd"
        ),
        F.sum("session_seconds").alias("session_seconds"),
        F.sum("timed_sessions").alias("timed_sessions"),
    )


def kpis_from_player_days(player_days: DataFrame) -> DataFrame:
    """Build the KPI mart from the output of ``player_totals``."""
    return _daily_totals(player_days).select(
        "event_date",
        "dau",
        "sessions",
        "new_users",
        "payers",
        *(F.col(name).cast("double") for name in REVENUE_METRICS),
        safe_divide(F.col("total_revenue_usd"), F.col("dau")).alias("arpdau"),
        safe_divide(F.col("iap_revenue_usd"), F.col("payers")).alias("arppu"),
        safe_divide(F.col("sessions"), F.col("dau")).alias("sessions_per_user"),
        safe_divide(F.col("session_seconds"), F.col("timed_sessions")).alias(
            "avg_session_duration_sec"
        ),
    )


def daily_kpis(events: DataFrame) -> DataFrame:
    """Compute active users, sessions, new users, payers, revenue and per-user ratios for each date.

    Events with a null date are grouped into one row, and dates without events are omitted. A revenue
    metric is null if there are no amounts to sum, and a ratio is 0 if its denominator is 0.
    """
    return kpis_from_player_days(player_totals(events))


def payer_conversion(kpis: DataFrame) -> DataFrame:
    """Compute daily payers as a percentage of active users. Payers need not be active, so it can exceed 100."""
    conversion = safe_divide(100 * F.col("payers"), F.col("dau"))
    return kpis.select(
        "event_date", "dau", "payers", conversion.alias("conversion_pct")
    )


def kpi_headline(kpis: DataFrame) -> DataFrame:
    """Return the latest day's six headline KPIs and their change from the previous day with data."""
    metrics = {
        name: zero_if_null(name)
        for name in ("dau", "sessions", "total_revenue_usd", "arpdau", "new_users")
    }
    metrics["payer_pct"] = safe_divide(100 * F.col("payers"), F.col("dau"))
    return period_delta(kpis, "event_date", metrics, without_delta=["payer_pct"])


def kpi_cube(events: DataFrame) -> DataFrame:
    """Compute exact KPIs for every grouping set of date, platform and country, identified by the ``by_`` flags.

    Spark's ``cube`` would shuffle eight copies of every row. Instead, each player's totals (at most
    one row per cube cell) are repartitioned by player, then expanded and aggregated within the partition.
    """
    grouping_flags = {
        "event_date": "by_date",
        "platform": "by_platform",
        "country": "by_country",
    }
    event_by_metric = {
        "sessions": ev.SESSION_START,
        "registrations": ev.REGISTER,
        "purchases": ev.PURCHASE,
    }
    user_key = F.when(
        ev.has_event_name(*event_by_metric.values()), F.col("user_id")
    ).alias("user_id")
    cell_totals = (
        events.groupBy(*grouping_flags, user_key)
        .agg(
            *(
                F.count_if(ev.has_event_name(event_name)).alias(metric)
                for metric, event_name in event_by_metric.items()
            ),
            F.sum(ev.revenue()).alias("usd"),
        )
        .repartition("user_id")
    )
    for dimension, flag in grouping_flags.items():
        cell_totals = cell_totals.withColumn(flag, F.explode(F.lit([True, False])))
        cell_totals = cell_totals.withColumn(
            dimension, F.when(F.col(flag), F.col(dimension))
        )
    return (
        cell_totals.groupBy("user_id", *grouping_flags.values(), *grouping_flags)
        .agg(*(F.sum(name).alias(name) for name in (*event_by_metric, "usd")))
        .groupBy(*grouping_flags.values(), *grouping_flags)
        .agg(
            F.count_if(F.col("sessions") > 0).alias("active_users"),
            F.sum("sessions").alias("sessions"),
            F.count_if(F.col("registrations") > 0).alias("new_users"),
            F.count_if(F.col("purchases") > 0).alias("payers"),
            F.sum("usd").cast("double").alias("total_revenue_usd"),
        )
    )


def detect_kpi_anomalies(
    events: DataFrame,
    spike_threshold: Decimal = Decimal("1.5"),
    drop_threshold: Decimal = Decimal("0.5"),
) -> DataFrame:
    """Flag spikes and drops in daily active users, sessions and revenue against the previous week's median.

    Days without events count as 0 and are reported for a week after the preceding day with data, so
    an outage shows as a drop. Threshold comparisons use decimal arithmetic.
    """
    lookback_days = 7
    metrics = ("dau", "sessions", "total_revenue_usd")
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(lookback_days))).alias(
        "days_later"
    )
    observations = (
        _daily_totals(player_totals(events.filter(F.col("event_date").isNotNull())))
        .select(
            "event_date",
            F.max("event_date").over(Window.partitionBy()).alias("latest"),
            *(
                zero_if_null(name).cast(schemas.MONEY_TOTAL).alias(name)
                for name in metrics
            ),
        )
        .unpivot(["event_date", "latest"], list(metrics), "metric", "value")
        .select("*", day_offset)
        .withColumn("event_date", F.date_add("event_date", "days_later"))
        .filter(F.col("event_date") <= F.col("latest"))
    )
    is_current_day = F.col("days_later") == 0
    value = F.col("value")
    baseline = F.col("baseline")
    zero_padding = F.array_repeat(
        F.lit(0).cast(schemas.MONEY_TOTAL), lookback_days - F.size("week_before")
    )
    flag = (
        F.when(baseline <= 0, "no_baseline")
        .when(value > baseline * spike_threshold, "spike")
        .when(value < baseline * drop_threshold, "drop")
        .otherwise("normal")
    )
    return (
        observations.groupBy("event_date", "metric")
        .agg(
            zero_if_null(F.max(F.when(is_current_day, value))).alias("value"),
            F.collect_list(F.when(~is_current_day, value)).alias("week_before"),
        )
        .withColumn(
            "baseline",
            F.sort_array(F.concat("week_before", zero_padding))[lookback_days // 2],
        )
        .select(
            "event_date",
            "metric",
            value.cast("double"),
            baseline.cast("double"),
            flag.alias("flag"),
        )
    )


def kpi_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the published metrics that differ between two versions of the KPI mart."""

    def unpivot_metrics(mart: DataFrame, value_col: str) -> DataFrame:
        return mart.unpivot("event_date", list(PUBLISHED_METRICS), "metric", value_col)

    return (
        unpivot_metrics(before, "value_before")
        .unionByName(unpivot_metrics(after, "value_after"), allowMissingColumns=True)
        .groupBy("event_date", "metric")
        .agg(
            F.max("value_before").alias("value_before"),
            F.max("value_after").alias("value_after"),
        )
        .filter(~F.col("value_before").eqNullSafe(F.col("value_after")))
    )
