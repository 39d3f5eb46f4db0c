"""Warehouse health and monitoring reports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions import times
from playtally.functions.arithmetic import sum_money, integer_divide
from playtally.operators.cursor import LOOKBACK_MS
from playtally.operators.parsing import parse_messages


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its name (``tbl``) and row count (``rows``)."""
    counts = (
        df.agg(F.lit(name).alias("tbl"), F.count("*").alias("rows"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def mart_digest(
    daily_kpis: DataFrame, level_funnel_daily: DataFrame, churn_daily: DataFrame
) -> DataFrame:
    """Join the key metrics of all three marts, with one row per date in the KPI mart."""

    def select_with_join_key(mart: DataFrame, *columns: str) -> DataFrame:
        # Wrap the key in a struct for a null-safe join, so rows with a null date still match.
        return mart.select(F.struct("event_date").alias("day"), *columns)

    funnel = (
        select_with_join_key(level_funnel_daily, "level_start_users")
        .groupBy("day")
        .agg(
            F.count("*").alias("funnel_levels"),
            F.sum("level_start_users").alias("level_start_users"),
        )
    )
    return (
        select_with_join_key(
            daily_kpis,
            "event_date",
            "dau",
            "sessions",
            "new_users",
            "payers",
            "total_revenue_usd",
        )
        .join(funnel, "day", "left")
        .fillna(0, ["funnel_levels", "level_start_users"])
        .join(
            select_with_join_key(
                churn_daily, "installs", "d1_churn_pct", "d7_churn_pct", "d30_churn_pct"
            ),
            "day",
            "left",
        )
        .drop("day")
    )


def event_distribution(events: DataFrame) -> DataFrame:
    """Count events by name, most frequent first."""
    return (
        events.groupBy("event_name")
        .agg(F.count("*").alias("cnt"))
        .orderBy(F.desc("cnt"), "event_name")
    )


def event_lateness(events: DataFrame) -> DataFrame:
    """Return event counts, revenue and the cumulative share of events, by days from event date to last update.

    This shows how long a day's metrics keep changing. The unpartitioned windows get only one row per ``days_late``.
    """
    days_late = F.greatest(
        F.datediff(F.col("updated_at").cast("date"), "event_date"), F.lit(0)
    )
    final_share = F.sum("events").over(Window.orderBy("days_late")) / F.sum(
        "events"
    ).over(Window.partitionBy())
    return (
        events.filter(F.col("event_date").isNotNull())
        .groupBy(days_late.alias("days_late"))
        .agg(F.count("*").alias("events"), sum_money(ev.revenue()).alias("revenue_usd"))
        .withColumn("final_share", final_share)
    )


def latest_events(events: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the ``limit`` most recently updated events, newest first.

    A plain top-k would send the top rows of every historical file to a single task. Instead, events are
    first counted per hour by scanning one column, and only those in the required hours are ranked.
    """
    newer_event_count = F.sum("events").over(Window.orderBy(F.desc("oldest"))) - F.col(
        "events"
    )
    cutoff = (
        events.groupBy(times.period_index(F.col("updated_at"), 3600))
        .agg(F.count("*").alias("events"), F.min("updated_at").alias("oldest"))
        .withColumn("is_needed", newer_event_count < limit)
        .filter("is_needed")
        .agg(F.min("oldest"))
    )
    return (
        events.filter(F.col("updated_at") >= cutoff.scalar())
        .orderBy(F.desc("updated_at"), "event_id")
        .limit(limit)
    )


def loader_lag(state: DataFrame) -> DataFrame:
    """Return each loader's watermark timestamp and its lag behind the latest watermark, not wall-clock time."""
    watermark = F.when(F.col("last_updated_at") > 0, F.col("last_updated_at"))
    lag_minutes = integer_divide(F.col("lag_ms"), 60_000)
    status = (
        F.when(watermark.isNull(), "Not started yet")
        .when(lag_minutes == 0, "in sync")
        .otherwise(F.concat(lag_minutes.cast("string"), F.lit("m behind")))
    )
    return state.withColumn(
        "lag_ms", state.agg(F.max("last_updated_at")).scalar() - watermark
    ).select(
        "asset_key",
        F.when(
            watermark <= times.MAX_EPOCH_MS,
            times.from_epoch_ms(integer_divide(watermark, 1000) * 1000),
        ).alias("mark_time"),
        (F.col("lag_ms") / 1000).alias("lag_sec"),
        status.alias("status"),
    )


def message_delivery_metrics(messages: DataFrame) -> DataFrame:
    """Return one row per message delivery with its arrival hour, rejection flag and delay."""
    is_rejected = F.col("reason").isNotNull()
    delay_ms = F.when(
        ~is_rejected & (F.col("updated_at") > 0),
        times.epoch_ms(F.col("received_at")) - F.col("updated_at"),
    )
    return parse_messages(messages).select(
        "msg_offset",
        times.truncate_to_hour(F.col("received_at")).alias("hour_start"),
        is_rejected.alias("rejected"),
        delay_ms.alias("delay_ms"),
    )


def ingest_health(receipts: DataFrame, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """Return hourly counts of deliveries, messages, rejections and messages delayed beyond the lookback window.

    ``receipts`` has one ``message_delivery_metrics`` row per message, with its number of ``deliveries``.
    """
    return receipts.groupBy("hour_start").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("messages"),
        F.count_if("rejected").alias("rejected"),
        F.count_if(F.col("delay_ms") > lookback_ms).alias("late"),
        F.max("delay_ms").alias("max_delay_ms"),
    )
