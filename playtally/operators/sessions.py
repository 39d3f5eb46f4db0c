"""Client-reported and measured session metrics, and inactivity-based sessionization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions import times
from playtally.functions.arithmetic import sum_money, zero_if_null
from playtally.operators.sequences import as_of_join, merge_intervals

MAX_SESSION_DURATION_SEC = 24 * 3600
VISIT_GAP_SEC = 30 * 60


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's first user, time range, reported duration, level counts, revenue and completeness."""
    reported_duration = F.when(
        ev.has_event_name(ev.SESSION_END) & (F.col("duration_sec") > 0),
        F.col("duration_sec"),
    )
    start_count = F.count_if(ev.has_event_name(ev.SESSION_START))
    end_count = F.count_if(ev.has_event_name(ev.SESSION_END))
    return (
        events.filter(ev.has_session_id())
        .groupBy("session_id")
        .agg(
            ev.first_event("user_id")["user_id"].alias("user_id"),
            F.count("*").alias("events"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.max(reported_duration).alias("reported_sec"),
            F.count_if(ev.has_event_name(ev.LEVEL_START)).alias("levels_started"),
            F.count_if(ev.completed_with(ev.WIN)).alias("levels_won"),
            sum_money(ev.revenue()).alias("revenue_usd"),
            ((start_count > 0) & (end_count > 0)).alias("is_complete"),
        )
    )


def compute_peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent sessions for each hour in which a session starts.

    Sessions are derived from end events and their reported durations. A sweep line runs within each
    hour, so the unpartitioned window that adds already-open sessions processes only one row per hour.
    """
    end_events = events.filter(
        ev.has_event_name(ev.SESSION_END)
        & F.col("event_ts").isNotNull()
        & (F.col("duration_sec") > 0)
    )
    start_delta = F.struct(
        (F.col("event_ts") - times.seconds_interval(F.col("duration_sec"))).alias("at"),
        F.lit(1).alias("change"),
    )
    end_delta = F.struct(F.col("event_ts").alias("at"), F.lit(-1).alias("change"))
    hourly_stats = (
        end_events.select(F.inline(F.array(start_delta, end_delta)))
        .groupBy("at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("begun"),
        )
        .withColumn("hour_start", times.truncate_to_hour(F.col("at")))
        .withColumn(
            "rise", F.sum("change").over(Window.partitionBy("hour_start").orderBy("at"))
        )
        .groupBy("hour_start")
        .agg(
            F.sum("begun").alias("sessions_begun"),
            F.sum("change").alias("net"),
            F.max("rise").alias("rise"),
            F.min("at").alias("first_change"),
        )
    )
    open_before_hour = F.sum("net").over(Window.orderBy("hour_start")) - F.col("net")
    # The carried-over count can be the peak only if the first change comes after the start of the hour.
    peak_delta = F.greatest(
        "rise", F.when(F.col("first_change") > F.col("hour_start"), 0)
    )
    peaks = hourly_stats.select(
        "hour_start",
        "sessions_begun",
        (open_before_hour + peak_delta).alias("peak_open"),
    )
    return peaks.filter("sessions_begun > 0")


def get_session_boundaries(events: DataFrame) -> DataFrame:
    """Return the session start and end events that have a timestamp and a session id."""
    is_boundary = (
        ev.has_event_name(ev.SESSION_START, ev.SESSION_END)
        & ev.has_session_id()
        & F.col("event_ts").isNotNull()
    )
    return events.filter(is_boundary).select(
        "event_id", "session_id", "user_id", "event_name", "event_ts", "duration_sec"
    )


def pair_session_boundaries(boundaries: DataFrame) -> DataFrame:
    """Pair each session start with its earliest end event within 24 hours, or nulls if there is none."""
    within_max_duration = F.col("match.event_ts") <= F.col(
        "event_ts"
    ) + times.seconds_interval(F.lit(MAX_SESSION_DURATION_SEC))
    return (
        as_of_join(
            boundaries,
            "session_id",
            ev.has_event_name(ev.SESSION_END),
            "duration_sec",
            forward=True,
        )
        .withColumn("end", F.when(within_max_duration, F.col("match")))
        .select(
            F.col("event_id").alias("start_event_id"),
            "session_id",
            "user_id",
            F.col("end.event_id").alias("end_event_id"),
            F.col("end.duration_sec").alias("reported_sec"),
            times.seconds_between(F.col("event_ts"), F.col("end.event_ts")).alias(
                "measured_sec"
            ),
            F.col("event_ts").alias("started_at"),
        )
    )


def aggregate_partial_visits(events: DataFrame) -> DataFrame:
    """Pre-aggregate each player's events into fixed 30-minute buckets. A bucket never spans two visits."""
    return (
        events.filter(F.col("event_ts").isNotNull())
        .groupBy(
            "user_id",
            times.period_index(F.col("event_ts"), VISIT_GAP_SEC).alias("period"),
        )
        .agg(
            F.min("event_ts").alias("visit_start"),
            F.max("event_ts").alias("visit_end"),
            F.count("*").alias("events"),
            zero_if_null(F.sum(ev.revenue())).alias("revenue_usd"),
        )
        .drop("period")
    )


def merge_visits(partial_visits: DataFrame) -> DataFrame:
    """Merge each player's partial or complete visits that are at most 30 minutes apart."""
    max_gap = times.seconds_interval(F.lit(VISIT_GAP_SEC))
    return merge_intervals(
        partial_visits,
        "user_id",
        "visit_start",
        "visit_end",
        max_gap,
        "events",
        "revenue_usd",
    )
