"""Engagement metrics: activity streaks, stickiness, growth accounting and version adoption."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.arithmetic import zero_if_null, safe_divide
from playtally.operators import players

# Trailing window length in days for each active user metric.
ACTIVE_USER_PERIODS = {"dau": 1, "wau": 7, "mau": 30}


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.trunc(day, "week")


def activity_streaks(events: DataFrame) -> DataFrame:
    """Return each player's streaks of consecutive active days, with the idle days before each streak."""
    idle_days = F.datediff("active_date", "previous_date") - 1
    streak_no = F.count_if(idle_days > 0).over(
        Window.partitionBy("user_id").orderBy("active_date")
    )
    return (
        players.build_activity_timeline(events)
        .withColumn("streak_no", streak_no)
        .groupBy("user_id", "streak_no")
        .agg(
            F.min("active_date").alias("start_date"),
            F.max("active_date").alias("end_date"),
            F.count("*").cast("int").alias("streak_days"),
            F.max(F.when(idle_days > 0, idle_days)).alias("idle_days_before"),
        )
        .drop("streak_no")
    )


def active_user_stickiness(events: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (DAU / MAU) for each date with data.

    On any date, a player is counted once, via their most recent active day. An active day's
    contribution therefore depends only on how long it remains the most recent, so players can be
    pre-aggregated before rows are exploded across the following dates.
    """
    max_period_days = max(ACTIVE_USER_PERIODS.values())
    days_ago = F.col("days_ago")
    days_covered = F.least(
        F.datediff("next_date", "active_date"), F.lit(max_period_days)
    )
    active_user_counts = (
        players.build_activity_timeline(events)
        .groupBy("active_date", days_covered.alias("days"))
        .agg(F.count("*").alias("users"))
        .withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .groupBy(F.date_add("active_date", "days_ago").alias("event_date"))
        .agg(
            *(
                F.sum(F.when(days_ago < n, F.col("users"))).alias(name)
                for name, n in ACTIVE_USER_PERIODS.items()
            )
        )
    )
    return (
        events.select("event_date")
        .filter(F.col("event_date").isNotNull())
        .distinct()
        .join(active_user_counts, "event_date", "left")
        .fillna(0, list(ACTIVE_USER_PERIODS))
        .withColumn("stickiness", safe_divide(F.col("dau"), F.col("mau")))
    )


def weekly_growth_accounting(events: DataFrame) -> DataFrame:
    """Split each week's active users into first-time, retained and returning, and count lapsed users."""
    weeks_since_active = F.datediff("active_date", "previous_date") / 7
    weekly_counts = (
        players.build_activity_timeline(
            events.withColumn("event_date", week_start("event_date"))
        )
        .groupBy("active_date")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(weeks_since_active.isNull()).alias("first_time_users"),
            F.count_if(weeks_since_active == 1).alias("retained_users"),
            F.count_if(weeks_since_active > 1).alias("returning_users"),
        )
    )

    def get_weekly_count(name: str, lag_days: int) -> Column:
        return zero_if_null(F.max(F.when(F.col("shift") == lag_days, F.col(name))))

    # Copy each week's counts to the following week, so that week gets a row even with no active players.
    return (
        weekly_counts.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(7))))
        .groupBy(F.date_add("active_date", "shift").alias("week_start"))
        .agg(
            *(
                get_weekly_count(name, 0).alias(name)
                for name in weekly_counts.columns[1:]
            ),
            (
                get_weekly_count("active_users", 7)
                - get_weekly_count("retained_users", 0)
            ).alias("lapsed_users"),
        )
        .filter(F.col("week_start") <= players.latest_date(events))
    )


def app_version_adoption(events: DataFrame) -> DataFrame:
    """Return each version's share of active users per date and platform, using each user's last session that day."""
    return (
        players.filter_dated_session_starts(events)
        .groupBy("event_date", "user_id")
        .agg(ev.latest("platform", "app_version").alias("session"))
        .groupBy("event_date", "session.platform", "session.app_version")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "share",
            F.col("users")
            / F.sum("users").over(Window.partitionBy("event_date", "platform")),
        )
    )
