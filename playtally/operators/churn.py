"""Four churn metrics. Each uses a different definition, so their results are not expected to match.

All infer churn from missing sessions. The client's own ``user_churn`` event is only audited.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.arithmetic import zero_if_null, percent
from playtally.operators import players
from playtally.operators.headlines import period_delta
from playtally.operators.retention import (
    MILESTONE_DAYS,
    is_active_on_day,
    compute_player_lifetimes,
)


def churn_daily(events: DataFrame, days: Sequence[int] = MILESTONE_DAYS) -> DataFrame:
    """Return each install cohort's active count and churn rate on exactly day N, for each N in ``days``."""
    return with_churn_rates(
        cohort_counts(cohort_members(events), days), players.latest_date(events), days
    )


def cohort_members(events: DataFrame) -> DataFrame:
    """Return each player's ``registered`` flag, ``install_date`` and ``active_dates``."""
    registered = F.bool_or(ev.has_event_name(ev.REGISTER)).alias("registered")
    return players.aggregate_by_player(
        events, registered, players.install_date(), players.active_dates()
    )


def player_dates(events: DataFrame) -> DataFrame:
    """Collect all ``registration_dates`` (including null) and ``active_dates`` per player, as corrections can retract any."""
    registered_on = F.collect_set(
        F.when(ev.has_event_name(ev.REGISTER), F.struct("event_date"))
    )["event_date"]
    return players.aggregate_by_player(
        events, registered_on.alias("registration_dates"), players.active_dates()
    )


def replace_player_dates(
    existing: DataFrame, updates: DataFrame, days: Column
) -> DataFrame:
    """Update ``player_dates``: remove the dates in the ``days`` array from ``existing``, then merge in ``updates``."""
    columns = existing.drop("user_id").columns
    retained = existing.withColumns(
        {name: F.array_except(name, days) for name in columns}
    )
    return (
        retained.unionByName(updates)
        .groupBy("user_id")
        .agg(*(F.flatten(F.collect_list(c)).alias(c) for c in columns))
    )


def cohort_members_from_dates(dates: DataFrame) -> DataFrame:
    """Derive ``cohort_members`` from the output of ``player_dates``."""
    registrations = F.col("registration_dates")
    return dates.withColumns(
        {
            "registered": F.size(registrations) > 0,
            "install_date": F.array_min(registrations),
        }
    )


def cohort_counts(
    members: DataFrame, days: Sequence[int] = MILESTONE_DAYS
) -> DataFrame:
    """Aggregate ``cohort_members`` into ``installs`` and ``dN_active`` per cohort."""
    return (
        members.filter("registered")
        .groupBy(F.col("install_date").alias("event_date"))
        .agg(
            F.count("*").alias("installs"),
            *(F.count_if(is_active_on_day(n)).alias(f"d{n}_active") for n in days),
        )
    )


def with_churn_rates(
    counts: DataFrame, as_of_date: Column, days: Sequence[int] = MILESTONE_DAYS
) -> DataFrame:
    """Add ``dN_churn_pct`` alongside each ``dN_active``. Both are null until the cohort reaches day N."""
    milestones = []
    for n in days:
        active = F.when(F.col("age") >= n, F.col(f"d{n}_active"))
        rate = percent(F.col("installs") - active, F.col("installs"), 2)
        milestones += [active.alias(f"d{n}_active"), rate.alias(f"d{n}_churn_pct")]
    return counts.withColumn("age", F.datediff(as_of_date, "event_date")).select(
        "event_date", "installs", *milestones
    )


def churn_by_segment(
    events: DataFrame, idle_days: int = players.IDLE_DAYS
) -> DataFrame:
    """Return the share of players who never played or are idle, by registration platform and country, descending.

    There is no grace period: a player who registered today and has not played counts as churned.
    """
    days_since_active = F.datediff(players.latest_date(events), "last_active_date")
    is_churned = F.col("last_active_date").isNull() | (days_since_active >= idle_days)
    return (
        players.aggregate_by_player(
            events, players.first_registration_attributes(), players.last_active_date()
        )
        .filter(F.col("registration").isNotNull())
        .select(
            "registration.platform", "registration.country", is_churned.alias("churned")
        )
        .groupBy("platform", "country")
        .agg(
            F.count("*").alias("total_users"),
            F.count_if("churned").alias("churned_users"),
        )
        .withColumn(
            "churn_pct", percent(F.col("churned_users"), F.col("total_users"), 1)
        )
        .withColumn("label", F.concat("platform", F.lit(" / "), "country"))
        .orderBy(F.desc("churn_pct"), "platform", "country")
    )


def time_to_churn(events: DataFrame) -> DataFrame:
    """Return a histogram of days from install to last session, for players not active on the latest day."""
    churned = compute_player_lifetimes(events).filter("idle_days > 0")
    return churned.groupBy(F.col("lifetime_days").alias("days_to_churn")).agg(
        F.count("*").alias("user_count")
    )


def rolling_churn(events: DataFrame, window_days: int = players.IDLE_DAYS) -> DataFrame:
    """Return a one-row summary of players who were active in the previous window but not in the latest."""
    latest_date = players.latest_date(events)
    churned_col = f"churned_{window_days}d"
    return (
        players.filter_dated_session_starts(events)
        .filter(F.col("event_date") > F.date_sub(latest_date, 2 * window_days))
        .select(
            "user_id",
            (F.datediff(latest_date, "event_date") < window_days).alias("is_recent"),
        )
        .groupBy("user_id")
        .agg(
            F.bool_or(~F.col("is_recent")).alias("in_base"),
            F.bool_or("is_recent").alias("stayed"),
        )
        .filter("in_base")
        .agg(
            F.count("*").alias("base_users"),
            F.count_if(~F.col("stayed")).alias(churned_col),
        )
        .withColumn(
            f"churn_rate_{window_days}d",
            percent(F.col(churned_col), F.col("base_users"), 2),
        )
    )


def churn_signal_audit(
    events: DataFrame, idle_days: int = players.IDLE_DAYS
) -> DataFrame:
    """Audit the client's ``user_churn`` event by counting the players who are actually idle per ``signal``.

    Only players with a session are included. The signal is ``none`` without a churn event, ``declared`` if
    the latest one is on or after the date of their last session, and ``returned`` if they have played since.
    """
    declared_date = F.max(
        F.when(ev.has_event_name(ev.CHURN), F.col("event_date"))
    ).alias("declared")
    signal = F.when(F.col("declared").isNull(), "none").when(
        F.col("declared") < F.col("last_active_date"), "returned"
    )
    is_idle = F.datediff(players.latest_date(events), "last_active_date") >= idle_days
    return (
        events.filter(ev.has_event_name(ev.SESSION_START, ev.CHURN))
        .groupBy("user_id")
        .agg(players.last_active_date(), declared_date)
        .filter(F.col("last_active_date").isNotNull())
        .select(signal.otherwise("declared").alias("signal"), is_idle.alias("is_idle"))
        .groupBy("signal")
        .agg(F.count("*").alias("players"), F.count_if("is_idle").alias("idle_players"))
        .withColumn("idle_pct", percent(F.col("idle_players"), F.col("players"), 1))
    )


def find_inactivity_gaps(
    active_dates: Column, idle_days: int = players.IDLE_DAYS
) -> Column:
    """Return the ``active_dates`` with no activity in the next ``idle_days``, each with its alert and return date."""

    def build_gap(active_date: Column, next_date: Column) -> Column:
        alert_date = F.date_add(active_date, idle_days)
        return F.struct(
            active_date.alias("last_active_date"),
            alert_date.alias("alert_date"),
            next_date.alias("returned_date"),
        )

    dates = F.sort_array(active_dates)
    gaps = F.zip_with(dates, F.slice(dates, 2, F.size(dates)), build_gap)
    return F.filter(
        gaps,
        lambda gap: gap.returned_date.isNull() | (gap.returned_date > gap.alert_date),
    )


def churn_headline(churn: DataFrame, rolling: DataFrame) -> DataFrame:
    """Return day-1 and day-7 churn for the latest mature cohorts, the latest installs, and rolling churn."""
    metrics = {
        "d1_churn_pct": F.col("d1_churn_pct"),
        "d7_churn_pct": F.col("d7_churn_pct"),
        "latest_installs": F.col("installs"),
    }
    rolling_metric = rolling.select(
        F.lit("rolling_churn_7d").alias("metric"),
        zero_if_null("churn_rate_7d").alias("value"),
    )
    cohort_metrics = period_delta(
        churn, "event_date", metrics, without_delta=["latest_installs"]
    )
    return cohort_metrics.unionByName(rolling_metric, allowMissingColumns=True)
