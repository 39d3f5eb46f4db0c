"""Player attributes and activity derived from events. There is no separate players table.

Only session starts count as activity. Events are partially aggregated before the shuffle, and
per-player state is limited to one value per calendar day, so a shared guest id costs no more than
any other player.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.arithmetic import sum_money, zero_if_null
from playtally.operators.graph import connected_components
from playtally.operators.sequences import find_consecutive_runs
from playtally.runtime import materialize

# A player is considered churned after this many days without a session start.
IDLE_DAYS = 7


def data_horizon(events: DataFrame) -> DataFrame:
    """Return one row with the maximum event date as ``latest``. Reports use it instead of the current date."""
    return events.agg(F.max("event_date").alias("latest"))


def latest_date(events: DataFrame) -> Column:
    """Return the maximum event date as a scalar subquery that can be used in any other DataFrame."""
    return data_horizon(events).scalar()


def filter_latest_dates(events: DataFrame, num_dates: int) -> DataFrame:
    """Filter events to the latest ``num_dates`` dates with data. The dates are collected to enable partition pruning."""
    dates = (
        events.select("event_date")
        .dropna()
        .distinct()
        .orderBy(F.desc("event_date"))
        .limit(num_dates)
        .collect()
    )
    return events.filter(F.col("event_date").isin([day for (day,) in dates]))


def install_date() -> Column:
    """Return an aggregate expression for a player's earliest non-null registration date."""
    return F.min(F.when(ev.has_event_name(ev.REGISTER), F.col("event_date"))).alias(
        "install_date"
    )


def last_active_date() -> Column:
    """Return an aggregate expression for a player's latest session date."""
    return F.max(
        F.when(ev.has_event_name(ev.SESSION_START), F.col("event_date"))
    ).alias("last_active_date")


def active_dates() -> Column:
    """Return an aggregate expression for a player's distinct session dates, bounded by the number of calendar days."""
    return F.collect_set(
        F.when(ev.has_event_name(ev.SESSION_START), F.col("event_date"))
    ).alias("active_dates")


def first_registration_attributes() -> Column:
    """Return an aggregate expression for the platform and country of a player's first registration, as a struct."""
    return ev.first_event(
        "platform", "country", where=ev.has_event_name(ev.REGISTER)
    ).alias("registration")


def aggregate_by_player(events: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Compute ``agg_exprs`` over each player's registrations and session starts in a single shuffle."""
    return (
        events.filter(ev.has_event_name(ev.REGISTER, ev.SESSION_START))
        .groupBy("user_id")
        .agg(*agg_exprs)
    )


def filter_dated_session_starts(events: DataFrame) -> DataFrame:
    """Return the session starts with a non-null date."""
    return events.filter(
        ev.has_event_name(ev.SESSION_START) & F.col("event_date").isNotNull()
    )


def user_installs(events: DataFrame) -> DataFrame:
    """Return each registered player's ``install_date``, which is null if none of their registrations has a date."""
    return (
        events.filter(ev.has_event_name(ev.REGISTER))
        .groupBy("user_id")
        .agg(install_date())
    )


def user_activity_days(events: DataFrame) -> DataFrame:
    """Return one row per player and ``active_date``."""
    return (
        filter_dated_session_starts(events)
        .select("user_id", F.col("event_date").alias("active_date"))
        .distinct()
    )


def user_last_seen(events: DataFrame) -> DataFrame:
    """Return the ``last_active_date`` of each player with a dated session start."""
    return (
        filter_dated_session_starts(events).groupBy("user_id").agg(last_active_date())
    )


def first_registration(events: DataFrame) -> DataFrame:
    """Return the platform and country of each registered player's first registration."""
    registrations = (
        events.filter(ev.has_event_name(ev.REGISTER))
        .groupBy("user_id")
        .agg(first_registration_attributes())
    )
    return registrations.select(
        "user_id", "registration.platform", "registration.country"
    )


def build_activity_timeline(events: DataFrame) -> DataFrame:
    """Return one row per player and ``active_date``, with their ``previous_date`` and ``next_date``."""
    player_window = Window.partitionBy("user_id").orderBy("active_date")
    return (
        filter_dated_session_starts(events)
        .groupBy("user_id")
        .agg(active_dates())
        .select("user_id", F.explode("active_dates").alias("active_date"))
        .withColumn("previous_date", F.lag("active_date").over(player_window))
        .withColumn("next_date", F.lead("active_date").over(player_window))
    )


def build_player_profiles(events: DataFrame) -> DataFrame:
    """Build one row per player with install date, first platform and country, activity, progress and revenue.

    Sets and structs force sort-based aggregation, so they are computed separately on the few events
    they need. Both aggregates are partitioned by player, so the join needs no additional shuffle.
    """
    attributes = aggregate_by_player(
        events,
        install_date(),
        first_registration_attributes(),
        active_dates(),
        last_active_date(),
    )
    totals = events.groupBy("user_id").agg(
        F.count_if(ev.has_event_name(ev.SESSION_START)).alias("sessions"),
        F.max(F.when(ev.completed_with(ev.WIN), F.col("level"))).alias("max_level_won"),
        sum_money(ev.revenue(ev.PURCHASE)).alias("iap_revenue_usd"),
        sum_money(ev.revenue(ev.AD)).alias("ad_revenue_usd"),
    )
    return totals.join(attributes.hint("merge"), "user_id", "left").select(
        "user_id",
        "install_date",
        "registration.platform",
        "registration.country",
        "sessions",
        zero_if_null(F.array_size("active_dates")).cast("long").alias("active_days"),
        "last_active_date",
        F.datediff(latest_date(events), "last_active_date").alias("days_idle"),
        "max_level_won",
        "iap_revenue_usd",
        "ad_revenue_usd",
    )


def build_attribute_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's platform, country and app version.

    Each version is valid from its first session start until that of the next version, leaving no gaps.
    """
    sessions = events.filter(
        ev.has_event_name(ev.SESSION_START) & F.col("event_ts").isNotNull()
    )
    return find_consecutive_runs(
        sessions, "user_id", F.struct("platform", "country", "app_version")
    ).select(
        "user_id",
        F.col("run_no").cast("int").alias("version_no"),
        "value.*",
        F.col("rows").alias("sessions"),
        F.col("starts_at").alias("valid_from"),
        F.col("next_starts_at").alias("valid_to"),
    )


def linked_accounts(events: DataFrame) -> DataFrame:
    """Group accounts that are linked by shared sessions, directly or transitively.

    Each account gets its group's minimum user id as ``group_id``, along with the ``group_size``.
    Accounts in a session are linked only to that session's minimum user id, avoiding pairwise edges.
    """
    linking_session_id = F.when(
        ev.has_session_id() & (F.col("user_id") != ""), F.col("session_id")
    )
    session_members = materialize(
        events.select("user_id", linking_session_id.alias("session_id")).distinct(),
        "session-members",
    )
    shared_sessions = materialize(
        session_members.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min("user_id").alias("host"), F.count("*").alias("accounts"))
        .filter("accounts > 1"),
        "shared-sessions",
    )
    components = connected_components(
        session_members.join(shared_sessions, "session_id").select("user_id", "host")
    )
    return (
        session_members.select("user_id")
        .distinct()
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("component", "user_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
