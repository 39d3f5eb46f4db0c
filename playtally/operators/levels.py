"""Level funnel, difficulty, churn and progression metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.arithmetic import safe_divide
from playtally.operators import players
from playtally.operators.sequences import with_slices

FUNNEL_COUNTS = ("level_start_users", "level_complete_users", "win_users", "fail_users")


def is_level_play() -> Column:
    """Return whether the event is a level start or completion with a non-null level."""
    return (
        ev.has_event_name(ev.LEVEL_START, ev.LEVEL_COMPLETE)
        & F.col("level").isNotNull()
    )


def is_attempt() -> Column:
    """Return whether the event is a win or failure with a non-null level."""
    return ev.completed_with(ev.WIN, ev.FAIL) & F.col("level").isNotNull()


def _with_rates(counts: DataFrame) -> DataFrame:
    started, completed, won, failed = map(F.col, FUNNEL_COUNTS)
    return counts.withColumns(
        {
            "completion_rate": safe_divide(completed, started),
            "win_rate": safe_divide(won, won + failed),
        }
    )


def level_funnel_daily(events: DataFrame) -> DataFrame:
    """Count the distinct players who started, completed, won and failed each level per date.

    The steps are counted independently: a player who fails and then wins is in both counts, and
    the completion rate can exceed 1. A rate is 0 if its denominator is 0.
    """
    steps = (
        ev.has_event_name(ev.LEVEL_START),
        ev.has_event_name(ev.LEVEL_COMPLETE),
        *map(ev.completed_with, (ev.WIN, ev.FAIL)),
    )
    return _with_rates(
        events.filter(is_level_play())
        .groupBy("event_date", "level", "user_id")
        .agg(*(F.bool_or(step).alias(name) for name, step in zip(FUNNEL_COUNTS, steps)))
        .groupBy("event_date", "level")
        .agg(*(F.count_if(name).alias(name) for name in FUNNEL_COUNTS))
    )


def level_funnel_overall(funnel: DataFrame) -> DataFrame:
    """Aggregate the funnel across all dates. Daily counts are summed, so the unit is player-days."""
    return _with_rates(
        funnel.groupBy("level").agg(
            *(F.sum(name).alias(name) for name in FUNNEL_COUNTS)
        )
    )


def level_funnel_dates(plays: DataFrame) -> DataFrame:
    """Return the available dates in order with their count of distinct ``levels``, from the funnel or its events."""
    dated_plays = plays.filter(F.col("event_date").isNotNull())
    return (
        dated_plays.groupBy("event_date")
        .agg(F.count_distinct("level").alias("levels"))
        .orderBy("event_date")
    )


def level_funnel_for_date(funnel: DataFrame, day: date | Column) -> DataFrame:
    """Return the funnel for one date, ordered by level. The date filter is pushed down to the events scan."""
    return funnel.filter(F.col("event_date") == day).orderBy("level")


def last_level_play_date(events: DataFrame) -> Column:
    """Return the latest date on which a level was played, as a scalar subquery."""
    return players.latest_date(events.filter(is_level_play()))


def completion_matrix(funnel: DataFrame) -> DataFrame:
    """Return each level's completion rates as date-ordered ``cells``, with a null rate on dates it was not played."""
    rates_by_date = F.map_from_entries(
        F.collect_list(F.struct("event_date", "completion_rate"))
    )
    dated_funnel = funnel.filter(F.col("event_date").isNotNull())
    dates = dated_funnel.agg(F.sort_array(F.collect_set("event_date"))).scalar()

    def build_cell(day: Column) -> Column:
        return F.struct(
            day.alias("event_date"), F.col("rates")[day].alias("completion_rate")
        )

    by_level = (
        dated_funnel.groupBy("level")
        .agg(rates_by_date.alias("rates"))
        .withColumn("dates", dates)
    )
    return by_level.select("level", F.transform("dates", build_cell).alias("cells"))


def completion_matrix_wide(
    funnel: DataFrame, dates: Sequence[date] | None = None
) -> DataFrame:
    """Pivot completion rates to one column per date. Pass ``dates`` for a fixed output schema."""
    dated_funnel = funnel.filter(F.col("event_date").isNotNull()).withColumn(
        "day", F.col("event_date").cast("string")
    )
    pivot_values = None if dates is None else [day.isoformat() for day in dates]
    return (
        dated_funnel.groupBy("level")
        .pivot("day", pivot_values)
        .agg(F.max("completion_rate"))
    )


def attempts_to_win(events: DataFrame) -> DataFrame:
    """Summarize attempts to first win per level, and count the players who have not won yet.

    Attempts are counted within slices and then summed to limit skew, so no single task sorts all
    of a shared guest id's attempts at a level.
    """
    is_win = F.col("result") == ev.WIN

    def build_preceding_window(order_cols: Sequence[str], *partition_cols: str):
        return (
            Window.partitionBy("user_id", "level", *partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    player_attempts = (
        events.filter(is_attempt() & F.col("event_ts").isNotNull())
        .select("user_id", "level", "event_ts", "event_id", is_win.alias("won"))
        .transform(with_slices, "user_id")
        .withColumn(
            "wins_before",
            F.count_if("won").over(
                build_preceding_window(["event_ts", "event_id"], "slice")
            ),
        )
        .filter("wins_before = 0")
        .groupBy("user_id", "level", "slice")
        .agg(F.count("*").alias("tries"), F.bool_or("won").alias("won"))
        .withColumn(
            "wins_before", F.count_if("won").over(build_preceding_window(["slice"]))
        )
        .filter("wins_before = 0")
        .groupBy("user_id", "level")
        .agg(F.when(F.bool_or("won"), F.sum("tries")).alias("tries"))
    )
    return player_attempts.groupBy("level").agg(
        F.count("*").alias("players"),
        F.count("tries").alias("winners"),
        F.count_if(F.col("tries") == 1).alias("first_try_winners"),
        F.count_if(F.col("tries").isNull()).alias("stuck_players"),
        F.avg("tries").alias("avg_tries"),
        F.max("tries").alias("max_tries"),
    )


def quit_points(events: DataFrame, idle_days: int = players.IDLE_DAYS) -> DataFrame:
    """Count players by their last played level, and break down those who churned by their last outcome."""
    is_timestamped_play = is_level_play() & F.col("event_ts").isNotNull()
    days_since_active = F.datediff(players.latest_date(events), "last_active_date")
    has_quit = F.col("has_quit")
    return (
        events.filter(is_timestamped_play | ev.has_event_name(ev.SESSION_START))
        .groupBy("user_id")
        .agg(
            ev.latest("level", "event_name", "result", where=is_timestamped_play).alias(
                "play"
            ),
            players.last_active_date(),
        )
        .filter(F.col("play").isNotNull())
        .select(
            "play.*",
            (
                F.col("last_active_date").isNull() | (days_since_active >= idle_days)
            ).alias("has_quit"),
        )
        .groupBy("level")
        .agg(
            F.count("*").alias("players"),
            F.count_if(has_quit).alias("quitters"),
            F.count_if(has_quit & ev.completed_with(ev.WIN)).alias("quit_after_win"),
            F.count_if(has_quit & ev.completed_with(ev.FAIL)).alias("quit_after_fail"),
            F.count_if(has_quit & ev.has_event_name(ev.LEVEL_START)).alias(
                "quit_mid_level"
            ),
        )
        .withColumn("quit_rate", F.col("quitters") / F.col("players"))
    )


def progression_speed(events: DataFrame) -> DataFrame:
    """Count each level's post-install winners, with the 10th percentile and median days from install to first win.

    This indicates how soon new levels will be needed. Days are integers, so the exact percentiles keep
    at most one counter per calendar day. The window processes one row per player and level.
    """
    is_level_win = ev.completed_with(ev.WIN) & F.col("level").isNotNull()
    install_date = F.min(F.when(F.col("level").isNull(), F.col("first_date"))).over(
        Window.partitionBy("user_id")
    )
    return (
        events.filter(is_level_win | ev.has_event_name(ev.REGISTER))
        .groupBy("user_id", F.when(is_level_win, F.col("level")).alias("level"))
        .agg(F.min("event_date").alias("first_date"))
        .withColumn("days", F.datediff("first_date", install_date))
        .filter("level IS NOT NULL AND days >= 0")
        .groupBy("level")
        .agg(
            F.count("*").alias("winners"),
            F.round(F.percentile("days", 0.1), 1).alias("fastest_tenth_days"),
            F.median("days").alias("median_days"),
        )
    )
