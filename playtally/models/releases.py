"""Estimate the impact of each app release on retention and revenue.

Engaged players upgrade first, so a naive comparison with non-upgraders suffers from selection bias.
Each upgrader is therefore compared only with controls who were active on the same day, stayed on
the upgrader's previous version, and match on platform, recent activity and payer status.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.arithmetic import zero_if_null
from playtally.operators import players
from playtally.runtime import materialize

FOLLOW_UP_DAYS = 7
OUTCOMES = ("retention", "revenue")
_STRATUM_COLUMNS = (
    "event_date",
    "old_version",
    "platform",
    "recent_activity",
    "has_paid",
)


def upgrade_decisions(events: DataFrame) -> DataFrame:
    """Return one row per active day on which a player adopted a version new to them or kept their current one.

    ``upgraded_to`` is null if they did not upgrade. ``retention`` is 1 if they played again in the follow-up
    window, and ``revenue`` is their total for that window. Days with an incomplete follow-up are excluded.
    """
    is_versioned_session = ev.has_event_name(ev.SESSION_START) & (
        F.col("app_version") != ""
    )
    player_days = (
        events.filter(
            ev.has_event_name(ev.SESSION_START, ev.PURCHASE, ev.AD)
            & F.col("event_date").isNotNull()
        )
        .groupBy("user_id", "event_date")
        .agg(
            ev.latest("app_version", "platform", where=is_versioned_session).alias(
                "session"
            ),
            F.bool_or(ev.has_event_name(ev.SESSION_START)).alias("played"),
            F.bool_or(ev.has_event_name(ev.PURCHASE)).alias("paid"),
            F.sum(ev.revenue()).alias("earned"),
        )
    )
    window = Window.partitionBy("user_id").orderBy(F.unix_date("event_date"))
    history = window.rangeBetween(Window.unboundedPreceding, -1)
    follow_up = window.rangeBetween(1, FOLLOW_UP_DAYS)
    version = F.col("session.app_version")
    is_unchanged = version == F.col("old_version")
    is_new = ~F.array_contains("used_versions", version)
    return (
        player_days.withColumns(
            {
                "platform": F.col("session.platform"),
                "old_version": F.last(version, ignorenulls=True).over(history),
                "used_versions": F.collect_set(version).over(history),
                "recent_activity": F.ceil(
                    F.count_if("played").over(window.rangeBetween(-7, -1)) / 2
                ),
                "has_paid": F.count_if("paid").over(history) > 0,
                "retention": F.signum(F.count_if("played").over(follow_up)),
                "revenue": zero_if_null(F.sum("earned").over(follow_up)).cast("double"),
            }
        )
        .filter(F.col("old_version").isNotNull() & (is_unchanged | is_new))
        .filter(F.date_add("event_date", FOLLOW_UP_DAYS) <= players.latest_date(events))
        .select(
            F.struct(*_STRATUM_COLUMNS).alias("stratum"),
            F.when(is_new, version).alias("upgraded_to"),
            *OUTCOMES,
        )
    )


def estimate_release_impact(events: DataFrame) -> DataFrame:
    """Return the upgraders' mean, naive lift, adjusted lift and standard error per release and outcome.

    The naive lift compares upgraders with all non-upgraders on the same days. The adjusted lift weights
    each stratum by its upgrader count and covers only ``matched_upgraders``, those with a control group.
    The standard error treats player-days as independent, so it tends to be an underestimate.
    """
    stratum_stats = materialize(
        upgrade_decisions(events)
        .groupBy("stratum", "upgraded_to")
        .agg(
            F.count("*").alias("players"),
            *(
                F.struct(
                    F.avg(name).alias("mean"), F.var_pop(name).alias("variance")
                ).alias(name)
                for name in OUTCOMES
            ),
        ),
        "upgrade-strata",
    )
    controls = stratum_stats.filter("upgraded_to IS NULL")
    stratum_controls = controls.select(
        "stratum", F.struct("players", *OUTCOMES).alias("match")
    )
    daily_baseline = controls.groupBy("stratum.event_date").agg(
        F.struct(
            *(
                _stratum_weighted_mean(F.col(f"{name}.mean")).alias(name)
                for name in OUTCOMES
            )
        ).alias("everyone")
    )
    n_treated = F.col("players")
    n_control = F.col("match.players")
    n_matched = F.sum(F.when(n_control.isNotNull(), n_treated))

    def build_effect_columns(name: str) -> list[Column]:
        treated = F.col(name)
        control = F.col(f"match.{name}")
        sum_of_squares = F.sum(
            n_treated * treated.variance + n_control * control.variance
        )
        pooled_var = F.try_divide(sum_of_squares, F.sum(n_treated + n_control - 2))
        return [
            _stratum_weighted_mean(treated["mean"]).alias(name),
            _stratum_weighted_mean(treated["mean"] - F.col(f"everyone.{name}")).alias(
                f"{name}_naive_lift"
            ),
            _stratum_weighted_mean(treated["mean"] - control["mean"]).alias(
                f"{name}_lift"
            ),
            (
                F.sqrt(pooled_var * F.sum(n_treated * (1 + n_treated / n_control)))
                / n_matched
            ).alias(f"{name}_lift_error"),
        ]

    return (
        stratum_stats.filter("upgraded_to IS NOT NULL")
        .join(stratum_controls, "stratum", "left")
        .withColumn("event_date", F.col("stratum.event_date"))
        .join(daily_baseline, "event_date", "left")
        .groupBy(F.col("upgraded_to").alias("app_version"))
        .agg(
            F.min("event_date").alias("first_upgrade_date"),
            F.sum(n_treated).alias("upgraders"),
            zero_if_null(n_matched).alias("matched_upgraders"),
            *(column for name in OUTCOMES for column in build_effect_columns(name)),
        )
    )


def _stratum_weighted_mean(value: Column) -> Column:
    """Aggregate a per-stratum ``value`` into a mean weighted by player count, ignoring nulls."""
    return F.sum(F.col("players") * value) / F.sum(
        F.when(value.isNotNull(), F.col("players"))
    )
