"""Post-install player retention and survival analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.arithmetic import percent
from playtally.operators import players

LAST_CURVE_DAY = 14
MILESTONE_DAYS = (1, 7, 30)


def is_active_on_day(day_n: Column | int) -> Column:
    """Return whether ``active_dates`` contains the date exactly ``day_n`` days after ``install_date``."""
    return F.array_contains("active_dates", F.date_add("install_date", day_n))


def cohort_retention(events: DataFrame, last_day: int = LAST_CURVE_DAY) -> DataFrame:
    """Compute the count and percentage of retained players per install cohort for days 0 to ``last_day``.

    Cohorts include players who never started a session, so day 0 retention can be below 100%. Days
    with no retained players are omitted.
    """
    days = range(last_day + 1)
    return (
        players.aggregate_by_player(
            events, players.install_date(), players.active_dates()
        )
        .filter(F.col("install_date").isNotNull())
        .groupBy(F.col("install_date").alias("cohort_date"))
        .agg(
            F.count("*").alias("cohort_size"),
            F.array(*(F.count_if(is_active_on_day(n)) for n in days)).alias("by_day"),
        )
        .select(
            "cohort_date",
            F.posexplode("by_day").alias("day_n", "retained"),
            "cohort_size",
        )
        .filter("retained > 0")
        .withColumn(
            "retention_pct", percent(F.col("retained"), F.col("cohort_size"), 1)
        )
    )


def get_cohort_sizes(retention: DataFrame) -> DataFrame:
    """Return the size of each cohort with at least one active player on day 0."""
    return retention.filter("day_n = 0").select("cohort_date", "cohort_size")


def retention_matrix(retention: DataFrame, last_day: int = LAST_CURVE_DAY) -> DataFrame:
    """Pivot retention to one row per cohort with columns ``d0``, ``d1``, etc. Days with no retained players are null."""
    day_columns = (
        F.max(F.when(F.col("day_n") == n, F.col("retention_pct"))).alias(f"d{n}")
        for n in range(last_day + 1)
    )
    return retention.groupBy("cohort_date").agg(*day_columns)


def recent_cohorts(retention: DataFrame, num_cohorts: int = 5) -> DataFrame:
    """Keep the latest ``num_cohorts`` cohorts. The unpartitioned window processes only a few rows per calendar day."""
    recency_rank = F.dense_rank().over(Window.orderBy(F.desc("cohort_date")))
    return (
        retention.withColumn("recency", recency_rank)
        .filter(F.col("recency") <= num_cohorts)
        .drop("recency")
    )


def compute_retention_by_segment(
    events: DataFrame, days: Sequence[int] = MILESTONE_DAYS
) -> DataFrame:
    """Compute day-N retention by registration platform and country, among players who installed at least N days ago."""
    return (
        players.aggregate_by_player(
            events,
            players.install_date(),
            players.active_dates(),
            players.first_registration_attributes(),
        )
        .select(
            "registration.platform",
            "registration.country",
            F.datediff(players.latest_date(events), "install_date").alias("age"),
            F.array(
                *(
                    F.struct(
                        F.lit(n).alias("day_n"), is_active_on_day(n).alias("played")
                    )
                    for n in days
                )
            ).alias("days"),
        )
        .select("*", F.inline("days"))
        .filter(F.col("day_n") <= F.col("age"))
        .groupBy("platform", "country", "day_n")
        .agg(
            F.count("*").alias("eligible_users"), F.count_if("played").alias("retained")
        )
        .withColumn(
            "retention_pct", percent(F.col("retained"), F.col("eligible_users"), 1)
        )
    )


def compute_player_lifetimes(events: DataFrame) -> DataFrame:
    """Compute ``lifetime_days`` up to the last session and ``idle_days`` since it, for players active after install."""
    return (
        players.aggregate_by_player(
            events, players.install_date(), players.last_active_date()
        )
        .select(
            F.datediff("last_active_date", "install_date").alias("lifetime_days"),
            F.datediff(players.latest_date(events), "last_active_date").alias(
                "idle_days"
            ),
        )
        .filter("lifetime_days >= 0")
    )


def compute_survival_curve(
    events: DataFrame, idle_days: int = players.IDLE_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier curve of player lifetimes. Recently active players are right-censored.

    The unpartitioned windows process only one row per distinct ``lifetime_days`` value.
    """
    has_churned = F.col("idle_days") >= idle_days
    at_risk = F.sum(F.col("churned") + F.col("censored")).over(
        Window.orderBy(F.desc("lifetime_days"))
    )
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(
        Window.orderBy("lifetime_days")
    )
    return (
        compute_player_lifetimes(events)
        .groupBy("lifetime_days")
        .agg(
            F.count_if(has_churned).alias("churned"),
            F.count_if(~has_churned).alias("censored"),
        )
        .select("lifetime_days", at_risk.alias("at_risk"), "churned", "censored")
        .withColumn("survival", survival)
    )
