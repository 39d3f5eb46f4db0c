"""Revenue by segment, cohort and payer. Amounts are already in USD; currency is informational only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.arithmetic import sum_money, zero_if_null, safe_divide
from playtally.functions.times import seconds_between
from playtally.operators import players
from playtally.operators.ranking import add_running_totals
from playtally.operators.sequences import as_of_join
from playtally.runtime import materialize


def revenue_by_segment(events: DataFrame) -> DataFrame:
    """Aggregate exact ``revenue`` and distinct ``users`` by date, platform, country and revenue source.

    Null keys form their own groups, and revenue is null if all amounts are null. When a rollup
    does not use ``users``, Spark prunes the distinct count and its shuffle.
    """
    return (
        events.filter(ev.has_event_name(ev.PURCHASE, ev.AD))
        .groupBy("event_date", "platform", "country", "event_name")
        .agg(
            F.sum("revenue_usd").alias("revenue"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def _roll_up_revenue(segments: DataFrame, *keys: str) -> DataFrame:
    """Roll up segment revenue by ``keys``, excluding rows with a null key."""
    return (
        segments.dropna(subset=keys)
        .groupBy(*keys)
        .agg(sum_money("revenue").alias("revenue"))
    )


def revenue_by_platform(segments: DataFrame) -> DataFrame:
    """Return revenue per date and platform."""
    return _roll_up_revenue(segments, "event_date", "platform")


def revenue_by_country(segments: DataFrame) -> DataFrame:
    """Return all-time revenue per country, highest first."""
    return _roll_up_revenue(segments, "country").orderBy(F.desc("revenue"), "country")


def revenue_by_country_source(segments: DataFrame) -> DataFrame:
    """Return all-time revenue per country, split into purchases and ads."""
    return _roll_up_revenue(segments, "country", "event_name")


def payers_by_platform(segments: DataFrame) -> DataFrame:
    """Sum payer counts per date and platform. A payer seen in two countries is counted twice."""
    purchases = segments.filter(ev.has_event_name(ev.PURCHASE)).dropna(
        subset=["event_date", "platform"]
    )
    return purchases.groupBy("event_date", "platform").agg(
        F.sum("users").alias("users")
    )


def revenue_split(events: DataFrame) -> DataFrame:
    """Return all-time revenue as two rows: purchases (``IAP``) and ads (``Ad``)."""
    return (
        events.filter(ev.has_event_name(ev.PURCHASE, ev.AD))
        .agg(
            sum_money(ev.revenue(ev.PURCHASE)).alias("IAP"),
            sum_money(ev.revenue(ev.AD)).alias("Ad"),
        )
        .unpivot([], ["IAP", "Ad"], "source", "revenue")
    )


def cumulative_revenue(events: DataFrame) -> DataFrame:
    """Compute daily revenue and its running total, with null dates last.

    Both values are null on a day without revenue, and the running total resumes afterwards. The
    unpartitioned window processes only one row per day.
    """
    daily_total = F.col("total_revenue_usd")
    running_total = F.when(
        daily_total.isNotNull(),
        F.sum(daily_total).over(Window.orderBy(F.asc_nulls_last("event_date"))),
    )
    daily = events.groupBy("event_date").agg(
        F.sum(ev.revenue()).alias("total_revenue_usd")
    )
    return daily.select(
        "event_date",
        daily_total.cast("double"),
        running_total.cast("double").alias("cum_revenue"),
    )


def _aggregate_player_revenue_by_day(events: DataFrame, *sources: str) -> DataFrame:
    """Aggregate ``payments`` and ``revenue`` from ``sources`` by player and days since install (``day_n``).

    Every player with a dated registration has exactly one row for day 0.
    """
    return (
        events.filter(
            ev.has_event_name(ev.REGISTER, *sources) & F.col("event_date").isNotNull()
        )
        .groupBy("user_id", "event_date")
        .agg(
            players.install_date(),
            F.count_if(ev.has_event_name(*sources)).alias("payments"),
            F.sum(ev.revenue(*sources)).alias("revenue"),
        )
        .withColumn(
            "cohort_date", F.min("install_date").over(Window.partitionBy("user_id"))
        )
        .withColumn("day_n", F.datediff("event_date", "cohort_date"))
        .filter("day_n >= 0")
    )


def cohort_ltv_curve(events: DataFrame, max_day: int = 30) -> DataFrame:
    """Compute daily revenue, cumulative revenue and LTV per cohort, for elapsed days up to ``max_day``."""
    cohort_window = Window.partitionBy("cohort_date").orderBy("day_n")
    cohort_age = F.datediff(players.latest_date(events), "cohort_date")
    revenue = zero_if_null(F.col("by_day")[F.col("day_n")])
    return (
        _aggregate_player_revenue_by_day(events, ev.PURCHASE, ev.AD)
        .filter(F.col("day_n") <= max_day)
        .groupBy("cohort_date", "day_n")
        .agg(
            F.count_if(F.col("day_n") == 0).alias("installs"),
            F.sum("revenue").alias("revenue"),
        )
        .groupBy("cohort_date")
        .agg(
            F.sum("installs").alias("cohort_size"),
            F.map_from_entries(F.collect_list(F.struct("day_n", "revenue"))).alias(
                "by_day"
            ),
        )
        .withColumn("days_shown", F.least(cohort_age, F.lit(max_day)))
        .withColumn("day_n", F.explode(F.sequence(F.lit(0), "days_shown")))
        .select(
            "cohort_date",
            "day_n",
            "cohort_size",
            revenue.cast("double").alias("revenue"),
            F.sum(revenue).over(cohort_window).cast("double").alias("cum_revenue"),
        )
        .withColumn("ltv", F.col("cum_revenue") / F.col("cohort_size"))
    )


def compute_first_purchase_conversion(events: DataFrame) -> DataFrame:
    """Compute total, day-0 and repeat payers and the median days to first purchase per install cohort.

    Time to purchase is in whole days, so the exact median keeps at most one counter per calendar day.
    """
    return (
        _aggregate_player_revenue_by_day(events, ev.PURCHASE)
        .groupBy("user_id", "cohort_date")
        .agg(
            F.sum("payments").alias("purchases"),
            F.min(F.when(F.col("payments") > 0, F.col("day_n"))).alias("wait"),
        )
        .groupBy("cohort_date")
        .agg(
            F.count("*").alias("installs"),
            F.count("wait").alias("payers"),
            F.count_if(F.col("wait") == 0).alias("day0_payers"),
            F.count_if(F.col("purchases") > 1).alias("repeat_payers"),
            F.median("wait").alias("median_days_to_purchase"),
        )
    )


def payer_spend_ranking(events: DataFrame) -> DataFrame:
    """Return each payer's purchase count, spend, recency, spend rank and cumulative revenue share.

    Payers with equal spend share a rank, so the distinct amounts are ranked and joined back. This
    also avoids skew from the many payers whose only purchase is the cheapest item.
    """
    payers = materialize(
        events.filter(ev.has_event_name(ev.PURCHASE))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("purchases"),
            zero_if_null(F.sum("revenue_usd")).alias("spend"),
            F.max("event_date").alias("last"),
        )
        .withColumn(
            "days_since_purchase", F.datediff(players.latest_date(events), "last")
        ),
        "payers",
    )
    totals_by_spend = payers.groupBy("spend").agg(
        F.count("*").alias("payers"), F.sum("spend").alias("revenue")
    )
    ranks = add_running_totals(
        totals_by_spend, [], "spend", ["payers", "revenue"], descending=True
    ).select(
        "spend",
        (F.col("running_payers") - F.col("payers") + 1).alias("spend_rank"),
        F.try_divide(
            F.col("running_revenue").cast("double"),
            F.col("total_revenue").cast("double"),
        ).alias("cum_share"),
    )
    spend_usd = F.col("spend").cast("double").alias("spend_usd")
    return payers.join(ranks, "spend").select(
        "user_id",
        "purchases",
        spend_usd,
        "days_since_purchase",
        "spend_rank",
        "cum_share",
    )


def purchase_triggers(events: DataFrame) -> DataFrame:
    """Match each purchase to the player's latest level result at or before it, if any.

    Few players ever pay, so non-payers are filtered out before sorting.
    """
    columns = ("event_id", "user_id", "revenue_usd")
    purchases_and_results = events.filter(
        ev.has_event_name(ev.PURCHASE, ev.LEVEL_COMPLETE)
    ).select(
        *columns,
        "event_ts",
        "level",
        "result",
        ev.has_event_name(ev.LEVEL_COMPLETE).alias("is_result"),
    )
    payers = materialize(
        events.filter(ev.has_event_name(ev.PURCHASE)).select("user_id").distinct(),
        "payers",
    )
    payer_events = materialize(
        purchases_and_results.join(payers, "user_id", "left_semi"), "payer-events"
    )
    matched = as_of_join(
        payer_events.filter("event_ts IS NOT NULL"),
        "user_id",
        F.col("is_result"),
        "level",
        "result",
    ).select(
        *columns,
        F.col("match.event_id").alias("trigger_event_id"),
        F.col("match.level").alias("trigger_level"),
        F.col("match.result").alias("trigger_result"),
        seconds_between(F.col("match.event_ts"), F.col("event_ts")).alias("gap_sec"),
    )
    null_ts_purchases = payer_events.filter(
        "event_ts IS NULL AND NOT is_result"
    ).select(*columns)
    return matched.unionByName(null_ts_purchases, allowMissingColumns=True)


def price_point_mix(events: DataFrame) -> DataFrame:
    """Compute purchases, payers, repeat payers, revenue and revenue share per positive price point."""
    purchases = events.filter(
        ev.has_event_name(ev.PURCHASE) & (F.col("revenue_usd") > 0)
    )
    return (
        purchases.groupBy(F.col("revenue_usd").alias("price_usd"), "user_id")
        .agg(F.count("*").alias("bought"), F.sum("revenue_usd").alias("spend"))
        .groupBy("price_usd")
        .agg(
            F.sum("bought").alias("purchases"),
            F.count("*").alias("payers"),
            F.count_if(F.col("bought") > 1).alias("repeat_payers"),
            sum_money("spend").alias("revenue"),
        )
        .withColumn(
            "revenue_share",
            F.col("revenue") / purchases.agg(sum_money("revenue_usd")).scalar(),
        )
    )


def ad_monetization(events: DataFrame) -> DataFrame:
    """Compute active users, ad viewers, impressions, ad revenue and derived ratios per date and platform.

    ``ecpm`` is the revenue per thousand impressions. It shows whether a drop in ad revenue comes
    from lower prices or from lower ``impressions_per_user``.
    """
    return (
        events.filter(
            ev.has_event_name(ev.SESSION_START, ev.AD) & F.col("event_date").isNotNull()
        )
        .groupBy("event_date", "platform", "user_id")
        .agg(
            F.bool_or(ev.has_event_name(ev.SESSION_START)).alias("played"),
            F.count_if(ev.has_event_name(ev.AD)).alias("seen"),
            F.sum(ev.revenue(ev.AD)).alias("earned"),
        )
        .groupBy("event_date", "platform")
        .agg(
            F.count_if("played").alias("active_users"),
            F.count_if(F.col("seen") > 0).alias("viewers"),
            F.sum("seen").alias("impressions"),
            sum_money("earned").alias("revenue"),
        )
        .withColumn(
            "impressions_per_user",
            safe_divide(F.col("impressions"), F.col("active_users")),
        )
        .withColumn("ecpm", safe_divide(1000 * F.col("revenue"), F.col("impressions")))
    )
