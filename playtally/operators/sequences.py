"""Skew-tolerant operations on ordered event sequences.

A window partitioned by user sorts all events of a hot key, such as a shared guest id, in one task.
This module splits hot keys into consecutive slices that are sorted independently. A per-key window
over one summary row per slice then carries state across slice boundaries.

Rows must have a non-null key and ``event_ts``; ``event_id`` breaks timestamp ties.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.arithmetic import zero_if_null
from playtally.functions.times import period_index
from playtally.runtime import materialize

SLICE_SECONDS = 900
# Keys with fewer rows than this are not worth splitting.
MIN_HOT_ROWS = 5_000
_PROBED_SHARE = 0.004
_SLICES_PER_TASK = 8


def time_bucket() -> Column:
    """Return the index of the 15-minute bucket containing ``event_ts``."""
    return period_index(F.col("event_ts"), SLICE_SECONDS)


def with_slices(rows: DataFrame, key: str, *within_instant: Column) -> DataFrame:
    """Add a non-decreasing ``slice`` id that splits each key's events into chunks one task can sort.

    A regular key gets one slice, and a hot key gets one per 15-minute bucket. If any bucket is still
    too large (e.g. from a stuck clock or a burst of duplicates), the rows are range-partitioned by
    timestamp, ``within_instant`` and event id. Sizes are estimated from a sample, which affects only
    the partitioning: every row is kept, and results do not depend on it.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_slices = shuffle_partitions * _SLICES_PER_TASK
    min_sampled_rows = MIN_HOT_ROWS * _PROBED_SHARE
    largest_keys = (
        rows.sample(_PROBED_SHARE, seed=0)
        .groupBy(key, time_bucket())
        .count()
        .rollup(key)
        .agg(F.sum("count").alias("size"), F.max("count"))
        .filter(F.col("size") >= min_sampled_rows)
        .orderBy(F.desc("size"))
        .take(max_slices + 1)
    )
    # The rollup row with a null key is the grand total.
    key_stats = {
        key_value: (size, max_bucket_size)
        for key_value, size, max_bucket_size in largest_keys
    }
    sample_size, max_bucket_size = key_stats.pop(None, (0, 0))
    if max_bucket_size > max(min_sampled_rows, sample_size / shuffle_partitions):
        num_partitions = min(max_slices, math.ceil(2 * sample_size / min_sampled_rows))
        partitioned = rows.repartitionByRange(
            num_partitions, key, "event_ts", *within_instant, "event_id"
        )
        return materialize(
            partitioned.withColumn("slice", F.spark_partition_id()), "slices"
        )
    hot_keys = [
        key_value
        for key_value, (size, _) in key_stats.items()
        if size > sample_size / max_slices
    ]
    return rows.withColumn(
        "slice", zero_if_null(F.when(F.col(key).isin(hot_keys), time_bucket()))
    )


def as_of_join(
    rows: DataFrame,
    key: str,
    is_candidate: Column,
    *value_cols: str,
    forward: bool = False,
) -> DataFrame:
    """Match each non-candidate row to the nearest candidate with the same ``key``.

    The match is the last candidate at or before the row, or with ``forward`` the first at or after
    it. It is added as ``match``, a struct of its ``event_ts``, ``event_id`` and ``value_cols``,
    which is null for unmatched rows.
    """
    nearest_agg, sort_order = (F.min, F.desc) if forward else (F.max, F.asc)
    sliced = (
        with_slices(rows, key, is_candidate if forward else ~is_candidate)
        .withColumn(
            "offer", F.when(is_candidate, F.struct("event_ts", "event_id", *value_cols))
        )
        .drop(*value_cols)
    )
    needs_match = F.col("offer").isNull()

    prior_slices_window = (
        Window.partitionBy(key)
        .orderBy(sort_order("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_slice_candidates = (
        sliced.groupBy(key, "slice")
        .agg(
            nearest_agg("offer").alias("best"), F.bool_or(needs_match).alias("is_asked")
        )
        .withColumn("offer", nearest_agg("best").over(prior_slices_window))
        .filter(F.col("is_asked") & ~needs_match)
        .select(key, "slice", "offer", "offer.event_ts")
    )
    slice_window = Window.partitionBy(key, "slice").orderBy(sort_order("event_ts"))
    return (
        sliced.unionByName(cross_slice_candidates, allowMissingColumns=True)
        .withColumn("match", nearest_agg("offer").over(slice_window))
        .filter(needs_match)
        .drop("slice", "offer")
    )


def pair_with_next_value(rows: DataFrame, key: str, value: Column) -> DataFrame:
    """Pair each row's struct ``value`` with the ``next_value`` for its ``key``, or null for the last row."""
    slice_window = Window.partitionBy(key, "slice").orderBy("event_ts", "event_id")
    pairs = with_slices(
        rows.select(key, "event_ts", "event_id", value.alias("value")), key
    ).withColumns(
        {
            "next_value": F.lead("value").over(slice_window),
            "first_value": F.first("value").over(slice_window),
        }
    )
    is_last_in_slice = F.col("next_value").isNull()
    cross_slice_pairs = pairs.filter(is_last_in_slice).withColumn(
        "next_value",
        F.lead("first_value").over(Window.partitionBy(key).orderBy("slice")),
    )
    return (
        pairs.filter(~is_last_in_slice)
        .unionByName(cross_slice_pairs)
        .select("value", "next_value")
    )


def find_consecutive_runs(rows: DataFrame, key: str, value: Column) -> DataFrame:
    """Group consecutive rows with the same struct ``value`` into runs per ``key`` (gaps and islands).

    Each run has a 1-based ``run_no``, its ``value``, a row count (``rows``), its start time
    (``starts_at``) and the start time of the next run (``next_starts_at``).
    """
    slice_window = Window.partitionBy(key, "slice").orderBy("event_ts", "event_id")
    numbered_rows = (
        with_slices(rows.select(key, "event_ts", "event_id", value.alias("value")), key)
        .withColumn(
            "changes", ~F.lag("value").over(slice_window).eqNullSafe(F.col("value"))
        )
        .withColumns(
            {
                "piece_no": F.count_if("changes").over(slice_window),
                "next_ts": F.lead("event_ts").over(slice_window),
            }
        )
        .withColumns(
            {
                "first_value": F.first("value").over(slice_window),
                "first_ts": F.first("event_ts").over(slice_window),
            }
        )
    )

    # The last row of each slice holds the slice's first value, last value and run count.
    key_window = Window.partitionBy(key).orderBy("slice")
    slice_offsets = (
        numbered_rows.filter(F.col("next_ts").isNull())
        .withColumn(
            "continues",
            zero_if_null(
                (F.lag("value").over(key_window) == F.col("first_value")).cast("long")
            ),
        )
        .select(
            key,
            "slice",
            (
                F.sum(F.col("piece_no") - F.col("continues")).over(key_window)
                - F.col("piece_no")
            ).alias("runs_before"),
            F.lead("first_ts").over(key_window).alias("next_slice_ts"),
        )
    )
    next_event_ts = F.coalesce("next_ts", "next_slice_ts")
    return (
        numbered_rows.join(slice_offsets, [key, "slice"])
        .groupBy(
            key, (F.col("runs_before") + F.col("piece_no")).alias("run_no"), "value"
        )
        .agg(
            F.count("*").alias("rows"),
            F.min("event_ts").alias("starts_at"),
            F.when(F.count(next_event_ts) == F.count("*"), F.max(next_event_ts)).alias(
                "next_starts_at"
            ),
        )
    )


def merge_intervals(
    intervals: DataFrame, key: str, start: str, end: str, max_gap: Column, *totals: str
) -> DataFrame:
    """Merge intervals per ``key`` that overlap or are at most ``max_gap`` apart, summing ``totals``.

    All intervals for a key are sorted in one task, so their count should be bounded by the time
    range, e.g. by pre-aggregating to one per 30 minutes.
    """
    key_window = Window.partitionBy(key).orderBy(start, end)
    merge_cutoff = (
        F.max(end).over(key_window.rowsBetween(Window.unboundedPreceding, -1)) + max_gap
    )
    return (
        intervals.withColumn("is_apart", F.col(start) > merge_cutoff)
        .withColumn("span_no", F.count_if("is_apart").over(key_window))
        .groupBy(key, "span_no")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(F.sum(name).alias(name) for name in totals),
        )
        .drop("span_no")
    )
