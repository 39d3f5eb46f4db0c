"""Ordered funnels: conversion rates and time to convert for a sequence of steps."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.arithmetic import zero_if_null
from playtally.functions.times import MICROS_PER_SECOND, micros_between
from playtally.operators.ranking import compute_exact_medians
from playtally.operators.sequences import time_bucket
from playtally.runtime import materialize


def onboarding_funnel(events: DataFrame) -> DataFrame:
    """Compute the ordered funnel from registration through first session, level and win to first purchase."""
    steps = {
        ev.REGISTER: ev.has_event_name(ev.REGISTER),
        ev.SESSION_START: ev.has_event_name(ev.SESSION_START),
        ev.LEVEL_START: ev.has_event_name(ev.LEVEL_START),
        "level_win": ev.completed_with(ev.WIN),
        ev.PURCHASE: ev.has_event_name(ev.PURCHASE),
    }
    return ordered_funnel(events, steps)


def ordered_funnel(events: DataFrame, steps: dict[str, Column]) -> DataFrame:
    """Return each step's player count, conversion from the previous step, and exact median time since step 1.

    ``steps`` maps two or more names to mutually exclusive conditions. A player reaches a step at
    the earliest matching event at or after the time they reached the previous step.
    """
    step_no = F.coalesce(
        *(F.when(condition, n) for n, condition in enumerate(steps.values(), 1))
    )
    step_events = events.select(
        "user_id", step_no.alias("step_no"), "event_ts"
    ).dropna()
    medians = compute_exact_medians(
        materialize(_step_durations(step_events, len(steps)), "funnel-waits"),
        ["step_no"],
        "wait",
    )

    def get_step_metric(name: str, n: int) -> Column:
        return F.max(F.when(F.col("step_no") == n, F.col(name)))

    rows = [
        F.struct(
            F.lit(n).alias("step_no"),
            F.lit(name).alias("step"),
            zero_if_null(get_step_metric("size", n)).alias("users"),
            (
                zero_if_null(get_step_metric("size", n))
                / get_step_metric("size", n - 1)
            ).alias("step_rate"),
            (get_step_metric("median", n) / MICROS_PER_SECOND).alias("median_sec"),
        )
        for n, name in enumerate(steps, 1)
    ]
    return medians.agg(F.array(*rows).alias("steps")).select(F.inline("steps"))


def _step_durations(step_events: DataFrame, num_steps: int) -> DataFrame:
    """Return one row per player and step reached, with the microseconds since step 1 as ``wait``.

    For most players, the first events of each step are already in order and determine the funnel.
    Only the remaining players' events are reprocessed.
    """
    steps = range(1, num_steps + 1)
    first_times = materialize(
        step_events.groupBy("user_id").agg(
            *(_first_step_time(n).alias(f"first_{n}") for n in steps)
        ),
        "firsts",
    )
    out_of_order = first_times.filter(
        reduce(or_, (F.col(f"first_{n}") < F.col(f"first_{n - 1}") for n in steps[1:]))
    )
    first_events = F.array(
        *(
            F.struct(F.lit(n).alias("step_no"), F.col(f"first_{n}").alias("event_ts"))
            for n in steps
        )
    )
    candidates = (
        _select_candidate_events(
            step_events.join(out_of_order, "user_id", "left_semi"), num_steps
        )
        .unionByName(first_times.select("user_id", F.inline(first_events)))
        .repartition("user_id")
        .distinct()
    )
    for n in steps:
        reached_at = _first_step_time(
            n, not_before=f"reached_{n - 1}" if n > 1 else None
        )
        candidates = candidates.withColumn(
            f"reached_{n}", reached_at.over(Window.partitionBy("user_id"))
        )
    is_reached = F.col("event_ts") == F.element_at(
        F.array(*(f"reached_{n}" for n in steps)), F.col("step_no")
    )
    elapsed_micros = micros_between(F.col("reached_1"), F.col("event_ts"))
    return candidates.filter(is_reached).select("step_no", elapsed_micros.alias("wait"))


def _first_step_time(step_no: int, not_before: str | None = None) -> Column:
    """Return an aggregate for a step's earliest timestamp, at or after the ``not_before`` column if given."""
    time_filter = f"event_ts >= {not_before}" if not_before else "true"
    return F.expr(
        f"min(CASE WHEN step_no = {step_no} AND {time_filter} THEN event_ts END)"
    )


def _select_candidate_events(step_events: DataFrame, num_steps: int) -> DataFrame:
    """Select the events that can advance the funnel, per player and 15-minute bucket.

    The funnel is evaluated within each bucket once per possible entry step. With five steps, this
    keeps at most 15 events per bucket, even for a hot key such as a shared guest ID.
    """
    bucket_window = Window.partitionBy("user_id", "slice")
    bucketed = step_events.distinct().withColumn("slice", time_bucket())
    is_candidate = F.lit(False)
    for n in range(1, num_steps + 1):
        paths = {
            f"path_{entry}_{n}": _first_step_time(
                n, f"path_{entry}_{n - 1}" if entry < n else None
            ).over(bucket_window)
            for entry in range(1, n + 1)
        }
        bucketed = bucketed.withColumns(paths)
        is_candidate |= (F.col("step_no") == n) & F.col("event_ts").isin(
            *map(F.col, paths)
        )
    return bucketed.filter(is_candidate).select(step_events.columns)
