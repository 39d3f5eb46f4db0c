"""Markov chain models of in-session behavior and the player lifecycle, estimated from events."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.arithmetic import zero_if_null
from playtally.operators import players
from playtally.operators.sequences import pair_with_next_value
from playtally.runtime import cached, materialize

BLOCK_STATES = 256
MAX_PASSES = 1000
RELATIVE_TOLERANCE = 1e-4

LIFECYCLE_STATES = ("active", "idle", "churned")


def purchase_reach_probability(
    events: DataFrame, block_states: int = BLOCK_STATES, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Compute the probability that a session reaches a purchase from each state.

    A state is an event name, level and result. Transition probabilities are estimated over all sessions,
    with purchase and session end as absorbing states. The transition table grows with the number of
    levels rather than with event volume.

    Most transitions are between nearby levels, so states are sorted by level and split into blocks of
    ``block_states``. Each pass follows all random walks until they exit their block. Raises ``RuntimeError``
    if the probabilities do not converge within ``max_passes``.
    """
    session_events = events.filter(ev.has_session_id() & F.col("event_ts").isNotNull())
    transition_counts = materialize(
        pair_with_next_value(
            session_events, "session_id", F.struct("event_name", "level", "result")
        )
        .toDF("state", "target")
        .filter(~F.col("state.event_name").eqNullSafe(ev.PURCHASE))
        .withColumn("buys", F.col("target.event_name").eqNullSafe(ev.PURCHASE))
        .groupBy(
            "state", F.when(~F.col("buys"), F.col("target")).alias("target"), "buys"
        )
        .agg(F.count("*").alias("moves")),
        "moves",
    )
    visit_counts = (
        transition_counts.groupBy("state")
        .agg(F.sum("moves").alias("visits"))
        .orderBy("state.level", "state")
    )
    states = materialize(
        visit_counts.withColumn("slot", F.monotonically_increasing_id()), "states"
    )
    transitions = (
        transition_counts.join(states, "state")
        .join(
            states.selectExpr("state AS target", "slot AS next_slot"), "target", "left"
        )
        # Give absorbing transitions a per-source next_slot that matches no state, to avoid join key skew.
        .selectExpr(
            "slot",
            "nvl(next_slot, ~slot) AS next_slot",
            "buys",
            "moves / visits AS share",
        )
        .withColumn("block", F.expr(f"slot div {block_states}"))
    )
    with cached(materialize(transitions, "shares")) as transitions:
        probabilities = _solve_absorption_probabilities(
            transitions, states.select("slot"), max_passes
        )
    return states.join(probabilities, "slot").select(
        "state.*", "visits", F.col("bought").alias("purchase_probability")
    )


def _solve_absorption_probabilities(
    transitions: DataFrame, state_ids: DataFrame, max_passes: int
) -> DataFrame:
    """Solve for each state's purchase probability, ``bought``. The unabsorbed mass, ``open``, bounds the error.

    States that cannot reach a purchase are pruned as soon as a pass finds no new state
    that can.
    """
    estimates = state_ids.selectExpr("slot", "0D AS bought", "1D AS open")
    prev_num_reachable = None
    for _ in range(max_passes):
        joined = transitions.join(
            estimates.withColumnRenamed("slot", "next_slot"), "next_slot", "left"
        ).fillna(0)
        updated = materialize(
            joined.groupBy("block").applyInArrow(
                _make_block_solver(), estimates.schema
            ),
            "walks",
        )
        purchase_reachable = updated.filter("bought > 0")
        is_unconverged = F.col("open") > RELATIVE_TOLERANCE * F.col("bought")
        num_reachable, num_unconverged = purchase_reachable.agg(
            F.count("*"), F.count_if(is_unconverged)
        ).first()
        reachability_stable = num_reachable == prev_num_reachable
        prev_num_reachable = num_reachable
        if reachability_stable and not num_unconverged:
            return updated
        estimates = purchase_reachable if reachability_stable else updated
    raise RuntimeError(f"the purchase chances did not settle in {max_passes} passes")


def _make_block_solver() -> Callable[[pa.Table], pa.Table]:
    """Return a function that computes per-state outcome probabilities from a block's transitions.

    It is a closure so that Spark serializes it by value. The within-block transition matrix is squared
    until the mass left in the block is negligible. There is no subtraction, so even tiny probabilities
    keep their precision, and an unreachable purchase has probability exactly 0.
    """

    def solve(transitions: pa.Table) -> pa.Table:
        target_ids, probs, is_purchase, purchase_probs, unabsorbed = (
            transitions[name].to_numpy()
            for name in ("next_slot", "share", "buys", "bought", "open")
        )
        state_ids, source_idx = np.unique(
            transitions["slot"].to_numpy(), return_inverse=True
        )
        in_block = np.isin(target_ids, state_ids)
        block_matrix = np.zeros((len(state_ids), len(state_ids)))
        block_matrix[
            source_idx[in_block], state_ids.searchsorted(target_ids[in_block])
        ] = probs[in_block]
        outcomes = np.array(
            [
                np.bincount(source_idx, probs * ~in_block * value)
                for value in (purchase_probs + is_purchase, unabsorbed)
            ]
        ).T
        while block_matrix.max() > 1e-100:
            outcomes = outcomes + block_matrix @ outcomes
            block_matrix = block_matrix @ block_matrix
        return pa.table(
            {
                "slot": state_ids,
                "bought": outcomes[:, 0].clip(max=1),
                "open": outcomes[:, 1],
            }
        )

    return solve


def _lifecycle_state(days_since_active: Column) -> Column:
    """Map days since last activity to an index into ``LIFECYCLE_STATES``."""
    return (
        F.when(days_since_active == 0, 0)
        .when(days_since_active < players.IDLE_DAYS, 1)
        .otherwise(2)
    )


def lifecycle_projection(
    events: DataFrame, days_ahead: int = 30, lookback_days: int = 28
) -> DataFrame:
    """Project how many current players will be active, idle and churned on each future day.

    Daily transition rates come from the last ``lookback_days``, and no new players are assumed. The states
    after an active day depend only on its age and the gap to the next one, so players are aggregated by
    those two values before gaps are exploded into days.
    """
    age, gap_days = F.col("age"), F.col("pause")
    gap_counts = (
        players.build_activity_timeline(events)
        .select(
            F.datediff(players.latest_date(events), "active_date").alias("age"),
            F.datediff("next_date", "active_date").alias("pause"),
        )
        .groupBy(age, gap_days)
        .agg(F.count("*").alias("users"))
    )
    days_since_active = age - F.col("days_ago")
    daily_states = (
        gap_counts.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .filter(
            (days_since_active >= 0)
            & (gap_days.isNull() | (days_since_active < gap_days))
        )
        .select(
            "users",
            (F.col("days_ago") == 0).alias("is_today"),
            _lifecycle_state(days_since_active).alias("state"),
            _lifecycle_state(
                F.when(days_since_active + 1 == gap_days, 0).otherwise(
                    days_since_active + 1
                )
            ).alias("next_state"),
        )
    )

    def count_users(state: int, condition: Column) -> Column:
        return zero_if_null(
            F.sum(F.when((F.col("state") == state) & condition, F.col("users")))
        ).cast("double")

    def transition_rate(state: int, next_state: int) -> Column:
        transition_count = count_users(
            state, ~F.col("is_today") & (F.col("next_state") == next_state)
        )
        return F.coalesce(
            F.try_divide(transition_count, count_users(state, ~F.col("is_today"))),
            F.lit(float(state == next_state)),
        )

    def advance_one_day(user_counts: Column, _: Column) -> Column:
        return F.array(
            *(
                sum(user_counts[i] * F.col("rates")[i][j] for i in states)
                for j in states
            )
        )

    states = range(len(LIFECYCLE_STATES))
    chain = daily_states.agg(
        F.array(*(count_users(i, F.col("is_today")) for i in states)).alias("today"),
        F.array(
            *(F.array(*(transition_rate(i, j) for j in states)) for i in states)
        ).alias("rates"),
    )
    expected = F.aggregate(
        F.array_repeat(F.lit(0), F.col("day_ahead")), "today", advance_one_day
    )
    return chain.withColumn(
        "day_ahead", F.explode(F.sequence(F.lit(0), F.lit(days_ahead)))
    ).select(
        "day_ahead",
        F.inline(F.arrays_zip(F.lit(list(LIFECYCLE_STATES)), expected)).alias(
            "state", "expected_users"
        ),
    )
