"""Jointly estimate player skill and level difficulty with a Rasch model.

A player of skill s wins a level of difficulty d with probability 1 / (1 + exp(d - s)). The ratings
minimize the attempts' negative log-likelihood plus an L2 penalty of half the sum of all squared s and d.
The loss is strictly convex, and the penalty keeps ratings finite for players who always win or always fail.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.operators.levels import is_attempt
from playtally.runtime import cached, materialize

# Maximum number of difficulties sent to every task (12 MB including their level numbers).
MAX_SHARED_LEVELS = 1_000_000
STEP_TOLERANCE = 2e-4
MAX_PASSES = 1000


class _LossDerivatives(NamedTuple):
    """Derivatives of the loss with respect to each level's difficulty, with every skill at its optimum."""

    gradient: np.ndarray
    curvature: np.ndarray
    shift_curvature: np.ndarray


def estimate_skill_and_difficulty(
    events: DataFrame, max_shared_levels: int = MAX_SHARED_LEVELS
) -> DataFrame:
    """Return one row per player and per level with ``attempts``, ``wins``, and exp(s) or exp(d) as ``rating``.

    All difficulties are sent to every task, so more than ``max_shared_levels`` levels raises ``ValueError``.
    """
    records = materialize(
        events.filter(is_attempt())
        .groupBy("user_id", "level")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(ev.completed_with(ev.WIN)).alias("wins"),
        ),
        "level-records",
    )
    level_totals = _totals(records, "level")
    if (count := level_totals.count()) > max_shared_levels:
        raise ValueError(
            f"{count} levels are too many to send to every task; the limit is {max_shared_levels}"
        )
    users, levels = _fit(records, level_totals.toArrow().sort_by("level"))

    def format_ratings(df: DataFrame, kind: str, key_col: str) -> DataFrame:
        subject = F.col(key_col).cast("string").alias("subject")
        rating = F.exp("strength").alias("rating")
        return df.select(F.lit(kind).alias("kind"), subject, "attempts", "wins", rating)

    return format_ratings(users, "user", "user_id").unionByName(
        format_ratings(levels, "level", "level")
    )


def _totals(records: DataFrame, key_col: str, *extra_aggs) -> DataFrame:
    return records.groupBy(key_col).agg(
        F.sum("attempts").alias("attempts"), F.sum("wins").alias("wins"), *extra_aggs
    )


def _fit(records: DataFrame, level_totals: pa.Table) -> tuple[DataFrame, DataFrame]:
    """Fit the model and return player skills and level difficulties.

    Players are independent given the difficulties, so each partition solves its own players exactly and
    a pass shuffles only per-level sums. A player's row has at most one entry per level.
    """
    level_numbers = level_totals["level"].to_numpy()
    history = F.collect_list(F.struct("level", "attempts", "wins")).alias("records")
    players = materialize(_totals(records, "user_id", history), "player-records")
    solve = _make_player_solver(level_numbers)

    def sum_partition_derivatives(
        difficulty: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (solve(batch, difficulty)[1] for batch in batches),
            np.zeros((3, len(level_numbers))),
        )
        nonzero_idx = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_idx, *sums[:, nonzero_idx]],
            names=["slot", "gradient", "curvature", "shift_curvature"],
        )

    def estimate_partition_skills(
        difficulty: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("records").append_column(
                "strength", pa.array(solve(batch, difficulty)[0])
            )

    with cached(players.select("records")) as histories:

        def compute_derivatives(difficulty: np.ndarray) -> _LossDerivatives:
            partial_sums = histories.mapInArrow(
                partial(sum_partition_derivatives, difficulty),
                "slot long, gradient double, curvature double, shift_curvature double",
            )
            sums = (
                partial_sums.groupBy("slot")
                .sum(*_LossDerivatives._fields)
                .toArrow()
                .sort_by("slot")
            )
            gradient, curvature, shift_curvature = (
                column.to_numpy() for column in sums.columns[1:]
            )
            return _LossDerivatives(
                gradient + difficulty, curvature + 1, shift_curvature + 1
            )

        fitted_difficulty = (
            _minimize_lbfgs(compute_derivatives, np.zeros(len(level_numbers)))
            if len(level_numbers)
            else np.zeros(0)
        )

    users = players.mapInArrow(
        partial(estimate_partition_skills, fitted_difficulty),
        "user_id string, attempts long, wins long, strength double",
    )
    return users, records.sparkSession.createDataFrame(
        level_totals.append_column("strength", pa.array(fitted_difficulty))
    )


def _make_player_solver(level_numbers: np.ndarray) -> Callable:
    """Return a function that computes a player batch's optimal skills and loss derivatives, given the difficulties.

    It is a closure so that Spark serializes it by value, and executors do not need this package installed.
    """

    def solve(
        batch: pa.RecordBatch, difficulty: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        player_idx = np.repeat(
            np.arange(batch.num_rows), batch["records"].value_lengths().to_numpy()
        )
        level, attempts, wins = (
            field.to_numpy() for field in batch["records"].flatten().flatten()
        )
        level_idx = np.searchsorted(level_numbers, level)
        skill, step = np.zeros(batch.num_rows), np.ones(1)
        # Curvature changes by at most a factor of e per unit, so clipped Newton steps always reduce the loss.
        while np.abs(step).max(initial=0) > 1e-11:
            win_prob = 1 / (1 + np.exp(difficulty[level_idx] - skill[player_idx]))
            residual = wins - attempts * win_prob
            variance = attempts * win_prob * (1 - win_prob)
            curvature = np.bincount(player_idx, variance) + 1
            step = np.clip(
                (np.bincount(player_idx, residual) - skill) / curvature, -1, 1
            )
            skill += step
        skill_sensitivity = variance / curvature[player_idx]
        derivative_terms = (
            residual,
            variance * (1 - skill_sensitivity),
            skill_sensitivity,
        )
        return skill, np.array(
            [
                np.bincount(level_idx, values, len(level_numbers))
                for values in derivative_terms
            ]
        )

    return solve


def _minimize_lbfgs(
    compute_derivatives: Callable[[np.ndarray], _LossDerivatives], params: np.ndarray
) -> np.ndarray:
    """Minimize the loss with L-BFGS, preconditioned by per-level curvature and the curvature of a uniform shift.

    The likelihood is invariant to shifting all ratings equally, so the loss is nearly flat in that direction.
    Preconditioning reduces the number of passes over the data from hundreds to about ten.
    """
    derivatives = compute_derivatives(params)
    history = []
    for _ in range(MAX_PASSES):
        step, alphas = -derivatives.gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = (
            step / derivatives.curvature
            + step.sum() / derivatives.shift_curvature.sum()
        )
        for param_delta, grad_delta in history:
            step = step + param_delta * (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            )

        if (
            max(
                np.abs(step).max(),
                np.abs(derivatives.gradient / derivatives.curvature).max(),
            )
            < STEP_TOLERANCE
        ):
            return params + step
        step *= min(1, 3 / np.abs(step).max())
        while (
            next_derivatives := compute_derivatives(params + step)
        ).gradient @ step > -0.5 * (derivatives.gradient @ step):
            step /= 2
        history = [
            *history[-19:],
            (step, next_derivatives.gradient - derivatives.gradient),
        ]
        params = params + step
        derivatives = next_derivatives
    raise RuntimeError(f"the ratings did not settle in {MAX_PASSES} passes")
