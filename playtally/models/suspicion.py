"""Anomaly detection for likely bots and cheaters."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.operators.levels import is_attempt
from playtally.runtime import materialize

# Number of supporting events at which a signal gets half its full weight.
HALF_EVIDENCE = 10
# The z-score of the 90th percentile of a normal distribution.
_NORMAL_P90 = 1.2816


def build_behavior_features(events: DataFrame) -> DataFrame:
    """Compute each player's pace, win rate, level jumps, session length and ad rate, with event counts."""
    has_duration = F.col("duration_sec") > 0
    is_valid_level_win = ev.completed_with(ev.WIN) & (F.col("level") > 0)
    aggregations = {
        "sessions": F.count_if(ev.has_event_name(ev.SESSION_START)),
        "attempts": F.count_if(is_attempt()),
        "wins": F.count_if(is_attempt() & ev.completed_with(ev.WIN)),
        "ads": F.count_if(ev.has_event_name(ev.AD)),
        "timed_levels": F.count_if(ev.has_event_name(ev.LEVEL_COMPLETE) & has_duration),
        "log_level_sec": F.sum(
            F.when(
                ev.has_event_name(ev.LEVEL_COMPLETE) & has_duration,
                F.log("duration_sec"),
            )
        ),
        "timed_sessions": F.count_if(ev.has_event_name(ev.SESSION_END) & has_duration),
        "log_session_sec": F.sum(
            F.when(
                ev.has_event_name(ev.SESSION_END) & has_duration, F.log("duration_sec")
            )
        ),
    }
    # A win unlocks the next level, so legitimate wins are consecutive. The window has one row per level won.
    level = F.col("won_level")
    is_level_jump = (
        level - F.lag(level).over(Window.partitionBy("user_id").orderBy(level)) > 1
    )
    return (
        events.groupBy(
            "user_id", F.when(is_valid_level_win, F.col("level")).alias("won_level")
        )
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumn("jumps", is_level_jump)
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in aggregations),
            F.count(level).alias("levels_won"),
            F.count_if("jumps").alias("level_jumps"),
        )
        .withColumns(
            {
                "typical_level_sec": F.exp(
                    F.col("log_level_sec") / F.nullifzero("timed_levels")
                ),
                "win_rate": F.try_divide("wins", "attempts"),
                "typical_session_sec": F.exp(
                    F.col("log_session_sec") / F.nullifzero("timed_sessions")
                ),
                "attempts_per_session": F.col("attempts")
                / F.greatest("sessions", "timed_sessions", F.lit(1)),
                # Ads are shown after levels, so many ads in a long session do not imply ad farming.
                "ads_per_play": F.col("ads")
                / F.greatest("attempts", "sessions", F.lit(1)),
            }
        )
    )


class _Signal(NamedTuple):
    """A ``value`` that is suspicious when high, its event count column, and its minimum standard deviation."""

    value: Column
    evidence: str
    least_spread: float


def _signals() -> dict[str, _Signal]:
    losses = F.col("attempts") - F.col("wins")
    return {
        "fast_levels": _Signal(-F.log("typical_level_sec"), "timed_levels", 0.2),
        "high_win_rate": _Signal(
            F.log((F.col("wins") + 1) / (losses + 1)), "attempts", 0.3
        ),
        "level_jumps": _Signal(
            F.try_divide("level_jumps", "levels_won"), "levels_won", 0.1
        ),
        "long_sessions": _Signal(F.log("typical_session_sec"), "timed_sessions", 0.2),
        "nonstop_play": _Signal(F.log1p("attempts_per_session"), "attempts", 0.3),
        "ad_farming": _Signal(F.log1p("ads_per_play"), "ads", 0.2),
    }


def detect_suspicious_players(events: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return each player's behavior features, ``suspicion_score``, and the ``reasons`` for a high score.

    Each signal is a one-sided robust z-score relative to the median player, so cheaters do not skew the
    baseline, and is down-weighted for small samples. The score is the L2 norm of the signals, so one
    extreme signal or several strong ones can reach the ``threshold``.
    """
    features = materialize(build_behavior_features(events), "conduct")
    signals = _signals()
    eligible_values = (
        F.when(F.col(signal.evidence) >= HALF_EVIDENCE, signal.value)
        for signal in signals.values()
    )
    baselines = features.agg(
        *(
            F.percentile_approx(value, [0.5, 0.9], accuracy=1000)
            for value in eligible_values
        )
    ).first()

    def score_signal(signal: _Signal, baseline: list[float] | None) -> Column:
        if baseline is None:
            return F.lit(0.0)
        median, p90 = baseline
        z_score = (signal.value - median) / max(
            (p90 - median) / _NORMAL_P90, signal.least_spread
        )
        return (
            F.greatest(z_score, F.lit(0.0))
            * F.col(signal.evidence)
            / (F.col(signal.evidence) + HALF_EVIDENCE)
        )

    signal_scores = {
        reason: score_signal(signal, baseline)
        for (reason, signal), baseline in zip(signals.items(), baselines)
    }
    score = F.sqrt(sum(value * value for value in signal_scores.values()))
    reason_threshold = threshold / math.sqrt(len(signals))
    reasons = F.array(
        *(
            F.when(value >= reason_threshold, reason)
            for reason, value in signal_scores.items()
        )
    )
    return features.select(
        "user_id",
        "sessions",
        "attempts",
        "typical_level_sec",
        "win_rate",
        "level_jumps",
        "typical_session_sec",
        "attempts_per_session",
        "ads_per_play",
        score.alias("suspicion_score"),
        (score >= threshold).alias("is_suspicious"),
        F.array_compact(reasons).alias("reasons"),
    )
