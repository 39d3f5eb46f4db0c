"""Validate the models against brute-force solutions, known synthetic effects and holdout periods."""

import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playtally.models import (
    forecast,
    lifetime_value,
    markov,
    propensity,
    ratings,
    releases,
    segments,
    suspicion,
)
from playtally.models.fitting import fit_logistic
from playtally.operators.players import data_horizon
from playtally.plans.inputs import staged_events
from tests.building import (
    generate_edge_case_events,
    make_event,
    assign_event_ids,
    make_staged_df,
)
from tests.comparing import assert_rows, values


@pytest.fixture(scope="module")
def history(spark, data_root):
    return staged_events(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def other_last_week(history):
    """Return the history with all holdout-week events reassigned to one player, to detect data leakage."""
    is_holdout = (
        F.datediff(F.lit(data_horizon(history).first().latest), "event_date") < 7
    )
    return history.withColumn(
        "user_id", F.when(is_holdout, "someone").otherwise(F.col("user_id"))
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def fit_ratings_newton(events: list[dict]) -> dict:
    attempts = [
        (("user", row["user_id"]), ("level", str(row["level"])), row["result"] == "win")
        for row in events
        if row["event_name"] == "level_complete"
        and row["level"] is not None
        and row["result"] in ("win", "fail")
    ]
    entities = sorted(
        {entity for user, level, _ in attempts for entity in (user, level)}
    )
    design_matrix = np.array(
        [[(e == user) - (e == level) for e in entities] for user, level, _ in attempts],
        dtype=float,
    )
    labels = np.array([won for _, _, won in attempts])
    log_ratings = np.zeros(len(entities))
    for _ in range(60):
        win_prob = 1 / (1 + np.exp(-design_matrix @ log_ratings))
        hessian = design_matrix.T * (
            win_prob * (1 - win_prob)
        ) @ design_matrix + np.eye(len(entities))
        log_ratings -= np.linalg.solve(
            hessian, design_matrix.T @ (win_prob - labels) + log_ratings
        )
    return dict(zip(entities, np.exp(log_ratings)))


def assert_optimal_ratings(spark, events: list[dict], **options) -> None:
    rating_rows = ratings.estimate_skill_and_difficulty(
        make_staged_df(spark, events), **options
    ).collect()
    assert {row[:2]: row.rating for row in rating_rows} == pytest.approx(
        fit_ratings_newton(events), rel=0.005
    )


def make_level_attempts(user: str, level: int, wins: int, fails: int) -> list[dict]:
    return [
        make_event(user, "level_complete", level=level, result=result)
        for result in ["win"] * wins + ["fail"] * fails
    ]


def test_ratings_converge_on_imbalanced_data(spark):
    imbalanced_events = (
        make_level_attempts("bot", 50, 3000, 0)
        + make_level_attempts("guest", 1, 2000, 900)
        + make_level_attempts("apart", 60, 700, 800)
    )
    assert_optimal_ratings(
        spark,
        generate_edge_case_events(seed=5)
        + imbalanced_events
        + make_level_attempts("hopeless", 2, 0, 500),
    )


def test_ratings_raise_when_level_count_exceeds_limit(spark):
    events = (
        make_level_attempts("a", 1, 3, 1)
        + make_level_attempts("a", 2, 0, 2)
        + make_level_attempts("", 1, 1, 1)
    )
    assert_optimal_ratings(spark, events, max_shared_levels=2)
    with pytest.raises(ValueError, match="2 levels are too many"):
        assert_optimal_ratings(spark, events, max_shared_levels=1)


def solve_purchase_probabilities(events: list[dict]) -> dict:
    session_events = [
        row for row in assign_event_ids(events) if row["event_ts"] and row["session_id"]
    ]
    session_events.sort(
        key=lambda row: (row["session_id"], row["event_ts"], row["event_id"])
    )
    transition_counts = Counter()
    for _, session in groupby(session_events, key=lambda row: row["session_id"]):
        states = [
            (row["event_name"], row.get("level"), row.get("result")) for row in session
        ]
        transition_counts.update(
            pair
            for pair in pairwise([*states, ("end",)])
            if pair[0][0] != "iap_purchase"
        )
    state_index = {
        state: i for i, state in enumerate({state for state, _ in transition_counts})
    }
    coefficients = np.zeros((len(state_index), len(state_index)))
    purchase_counts = np.zeros(len(state_index))
    for (state, next_state), count in transition_counts.items():
        coefficients[state_index[state], state_index[state]] += count
        purchase_counts[state_index[state]] += count * (next_state[0] == "iap_purchase")
        if next_state in state_index:
            coefficients[state_index[state], state_index[next_state]] -= count
    return dict(zip(state_index, np.linalg.solve(coefficients, purchase_counts)))


def assert_purchase_probabilities(spark, events: list[dict], **options) -> dict:
    result_df = markov.purchase_reach_probability(
        make_staged_df(spark, events), **options
    )
    probabilities = {row[:3]: row.purchase_probability for row in result_df.collect()}
    assert probabilities == pytest.approx(
        solve_purchase_probabilities(events), rel=5e-4
    )
    return probabilities


def test_purchase_probabilities_match_exact_markov_solution(spark):
    assert_purchase_probabilities(spark, generate_edge_case_events(seed=6))


def test_markov_solver_converges_across_blocks_or_raises(spark):
    sessions = [[1, 2, 3, 4, 5, None], [1, 2, 1, 2, 3, 2], [3, 4, 5, 4], [2, None]]
    events = [
        make_event(
            "u",
            "level_start" if level else "iap_purchase",
            session_id=str(n),
            level=level,
        )
        for n, session_levels in enumerate(sessions)
        for level in session_levels
    ]
    assert_purchase_probabilities(spark, events, block_states=2)
    with pytest.raises(RuntimeError, match="did not settle in 2 passes"):
        assert_purchase_probabilities(spark, events, block_states=2, max_passes=2)


@pytest.mark.parametrize("block_states", [100, 2])
def test_unreachable_purchase_has_zero_probability_for_any_block_size(
    spark, block_states
):
    sessions = [
        ["a"] * 50 + [None, "iap_purchase", "a"],
        [None, "b", "c"] + ["b", "c"] * 50,
    ]
    events = [
        make_event("u", name, session_id=str(n))
        for n, names in enumerate(sessions)
        for name in names
    ]
    assert (
        assert_purchase_probabilities(spark, events, block_states=block_states)[
            "b", None, None
        ]
        == 0
    )


@pytest.mark.parametrize(
    "predict, outcome, score, least_auc",
    [
        (propensity.predict_churn, "churned", "churn_probability", 0.70),
        (propensity.predict_payers, "paid_after", "purchase_probability", 0.75),
    ],
)
def test_propensity_models_predict_holdout_week_without_leakage(
    history, other_last_week, predict, outcome, score, least_auc
):
    model = predict(history)
    scored_pdf = model.result.toPandas()
    assert model.report.first().auc == pytest.approx(
        compute_roc_auc(scored_pdf[outcome], scored_pdf[score])
    )
    assert model.report.first().auc >= least_auc
    assert scored_pdf[score].between(0, 1).all()
    assert scored_pdf[score].mean() == pytest.approx(
        scored_pdf[outcome].mean(), abs=0.1
    )
    altered_holdout_scores = values(predict(other_last_week).result, "user_id", score)
    assert altered_holdout_scores == pytest.approx(
        dict(zip(scored_pdf.user_id, scored_pdf[score]))
    )


def test_labels_come_from_following_week_regardless_of_age(spark):
    events = [
        make_event("today", None, on=139),
        make_event("early", "session_start"),
        make_event("early", "iap_purchase", on=7),
    ]
    events += [
        make_event(user, "session_start", on=132)
        for user in ("stays", "leaves", "buys")
    ]
    events += [
        make_event("stays", "session_start", on=133),
        make_event("leaves", "iap_purchase", on=132),
    ]
    events += [
        make_event("buys", "iap_purchase", on=139),
        make_event("too late", "session_start", on=133),
    ]
    assert_rows(
        propensity.build_player_week_features(make_staged_df(spark, events)).select(
            "user_id", "week", "churned", "paid_after"
        ),
        [
            ("early", 19, True, True),
            ("stays", 1, False, False),
            ("leaves", 1, True, False),
            ("buys", 1, True, True),
        ],
    )
    payers_df = propensity.predict_payers(make_staged_df(spark, events)).result.drop(
        "purchase_probability"
    )
    assert_rows(
        payers_df,
        [("stays", False, False), ("leaves", True, False), ("buys", False, True)],
    )
    churn_df = propensity.predict_churn(make_staged_df(spark, events)).result
    assert values(churn_df, "user_id", "churned") == {
        "stays": False,
        "leaves": True,
        "buys": True,
    }


def test_forecast_learns_weekly_seasonality_from_all_weeks(spark):
    # The first weekday has triple the DAU in eight of the fourteen training weeks, but in none of the last six.
    sessions = [
        (str(n), day_n)
        for day_n in range(105)
        for n in range(3 if day_n in range(0, 56, 7) else 1)
    ]
    events = [
        make_event(user, "session_start", on=day_n, country="NA")
        for user, day_n in sessions
    ]
    forecast_rows = (
        forecast.forecast_active_users(make_staged_df(spark, events))
        .result.orderBy("event_date")
        .collect()
    )
    assert [(row.actual_dau, row.forecast_dau) for row in forecast_rows] == [
        (1, 3.0)
    ] + [(1, 1.0)] * 6


@pytest.mark.parametrize("outcome", ["id >= 1000", "id = 1999"])
def test_logistic_fit_is_finite_under_perfect_separation(spark, outcome):
    train_df = spark.range(2000)
    probability = fit_logistic(
        train_df,
        [F.col("id"), F.col("id") * 2, F.expr(outcome).cast("int")],
        F.expr(outcome),
    )
    scored_pdf = train_df.select(
        F.expr(outcome).alias("outcome"), probability.alias("chance")
    ).toPandas()
    assert compute_roc_auc(scored_pdf.outcome, scored_pdf.chance) == 1
    assert scored_pdf.chance.mean() == pytest.approx(
        scored_pdf.outcome.mean(), abs=1e-3
    )


def test_lifetime_value_ranks_holdout_cohorts_and_matches_training_total(history):
    scored_pdf = lifetime_value.predict_lifetime_value(history).result.toPandas()
    train_pdf, test_pdf = (
        scored_pdf[scored_pdf.split == split] for split in ("train", "test")
    )
    assert compute_roc_auc(test_pdf.later_usd > 0, test_pdf.predicted_usd) >= 0.65
    assert train_pdf.predicted_usd.sum() == pytest.approx(train_pdf.later_usd.sum())
    assert (
        np.isfinite(scored_pdf.predicted_usd).all()
        and (scored_pdf.predicted_usd >= 0).all()
    )


def test_lifetime_value_splits_by_age_and_trains_only_on_old_cohorts(spark):
    events = [make_event("today", None, on=40)]
    for age in (5, 6, 28, 29, 35, 36):
        events.append(make_event(str(age), "user_register", on=40 - age))
        for day_n, usd in {
            -1: "1",
            0: "2",
            6: "4",
            7: "8",
            29: str(age),
            30: "64",
        }.items():
            events += [
                make_event(str(age), "iap_purchase", on=40 - age + day_n, usd=usd)
            ] * (day_n <= age)
    scored_df = lifetime_value.predict_lifetime_value(
        make_staged_df(spark, events)
    ).result
    assert {row.user_id: row[1:] for row in scored_df.collect()} == {
        "6": ("score", 6, None, 44),
        "28": ("score", 6, None, 44),
        "29": ("test", 6, 37, 44),
        "35": ("test", 6, 43, 44),
        "36": ("train", 6, 44, 44),
    }


def test_lifetime_value_fit_handles_extreme_revenue_outlier(spark):
    events = [make_event("today", None, on=40)]
    for n in range(40):
        events += [
            make_event(str(n), "user_register"),
            *[make_event(str(n), "session_start")] * (n % 7),
        ]
        events += [
            make_event(str(n), "iap_purchase", usd=str(n % 3)),
            make_event(str(n), "ad_impression", on=9, usd="0.000001"),
        ]
    events.append(make_event("5", "iap_purchase", on=9, usd="999999999999"))
    scored_pdf = lifetime_value.predict_lifetime_value(
        make_staged_df(spark, events)
    ).result.toPandas()
    assert scored_pdf.predicted_usd.sum() == pytest.approx(scored_pdf.later_usd.sum())


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    events = [make_event(user, "session_start") for user in "ab" + "c" * 3 + "d" * 9]
    assignments_df = segments.cluster_players(make_staged_df(spark, events)).result
    assert values(assignments_df, "user_id", "segment") == {
        "a": 0,
        "b": 0,
        "c": 1,
        "d": 2,
    }


def test_segments_have_low_within_cluster_variance(history):
    model = segments.cluster_players(history)
    players_pdf = model.result.toPandas()
    log_features = np.log1p(players_pdf[list(segments.COUNT_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(players_pdf.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == players_pdf.segment).mean() >= 0.95
    assert (
        distances[players_pdf.index, players_pdf.segment].sum()
        <= 0.25 * (scaled_features.to_numpy() ** 2).sum()
    )
    assert (
        values(model.report, "segment", "players")
        == players_pdf.segment.value_counts().to_dict()
    )


def test_forecast_predicts_holdout_week_without_leakage(history, other_last_week):
    model = forecast.forecast_active_users(history)
    assert model.report.first().relative_error <= 0.3
    original_forecast, altered_holdout_forecast = (
        {row[:2]: row.forecast_dau for row in fitted_model.result.collect()}
        for fitted_model in (model, forecast.forecast_active_users(other_last_week))
    )
    assert altered_holdout_forecast == pytest.approx(original_forecast)


def test_forecast_seasonality_is_robust_to_outage_and_spike(spark):
    dau_by_day = {n: 20 if n % 7 < 2 else 10 for n in range(42)} | {17: 0, 25: 50}
    events = [
        make_event(str(user), "session_start", on=n, country="")
        for n in dau_by_day
        for user in range(dau_by_day[n])
    ]
    assert (
        forecast.forecast_active_users(make_staged_df(spark, events))
        .report.first()
        .relative_error
        < 0.01
    )


def test_synthetic_cheaters_are_flagged_with_reasons(spark):
    rng = random.Random(0)

    def simulate_player(
        user, win_rate=0.55, level_sec=90, level_step=1, max_ads=2, session_sec=600
    ):
        events, level = [], 1
        for _ in range(30):
            result = "win" if rng.random() < win_rate else "fail"
            time_scale = rng.uniform(0.5, 1.5)
            events += [
                make_event(user, "session_start"),
                make_event(
                    user,
                    "level_complete",
                    level=level,
                    result=result,
                    duration_sec=round(level_sec * time_scale),
                ),
                make_event(
                    user, "session_end", duration_sec=round(session_sec * time_scale)
                ),
                *[make_event(user, "ad_impression")] * rng.randint(0, max_ads),
            ]
            level += level_step * (result == "win")
        return events

    normal_events = [row for n in range(60) for row in simulate_player(str(n))]
    cheater_events = (
        simulate_player("bot", win_rate=1, level_sec=4)
        + simulate_player("skipper", level_step=9)
        + simulate_player("farm", max_ads=60, session_sec=40_000)
    )
    cheater_events += make_level_attempts("tireless", 1, wins=40, fails=40)
    scored_df = suspicion.detect_suspicious_players(
        make_staged_df(
            spark,
            normal_events + cheater_events + make_level_attempts("lucky", 1, 2, 0),
        )
    )
    assert values(scored_df.where("is_suspicious"), "user_id", "reasons") == {
        "bot": ["fast_levels", "high_win_rate"],
        "skipper": ["level_jumps"],
        "tireless": ["nonstop_play"],
        "farm": ["long_sessions", "ad_farming"],
    }


@pytest.mark.parametrize("true_lift", [0.0, 0.1])
def test_release_impact_corrects_for_early_adopter_selection_bias(spark, true_lift):
    events = [make_event("today", None, on=30)]
    for is_engaged, is_upgrader, num_players in (
        (True, True, 80),
        (True, False, 20),
        (False, True, 20),
        (False, False, 80),
    ):
        num_retained = round(
            num_players * ((0.8 if is_engaged else 0.2) + true_lift * is_upgrader)
        )
        for n in range(num_players):
            user, version = f"{is_engaged}-{is_upgrader}-{n}", (
                "new" if is_upgrader else "old"
            )
            days_before, days_after = range(16, 23) if is_engaged else [0], (
                [23, 24] if n < num_retained else [23]
            )
            events += [
                make_event(user, "session_start", on=day_n, app_version="old")
                for day_n in days_before
            ]
            events += [
                make_event(user, "session_start", on=day_n, app_version=version)
                for day_n in days_after
            ]
    (impact,) = releases.estimate_release_impact(
        make_staged_df(spark, events)
    ).collect()
    assert (impact.app_version, impact.matched_upgraders) == ("new", 100)
    assert impact.retention_lift == pytest.approx(true_lift, abs=1e-9)
    assert impact.retention_naive_lift == pytest.approx(true_lift + 0.36)
