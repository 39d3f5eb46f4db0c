"""Metric tests with hand-computed results, to catch logic errors shared by the code and its reference SQL."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from playtally import schemas
from playtally.operators import (
    churn,
    engagement,
    funnels,
    health,
    kpis,
    levels,
    retention,
    revenue,
    sessions,
)
from playtally.operators.headlines import period_delta
from tests.building import START, day, make_event, make_df, make_staged_df
from tests.comparing import assert_rows, values


@pytest.fixture(scope="module")
def month(spark):
    """Return 31 days of events for five players: one never plays, one never registers, one joins on the last day."""
    return make_staged_df(
        spark,
        [
            make_event("u1", "user_register", platform="ios", country="US"),
            make_event("u2", "user_register", platform="android", country="DE"),
            make_event("u3", "user_register", platform="ios", country="US"),
            make_event("u1", "session_start", minute=1),
            make_event("u1", "session_start", minute=2),
            make_event("u2", "session_start", minute=4),
            make_event("u1", "level_start", minute=5, level=1),
            make_event("u2", "level_start", minute=6, level=1),
            make_event("u1", "level_complete", minute=7, level=1, result="fail"),
            make_event("u1", "level_complete", minute=8, level=1, result="win"),
            make_event("u1", "iap_purchase", minute=9, usd="4.99"),
            make_event("u2", "ad_impression", minute=10, usd="0.03"),
            make_event("u1", "session_end", minute=11, duration_sec=120),
            make_event("u2", "session_end", minute=12, duration_sec=0),
            make_event("u1", "session_start", on=1),
            make_event("u2", "level_complete", on=1, level=1, result="win"),
            make_event("u1", "user_churn", on=1),
            make_event("u2", "session_start", on=7),
            make_event("u2", "user_churn", on=7),
            make_event("u4", "session_start", on=19),
            make_event("u1", "session_start", on=23),
            make_event("u4", "iap_purchase", on=24, usd="0.99"),
            make_event("u1", "session_start", on=30),
            make_event("u5", "user_register", on=30, platform="ios", country="TR"),
        ],
    )


def test_daily_kpis_distinguish_null_revenue_from_zero_ratios(month):
    assert_rows(
        kpis.daily_kpis(month),
        [
            (day(0), 2, 3, 3, 1, 4.99, 0.03, 5.02, 2.51, 4.99, 1.5, 120.0),
            *(
                (day(n), 1, 1, 0, 0, None, None, None, None, 0.0, 1.0, 0.0)
                for n in (1, 7, 19, 23)
            ),
            (day(24), 0, 0, 0, 1, 0.99, None, 0.99, 0.0, 0.99, 0.0, 0.0),
            (day(30), 1, 1, 1, 0, None, None, None, None, 0.0, 1.0, 0.0),
        ],
    )


def test_level_funnel_steps_are_counted_independently(month):
    funnel_df = levels.level_funnel_daily(month)
    assert_rows(
        funnel_df,
        [(day(0), 1, 2, 1, 1, 1, 0.5, 0.5), (day(1), 1, 0, 1, 1, 0, 0.0, 1.0)],
    )
    assert_rows(levels.level_funnel_overall(funnel_df), [(1, 2, 2, 2, 1, 1.0, 2 / 3)])
    assert_rows(
        levels.level_funnel_for_date(funnel_df, day(0)),
        [(day(0), 1, 2, 1, 1, 1, 0.5, 0.5)],
    )


def test_wide_completion_matrix_has_a_column_per_date(month):
    funnel_df = levels.level_funnel_daily(month)
    assert levels.completion_matrix_wide(funnel_df).first().asDict() == {
        "level": 1,
        "2026-01-01": 0.5,
        "2026-01-02": 0,
    }
    assert_rows(
        levels.completion_matrix_wide(funnel_df, [day(0), day(5)]), [(1, 0.5, None)]
    )


def test_retention_cohort_includes_players_who_never_played(month):
    retention_df = retention.cohort_retention(month)
    assert_rows(
        retention_df,
        [(day(0), 0, 2, 3, 66.7), (day(0), 1, 1, 3, 33.3), (day(0), 7, 1, 3, 33.3)],
    )
    assert_rows(retention.get_cohort_sizes(retention_df), [(day(0), 3)])
    assert_rows(
        retention.compute_survival_curve(month), [(7, 2, 1, 0, 0.5), (30, 1, 0, 1, 0.5)]
    )


def test_churn_metrics_match_expected_values(month):
    assert_rows(
        churn.churn_daily(month),
        [(day(0), 3, *[1, 66.67] * 3), (day(30), 1, *[None] * 6)],
    )
    assert [tuple(row) for row in churn.churn_by_segment(month).collect()] == [
        ("android", "DE", 1, 1, 100.0, "android / DE"),
        ("ios", "TR", 1, 1, 100.0, "ios / TR"),
        ("ios", "US", 2, 1, 50.0, "ios / US"),
    ]
    assert_rows(churn.time_to_churn(month), [(7, 1)])
    assert_rows(churn.rolling_churn(month), [(2, 1, 50.0)])


def test_session_after_declared_churn_counts_as_returned(month):
    expected = [
        ("declared", 1, 1, 100.0),
        ("none", 1, 1, 100.0),
        ("returned", 1, 0, 0.0),
    ]
    assert_rows(churn.churn_signal_audit(month), expected)


def test_cumulative_revenue_is_null_on_days_without_revenue_then_resumes(month):
    expected = dict.fromkeys(map(day, (1, 7, 19, 23, 30))) | {
        day(0): 5.02,
        day(24): 6.01,
    }
    assert (
        values(revenue.cumulative_revenue(month), "event_date", "cum_revenue")
        == expected
    )


def test_attempts_and_days_to_first_win(month):
    assert_rows(levels.attempts_to_win(month), [(1, 2, 2, 1, 0, 1.5, 2)])
    assert_rows(levels.progression_speed(month), [(1, 2, 0.1, 0.5)])


def test_onboarding_step_counts_only_at_or_after_previous_step(spark):
    events = [
        make_event("early", "session_start", minute=0),
        make_event("early", "user_register", minute=1),
        make_event("early", "session_start", minute=61),
        make_event("only early", "session_start", minute=0),
        make_event("only early", "user_register", minute=1),
        make_event("at once", "session_start"),
        make_event("at once", "user_register"),
    ]
    assert_rows(
        funnels.onboarding_funnel(make_staged_df(spark, events)),
        [
            (1, "user_register", 3, None, 0.0),
            (2, "session_start", 2, 2 / 3, 1800.0),
            (3, "level_start", 0, 0.0, None),
            (4, "level_win", 0, None, None),
            (5, "iap_purchase", 0, None, None),
        ],
    )


def test_activity_streaks_report_length_and_preceding_gap(spark):
    events_df = make_staged_df(
        spark, [make_event("u", "session_start", on=n) for n in (0, 1, 1, 2, 5, None)]
    )
    assert_rows(
        engagement.activity_streaks(events_df),
        [("u", day(0), day(2), 3, None), ("u", day(5), day(5), 1, 2)],
    )


def test_peak_concurrency_treats_session_end_as_exclusive(spark):
    intervals = [(0, 60), (30, 60), (50, 130), (60, 70), (125, 126)]
    end_events = [
        make_event("u", "session_end", minute=end, duration_sec=60 * (end - start))
        for start, end in intervals
    ]
    expected = [
        (START, 3, 3),
        (START + timedelta(hours=1), 1, 2),
        (START + timedelta(hours=2), 1, 2),
    ]
    assert_rows(
        sessions.compute_peak_concurrent_sessions(make_staged_df(spark, end_events)),
        expected,
    )


def test_anomalies_must_strictly_exceed_threshold(spark):
    sessions_by_day = dict.fromkeys(range(7), 2) | {7: 3, 8: 4, 9: 1, 11: 2}
    events = [
        make_event("u", "session_start", on=n)
        for n, count in sessions_by_day.items()
        for _ in range(count)
    ]
    flags = values(
        kpis.detect_kpi_anomalies(make_staged_df(spark, events)).filter(
            "metric = 'sessions'"
        ),
        "event_date",
        "flag",
    )
    assert [flags[day(n)] for n in (3, 7, 8, 9, 10)] == [
        "no_baseline",
        "normal",
        "spike",
        "normal",
        "drop",
    ]


@pytest.mark.parametrize(
    "series, value, change",
    [
        ([], 0, None),
        ([5], 5, None),
        ([0, 5], 5, None),
        ([4, None, 5], 5, 25),
        ([-4, -2], -2, 50),
    ],
)
def test_period_delta_compares_with_previous_non_null_value(
    spark, series, value, change
):
    rows = [
        {"date": day(n), "figure": metric_value}
        for n, metric_value in enumerate(series)
    ] + [{"figure": 99}]
    mart_df = make_df(
        spark, schemas.schema(date=schemas.DATE, figure=schemas.LONG), rows
    )
    assert_rows(
        period_delta(mart_df, "date", {"figure": F.col("figure")}),
        [("figure", value, change)],
    )


def test_loaders_are_in_sync_within_a_minute_of_latest_watermark(spark):
    statuses = {
        200_000: "in sync",
        140_001: "in sync",
        140_000: "1m behind",
        0: "Not started yet",
    }
    state_df = make_df(
        spark,
        schemas.LOAD_STATE,
        [
            {"asset_key": str(watermark), "last_updated_at": watermark}
            for watermark in statuses
        ],
    )
    assert values(health.loader_lag(state_df), "asset_key", "status") == {
        str(k): v for k, v in statuses.items()
    }
