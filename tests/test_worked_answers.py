"""Check reports on nineteen synthetic events against manually calculated results.

The events cover null dates, platforms and countries, an all-null sum, a tie in spend and a
week without data.
"""

import pytest

from playtally.plans.catalogue import QUERIES
from tests.building import (
    START,
    day,
    make_event,
    assign_event_ids,
    make_raw_event,
    write_snapshot,
)
from tests.comparing import assert_rows

ANN, BOB, CY, DI = (
    {"platform": platform, "country": country}
    for platform, country in (
        ("ios", "US"),
        ("android", "DE"),
        (None, "FR"),
        ("ios", None),
    )
)
EVENTS = [
    make_event("ann", "user_register", **ANN),
    *(
        make_event("ann", "session_start", on=day_offset, **ANN)
        for day_offset in (0, 0, 1, 9)
    ),
    make_event(
        "ann",
        "level_complete",
        on=1,
        minute=1,
        level=3,
        result="fail",
        event_id="lost",
        **ANN
    ),
    make_event("ann", "iap_purchase", on=1, minute=1, usd="5", event_id="p1", **ANN),
    make_event(
        "ann",
        "iap_purchase",
        on=1,
        minute=3,
        usd="5",
        event_id="p2",
        platform="ios",
        country="DE",
    ),
    make_event("bob", "user_register", **BOB),
    make_event("bob", "user_register", on=1, platform="ios", country="FR"),
    make_event("bob", "session_start", on=1, **BOB),
    make_event("bob", "ad_impression", on=1, usd="0.5", **BOB),
    make_event("bob", "iap_purchase", on=None, usd="10", event_id="p3", **BOB),
    make_event("cy", "user_register", on=1, **CY),
    make_event("cy", "session_start", on=2, **CY),
    make_event(
        "cy",
        "iap_purchase",
        on=9,
        usd=None,
        event_id="p4",
        platform="android",
        country="FR",
    ),
    make_event("di", "user_register", on=1, **DI),
    make_event(
        "di", "ad_impression", on=9, usd="1.5", updated_at=START.replace(day=12), **DI
    ),
    make_event("di", None, on=9, usd="7", **DI),
]
IAP, AD = "iap_purchase", "ad_impression"
EXPECTED_RESULTS = {
    "data_horizon": [(day(9),)],
    "user_installs": [("ann", day(0)), ("bob", day(0)), ("cy", day(1)), ("di", day(1))],
    "user_activity_days": [
        ("ann", day(0)),
        ("ann", day(1)),
        ("ann", day(9)),
        ("bob", day(1)),
        ("cy", day(2)),
    ],
    "user_last_seen": [("ann", day(9)), ("bob", day(1)), ("cy", day(2))],
    "first_registration": [
        ("ann", "ios", "US"),
        ("bob", "android", "DE"),
        ("cy", None, "FR"),
        ("di", "ios", None),
    ],
    "payer_conversion": [
        (day(0), 1, 0, 0.0),
        (day(1), 2, 1, 50.0),
        (day(2), 1, 0, 0.0),
        (day(9), 1, 1, 100.0),
    ]
    + [(None, 0, 1, 0.0)],
    "revenue_by_segment": [
        (day(1), "ios", "US", IAP, 5.0, 1),
        (day(1), "ios", "DE", IAP, 5.0, 1),
        (day(1), "android", "DE", AD, 0.5, 1),
        (None, "android", "DE", IAP, 10.0, 1),
        (day(9), "android", "FR", IAP, None, 1),
        (day(9), "ios", None, AD, 1.5, 1),
    ],
    "revenue_split": [("IAP", 20.0), ("Ad", 2.0)],
    "revenue_by_platform": [
        (day(1), "ios", 10.0),
        (day(1), "android", 0.5),
        (day(9), "android", 0.0),
    ]
    + [(day(9), "ios", 1.5)],
    "revenue_by_country": [("DE", 15.5), ("US", 5.0), ("FR", 0.0)],
    "revenue_by_country_source": [
        ("DE", IAP, 15.0),
        ("DE", AD, 0.5),
        ("US", IAP, 5.0),
        ("FR", IAP, 0.0),
    ],
    "payers_by_platform": [(day(1), "ios", 2), (day(9), "android", 1)],
    "event_distribution": [
        ("session_start", 6),
        ("user_register", 5),
        (IAP, 4),
        (AD, 2),
        ("level_complete", 1),
    ]
    + [(None, 1)],
    "retention_matrix": [
        (day(0), 50.0, 100.0, *[None] * 7, 50.0, *[None] * 5),
        (day(1), None, 50.0, *[None] * 13),
    ],
    "recent_cohorts": [
        (day(0), 0, 1, 2, 50.0),
        (day(0), 1, 2, 2, 100.0),
        (day(0), 9, 1, 2, 50.0),
    ]
    + [(day(1), 1, 1, 2, 50.0)],
    "warehouse_row_counts": [
        ("raw.game_events", 1),
        ("staging.game_events", 19),
        ("marts.daily_kpis", 5),
        ("marts.level_funnel_daily", 1),
        ("marts.churn_daily", 2),
    ],
    "kpi_headline": [
        ("dau", 1.0, 0.0),
        ("sessions", 1.0, 0.0),
        ("total_revenue_usd", 1.5, None),
        ("arpdau", 1.5, None),
        ("new_users", 0.0, None),
        ("payer_pct", 100.0, None),
    ],
    "churn_headline": [
        ("d1_churn_pct", 50.0, None),
        ("d7_churn_pct", 100.0, 0.0),
        ("latest_installs", 2.0, None),
        ("rolling_churn_7d", 66.67, None),
    ],
    "cohort_ltv_curve": [
        (day(0), 0, 2, 0.0, 0.0, 0.0),
        (day(0), 1, 2, 10.5, 10.5, 5.25),
        *((day(0), n, 2, 0.0, 10.5, 5.25) for n in range(2, 10)),
        *((day(1), n, 2, 0.0, 0.0, 0.0) for n in range(8)),
        (day(1), 8, 2, 1.5, 1.5, 0.75),
    ],
    "payer_spend_ranking": [
        ("ann", 2, 10.0, 8, 1, 1.0),
        ("bob", 1, 10.0, None, 1, 1.0),
        ("cy", 1, 0.0, 0, 3, 1.0),
    ],
    "purchase_triggers": [
        ("p1", "ann", 5, "lost", 3, "fail", 0.0),
        ("p2", "ann", 5, "lost", 3, "fail", 120.0),
        ("p3", "bob", 10, None, None, None, None),
        ("p4", "cy", None, None, None, None, None),
    ],
    "weekly_growth_accounting": [(day(-3), 3, 3, 0, 0, 0), (day(4), 1, 0, 1, 0, 2)],
    "event_lateness": [(0, 17, 10.5, 17 / 18), (2, 1, 1.5, 1.0)],
    "price_point_mix": [(5, 2, 1, 1, 10.0, 0.5), (10, 1, 1, 0, 10.0, 0.5)],
    "ad_monetization": [
        (day(0), "ios", 1, 0, 0, 0.0, 0.0, 0.0),
        (day(1), "ios", 1, 0, 0, 0.0, 0.0, 0.0),
        (day(1), "android", 1, 1, 1, 0.5, 1.0, 500.0),
        (day(2), None, 1, 0, 0, 0.0, 0.0, 0.0),
        (day(9), "ios", 1, 1, 1, 1.5, 1.0, 1500.0),
    ],
}


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory):
    tables = {
        "staged_events": assign_event_ids(EVENTS),
        "raw_events": [make_raw_event("a")],
    }
    return write_snapshot(tmp_path_factory.mktemp("worked"), tables)


@pytest.fixture(scope="module")
def checks(spark, start_cases, snapshot):
    return start_cases(
        test_report,
        lambda name: assert_rows(
            QUERIES[name].run(spark, snapshot), EXPECTED_RESULTS[name]
        ),
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report(checks, name):
    checks[(name,)].result()


def test_cube_subtotals_distinguish_null_platform_from_grand_total(spark, snapshot):
    subtotals_df = (
        QUERIES["kpi_cube"]
        .run(spark, snapshot)
        .filter("NOT by_date AND NOT by_country")
    )
    assert_rows(
        subtotals_df.drop("by_date", "by_country", "event_date", "country"),
        [
            (False, None, 3, 6, 4, 3, 22.0),
            (True, "ios", 1, 4, 3, 1, 11.5),
            (True, "android", 1, 1, 1, 2, 10.5),
            (True, None, 1, 1, 1, 0, None),
        ],
    )


def test_lifecycle_projection_applies_observed_transition_rates(spark, snapshot):
    # Observed daily transition rates: active to active is 1/4, and churned to active is 1/2.
    projection_df = (
        QUERIES["lifecycle_projection"].run(spark, snapshot).filter("day_ahead <= 1")
    )
    initial_state_rows = [(0, "active", 1.0), (0, "idle", 0.0), (0, "churned", 2.0)]
    assert_rows(
        projection_df,
        [
            *initial_state_rows,
            (1, "active", 1.25),
            (1, "idle", 0.75),
            (1, "churned", 1.0),
        ],
    )


@pytest.mark.parametrize(
    "days, expected",
    [
        ([None], (0.0, None)),
        ([4, 4, None], (2.0, None)),
        ([0, 1, 1, 1, 1, 30], (1.0, -75.0)),
    ],
)
def test_kpi_headline_handles_null_dates_single_date_and_date_gaps(
    spark, tmp_path, days, expected
):
    snapshot = write_snapshot(
        tmp_path,
        {
            "staged_events": assign_event_ids(
                [make_event("u", "session_start", day_offset) for day_offset in days]
            )
        },
    )
    assert_rows(
        QUERIES["kpi_headline"]
        .run(spark, snapshot)
        .filter("metric = 'sessions'")
        .drop("metric"),
        [expected],
    )
