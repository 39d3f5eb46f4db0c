"""Validate each named query against its reference SQL on sample, edge-case, extreme and empty tables."""

import re
from datetime import date

import pytest

from playtally.plans.catalogue import QUERIES
from tests.building import (
    generate_edge_case_tables,
    generate_sparse_extreme_tables,
    write_snapshot,
)
from tests.comparing import assert_matches_sql, get_physical_plan


def check(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name].run(spark, data_dir)
    if QUERIES[name].sql:
        assert_matches_sql(result_df, QUERIES[name].sql, data_dir)
    else:
        result_df.collect()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(result_df),
    )


@pytest.fixture(scope="module")
def checks(spark, start_cases, data_root, tmp_path_factory):
    snapshots = {
        "sample": str(data_root / "sf0.01"),
        "awkward": write_snapshot(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "extreme": write_snapshot(
            tmp_path_factory.mktemp("extreme"), generate_sparse_extreme_tables(seed=7)
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty"), {}),
    }
    return start_cases(
        test_query, lambda name, tables: check(spark, name, snapshots[tables])
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "extreme", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, tables):
    checks[name, tables].result()


@pytest.mark.parametrize(
    "name, rank",
    [
        ("mart_daily_kpis", lambda row: row.event_date or date.max),
        (
            "mart_level_funnel_daily",
            lambda row: (row.event_date or date.max, row.level),
        ),
        ("mart_churn_daily", lambda row: row.event_date or date.max),
        ("level_funnel_dates", lambda row: row.event_date),
        ("level_funnel_for_date", lambda row: row.level),
        ("event_distribution", lambda row: -row.cnt),
        ("revenue_by_country", lambda row: -row.revenue),
    ],
)
def test_query_returns_rows_in_expected_order(spark, data_root, name, rank):
    sort_keys = list(
        map(rank, QUERIES[name].run(spark, str(data_root / "sf0.01")).collect())
    )
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
