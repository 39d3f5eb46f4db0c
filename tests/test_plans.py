"""Tests for column pruning, shuffle counts, scratch paths and concurrent execution."""

import re
import threading
from types import SimpleNamespace

import pytest

from playtally.operators import churn, kpis, levels, retention, revenue
from playtally.plans import inputs
from playtally.runtime import new_scratch_path, run_concurrently
from tests.building import day
from tests.comparing import get_physical_plan


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "report, columns, shuffles",
    [
        (kpis.daily_kpis, {"user_id", "duration_sec", "revenue_usd"}, 2),
        (kpis.kpi_cube, {"user_id", "platform", "country", "revenue_usd"}, 3),
        (levels.level_funnel_daily, {"user_id", "level", "result"}, 2),
        (churn.churn_daily, {"user_id"}, 2),
        (retention.cohort_retention, {"user_id"}, 2),
        (revenue.cumulative_revenue, {"revenue_usd"}, 1),
    ],
)
def test_reports_prune_columns_and_avoid_joins(
    spark, data_dir, report, columns, shuffles
):
    plan = get_physical_plan(report(inputs.staged_events(spark, data_dir)))
    read_columns = {
        name
        for schema in re.findall("ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert read_columns == {"event_name", "event_date", *columns}
    assert plan.count("hashpartitioning") == shuffles
    assert "Join" not in plan


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "test")


def test_steps_run_concurrently(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
