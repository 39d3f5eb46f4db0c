"""End-to-end CLI tests, from an empty warehouse directory to exports and dashboard pages."""

import shutil

import pytest

from playtally import schemas
from playtally.cli import main
from playtally.jobs.dashboard import PAGES
from playtally.jobs.warehouse import Warehouse
from playtally.operators import kpis
from playtally.plans import levels, marts, streams
from playtally.plans.catalogue import QUERIES
from playtally.sources.csv import read_export
from tests.comparing import assert_matches_sql, assert_rows

# Maps each dashboard page to one of its panels and the named query that panel must match.
PANELS = {
    "overview": ("headline", "kpi_headline"),
    "levels": ("latest_day", "level_funnel_for_date"),
    "retention": ("matrix", "retention_matrix"),
    "churn": ("headline", "churn_headline"),
    "revenue": ("cumulative", "cumulative_revenue"),
    "health": ("row_counts", "warehouse_row_counts"),
}


def playtally(*args) -> None:
    main(list(map(str, args)))


@pytest.fixture(scope="module")
def snapshot(spark, data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def adopted(snapshot, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("adopted")
    playtally("adopt", warehouse_dir, snapshot)
    playtally("run", warehouse_dir, "--stages", "marts")
    return warehouse_dir


@pytest.fixture
def copy(adopted, tmp_path):
    return shutil.copytree(adopted, tmp_path / "copy")


def test_lists_all_queries_with_descriptions(capsys):
    playtally("queries")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines if line.endswith(".")] == list(QUERIES)


@pytest.mark.parametrize("page", PAGES)
def test_dashboard_pages_match_named_queries(spark, adopted, snapshot, tmp_path, page):
    playtally("dashboard", adopted, page, "--output", tmp_path)
    panel, query = PANELS[page]
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/{panel}"), QUERIES[query].sql, snapshot
    )


@pytest.mark.parametrize("name", ["loader_lag", "reconcile_raw_staging"])
def test_warehouse_query_results_match_snapshot(
    spark, adopted, snapshot, tmp_path, name
):
    playtally("query", adopted, name, "--output", tmp_path / name)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/{name}"), QUERIES[name].sql, snapshot
    )


@pytest.mark.parametrize(
    "table, schema, sql",
    [
        pytest.param(
            "churn_daily", schemas.CHURN_DAILY, marts.MART_CHURN_DAILY_SQL, id="mart"
        ),
        pytest.param(
            "latest_events",
            schemas.STAGED_EVENTS,
            marts.EXPORT_LATEST_EVENTS_CSV_SQL,
            id="events",
        ),
    ],
)
def test_exports_table_by_name(spark, adopted, snapshot, tmp_path, table, schema, sql):
    playtally("export", adopted, table, tmp_path)
    assert_matches_sql(read_export(spark, str(tmp_path), table, schema), sql, snapshot)


def test_stream_processes_available_input_and_live_reads_result(
    spark, snapshot, tmp_path
):
    playtally(
        "stream",
        tmp_path,
        "ingest_health",
        "--folder",
        snapshot / "topic_messages.parquet",
    )
    playtally("live", tmp_path, "ingest_health", "--output", tmp_path / "report")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/report"),
        streams.STREAM_INGEST_HEALTH_SQL,
        snapshot,
    )


def test_levels_page_lists_dates_and_filters_by_selected_date(
    spark, adopted, snapshot, tmp_path
):
    playtally("dashboard", adopted, "levels", "--output", tmp_path / "all")
    dates_df = spark.read.parquet(f"{tmp_path}/all/dates")
    assert_matches_sql(dates_df, levels.LEVEL_FUNNEL_DATES_SQL, snapshot)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/all/funnel"),
        levels.LEVEL_FUNNEL_OVERALL_SQL,
        snapshot,
    )
    selected_date = dates_df.first().event_date
    playtally(
        "dashboard",
        adopted,
        "levels",
        "--date",
        selected_date,
        "--output",
        tmp_path / "one",
    )
    expected_sql = f"FROM ({marts.MART_LEVEL_FUNNEL_DAILY_SQL}) WHERE event_date = '{selected_date}'"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/one/funnel"), expected_sql, snapshot
    )


def test_stream_consumes_new_events_from_staging_change_feed(
    spark, adopted, copy, tmp_path
):
    for _ in range(2):
        playtally("load-staging", copy, "--change-feed", tmp_path / "feed")
        playtally("stream", copy, "daily_kpis", "--changes", tmp_path / "feed")
    playtally("live", copy, "daily_kpis", "--output", tmp_path / "live")
    playtally(
        "sql", copy, "SELECT * FROM staging.game_events", "--output", tmp_path / "after"
    )
    before_df = Warehouse(spark, str(adopted)).staged_events()
    inserted_df = spark.read.parquet(f"{tmp_path}/after").join(
        before_df, "event_id", "left_anti"
    )
    assert not inserted_df.isEmpty()
    assert_rows(spark.read.parquet(f"{tmp_path}/live"), kpis.daily_kpis(inserted_df))
