"""Dashboard datasets: six pages of small named DataFrames, built from the stored marts where possible."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from playtally.jobs import marts
from playtally.jobs.warehouse import Warehouse
from playtally.operators import churn, health, kpis, levels, players, retention, revenue
from playtally.runtime import materialize

Panels = dict[str, DataFrame]


def overview_page(warehouse: Warehouse) -> Panels:
    """Return the latest day's headline metrics, daily KPIs and payer conversion."""
    mart = marts.read_mart(warehouse, "daily_kpis")
    return {
        "headline": kpis.kpi_headline(mart),
        "daily_kpis": mart,
        "payer_conversion": kpis.payer_conversion(mart),
    }


def levels_page(warehouse: Warehouse, day: date | None = None) -> Panels:
    """Return the available dates, the funnel for ``day`` (default: all), the latest funnel and the completion matrix."""
    funnel = marts.read_mart(warehouse, "level_funnel_daily")
    selected_funnel = (
        levels.level_funnel_for_date(funnel, day)
        if day
        else levels.level_funnel_overall(funnel).orderBy("level")
    )
    return {
        "dates": levels.level_funnel_dates(funnel),
        "funnel": selected_funnel,
        "latest_day": levels.level_funnel_for_date(funnel, players.latest_date(funnel)),
        "completion_matrix": levels.completion_matrix_wide(funnel).orderBy("level"),
    }


def retention_page(warehouse: Warehouse) -> Panels:
    """Return cohort sizes, the retention matrix and retention curves for recent cohorts."""
    retention_df = materialize(
        retention.cohort_retention(warehouse.staged_events()), "retention"
    )
    return {
        "cohort_sizes": retention.get_cohort_sizes(retention_df).orderBy("cohort_date"),
        "matrix": retention.retention_matrix(retention_df).orderBy("cohort_date"),
        "recent_cohorts": retention.recent_cohorts(retention_df).orderBy(
            "cohort_date", "day_n"
        ),
    }


def churn_page(warehouse: Warehouse) -> Panels:
    """Return headline churn metrics and churn by cohort, segment and time since install."""
    events = warehouse.staged_events()
    mart = marts.read_mart(warehouse, "churn_daily")
    return {
        "headline": churn.churn_headline(mart, churn.rolling_churn(events)),
        "by_cohort": mart,
        "by_segment": churn.churn_by_segment(events),
        "time_to_churn": churn.time_to_churn(events).orderBy("days_to_churn"),
    }


def revenue_page(warehouse: Warehouse) -> Panels:
    """Return cumulative revenue, revenue by source, platform and country, and payer counts by platform."""
    segments = materialize(
        revenue.revenue_by_segment(warehouse.staged_events()), "revenue-segments"
    )
    revenue_df = segments.withColumnRenamed("revenue", "revenue_usd")
    all_dates = marts.read_mart(warehouse, "daily_kpis").select("event_date")
    return {
        "split": revenue.revenue_split(revenue_df),
        "cumulative": revenue.cumulative_revenue(
            revenue_df.unionByName(all_dates, allowMissingColumns=True)
        ),
        "by_platform": revenue.revenue_by_platform(segments).orderBy(
            "event_date", "platform"
        ),
        "by_country": revenue.revenue_by_country(segments),
        "by_country_source": revenue.revenue_by_country_source(segments).orderBy(
            "country", "event_name"
        ),
        "payers_by_platform": revenue.payers_by_platform(segments).orderBy(
            "event_date", "platform"
        ),
    }


def health_page(warehouse: Warehouse) -> Panels:
    """Return row counts per layer, loader lag and the event distribution."""
    mart_dfs = {name: marts.read_mart(warehouse, name) for name in marts.MARTS}
    return {
        "row_counts": marts.row_counts(
            warehouse.raw_events(), warehouse.staged_events(), mart_dfs
        ),
        "loader_lag": health.loader_lag(warehouse.load_state().read()).orderBy(
            "asset_key"
        ),
        "event_distribution": health.event_distribution(warehouse.staged_events()),
    }


PAGES: dict[str, Callable[[Warehouse], Panels]] = {
    "overview": overview_page,
    "levels": levels_page,
    "retention": retention_page,
    "churn": churn_page,
    "revenue": revenue_page,
    "health": health_page,
}
