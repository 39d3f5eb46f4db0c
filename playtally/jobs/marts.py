"""Build, restate, read and export the stored marts."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.jobs.warehouse import Warehouse
from playtally.operators import churn, health, kpis, levels, players, sketches
from playtally.runtime import cached, materialize, run_concurrently
from playtally.sources import files
from playtally.sources.csv import export_csv
from playtally.sources.keyed import Day, date_array
from playtally.sources.merge import refresh_daily_summary
from playtally.sources.tables import Table


@dataclass(frozen=True)
class Mart:
    """A mart definition: its build function, schema and sort columns."""

    build: Callable[[DataFrame], DataFrame]
    schema: StructType
    order: tuple[str, ...]


MARTS = {
    "daily_kpis": Mart(kpis.daily_kpis, schemas.DAILY_KPIS, ("event_date",)),
    "level_funnel_daily": Mart(
        levels.level_funnel_daily, schemas.LEVEL_FUNNEL_DAILY, ("event_date", "level")
    ),
    "churn_daily": Mart(churn.churn_daily, schemas.CHURN_DAILY, ("event_date",)),
}


def mart_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table that stores the named mart."""
    return warehouse.table(f"marts/{name}", MARTS[name].schema)


def read_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored mart in date order, with null dates last."""
    return (
        mart_table(warehouse, name)
        .read()
        .orderBy(*map(F.asc_nulls_last, MARTS[name].order))
    )


def rebuild_marts(warehouse: Warehouse, names: Collection[str] = tuple(MARTS)) -> None:
    """Run a full refresh of the named marts concurrently."""
    warehouse.staging().require_settled()
    events = warehouse.staged_events()

    def rebuild(name: str) -> None:
        mart_table(warehouse, name).replace(MARTS[name].build(events))

    run_concurrently(warehouse.spark, *(partial(rebuild, name) for name in names))
    if set(names) == set(MARTS):
        stale_days = _read_stale_days(warehouse)
        if _player_dates_table(warehouse).exists():
            _refresh_player_dates(warehouse, stale_days)
        _clear_stale_days(warehouse, stale_days)


def refresh_marts(warehouse: Warehouse) -> None:
    """Incrementally refresh all marts from the changed days' events. The result matches a full rebuild.

    Churn depends on the full history, so it is computed from a stored table with one row per player.
    """
    stale_days = _read_stale_days(warehouse)
    run_concurrently(
        warehouse.spark,
        partial(_refresh_days, warehouse, "daily_kpis", stale_days),
        partial(_refresh_days, warehouse, "level_funnel_daily", stale_days),
        partial(_refresh_player_dates, warehouse, stale_days),
    )
    churn_mart = mart_table(warehouse, "churn_daily")
    if stale_days or not churn_mart.exists():
        counts = churn.cohort_counts(
            churn.cohort_members_from_dates(_player_dates_table(warehouse).read())
        )
        latest_date = players.latest_date(mart_table(warehouse, "daily_kpis").read())
        churn_mart.replace(churn.with_churn_rates(counts, latest_date))
    _clear_stale_days(warehouse, stale_days)


def restate_kpis(warehouse: Warehouse) -> DataFrame:
    """Refresh the stale days of the KPI mart and return the changes to published KPIs."""
    previous_kpis = materialize(
        mart_table(warehouse, "daily_kpis").read(), "published-kpis"
    )
    _refresh_days(warehouse, "daily_kpis", _read_stale_days(warehouse))
    # Materialize the report because the next refresh replaces the mart files it reads.
    return materialize(
        kpis.kpi_changes(previous_kpis, mart_table(warehouse, "daily_kpis").read()),
        "restated-kpis",
    )


def _read_stale_days(warehouse: Warehouse) -> set[Day]:
    warehouse.staging().require_settled()
    return {day for (day,) in warehouse.stale_days().read().collect()}


def _clear_stale_days(warehouse: Warehouse, days: set[Day]) -> None:
    """Truncate the stale days table after refreshing its last consumer, the audience sketches, if they exist."""
    if days:
        if _audiences_table(warehouse).exists():
            refresh_audiences(warehouse)
        stale_days_table = warehouse.stale_days()
        stale_days_table.replace(files.empty(warehouse.spark, stale_days_table.schema))


def _refresh_days(warehouse: Warehouse, name: str, days: set[Day]) -> None:
    refresh_daily_summary(
        mart_table(warehouse, name),
        "event_date",
        warehouse.staging(),
        MARTS[name].build,
        days,
    )


def _player_dates_table(warehouse: Warehouse) -> Table:
    return warehouse.table("marts/player_dates", schemas.PLAYER_DATES)


def _refresh_player_dates(warehouse: Warehouse, days: set[Day]) -> None:
    table = _player_dates_table(warehouse)
    staging = warehouse.staging()
    if not table.exists():
        table.replace(churn.player_dates(staging.read()))
    elif days:
        table.replace(
            churn.replace_player_dates(
                table.read(),
                churn.player_dates(staging.read_days(days)),
                date_array(days),
            )
        )


def _audiences_table(warehouse: Warehouse) -> Table:
    return warehouse.table("marts/daily_audiences", schemas.DAILY_AUDIENCES)


def rebuild_players(warehouse: Warehouse) -> DataFrame:
    """Rebuild the player profile table and return its rows."""
    profiles = players.build_player_profiles(warehouse.staged_events())
    table = warehouse.table("marts/players", profiles.schema)
    table.replace(profiles)
    return table.read()


def refresh_audiences(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the daily audience sketches for stale days and return the full table."""
    table = _audiences_table(warehouse)
    refresh_daily_summary(
        table,
        "event_date",
        warehouse.staging(),
        sketches.daily_audiences,
        _read_stale_days(warehouse),
    )
    return table.read()


def row_counts(
    raw_df: DataFrame, staged_df: DataFrame, mart_dfs: dict[str, DataFrame]
) -> DataFrame:
    """Return row counts for the raw, staging and mart tables by qualified table name."""
    qualified_marts = {f"marts.{name}": df for name, df in mart_dfs.items()}
    return health.table_row_counts(
        {"raw.game_events": raw_df, "staging.game_events": staged_df, **qualified_marts}
    )


def export_mart(warehouse: Warehouse, name: str, output_dir: str) -> str | None:
    """Export a stored mart as CSV under ``output_dir``. Return the path, or None if the mart is empty."""
    return export_csv(read_mart(warehouse, name), output_dir, name)


def export_latest_events(events: DataFrame, output_dir: str) -> str | None:
    """Export the most recently updated ``events`` as CSV under ``output_dir``. Return the path, or None if empty."""
    with cached(health.latest_events(events)) as latest_df:
        return export_csv(latest_df, output_dir, "latest_events")
