"""Ordered pipeline stages for a scheduler to run, and snapshot import of external tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from playtally.jobs.marts import rebuild_marts
from playtally.jobs.raw import load_raw_from_landing
from playtally.jobs.staging import load_staging, store_events
from playtally.jobs.warehouse import Warehouse, with_null_source
from playtally.operators.cursor import LOOKBACK_MS
from playtally.sources.merge import merge_upsert
from playtally.streaming.ingest import TopicToLanding

STAGES = ("landing", "raw", "staging", "marts")


def run_stages(
    warehouse: Warehouse,
    stages: Iterable[str] = STAGES,
    topic: DataFrame | None = None,
    lookback_ms: int = LOOKBACK_MS,
) -> None:
    """Run the selected stages in pipeline order: landing, raw, staging, marts.

    Without a ``topic`` stream, landing is left to a continuously running job. If a stage or the
    staging key validation fails, all downstream tables are left unchanged.
    """
    stages = set(stages)
    if unknown := stages - set(STAGES):
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
    if "landing" in stages and topic is not None:
        TopicToLanding(warehouse).start(topic).awaitTermination()
    if "raw" in stages:
        load_raw_from_landing(warehouse, lookback_ms=lookback_ms)
    if "staging" in stages:
        load_staging(warehouse, lookback_ms=lookback_ms)
    if "marts" in stages:
        rebuild_marts(warehouse)


def import_snapshot(
    warehouse: Warehouse,
    raw_df: DataFrame,
    staged_df: DataFrame,
    watermarks_df: DataFrame,
) -> None:
    """Import existing raw and staging tables and their watermarks, so incremental loads resume from the snapshot."""
    merge_upsert(warehouse.raw(), with_null_source(raw_df), ["updated_at"])
    store_events(warehouse, with_null_source(staged_df))
    state = warehouse.load_state()
    for loader, watermark in watermarks_df.select(
        "asset_key", "last_updated_at"
    ).collect():
        state.advance(loader, watermark)
