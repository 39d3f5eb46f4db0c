"""Incremental loads avoid shuffling unchanged stored events, even with automatic broadcast joins disabled."""

from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playtally import schemas
from playtally.jobs.marts import read_mart
from playtally.jobs.stages import import_snapshot, run_stages
from playtally.session import setting
from playtally.streaming.ingest import TopicToStaging
from tests.building import (
    make_event,
    make_df,
    make_message,
    make_raw_event,
    make_staged_df,
)
from tests.comparing import values

STORED_ROW_COUNT = 20_000
ID_LENGTH = 128


@contextmanager
def shuffling_little(spark):
    """Assert that the block's shuffle output is less than half the total size of the stored event IDs."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
    assert (
        sum(
            path.stat().st_size
            for path in list_shuffle_files() - files_before
            if path.exists()
        )
        < STORED_ROW_COUNT * ID_LENGTH / 2
    )


@pytest.fixture
def history(spark):
    """Return one day of events. All have long, incompressible IDs except the event the tests update."""
    ids_df = spark.range(STORED_ROW_COUNT, numPartitions=2).selectExpr(
        "if(id = 0, 'known', sha2(string(id), 512)) AS event_id"
    )
    template_df = make_staged_df(spark, [make_event("player", "session_start")]).drop(
        "event_id"
    )
    return ids_df.crossJoin(F.broadcast(template_df)).select(
        schemas.STAGED_EVENTS.names
    )


def make_incremental_batch() -> list[dict]:
    return [make_raw_event(event_id, 10**9, level=7) for event_id in ("known", "new")]


def assert_loaded(warehouse) -> None:
    events_df = warehouse.staged_events()
    assert events_df.count() == STORED_ROW_COUNT + 1
    assert values(events_df.filter("level = 7"), "event_id", "level") == {
        "known": 7,
        "new": 7,
    }


def test_streaming_into_staging_does_not_shuffle_unchanged_events(
    spark, warehouse, history
):
    job = TopicToStaging(replace(warehouse, base_staging=history))
    for batch_id, raw_event in enumerate(make_incremental_batch()):
        with shuffling_little(spark):
            job.apply(
                make_df(spark, schemas.MESSAGES, [make_message(batch_id, raw_event)]),
                batch_id,
            )
    assert_loaded(warehouse)


def test_staging_and_marts_refresh_does_not_shuffle_unchanged_events(
    spark, warehouse, history
):
    warehouse = replace(
        warehouse,
        base_staging=history,
        base_raw=make_df(spark, schemas.RAW_EVENTS, make_incremental_batch()),
    )
    with shuffling_little(spark):
        run_stages(warehouse, ["staging", "marts"])
    assert_loaded(warehouse)
    dates_df = warehouse.staged_events().select("event_date").distinct()
    assert read_mart(warehouse, "daily_kpis").select("event_date").collect() == sorted(
        dates_df.collect()
    )
