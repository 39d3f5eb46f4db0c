"""Tests for batch loads: accepted and rejected records, watermarks and crash recovery."""

import re
from dataclasses import replace
from decimal import Decimal

import pytest

from playtally import schemas
from playtally.jobs import marts
from playtally.jobs.stages import run_stages
from playtally.jobs.warehouse import STAGING_LOADER
from playtally.operators.cleaning import clean_events
from playtally.sources import files
from playtally.sources.keyed import KeyedTable
from playtally.sources.load_state import LoadState
from playtally.sources.tables import Table
from playtally.sources.topic import read_parquet_stream
from tests.building import (
    DAY_MS,
    START_MS,
    day,
    append_parquet_file,
    make_event,
    make_df,
    make_message,
    make_raw_event,
    make_staged_df,
)
from tests.comparing import assert_rows, values


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


def stop(*_, **__):
    raise SimulatedCrash


def make_raw_df(spark, *rows):
    return make_df(spark, schemas.RAW_EVENTS, list(rows))


def make_feed_df(spark, *batches):
    rows = [
        row | {"batch_no": batch_no}
        for batch_no, batch in enumerate(batches, 1)
        for row in batch
    ]
    return make_df(
        spark,
        schemas.EVENT_FEED,
        [row | {"feed_offset": offset} for offset, row in enumerate(rows)],
    )


def test_cleaning_preserves_ids_and_keeps_events_with_invalid_event_ts(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_event(
            "", user_id=" U1 ", platform="\t IOS\n", event_ts=START_MS * 1000
        ),
        make_raw_event("refund", revenue_usd=Decimal(-1)),
        make_raw_event("no user", user_id=None),
        make_raw_event("no version", updated_at=START_MS * 1000),
    )
    assert_rows(
        clean_events(raw_df).select(
            "event_id", "user_id", "platform", "event_date", "revenue_usd"
        ),
        [("", " U1 ", "ios", None, 0), ("refund", "u", None, day(0), None)],
    )


def test_watermarks_are_monotonic_and_tracked_per_loader(spark, tmp_path):
    base_df = make_df(
        spark,
        schemas.LOAD_STATE,
        [{"asset_key": key, "last_updated_at": 5} for key in ("a/b *", "other")],
    )
    for watermark in (None, 7, 9, 8):
        LoadState(spark, str(tmp_path), base_df).advance("a/b *", watermark)
    state = LoadState(spark, str(tmp_path), base_df)
    assert values(state.read(), "asset_key", "last_updated_at") == {
        "a/b *": 9,
        "other": 5,
    }
    assert (state.mark("a/b *"), state.mark("unknown")) == (9, 0)
    assert values(spark.read.parquet(state.path), "asset_key", "last_updated_at") == {
        "a/b *": 9
    }


@pytest.mark.parametrize(
    "owner, step",
    [
        (KeyedTable, "_empty"),
        (files, "move_into"),
        (LoadState, "advance"),
        (Table, "replace"),
    ],
)
def test_refresh_recovers_from_crash_at_any_step(
    spark, warehouse, monkeypatch, owner, step
):
    updated_event = make_raw_event("a", 5, event_ts=START_MS + DAY_MS)
    feed_path = f"{warehouse.root}/feed"
    staged_df = make_staged_df(spark, [make_event("u", "session_start", event_id="a")])
    warehouse = replace(
        warehouse,
        base_raw=make_raw_df(spark, updated_event),
        base_staging=staged_df,
        change_feed=feed_path,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, stop)
        run_stages(warehouse, lookback_ms=0)
    run_stages(warehouse, lookback_ms=0)
    assert values(
        marts.read_mart(warehouse, "daily_kpis"), "event_date", "sessions"
    ) == {day(1): 1}
    assert warehouse.load_state().mark(STAGING_LOADER) == START_MS + 5
    published_changes = values(
        spark.read.parquet(feed_path), "change_type", "event_date"
    )
    assert published_changes == {"update_before": day(0), "update_after": day(1)}


def test_warehouse_loads_incrementally_from_empty(spark, warehouse, tmp_path):
    def run_pipeline() -> dict:
        run_stages(
            warehouse,
            topic=read_parquet_stream(spark, f"{tmp_path}/topic", schemas.MESSAGES),
        )
        return values(
            marts.read_mart(warehouse, "daily_kpis"), "event_date", "sessions"
        )

    assert run_pipeline() == {}
    append_parquet_file(
        tmp_path / "topic",
        schemas.MESSAGES,
        [
            make_message(0, make_raw_event("a", 1)),
            make_message(1, make_raw_event("b", 2)),
        ],
    )
    assert run_pipeline() == {day(0): 2}
    correction = make_message(2, make_raw_event("a", 3, event_ts=None))
    append_parquet_file(
        tmp_path / "topic",
        schemas.MESSAGES,
        [make_message(1, make_raw_event("b", 2)), correction],
    )
    assert list(run_pipeline().items()) == [(day(0), 1), (None, 1)]
    assert warehouse.landed_messages().count() == 4
    with pytest.raises(ValueError, match="unknown stages"):
        run_stages(warehouse, ["mart"])
