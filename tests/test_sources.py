"""Tests for CSV files, relational tables and Kafka records. The database is Derby, embedded in the test JVM."""

import csv
import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from playtally import schemas
from playtally.operators.health import latest_events
from playtally.sources.csv import export_csv, read_export
from playtally.sources.files import read_or_empty
from playtally.sources.topic import kafka_records_to_messages
from tests.building import START_MS, make_event, make_df, make_raw_event, make_staged_df
from tests.comparing import assert_rows

EDGE_CASE_STRINGS = [
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rreturn",
    " padded ",
    "NA",
    "#ü",
    "x" * 20_000,
]


def test_missing_directory_reads_as_empty(spark, tmp_path):
    df = read_or_empty(spark, f"{tmp_path}/missing", schemas.RAW_EVENTS)
    assert (df.schema, df.count()) == (schemas.RAW_EVENTS, 0)


def test_export_writes_standard_csv_newest_first_and_round_trips(spark, tmp_path):
    rows = [
        make_event("u", "e", minute=-n - 1e-6, usd="0.000001", device_model=text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    events_df = latest_events(make_staged_df(spark, rows))
    device_models = []
    for part_file in sorted(
        Path(export_csv(events_df, str(tmp_path), "events")).glob("*.csv")
    ):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.DictReader(csv_file)
            assert reader.fieldnames == schemas.STAGED_EVENTS.names
            device_models += [row["device_model"] for row in reader]
    assert device_models == EDGE_CASE_STRINGS
    assert_rows(
        read_export(spark, str(tmp_path), "events", schemas.STAGED_EVENTS), events_df
    )


def test_export_overwrites_previous_export_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for user_id in ("first", "second"):
        path = export_csv(
            make_staged_df(spark, [make_event(user_id, "e")]), str(tmp_path), "events"
        )
    assert_rows(spark.read.csv(path, header=True).select("user_id"), [("second",)])
    export_csv(make_staged_df(spark, []), str(tmp_path), "events")
    assert read_export(spark, str(tmp_path), "events", schemas.STAGED_EVENTS).isEmpty()
    assert (list(tmp_path.rglob("*.csv")), (tmp_path / "notes.txt").read_text()) == (
        [],
        "kept",
    )


def test_empty_export_writes_no_files(spark, tmp_path):
    assert export_csv(make_staged_df(spark, []), str(tmp_path), "events") is None
    assert list(tmp_path.iterdir()) == []


@pytest.fixture(scope="module")
def stored_events(spark):
    rows = [make_raw_event(str(n), n * 60_000) for n in range(800)]
    rows += [
        make_raw_event(f"text {n}", 10**9, device_model=text)
        for n, text in enumerate(["", *EDGE_CASE_STRINGS])
    ]
    rows += [
        make_raw_event("none", None),
        make_raw_event(
            "far", updated_at=START_MS * 1000, revenue_usd=Decimal("-0.000001")
        ),
    ]
    return make_df(spark, schemas.RAW_EVENTS, rows)


def test_kafka_offsets_stay_unique_and_ordered_across_partitions(spark):
    records_df = spark.sql(
        """SELECT binary('u') AS key, binary('{ü}') AS value, timestamp_millis(1500) AS timestamp, partition, offset
        FROM VALUES (1, 0L), (0, 1L), (1, 1L) AS records(partition, offset)"""
    )
    received_at = datetime(1970, 1, 1, 0, 0, 1, 500_000)
    assert kafka_records_to_messages(records_df).columns == schemas.MESSAGES.names
    assert_rows(
        kafka_records_to_messages(records_df),
        [(offset, "u", "{ü}", received_at) for offset in (1, 65536, 65537)],
    )
