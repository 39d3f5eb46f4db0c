"""Streaming jobs match the batch results regardless of arrival order or point of failure."""

import random
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from playtally import schemas
from playtally.plans import streams
from playtally.plans.workspace import create_scratch_warehouse
from playtally.sources.keyed import KeyedTable
from playtally.sources.tables import Table
from playtally.sources.topic import read_parquet_stream
from playtally.streaming import behaviour, ingest, lifecycle, metrics
from playtally.streaming.replay import replay
from tests.building import (
    TABLE_SCHEMAS,
    generate_edge_case_tables,
    day,
    append_parquet_file,
    make_event,
    make_df,
    make_message,
    make_staged_df,
    write_snapshot,
)
from tests.comparing import assert_matches_sql, assert_rows, values

JOBS = {
    ingest.TopicToStaging: ("topic_messages", streams.STREAM_TOPIC_TO_STAGING_SQL),
    ingest.IngestHealth: ("topic_messages", streams.STREAM_INGEST_HEALTH_SQL),
    ingest.FeedToRaw: ("event_batches", streams.STREAM_RAW_UPSERT_SQL),
    metrics.CorrectedRevenue: ("event_batches", streams.STREAM_CORRECTED_REVENUE_SQL),
    metrics.LiveKpis: ("staged_events", streams.STREAM_DAILY_KPIS_SQL),
    metrics.LiveActivity: ("staged_events", streams.STREAM_LIVE_ACTIVITY_SQL),
    lifecycle.LiveChurn: ("staged_events", streams.STREAM_COHORT_CHURN_SQL),
    lifecycle.LapseAlerts: ("staged_events", streams.STREAM_LAPSE_ALERTS_SQL),
    behaviour.PlayVisits: ("staged_events", streams.STREAM_PLAY_VISITS_SQL),
    behaviour.SessionPairing: ("staged_events", streams.STREAM_SESSION_PAIRING_SQL),
}


def stream_out_of_order(spark, job_type, folder: Path) -> None:
    """Stream shuffled rows in three uneven batches. The second is applied, fails before its commit, and is retried."""
    tables, (table_name, sql) = generate_edge_case_tables(seed=2), JOBS[job_type]
    data_dir = write_snapshot(folder, tables)
    rows = random.Random(0).sample(tables[table_name], len(tables[table_name]))
    warehouse = replace(
        create_scratch_warehouse(spark, data_dir, raw=True, staging=True), buckets=2
    )

    class FailingJob(job_type):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise RuntimeError("lost before the commit")

    def run_job(job) -> None:
        job.start(
            read_parquet_stream(spark, f"{folder}/inbox", job.input_schema)
        ).awaitTermination()

    midpoint = len(rows) // 2
    for batch_index, batch_rows in enumerate(
        (rows[:midpoint], rows[midpoint:-25], rows[-25:])
    ):
        append_parquet_file(folder / "inbox", TABLE_SCHEMAS[table_name], batch_rows)
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="lost before the commit"):
                run_job(FailingJob(warehouse))
        run_job(job_type(warehouse))
    assert_matches_sql(job_type(warehouse).result(), sql, data_dir)


@pytest.fixture(scope="module")
def runs(spark, start_cases, tmp_path_factory):
    job_dirs = {job: tmp_path_factory.mktemp(job.name) for job in JOBS}
    return start_cases(
        test_disorder_and_repeats_do_no_harm,
        lambda job: stream_out_of_order(spark, job, job_dirs[job]),
    )


@pytest.mark.parametrize("job", JOBS)
def test_disorder_and_repeats_do_no_harm(runs, job):
    runs[(job,)].result()


@pytest.mark.parametrize(
    "job_type", [metrics.LiveKpis, lifecycle.LiveChurn, behaviour.SessionPairing]
)
def test_retry_recovers_from_partially_written_micro_batch(
    spark, warehouse, monkeypatch, job_type
):
    job, written_tables = job_type(warehouse), []
    batch_df = make_staged_df(
        spark,
        [
            make_event("u", "user_register"),
            make_event("u", "session_start", session_id="s"),
        ],
    )

    def fail_after_first_write(write):
        def wrapper(table, *args, **kwargs):
            if written_tables:
                raise RuntimeError("stopped")
            written_tables.append(table)
            write(table, *args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(KeyedTable, "merge", fail_after_first_write(KeyedTable.merge))
        patch.setattr(Table, "replace", fail_after_first_write(Table.replace))
        job.apply(batch_df, 0)
    job.apply(batch_df, 0)
    baseline_job = job_type(replace(warehouse, root=f"{warehouse.root}-undisturbed"))
    baseline_job.apply(batch_df, 0)
    assert job.result().collect() == baseline_job.result().collect() != []


def test_late_event_merges_two_visits_across_midnight(spark, warehouse):
    job = behaviour.PlayVisits(warehouse)
    job.apply(
        make_staged_df(
            spark,
            [make_event("u", None, minute=1410), make_event("u", None, minute=1470)],
        ),
        0,
    )
    assert_rows(job.result().select("events"), [(1,), (1,)])
    job.apply(
        make_staged_df(spark, [make_event("u", "iap_purchase", minute=1440, usd="2")]),
        1,
    )
    assert_rows(job.result().select("events", "revenue_usd"), [(3, 2.0)])


def test_multi_day_visit_extends_across_micro_batches(spark, warehouse):
    job = behaviour.PlayVisits(warehouse)
    for batch_id, half_hours in enumerate((range(10), range(10, 300), [300])):
        job.apply(
            make_staged_df(
                spark, [make_event("guest", None, minute=30 * n) for n in half_hours]
            ),
            batch_id,
        )
    assert_rows(job.result().select("events"), [(301,)])


def test_lapse_alert_is_raised_resolved_and_retracted(spark, warehouse):
    job = lifecycle.LapseAlerts(warehouse)
    steps = [
        ([make_event("u", "session_start"), make_event("other", None, on=6)], []),
        ([make_event("other", None, on=7)], [("u", day(0), day(7), None)]),
        ([make_event("u", "session_start", on=10)], [("u", day(0), day(7), day(10))]),
        ([make_event("u", "session_start", on=7)], []),
    ]
    for batch_id, (events, expected_alerts) in enumerate(steps):
        job.apply(make_staged_df(spark, events), batch_id)
        assert_rows(job.result(), expected_alerts)


def test_late_registration_reassigns_player_and_removes_empty_cohort(spark, warehouse):
    job = lifecycle.LiveChurn(warehouse)
    job.apply(
        make_staged_df(
            spark,
            [
                make_event("u", "user_register", on=1),
                make_event("u", "session_start", on=1),
            ],
        ),
        0,
    )
    assert values(job.result(), "event_date", "d1_active") == {day(1): None}
    job.apply(make_staged_df(spark, [make_event("u", "user_register")]), 1)
    assert values(job.result(), "event_date", "d1_active") == {day(0): 1}


def test_landing_runs_continuously_and_resumes_without_reprocessing(
    spark, warehouse, tmp_path
):
    job = ingest.TopicToLanding(warehouse)
    topic_stream = read_parquet_stream(spark, f"{tmp_path}/topic", schemas.MESSAGES)
    messages = [
        make_message(0, None),
        make_message(1, "{two\nlines"),
        make_message(1, "{two\nlines"),
        make_message(2, ""),
    ]
    append_parquet_file(tmp_path / "topic", schemas.MESSAGES, messages[:2])
    query = job.start(topic_stream, every="100 milliseconds")
    deadline = time.monotonic() + 60
    while not query.recentProgress and time.monotonic() < deadline:
        time.sleep(0.05)
    assert query.isActive
    query.stop()
    append_parquet_file(tmp_path / "topic", schemas.MESSAGES, messages[2:])
    job.start(topic_stream).awaitTermination()
    assert_rows(job.result(), make_df(spark, schemas.MESSAGES, messages))


@pytest.mark.parametrize("files", [1, 3])
def test_replay_restarts_job_after_partial_input(spark, warehouse, tmp_path, files):
    row_counts_at_start = []

    class SpyJob(ingest.TopicToLanding):
        def start(self, stream, every=None):
            row_counts_at_start.append(self.result().count())
            return super().start(stream, every)

    for _ in range(files):
        append_parquet_file(
            tmp_path / "history",
            schemas.MESSAGES,
            [make_message(n, "{}") for n in range(16)],
        )
    assert replay(SpyJob(warehouse), f"{tmp_path}/history").count() == 16 * files
    assert row_counts_at_start[0] == 0 < row_counts_at_start[1] < 16 * files
