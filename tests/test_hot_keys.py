"""Data skew tests: order-dependent queries stay exact and tasks stay balanced when one key has a third of the rows."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from playtally.operators import players, revenue, sequences
from playtally.operators.graph import connected_components
from playtally.operators.ranking import compute_exact_medians
from playtally.plans.catalogue import QUERIES
from playtally.plans.inputs import staged_events
from tests.building import START, generate_edge_case_events, write_snapshot
from tests.comparing import assert_matches_sql, assert_rows

TIME_BUCKETED_QUERIES = (
    "purchase_triggers",
    "player_attribute_history",
    "level_attempts_to_win",
    "onboarding_funnel",
    "stream_session_pairing",
)
# Disable broadcast joins and lower the AQE thresholds so partitions of a few kilobytes count as large.
SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(scope="module", params=["spread over time", "at one instant"])
def hot_snapshot(request, tmp_path_factory):
    events = generate_edge_case_events(seed=3)
    if request.param == "at one instant":
        hot_key_fields = {
            "user_id": "guest",
            "session_id": "busy",
            "event_ts": START.replace(month=2, day=8),
        }
        events = [
            row | hot_key_fields if i % 3 == 0 else row for i, row in enumerate(events)
        ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sequences, "MIN_HOT_ROWS", 20)
        patch.setattr(sequences, "_PROBED_SHARE", 1.0)
        yield write_snapshot(tmp_path_factory.mktemp("hot"), {"staged_events": events})


@pytest.mark.parametrize("name", TIME_BUCKETED_QUERIES)
def test_time_bucketed_query_matches_reference_sql(spark, hot_snapshot, name):
    assert_matches_sql(
        QUERIES[name].run(spark, hot_snapshot), QUERIES[name].sql, hot_snapshot
    )


def test_pair_with_next_value_matches_lead_across_time_buckets(spark, hot_snapshot):
    events_df = staged_events(spark, hot_snapshot).dropna(
        subset=["session_id", "event_ts"]
    )
    lead_expr = "lead(struct(event_id)) OVER (PARTITION BY session_id ORDER BY event_ts, event_id)"
    expected_df = events_df.selectExpr("struct(event_id)", lead_expr)
    assert_rows(
        sequences.pair_with_next_value(events_df, "session_id", F.struct("event_id")),
        expected_df,
    )


@pytest.mark.parametrize("second", ["id", "0"])
def test_time_bucket_size_is_bounded_under_skew(spark, second):
    events_df = spark.range(120_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS user_id",
        f"TIMESTAMP_NTZ '2026-01-01 00:00:00' + INTERVAL 1 SECOND * {second} AS event_ts",
        "id AS event_id",
    )
    bucket_sizes_df = (
        sequences.with_slices(events_df, "user_id").groupBy("user_id", "slice").count()
    )
    total_rows, max_bucket_rows = bucket_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 120_000
    assert max_bucket_rows < total_rows / 16


def test_exact_medians_handle_mixed_magnitudes_signs_and_duplicates(spark):
    df = spark.range(20_001).selectExpr(
        "id % 4 AS key", "if(id % 3 = 0, 7, hash(id) % pow(90, id % 4)) AS value"
    )
    assert_rows(
        compute_exact_medians(df, ["key"], "value"),
        df.groupBy("key").agg(F.count("*"), F.median("value")),
    )


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain_edges_df = spark.range(999).selectExpr("id", "id + 1")
    star_edges_df = spark.range(2000, 7000).selectExpr("id", "4000L")
    components_df = (
        connected_components(chain_edges_df.union(star_edges_df))
        .groupBy("component", "size")
        .count()
    )
    assert_rows(components_df, [(0, 1000, 1000), (2000, 5000, 5000)])


@pytest.mark.parametrize(
    "report, hot_columns, hot_keys",
    [
        (
            revenue.payer_spend_ranking,
            {"event_name": "'iap_purchase'", "revenue_usd": "if(hot, 1, id)"},
            ["spend"],
        ),
        (
            players.linked_accounts,
            {
                "session_id": "if(hot, 'kiosk', string(id div 3))",
                "user_id": "if(hot, user_id, md5(concat(id div 24, '/', id div 3 + id % 3)))",
            },
            ["session_id", "neighbour", "a", "leader"],
        ),
    ],
)
def test_hot_join_keys_trigger_aqe_skew_join(
    spark, monkeypatch, report, hot_columns, hot_keys
):
    session = spark.newSession()
    plans = []
    original_write = DataFrameWriter.parquet
    for name, value in SCALED_DOWN_SETTINGS.items():
        session.conf.set(name, value)

    def capture_plan(df) -> None:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        plans.append(execution.executedPlan().toString())

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: capture_plan(writer._df) or original_write(writer, path),
    )
    events_df = session.range(15_000).selectExpr(
        "*",
        "id % 3 = 0 AS hot",
        *(
            f"md5(string(id)) AS {name}"
            for name in ("event_id", "user_id", "session_id", "result")
        ),
        *(f"1 AS {name}" for name in ("level", "duration_sec", "revenue_usd")),
        "'session_start' AS event_name",
        "TIMESTAMP_NTZ '2026-01-01 00:00:00' AS event_ts",
        "DATE '2026-01-01' AS event_date",
    )
    capture_plan(
        report(
            events_df.withColumns(
                {name: F.expr(value) for name, value in hot_columns.items()}
            )
        )
    )
    assert set(hot_keys) <= set(
        re.findall(r"Join\(skew=true\) \[(\w+)#", "".join(plans))
    )
