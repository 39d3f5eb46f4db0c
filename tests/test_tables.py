"""Tests for table writes: correctness, I/O cost and failure recovery."""

import random
import re
import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from playtally import schemas
from playtally.sources.keyed import KeyedTable
from playtally.sources.merge import (
    insert_missing_rows,
    increment_totals,
    merge_upsert,
    with_summary_refresh,
)
from playtally.sources.tables import Table
from tests.building import day, make_df
from tests.comparing import assert_rows, get_physical_plan, values

TABLE_SCHEMA = schemas.schema(
    id=schemas.TEXT, date=schemas.DATE, version=schemas.LONG, amount=schemas.LONG
)


def rows(spark, *records):
    return make_df(
        spark, TABLE_SCHEMA, [dict(zip(TABLE_SCHEMA.names, row)) for row in records]
    )


def open_table(spark, base_dir, **options) -> KeyedTable:
    return KeyedTable(
        spark,
        str(base_dir / "table"),
        TABLE_SCHEMA,
        ["id"],
        F.col("date"),
        **{"rows_move": True} | options,
    )


def list_data_files(base_dir) -> set:
    return set(base_dir.rglob("*.parquet"))


def stop(*_):
    raise RuntimeError("stopped")


def test_replace_writes_plain_parquet_and_supports_self_overwrite(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/mart", TABLE_SCHEMA)
    assert (table.read().schema, table.read().count()) == (TABLE_SCHEMA, 0)
    table.replace(rows(spark, ("old",)))
    table.replace(table.read().withColumn("id", F.upper("id")))
    assert_rows(spark.read.parquet(table.path).select("id"), [("OLD",)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    plain_table = Table(spark, f"{tmp_path}/mart", TABLE_SCHEMA)
    keyed_table = open_table(spark, tmp_path)
    for table, write in (
        (plain_table, plain_table.replace),
        (keyed_table, keyed_table.merge),
    ):
        write(rows(spark, ("old",)))
        files_before = list_data_files(tmp_path)
        with pytest.raises(Exception, match="lost"):
            write(table.read().withColumn("amount", F.raise_error(F.lit("lost"))))
        assert (table.read().first().id, list_data_files(tmp_path)) == (
            "old",
            files_before,
        )


def test_upserts_match_reference_model_across_bucket_count_changes(spark, tmp_path):
    rng = random.Random(0)
    ids = ["", *map(str, range(50))]
    days = [None, *map(day, range(5))]

    def generate_rows(count):
        versions = [None, 1, 2, 3]
        return [
            (key, rng.choice(days), rng.choice(versions), rng.randrange(99))
            for key in rng.sample(ids, count)
        ]

    initial_rows = generate_rows(25)
    reported_changes = []
    expected = {row[0]: row for row in initial_rows}
    for num_buckets in (1, 4, 4, 2):
        table = open_table(
            spark,
            tmp_path,
            base=rows(spark, *initial_rows),
            buckets=num_buckets,
            follow=reported_changes.append,
        )
        incoming_rows = generate_rows(20)
        changed_days = set()
        merge_upsert(table, rows(spark, *incoming_rows), ["version"])
        for row in incoming_rows:
            existing_row = expected.get(row[0], row)
            if (row[2] or 0) >= (existing_row[2] or 0):
                expected[row[0]] = row
                changed_days |= {row[1], existing_row[1]}
        assert reported_changes.pop().days == changed_days
        assert_rows(
            spark.read.parquet(table.path).select(TABLE_SCHEMA.names), expected.values()
        )
    assert_rows(
        table.read_days({None, day(1)}),
        [row for row in expected.values() if row[1] in (None, day(1))],
    )
    assert_rows(
        table.read_from(day(4)),
        [row for row in expected.values() if row[1] in (None, day(4))],
    )
    assert list_data_files(tmp_path) == list_data_files(tmp_path / "table")


@pytest.mark.parametrize("old_day", [day(0), None])
def test_moved_row_is_removed_from_old_partition(spark, tmp_path, old_day):
    table = open_table(spark, tmp_path)
    table.merge(rows(spark, ("a", old_day, 1)))
    merge_upsert(table, rows(spark, ("a", day(1), 2)), ["version"])
    assert table.read_days({old_day}).count() == 0
    assert_rows(
        spark.read.parquet(table.path).select(TABLE_SCHEMA.names),
        [("a", day(1), 2, None)],
    )


def test_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    history_df = spark.range(3000).selectExpr(
        "id", "date_from_unix_date(id % 5) AS date", "1 AS version", "0 AS amount"
    )
    table = open_table(spark, tmp_path, buckets=4)
    table.merge(history_df)
    files_before = list_data_files(tmp_path)
    merge_upsert(
        table, history_df.withColumn("amount", F.expr("int(id = 7)")), ["version"]
    )
    assert (
        len(files_before),
        len(files_before - list_data_files(tmp_path)),
        len(list_data_files(tmp_path) - files_before),
    ) == (20, 1, 1)
    assert values(table.read().groupBy("amount").count(), "amount", "count") == {
        0: 2999,
        1: 1,
    }


def test_full_table_scan_reads_only_key_columns(spark, tmp_path, monkeypatch):
    table = open_table(spark, tmp_path)
    plans = []
    dataframe_cls = type(rows(spark))
    table.merge(rows(spark, ("a", day(0), 1, 5)))
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    merge_upsert(table, rows(spark, ("a", day(0), 2, 6)), ["version"])
    assert re.findall("ReadSchema: (.*)", plans[0]) == ["struct<id:string>"]


def test_next_merge_recovers_partition_lost_by_interrupted_merge(
    spark, tmp_path, monkeypatch
):
    table = open_table(spark, tmp_path)
    table.merge(rows(spark, ("a", day(0), 1), ("bystander", day(0), 1)))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(KeyedTable, "_overwrite", stop)
        table.merge(rows(spark, ("a", day(1), 2)))
    shutil.rmtree(tmp_path / "table" / f"day={day(0)}")
    with pytest.raises(RuntimeError, match="has not finished"):
        table.require_settled()
    for version in (3, 4):
        table.merge(rows(spark, (f"new {version}", day(1), version)))
    table.require_settled()
    assert values(table.read(), "id", "version") == {
        "a": 2,
        "bystander": 1,
        "new 3": 3,
        "new 4": 4,
    }


def test_insert_missing_rows_is_idempotent(spark, tmp_path):
    table = KeyedTable(
        spark, f"{tmp_path}/table", TABLE_SCHEMA, ["id", "date"], F.col("date")
    )
    incoming_df = rows(spark, (None, None), (None, None), ("a", None), ("a", day(0)))
    insert_missing_rows(table, incoming_df)
    files_before = list_data_files(tmp_path)
    insert_missing_rows(table, incoming_df)
    assert (list_data_files(tmp_path), table.read().count()) == (files_before, 3)


def test_totals_are_incremented_once_per_micro_batch(spark, tmp_path):
    table = replace(
        open_table(spark, tmp_path, rows_move=False),
        schema=schemas.schema(*TABLE_SCHEMA, batch_id=schemas.LONG),
    )
    increment_totals(
        table,
        rows(spark, ("a", None, 0, 1), ("b", None, 0, None), ("c", None, 0, None)),
        ["amount"],
        0,
    )
    for _ in range(2):
        increment_totals(
            table,
            rows(spark, ("a", None, 0, 2), ("b", None, 0, 5), ("c", None, 0, None)),
            ["amount"],
            1,
        )
    assert values(table.read(), "id", "amount") == {"a": 3, "b": 5, "c": None}
    with pytest.raises(Exception, match="checkpoint is only at 0"):
        increment_totals(table, rows(spark, ("a", None, 0, 2)), ["amount"], 0)


def test_summary_refresh_reads_only_changed_days_and_recovers_from_failure(
    spark, tmp_path
):
    source_table = open_table(spark, tmp_path)
    summary_table = Table(
        spark,
        f"{tmp_path}/summary",
        schemas.schema(date=schemas.DATE, count=schemas.LONG),
    )
    days_read = []

    def summarize(df):
        days_read.append(source_table.days_of(df))
        return df.groupBy("date").count()

    source_with_refresh = with_summary_refresh(
        source_table, summary_table, "date", summarize
    )
    source_with_refresh.merge(rows(spark, ("a", day(0)), ("b", day(1)), ("c", day(2))))
    with pytest.raises(RuntimeError, match="stopped"):
        with_summary_refresh(source_table, summary_table, "date", stop).merge(
            rows(spark, ("a", day(1)))
        )
    for _ in range(2):
        source_with_refresh.merge(rows(spark, ("d", None)))
    assert values(summary_table.read(), "date", "count") == {
        day(1): 2,
        day(2): 1,
        None: 1,
    }
    assert days_read == [{day(0), day(1), day(2)}, {day(1)}, {None}]


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_upsert_handles_key_hash_collisions(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr("playtally.sources.keyed._MAX_BROADCAST_HASHES", max_broadcast)
    monkeypatch.setattr(KeyedTable, "_hash", lambda _: F.length("id").alias("_hash"))
    table = open_table(spark, tmp_path)
    table.merge(
        rows(
            spark,
            ("a", day(0), 1),
            ("b", day(0), 1),
            ("c", day(1), 1),
            ("other", day(0), 1),
            (None, day(0)),
        )
    )
    merge_upsert(table, rows(spark, ("a", day(2), 2), ("d", day(0), 3)), ["version"])
    expected = [("a", 2), ("b", 1), ("c", 1), ("d", 3), ("other", 1), (None, None)]
    assert_rows(table.read().select("id", "version"), expected)
