"""Readers for the input tables of named queries.

``data_dir`` is either a snapshot, which stores each table as ``<table>.parquet``, or a warehouse.
The event feed, the backfill dump and stream replay are available only with snapshots.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.jobs.warehouse import Warehouse
from playtally.sources import files


def table_path(data_dir: str, table: str) -> str:
    """Return the snapshot path for ``table``, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def _read_snapshot_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: StructType,
    warehouse_reader: Callable[[Warehouse], DataFrame] | None = None,
) -> DataFrame:
    path = table_path(data_dir, table)
    warehouse = Warehouse(spark, data_dir)
    if warehouse_reader and not files.exists(spark, path) and warehouse.exists():
        return warehouse_reader(warehouse)
    return spark.read.schema(schema).parquet(path)


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unparsed topic messages. Redelivered messages appear as exact duplicate rows."""
    return _read_snapshot_table(
        spark, data_dir, "topic_messages", schemas.MESSAGES, Warehouse.landed_messages
    )


def event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of parsed but uncleaned event versions, delivered in numbered batches."""
    return _read_snapshot_table(spark, data_dir, "event_batches", schemas.EVENT_FEED)


def backfill_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical backfill dump, with one row per line and all event fields as strings."""
    return _read_snapshot_table(
        spark, data_dir, "backfill_events", schemas.BACKFILL_EVENTS
    )


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed but uncleaned events, one row per event id."""
    return _read_snapshot_table(
        spark, data_dir, "raw_events", schemas.RAW_EVENTS, Warehouse.raw_events
    )


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned events, one row per event id. This is the source for all marts and reports."""
    return _read_snapshot_table(
        spark, data_dir, "staged_events", schemas.STAGED_EVENTS, Warehouse.staged_events
    )


def load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the load state table, which holds one watermark per loader."""
    return _read_snapshot_table(
        spark,
        data_dir,
        "load_state",
        schemas.LOAD_STATE,
        lambda warehouse: warehouse.load_state().read(),
    )
