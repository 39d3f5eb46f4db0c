"""Streaming jobs that load the warehouse and monitor topic health.

Progress is tracked by source offsets rather than an incremental cursor, so late rows are never skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from playtally import schemas
from playtally.jobs.marts import refresh_marts
from playtally.jobs.raw import newest_versions, quarantine_unkeyed
from playtally.jobs.staging import store_events
from playtally.jobs.warehouse import SOURCE_OFFSET
from playtally.operators import health, parsing
from playtally.operators.cleaning import clean_events
from playtally.runtime import cached, run_concurrently, repartition_small_scan
from playtally.schemas import BOOLEAN, LONG, UTC_TIME
from playtally.sources.merge import (
    insert_missing_rows,
    increment_totals,
    merge_upsert,
    with_summary_refresh,
)
from playtally.streaming.job import MicroBatchJob, StreamJob

RECEIPTS = schemas.schema(
    msg_offset=LONG,
    hour_start=UTC_TIME,
    rejected=BOOLEAN,
    delay_ms=LONG,
    deliveries=LONG,
    batch_id=LONG,
)
INGEST_HEALTH = schemas.schema(
    hour_start=UTC_TIME,
    deliveries=LONG,
    messages=LONG,
    rejected=LONG,
    late=LONG,
    max_delay_ms=LONG,
)

_VERSION = ("updated_at", SOURCE_OFFSET)


class TopicToLanding(StreamJob):
    """Appends unparsed topic messages to the landing table. Spark's file sink writes each exactly once."""

    name = "landing"
    input_schema = schemas.MESSAGES

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", self.warehouse.landing_path
        )

    def result(self) -> DataFrame:
        return self.warehouse.landed_messages()


class FeedToRaw(MicroBatchJob):
    """Upserts event versions into the raw table, so replayed and out-of-order events are handled safely."""

    name = "feed_to_raw"
    input_schema = schemas.EVENT_FEED

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.warehouse.spark,
            lambda: quarantine_unkeyed(self.warehouse, batch),
            lambda: merge_upsert(
                self.warehouse.raw(), newest_versions(batch, "feed_offset"), _VERSION
            ),
        )

    def result(self) -> DataFrame:
        return self.warehouse.raw_events()


class TopicToStaging(MicroBatchJob):
    """Parses, cleans and upserts topic messages into staging, runs quality checks and refreshes the marts.

    Messages are cleaned before deduplication, so an invalid newer version does not supersede an older one.
    """

    name = "topic_to_staging"
    input_schema = schemas.MESSAGES

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            parsing.parse_messages(repartition_small_scan(batch)), eager=True
        ) as parsed:
            events = clean_events(parsing.accepted_events(parsed))
            run_concurrently(
                self.warehouse.spark,
                lambda: insert_missing_rows(
                    self.warehouse.rejected_messages(),
                    parsing.rejected_messages(parsed),
                ),
                lambda: store_events(
                    self.warehouse, newest_versions(events, "msg_offset"), _VERSION
                ),
            )
        refresh_marts(self.warehouse)

    def result(self) -> DataFrame:
        return self.warehouse.staged_events()


class IngestHealth(MicroBatchJob):
    """Maintains an hourly report of topic volume, redeliveries, and rejected and late messages."""

    name = "ingest_health"
    input_schema = schemas.MESSAGES

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        receipts = self.keyed_table("receipts", RECEIPTS, ["msg_offset"], "hour_start")
        receipts = with_summary_refresh(
            receipts,
            self.table("report", INGEST_HEALTH),
            "hour_start",
            health.ingest_health,
        )
        with cached(
            health.message_delivery_metrics(repartition_small_scan(batch))
        ) as metrics:
            delivery_counts = (
                metrics.groupBy(metrics.columns)
                .count()
                .withColumnRenamed("count", "deliveries")
            )
            increment_totals(receipts, delivery_counts, ["deliveries"], batch_id)

    def result(self) -> DataFrame:
        return self.table("report", INGEST_HEALTH).read()
