"""Warehouse storage layout: table definitions and their paths under the root directory."""

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.functions import times
from playtally.sources import files
from playtally.sources.keyed import KeyedTable
from playtally.sources.load_state import LoadState
from playtally.sources.tables import Table

RAW_LOADER = "raw.game_events"
STAGING_LOADER = "staging.game_events"

# Each event's offset in its source topic or feed, if any. Streaming jobs use it as a tie-breaker
# between versions, so their results do not depend on arrival order.
SOURCE_OFFSET = "source_offset"


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables under ``root``. A table that was never written reads as empty.

    The ``base_`` DataFrames seed the warehouse from existing tables without modifying them.
    ``buckets`` is the bucket count per daily partition of a large table; a load rewrites only changed buckets.
    If ``change_feed`` is set, every change to the staging table is also appended to that directory.
    """

    spark: SparkSession
    root: str
    _: KW_ONLY
    base_raw: DataFrame | None = None
    base_staging: DataFrame | None = None
    base_marks: DataFrame | None = None
    buckets: int = 1
    change_feed: str | None = None

    @property
    def landing_path(self) -> str:
        """The append-only Parquet directory of unparsed messages."""
        return f"{self.root}/landing"

    def exists(self) -> bool:
        """Return whether a landing, raw or staging directory exists."""
        return bool(
            files.glob_paths(self.spark, f"{self.root}/{{landing,raw,staging}}")
        )

    def checkpoint_path(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"

    def load_state(self) -> LoadState:
        """Return the state table of loader watermarks."""
        return LoadState(self.spark, f"{self.root}/load_state", self.base_marks)

    def delivery_state(self) -> LoadState:
        """Return the state table that tracks each feed loader's last completed delivery number."""
        return LoadState(
            self.spark, f"{self.root}/delivery_state", schema=schemas.DELIVERY_STATE
        )

    def stale_days(self) -> Table:
        """Return the table of dates whose staged events have changed since the last mart refresh."""
        return self.table("stale_days", schemas.schema(event_date=schemas.DATE))

    def raw(self) -> KeyedTable:
        """Return the typed events table, partitioned by ``updated_at`` date so incremental reads scan only new days."""
        updated_ts = times.from_epoch_ms(F.col("updated_at"))
        return self._events(
            "raw", schemas.RAW_EVENTS, updated_ts, self.base_raw, sort_by=["updated_at"]
        )

    def staging(self) -> KeyedTable:
        """Return the cleaned events table, partitioned by date and sorted by event name to match report filters."""
        layout = {"day_name": "event_date", "sort_by": ["event_name"]}
        return self._events(
            "staging",
            schemas.STAGED_EVENTS,
            F.col("event_date"),
            self.base_staging,
            **layout,
        )

    def rejected_messages(self) -> KeyedTable:
        """Return the quarantine table for unparseable topic messages, stored unmodified with a ``reason``."""
        return self._quarantine(
            "messages",
            schemas.MESSAGES,
            ["msg_offset", "received_at"],
            F.col("received_at"),
        )

    def rejected_feed_rows(self) -> KeyedTable:
        """Return the quarantine table for feed rows without a valid key."""
        return self._quarantine(
            "feed_rows",
            schemas.EVENT_FEED,
            ["feed_offset"],
            times.from_epoch_ms(F.col("updated_at")),
        )

    def rejected_dump_lines(self) -> KeyedTable:
        """Return the quarantine table for backfill lines, keyed on all columns because line numbers restart per dump."""
        return self._quarantine(
            "dump_lines",
            schemas.BACKFILL_EVENTS,
            schemas.BACKFILL_EVENTS.names,
            times.from_text(F.col("updated_at")),
        )

    def table(self, name: str, schema: StructType) -> Table:
        """Return a table that is fully overwritten on each write."""
        return Table(self.spark, f"{self.root}/{name}", schema)

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        time_col: Column,
        **options,
    ) -> KeyedTable:
        """Return a table that is upserted by ``key`` and partitioned by the date of ``time_col``."""
        path = f"{self.root}/{name}"
        partition_date = time_col.cast("date")
        return KeyedTable(
            self.spark,
            path,
            schema,
            key,
            partition_date,
            buckets=self.buckets,
            **options,
        )

    def landed_messages(self) -> DataFrame:
        """Read all unparsed messages from the landing table."""
        return files.read_or_empty(self.spark, self.landing_path, schemas.MESSAGES)

    def raw_events(self) -> DataFrame:
        """Read all raw events, without the source offset column."""
        return self.raw().read().drop(SOURCE_OFFSET)

    def staged_events(self) -> DataFrame:
        """Read all staged events, without the source offset column."""
        return self.staging().read().drop(SOURCE_OFFSET)

    def _events(
        self,
        name: str,
        schema: StructType,
        time_col: Column,
        base: DataFrame | None,
        **layout,
    ) -> KeyedTable:
        storage_schema = schemas.schema(*schema, **{SOURCE_OFFSET: schemas.LONG})
        base = None if base is None else with_null_source(base)
        return self.keyed_table(
            name,
            storage_schema,
            ["event_id"],
            time_col,
            rows_move=True,
            base=base,
            **layout,
        )

    def _quarantine(
        self, name: str, schema: StructType, key: Sequence[str], time_col: Column
    ) -> KeyedTable:
        return self.keyed_table(
            f"quarantine/{name}",
            schemas.schema(*schema, reason=schemas.TEXT),
            key,
            time_col,
        )


def with_null_source(events: DataFrame) -> DataFrame:
    """Add a null source offset so events that did not come from a topic or feed match the storage schema."""
    return events.withColumn(SOURCE_OFFSET, F.lit(None).cast("long"))
