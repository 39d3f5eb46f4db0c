"""Streaming jobs for KPI, revenue and activity metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtally import schemas
from playtally.functions import events as ev
from playtally.functions.arithmetic import sum_money
from playtally.operators import kpis
from playtally.operators.cleaning import clean_values, is_complete
from playtally.operators.versions import dedup_latest
from playtally.runtime import cached
from playtally.schemas import DATE, DOUBLE, LONG, MONEY, MONEY_TOTAL, TEXT, UTC_TIME
from playtally.session import setting
from playtally.sources.keyed import KeyedTable
from playtally.sources.merge import increment_totals, merge_upsert, with_summary_refresh
from playtally.sources.tables import conform_to_schema
from playtally.streaming.job import MicroBatchJob, project_staging_schema

PLAYER_DAYS = schemas.schema(
    event_date=DATE,
    user_id=TEXT,
    sessions=LONG,
    registrations=LONG,
    purchases=LONG,
    iap_revenue_usd=MONEY_TOTAL,
    ad_revenue_usd=MONEY_TOTAL,
    session_seconds=LONG,
    timed_sessions=LONG,
    batch_id=LONG,
)
COUNTED_VERSIONS = schemas.schema(
    event_id=TEXT,
    version=LONG,
    feed_offset=LONG,
    event_date=DATE,
    country=TEXT,
    event_name=TEXT,
    revenue_usd=MONEY,
)
DAILY_REVENUE = schemas.schema(
    event_date=DATE, country=TEXT, event_name=TEXT, events=LONG, revenue=DOUBLE
)
ACTIVITY_WINDOWS = schemas.schema(
    window_start=UTC_TIME,
    platform=TEXT,
    events=LONG,
    sessions=LONG,
    purchases=LONG,
    revenue_usd=DOUBLE,
)


class LiveKpis(MicroBatchJob):
    """Maintains the daily KPI mart. Storing totals per player and day keeps distinct counts exact."""

    name = "daily_kpis"
    input_schema = project_staging_schema(
        "user_id", "event_name", "duration_sec", "revenue_usd", "event_date"
    )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = PLAYER_DAYS.names[:2]
        metric_cols = PLAYER_DAYS.names[2:-1]
        player_days = self.keyed_table(
            "player_days", PLAYER_DAYS, key_cols, "event_date"
        )
        mart = self.table("mart", schemas.DAILY_KPIS)
        player_days = with_summary_refresh(
            player_days, mart, "event_date", kpis.kpis_from_player_days
        )
        with cached(kpis.player_totals(batch)) as batch_totals:
            increment_totals(player_days, batch_totals, metric_cols, batch_id)

    def result(self) -> DataFrame:
        return self.table("mart", schemas.DAILY_KPIS).read()


class CorrectedRevenue(MicroBatchJob):
    """Maintains daily revenue, restating it when a later version changes an event's amount, country or date."""

    name = "corrected_revenue"
    input_schema = schemas.EVENT_FEED

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Store non-revenue events too, with a null event_name, because an older version may still arrive.
        revenue_event_name = F.when(
            is_complete() & ev.has_event_name(ev.PURCHASE, ev.AD), F.col("event_name")
        )
        cleaned = clean_values(
            batch.withColumn("version", F.col("updated_at"))
        ).withColumn("event_name", revenue_event_name)
        versions = self.keyed_table(
            "versions", COUNTED_VERSIONS, ["event_id"], "event_date", rows_move=True
        )
        versions = with_summary_refresh(
            versions, self.table("totals", DAILY_REVENUE), "event_date", self._totals
        )
        order_cols = ["version", "feed_offset"]
        merge_upsert(
            versions,
            dedup_latest(conform_to_schema(cleaned, COUNTED_VERSIONS), order_cols),
            order_cols,
        )

    @staticmethod
    def _totals(versions: DataFrame) -> DataFrame:
        return (
            versions.filter(F.col("event_name").isNotNull())
            .groupBy("event_date", "country", "event_name")
            .agg(
                F.count("*").alias("events"), sum_money("revenue_usd").alias("revenue")
            )
        )

    def result(self) -> DataFrame:
        return self.table("totals", DAILY_REVENUE).read()


class LiveActivity(MicroBatchJob):
    """Aggregates events, sessions, purchases and revenue per platform in 1-hour windows sliding every 15 minutes.

    There are only 96 windows per day and platform, so they all fit in Spark's state store. Each state
    partition writes a file per micro-batch, so the partition count stays low regardless of cluster size.
    """

    name = "live_activity"
    input_schema = project_staging_schema(
        "event_name", "event_ts", "platform", "revenue_usd"
    )
    state_partitions = 4

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        # There is no per-query option for state partitions; a query copies the session config at startup.
        with setting(
            stream.sparkSession, "spark.sql.shuffle.partitions", self.state_partitions
        ):
            return super().start(stream, every)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        windows = (
            stream.groupBy(F.window("event_ts", "60 minutes", "15 minutes"), "platform")
            .agg(
                F.count("*").alias("events"),
                F.count_if(ev.has_event_name(ev.SESSION_START)).alias("sessions"),
                F.count_if(ev.has_event_name(ev.PURCHASE)).alias("purchases"),
                sum_money(ev.revenue()).alias("revenue_usd"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        return (
            super().writer(windows.select(ACTIVITY_WINDOWS.names)).outputMode("update")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._windows().merge(batch)

    def result(self) -> DataFrame:
        return self._windows().read()

    def _windows(self) -> KeyedTable:
        return self.keyed_table(
            "windows", ACTIVITY_WINDOWS, ["window_start", "platform"], "window_start"
        )
