"""Streaming jobs for visit sessionization and session duration measurement."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally import schemas
from playtally.operators import sessions
from playtally.runtime import cached
from playtally.schemas import DATE, DOUBLE, INT, LONG, MONEY_TOTAL, TEXT, UTC_TIME
from playtally.sources.keyed import KeyedTable, target_col, is_in_dates
from playtally.sources.merge import insert_missing_rows, is_batch_unapplied
from playtally.streaming.job import MicroBatchJob, project_staging_schema

VISITS = schemas.schema(
    user_id=TEXT,
    visit_start=UTC_TIME,
    visit_end=UTC_TIME,
    events=LONG,
    revenue_usd=MONEY_TOTAL,
    filed_under=DATE,
    batch_id=LONG,
)
SESSION_PAIRS = schemas.schema(
    start_event_id=TEXT,
    session_id=TEXT,
    user_id=TEXT,
    end_event_id=TEXT,
    reported_sec=INT,
    measured_sec=DOUBLE,
    started_at=UTC_TIME,
)


def _expand_dates(dates: Iterable[date], before: int, after: int) -> set[date]:
    return {
        day + timedelta(days=offset)
        for day in dates
        for offset in range(-before, after + 1)
    }


class PlayVisits(MicroBatchJob):
    """Sessionizes each player's events into visits, splitting on gaps longer than 30 minutes.

    A late event can change a visit's start or merge two visits; the superseded row is kept as a tombstone
    with 0 events. Visits are partitioned by start date, so a micro-batch only reads neighbouring dates.
    The few visits longer than a day, such as those of a shared guest ID, go in the null-date partition.
    """

    name = "play_visits"
    input_schema = project_staging_schema(
        "user_id", "event_name", "event_ts", "revenue_usd"
    )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        visits = self._visits()
        visits.finish()
        batch_dates = visits.days_of(
            batch.select(F.col("event_ts").alias("filed_under")).dropna()
        )
        candidates = visits.read_days(
            _expand_dates(batch_dates, before=2, after=1) | {None}
        ).filter("events > 0")
        if not candidates.filter(
            ~is_batch_unapplied(F.col("batch_id"), batch_id)
        ).isEmpty():
            return
        existing = candidates.drop("batch_id").join(
            batch.select("user_id").distinct(), "user_id", "left_semi"
        )
        merged = sessions.merge_visits(
            existing.drop("filed_under").unionByName(
                sessions.aggregate_partial_visits(batch)
            )
        )
        partition_date = F.when(
            F.expr("visit_end <= visit_start + INTERVAL 1 DAY"),
            F.col("visit_start").cast("date"),
        )
        updates = (
            merged.withColumn("filed_under", partition_date)
            .unionByName(
                existing.select(*visits.key, F.lit(0).alias("events")),
                allowMissingColumns=True,
            )
            .groupBy(visits.key)
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("visit_end", "events", "revenue_usd")
                )
            )
            .withColumn("batch_id", F.lit(batch_id))
        )
        with cached(updates):
            visits.merge(updates, update_if=F.col("events") != target_col("events"))

    def result(self) -> DataFrame:
        visits = (
            self._visits().read().filter("events > 0").drop("filed_under", "batch_id")
        )
        return visits.withColumn("revenue_usd", F.col("revenue_usd").cast("double"))

    def _visits(self) -> KeyedTable:
        return self.keyed_table(
            "visits", VISITS, ["user_id", "visit_start", "filed_under"], "filed_under"
        )


class SessionPairing(MicroBatchJob):
    """Pairs session start and end events to measure durations and find unclosed sessions."""

    name = "session_pairing"
    input_schema = project_staging_schema(
        "event_id", "session_id", "user_id", "event_name", "event_ts", "duration_sec"
    )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        boundaries = self.keyed_table(
            "boundaries", self.input_schema, ["event_id"], "event_ts"
        )
        pairs = self._pairs()
        new_boundaries = sessions.get_session_boundaries(batch)
        insert_missing_rows(boundaries, new_boundaries)
        # An end event falls within a day of its start, so it can affect starts on the same or previous date.
        affected_dates = _expand_dates(
            boundaries.days_of(new_boundaries), before=1, after=0
        )
        candidates = boundaries.read_days(
            _expand_dates(affected_dates, before=0, after=1)
        )
        affected = candidates.join(
            new_boundaries.select("session_id").distinct(), "session_id", "left_semi"
        )
        with cached(affected), cached(
            sessions.pair_session_boundaries(affected).filter(
                is_in_dates(pairs.day, affected_dates)
            )
        ) as paired:
            pairs.merge(paired)

    def result(self) -> DataFrame:
        return self._pairs().read().drop("started_at")

    def _pairs(self) -> KeyedTable:
        return self.keyed_table(
            "pairs", SESSION_PAIRS, ["start_event_id"], "started_at"
        )
