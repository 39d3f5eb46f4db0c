"""Streaming churn metrics and lapse alerts, backed by one row per player holding their active dates.

Set union is idempotent and order-independent, so these jobs do not need to detect replayed
micro-batches. Players are bucketed by ID, so rows never move between partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from playtally import schemas
from playtally.operators import churn, players
from playtally.schemas import BOOLEAN, DATE, TEXT
from playtally.sources.keyed import KeyedTable, target_col
from playtally.sources.tables import Table
from playtally.streaming.job import MicroBatchJob, project_staging_schema

PLAYERS = schemas.schema(
    user_id=TEXT, registered=BOOLEAN, install_date=DATE, active_dates=ArrayType(DATE)
)
ALERT = schemas.schema(last_active_date=DATE, alert_date=DATE, returned_date=DATE)
PLAYER_ALERTS = schemas.schema(
    user_id=TEXT, active_dates=ArrayType(DATE), alerts=ArrayType(ALERT)
)


def _union_active_dates() -> Column:
    return F.array_union(target_col("active_dates"), "active_dates")


class _PlayerJob(MicroBatchJob):
    """Base class for jobs that treat the latest event date seen as the current date."""

    input_schema = project_staging_schema("user_id", "event_name", "event_date")

    def _advance_today(self, batch: DataFrame) -> None:
        new_max_date = batch.agg(F.max("event_date").alias("event_date")).dropna()
        new_max_date = new_max_date.filter(
            F.coalesce(F.col("event_date") > self._today(), F.lit(True))
        )
        if not new_max_date.isEmpty():
            self._dates_reached().append(new_max_date)

    def _today(self) -> Column:
        return players.latest_date(self._dates_reached().read())

    def _dates_reached(self) -> Table:
        return self.table("dates_reached", project_staging_schema("event_date"))


class LiveChurn(_PlayerJob):
    """Updates the churn mart as cohorts mature and late registrations move players between cohorts."""

    name = "cohort_churn"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        player_table = self.keyed_table("players", PLAYERS, ["user_id"])
        update_exprs = {
            "registered": F.col("registered") | target_col("registered"),
            "install_date": F.least("install_date", target_col("install_date")),
            "active_dates": _union_active_dates(),
        }
        player_table.merge(churn.cohort_members(batch), updates=update_exprs)
        self._advance_today(batch)
        counts = churn.cohort_counts(player_table.read())
        self.table("mart", schemas.CHURN_DAILY).replace(
            churn.with_churn_rates(counts, self._today())
        )

    def result(self) -> DataFrame:
        return self.table("mart", schemas.CHURN_DAILY).read()


class LapseAlerts(_PlayerJob):
    """Raises an alert when a player is inactive for a week of event time, and records their return date.

    The alert following a player's last session is precomputed and becomes visible once event time
    reaches the alert date. A late session that closes an inactivity gap retracts its alert.
    """

    name = "lapse_alerts"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        activity = (
            players.filter_dated_session_starts(batch)
            .groupBy("user_id")
            .agg(players.active_dates())
        )
        self._records().merge(
            activity.withColumn(
                "alerts", churn.find_inactivity_gaps(F.col("active_dates"))
            ),
            updates={
                "active_dates": _union_active_dates(),
                "alerts": churn.find_inactivity_gaps(_union_active_dates()),
            },
        )
        self._advance_today(batch)

    def result(self) -> DataFrame:
        return (
            self._records()
            .read()
            .select("user_id", F.inline("alerts"))
            .filter(F.col("alert_date") <= self._today())
        )

    def _records(self) -> KeyedTable:
        return self.keyed_table("players", PLAYER_ALERTS, ["user_id"])
