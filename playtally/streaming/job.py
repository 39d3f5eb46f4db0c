"""Base classes for streaming jobs, covering query startup and job-scoped tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.jobs.warehouse import Warehouse
from playtally.sources.keyed import KeyedTable
from playtally.sources.tables import Table


def project_staging_schema(*columns: str) -> StructType:
    """Return the staging schema restricted to ``columns``."""
    return StructType([schemas.STAGED_EVENTS[name] for name in columns])


class StreamJob(ABC):
    """Base class for jobs that update ``warehouse`` tables from a stream matching ``input_schema``."""

    name: ClassVar[str]
    input_schema: ClassVar[StructType]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Runs indefinitely if ``every`` is a trigger interval such as "1 minute". Otherwise, processes
        all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream.select(self.input_schema.names)).trigger(**trigger)
        return writer.option(
            "checkpointLocation", self.warehouse.checkpoint_path(self.name)
        ).start()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer for this job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""


class MicroBatchJob(StreamJob):
    """Base class for jobs that apply each micro-batch to stored tables using ``foreachBatch``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply)

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Spark replays an uncommitted batch after a restart."""

    def table(self, name: str, schema: StructType) -> Table:
        """Return a job-scoped table for small datasets."""
        return self.warehouse.table(f"live/{self.name}/{name}", schema)

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        date_expr: str = "NULL",
        **options,
    ) -> KeyedTable:
        """Return a large job-scoped table, partitioned by the date of ``date_expr`` (SQL) and bucketed by key."""
        return self.warehouse.keyed_table(
            f"live/{self.name}/{name}", schema, key, F.expr(date_expr), **options
        )
