"""Persisted high watermarks for incremental loaders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.sources import files


def get_watermark(
    state_df: DataFrame, loader: str, default: int | None = 0
) -> int | None:
    """Look up the watermark for ``loader`` in a DataFrame of ``asset_key`` and a watermark column."""
    row = state_df.filter(F.col("asset_key") == loader).drop("asset_key").first()
    return row[0] if row else default


class LoadState:
    """Track each loader's progress in a Parquet table of ``asset_key`` and a watermark column.

    A loader overwrites only its own partition, so loaders on different schedules never conflict.
    ``base``, if given, holds the initial watermarks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: DataFrame | None = None,
        schema: StructType = schemas.LOAD_STATE,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._base = base

    def mark(self, loader: str, default: int | None = 0) -> int | None:
        """Return the watermark for ``loader``, or ``default`` if it has never loaded anything."""
        loader_rows = self._rows().filter(F.col("asset_key") == loader).collect()
        return max((watermark for _, watermark in loader_rows), default=default)

    def advance(self, loader: str, new_watermark: int | None) -> None:
        """Advance the watermark for ``loader``. None (from an empty load) and lower values are ignored."""
        if new_watermark is not None and new_watermark > self.mark(
            loader, default=new_watermark - 1
        ):
            state_df = self.spark.range(1, numPartitions=1).select(
                F.lit(loader), F.lit(new_watermark).cast("long")
            )
            writer = (
                state_df.toDF(*self.schema.names)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "DYNAMIC")
            )
            writer.partitionBy("asset_key").parquet(self.path)

    def read(self) -> DataFrame:
        """Return one row per loader with its current watermark."""
        return self._rows().groupBy("asset_key").max().toDF(*self.schema.names)

    def _rows(self) -> DataFrame:
        stored_df = files.read_or_empty(self.spark, self.path, self.schema).select(
            self.schema.names
        )
        return stored_df if self._base is None else stored_df.unionByName(self._base)
