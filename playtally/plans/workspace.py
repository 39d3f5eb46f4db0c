"""Scratch warehouse for the tables that snapshot queries write."""

from pyspark.sql import SparkSession

from playtally.jobs.warehouse import Warehouse
from playtally.plans import inputs
from playtally.runtime import new_scratch_path


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    raw: bool = False,
    staging: bool = False,
    watermarks: bool = False
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, seeding the selected tables from the snapshot."""
    return Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        base_raw=inputs.raw_events(spark, data_dir) if raw else None,
        base_staging=inputs.staged_events(spark, data_dir) if staging else None,
        base_marks=inputs.load_state(spark, data_dir) if watermarks else None,
    )
