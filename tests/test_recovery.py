"""Test that multi-step jobs return the same results after losing an executor's cached blocks and shuffle files."""

import pytest
from pyspark.sql import DataFrameWriter

from playtally.plans.catalogue import QUERIES
from tests.comparing import assert_rows


def simulate_executor_loss(spark) -> None:
    """Drop the only executor's shuffle outputs and cached blocks, as Spark does when an executor fails."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["linked_accounts", "skill_and_difficulty_ratings", "stream_live_activity"]
)
def test_query_recovers_from_executor_loss_before_each_write_and_final_read(
    spark, data_root, monkeypatch, name
):
    data_dir = str(data_root / "sf0.001")
    original_write = DataFrameWriter.parquet
    expected = QUERIES[name].run(spark, data_dir).collect()

    def write_after_executor_loss(writer, *args, **kwargs):
        simulate_executor_loss(spark)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    result_df = QUERIES[name].run(spark, data_dir)
    simulate_executor_loss(spark)
    assert_rows(result_df, expected)
