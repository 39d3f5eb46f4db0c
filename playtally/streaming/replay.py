"""Replay historical data through a streaming job."""

import math

from pyspark.sql import DataFrame

from playtally.runtime import new_scratch_path
from playtally.sources.topic import read_parquet_stream
from playtally.streaming.job import StreamJob

# Spark triggers the first micro-batch immediately, so this interval runs exactly one batch.
_IDLE_TRIGGER_INTERVAL = "36500 days"
_ROWS_PER_PART = 20_000


def replay(job: StreamJob, path: str) -> DataFrame:
    """Stream the historical Parquet data at ``path`` through a new ``job`` and return its output.

    The job is stopped after half of the files and resumed from its checkpoint, so a replay also
    verifies restart recovery. A stream can only stop at file boundaries, so single-file input is
    first split into multiple files.
    """
    spark = job.warehouse.spark
    history = spark.read.schema(job.input_schema).parquet(path)
    file_count = len(history.inputFiles())
    if file_count < 2:
        path = new_scratch_path(spark, "replay")
        row_count = history.count()
        file_count = max(
            2,
            min(row_count // _ROWS_PER_PART, 2 * spark.sparkContext.defaultParallelism),
        )
        history.write.option(
            "maxRecordsPerFile", math.ceil(row_count / file_count)
        ).parquet(path)
    stream = read_parquet_stream(
        spark, path, job.input_schema, batch_files=math.ceil(file_count / 2)
    )

    first_run = job.start(stream, every=_IDLE_TRIGGER_INTERVAL)
    try:
        while first_run.lastProgress is None and not first_run.awaitTermination(0.05):
            continue
    finally:
        first_run.stop()
    job.start(read_parquet_stream(spark, path, job.input_schema)).awaitTermination()
    return job.result()
