"""Streaming sources: a Kafka topic or a directory of incoming Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.functions.times import from_epoch_ms
from playtally.sources import files

_PARTITION_BITS = 16
# By default, Spark ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_kafka_stream(
    spark: SparkSession,
    brokers: str,
    topic: str,
    max_offsets_per_trigger: int = 50_000_000,
) -> DataFrame:
    """Read a Kafka topic as a stream of messages. Requires the Spark Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": max_offsets_per_trigger,
    }
    return kafka_records_to_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Kafka offsets are per partition, so ``msg_offset`` encodes the partition in its low bits. It is unique
    across the topic and increases within a partition. All of a player's messages share one partition.
    """
    return records.select(
        (F.col("offset") * 2**_PARTITION_BITS + F.col("partition")).alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        from_epoch_ms(F.unix_millis("timestamp")).alias("received_at"),
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path``, reading at most ``batch_files`` per micro-batch.

    The path may also be a single file or not exist yet. Spark only accepts such paths as glob patterns.
    """
    if not files.is_directory(spark, path):
        parent, separator, name = path.rstrip("/").rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    options = {"maxFilesPerTrigger": batch_files} if batch_files else {}
    return (
        spark.readStream.schema(schema)
        .options(**options, maxFileAge=_MAX_FILE_AGE)
        .parquet(path)
    )
