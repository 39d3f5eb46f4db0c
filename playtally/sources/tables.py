"""Plain Parquet tables that support full overwrite and append."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.runtime import new_scratch_path
from playtally.sources import files


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in schema)
    )


class Table:
    """A table stored as a directory of Parquet files, such as a mart."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        """Return whether the table has been fully written, based on its ``_SUCCESS`` marker."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame with its schema if it does not exist."""
        reader = self.spark.read.schema(self.schema)
        return (
            reader.parquet(self.path)
            if self.exists()
            else files.empty(self.spark, self.schema)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``.

        Existing rows are kept until ``df`` is materialized, so ``df`` may read from this table, and a
        failure while computing it leaves the table unchanged.
        """
        df = conform_to_schema(df, self.schema)
        if not self.exists():
            df.write.mode("overwrite").parquet(self.path)
            return
        scratch_dir = new_scratch_path(self.spark, "replacement")
        df.write.parquet(scratch_dir)
        self.spark.read.schema(self.schema).parquet(scratch_dir).write.mode(
            "overwrite"
        ).parquet(self.path)
        files.remove_scratch(self.spark, scratch_dir)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        conform_to_schema(df, self.schema).write.mode("append").parquet(self.path)
