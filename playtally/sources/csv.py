"""RFC 4180 CSV exports that spreadsheets and other tools can read without data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.sources import files

# Spark's defaults would escape quotes with a backslash, trim fields and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, export_dir: str, name: str) -> str | None:
    """Write ``df`` as CSV to ``export_dir/name``, overwriting any previous export, and return the path.

    Nulls and empty strings both become empty fields. An empty ``df`` leaves no CSV files and returns None.
    """
    path = f"{export_dir}/{name}"
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS)
    if not df.isEmpty():
        writer.csv(path)
        return path
    if files.exists(df.sparkSession, path):
        # Unlike a plain write, a partitioned write clears the old export without creating an empty file.
        writer.option("partitionOverwriteMode", "STATIC").partitionBy(
            df.columns[0]
        ).csv(path)
    return None


def read_export(
    spark: SparkSession, export_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read ``export_dir/name``, or return an empty DataFrame if it is missing. Empty fields are read as null."""
    if not files.exists(spark, f"{export_dir}/{name}"):
        return files.empty(spark, schema)
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .csv(f"{export_dir}/{name}")
    )
