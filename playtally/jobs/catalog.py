"""Register warehouse tables in the Spark catalog for SQL access."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import schemas
from playtally.jobs.marts import MARTS, mart_table, rebuild_marts
from playtally.jobs.warehouse import RAW_LOADER, Warehouse
from playtally.sources import files

TABLE_SCHEMAS = {
    "raw.game_events": schemas.RAW_EVENTS,
    "staging.game_events": schemas.STAGED_EVENTS,
    "meta.load_state": schemas.LOAD_STATE,
    **{f"marts.{name}": mart.schema for name, mart in MARTS.items()},
}


def register_tables(warehouse: Warehouse) -> None:
    """Create any missing tables and register all tables in the session catalog.

    Each is registered as a view over its directory, so queries return current data after every load
    without a partition repair.
    """
    spark = warehouse.spark
    state = warehouse.load_state()
    event_tables = [warehouse.raw(), warehouse.staging()]
    for table in event_tables:
        table.create()
    if not files.exists(spark, state.path):
        files.empty(spark, state.schema).drop("asset_key").write.parquet(
            f"{state.path}/asset_key={RAW_LOADER}"
        )
    rebuild_marts(
        warehouse, [name for name in MARTS if not mart_table(warehouse, name).exists()]
    )

    tables = [*event_tables, state, *(mart_table(warehouse, name) for name in MARTS)]
    for (name, schema), table in zip(TABLE_SCHEMAS.items(), tables, strict=True):
        columns = ", ".join(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.partition('.')[0]}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{table.path.replace('`', '``')}`"
        )


def profile_tables(spark: SparkSession) -> DataFrame:
    """Return row and null counts for each column of each registered table, queried through the catalog."""

    def profile_table(name: str) -> DataFrame:
        count_exprs = (
            f"struct('{column}' AS column_name, count(*) AS row_count, count_if(`{column}` IS NULL) AS null_count)"
            for column in TABLE_SCHEMAS[name].names
        )
        counts_df = spark.sql(
            f"SELECT array({', '.join(count_exprs)}) AS counts FROM {name}"
        )
        return counts_df.select(F.lit(name).alias("table_name"), F.inline("counts"))

    return reduce(DataFrame.union, map(profile_table, TABLE_SCHEMAS))
