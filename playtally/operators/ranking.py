"""Exact running totals and medians for data too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values are grouped into log-scale buckets about 0.1% wide. 90,000 buckets cover all 64-bit integers.
_BUCKETS_PER_LOG_UNIT = 1024


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    measures: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``running_<measure>``, ordered by ``order_col``, and ``total_<measure>`` within each group of ``keys``.

    ``df`` must have one row per non-null combination of ``keys`` and the numeric ``order_col``. Narrow
    buckets of values are summed in parallel, and only the bucket totals are processed by a single task.
    """
    direction = F.desc if descending else F.asc
    order_value = F.col(order_col).cast("double")
    bucketed = df.withColumn(
        "band",
        F.floor(
            F.signum(order_value) * F.log1p(F.abs(order_value)) * _BUCKETS_PER_LOG_UNIT
        ),
    )

    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        bucketed.groupBy(*keys, "band")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            "band",
            *(
                (
                    F.sum(m).over(group_window.orderBy(direction("band"))) - F.col(m)
                ).alias(f"before_{m}")
                for m in measures
            ),
            *(F.sum(m).over(group_window).alias(f"total_{m}") for m in measures),
        )
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy(direction(order_col))
    return (
        bucketed.join(bucket_offsets, [*keys, "band"])
        .withColumns(
            {
                f"running_{m}": F.col(f"before_{m}") + F.sum(m).over(bucket_window)
                for m in measures
            }
        )
        .drop("band", *(f"before_{m}" for m in measures))
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the count (``size``) and exact ``median`` of non-null ``value_col`` values per group of ``keys``.

    This avoids Spark's built-in ``median``, which holds all of a group's distinct values in one task's memory.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("rows"))
    )
    running_count = F.col("running_rows")
    total_count = F.col("total_rows")
    return (
        add_running_totals(value_counts, keys, value_col, ["rows"])
        .filter(
            (running_count * 2 >= total_count)
            & ((running_count - F.col("rows")) * 2 <= total_count)
        )
        .groupBy(*keys)
        .agg(F.max(total_count).alias("size"), F.avg(value_col).alias("median"))
    )
