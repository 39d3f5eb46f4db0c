"""Headline metrics: the latest value of a series and its period-over-period change."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.arithmetic import zero_if_null


def period_delta(
    mart: DataFrame,
    period_col: str,
    metrics: Mapping[str, Column],
    without_delta: Collection[str] = (),
) -> DataFrame:
    """Return one row per metric with its latest ``value`` and the ``delta_pct`` from the previous value.

    ``mart`` has one row per ``period_col`` value, such as a day. Null periods and null values are skipped,
    so the previous value may not be from the adjacent period. ``value`` defaults to 0, and
    ``delta_pct`` is null if the previous value is missing or zero.
    """

    def collect_latest_two(name: str, value: Column) -> Column:
        point = F.when(
            value.isNotNull(), F.struct(period_col, value.cast("double").alias("value"))
        )
        newest_first = F.sort_array(F.collect_list(point), asc=False)
        return F.struct(
            F.lit(name).alias("metric"),
            F.slice(newest_first, 1, 2)["value"].alias("values"),
        )

    latest = F.get("values", 0)
    previous = F.get("values", 1)
    delta_pct = F.try_divide(100 * (latest - previous), F.abs(previous))
    return (
        mart.filter(F.col(period_col).isNotNull())
        .agg(
            F.array(
                *(collect_latest_two(name, column) for name, column in metrics.items())
            ).alias("series")
        )
        .select(F.inline("series"))
        .select(
            "metric",
            zero_if_null(latest).alias("value"),
            F.when(~F.col("metric").isin(list(without_delta)), delta_pct).alias(
                "delta_pct"
            ),
        )
    )
