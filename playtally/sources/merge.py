"""Idempotent incremental write operations used by the jobs."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.sources.keyed import Day, KeyedTable, target_col, is_in_dates
from playtally.sources.tables import Table, conform_to_schema

Summarize = Callable[[DataFrame], DataFrame]


def merge_upsert(
    table: KeyedTable, source_df: DataFrame, version_cols: Sequence[str]
) -> None:
    """Insert new keys and update matched rows unless the target row has a higher version.

    ``source_df`` must have one row per key. ``version_cols`` are compared in order, with nulls
    lowest, and the source row wins ties.
    """
    target_version = F.struct(*(target_col(name).alias(name) for name in version_cols))
    table.merge(source_df, update_if=F.struct(*version_cols) >= target_version)


def insert_missing_rows(table: KeyedTable, source_df: DataFrame) -> None:
    """Deduplicate ``source_df`` by key and insert new keys only. Rows sharing a key are assumed identical."""
    if not source_df.isEmpty():
        table.merge(
            conform_to_schema(source_df, table.schema).dropDuplicates(table.key),
            update_if=False,
        )


def is_batch_unapplied(stored_batch_id: Column, batch_id: int) -> Column:
    """Test whether a row predates this micro-batch. A later stored batch ID means a lost checkpoint and raises."""
    checkpoint_error = F.raise_error(
        F.lit(
            f"the table holds a later micro-batch, but the checkpoint is only at {batch_id}"
        )
    )
    return F.when(stored_batch_id > batch_id, checkpoint_error).otherwise(
        stored_batch_id < batch_id
    )


def increment_totals(
    table: KeyedTable, totals_df: DataFrame, columns: Sequence[str], batch_id: int
) -> None:
    """Add the ``columns`` of a micro-batch's ``totals_df`` to the stored totals, ignoring nulls.

    Each row records the last ``batch_id`` applied to it, so a replayed micro-batch is not double-counted.
    """
    sum_exprs = {
        name: F.coalesce(F.col(name) + target_col(name), name, target_col(name))
        for name in columns
    }
    table.merge(
        totals_df.withColumn("batch_id", F.lit(batch_id)),
        is_batch_unapplied(target_col("batch_id"), batch_id),
        sum_exprs,
    )


def refresh_daily_summary(
    summary: Table,
    date_col: str,
    source: KeyedTable,
    summarize: Summarize,
    days: Collection[Day],
) -> None:
    """Recompute ``days`` of a daily ``summary`` from ``source``, or build it in full if it does not exist."""
    if not summary.exists():
        summary.replace(summarize(source.read()))
    elif days:
        unchanged_df = summary.read().filter(
            ~is_in_dates(F.col(date_col).cast("date"), days)
        )
        summary.replace(
            unchanged_df.union(
                conform_to_schema(summarize(source.read_days(days)), summary.schema)
            ).hint("rebalance")
        )


def with_summary_refresh(
    source: KeyedTable, summary: Table, date_col: str, summarize: Summarize
) -> KeyedTable:
    """Return a copy of ``source`` that refreshes the affected days of ``summary`` after each merge."""
    return replace(
        source,
        follow=lambda changes: refresh_daily_summary(
            summary, date_col, source, summarize, changes.days
        ),
    )
