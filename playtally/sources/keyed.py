"""MERGE for plain partitioned Parquet tables, implemented with dynamic partition overwrite.

Any Parquet reader sees the current rows. A merge finds the affected partitions, stages their new
contents in a scratch directory next to the table, and overwrites them from there. The overwrite is
not atomic, so the scratch copy is kept until it succeeds, and the next merge completes an interrupted
one. Only one writer per table is supported at a time.

Target rows are prefiltered by key hash, so only rows that may change are joined on the full key.
"""

import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import KW_ONLY, dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.runtime import cached
from playtally.session import setting
from playtally.sources import files
from playtally.sources.tables import conform_to_schema

Day = date | None
Partition = tuple[Day, int]
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_BROADCAST_HASHES = 2_000_000
_SMALL_FILE_BYTES = 1 << 19
_SPLIT_BYTES = 16 << 20
_ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_FILE = 5_000
# Random hex IDs make up most of a row. Zstandard halves their size, which Snappy cannot.
_CODEC = "zstd"


def date_array(days: Collection[Day]) -> Column:
    """Build a date array from a single literal, avoiding a JVM call for each of ``days``."""
    return F.split(F.lit(" ".join(map(str, days))), " ").try_cast("array<date>")


def is_in_dates(day: Column, days: Collection[Day]) -> Column:
    """Test whether ``day`` is in ``days``, where None matches a null date. Never evaluates to null."""
    dates = sorted(value for value in days if value)
    matches_null = day.isNull() if None in days else F.lit(False)
    if not dates:
        return matches_null
    # The range filter is redundant, but unlike array_contains it is pushed down to the Parquet reader.
    return matches_null | (
        day.isNotNull()
        & day.between(dates[0], dates[-1])
        & F.array_contains(date_array(dates), day)
    )


def target_col(column: str) -> Column:
    """Reference ``column`` of the target row in a merge condition or update expression."""
    return F.col("old")[column]


class MergeChanges(NamedTuple):
    """A merge's change set: ``rows`` of ``old`` (null for inserts) and ``new``, affected ``days`` and scratch path."""

    rows: DataFrame
    days: set[Day]
    scratch: str


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table with one row per ``key``, partitioned by the date expression ``day`` and by ``bucket``.

    Inserted and updated rows are hashed by key into ``buckets``, so a correction rewrites only part of
    a day. Lookups search all buckets, so the bucket count can be increased as the table grows.
    Set ``rows_move`` if an update can change a row's day; keys are then looked up across all days.
    ``base`` holds the initial rows, which the first merge copies. ``sort_by`` sets each file's sort order.

    ``check`` validates the merged partitions before they are written and may raise. ``follow`` receives
    the changes after the write, and is called again on recovery if the job stops before it returns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    day: Column
    _: KW_ONLY
    day_name: str = "day"
    buckets: int = 1
    rows_move: bool = False
    base: DataFrame | None = None
    sort_by: Sequence[str] = ()
    check: Callable[[DataFrame], None] | None = None
    follow: Callable[[MergeChanges], None] | None = None

    def read(self) -> DataFrame:
        """Read the table. Before the first write, return ``base`` or an empty DataFrame with the table's schema."""
        return self._stored().select(self.schema.names)

    def read_days(self, days: Collection[Day]) -> DataFrame:
        """Read the rows for ``days``, pruning all other partitions."""
        return (
            self._stored()
            .filter(is_in_dates(F.col(self.day_name), days))
            .select(self.schema.names)
        )

    def read_from(self, start_date: date) -> DataFrame:
        """Read the rows dated on or after ``start_date``, plus those with a null date."""
        day = F.col(self.day_name)
        return (
            self._stored()
            .filter(day.isNull() | (day >= start_date))
            .select(self.schema.names)
        )

    def days_of(self, df: DataFrame) -> set[Day]:
        """Return the distinct partition dates in ``df``. At one row per date, they are safe to collect."""
        return {day for (day,) in df.select(self.day).distinct().collect()}

    def create(self) -> None:
        """Create the table if it does not exist, so that readers can open it without supplying a schema."""
        self.merge(files.empty(self.spark, self.schema))
        if not files.glob_paths(self.spark, f"{self.path}/{self.day_name}=*"):
            self._empty((None, 0))

    def require_settled(self) -> None:
        """Raise if a merge is in progress or was interrupted, since partitions may then be inconsistent."""
        if self._unfinished():
            raise RuntimeError(
                f"a merge into {self.path} has not finished; wait for its job or run that again"
            )

    def merge(
        self,
        source_df: DataFrame,
        update_if: Column | bool = True,
        updates: Mapping[str, Column] | None = None,
    ) -> None:
        """Upsert ``source_df``: insert new keys and update matched rows that satisfy ``update_if``.

        ``source_df`` must be deterministic and have one row per key. An update takes the source values,
        except in the columns that ``updates`` overrides. Both ``updates`` and ``update_if`` can reference
        the target row with ``target_col``. A replay that changes no rows rewrites no partitions.
        """
        self.finish()
        scratch_dir = f"{self.path}.merging/{uuid.uuid4().hex}"
        try:
            affected_partitions = self._prepare(
                scratch_dir,
                conform_to_schema(source_df, self.schema),
                update_if,
                updates or {},
            )
        except Exception:
            files.remove_scratch(self.spark, scratch_dir)
            raise
        if affected_partitions is not None:
            files.touch(self.spark, f"{scratch_dir}/_READY")
            self._overwrite(scratch_dir, affected_partitions)
            files.remove_scratch(self.spark, f"{scratch_dir}/_READY")
        files.remove_scratch(self.spark, scratch_dir)

    def finish(self) -> None:
        """Complete interrupted merges. Earlier runs own the scratch directories, so mark rather than delete them."""
        for scratch_dir in self._unfinished():
            self._overwrite(scratch_dir, self._touched(scratch_dir))
            files.touch(self.spark, f"{scratch_dir}/_FINISHED")

    def _prepare(
        self,
        scratch_dir: str,
        source_df: DataFrame,
        update_if: Column | bool,
        updates: Mapping[str, Column],
    ) -> set[Partition] | None:
        """Stage the changes and merged rows. Return the affected partitions, or None if there is nothing to write."""
        table_exists = files.exists(self.spark, self.path)
        target_df = self._stored()
        matched_df, match_count = self._matches(
            scratch_dir, target_df, source_df, table_exists
        )
        old_df = matched_df.select(self._key(), F.struct("*").alias("old"))
        is_insert = F.col("old").isNull()
        update_exprs = {
            name: F.when(is_insert, F.col(name))
            .otherwise(expr)
            .cast(self.schema[name].dataType)
            for name, expr in updates.items()
        }
        is_changed = F.struct(*self.schema.names) != F.struct(
            *(f"old.{name}" for name in self.schema.names)
        )
        upserts_df = (
            source_df.select("*", self._key())
            .join(old_df, "_key", "left")
            .filter(is_insert | update_if)
        )
        changed_rows_df = self._placed(
            upserts_df.withColumns(update_exprs).filter(is_insert | is_changed)
        )
        self._save(
            changed_rows_df.select("old", F.struct(*target_df.columns).alias("new")),
            scratch_dir,
            "changes",
        )

        affected_partitions = self._touched(scratch_dir)
        if not affected_partitions and (table_exists or self.base is None):
            return None
        changes_df = self._changes(scratch_dir)
        needs_rewrite = (
            self._is_in(affected_partitions) if table_exists else F.lit(True)
        )
        updated_df = changes_df.filter(~is_insert).select("new.*")
        merged_df = self._without_keys_of(
            matched_df.filter(needs_rewrite), updated_df
        ).union(changes_df.select("new.*"))

        def get_unmatched_rows(condition: Column) -> DataFrame:
            df = target_df.filter(needs_rewrite & condition)
            return self._by_hash(
                df, matched_df.select(self._hash()), match_count, "left_anti"
            )

        in_large_file = (
            F.col("_metadata.file_size") > _SMALL_FILE_BYTES
            if table_exists
            else F.lit(False)
        )
        self._save(
            get_unmatched_rows(~in_large_file).union(merged_df), scratch_dir, "rows"
        )
        if (
            table_exists
            and not target_df.filter(needs_rewrite & in_large_file).isEmpty()
        ):
            self._save(get_unmatched_rows(in_large_file), scratch_dir, "grouped")
        if self.check:
            self.check(self._merged(scratch_dir))
        return affected_partitions

    def _overwrite(self, scratch_dir: str, affected_partitions: set[Partition]) -> None:
        """Overwrite the affected partitions. Large inputs are read in small splits so each task can sort in memory."""
        row_counts = self._sizes(self._merged(scratch_dir))
        partition_cols = (self.day_name, "bucket")
        is_large = sum(row_counts.values()) > _ROWS_PER_TASK
        with (
            setting(self.spark, "spark.sql.files.maxPartitionBytes", _SPLIT_BYTES)
            if is_large
            else nullcontext()
        ):
            writer = (
                self._dealt(scratch_dir, row_counts)
                .sortWithinPartitions(*partition_cols, *self.sort_by)
                .write.partitionBy(*partition_cols)
            )
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "DYNAMIC"
            ).parquet(self.path, compression=_CODEC)
        for partition in affected_partitions - row_counts.keys():
            self._empty(partition)
        if self.follow:
            self.follow(
                MergeChanges(
                    self._changes(scratch_dir),
                    {day for day, _ in affected_partitions},
                    scratch_dir,
                )
            )

    def _dealt(
        self, scratch_dir: str, row_counts: Mapping[Partition, int]
    ) -> DataFrame:
        """Distribute the merged rows across write tasks.

        No shuffle is needed if a task can hold a file's worth of rows for each partition. With more partitions,
        rows from the table's large files are already clustered by partition, so only the rest are rebalanced.
        """
        total_rows = sum(row_counts.values())
        min_task_rows = max(len(row_counts), 1) * _MIN_ROWS_PER_FILE
        if min_task_rows > _ROWS_PER_TASK:
            return (
                self._saved(scratch_dir, "rows")
                .hint("rebalance", self.day_name, "bucket")
                .union(self._grouped(scratch_dir))
            )
        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(total_rows / min_task_rows),
        )
        return self._merged(scratch_dir).coalesce(
            max(1, parallelism, math.ceil(total_rows / _ROWS_PER_TASK))
        )

    def _empty(self, partition: Partition) -> None:
        """Truncate a partition by path, since dynamic overwrite skips partitions that receive no rows."""
        day, bucket = partition
        empty_df = files.empty(self.spark, self.schema).drop(self.day_name)
        empty_df.write.mode("overwrite").parquet(
            f"{self.path}/{self.day_name}={day or _NULL_PARTITION}/bucket={bucket}"
        )

    def _matches(
        self,
        scratch_dir: str,
        target_df: DataFrame,
        source_df: DataFrame,
        table_exists: bool,
    ) -> tuple[DataFrame, int]:
        """Stage the target rows whose key hash appears in ``source_df``, and return them with their count.

        The lookup scans only key columns. Full rows are read only from partitions that contain a match.
        """
        if table_exists and not self.rows_move:
            target_df = target_df.filter(
                is_in_dates(F.col(self.day_name), self.days_of(source_df))
            )
        target_hashes_df = target_df.select(self._hash(), self.day_name, "bucket")
        with cached(
            target_hashes_df.join(source_df.select(self._hash()), "_hash", "left_semi")
        ) as matched_hashes_df:
            partition_counts = self._sizes(matched_hashes_df)
            if not partition_counts:
                return files.empty(self.spark, self._layout()), 0
            match_count = sum(partition_counts.values())
            matched_df = self._by_hash(
                target_df.filter(self._is_in(partition_counts)),
                matched_hashes_df.select("_hash"),
                match_count,
                "left_semi",
            )
            self._save(matched_df, scratch_dir, "matched")
        return self._saved(scratch_dir, "matched"), match_count

    def _touched(self, scratch_dir: str) -> set[Partition]:
        """Return the partitions that hold the old or new version of a changed row."""
        versions_df = (
            self._changes(scratch_dir)
            .select(F.explode(F.array("old", "new")).alias("row"))
            .dropna()
        )
        return set(
            self._sizes(versions_df.select(f"row.{self.day_name}", "row.bucket"))
        )

    def _unfinished(self) -> list[str]:
        markers = files.glob_paths(self.spark, f"{self.path}.merging/*/_READY")
        ready_dirs = (marker.removesuffix("/_READY") for marker in markers)
        return [
            scratch_dir
            for scratch_dir in ready_dirs
            if not files.exists(self.spark, f"{scratch_dir}/_FINISHED")
        ]

    def _stored(self) -> DataFrame:
        """Read the table, including its partition columns."""
        if self.base is not None and not files.exists(self.spark, self.path):
            return self._placed(conform_to_schema(self.base, self.schema))
        return files.read_or_empty(self.spark, self.path, self._layout()).select(
            self._layout().names
        )

    def _changes(self, scratch_dir: str) -> DataFrame:
        change_schema = schemas.schema(old=self._layout(), new=self._layout())
        return self.spark.read.schema(change_schema).parquet(f"{scratch_dir}/changes")

    def _merged(self, scratch_dir: str) -> DataFrame:
        return self._saved(scratch_dir, "rows").union(self._grouped(scratch_dir))

    def _save(self, df: DataFrame, scratch_dir: str, name: str) -> None:
        df.write.option("parquet.block.size", _SPLIT_BYTES).parquet(
            f"{scratch_dir}/{name}", compression=_CODEC
        )

    def _saved(self, scratch_dir: str, name: str) -> DataFrame:
        return self.spark.read.schema(self._layout()).parquet(f"{scratch_dir}/{name}")

    def _grouped(self, scratch_dir: str) -> DataFrame:
        return files.read_or_empty(self.spark, f"{scratch_dir}/grouped", self._layout())

    def _layout(self) -> StructType:
        day_field = (
            {} if self.day_name in self.schema.names else {self.day_name: schemas.DATE}
        )
        return schemas.schema(*self.schema, **day_field, bucket=schemas.INT)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                self.day_name: self.day,
                "bucket": F.pmod(F.hash(*self.key), F.lit(self.buckets)),
            }
        )

    def _sizes(self, df: DataFrame) -> dict[Partition, int]:
        return {
            (day, bucket): count
            for day, bucket, count in df.groupBy(self.day_name, "bucket")
            .count()
            .collect()
        }

    def _is_in(self, partitions: Collection[Partition]) -> Column:
        partition_ids = F.split(
            F.lit(
                " ".join(
                    f"{bucket}/{day}" if day else str(bucket)
                    for day, bucket in partitions
                )
            ),
            " ",
        )
        return F.array_contains(
            partition_ids, F.concat_ws("/", "bucket", self.day_name)
        )

    def _key(self) -> Column:
        # Struct equality treats null fields as equal, so a composite key may contain nulls.
        return (F.struct(*self.key) if len(self.key) > 1 else F.col(self.key[0])).alias(
            "_key"
        )

    def _hash(self) -> Column:
        return F.xxhash64(*self.key).alias("_hash")

    def _by_hash(
        self, df: DataFrame, hashes_df: DataFrame, hash_count: int, how: str
    ) -> DataFrame:
        """Filter ``df`` by joining on key hash. Broadcast ``hashes_df`` when small enough, to avoid a shuffle."""
        hashes_df = (
            F.broadcast(hashes_df) if hash_count <= _MAX_BROADCAST_HASHES else hashes_df
        )
        return df.select("*", self._hash()).join(hashes_df, "_hash", how).drop("_hash")

    def _without_keys_of(self, df: DataFrame, exclude_df: DataFrame) -> DataFrame:
        return (
            df.select("*", self._key())
            .join(exclude_df.select(self._key()), "_key", "left_anti")
            .drop("_key")
        )
