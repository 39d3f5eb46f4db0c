"""Shared utilities for corpus operators: Arrow UDFs, materialization and size-checked broadcasts."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.runtime import materialize
from playtally.session import setting

BATCH_BYTES = 4 << 20
MAX_BROADCAST_ROWS = 1_000_000


class MaterializedResult:
    """An intermediate result written to shared storage. Its shuffle files are no longer needed and are cleaned up."""

    def __init__(self, rows: DataFrame, label: str):
        with setting(
            rows.sparkSession,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ):
            self.rows = materialize(rows, label)

    @cached_property
    def count(self) -> int:
        """The number of rows."""
        return self.rows.count()

    def lookup(self, *names: str) -> DataFrame:
        """Return the rows for a join, broadcast if small and renamed to ``names`` if given. They must be fixed-width."""
        return broadcast_if_few(
            self.rows.toDF(*names) if names else self.rows, self.count
        )


def broadcast_if_few(rows: DataFrame, count: int) -> DataFrame:
    """Broadcast ``rows`` if their measured ``count`` is within the limit; otherwise fall back to a shuffle join."""
    return F.broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def text_or_empty(column: str | Column) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(column, F.lit(""))


def uniform(*keys: str | Column) -> Column:
    """Hash ``keys`` to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def bind_once(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``expr``, evaluating ``expr`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(expr), body)[0]


def with_arrow_columns(
    rows: DataFrame, batch_fn: Callable[..., tuple], schema: str, *inputs: str | Column
) -> DataFrame:
    """Add or overwrite the columns in ``schema`` using an Arrow UDF.

    ``batch_fn`` takes one Arrow array per input and returns one array or list per new column. Only the
    input columns are transferred from the JVM to Python.
    """
    arrow_schema = _prepare_arrow(rows, schema)

    def compute_struct(*arrays):
        return _to_record_batch(batch_fn(*arrays), arrow_schema).to_struct_array()

    # The optimizer would inline a deterministic UDF into every filter and expression that uses its result.
    udf = F.arrow_udf(compute_struct, schema).asNondeterministic()
    struct_col = unique_column_name(rows, "computed")
    with_struct = rows.withColumn(struct_col, udf(*inputs))
    return with_struct.withColumns(
        {field: F.col(struct_col)[field] for field in arrow_schema.names}
    ).drop(struct_col)


def map_batches(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Map each partition with ``partition_fn``, which yields tuples of one array or list per column in ``schema``."""
    arrow_schema = _prepare_arrow(rows, schema)

    def process_partition(batches):
        for columns in partition_fn(batches):
            yield _to_record_batch(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, holding one batch in memory at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    values = np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype)
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]).astype(np.int32), values
    )


def _prepare_arrow(rows: DataFrame, schema: str) -> pa.Schema:
    # Limit the batch size: Spark's default holds 64 MB of text, and the derived arrays are many times larger.
    rows.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: tuple, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
