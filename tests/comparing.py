"""Helpers for comparing Spark results with reference SQL and with each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "topic_messages",
    "event_batches",
    "backfill_events",
    "raw_events",
    "staged_events",
    "load_state",
)
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "STRUCT(event_date DATE, completion_rate DOUBLE)[]": "array<struct<event_date:date,completion_rate:double>>",
}


def connect_duckdb(data_dir: Path | str):
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    return connection


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _flatten(value) -> list:
    return (
        [leaf for item in value for leaf in _flatten(item)]
        if isinstance(value, tuple)
        else [value]
    )


def _sort_key(row):
    leaves = _flatten(row)
    return [repr(v) for v in leaves if not isinstance(v, float)], [
        v for v in leaves if isinstance(v, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_rows(actual: DataFrame, expected) -> None:
    """Assert that the rows match ``expected`` (a DataFrame or list of tuples) within floating-point tolerance."""
    actual_rows = sorted(map(_to_nested_tuples, actual.collect()), key=_sort_key)
    expected_rows = sorted(
        map(
            _to_nested_tuples,
            expected.collect() if isinstance(expected, DataFrame) else expected,
        ),
        key=_sort_key,
    )
    mismatch = next(
        ((a, e) for a, e in zip(actual_rows, expected_rows) if not _values_match(a, e)),
        None,
    )
    assert (
        mismatch is None
    ), f"got {mismatch[0]} for {mismatch[1]} ({len(actual_rows)} rows for {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows for {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that the column names, types and rows match the result of running ``sql`` on the snapshot."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types)), (
        actual.dtypes,
        expected.columns,
        types,
    )
    assert_rows(actual, expected.fetchall())


def values(df: DataFrame, key: str, column: str) -> dict:
    """Collect a dict mapping ``key`` to ``column``, asserting that the keys are unique."""
    pairs = df.select(key, column).collect()
    assert len(pairs) == len(dict(pairs)), f"{key} repeats"
    return dict(pairs)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` without truncating scan columns or filters."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
