"""Small synthetic corpora and reference implementations for testing the operators."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names the operators use for internal temporary columns.
CONFLICTING_COLUMNS = "id doc doc_0 node root size hash at row part host_0 wrapper_0 gone_0 computed_0 score_0 rate_0".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with the operators' internal names."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.createDataFrame(list(rows), schema).toArrow())


def extra_columns_preserved(rows: list) -> bool:
    return all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with random word substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited) + 1)
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
