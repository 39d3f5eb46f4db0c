"""Distributed union-find, and the candidate search that it makes cheap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.support import MaterializedResult


class DisjointSets:
    """Sets of nodes, each named by its smallest node, the *root*. A node that was never linked is its own.

    The forest is a stored table with a row for every node that is not a root, so a lost executor costs
    one step at most. Only built-in functions are used.
    """

    def __init__(self):
        self._forest: MaterializedResult | None = None

    def find(
        self, rows: DataFrame, node: str = "node", root: str = "root"
    ) -> DataFrame:
        """``rows`` with the ``root`` of their ``node``."""
        return _lookup_roots(rows, self._forest, node, root)

    def union(self, links: DataFrame) -> None:
        """Unite the sets at both ends of all ``links``, which have two columns of nodes.

        Every root hooks under the smallest root it is linked to. One that is smaller than all of them
        is hooked to, or hooks in the next round, so the number of sets halves every two rounds.
        """
        edges = _edges_between_roots(links, self._forest)
        while edges.count:
            hooks = _compress_paths(
                MaterializedResult(
                    edges.rows.groupBy("node").agg(F.min("root").alias("root")), "hooks"
                )
            )
            if self._forest:
                moved = _lookup_roots(
                    self._forest.rows, hooks, "root", "new_root"
                ).select("node", "new_root")
                self._forest = MaterializedResult(hooks.rows.union(moved), "forest")
            else:
                self._forest = hooks
            edges = _edges_between_roots(edges.rows, hooks)


def pairs_across_sets(
    probes: DataFrame, indexed: DataFrame, apart: Column, condition: Column
) -> DataFrame:
    """Pairs of a probe ``x`` and an indexed row ``y`` that share a ``bucket`` and meet ``condition``.

    Both have a ``root``. A probe visits only the sets whose ``other_root`` meets ``apart``, so pairs
    within one set are never formed, however many of its members share the bucket.
    """
    sets = indexed.select("bucket", F.col("root").alias("other_root")).distinct()
    visits = probes.join(sets, "bucket").filter(apart)
    meets = (F.col("x.bucket") == F.col("y.bucket")) & (
        F.col("x.other_root") == F.col("y.root")
    )
    return visits.alias("x").join(indexed.alias("y"), meets & condition)


def filter_mixed_buckets(postings: DataFrame, member: str) -> DataFrame:
    """The ``postings`` whose ``bucket`` holds more than one value of the column ``member``."""
    extremes = postings.groupBy("bucket").agg(
        (F.min(member) != F.max(member)).alias("mixed")
    )
    return postings.join(
        MaterializedResult(
            extremes.filter("mixed").select("bucket"), "buckets"
        ).lookup(),
        "bucket",
        "left_semi",
    )


def distinct_pairs(
    joined: DataFrame, one: str = "x.node", other: str = "y.node"
) -> DataFrame:
    """Each pair of different nodes in the columns ``one`` and ``other`` once, as ``low`` and ``high``."""
    pairs = joined.select(
        F.least(one, other).alias("low"), F.greatest(one, other).alias("high")
    )
    return pairs.filter(F.col("low") != F.col("high")).distinct()


def _lookup_roots(
    rows: DataFrame, forest: MaterializedResult | None, node: str, root: str
) -> DataFrame:
    if not forest:
        return rows.withColumn(root, F.col(node))
    return rows.join(forest.lookup(node, root), node, "left").withColumn(
        root, F.coalesce(root, node)
    )


def _edges_between_roots(
    links: DataFrame, forest: MaterializedResult | None
) -> MaterializedResult:
    """The distinct links between different roots, from the greater ``node`` to the smaller ``root``."""
    ends = _lookup_roots(
        _lookup_roots(links.toDF("a", "b"), forest, "a", "one"), forest, "b", "other"
    )
    edges = ends.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    return MaterializedResult(
        edges.filter(F.col("node") != F.col("root")).distinct(), "edges"
    )


def _compress_paths(forest: MaterializedResult) -> MaterializedResult:
    """Point every node at its root. Each step halves all paths."""
    while not forest.rows.join(forest.lookup("root", "above"), "root").isEmpty():
        jumped = _lookup_roots(forest.rows, forest, "root", "above")
        forest = MaterializedResult(
            jumped.select("node", F.col("above").alias("root")), "hooks"
        )
    return forest
