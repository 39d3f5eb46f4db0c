"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component`` (the smallest node ID) and the component's ``size``.

    ``edges`` has two columns of node IDs; self-loops are ignored. Each iteration merges nodes with their
    neighbours, so the graph shrinks by a constant factor on average and even a chain of n nodes takes
    about log n iterations. Each iteration is materialized, so losing an executor recomputes at most one,
    and with plain table scans on both sides of a join Spark can split partitions skewed by high-degree nodes.
    """
    edges = _distinct_edges(edges.toDF("a", "b"))
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(
            _choose_leaders(edges, seed=len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        relabelled = edges.join(leaders.toDF("a", "new_a"), "a").join(
            leaders.toDF("b", "new_b"), "b"
        )
        edges = _distinct_edges(relabelled.select("new_a", "new_b").toDF("a", "b"))

    labels = leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    for mapping in reversed(leader_mappings):
        merged = mapping.join(labels.toDF("leader", "later_leader"), "leader", "left")
        labels = merged.select(
            "node", F.coalesce("later_leader", "leader").alias("leader")
        )
    labels = materialize(labels, "labels")
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return labels.join(materialize(components, "components"), "leader").drop("leader")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized.distinct(), "links")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader`` at most two hops away, using a seeded random ranking of the nodes.

    The leader is the top-ranked node in the closed neighbourhood of the node's top-ranked neighbour.
    The second hop lets all spokes of a hub get the same leader in one iteration.
    """

    def rank_node(name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("id")
        )

    top_neighbours = materialize(
        edges.union(edges.select("b", "a"))
        .groupBy("a")
        .agg(F.min(rank_node("b"))["id"].alias("b")),
        "neighbours",
    )
    leaders = top_neighbours.select(
        F.col("a").alias("neighbour"),
        F.least(rank_node("a"), rank_node("b"))["id"].alias("leader"),
    )
    return (
        top_neighbours.toDF("node", "neighbour")
        .join(leaders, "neighbour")
        .select("node", "leader")
    )
