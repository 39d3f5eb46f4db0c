"""Tests for distributed union-find and candidate pair generation across disjoint sets."""

import random
from itertools import pairwise

from pyspark.sql import functions as F

from playtally.llm.union_find import DisjointSets, pairs_across_sets
from tests.llm.corpus import find_connected_components, table


def test_unions_chain_and_star_graphs_across_batches(spark):
    chain_edges = list(pairwise(random.Random(0).sample(range(40), 40)))
    star_edges = [(5000, leaf) for leaf in range(100, 2000)]
    disjoint_sets = DisjointSets()
    for edges in (chain_edges[::2] + star_edges + [(7, 7)], chain_edges[1::2] * 2, []):
        disjoint_sets.union(table(spark, edges, "one long, other long"))
    roots = dict(disjoint_sets.find(spark.range(5002).toDF("node")).collect())
    assert roots == find_connected_components(range(5002), chain_edges + star_edges)


def test_excludes_pairs_within_same_set(spark):
    postings_df = spark.range(30_000).selectExpr(
        "0 AS bucket", "id AS node", "if(id < 2, id, 2) AS root"
    )
    pairs_df = pairs_across_sets(
        postings_df, postings_df, F.col("root") < F.col("other_root"), F.lit(True)
    )
    assert pairs_df.count() == 1 + 2 * 29_998
