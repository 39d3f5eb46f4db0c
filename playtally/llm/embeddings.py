"""Near-duplicate detection for embeddings: bucket by spherical-cap filters, then verify by exact cosine similarity.

Most filters contain a single vector, so ids are joined first and a vector is shuffled only to the filters
it shares with others. Large filters are split into tiles of bounded size. Each tile emits link counts and
a spanning forest instead of all its pairs, and a pair is counted only in the first filter it shares.
"""

from collections.abc import Iterator
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.cap_filters import CapFilters
from playtally.llm.support import MaterializedResult, map_batches, sizes_to_offsets
from playtally.llm.union_find import DisjointSets


def dedup_embeddings(
    vectors: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.99,
    crowding: float = 0.05,
    tile_rows: int = 512,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each input row's id, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``.

    Pairs with a cosine similarity below ``threshold`` are never linked. A pair exactly at the threshold is
    found with probability ``recall``, more similar pairs with higher probability, and identical vectors
    always. Vectors that are null, empty or all zeros, or that contain a null or non-finite value, are never
    linked. Vectors of different dimensions are never linked to each other.

    A duplicate row counts as another vector with the same id. A null id is never used as a component id
    and is never kept. Other columns are ignored.
    """
    vector = F.col(vector_col)
    rows = vectors.select(
        F.col(id_col).alias("id"),
        F.when(_is_valid_vector(vector), vector).alias("vector"),
    )
    grouped = (
        rows.dropna(subset="vector")
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("id"))
    )
    distinct_df = MaterializedResult(
        grouped.withColumn("node", F.monotonically_increasing_id()), "vectors"
    ).rows

    dim_counts = sorted(distinct_df.groupBy(F.size("vector")).count().collect())
    plans = {
        dim: CapFilters.plan(dim, count, threshold, recall, crowding, seed)
        for dim, count in dim_counts
    }
    tiles = _build_tiles(_build_postings(distinct_df, plans), distinct_df, tile_rows)
    edges = map_batches(
        tiles,
        lambda batches: _verify_tiles(batches, threshold),
        "node long, near long, links long",
    )
    edges = MaterializedResult(edges, "links").rows

    components = DisjointSets()
    components.union(edges.select("node", "near"))
    with_roots = components.find(
        distinct_df.select("node", "id", "copies", _digest("vector"))
    )
    leaders = MaterializedResult(
        with_roots.groupBy("root").agg(F.min("id").alias("leader")), "leaders"
    ).rows
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = MaterializedResult(
        with_roots.drop("id").join(leaders, "root").join(degrees, "node", "left"),
        "facts",
    ).rows

    component_id = F.coalesce("leader", "id")
    return (
        rows.select("id", _digest("vector"))
        .join(node_stats, "digest", "left")
        .select(
            F.col("id").alias(id_col),
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
        )
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison rejects NaN too.
    return F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )


def _digest(vector_col: str) -> Column:
    return F.struct(F.xxhash64(vector_col), F.xxhash64(F.lit(1), vector_col)).alias(
        "digest"
    )


def _build_postings(distinct_df: DataFrame, plans: dict[int, CapFilters]) -> DataFrame:
    """Return a row for each ``node`` and ``filter`` it passes. Each vector dimension has its own filter id range."""
    filter_offsets = dict(
        zip(plans, accumulate((plan.size for plan in plans.values()), initial=0))
    )

    def assign_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in dims.unique().to_pylist():
                dim_batch = batch.filter(pc.equal(dims, dim))
                scaled = _rescale_vectors(dim_batch["vector"])
                rows, filter_ids = plans[dim].decode(
                    scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
                )
                yield dim_batch["node"].to_numpy()[rows], filter_ids + filter_offsets[
                    dim
                ]

    return MaterializedResult(
        map_batches(
            distinct_df.select("node", "vector"),
            assign_filters,
            "node long, filter long",
        ),
        "postings",
    ).rows


def _build_tiles(
    postings: DataFrame, distinct_df: DataFrame, tile_rows: int
) -> DataFrame:
    """Split each shared filter's vectors into blocks of about ``tile_rows`` and return one row per block pair."""
    sizes = postings.groupBy("filter").count().filter(F.col("count") > 1)
    shared_filters = MaterializedResult(
        sizes.select("filter", F.ceil(F.col("count") / tile_rows).alias("blocks")),
        "filters",
    )
    by_node = postings.join(shared_filters.lookup(), "filter").groupBy("node")
    members = distinct_df.join(
        by_node.agg(F.collect_list(F.struct("filter", "blocks")).alias("passed")),
        "node",
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    member = F.struct(
        "node",
        "copies",
        "vector",
        block.alias("block"),
        F.col("passed.filter").alias("filters"),
    )
    return (
        members.select("*", F.inline("passed"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy(
            "filter",
            F.least(block, "other").alias("low"),
            F.greatest(block, "other").alias("high"),
        )
        .agg(F.collect_list(member).alias("members"))
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[tuple]:
    for batch in batches:
        members = batch["members"].flatten()
        bounds = pairwise(
            sizes_to_offsets(pc.list_value_length(batch["members"]).to_numpy()).tolist()
        )
        keys = zip(*(batch[name].to_pylist() for name in ("filter", "low", "high")))
        results = (
            _verify_tile(members[start:end], *key, threshold)
            for (start, end), key in zip(bounds, keys)
        )
        for chunk in batched(filter(None, results), 1024):
            yield tuple(map(np.concatenate, zip(*chunk)))


def _verify_tile(
    members: pa.StructArray, filter_id: int, low: int, high: int, threshold: float
) -> tuple | None:
    """Return a tile's linked nodes with their local component roots and link counts, or None if no pair is similar."""
    vectors = _rescale_vectors(members.field("vector"))
    blocks = members.field("block").to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_similar = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    if low == high:
        is_similar &= left[:, None] < right
    if not is_similar.any():
        return None
    earlier_filters = _earlier_filter_matrix(members.field("filters"), filter_id)
    adjacency = np.zeros((len(members), len(members)), bool)
    adjacency[np.ix_(left, right)] = is_similar & (
        earlier_filters[left] @ earlier_filters[right].T == 0
    )
    adjacency |= adjacency.T
    nodes = members.field("node").to_numpy()
    degrees = adjacency @ members.field("copies").to_numpy()
    return (
        nodes[degrees > 0],
        nodes[_component_labels(adjacency)][degrees > 0],
        degrees[degrees > 0],
    )


def _earlier_filter_matrix(filters: pa.ListArray, filter_id: int) -> np.ndarray:
    """Return a 0/1 matrix indicating which members pass each filter with an id below ``filter_id``."""
    all_ids = filters.flatten().to_numpy()
    rows = np.repeat(np.arange(len(filters)), pc.list_value_length(filters).to_numpy())
    earlier_ids, columns = np.unique(all_ids[all_ids < filter_id], return_inverse=True)
    membership = np.zeros((len(filters), len(earlier_ids)), np.float32)
    membership[rows[all_ids < filter_id], columns] = 1
    return membership


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    src, dst = np.nonzero(adjacency)
    labels = np.arange(len(adjacency))
    while (mismatched := labels[src] != labels[dst]).any():
        np.minimum.at(labels, src[mismatched], labels[dst[mismatched]])
        labels = labels[labels]
    return labels


def _rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to doubles, scaling each by a power of two so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
