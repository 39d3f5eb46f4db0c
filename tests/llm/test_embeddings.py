"""Tests for spherical-cap filters and embedding deduplication against brute-force references."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from playtally.llm.cap_filters import CapFilters
from playtally.llm.embeddings import dedup_embeddings
from tests.llm.corpus import find_connected_components, table, with_conflicting_columns


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_similar_vectors(
    cosine: float, vectors: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def collect_embedding_links(spark, rows, **options) -> list[tuple]:
    vectors_df = with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )
    return list(map(tuple, dedup_embeddings(vectors_df, **options).collect()))


def test_list_decoding_matches_exhaustive_filter_search():
    filters = CapFilters(dimension=64, words=9, height=0.25, codes=2, seed=0)
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(50, 64)))
    directions = np.array(
        [sum(choice) for code in filters.directions for choice in product(*code)]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    assert sorted(zip(*filters.decode(vectors))) == sorted(
        zip(*np.nonzero(vectors @ directions.T >= 0.25))
    )


@pytest.mark.parametrize(
    "dimension, vectors, seeds", [(3, 500, 5), (64, 50_000, 1), (200, 10_000_000, 1)]
)
def test_filter_recall_at_similarity_threshold(dimension, vectors, seeds):
    """In low dimensions all pairs hit the same few filters, so recall only holds on average across filter seeds."""
    rng, matched_count = np.random.default_rng(1), 0
    for seed in range(seeds):
        filters = CapFilters.plan(dimension, vectors, 0.9, 0.99, 0.05, seed)
        base = normalize_vectors(rng.normal(size=(500, dimension)))
        left, right = (
            set(zip(*filters.decode(side)))
            for side in (base, make_similar_vectors(0.9, base, rng))
        )
        matched_count += len({row for row, _ in left & right})
    assert matched_count >= 0.97 * 500 * seeds


def test_links_and_components_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(300, 64)))
    cluster = make_similar_vectors(0.955, np.repeat(base[:1], 120, axis=0), rng)
    neighbors = make_similar_vectors(0.9001, base[:60], rng)
    vectors = np.concatenate(
        [
            base,
            cluster,
            cluster[:9],
            3 * neighbors,
            make_similar_vectors(0.93, neighbors, rng),
        ]
    )
    vectors = np.concatenate(
        [vectors, make_similar_vectors(0.8999, base[100:160], rng)]
    )
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, degree, components[i], components[i] == i)
        for i, degree in enumerate(adjacency.sum(axis=1))
    ]
    assert (
        sorted(
            collect_embedding_links(
                spark, enumerate(vectors.tolist()), recall=0.99999, tile_rows=16
            )
        )
        == expected
    )


def test_invalid_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid, 10),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (None, [1e200, 2e200]),
        (2, [1.0, 2.0, 0.0]),
    ]
    expected = (
        [(i, 0, i, True) for i in (2, *range(10, 22))]
        + [(1, 2, 1, True)] * 2
        + [(None, 2, 1, False)]
    )
    assert Counter(collect_embedding_links(spark, rows)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_embedding_links(spark, []) == []
