"""Tests for the prefix-filtered Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from playtally.llm import support
from playtally.llm.jaccard import JaccardJoin, symmetric_difference_lower_bound
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    extra_columns_preserved,
    find_connected_components,
    words,
)
from tests.test_recovery import simulate_executor_loss


def cluster_brute_force(
    texts: list[str | None], threshold_percent: int, width: int
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width, 0) + 1)
            if tokens
        }

    shingle_sets = list(map(build_shingles, texts))
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    components = find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_texts() -> list[str | None]:
    rng, texts = random.Random(0), []
    shared_prefix = words(rng, 60)
    boundary_tokens = words(rng, 104)
    for _ in range(25):
        variants = [words(rng, rng.choice([3, 8, 30, 90]))]
        for _ in range(rng.randint(0, 9)):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 4))
            )
        texts += variants
    texts += [shared_prefix + words(rng, rng.randint(1, 25)) for _ in range(60)]
    texts += [rng.choices("ab", k=rng.randint(5, 14)) for _ in range(80)]
    texts += [boundary_tokens, boundary_tokens[:79], boundary_tokens[26:]]
    edge_cases = [None, "", " \n", "A b\tC", "a  B c\r\n", "É", "é", "a\xa0b c"]
    return rng.sample(
        [*map(" ".join, texts), *edge_cases], len(texts) + len(edge_cases)
    )


@pytest.mark.parametrize(
    "percent, width, broadcast_rows", [(75, 5, 1_000_000), (60, 2, -1)]
)
def test_components_match_brute_force_despite_executor_loss(
    spark, monkeypatch, percent, width, broadcast_rows
):
    write_parquet = DataFrameWriter.parquet
    texts = generate_texts()
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: simulate_executor_loss(spark)
        or write_parquet(writer, path),
    )
    monkeypatch.setattr(support, "MAX_BROADCAST_ROWS", broadcast_rows)
    join = JaccardJoin(
        make_documents_df(spark, enumerate(texts)), threshold=percent / 100, words=width
    )
    assert sorted(map(tuple, join.components().collect())) == cluster_brute_force(
        texts, percent, width
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(1)
    verify = JaccardJoin._verified
    pair_counts = []
    original = words(rng, 150)
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda *args: pair_counts.append(args[1].count()) or verify(*args),
    )
    join = JaccardJoin(
        make_documents_df(
            spark,
            [(i, " ".join(apply_random_edits(rng, original, 1))) for i in range(1000)],
        )
    )
    assert {row.component_id for row in join.components().collect()} == {0}
    assert sum(pair_counts) < 10 * 1000


def test_keeps_one_row_per_component_for_edge_case_rows(spark):
    tokens = words(random.Random(2), 50_000)
    rows = [
        (1, "twice"),
        (1, "twice"),
        (None, "Twice"),
        (None, "nameless"),
        (2, None),
        (3, None),
        (1, "same id"),
    ]
    rows += [
        (5, " ".join(tokens)),
        (4, " ".join(tokens[5000:])),
        (6, " ".join(tokens[:30_000] + tokens[:30_000:-1])),
    ]
    join = JaccardJoin(make_documents_df(spark, rows))
    counts = Counter(
        (row.doc_id, row.component_id) for row in join.components().collect()
    )
    assert counts == {
        (1, 1): 3,
        (None, 1): 1,
        (None, None): 1,
        (2, 2): 1,
        (3, 3): 1,
        (4, 4): 1,
        (5, 4): 1,
        (6, 6): 1,
    }
    deduplicated = join.survivors().collect()
    assert Counter(row[:2] for row in deduplicated) == Counter(
        rows[i] for i in (0, 3, 4, 5, 6, 8, 9)
    )
    assert extra_columns_preserved(deduplicated)


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(make_documents_df(spark, [])).components().collect() == []


def test_suffix_filter_lower_bound_is_valid_and_tighter_than_length_bound():
    rng, tighter_count = np.random.default_rng(0), 0
    for _ in range(2000):
        left, right = (
            np.unique(rng.integers(0, 30, rng.integers(0, 30))) for _ in range(2)
        )
        assert symmetric_difference_lower_bound(left, right) <= len(
            np.setxor1d(left, right)
        )
        tighter_count += symmetric_difference_lower_bound(left, right) > abs(
            len(left) - len(right)
        )
    assert tighter_count > 500
