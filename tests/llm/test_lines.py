"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playtally.llm import queries, support
from playtally.llm.line_arrays import ArrayLineSimilarity
from playtally.llm.line_similarity import LineSimilarity
from playtally.llm.lines import dedup_lines
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    extra_columns_preserved,
    find_connected_components,
    table,
    words,
)

parametrize_similarity = pytest.mark.parametrize(
    "similarity", [LineSimilarity, ArrayLineSimilarity]
)


def deduplicate_lines_brute_force(texts: list[str]) -> list[str]:
    lines = {
        (i, line_no): line
        for i, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    }
    shingles = {
        key: {line[i : i + 8] for i in range(max(len(line) - 7, 1))}
        for key, line in lines.items()
        if line.strip()
    }
    edges = [
        (u, v)
        for (u, a), (v, b) in combinations(shingles.items(), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    roots = find_connected_components(lines, edges)
    return [
        "\n".join(
            line for key, line in lines.items() if key[0] == i and roots[key] == key
        )
        for i in range(len(texts))
    ]


@parametrize_similarity
def test_keeps_first_line_of_each_component(spark, monkeypatch, similarity):
    rng, lines = random.Random(0), ["", "  ", "ok", "ok", "ok!", "🎮" * 20, "🎮" * 30]
    for _ in range(40):
        variants = [words(rng, rng.choice([4, 20, 70]))]
        for _ in range(rng.randint(0, 12)):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 5))
            )
        lines += map(" ".join, variants)
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(100)]
    plans, materialize = [], support.materialize
    monkeypatch.setattr(
        support,
        "materialize",
        lambda *args: plans.append(get_physical_plan(args[0])) or materialize(*args),
    )
    result_df = dedup_lines(
        make_documents_df(spark, enumerate(texts)), similarity(recall=0.9999)
    ).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == deduplicate_lines_brute_force(
        texts
    )
    assert any("Python" in plan for plan in (*plans, get_physical_plan(result_df))) == (
        similarity is ArrayLineSimilarity
    )


@parametrize_similarity
@pytest.mark.parametrize("shingles, least_recall", [(20, 0.95), (300, 0.98)])
def test_lsh_recall_at_similarity_threshold(spark, similarity, shingles, least_recall):
    rng, rows = random.Random(shingles), []
    for pair_id in range(2000):
        line = "".join(words(rng, 200))[: shingles + 7]
        rows += [(pair_id, 0, line), (pair_id, 1, line[: shingles * 4 // 5 + 7])]
    buckets_df = similarity().buckets(
        table(spark, rows, "pair int, side int, line string")
    )
    bucket_counts_df = (
        buckets_df.select("pair", F.explode("buckets").alias("bucket"))
        .groupBy("pair", "bucket")
        .count()
    )
    assert (
        bucket_counts_df.filter("count = 2").select("pair").distinct().count()
        >= least_recall * 2000
    )


@parametrize_similarity
def test_handles_edge_case_rows_skew_and_long_lines(spark, similarity):
    long_line = " ".join(words(random.Random(1), 30_000))
    rows = [
        (None, "shared\nnameless"),
        (1, "shared\nshared"),
        (1, "shared\nshared"),
        (2, None),
        (3, ""),
        (4, "\n\n"),
    ]
    rows += [
        (5, long_line),
        (6, "another start " + long_line[9000:]),
        *((i, "shared") for i in range(10, 3000)),
    ]
    actual = dedup_lines(make_documents_df(spark, rows), similarity()).collect()
    expected = [
        (None, "nameless", 1),
        (1, "shared", 1),
        (1, "shared", 1),
        (2, None, 0),
        (3, "", 0),
        (4, "\n\n", 0),
    ]
    expected += [(5, long_line, 0), (6, "", 1), *((i, "", 1) for i in range(10, 3000))]
    assert Counter((row.doc_id, row.text, row.n_removed) for row in actual) == Counter(
        expected
    )
    assert extra_columns_preserved(actual)


@parametrize_similarity
def test_exact_duplicate_lines_share_one_signature(spark, monkeypatch, similarity):
    rng = random.Random(3)
    text = "\n".join(" ".join(words(rng, 20)) for _ in range(3))
    stage_dfs, materialize = [], support.materialize
    monkeypatch.setattr(
        support,
        "materialize",
        lambda *args: stage_dfs.append(materialize(*args)) or stage_dfs[-1],
    )
    result_df = dedup_lines(
        make_documents_df(spark, [(i, text) for i in range(100)]), similarity()
    ).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == [text] + [""] * 99
    assert [df.count() for df in stage_dfs if "buckets" in df.columns] == [3]


def test_shingle_sets_are_built_outside_interpreted_higher_order_functions(spark):
    rows = [
        (1, "abcdefghijkl"),
        (2, "abcdefghijk"),
        (3, "abcdefghij"),
        (4, "x" * 9),
        (5, "x" * 90),
    ]
    lines_df = table(spark, [*rows, (6, "abcdefghijklmnop")], "node long, line string")
    pairs_df = table(spark, list(combinations(range(1, 7), 2)), "low long, high long")
    matches_df = LineSimilarity().like_pairs(pairs_df, lines_df)
    sketches_df = LineSimilarity().sketches(lines_df)
    assert sorted(map(tuple, matches_df.collect())) == [(1, 2), (4, 5)]
    assert dict(sketches_df.select("node", "size").collect()) == {
        1: 5,
        2: 4,
        3: 3,
        4: 1,
        5: 1,
        6: 9,
    }
    for df in (matches_df, sketches_df):
        plan_nodes = [
            node
            for node in get_physical_plan(df).splitlines()
            if "array_distinct" in node
        ]
        assert plan_nodes and not any("lambdafunction" in node for node in plan_nodes)


@parametrize_similarity
def test_empty_input_returns_no_rows(spark, similarity):
    assert dedup_lines(make_documents_df(spark, []), similarity()).collect() == []


def test_deduplicates_parquet_corpus_without_python_udfs(spark, tmp_path, monkeypatch):
    line = " ".join(words(random.Random(2), 40))
    make_documents_df(spark, [(1, line), (2, f"{line}!\nits own")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plans, materialize = [], support.materialize
    monkeypatch.setattr(
        support,
        "materialize",
        lambda *args: plans.append(get_physical_plan(args[0])) or materialize(*args),
    )
    result_df = queries.dedup_document_lines(spark, str(tmp_path))
    assert sorted(map(tuple, result_df.collect())) == [(1, line, 0), (2, "its own", 1)]
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in (*plans, get_physical_plan(result_df))
    )
