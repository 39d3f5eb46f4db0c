"""Tests for GRU gradients and language identification on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm import language, queries
from playtally.llm.gru import PAD, ByteGru
from tests.llm.corpus import make_documents_df, extra_columns_preserved


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return queries.read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def model(sample):
    return language.train_language_model(
        sample.filter(~queries.held_out()).repartition(3)
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru.random(3, 2, rng, np.float64)
    labels = np.array([0, 1, 1])
    windows = rng.integers(0, 4, (6, 3))
    windows[4:, 1] = PAD

    def compute_loss() -> float:
        return -np.log(
            network.label(windows)[labels, :, np.arange(3)][windows.T != PAD]
        ).mean()

    for weight, gradient in zip(network, network.gradients(windows, labels)):
        for _ in range(5):
            perturbation = rng.normal(size=weight.shape) * 1e-7
            baseline_loss = compute_loss()
            weight += perturbation
            assert compute_loss() - baseline_loss == pytest.approx(
                (gradient * perturbation).sum(), rel=1e-3
            )
            weight -= perturbation


def test_byte_prediction_uses_bidirectional_context_and_ignores_padding():
    network = ByteGru.random(4, 2, np.random.default_rng(1))

    def score_second_byte(*symbols: int) -> float:
        return network.label(np.array(symbols)[:, None])[0, 1, 0]

    assert (
        score_second_byte(9, 2, 3)
        != score_second_byte(1, 2, 3)
        != score_second_byte(1, 2, 9)
    )
    assert score_second_byte(1, 2, 3, PAD, PAD) == pytest.approx(
        score_second_byte(1, 2, 3)
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample, model, tmp_path
):
    mislabelled_df = sample.withColumn(
        "lang", F.when(queries.held_out(), "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    predicted = {
        row.doc_id: row
        for row in queries.predict_languages(spark, str(tmp_path)).collect()
    }
    expected = language.identify_language(sample, model).collect()
    assert [predicted[row.doc_id].score for row in expected] == pytest.approx(
        [row.score for row in expected], abs=1e-4
    )
    is_correct = [
        predicted[row.doc_id].lang_pred == row.lang
        for row in expected
        if predicted[row.doc_id].held_out
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.98


def test_handles_edge_case_texts_and_reads_beyond_long_text_prefix(
    spark, sample, model
):
    german, french = (
        sample.filter(f"lang = '{code}'").orderBy(F.desc("n_chars")).first().text
        for code in ("de", "fr")
    )
    edge_cases = [
        (None, None),
        (1, ""),
        (2, "12 ?! 🎮"),
        (3, french),
        (3, french),
        (4, french + german * 30),
    ]
    docs_df = make_documents_df(spark, edge_cases)
    rows = language.identify_language(docs_df, model).collect()
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["fr", "fr", "de"]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and extra_columns_preserved(
        rows
    )
    filtered_df = language.filter_by_language(docs_df, model)
    assert (filtered_df.columns, [row.doc_id for row in filtered_df.collect()]) == (
        docs_df.columns,
        [3, 3, 4],
    )
    assert [
        row.doc_id
        for row in language.filter_by_language(
            docs_df, model, languages=["de"]
        ).collect()
    ] == [4]


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled")]])
def test_language_is_undetermined_without_training_labels(spark, rows):
    docs_df = make_documents_df(spark, rows).withColumn(
        "lang", F.lit(None).cast("string")
    )
    predictions_df = language.identify_language(
        docs_df, language.train_language_model(docs_df)
    )
    assert [(row.lang_pred, row.score) for row in predictions_df.collect()] == [
        ("und", 0)
    ] * len(rows)
