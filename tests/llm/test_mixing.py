"""Tests for domain classifier held-out accuracy, and for sampling rates against targets and gradient descent."""

import numpy as np
import pytest

from playtally.llm import queries
from playtally.llm.domains import train_domain_classifier
from playtally.llm.mixing import fit_mixture
from tests.llm.corpus import make_documents_df, extra_columns_preserved, table

WEIGHTS = queries.DOMAIN_WEIGHTS


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return queries.read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    return queries.read_table(spark, data_dir, "documents").join(
        queries.domain_labels(spark, data_dir), "doc_id"
    )


@pytest.fixture(scope="module")
def classifier(labelled):
    return train_domain_classifier(labelled, labelled.filter("doc_id % 4 > 0"))


def collect_mixing_columns(df) -> list[np.ndarray]:
    return [
        np.array(column)
        for column in zip(
            *df.select("n_tokens", "posteriors", "rate", "copies").collect()
        )
    ]


def test_held_out_accuracy_and_per_domain_recall(labelled, classifier):
    held_out = labelled.filter("doc_id % 4 = 0").toArrow()
    _, posteriors = classifier.read(held_out["text"].combine_chunks())
    labels = held_out["domain"].to_numpy()
    predictions = np.array(classifier.domains)[posteriors.argmax(axis=1)]
    assert posteriors.sum(axis=1) == pytest.approx(1)
    assert (labels == predictions).mean() >= 0.93
    assert all(
        (predictions[labels == domain] == domain).mean() >= 0.7 for domain in WEIGHTS
    )


def test_expected_tokens_match_targets_and_copy_counts_match_rates(sample, classifier):
    mixture = fit_mixture(
        sample, classifier, {"clean": 5, "low_quality": 3, "toxic": 2, "unknown": 9}
    )
    tokens, posteriors, rates, copies = collect_mixing_columns(mixture.weigh(sample))
    assert rates * tokens @ posteriors / tokens.sum() == pytest.approx(
        [0.5, 0.3, 0.2], abs=1e-4
    )
    assert 0 <= rates.min() < 1 < rates.max() <= 4 and np.abs(copies - rates).max() < 1
    assert (
        mixture.draw(sample).count()
        == copies.sum()
        == pytest.approx(rates.sum(), rel=0.05)
    )


def test_fit_matches_projected_gradient_descent_for_infeasible_targets(
    sample, classifier
):
    mixture = fit_mixture(
        sample,
        classifier,
        {"clean": 0.5, "toxic": 0.5},
        total_tokens=300_000,
        max_rate=1.0,
    )
    tokens, posteriors, rates, _ = collect_mixing_columns(mixture.weigh(sample))
    targets = np.array([150_000, 0, 150_000])
    metric = np.linalg.inv(posteriors.T * tokens @ posteriors)
    ref_rates = np.ones(len(tokens))
    for _ in range(20_000):
        ref_rates = (
            ref_rates
            + posteriors @ metric @ (targets - ref_rates * tokens @ posteriors)
        ).clip(0, 1)
    loss, ref_loss = (
        error @ metric @ error
        for error in targets - np.array([rates, ref_rates]) * tokens @ posteriors
    )
    assert loss <= 1.02 * ref_loss and rates.min() == 0 and rates.max() == 1
    assert list(mixture.expected.values()) == pytest.approx(rates * tokens @ posteriors)


def test_weighting_and_sampling_handle_edge_case_rows(spark, classifier):
    docs_df = make_documents_df(
        spark,
        [
            (None, "a"),
            (1, None),
            (2, ""),
            (3, "a b"),
            (3, "a b"),
            (4, "the of " * 200_000),
        ],
    )
    mixture = fit_mixture(docs_df, classifier, WEIGHTS)
    rows = mixture.weigh(docs_df).collect()
    assert [row.n_tokens for row in rows] == [1, 0, 0, 2, 2, 400_000] and rows[
        3
    ] == rows[4]
    assert all(0 <= row.rate <= 4 for row in rows) and extra_columns_preserved(rows)
    assert mixture.draw(docs_df).columns == docs_df.columns
    assert (
        fit_mixture(docs_df.limit(0), classifier, WEIGHTS)
        .draw(docs_df.limit(0))
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(1, None), (None, "clean"), (9, "toxic")], [(1, "clean"), (2, "clean")] * 2],
)
def test_samples_each_document_once_with_fewer_than_two_domains(spark, labels):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    classifier = train_domain_classifier(
        docs_df, table(spark, labels, "doc_id long, domain string")
    )
    assert (
        fit_mixture(docs_df, classifier, WEIGHTS).draw(docs_df).collect()
        == docs_df.collect()
    )
