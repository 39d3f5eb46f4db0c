"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``t`` tokens and posteriors ``p``, sampled at rate ``r``, adds ``r * t * p`` to the
expected token totals per domain. Sampling rates are fitted by projected gradient descent on the squared
distance between these totals and the targets.

A document's gradient is its posteriors times a small vector shared by all documents, so rates do not
need to be stored: each task replays the previous steps on its own rows and emits only partial sums.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.domains import DomainClassifier
from playtally.llm.support import (
    MaterializedResult,
    unique_column_name,
    to_list_array,
    map_batches,
    text_or_empty,
    uniform,
    with_arrow_columns,
)

# A step size of 1 always reduces the loss. Larger steps compensate for rates clipped at a bound.
_STEP_SIZES = 1.5 ** np.arange(16)
_MIN_IMPROVEMENT = 0.01


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target (``wanted``) and ``expected`` token totals per domain."""

    classifier: DomainClassifier
    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()
    wanted: dict[str, float] = field(default_factory=dict)
    expected: dict[str, float] = field(default_factory=dict)

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Return the sampling rate for each row of ``posteriors``."""
        rates = np.full(len(posteriors), self.start)
        for step in self.steps:
            rates = (rates + posteriors @ step).clip(0, self.max_rate)
        return rates

    def weigh(
        self,
        docs: DataFrame,
        *,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Add or overwrite the ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` columns.

        ``copies`` is the rate stochastically rounded using a hash of the id and text, so it equals the
        rate in expectation and is deterministic across duplicate rows and task retries. Tokens are words.
        Null or empty text has zero tokens, and its rate is derived from its posteriors as usual.
        """
        return self._weigh(
            docs, ("n_tokens", "posteriors", "rate", "copies"), seed, id_col, text_col
        )

    def draw(
        self,
        docs: DataFrame,
        *,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Resample ``docs``, emitting each row unchanged ``copies`` times."""
        temp_cols = tuple(
            unique_column_name(docs, prefix)
            for prefix in ("tokens", "posteriors", "rate", "copies")
        )
        weighted = self._weigh(docs, temp_cols, seed, id_col, text_col)
        return weighted.withColumn(
            temp_cols[0], F.explode(F.array_repeat(F.lit(0), F.col(temp_cols[-1])))
        ).drop(*temp_cols)

    def _weigh(
        self,
        docs: DataFrame,
        output_cols: tuple[str, ...],
        seed: int,
        id_col: str,
        text_col: str,
    ) -> DataFrame:
        def score_batch(texts: pa.Array) -> tuple:
            token_counts, posteriors = self.classifier.read(texts)
            return (
                token_counts,
                to_list_array(list(posteriors), np.float64),
                self.rates(posteriors),
            )

        tokens_col, posteriors_col, rate_col, copies_col = output_cols
        schema = f"{tokens_col} long, {posteriors_col} array<double>, {rate_col} double"
        scored = with_arrow_columns(docs, score_batch, schema, text_or_empty(text_col))
        return scored.withColumn(
            copies_col,
            F.floor(F.col(rate_col) + uniform(id_col, text_col, F.lit(seed))).cast(
                "int"
            ),
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_passes: int = 200,
    text_col: str = "text",
) -> Mixture:
    """Fit sampling rates in ``[0, max_rate]`` that split ``total_tokens`` across domains according to ``weights``.

    ``total_tokens`` defaults to the corpus size, reduced if a domain has too few tokens to meet its target.
    Domains missing from ``weights`` have a target of zero. Weights for domains unknown to the classifier
    are ignored and the rest renormalized. If there are no weighted domains or no tokens, every rate is
    ``min(1, max_rate)``.

    Fitting uses all rows, including duplicates. It stops when every domain is within
    ``tolerance * total_tokens`` of its target or, for infeasible targets, when the loss stops improving.
    ``expected`` reports the totals achieved.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    shares = np.array([weights.get(domain, 0) for domain in classifier.domains], float)
    mixture = Mixture(classifier, min(1.0, max_rate), max_rate)
    if not shares.any():
        return mixture
    corpus = _Corpus(docs, classifier, text_col)
    gram = corpus.sum(
        lambda token_counts, posteriors: posteriors.T * token_counts @ posteriors
    )
    if not gram.any():
        return mixture

    corpus_totals = gram.sum(axis=1)
    shares = shares / shares.sum()
    if total_tokens is None:
        total_tokens = min(
            corpus_totals.sum(),
            max_rate * (corpus_totals[shares > 0] / shares[shares > 0]).min(),
        )
    targets = shares * total_tokens
    mixture = replace(mixture, start=min(total_tokens / corpus_totals.sum(), max_rate))
    # Preconditioning with the inverse Gram matrix reaches the targets in one step unless a rate is clipped.
    gram_inv = np.linalg.pinv(gram, rcond=1e-9, hermitian=True)

    def loss(totals: np.ndarray) -> float:
        return (targets - totals) @ gram_inv @ (targets - totals)

    expected = corpus_totals * mixture.start
    while np.abs(targets - expected).max() > tolerance * total_tokens:
        if len(mixture.steps) == max_passes:
            raise ArithmeticError(f"the rates did not settle in {max_passes} passes")
        steps = np.outer(_STEP_SIZES, gram_inv @ (targets - expected))
        step_totals = corpus.sum(_make_step_evaluator(mixture, steps))
        best = min(range(len(steps)), key=lambda n: loss(step_totals[n]))
        if loss(step_totals[best]) >= (1 - _MIN_IMPROVEMENT) * loss(expected):
            break
        mixture, expected = (
            replace(mixture, steps=(*mixture.steps, steps[best])),
            step_totals[best],
        )
    by_domain = [
        dict(zip(classifier.domains, totals.tolist())) for totals in (targets, expected)
    ]
    return replace(mixture, wanted=by_domain[0], expected=by_domain[1])


class _Corpus:
    """Per-document token counts and posteriors, materialized once and reused across passes."""

    def __init__(self, docs: DataFrame, classifier: DomainClassifier, text_col: str):
        scored = Mixture(classifier, 1, 1).weigh(
            docs.select(F.col(text_col).alias("text")), id_col="text"
        )
        self._rows = MaterializedResult(
            scored.select("n_tokens", "posteriors"), "posteriors"
        ).rows
        self._domains = len(classifier.domains)

    def sum(
        self, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum ``batch_fn(token_counts, posteriors)`` over all batches."""
        num_domains = self._domains
        zero = batch_fn(np.empty(0), np.empty((0, num_domains)))

        def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            total = zero
            for batch in batches:
                posteriors = (
                    batch["posteriors"].flatten().to_numpy().reshape(-1, num_domains)
                )
                total = total + batch_fn(batch["n_tokens"].to_numpy(), posteriors)
            yield np.arange(total.size), total.ravel()

        cell_sums = (
            map_batches(self._rows, sum_partition, "cell long, value double")
            .groupBy("cell")
            .sum("value")
        )
        total = np.zeros(zero.size)
        for cell, value in cell_sums.collect():
            total[cell] = value
        return total.reshape(zero.shape)


def _make_step_evaluator(
    mixture: Mixture, steps: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function computing expected totals per (candidate step, domain), so a line search takes one pass."""

    def evaluate_steps(token_counts: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        rates = (mixture.rates(posteriors) + steps @ posteriors.T).clip(
            0, mixture.max_rate
        )
        return rates * token_counts @ posteriors

    return evaluate_steps
