"""A classifier that predicts domain probabilities for each text.

The model is a multinomial logistic regression over the presence of discriminative words, the byte
distribution, the text length and the type-token ratio.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm import adam
from playtally.llm.support import (
    MaterializedResult,
    to_list_array,
    sizes_to_offsets,
    text_or_empty,
    with_arrow_columns,
)
from playtally.llm.words import sorted_distinct, hash_words

_STEPS, _BATCH, _PENALTY = 400, 512, 1e-5


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model: ``domains``, sorted hashes of discriminative ``words``, and (feature, domain) ``weights``."""

    domains: list[str]
    words: np.ndarray
    weights: np.ndarray

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each full text's word count and the posterior probabilities, indexed by (text, domain)."""
        word_counts, features = _extract_features(texts, self.words)
        if not self.domains:
            return word_counts, np.empty((len(texts), 0))
        return word_counts, adam.softmax(features @ self.weights, axis=1)


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 8_000,
    words_per_domain: int = 192,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    domain_col: str = "domain",
) -> DomainClassifier:
    """Fit a classifier on at most ``max_labelled`` rows of ``labels``, sampled by a hash of their id.

    Labels are deduplicated, and those with a null id, a null domain or no matching document are ignored.
    A document with two domains is a training example for both. If there are no examples, the classifier
    has no domains.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(domain_col).cast("string").alias("domain")
    ).dropna()
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("id", F.lit(seed)), "domain")
        .limit(max_labelled)
    )
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "domain")
        .agg(F.min("text").alias("text"))
    )
    examples = MaterializedResult(examples, "examples").rows
    domain_counts = dict(examples.groupBy("domain").count().collect())
    if not domain_counts:
        return DomainClassifier([], np.empty(0, np.uint64), np.empty((0, 0)))

    words = _select_discriminative_words(examples, domain_counts, words_per_domain)
    featurized = with_arrow_columns(
        examples,
        lambda t: (to_list_array(list(_extract_features(t, words)[1]), np.float32),),
        "features array<float>",
        "text",
    )
    table = (
        featurized.drop("text")
        .toArrow()
        .sort_by([("id", "ascending"), ("domain", "ascending")])
    )
    domains, label_ids = np.unique(table["domain"].to_numpy(), return_inverse=True)
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return DomainClassifier(
        domains.tolist(), words, _fit(features, np.eye(len(domains))[label_ids], seed)
    )


def _select_discriminative_words(
    examples: DataFrame, domain_counts: dict[str, int], top_k: int
) -> np.ndarray:
    """Return the hashes of each domain's ``top_k`` most overrepresented words, ranked by the G statistic."""

    def hash_distinct_words(texts: pa.Array) -> tuple[pa.Array]:
        hashes, word_counts = hash_words(texts)
        hashes_by_doc = np.split(
            hashes.view(np.int64), sizes_to_offsets(word_counts)[1:]
        )[:-1]
        return (
            to_list_array(
                [sorted_distinct(words) for words in hashes_by_doc], np.int64
            ),
        )

    doc_words = with_arrow_columns(
        examples, hash_distinct_words, "words array<long>", "text"
    )
    doc_freqs = (
        doc_words.select("domain", F.explode("words").alias("word"))
        .groupBy("word", "domain")
        .count()
    )
    priors = F.create_map(
        *(
            F.lit(x)
            for domain, size in domain_counts.items()
            for x in (domain, size / sum(domain_counts.values()))
        )
    )
    count = F.col("count")
    total = F.col("total")
    expected = F.col("total") * priors[F.col("domain")]
    complement_term = F.when(
        count < total, (total - count) * F.log((total - count) / (total - expected))
    ).otherwise(0)
    rank_window = Window.partitionBy("domain").orderBy(
        -(count * F.log(count / expected) + complement_term), "word"
    )
    top_words = (
        doc_freqs.withColumn("total", F.sum("count").over(Window.partitionBy("word")))
        .filter(count > expected)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_k)
    )
    return np.unique(
        np.array([row.word for row in top_words.collect()], np.int64).view(np.uint64)
    )


def _extract_features(
    texts: pa.Array, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes, word_counts = hash_words(texts)
    features = np.zeros((len(texts), len(words) + 256 + 3), np.float32)
    has_word, byte_freqs, (unique_ratio, length, bias) = (
        features[:, :-259],
        features[:, -259:-3],
        features[:, -3:].T,
    )
    if len(words):
        columns = words.searchsorted(hashes) % len(words)
        in_vocabulary = words[columns] == hashes
        has_word[
            np.repeat(np.arange(len(texts)), word_counts)[in_vocabulary],
            columns[in_vocabulary],
        ] = 1
    offsets = sizes_to_offsets(word_counts).tolist()
    for row, data in enumerate(texts.cast(pa.binary()).to_pylist()):
        if word_counts[row]:
            byte_freqs[row] = np.bincount(
                np.frombuffer(data, np.uint8), minlength=256
            ) / len(data)
            unique_ratio[row] = (
                len(sorted_distinct(hashes[offsets[row] : offsets[row + 1]]))
                / word_counts[row]
            )
    byte_freqs[:], unique_ratio[:], length[:], bias[:] = (
        8 * np.sqrt(byte_freqs),
        4 * unique_ratio,
        np.log1p(word_counts) / 2,
        1,
    )
    return word_counts, features


def _fit(features: np.ndarray, targets: np.ndarray, seed: int) -> np.ndarray:
    """Fit weights for the raw features. Training centres them so that only the final bias feature encodes the priors."""
    means = np.append(features[:, :-1].mean(axis=0, dtype=np.float64), 0)
    weights = np.zeros((features.shape[1], targets.shape[1]))
    rng = np.random.default_rng(seed)

    def compute_gradients() -> list[np.ndarray]:
        rows = rng.integers(len(features), size=_BATCH)
        centred = features[rows] - means
        return [
            centred.T
            @ (adam.softmax(centred @ weights, axis=1) - targets[rows])
            / _BATCH
            + _PENALTY * weights
        ]

    adam.minimize([weights], compute_gradients, _STEPS, rate=0.08)
    weights[-1] -= means @ weights
    return weights
