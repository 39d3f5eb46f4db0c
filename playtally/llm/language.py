"""Language identification using a byte-level bidirectional GRU.

The network classifies every byte of a text, window by window, and the probabilities are averaged over the
text. A score near 0.5 therefore means that half of the text is in another language.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm import adam
from playtally.llm.gru import PAD, ByteGru
from playtally.llm.support import (
    unique_column_name,
    sizes_to_offsets,
    uniform,
    with_arrow_columns,
)

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_TRAINING_BATCH, _LABELLING_BATCH = 128, 512


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the network, the language for each output label and the window size in bytes."""

    languages: list[str]
    network: ByteGru | None
    window: int

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities of shape (text, language), mean-pooled over each text's bytes. Empty texts get zeros."""
        windows, text_indices, sizes = _split_into_windows(texts, self.window)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows) if self.network else 0, _LABELLING_BATCH):
            batch = slice(start, start + _LABELLING_BATCH)
            np.add.at(
                totals,
                text_indices[batch],
                self.network.label(windows[batch].T).sum(axis=1).T,
            )
        return totals / np.maximum(sizes, 1)[:, None]


def train_language_model(
    train_df: DataFrame,
    *,
    max_windows: int = 32_768,
    window: int = 64,
    units: int = 8,
    steps: int = 300,
    seed: int = 0,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model to a sample of at most ``max_windows`` windows of ``window`` bytes.

    Windows are sampled from all parts of all texts, balanced across languages. Sampling is hash-based, so
    it does not depend on partitioning. Rows with a null label or no letters are ignored, and windows are
    deduplicated. If there are no valid rows, the returned model has no languages.
    """
    valid_df = train_df.filter(
        F.col(label_col).isNotNull() & F.col(text_col).rlike(_LETTER_PATTERN)
    )
    texts = valid_df.select(
        F.col(label_col).cast("string").alias("label"),
        F.col(text_col).cast("binary").alias("data"),
    )
    sample = _sample_windows(texts, window, max_windows, seed)
    if not len(sample):
        return LanguageModel([], None, window)

    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    windows, _, _ = _split_into_windows(sample["data"].combine_chunks(), window)
    rng = np.random.default_rng(seed)
    network = ByteGru.random(units, len(languages), rng)
    sample_weights = 1 / (np.bincount(labels)[labels] * len(languages))
    batches = iter(rng.choice(len(labels), (steps, _TRAINING_BATCH), p=sample_weights))

    def compute_gradients() -> ByteGru:
        batch = next(batches)
        return network.gradients(windows[batch].T, labels[batch])

    adam.minimize(network, compute_gradients, steps, rate=0.04)
    return LanguageModel(languages.tolist(), network, window)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    language_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add each full text's predicted language and its probability, replacing any existing columns of those names.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no
    languages. Ties go to the language that sorts first. Rows are processed independently without a shuffle.
    """
    labels = np.array([UNDETERMINED, *model.languages], object)

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        probabilities = np.pad(model.pool(texts), ((0, 0), (1, 0)))
        return labels[probabilities.argmax(axis=1)], probabilities.max(axis=1).clip(
            0, 1
        )

    input_text = F.when(
        F.col(text_col).rlike(_LETTER_PATTERN), F.col(text_col)
    ).otherwise("")
    return with_arrow_columns(
        docs, predict, f"`{language_col}` string, `{score_col}` double", input_text
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Return the unchanged rows in one of ``languages`` (default: all of the model's) scoring at least ``min_score``."""
    language_col = unique_column_name(docs, "language")
    score_col = unique_column_name(docs, "score")
    predictions = identify_language(
        docs, model, text_col=text_col, language_col=language_col, score_col=score_col
    )
    is_target_language = F.col(language_col).isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.filter(
        is_target_language & (F.col(score_col) >= min_score)
    ).drop(language_col, score_col)


def _sample_windows(
    texts: DataFrame, window: int, max_windows: int, seed: int
) -> pa.Table:
    counts = (
        texts.groupBy("label").agg(F.sum(F.ceil(F.length("data") / window))).collect()
    )
    fractions = F.create_map(
        *(
            F.lit(x)
            for label, count in counts
            for x in (label, max_windows / len(counts) / count)
        )
    )
    starts = F.explode(F.sequence(F.lit(1), F.length("data"), F.lit(window)))
    return (
        texts.withColumn("digest", F.xxhash64("data", F.lit(seed)))
        .withColumn("start", starts)
        .filter(
            uniform("digest", "start")
            < fractions.cast("map<string,double>")[F.col("label")]
        )
        .select("label", F.substring("data", F.col("start"), window).alias("data"))
        .distinct()
        .orderBy(F.xxhash64("data"), "label")
        .limit(max_windows)
        .toArrow()
    )


def _split_into_windows(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts as padded rows of ``window`` bytes, each row's text index, and each text's size in bytes."""
    data = texts.cast(pa.binary()).fill_null(b"")
    sizes = pc.binary_length(data).to_numpy()
    counts = -(-sizes // window)
    symbols = np.full(counts.sum() * window, PAD, np.int16)
    for start, text in zip(
        (sizes_to_offsets(counts) * window).tolist(), data.to_pylist()
    ):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return symbols.reshape(-1, window), np.repeat(np.arange(len(sizes)), counts), sizes
