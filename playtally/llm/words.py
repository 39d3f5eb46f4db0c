"""Tokenize batches of texts into 64-bit word and shingle hashes.

Words are split on ASCII whitespace (space, and tab through carriage return). Only A-Z are lowercased.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playtally.llm.support import sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in order, and the word count of each text. Null texts are treated as empty."""
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = tokenized.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    text_indices = pc.list_parent_indices(tokenized).to_numpy()
    return hashes[encoded.indices.to_numpy()[is_nonempty]], np.bincount(
        text_indices[is_nonempty], minlength=len(texts)
    )


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct word n-gram hashes. Fewer than ``ngram_size`` words form one shingle."""
    word_hashes, word_counts = hash_words(texts)
    shingles = _hash_ngrams(word_hashes, ngram_size)
    sets = []
    for start, count in zip(
        sizes_to_offsets(word_counts).tolist(), word_counts.tolist()
    ):
        if count >= ngram_size:
            sets.append(
                sorted_distinct(shingles[start : start + count - ngram_size + 1])
            )
        else:
            sets.append(_hash_ngrams(word_hashes[start : start + count], max(count, 1)))
    return sets


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``. For integers this is several times faster than ``numpy.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``ngram_size`` words."""
    hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)
