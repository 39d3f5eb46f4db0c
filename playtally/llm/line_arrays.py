"""The likeness of lines, computed in NumPy. It takes less processor time than built-in functions do."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playtally.llm.line_similarity import SKETCH_WORDS, LineSimilarity
from playtally.llm.support import sizes_to_offsets, with_arrow_columns
from playtally.llm.words import sorted_distinct

_CHUNK_CHARS = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.iinfo(np.uint64).max


class ArrayLineSimilarity(LineSimilarity):
    """The same measure, bands and sketches, for executors that can run Python."""

    def buckets(self, lines: DataFrame) -> DataFrame:
        def compute(texts: pa.Array) -> tuple[pa.Array]:
            minima = np.concatenate(
                [self._minima(*chunk) for chunk in self._shingles(texts)]
            )
            buckets = np.arange(self.bands, dtype=np.uint64)
            for row in np.split(minima, self.band_rows, axis=1):
                buckets = _mix_hash(buckets) + row
            offsets = np.arange(0, buckets.size + 1, self.bands, dtype=np.int32)
            return (pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel()),)

        return (
            with_arrow_columns(lines, compute, "buckets array<long>", "line")
            .drop("line")
            .distinct()
        )

    def sketches(self, lines: DataFrame) -> DataFrame:
        def compute(texts: pa.Array) -> tuple:
            sizes = np.empty(len(texts), np.int64)
            words = np.empty((len(texts), SKETCH_WORDS), np.uint64)
            for row, shingles in enumerate(self._sets(texts)):
                bits = np.zeros(64 * SKETCH_WORDS, bool)
                bits[shingles.view(np.int64) & len(bits) - 1] = True
                sizes[row], words[row] = len(shingles), np.packbits(bits).view(
                    np.uint64
                )
            return (
                sizes,
                sizes - np.bitwise_count(words).sum(axis=1, dtype=np.int64),
                *words.view(np.int64).T,
            )

        schema = ", ".join(
            [
                "size long",
                "hidden long",
                *(f"word_{n} long" for n in range(SKETCH_WORDS)),
            ]
        )
        return with_arrow_columns(lines, compute, schema, "line").drop("line")

    def like_pairs(self, pairs: DataFrame, lines: DataFrame) -> DataFrame:
        def is_alike(one: np.ndarray, other: np.ndarray) -> bool:
            common = np.count_nonzero(
                other.take(other.searchsorted(one), mode="clip") == one
            )
            return bool(common / (len(one) + len(other) - common) >= self.threshold)

        def compute(ones: pa.Array, others: pa.Array) -> tuple[list[bool]]:
            return (list(map(is_alike, self._sets(ones), self._sets(others))),)

        low, high = pairs.columns
        both = pairs.join(lines.toDF(low, "one"), low).join(
            lines.toDF(high, "other"), high
        )
        return (
            with_arrow_columns(both, compute, "alike boolean", "one", "other")
            .filter("alike")
            .select(low, high)
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for hashes, counts in self._shingles(texts):
            yield from (
                sorted_distinct(hashes[start:end])
                for start, end in pairwise(sizes_to_offsets(counts).tolist())
            )

    def _minima(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        own = np.full((len(counts), self.bins), _EMPTY, np.uint64)
        bins = (hashes.astype(np.uint32) & 0xFFFF) * np.uint32(self.bins) >> 16
        np.minimum.at(
            own.ravel(),
            np.repeat(np.arange(0, own.size, self.bins), counts) + bins,
            hashes,
        )
        minima = own
        for donors in zip(*self.donors):
            minima = np.where(minima == _EMPTY, own[:, donors], minima)
        return np.where(minima == _EMPTY, own.min(axis=1, keepdims=True), minima)

    def _shingles(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For as many lines at a time as fit the processor's cache: their shingles' hashes, and how many each has."""
        # No line holds a line feed, so these make a short line one shingle of its own.
        padded = pc.utf8_rpad(texts, self.chars, "\n")
        starts = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        lines = padded.to_pylist()
        firsts = np.flatnonzero(np.diff(starts[:-1] // _CHUNK_CHARS, prepend=-1))
        for first, beyond in pairwise([*firsts.tolist(), len(lines)]):
            hashes = np.frombuffer(
                "".join(lines[first:beyond]).encode("utf-32-le"), np.uint32
            ).astype(np.uint64)
            covered = 1
            while covered < self.chars:
                step = min(covered, self.chars - covered)
                hashes = (
                    _mix_hash(hashes[:-step] + np.uint64(covered << 32)) + hashes[step:]
                )
                covered = covered + step
            ends = starts[first + 1 : beyond + 1] - starts[first]
            within_a_line = np.ones(ends[-1], bool)
            within_a_line[ends[:, None] - np.arange(1, self.chars)] = False
            yield _mix_hash(hashes[within_a_line[: len(hashes)]]), np.diff(
                ends, prepend=0
            ) - self.chars + 1


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed
