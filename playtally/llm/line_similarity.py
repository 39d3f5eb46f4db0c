"""Line similarity over character shingles: MinHash LSH, a bitmap prefilter and exact Jaccard verification.

A corpus has one shingle per character, so signatures are computed with explode and aggregate, which
Spark compiles into a single loop. Higher-order functions are interpreted, so they run only on candidates.
"""

import math
import random
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.support import bind_once

_DONORS = 4
SKETCH_WORDS = 64


@dataclass(frozen=True)
class LineSimilarity:
    """Matches lines whose ``chars``-character shingle sets have a Jaccard similarity of at least ``threshold``.

    Signatures use enough bands of ``band_rows`` MinHash values to find a pair exactly at the threshold
    with probability ``recall``; recall is higher for more similar pairs. Increasing ``band_rows`` requires
    more bands but produces fewer false positives, which pays off on larger corpora.
    """

    threshold: float = 0.8
    chars: int = 8
    band_rows: int = 4
    recall: float = 0.99

    @property
    def bands(self) -> int:
        """The number of LSH bands per signature."""
        miss_prob = 1 - self.threshold**self.band_rows
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    @cached_property
    def bins(self) -> int:
        """The number of MinHash values per signature."""
        return self.bands * self.band_rows

    @cached_property
    def donors(self) -> list[list[int]]:
        """The fallback bins for each bin, tried in order when it is empty (densification)."""
        other_bins = ([n for n in range(self.bins) if n != i] for i in range(self.bins))
        return [
            random.Random(i).sample(others, min(_DONORS, len(others)))
            for i, others in enumerate(other_bins)
        ]

    def buckets(self, lines: DataFrame) -> DataFrame:
        """Return the distinct rows of ``lines`` with ``line`` replaced by its LSH ``buckets``, one hash per band.

        Uses one-permutation hashing: each shingle is hashed once into a bin, and each bin keeps its minimum.
        An empty bin falls back to its first non-empty donor bin, then to the overall minimum. In either
        case, the probability that two lines collide in a bin equals their similarity.
        """
        bins = self.bins
        key_cols = lines.drop("line").columns
        shingle_bytes = 2 * self.chars
        # Fixed-width code units make each shingle a direct slice; UTF-8 would need a scan from the line's start.
        starts = F.sequence(
            F.lit(1),
            F.greatest(F.length("units") - shingle_bytes + 1, F.lit(1)),
            F.lit(2),
        )
        minhashes = (
            lines.withColumn("units", F.encode("line", "UTF-16BE"))
            .withColumn("start", F.explode(starts))
            .withColumn(
                "value", F.hash(F.substring("units", F.col("start"), shingle_bytes))
            )
            .withColumn(
                "bin", F.shiftright(F.col("value").bitwiseAND(0xFFFF) * bins, 16)
            )
            .groupBy(key_cols)
            .agg(
                *(
                    F.expr(f"min(value) FILTER (WHERE bin = {n}) AS bin_{n}")
                    for n in range(bins)
                )
            )
            .withColumn(
                "lowest", F.array_min(F.array(*(f"bin_{n}" for n in range(bins))))
            )
        )

        def densify_bin(index: int) -> str:
            return f"coalesce({', '.join(f'bin_{n}' for n in (index, *self.donors[index]))}, lowest)"

        bands = (
            f"xxhash64({n}, {', '.join(map(densify_bin, range(n, bins, self.bands)))})"
            for n in range(self.bands)
        )
        return minhashes.select(
            *key_cols, F.expr(f"array({', '.join(bands)}) AS buckets")
        )

    def sketches(self, lines: DataFrame) -> DataFrame:
        """Return a sketch per ``node``: shingle set ``size``, bitmap words and bit collision count (``hidden``)."""
        words = range(SKETCH_WORDS)
        # The aggregation reuses this partitioning, so Spark shuffles lines rather than exploded shingles.
        hashed = lines.repartition("node").select(
            "node", _evaluate_once(self._shingles("line")).alias("shingles")
        )
        bitmap = (
            F.expr(f"coalesce(bit_or(bit) FILTER (WHERE word = {n}), 0L) AS word_{n}")
            for n in words
        )
        return (
            hashed.select(
                "node", F.explode(F.array_distinct("shingles")).alias("value")
            )
            .withColumn(
                "word",
                F.shiftright("value", 6).bitwiseAND(SKETCH_WORDS - 1).cast("int"),
            )
            .withColumn("bit", F.expr("shiftleft(1L, int(value & 63))"))
            .groupBy("node")
            .agg(F.count("*").cast("int").alias("size"), *bitmap)
            .withColumn(
                "hidden",
                F.expr(" - ".join(["size", *(f"bit_count(word_{n})" for n in words)])),
            )
        )

    def may_be_alike(self) -> Column:
        """Return a prefilter condition on the sketches aliased ``x`` and ``y``. It has no false negatives.

        The bitmaps' Hamming distance plus the difference in collision counts is a lower bound on the size
        of the symmetric difference. Bitmaps are compared only if the size filter passes.
        """
        hamming_sql = " + ".join(
            f"bit_count(x.word_{n} ^ y.word_{n})" for n in range(SKETCH_WORDS)
        )
        max_diff = F.ceil(
            (F.col("x.size") + F.col("y.size"))
            * ((1 - self.threshold) / (1 + self.threshold))
        )
        size_filter = F.abs(F.col("x.size") - F.col("y.size")) <= max_diff
        return size_filter & (
            F.expr(f"{hamming_sql} + abs(x.hidden - y.hidden)") <= max_diff
        )

    def like_pairs(self, pairs: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the node ``pairs`` that meet the Jaccard threshold, using 64-bit hashes of all their shingles.

        Lines are joined before shingling because the text is an eighth of the size of its shingle set.
        """
        low_col, high_col = pairs.columns
        joined = pairs.join(lines.toDF(low_col, "one"), low_col).join(
            lines.toDF(high_col, "other"), high_col
        )
        for side in ("one", "other"):
            joined = joined.withColumn(side, _evaluate_once(self._shingles(side)))
        joined = joined.withColumn(
            "own", _evaluate_once(F.size(F.array_except("one", "other")))
        )
        joined = joined.withColumn(
            "common", _evaluate_once(F.size(F.array_distinct("one")) - F.col("own"))
        )

        def is_match(other_size: Column) -> Column:
            return F.col("common") / (other_size + F.col("own")) >= self.threshold

        # Deduplicate the other side's shingles only if the lower and upper bounds on its set size are inconclusive.
        may_match = is_match(F.col("common"))
        must_match = is_match(F.size("other"))
        return joined.filter(
            may_match & (must_match | is_match(F.size(F.array_distinct("other"))))
        ).select(low_col, high_col)

    def _shingles(self, line_col: str) -> Column:
        """Return a line's shingle hashes. A line shorter than ``chars`` yields a single shingle.

        Deduplication is deferred to a later step, which has no lambda and can therefore use codegen.
        """
        shingle_bytes = 4 * self.chars

        def hash_shingles(encoded: Column) -> Column:
            starts = F.sequence(
                F.lit(1),
                F.greatest(F.length(encoded) - shingle_bytes + 1, F.lit(1)),
                F.lit(4),
            )
            return F.transform(
                starts,
                lambda start: F.xxhash64(F.substring(encoded, start, shingle_bytes)),
            )

        return bind_once(F.encode(line_col, "UTF-32"), hash_shingles)


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so Spark does not inline it into every filter and join condition that uses it."""
    return F.explode(F.array(expr))
