"""Document fingerprints by one-permutation MinHash, in built-in functions only.

Each shingle is hashed once and falls into one bin (Li, Owen and Zhang, 2012). Empty bins borrow from
filled ones by optimal densification (Shrivastava, 2017). Only the lowest bits of each minimum are kept
(Li and König, 2010), and comparison corrects for the bins that agree by chance.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.text import lower
from playtally.llm.support import bind_once, text_or_empty
from playtally.llm.words import WORD_PATTERN

_RANK_BITS = 46
_DIRECT_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprints of ``bins`` values of ``bits`` bits over shingles of ``words`` words, packed into longs."""

    bins: int = 256
    bits: int = 4
    words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins.bit_count() != 1
            or not 64 <= self.bins <= 1 << 16
        ):
            raise ValueError(
                "bins must be a power of two from 64 to 65536, and bits one up to 32"
            )

    def add_to(
        self,
        docs: DataFrame,
        *,
        text_col: str = "text",
        fingerprint_col: str = "fingerprint"
    ) -> DataFrame:
        """Add each whole text's fingerprint, replacing a column of that name. Nothing is shuffled.

        Words are lower-cased and parted by ASCII white space. A text with too few words is one
        shingle, so all texts that are null, empty or blank share a fingerprint. Rows are independent,
        and equal texts always have equal fingerprints.
        """
        words = F.regexp_extract_all(
            lower(text_or_empty(text_col)), F.lit(WORD_PATTERN), 0
        )
        minima = self._bin_minima(bind_once(words, self._shingle_hashes))
        return docs.withColumn(
            fingerprint_col, bind_once(bind_once(minima, self._densify), self._pack)
        )

    def likeness(self, first: str | Column, second: str | Column) -> Column:
        """An estimate from 0 to 1 of the Jaccard similarity behind two fingerprints; null if either is."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = F.lit(lowest_bits - (lowest_bits >> 63 << 64))

        def differing(one: Column, other: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(one.bitwiseXOR(other), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
            )

        unequal = F.aggregate(
            F.zip_with(first, second, differing),
            F.lit(0),
            lambda total, count: total + count,
        )
        corrected = 1 - unequal / (self.bins * (1 - 0.5**self.bits))
        return bind_once(
            corrected, lambda estimate: F.when(estimate < 0, 0.0).otherwise(estimate)
        )

    @staticmethod
    def to_hex(fingerprint: str | Column) -> Column:
        """A fingerprint as lower-case hexadecimal digits."""
        return F.lower(
            F.array_join(
                F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
            )
        )

    def _shingle_hashes(self, words: Column) -> Column:
        """A hash per shingle: its bin in the high bits, then its rank. It is odd, unlike the bins' borders."""
        unused_bits = 64 - _RANK_BITS - (self.bins.bit_length() - 1)

        def hashed(start: Column) -> Column:
            shingle = F.xxhash64(
                *(F.get(words, start + offset) for offset in range(self.words))
            )
            return F.shiftrightunsigned(shingle, unused_bits).bitwiseOR(1)

        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - self.words, F.lit(0))),
            hashed,
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Each bin's least hash, or null. Sorted among the hashes, a bin's border is followed by just that."""
        borders = F.sequence(
            F.lit(0), F.lit(self.bins << _RANK_BITS), F.lit(1 << _RANK_BITS)
        )
        followers = bind_once(
            F.sort_array(F.concat(hashes, borders)),
            lambda ordered: F.filter(
                ordered, lambda _, at: F.get(ordered, at - 1).bitwiseAND(1) == 0
            ),
        )
        return F.transform(
            followers, lambda value: F.when(value.bitwiseAND(1) == 1, value)
        )

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin from the first filled one in a random order of probes that is the bin's own.

        After a few direct probes the order goes on by a hash of both bins, so that its first filled bin
        is found by looking at the filled ones alone. A borrowed value is hashed with its new bin, so
        that bins with one donor do not agree by chance all at once.
        """

        def borrowed(filled: Column, own: Column) -> Column:
            probes = (
                F.hash(own, F.lit(attempt)).bitwiseAND(self.bins - 1)
                for attempt in range(_DIRECT_PROBES)
            )
            ordered = F.transform(
                filled,
                lambda value: F.struct(
                    F.hash(own, F.shiftright(value, _RANK_BITS)), value.alias("value")
                ),
            )
            donor = F.coalesce(
                *(F.get(minima, probe) for probe in probes),
                F.array_min(ordered)["value"]
            )
            return F.xxhash64(donor, own)

        return bind_once(
            F.filter(minima, lambda value: value.isNotNull()),
            lambda filled: F.transform(
                minima, lambda value, own: F.coalesce(value, borrowed(filled, own))
            ),
        )

    def _pack(self, values: Column) -> Column:
        per_word = 64 // self.bits

        def append(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(
                F.shiftright(value, 1).bitwiseAND((1 << self.bits) - 1)
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(per_word)),
            lambda start: F.aggregate(
                F.slice(values, start, per_word), F.lit(0).cast("long"), append
            ),
        )
