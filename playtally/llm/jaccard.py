"""An exact Jaccard self-join on word shingles using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

With every set sorted by ascending shingle frequency, two similar sets must share a shingle within their
prefixes. Candidate pairs go through length, positional and suffix filters, and are verified once.

A large cluster of near-duplicates would produce a quadratic number of candidates. To avoid this, each
document is first compared with one central document per prefix shingle, and a second pass compares only
pairs that are still in different components. The components are identical to those of the full join.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.census import count_shingle_frequencies
from playtally.llm.identity import DocumentColumns
from playtally.llm.support import MaterializedResult, to_list_array, with_arrow_columns
from playtally.llm.union_find import (
    DisjointSets,
    distinct_pairs,
    filter_mixed_buckets,
    pairs_across_sets,
)
from playtally.llm.words import shingle_sets

_SUFFIX_DEPTH = 2


class JaccardJoin:
    """Finds connected components of documents linked by a Jaccard similarity of at least ``threshold``.

    A document is represented by its distinct ``words``-word shingles, compared as 64-bit hashes. A shorter
    text forms a single shingle. A null, empty or blank text has no shingles and is never linked. Rows with
    the same id and text count as one document, and null ids sort last. Other columns are never read, and
    texts are never truncated. The join runs eagerly on construction.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        threshold: float = 0.75,
        words: int = 5,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._docs = docs
        self._identity = DocumentColumns(id_col, text_col)
        self._words = words
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._texts = docs.select(self._identity.key, F.col(text_col).alias("text"))
        self._members = MaterializedResult(self._describe(), "members").rows
        self._sets = DisjointSets()
        self._link(MaterializedResult(self._ordered_sets(), "sets").rows)

    def components(self) -> DataFrame:
        """Return each input row's id, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
        return self._with_leaders().select(
            F.col("doc.id").alias(self._identity.id_col),
            F.col("size").alias("n_shingles"),
            F.col("leader.id").alias("component_id"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping only the row with the smallest id in each component."""
        doc_counts = (
            self._with_leaders()
            .groupBy("doc", (F.col("doc") == F.col("leader")).alias("leads"))
            .count()
        )
        duplicates = MaterializedResult(
            doc_counts.filter(~F.col("leads") | (F.col("count") > 1)), "surplus"
        )
        unique_rows = self._identity.join(
            self._docs, duplicates.lookup().select("doc"), "left_anti"
        )
        duplicated_leaders = duplicates.lookup().filter("leads").select("doc")
        if duplicated_leaders.isEmpty():
            return unique_rows
        duplicated_rows = self._identity.join(
            self._docs, duplicated_leaders, "left_semi"
        )
        return unique_rows.unionByName(
            duplicated_rows.dropDuplicates(list(self._identity))
        )

    def _describe(self) -> DataFrame:
        """Compute the ``size`` and ``digest`` of each row's shingle set. Identical sets have the same digest."""
        words = self._words

        def summarize_sets(texts: pa.Array) -> tuple[list, list]:
            sets = shingle_sets(texts, words)
            return [len(shingles) for shingles in sets], [
                xxhash.xxh3_128_digest(shingles) for shingles in sets
            ]

        return with_arrow_columns(
            self._texts, summarize_sets, "size long, digest binary", "text"
        ).drop("text")

    def _ordered_sets(self) -> DataFrame:
        """Return the ``size`` and sorted shared-shingle ``ranks`` of each distinct set that could have a match.

        Shingles unique to one set are omitted: as the rarest, they would sort first and match nothing.
        """
        non_empty = self._members.filter(F.col("size") > 0)
        distinct_df = non_empty.groupBy("digest", "size").agg(F.min("doc").alias("doc"))
        self._distinct = MaterializedResult(
            distinct_df.withColumn("node", _node_id()), "distinct"
        ).rows
        duplicates = MaterializedResult(
            non_empty.join(self._distinct, "doc", "left_anti").select("doc"), "copies"
        )
        deduplicated = self._texts.join(
            duplicates.lookup(), "doc", "left_anti"
        ).withColumn("node", _node_id())
        total_shingles = self._distinct.agg(F.sum("size")).first()[0] or 0
        frequencies, shared_counts = count_shingle_frequencies(
            deduplicated, self._words, total_shingles
        )

        candidates = self._distinct.join(shared_counts, "node").filter(
            self._reaches(F.col("shared"), F.col("size"))
        )
        texts = self._texts.join(
            MaterializedResult(
                candidates.select("doc", "node", "size"), "hopeful"
            ).lookup(),
            "doc",
        )
        words = self._words
        sets = with_arrow_columns(
            texts,
            lambda batch: (to_list_array(shingle_sets(batch, words), np.int64),),
            "own array<long>",
            "text",
        )
        # Pack the sort key into one long: log-scaled frequency (three buckets per doubling), then hash.
        frequency_bucket = F.least(
            F.round(3 * F.log2("holders")).cast("long"), F.lit(127)
        )
        rank = F.shiftleft(frequency_bucket, 56).bitwiseOR(
            F.shiftrightunsigned("shingle", 8)
        )
        exploded = sets.select("node", "size", F.explode("own").alias("shingle")).join(
            frequencies, "shingle"
        )
        return exploded.groupBy("node", "size").agg(
            F.sort_array(F.collect_set(rank)).alias("ranks")
        )

    def _link(self, sets: DataFrame) -> None:
        prefix_length = F.size("ranks") - self._least_overlap(F.col("size")) + 1
        postings = sets.select(
            "node",
            "size",
            F.size("ranks").alias("shared"),
            F.posexplode(
                F.slice("ranks", 1, F.greatest(prefix_length, F.lit(0)).cast("int"))
            ).alias("at", "bucket"),
        ).select(
            "bucket", "node", "size", (F.col("shared") - F.col("at")).alias("ahead")
        )
        postings = MaterializedResult(postings, "postings").rows

        # The member with the lowest share of rarer shingles has the least unique content, so it is closest to the rest.
        center = F.max(
            F.struct(
                (F.col("ahead") / F.col("size")).alias("share"), "node", "size", "ahead"
            )
        )
        centers = (
            postings.groupBy("bucket")
            .agg(center.alias("centre"))
            .select("bucket", "centre.*")
        )
        with_centers = postings.alias("x").join(
            MaterializedResult(centers, "centres").rows.alias("y"), "bucket"
        )
        center_pairs = MaterializedResult(
            distinct_pairs(with_centers.filter(self._passes_filters())), "pairs"
        ).rows
        self._sets.union(self._verified(center_pairs, sets))

        mixed_buckets = MaterializedResult(
            filter_mixed_buckets(self._sets.find(postings), "root"), "contested"
        ).rows
        # The smaller set of a pair can be indexed by a shorter prefix, because the other set is at least as large.
        indexed = mixed_buckets.filter(
            self._suffices(F.col("ahead"), 2 * F.col("size"))
        )
        is_smaller = F.struct("y.size", "y.node") < F.struct("x.size", "x.node")
        roots_differ = F.col("root") != F.col("other_root")
        remaining_pairs = distinct_pairs(
            pairs_across_sets(
                mixed_buckets,
                indexed,
                roots_differ,
                is_smaller & self._passes_filters(),
            )
        )
        self._sets.union(
            self._verified(
                remaining_pairs.join(center_pairs, ["low", "high"], "left_anti"), sets
            )
        )

    def _passes_filters(self) -> Column:
        """Apply the length filter and the positional filter (enough shingles must remain in both ``x`` and ``y``)."""
        length_filter = self._reaches(
            F.least("x.size", "y.size"), F.greatest("x.size", "y.size")
        )
        return length_filter & self._suffices(
            F.least("x.ahead", "y.ahead"), F.col("x.size") + F.col("y.size")
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        joined = pairs.join(sets.toDF("low", "low_size", "low_ranks"), "low")
        joined = joined.join(sets.toDF("high", "high_size", "high_ranks"), "high")
        min_overlap = _ceil_multiply(
            F.col("low_size") + F.col("high_size"),
            self._threshold / (1 + self._threshold),
        )
        checked = with_arrow_columns(
            joined,
            _verify_overlaps,
            "linked boolean",
            "low_ranks",
            "high_ranks",
            min_overlap,
        )
        return checked.filter("linked").select("low", "high")

    def _with_leaders(self) -> DataFrame:
        with_roots = self._sets.find(self._distinct)
        leaders = MaterializedResult(
            with_roots.groupBy("root").agg(F.min("doc").alias("leader")), "leaders"
        ).rows
        leader_lookup = MaterializedResult(
            with_roots.join(leaders, "root").select("digest", "leader"), "led"
        ).rows
        return self._members.join(leader_lookup, "digest", "left").withColumn(
            "leader", F.coalesce("leader", "doc")
        )

    def _least_overlap(self, size: Column) -> Column:
        return _ceil_multiply(size, self._threshold)

    def _reaches(self, overlap: Column, size: Column) -> Column:
        return overlap >= self._least_overlap(size)

    def _suffices(self, overlap: Column, combined_size: Column) -> Column:
        return self._reaches(overlap, combined_size - overlap)


def symmetric_difference_lower_bound(
    left: np.ndarray, right: np.ndarray, depth: int = _SUFFIX_DEPTH
) -> int:
    """Return a lower bound on the size of the symmetric difference of two sorted sets (the suffix filter).

    Both sets are split at the median of ``right``. Any size difference between corresponding parts is unmatched.
    """
    if not depth or not len(left) or not len(right):
        return abs(len(left) - len(right))
    mid = len(right) // 2
    split = int(left.searchsorted(right[mid]))
    found = int(split < len(left) and left[split] == right[mid])
    prefix_bound = symmetric_difference_lower_bound(
        left[:split], right[:mid], depth - 1
    )
    return (
        prefix_bound
        + 1
        - found
        + symmetric_difference_lower_bound(
            left[split + found :], right[mid + 1 :], depth - 1
        )
    )


def _verify_overlaps(
    firsts: pa.ListArray, seconds: pa.ListArray, needs: pa.Array
) -> tuple[list[bool]]:
    results = []
    for left, right, min_overlap in zip(firsts, seconds, needs.to_pylist()):
        left = left.values.to_numpy()
        right = right.values.to_numpy()
        passes_suffix_filter = (
            symmetric_difference_lower_bound(left, right)
            <= len(left) + len(right) - 2 * min_overlap
        )
        results.append(
            passes_suffix_filter
            and len(np.intersect1d(left, right, assume_unique=True)) >= min_overlap
        )
    return (results,)


def _node_id() -> Column:
    """Return a deterministic node id that any task can compute from the document key."""
    return F.xxhash64("doc")


def _ceil_multiply(count: Column, ratio: Fraction) -> Column:
    """Return ``ceil(count * ratio)`` using integer arithmetic, so that a pair exactly at the threshold is linked."""
    return F.call_function(
        "div",
        count * ratio.numerator + (ratio.denominator - 1),
        F.lit(ratio.denominator),
    )
