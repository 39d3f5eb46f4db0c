"""Fuzzy line deduplication with MinHash, using only built-in Spark functions by default.

Each distinct line gets a signature over its character shingles. Lines that share an LSH bucket become
candidates, are verified by exact Jaccard similarity, and are grouped into connected components with
union-find. Only hashes and positions are shuffled, plus the text of candidate lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.identity import DocumentColumns
from playtally.llm.line_similarity import LineSimilarity
from playtally.llm.support import (
    MaterializedResult,
    broadcast_if_few,
    unique_column_name,
    bind_once,
)
from playtally.llm.union_find import DisjointSets, distinct_pairs
from playtally.session import setting


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str = "n_removed",
) -> DataFrame:
    """Keep the first line of each near-duplicate component and record the number removed in ``removed_col``.

    Text is split on line feeds. Lines are ordered by document id (nulls last) and then by position, so
    duplicates within a document are also removed. Lines shorter than a shingle match only exact
    duplicates. Blank lines are always kept, null text stays null, and text with all its lines removed
    becomes an empty string.

    Every input row is returned. Rows with the same id and text count as one document and get the same
    result. Other columns pass through, but an existing ``removed_col`` is overwritten. Long lines are
    never truncated.
    """
    doc_cols = DocumentColumns(id_col, text_col)
    texts = docs.select(doc_cols.key, F.col(text_col).alias("text"))
    lines = _explode_lines(texts)
    positions = MaterializedResult(lines.drop("line"), "places").rows
    # The aggregation does one lookup per shingle, so the grouping key is a single number. Spark's fast hash map
    # should hold all of a task's lines, and its default capacity is too small.
    with setting(
        docs.sparkSession, "spark.sql.codegen.aggregate.fastHashMap.capacityBit", 20
    ):
        signatures = MaterializedResult(
            similarity.buckets(lines.select("node", "line")), "bands"
        ).rows
    components = _link(signatures, positions, texts, similarity)

    occurrences = components.find(
        positions.select("node", F.struct("doc", "at").alias("place"))
    )
    component_stats = occurrences.groupBy("root").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    first_occurrences = MaterializedResult(
        component_stats.filter(F.col("size") > 1).drop("size"), "firsts"
    )
    duplicates = occurrences.join(first_occurrences.lookup(), "root").filter(
        F.col("place") != F.col("first")
    )
    removals = MaterializedResult(duplicates.select("place.*"), "removals")

    indices_col = unique_column_name(docs, "gone")
    removals_by_doc = removals.rows.groupBy("doc").agg(
        F.collect_set("at").alias(indices_col)
    )
    joined = doc_cols.join(
        docs, broadcast_if_few(removals_by_doc, removals.count), "left"
    )
    deduped_text = bind_once(
        F.split(text_col, "\n"), lambda lines: _drop_lines_at(lines, F.col(indices_col))
    )
    return joined.withColumns(
        {
            text_col: F.when(F.col(indices_col).isNull(), F.col(text_col)).otherwise(
                deduped_text
            ),
            removed_col: F.coalesce(F.array_size(indices_col), F.lit(0)).cast("long"),
        }
    ).drop(indices_col)


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its ``doc``, line index (``at``) and content hash (``node``)."""
    lines = texts.select("doc", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    is_non_blank = (F.ascii("line") > ord(" ")) | F.col("line").rlike(r"\S")
    return lines.filter(is_non_blank).withColumn("node", F.xxhash64("line"))


def _link(
    signatures: DataFrame,
    positions: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
) -> DisjointSets:
    """Build connected components from verified candidates. ``signatures`` has one row of ``buckets`` per ``node``.

    Each line is first compared with its bucket's pivot: the most frequent line, usually the original.
    Only lines still outside the pivot's component are then compared with the rest of the bucket, which
    avoids generating all pairs in a large near-duplicate cluster. In this second join, sketches prune
    most false positives before they are shuffled.
    """
    node_buckets = signatures.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = MaterializedResult(
        node_buckets.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .select("bucket"),
        "buckets",
    )
    postings = MaterializedResult(
        node_buckets.join(shared_buckets.lookup(), "bucket", "left_semi"), "postings"
    ).rows
    nodes = MaterializedResult(postings.select("node").distinct(), "nodes")
    occurrences = positions.join(nodes.lookup(), "node")
    lines = MaterializedResult(
        _fetch_line_texts(occurrences, nodes.count, texts), "lines"
    ).rows

    components = DisjointSets()
    with_counts = postings.join(
        broadcast_if_few(occurrences.groupBy("node").count(), nodes.count), "node"
    )
    pivots = with_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "node"))["node"].alias("original")
    )
    postings = postings.join(MaterializedResult(pivots, "originals").lookup(), "bucket")
    pivot_pairs = MaterializedResult(
        distinct_pairs(postings, "node", "original"), "pairs"
    )
    components.union(similarity.like_pairs(pivot_pairs.rows, lines))

    non_pivots = components.find(
        components.find(postings.filter(F.col("node") != F.col("original"))),
        "original",
        "main",
    )
    non_pivots = non_pivots.select(
        "bucket", "node", "root", (F.col("root") != F.col("main")).alias("apart")
    )
    unresolved = (
        non_pivots.groupBy("bucket")
        .agg((F.bool_or("apart") & (F.count("*") > 1)).alias("open"))
        .filter("open")
    )
    members = MaterializedResult(
        non_pivots.join(
            MaterializedResult(unresolved.select("bucket"), "buckets").lookup(),
            "bucket",
        ),
        "members",
    ).rows
    member_lines = lines.join(
        MaterializedResult(members.select("node").distinct(), "nodes").lookup(), "node"
    )
    members = members.join(
        MaterializedResult(similarity.sketches(member_lines), "sketches").rows, "node"
    )
    is_canonical = ~F.col("y.apart") | (F.col("x.root") < F.col("y.root"))
    pairs = (
        members.filter("apart")
        .alias("x")
        .join(members.alias("y"), "bucket")
        .filter(is_canonical & similarity.may_be_alike())
    )
    # Rows with two sketches are wide, and the JVM does not JIT-compile generated methods above this many bytes.
    with setting(texts.sparkSession, "spark.sql.codegen.hugeMethodLimit", 8000):
        new_pairs = MaterializedResult(
            distinct_pairs(pairs).join(
                pivot_pairs.lookup(), ["low", "high"], "left_anti"
            ),
            "pairs",
        )
    components.union(similarity.like_pairs(new_pairs.rows, lines))
    return components


def _fetch_line_texts(
    positions: DataFrame, node_count: int, texts: DataFrame
) -> DataFrame:
    """Fetch the ``line`` for each of the ``node_count`` nodes in ``positions`` from its first occurrence."""
    first_positions = positions.groupBy("node").agg(
        F.min(F.struct("doc", "at")).alias("place")
    )
    nodes_by_doc = first_positions.groupBy("place.doc").agg(
        F.collect_list(F.struct("node", "place.at")).alias("wanted")
    )
    selected_lines = bind_once(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "wanted",
            lambda x: F.struct(x["node"].alias("node"), lines[x["at"]].alias("line")),
        ),
    )
    return (
        texts.join(broadcast_if_few(nodes_by_doc, node_count), "doc")
        .select(F.inline(selected_lines))
        .distinct()
    )


def _drop_lines_at(lines: Column, indices: Column) -> Column:
    remaining_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), indices)
    return F.concat_ws("\n", F.transform(remaining_indices, lambda i: lines[i]))
