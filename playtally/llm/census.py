"""Exact document frequencies for all shingles in a corpus.

Nearly every shingle occurs once, so one row per shingle would be mostly overhead. Tasks pre-aggregate
each batch and shuffle the counts as arrays, one per shard of the hash space. Even a shingle that appears
in a third of all documents then costs only one entry per batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.support import (
    MaterializedResult,
    map_batches,
    shuffle_partitions,
    sizes_to_offsets,
)
from playtally.llm.words import shingle_sets

_SHINGLES_PER_SHARD = 1_000_000
_PARTIAL_COUNTS_SCHEMA = "shard int, shingles array<long>, holders array<int>, first_holder array<long>, sharing array<long>"


def count_shingle_frequencies(
    texts: DataFrame, width: int, total_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Count ``width``-word shingles in a DataFrame with ``node`` and ``text`` columns.

    Returns two DataFrames: each ``shingle`` with a document frequency (``holders``) of at least two, and
    each ``node`` containing such shingles with their count (``shared``). ``total_shingles`` is used to
    choose the number of shards.
    """
    num_shards = max(
        total_shingles // _SHINGLES_PER_SHARD + 1, 2 * shuffle_partitions(texts)
    )
    partial_counts = map_batches(
        texts.select("node", "text"),
        lambda batches: _compute_partial_counts(batches, width, num_shards),
        _PARTIAL_COUNTS_SCHEMA,
    )
    counts = MaterializedResult(
        partial_counts.groupBy("shard").applyInArrow(
            _merge_partial_counts, "of_node boolean, key long, count long"
        ),
        "census",
    )
    return (
        counts.rows.filter(~F.col("of_node")).select(
            F.col("key").alias("shingle"), F.col("count").alias("holders")
        ),
        counts.rows.filter("of_node")
        .groupBy(F.col("key").alias("node"))
        .agg(F.sum("count").alias("shared")),
    )


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch], width: int, num_shards: int
) -> Iterator[tuple]:
    """Yield the distinct shingles per batch and shard, each with its document count and a representative node.

    ``sharing`` lists a node once for each shingle it shares within the batch. It is sharded by node to
    avoid skew from sending all nodes with a frequent shingle to one task.
    """
    for batch in batches:
        shingles_by_doc = shingle_sets(batch["text"], width)
        shingles = np.concatenate([np.empty(0, np.int64), *shingles_by_doc])
        nodes = np.repeat(
            batch["node"].to_numpy(),
            [len(doc_shingles) for doc_shingles in shingles_by_doc],
        )
        doc_freqs, is_first = _sum_weights_by_value(
            shingles, np.ones(len(shingles), np.int32)
        )
        sharing_nodes = nodes[doc_freqs > 1]
        yield (
            np.arange(num_shards, dtype=np.int32),
            *_partition_by_shard(
                shingles[is_first] % num_shards,
                num_shards,
                shingles[is_first],
                doc_freqs[is_first],
                nodes[is_first],
            ),
            *_partition_by_shard(sharing_nodes % num_shards, num_shards, sharing_nodes),
        )


def _merge_partial_counts(tallies: pa.Table) -> pa.Table:
    shingles, batch_freqs, first_nodes, sharing_nodes = (
        tallies[name].combine_chunks().flatten().to_numpy()
        for name in ("shingles", "holders", "first_holder", "sharing")
    )
    doc_freqs, is_first = _sum_weights_by_value(shingles, batch_freqs.astype(np.int64))
    is_shared = doc_freqs > 1
    nodes, counts = np.unique(
        np.concatenate((sharing_nodes, first_nodes[is_shared & (batch_freqs == 1)])),
        return_counts=True,
    )
    keys = np.concatenate((nodes, shingles[is_shared & is_first]))
    return pa.table(
        {
            "of_node": np.arange(len(keys)) < len(nodes),
            "key": keys,
            "count": np.concatenate((counts, doc_freqs[is_shared & is_first])),
        }
    )


def _sum_weights_by_value(
    values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight of each entry's value, and a mask selecting one entry per distinct value."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_start = np.ones(len(values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_start)
    totals = np.empty_like(weights)
    is_first = np.zeros(len(values), bool)
    totals[order] = np.repeat(
        np.add.reduceat(weights[order], starts), np.diff(starts, append=len(values))
    )
    is_first[order[starts]] = True
    return totals, is_first


def _partition_by_shard(
    shard_ids: np.ndarray, num_shards: int, *columns: np.ndarray
) -> list[pa.ListArray]:
    """Split each column into one list per shard. Order is preserved because runs of the same node compress well."""
    order = np.argsort(shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable")
    offsets = sizes_to_offsets(np.bincount(shard_ids, minlength=num_shards)).astype(
        np.int32
    )
    return [pa.ListArray.from_arrays(offsets, column[order]) for column in columns]
