"""Main-text extraction from web pages using per-host wrapper induction.

Each task infers partial wrappers from the pages it reads, and only these small wrappers are shuffled and
merged. Every page contributes, and the pages of a heavily skewed host are never shuffled to one partition.
"""

import zlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.text import lower
from playtally.llm.article import extract_article_text
from playtally.llm.markup import parse
from playtally.llm.support import (
    MaterializedResult,
    unique_column_name,
    map_batches,
    iter_rows,
    text_or_empty,
    with_arrow_columns,
)
from playtally.llm.wrappers import MAX_TERMS, Term

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_OPEN_HOSTS, _TRIM_EVERY, _FAN_IN = 256, 32, 512
_MOST_LARGE_HOSTS = 256


def infer_wrappers(
    pages: DataFrame, *, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return each ``host`` with its number of ``pages`` and its ``wrapper``, serialized for ``Term.from_json``."""
    with_host = pages.select(
        _extract_host(url_col).alias("host"), text_or_empty(html_col).alias("html")
    )
    wrappers = map_batches(
        with_host, _infer_partial_wrappers, "host string, pages long, wrapper string"
    )
    wrappers = wrappers.withColumn("part", F.spark_partition_id())
    num_partitions = max(with_host.rdd.getNumPartitions(), 2)
    while num_partitions > 1:
        grouped = wrappers.withColumn(
            "group", F.floor(F.col("part") / _FAN_IN)
        ).repartition("host", "group")
        ordered = grouped.sortWithinPartitions(
            "host", "group", "part", "wrapper"
        ).select("host", "group", "wrapper")
        wrappers = map_batches(
            ordered,
            _merge_wrappers,
            "host string, part long, pages long, wrapper string",
        )
        num_partitions = -(-num_partitions // _FAN_IN)
    return wrappers.drop("part")


def extract_main_text(
    pages: DataFrame,
    *,
    url_col: str = "url",
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add each page's article text as ``text_col``, replacing any existing column of that name.

    Menus, headers, footers, sidebars, notices, ads, forms, comments, scripts and styles are removed.
    HTML entities are decoded, whitespace is collapsed, and blocks are joined with a single space.

    Null or empty HTML yields an empty string. Pages without a usable URL are grouped under one host, and
    extraction for a single-page host relies on that page's markup alone. Duplicate rows are preserved and
    do not cause a page's text to be treated as boilerplate. Pages are never truncated.
    """
    wrappers = MaterializedResult(
        infer_wrappers(pages, url_col=url_col, html_col=html_col), "wrappers"
    ).rows
    total_pages = wrappers.agg(F.sum("pages")).first()[0] or 0
    host_col = unique_column_name(pages, "host")
    wrapper_col = unique_column_name(pages, "wrapper")
    # Broadcast the wrappers of large hosts to avoid shuffling their pages. Both their count and size are bounded.
    is_large = F.col("pages") * _MOST_LARGE_HOSTS >= total_pages
    large_hosts = F.broadcast(
        wrappers.filter(is_large).select("host", "wrapper").toDF(host_col, wrapper_col)
    )
    small_hosts = (
        wrappers.filter(~is_large).select("host", "wrapper").toDF(host_col, wrapper_col)
    )
    with_host = pages.withColumn(host_col, _extract_host(url_col))
    joined = with_host.join(large_hosts, host_col).unionByName(
        with_host.join(large_hosts, host_col, "left_anti").join(small_hosts, host_col)
    )
    extracted = with_arrow_columns(
        joined,
        _extract_text_batch,
        f"`{text_col}` string",
        text_or_empty(html_col),
        wrapper_col,
    )
    return extracted.drop(host_col, wrapper_col)


def _extract_host(url_col: str) -> Column:
    return lower(F.regexp_extract(text_or_empty(url_col), _HOST, 1))


def _infer_partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    wrappers: dict[str, Term] = {}

    def flush() -> tuple:
        terms = wrappers.values()
        columns = (
            list(wrappers),
            [term.sightings for term in terms],
            [term.to_json() for term in terms],
        )
        wrappers.clear()
        return columns

    for host, html in iter_rows(batches):
        page_wrapper = Term.of(parse(html), zlib.crc32(html.encode()))
        if html.count("<") > MAX_TERMS:
            page_wrapper.trim()
        if wrapper := wrappers.get(host):
            wrapper.absorb(page_wrapper)
            if wrapper.sightings % _TRIM_EVERY == 0:
                wrapper.trim()
        else:
            if len(wrappers) == _OPEN_HOSTS:
                yield flush()
            wrappers[host] = page_wrapper
    yield flush()


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    def merge_groups() -> Iterator[tuple]:
        for key, rows in groupby(iter_rows(batches), lambda row: row[:2]):
            wrapper = Term.from_json(next(rows)[2])
            for row in rows:
                wrapper.absorb(Term.from_json(row[2]))
                wrapper.trim()
            yield *key, wrapper.sightings, wrapper.to_json()

    for rows in batched(merge_groups(), _OPEN_HOSTS):
        yield tuple(zip(*rows))


def _extract_text_batch(pages: pa.Array, wrappers: pa.Array) -> tuple[list[str]]:
    encoded = wrappers.dictionary_encode()
    terms = [
        Term.from_json(wrapper_json) for wrapper_json in encoded.dictionary.to_pylist()
    ]
    return (
        [
            extract_article_text(parse(html), terms[i])
            for html, i in zip(pages.to_pylist(), encoded.indices.to_pylist())
        ],
    )
