"""Tests that fingerprints give unbiased Jaccard similarity estimates, even when most bins are empty."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm.fingerprints import Fingerprinter
from tests.comparing import get_physical_plan
from tests.llm.corpus import make_documents_df, extra_columns_preserved, table, words


@pytest.mark.parametrize("bits, spread", [(4, 0.05), (1, 0.09)])
def test_jaccard_estimate_is_unbiased(spark, bits, spread):
    rng = random.Random(bits)
    fingerprinter = Fingerprinter(bits=bits)
    pairs = []
    for union_size in (4, 40, 1200):
        for jaccard in (0.25, 0.75, 1.0):
            for _ in range(30):
                tokens = words(rng, union_size + 4)
                pairs.append(
                    (
                        union_size,
                        jaccard,
                        " ".join(tokens),
                        " ".join(tokens[: int(union_size * jaccard) + 4]),
                    )
                )
    pairs_df = table(spark, pairs, "union int, share double, text string, part string")
    pairs_df = fingerprinter.add_to(
        fingerprinter.add_to(pairs_df), text_col="part", fingerprint_col="other"
    )
    error = fingerprinter.likeness("fingerprint", "other") - F.col("share")
    for _, _, errors in (
        pairs_df.groupBy("union", "share").agg(F.collect_list(error)).collect()
    ):
        assert abs(np.mean(errors)) < spread / 2 and np.std(errors) < spread


def test_fingerprints_edge_case_rows_without_python_udfs_or_shuffles(spark):
    fingerprinter = Fingerprinter()
    tokens = words(random.Random(0), 60_000)
    texts = [
        None,
        "",
        " \n",
        "Is IT",
        "is\tit ",
        "it is",
        " ".join(tokens),
        " ".join(tokens[:30_000] + tokens[:30_000:-1]),
    ]
    result_df = fingerprinter.add_to(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    rows = result_df.withColumn("digits", fingerprinter.to_hex("fingerprint")).collect()
    hex_fingerprints = [row.digits for row in rows]
    assert [
        hex_fingerprints.index(fingerprint) for fingerprint in hex_fingerprints
    ] == [0, 0, 0, 3, 3, 5, 6, 7]
    assert set(map(len, hex_fingerprints)) == {256} and extra_columns_preserved(rows)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert fingerprinter.add_to(make_documents_df(spark, [])).collect() == []


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="power of two"):
        Fingerprinter(bins=100)
