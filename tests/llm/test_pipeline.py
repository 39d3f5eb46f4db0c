"""Tests for each corpus pipeline stage, using sample documents with synthetic edge cases injected."""

import hashlib
from itertools import pairwise

import corpus_pipeline
from playtally.llm import queries
from playtally.runtime import materialize
from tests.llm.corpus import table, with_conflicting_columns


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    sample_df = queries.read_table(spark, sample_dir, "documents")
    original = max(
        (row.text for row in sample_df.filter("doc_id < 20").collect()), key=len
    )
    rewrapped = "\n".join(
        " ".join(original.split()[i : i + 9])
        for i in range(0, len(original.split()), 9)
    )
    injected = {
        9001: None,
        9002: "12 34 ?!",
        9003: original,
        9004: rewrapped,
        None: "12",
    }
    edge_cases_df = table(
        spark, injected.items(), "doc_id long, text string"
    ).unionByName(sample_df.limit(3), True)
    docs_df = with_conflicting_columns(
        sample_df.unionByName(edge_cases_df, allowMissingColumns=True)
    )
    schema, outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = materialize(stage(spark, docs_df, sample_dir), name)
        outputs.append(docs_df.collect())
    lang_filtered, line_deduped, doc_deduped, mixed, tokenized = stage_ids = [
        {row.doc_id for row in rows} for rows in outputs
    ]

    assert all(downstream <= upstream for upstream, downstream in pairwise(stage_ids))
    assert [doc_ids & set(injected) for doc_ids in stage_ids[:3]] == [
        {9003, 9004},
        {9004},
        set(),
    ]
    assert len(lang_filtered) >= 995 and len(outputs[2]) == len(
        doc_deduped
    ) >= 0.9 * len(line_deduped)
    assert all(row.n_chars == len(row.text) for row in outputs[1])
    labels = queries.domain_labels(spark, sample_dir).collect()
    clean, toxic = (
        {row.doc_id for row in labels if row.domain == name} & doc_deduped
        for name in ("clean", "toxic")
    )
    assert len(clean & mixed) >= 0.97 * len(clean) and len(toxic & mixed) <= 0.5 * len(
        toxic
    )
    digests = {
        row.doc_id: hashlib.sha256(row.text.encode()).hexdigest() for row in outputs[3]
    }
    assert (
        tokenized == mixed
        and {row.doc_id: row.decoded_sha256 for row in outputs[4]} == digests
    )


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
