"""Corpus preprocessing: language filtering, line dedup, near-duplicate removal, domain mixing and tokenization.

Each stage is materialized to shared storage before the next one reads it, so losing an executor
recomputes at most part of one stage. All stages except the last preserve their input columns, and
all of them accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import domains, language, lines, mixing, queries
from playtally.llm.jaccard import JaccardJoin
from playtally.llm.support import MaterializedResult, unique_column_name


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or are not predominantly in one of the corpus languages."""
    return language.filter_by_language(docs, language.train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then drop blank documents and recompute ``n_chars``."""
    removed_col = unique_column_name(docs, "removed")
    deduped_df = lines.dedup_lines(docs, removed_col=removed_col).drop(removed_col)
    return deduped_df.filter(F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (Jaccard similarity >= 0.75), keeping the row with the smallest id in each group."""
    return JaccardJoin(docs).survivors()


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample low-quality and toxic text to its target share, without replacement."""
    classifier = domains.train_domain_classifier(
        docs, queries.domain_labels(spark, sf_dir)
    )
    return mixing.fit_mixture(
        docs, classifier, queries.DOMAIN_WEIGHTS, max_rate=1.0
    ).draw(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, token count, and digests of the ids and the decoded text."""
    return queries.tokenize_and_digest(docs, queries.load_vocabulary())


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_domains),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the tokenized training corpus from the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = MaterializedResult(stage(spark, docs, sf_dir), name).rows
    return docs
