"""Named queries that apply each corpus operator to a full table in ``data_dir``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import (
    bpe,
    domains,
    embeddings,
    extraction,
    language,
    lines,
    mixing,
    secrets,
)
from playtally.llm.jaccard import JaccardJoin

TOKENIZER_FILE = "byte_bpe_50k.json"
DOMAIN_WEIGHTS = {"clean": 0.94, "low_quality": 0.04, "toxic": 0.02}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table. A single small file is repartitioned across all cores to avoid running in one task."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if len(df.inputFiles()) == 1 and df.rdd.getNumPartitions() < parallelism
        else df
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding count per strong rule and the spans of all its findings."""
    strong_kinds = [rule.kind for rule in secrets.RULES if rule.strong]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return secrets.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for the ``DOMAIN_WEIGHTS`` mixture."""
    docs = read_table(spark, data_dir, "documents")
    classifier = domains.train_domain_classifier(docs, domain_labels(spark, data_dir))
    weighted = mixing.fit_mixture(docs, classifier, DOMAIN_WEIGHTS).weigh(docs)
    posteriors = {
        domain: F.col("posteriors")[i] for i, domain in enumerate(classifier.domains)
    }
    posterior_cols = (
        posteriors.get(domain, F.lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    )
    return weighted.select(
        "doc_id", "source", "n_tokens", *posterior_cols, "rate", "copies"
    )


def domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domain of each labelled document. Toxicity takes precedence over quality."""
    quality_domain = F.when(F.col("quality") == 1, "clean").when(
        F.col("quality") == 0, "low_quality"
    )
    domain = F.when(F.col("toxic") == 1, "toxic").when(
        F.col("toxic") == 0, quality_domain
    )
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", domain.alias("domain")
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with a Jaccard similarity of at least 0.75 over five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches (cosine similarity of at least 0.9), cluster and keep flag."""
    return embeddings.dedup_embeddings(read_table(spark, data_dir, "embeddings"))


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.dedup_lines(docs)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize_and_digest(docs, load_vocabulary()).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def tokenize_and_digest(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and digests for verifying both encoding and decoding."""
    return bpe.encode_with_digests(docs, vocabulary).drop("text")


def held_out() -> Column:
    """Return a condition selecting the 25% of documents held out from language model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
