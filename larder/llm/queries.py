"""One ``(spark, root)`` function for each corpus job; ``root`` holds one
``<table>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (alignment, byte_bpe, decontamination, language, licenses, line_dedup, neighbours, simhash,
                        token_counts, toxicity, url_filter)
from larder.session import shared_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors nearest to each one whose id is divisible by 50."""
    shared_dir(spark)
    vectors = neighbours.usable_vectors(_table(spark, root, "embeddings"), "vec_id", "embedding").checkpoint()
    return neighbours.nearest_neighbours(vectors, vectors.where("id % 50 = 0"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of each document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", "fingerprint", "component_id", "kept")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices and phrases in each document."""
    return licenses.license_scan(_table(spark, root, "documents")).drop("matches")


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text: documents, with their source as host, and
    web pages. One of ``doc_id`` and ``page_id`` is set. ``accepted`` is false
    for texts without a certain language, and ``language`` null."""
    shared_dir(spark)
    docs, pages = _table(spark, root, "documents"), _table(spark, root, "pages")
    none = lambda kind: F.lit(None).cast(kind)
    host = url_filter.host_of(F.col("url"))
    texts = docs.select("doc_id", none("long").alias("page_id"), "text", F.col("lang").alias("declared"),
                        F.col("source").alias("host"), none("string").alias("suffix"))
    texts = texts.unionByName(pages.select(
        none("long").alias("doc_id"), "page_id", language.text_of_markup(F.col("html")).alias("text"),
        language.declared_in_markup(F.col("html")).alias("declared"), host.alias("host"),
        F.regexp_extract(host, r"\.([^.:]+)(?::\d+)?$", 1).alias("suffix")))
    found = language.identify(texts, language.train_text_model(docs), "text", "declared", "host", "suffix")
    accepted = F.col("confidence") >= language.CONFIDENCE
    return found.select("doc_id", "page_id", "declared", "host", F.when(accepted, F.col("language")).alias("language"),
                        "confidence", accepted.alias("accepted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.score_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether it outgrows a training sequence."""
    return token_counts.token_counts(_table(spark, root, "documents"))


def document_token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Check sums of each document's token ids and of the text they spell."""
    return byte_bpe.token_digests(byte_bpe.encode(_table(spark, root, "documents"), decoded=True))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and which rule decided."""
    return url_filter.judge_urls(_table(spark, root, "pages")).drop("weight")


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document, how many of them go because many documents
    share them, and a check sum of the rest."""
    left = line_dedup.drop_shared_lines(_table(spark, root, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document."""
    return alignment.alignment_report(_table(spark, root, "documents"))
