"""Prepares a corpus of documents for training: drops texts without a certain
language, toxic texts, near-duplicates and leaked benchmark passages, then
encodes the rest.

Each stage takes ``(spark, docs, root)``, where ``root`` holds the other tables.
All but the last return rows of ``docs`` with its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import byte_bpe, decontamination, language, simhash, toxicity
from larder.llm.common import free_name
from larder.session import fresh_dir, shared_dir


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language is certain. Those without letters go."""
    shared_dir(spark)
    rows = docs.select(F.struct("*").alias("doc"), "text", "lang", "source")
    found = language.identify(rows, language.train_text_model(docs), "text", declared="lang", host="source")
    return found.where(F.col("confidence") >= language.CONFIDENCE).select("doc.*")


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    kept = simhash.near_duplicates(docs).where("kept").select("doc_id", "text_hash").distinct()
    key, mark = free_name(docs, "_id"), free_name(docs, "_hash")
    marked = docs.withColumns({mark: F.xxhash64("text"), key: F.coalesce(F.col("doc_id").cast("string"), F.lit(""))})
    kept = kept.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias(key), F.col("text_hash").alias(mark))
    return marked.join(kept, [key, mark], "left_semi").dropDuplicates([key, mark]).select(*docs.columns)


def not_leaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item."""
    key = free_name(docs, "_row")
    marked = docs.withColumn(key, F.xxhash64("doc_id", "text"))  # ids may be missing
    found = decontamination.contamination(marked, spark.read.parquet(f"{root}/benchmark.parquet"), key)
    leaked = found.where("n_hit > 0").select(F.col("doc_id").alias(key)).distinct()
    return marked.join(leaked, key, "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every document: its tokens, their number, and a check sum of the
    text that they spell."""
    both = byte_bpe.encode(docs, decoded=True)
    return both.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("decontamination", not_leaked),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``. Each result is written as
    a new Parquet table in the cluster's shared folder and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
