"""Training-corpus pipeline: from landed documents to token ids.

Toxic documents go first, then all but one of each group of near copies, then
documents that hold benchmark passages. Secrets in the rest are masked, and
the clean texts are encoded. Each stage's result is written as Parquet and
read again by the next, so a lost executor costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.llm import bpe, contamination, ngram_join, secret_scan, toxicity
from pooltrack.sources.tables import read_table, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return ngram_join.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return contamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Masks secrets and corrects the length of the texts that had any."""
    masked = secret_scan.redact_secrets(docs.withColumn("__before", F.col("text")))
    length = F.when(F.col("text") != F.col("__before"), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length).drop("__before")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return bpe.with_token_ids(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("token_ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``; one row per document that stays."""
    docs, folder = read_table(spark, root, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
