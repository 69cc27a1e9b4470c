"""Turn raw documents into packed training sequences, one stage after another.

`run` writes each stage's result under the shared checkpoint folder and reads it again, so a
later failure repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import packing, quality, queries, secret_scan, simhash
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.session import run_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality score, learned from the folder's labels, rejects."""
    queries.prepare(spark)
    trees = quality.learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_score("text", trees) >= quality.REJECT_BELOW)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many sources repeat; no document goes."""
    queries.prepare(spark)
    cleaned = remove_repeated_lines(docs).drop("lines_removed")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    queries.prepare(spark)
    return simhash.keep_one(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every credential; no document goes."""
    queries.prepare(spark)
    return docs.withColumn("text", secret_scan.redact("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences: one row per piece, with its token ids."""
    queries.prepare(spark)
    return packing.pack_documents(docs, queries.tokenizer_file(queries.WORD_TOKENIZER))


STAGES = [("quality", good_quality), ("boilerplate", without_boilerplate), ("near duplicates", one_of_each),
          ("secrets", without_secrets), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's result."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
