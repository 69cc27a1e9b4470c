"""Each operator applied to a folder of tables: documents, labels, embeddings.

Every function takes the session and the folder and returns the whole result.  Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, lexical_search, packing, quality, secret_scan, simhash, token_counts, vector_dedup, vector_search
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.passage_dedup import remove_repeated_passages
from tidemark.session import ship_library

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Rows that Spark hands to Python at once.  Documents are long, and its default of 10,000 can
#: take hundreds of MB per task.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Make a session ready for long texts in Python tasks.  The batch size stays set, because Spark
    looks it up when a result is computed, after the caller has it."""
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ids_sha256(ids: Column | str) -> Column:
    """SHA-256 of a column of token ids, each written as a little-endian unsigned 32-bit number."""
    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        return pa.array([sha256(row.astype("<u4").tobytes()).hexdigest() for row in byte_bpe.id_rows(lists)])
    return digest(ids)


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and bytes."""
    ranks = tokenizer_file(BYTE_RANKS)
    encoded = _table(spark, folder, "documents").select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), ids_sha256("ids").alias("ids_sha256"),
                          F.sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, with a model learned from the labels not held out."""
    docs = _table(spark, folder, "documents")
    trees = quality.learn_quality(docs, _table(spark, folder, "labels"))
    return docs.select("doc_id", (~quality.in_training("doc_id")).alias("held_out"), quality.quality_score("text", trees).alias("score")).select(
        "*", (F.col("score") >= quality.REJECT_BELOW).cast("int").alias("predicted"))


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Exact document lengths in tokens and what each context limit keeps of all documents."""
    lengths = _table(spark, folder, "documents").select(byte_bpe.count_tokens("text", tokenizer_file(BYTE_RANKS)).alias("n_tokens"))
    return token_counts.context_limits(token_counts.length_histogram(lengths))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies when all are packed into 2048-token sequences."""
    return pieces(_table(spark, folder, "documents"))


def pieces(docs: DataFrame) -> DataFrame:
    packed = packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER))
    return packed.select("doc_id", "start", "length", packing.ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of one label: links, group, and whether a vector is kept."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings")).select(
        "*", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, and all spans."""
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.secrets("text").alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources repeat."""
    return remove_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by fingerprint."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-word passages that an earlier one has."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
