"""Tokenizers, token counts and packing, against the public tokenizer libraries and plain code."""

import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import byte_bpe, packing, queries, token_counts

RANKS = queries.tokenizer_file(queries.BYTE_RANKS)
WORDS = queries.tokenizer_file(queries.WORD_TOKENIZER)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["", None, "It's 12 o'clock,  isn't it?\n\n  Yes!", "aaaaaaaaaaaaaaaaaaaaaaaab", "日本語 und Grüße — ok…", " \t\n ",
         "état ẞ \x1c \x85 x", "x" * 5000 + " " * 3000, "It's 12 o'clock,  isn't it?\n\n  Yes!"]


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id bigint, text string")


def test_random_texts_encode_like_the_library(reference):
    own = byte_bpe.vocabulary(RANKS)
    chance = random.Random(5)
    tokens = list(own.ranks)
    texts = [b"".join(chance.choices(tokens, k=chance.randint(1, 6))).decode("utf-8", "ignore") for _ in range(5000)]
    texts += ["".join(chance.choices(letters, k=chance.randint(0, 40))) for letters in ("ab", "a", " \n", "01 ", "é e") for _ in range(500)]
    for text in texts:
        ids = np.frombuffer(own.encode(text), "<u4")
        assert ids.tolist() == reference.encode_ordinary(text), text
        assert own.decode(ids) == text.encode()


def test_columns_round_trip(docs, reference):
    rows = docs.withColumn("ids", byte_bpe.encode("text", RANKS)).select(
        "text", "ids", byte_bpe.decode("ids", RANKS).alias("back"), byte_bpe.count_tokens("text", RANKS).alias("n")).collect()
    for r in rows:
        assert r.ids == reference.encode_ordinary(r.text or "") and bytes(r.back).decode() == (r.text or "") and r.n == len(r.ids)


def test_no_documents(spark, docs):
    none = docs.where("false")
    assert none.select(byte_bpe.encode("text", RANKS)).collect() == []
    assert packing.pack_documents(none, WORDS).collect() == []
    assert token_counts.context_limits(token_counts.length_histogram(none.select(F.lit(1).alias("n_tokens")))).collect() == []


def test_context_limits_equal_plain_sums(spark):
    lengths = [0, 0, 3, 3, 3, 900, 1024, 1025, 5000, None]
    limits = token_counts.context_limits(token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens int"))).cache()
    known = [n or 0 for n in lengths]
    for r in limits.collect():
        kept = sum(min(n, r.n_tokens) for n in known)
        assert (r.documents, r.documents_longer) == (known.count(r.n_tokens), sum(n > r.n_tokens for n in known))
        assert (r.tokens_kept, r.tokens_cut) == (kept, sum(known) - kept)
    for limit in (0, 2, 950, 1024, 9000):
        kept = sum(min(n, limit) for n in known)
        r = token_counts.tokens_within(limits, limit).first()
        assert (r.documents_longer, r.tokens_kept, r.tokens_cut) == (sum(n > limit for n in known), kept, sum(known) - kept)
    assert token_counts.length_quantile(limits, 0.5).first().n_tokens == sorted(known)[4]


def test_context_limits_count_texts_once(spark, docs):
    lengths = docs.select(byte_bpe.count_tokens("text", RANKS).alias("n_tokens"))
    limits = token_counts.context_limits(token_counts.length_histogram(lengths))
    # What is left to run starts from the written histogram, so no text is encoded again.
    assert "Python" not in limits._jdf.queryExecution().toString()


def test_packing_places_every_token_once(spark):
    chance = random.Random(3)
    texts = [None, "", "Ünï, x!!", "don't stop <|endoftext|> now"] + [" ".join(chance.choices(["one", "Two,", "thr33", "é*"], k=chance.randint(1, 3000))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(2)
    pieces = packing.pack_documents(docs, WORDS).select("*", packing.ids_crc32("ids").alias("crc")).collect()
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(p.ids for p in own) == want.tobytes() and {p.doc_tokens for p in own} == {len(want)}
        assert all(p.crc == zlib.crc32(want[p.start:p.start + p.length].tobytes()) for p in own)
    fill = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill.get(p.sequence_id, 0)
        fill[p.sequence_id] = p.offset + p.length
    assert max(fill.values()) == 2048 and sum(n < 2048 for n in fill.values()) <= 2


def test_pipeline_ends_with_token_ids(spark, docs):
    pieces = corpus_pipeline.packed(spark, docs, "").collect()
    assert len(pieces) >= len(TEXTS) and all(len(p.ids) == 4 * p.length for p in pieces)


def test_packing_evens_out_cost():
    chance = random.Random(1)
    lengths = [chance.choice([1500, 700, 60, 20]) for _ in range(4000)]
    sequences = sum(lengths) // 2048

    def spread(placed):
        cost = [0.0] * sequences
        for _, _, size, sequence, _ in placed:
            if sequence >= 0:
                cost[sequence] += size * size
        return np.std(cost)
    in_order, used = [], 0
    for document, n in enumerate(lengths):
        while n and used // 2048 < sequences:
            taken = min(n, 2048 - used % 2048)
            in_order.append((document, 0, taken, used // 2048, 0))
            n, used = n - taken, used + taken
    assert spread(packing.assign(lengths, 2048, sequences, 1.0)) < spread(in_order)


