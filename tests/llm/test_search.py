"""Lexical search and hard negatives against plain searches over all rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives, lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def found_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranks(docs, items, top):
    bags = [(i, Counter(found_terms(t))) for i, t in docs]
    count, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    held = Counter(term for _, b in bags for term in b)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 100 - 90 + 90 * bag.total() * count // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in set(found_terms(text)) if t in bag)
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top], 1)]
    return out


@pytest.mark.parametrize("block", [2**16, 40])
def test_ranks_what_a_plain_search_ranks(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    chance = random.Random(4)
    words = [chance.choice(["Ab{}", "ñ{}", "x_{}", "東{}", "{}"]).format(i) for i in range(80)]
    texts = [chance.choice([" ", ", ", "\n"]).join(chance.choices(words, k=chance.randrange(1, 60))) for _ in range(120)]
    texts += texts[:5] * 8 + [None, "", "!? \x00", " ".join(words * 400)]
    docs = list(enumerate(texts[::-1])) + [(3, texts[0]), (None, texts[0]), (None, texts[1])]
    items = [(i, " ".join(chance.choices(words, k=12))) for i in range(12)] + [(20, None), (21, "nowhere"), (22, texts[0])]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, rank int").repartition(4)
    got = lexical_search.rank_documents(frame, spark.createDataFrame(items, "item_id bigint, text string"))
    order = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got.collect()), key=order) == sorted(plain_ranks(docs, items, 10), key=order)


def test_nothing_to_rank(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.rank_documents(some.limit(0), items).collect() == []
    assert lexical_search.rank_documents(some, items.limit(0)).collect() == []


def plain_negatives(rows, is_anchor, positives, negatives):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, a in usable:
        if is_anchor(anchor):
            scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in usable if i != anchor and len(v) == len(a))
            for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
                inside = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
                out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    return out


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_finds_the_negatives_of_a_plain_search(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(12, 6))
    vectors = (centres[chance.integers(0, 12, 900)] + spread * chance.normal(size=(900, 6))).round(3)
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, chance.integers(0, 4, 900)))]
    rows += [(1000, [1.0, 2.0], 1), (1001, [0.5, 2.0], 1), (1010, [0.4, 1.0], 2), (1020, None, 1), (1030, [0.0] * 6, 2), (1040, [None] * 6, 1),
             (1050, [float("nan")] * 6, 1), (1060, [1.0] * 6, None), (1070, [], 1), (None, [1.0] * 6, 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(3)
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows, lambda i: i % 10 == 0, 5, 10)


def test_no_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int"), F.lit(True)).collect() == []
