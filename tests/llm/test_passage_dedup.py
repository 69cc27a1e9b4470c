"""Removal of repeated passages against a plain search over all word windows."""

import random

import numpy as np
import pytest

from tidemark.llm import passage_dedup
from tidemark.llm.hot_keys import join_counted

SCHEMA = "doc_id bigint, text string, source string, _id string, n_words string"


def plain(docs, words):
    """Each document's words and the words that stay, by comparing all windows."""
    lists = [(i, (t or "").encode().split()) for i, t in docs]
    first = {}
    for i, found in lists:
        for k in range(len(found) - words + 1):
            window = tuple(found[k:k + words])
            first[window] = min(first.get(window, float("inf")), float("inf") if i is None else i)
    out = []
    for i, found in lists:
        gone = set()
        for k in range(len(found) - words + 1):
            if first[tuple(found[k:k + words])] < (float("inf") if i is None else i):
                gone.update(range(k, k + words))
        out.append((i, len(found), len(gone), b" ".join(w for k, w in enumerate(found) if k not in gone).decode()))
    return out


def made_up_texts(seed, words):
    """Texts made up for the test: own words, shared passages of many lengths, copies, repetition."""
    chance = random.Random(seed)
    word = [f"w{i}é" for i in range(3000)]
    shared = [chance.choices(word, k=n) for n in (words - 1, words, words + 1, 3 * words, 90)]
    texts = []
    for _ in range(60):
        parts = [chance.choices(word, k=chance.randrange(2 * words)) for _ in range(3)]
        for _ in range(chance.randrange(3)):
            parts.insert(chance.randrange(4), chance.choice(shared))
        texts.append(chance.choice([" ", "\n", " \t"]).join(sum(parts, [])))
    long = " ".join(chance.choices(word, k=20_000))
    return texts + texts[:10] + [None, "", " \n", "a " * 300, "b " + "a " * 120, "A " * 300, "x y " * 60, "x y " * 70, long, "z " + long]


@pytest.mark.parametrize("words", [50, 7, 90, 1])
def test_removes_what_a_plain_search_removes(spark, words):
    texts = made_up_texts(words, words)
    ids = list(range(len(texts)))
    random.Random(1).shuffle(ids)
    docs = [(None if i == 5 else i // 2 if i in (8, 9) else i, t) for i, t in zip(ids, texts)]
    frame = spark.createDataFrame([(*d, None, "kept", "replaced") for d in docs], SCHEMA).repartition(5)
    got = passage_dedup.remove_repeated_passages(frame, words)
    assert got.columns == ["doc_id", "text", "source", "_id", "n_words", "n_removed"]
    rows = got.collect()
    assert {r._id for r in rows} == {"kept"} and sum(r.text is None for r in rows) == 1
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text or "") for r in rows), key=key) == sorted(plain(docs, words), key=key)


def test_no_documents(spark):
    assert passage_dedup.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_equal_passages_have_equal_parts():
    words = np.random.default_rng(0).integers(0, 2**63, 200, np.uint64)
    for length, start in ((13, 0), (25, 70), (50, 140)):
        whole = passage_dedup.run_hashes(words, length)
        assert whole[start] == passage_dedup.run_hashes(words[start:start + length], length)[0]
        assert len(set(whole.tolist())) == len(whole) == 201 - length
    assert passage_dedup.smallest(np.array([3, 1, 1, 2, 0]), 3).tolist() == [1, 1, 4]
    assert passage_dedup.levels(50) == [25, 50] and passage_dedup.levels(200) == [25, 50, 100, 200]


def test_common_keys_join_like_others(spark):
    rows = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id) as k", "if(id % 5 = 0, null, 1L) as k2")
    table = spark.createDataFrame([(k, 1, 2000 if k == 0 else 1, f"v{k}") for k in range(0, 6000, 2)], "k bigint, k2 bigint, n bigint, value string")
    want = rows.join(table.drop("n"), ["k", "k2"], "left").select("id", "k", "k2", "value")
    got = join_counted(rows, table, ["k", "k2"], "id")
    assert sorted(got.collect()) == sorted(want.collect())
    assert join_counted(rows, table, ["k", "k2"], "id", how="inner").count() == want.where("value is not null").count()
