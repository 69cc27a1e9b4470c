"""Near-duplicate texts and vectors, components and nearest neighbours, against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import components, simhash, vector_dedup, vector_search


def smallest(nodes, links):
    """Smallest node reachable from each node."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_random_links(spark):
    chance = random.Random(2)
    links = [(chance.randrange(80), chance.randrange(80)) for _ in range(50)] + [(i, i + 1) for i in range(100, 140)]
    rows = components.connected_components(spark.createDataFrame([*links, (None, 3)], "first bigint, node bigint")).collect()
    want = smallest({n for pair in links for n in pair}, links)
    assert {r.node: r.component for r in rows} == {n: c for n, c in want.items() if n != c}


def test_large_groups_are_split_so_that_all_rows_meet(spark):
    rows = spark.range(100).select(F.col("id"), F.lit(1).alias("key"))
    cells = {}
    for r in components.into_cells(rows, "key", "id", 20).collect():
        cells.setdefault(r._cell, set()).add(r.id)
    assert max(map(len, cells.values())) < 70
    assert all(any({a, b} <= c for c in cells.values()) for a in range(100) for b in range(100))


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_bit_sliced_links_connect_what_brute_force_connects():
    chance = np.random.default_rng(0)
    for radius in (0, 1, 3, 4, 7):
        base = chance.integers(0, 2**63, 20)
        prints = base[chance.integers(0, 20, 300)]
        for _ in range(4):
            prints = prints ^ np.where(chance.random(300) < 0.6, np.int64(1) << chance.integers(0, 63, 300), 0)
        bucket = np.sort(chance.integers(0, 3, 300))
        near = (np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64)) <= radius) & (bucket[:, None] == bucket)
        if radius:
            left, right = simhash.bucket_links(bucket, prints, radius)
            assert smallest(range(300), list(zip(left, right))) == smallest(range(300), list(zip(*np.nonzero(near))))


def test_document_groups_equal_brute_force(spark):
    chance = random.Random(4)
    words = [f"w{i}" for i in range(50)]
    texts = [None, "", " \t\n", "Short", "short", "a b c d", "A b c d e", "x" * 100_000]
    for _ in range(12):
        long = chance.choices(words, k=400)
        texts += [" ".join(long), " ".join(long[:200] + ["new"] + long[200:]), " ".join(long).upper()]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[5:9], "doc_id bigint, text string, fingerprint string")
    found = simhash.near_duplicates(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = smallest(prints, links)
    assert len(found) == len(rows) + 4 and len(links) >= 12
    assert all((r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], want[r.doc_id]) for r in found)
    kept = simhash.keep_one(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(want.values())) and kept[0].asDict().keys() == {"doc_id", "text", "fingerprint"}
    assert simhash.near_duplicates(docs.where("false")).collect() == []


def test_documents_that_share_an_id_are_kept_apart(spark):
    texts = ["one two three four five six", "red green blue black white grey", "north east south west up down"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[0].upper()), (3, texts[2])]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {tuple(r) for r in kept} == {(7, texts[0].upper()), (None, texts[1]), (3, texts[2])} and len(kept) == 3


@pytest.fixture(scope="module")
def vectors(spark):
    """Groups of near copies, exact copies, scaled copies and vectors that don't count."""
    chance = np.random.default_rng(1)
    x = [v + chance.normal(size=16) * 0.03 for v in chance.normal(size=(40, 16)) for _ in range(10)]
    x += [x[0]] * 30 + [x[1] * 5] * 2
    rows = [(i, [float(np.float32(c)) for c in v], i % 2) for i, v in enumerate(x)]
    n = len(rows)
    odd = [(n, None, 0), (n + 1, [0.0] * 16, 0), (n + 2, [float("nan")] * 16, 0), (n + 3, [None] * 16, 1), (n + 4, rows[0][1], None), (n + 5, [], 1)]
    return spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int"), rows, odd


def test_vector_links_equal_brute_force(spark, vectors):
    table, rows, odd = vectors
    x = np.array([r[1] for r in rows])
    unit, label = x / np.linalg.norm(x, axis=1, keepdims=True), np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    want = smallest(range(len(rows)), list(zip(*np.nonzero(near))))
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert near.sum() > 1000 and len(found) == len(rows) + len(odd)
    assert all(found[i].n_links == near[i].sum() and found[i].component_id == want[i] for i in range(len(rows)))
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _, _ in odd)
    assert vector_dedup.near_duplicate_vectors(table.where("false")).collect() == []


def test_links_between_blocks_count_once():
    units = np.eye(4)[[0, 0, 0, 1]]
    shared = [np.array([2, 5])] * 4
    within, _ = vector_dedup.count_links(units, np.ones(4, int), np.zeros(4, int), 2, shared, 0.98)
    later, _ = vector_dedup.count_links(units, np.ones(4, int), np.zeros(4, int), 5, shared, 0.98)
    across, _ = vector_dedup.count_links(units, np.ones(4, int), np.array([0, 0, 1, 1]), 2, shared, 0.98)
    assert within.tolist() == [2, 2, 2, 0] and not later.any() and across.tolist() == [1, 1, 2, 0]


def test_few_vectors_are_all_found_in_order(spark, vectors):
    table, rows, _ = vectors
    found = vector_search.nearest(table.where("vec_id < 8 or vec_id > 431"), F.col("vec_id") == 0).collect()
    x = {i: np.array(v) for i, v, _ in rows}
    want = sorted(((-float(x[0] @ x[i]), i) for i in range(1, 8)))
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.vec_id < 8] == [i for _, i in want]
    assert vector_search.nearest(table.where("false"), F.col("vec_id") == 0).collect() == []


def plain_nearest(x, every, k=20):
    """For every so many rows the ids of the k other rows of largest inner product."""
    scores = x[::every] @ x.T
    scores[np.arange(len(scores)), np.arange(0, len(x), every)] = -np.inf
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


@pytest.mark.parametrize("part_rows,sample,parts", [(2000, 4000, 1), (60, 800, 200)])
def test_recall_of_nearest_vectors(spark, monkeypatch, part_rows, sample, parts):
    monkeypatch.setattr(vector_search, "PART_ROWS", part_rows)
    monkeypatch.setattr(vector_search, "SAMPLE_ROWS", sample)
    counts = []
    found_in = vector_search.Parts.found
    monkeypatch.setattr(vector_search.Parts, "found", lambda self, k: counts.append(self.sizes(self.vectors).count()) or found_in(self, k))
    chance = np.random.default_rng(8)
    x = chance.normal(size=(100, 32))[chance.integers(0, 100, 6000)] + chance.normal(size=(6000, 32)) * 0.7
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
        assert abs(r.score - x[r.query_id] @ x[r.vec_id]) < 1e-9
    best = plain_nearest(x, 50)
    recall = np.mean([len(found[50 * i] & set(best[i].tolist())) / 20 for i in range(120)])
    assert all(len(v) == 20 for v in found.values()) and recall >= 0.9 and counts[0] >= parts, (recall, counts)


def test_repeated_rows_copies_and_lengths_in_search(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PART_ROWS", 100)
    chance = np.random.default_rng(5)
    x = chance.integers(-3, 4, size=(300, 6)).astype(float) + 0.5
    x[100:] = x[100]  # one vector holds two thirds of all rows
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    short = [(1000 + i, [float(i + 1), 2.0]) for i in range(4)]
    table = spark.createDataFrame(rows + rows[:150] + short + short, "vec_id bigint, embedding array<double>")
    found = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 100 == 0, wanted_recall=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    best = plain_nearest(x, 100)
    assert [found[i].index(v) for i in (100, 200) for v in best[i // 100]] == [*range(20)] * 2
    assert len(found[0]) == 20 and found[1000] == [1003, 1002, 1001]
