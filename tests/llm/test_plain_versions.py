"""Boilerplate lines, credentials and preference pairs against plain versions on random rows."""

import random
import re

from pyspark.sql import functions as F
from test_near_duplicates import plain_fingerprint, smallest

from tidemark.llm import line_dedup, preferences, secret_scan
from tidemark.llm.hot_keys import join_counted


def test_repeated_lines_equal_a_plain_count(spark):
    chance = random.Random(12)
    words = [f"w{i}" for i in range(300)]
    notices = [" ".join(chance.choices(words, k=6)) for _ in range(25)]
    rows = []
    for i in range(160):
        lines = [" ".join(chance.choices(words, k=12)) for _ in range(chance.randrange(6))]
        lines += [chance.choice(["{}", " {}", "{}  "]).format(n) for k, n in enumerate(notices) if chance.random() < k / 120]
        rows.append((i, "\n".join(chance.sample(lines, len(lines)) + [""] * (i % 3)), chance.choice([None, *range(14)])))
    rows += [(200 + i, rows[i % 4][1], i) for i in range(40)] + [(300, None, 1)]
    texts = {t for _, t, _ in rows if t is not None}
    prints = {t: plain_fingerprint(t) for t in texts}
    near = [(a, b) for a in prints.values() for b in prints.values() if (a ^ b).bit_count() <= 4]
    group = smallest(set(prints.values()), near)
    sites, groups = {}, {}
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites.setdefault(line.strip(" "), set()).update([] if site is None else [site])
            groups.setdefault(line.strip(" "), set()).update([] if text is None else [group[prints[text]]])
    goes = {line for line in sites if line and len(sites[line]) >= 8 and len(groups[line]) >= 8}
    assert 3 < len(goes) < 22
    docs = spark.createDataFrame(rows, "doc_id int, text string, source int").repartition(5)
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_repeated_lines(docs, min_sites=8).collect()}
    for i, text, _ in rows:
        kept = None if text is None else [x for x in text.split("\n") if x.strip(" ") not in goes]
        assert found[i] == ((None, 0) if text is None else ("\n".join(kept), text.count("\n") + 1 - len(kept)))


def test_a_line_on_most_pages_is_dealt_over_tasks(spark):
    # Half of these made-up pages are copies of one text, and all share a line.
    rows = [(i, f"notice\nown {i}" if i % 2 else "notice\nwidely copied", f"site{i % 30}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").repartition(16)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = line_dedup.remove_repeated_lines(docs)
        sizes = [r[0] for r in out.groupBy(F.spark_partition_id()).count().select("count").collect()]
        texts = {r.text for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sum(sizes) == 4000 and max(sizes) < 1500
    assert texts == {"widely copied"} | {f"own {i}" for i in range(1, 4000, 2)}


def test_rows_of_a_common_key_are_dealt_over_tasks(spark):
    rows = spark.range(9000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"), "id")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_counted(rows, rows.groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("top")), ["k"], "id", how="inner")
        sizes = [r[0] for r in joined.groupBy(F.spark_partition_id()).count().select("count").collect()]
        assert joined.where((F.col("k") == 0) & (F.col("top") == 8997)).count() == 3000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 9000 and max(sizes) < 2 * 9000 / len(sizes)


def test_patterns_find_what_plain_patterns_find():
    # Credentials and text made up for the test.
    chance = random.Random(3)
    pieces = ["password", "PassWd", "secret", "toKen", "api_key", "apikey", "API", "key", '"', "'", " ", "  ", ":", "=", ": ", "AKIA", "AKIA0123456789AB",
              "Z9", "abc", "0123456789abcdef", "deadbeef", "é", "😀", "\n", "\t", "/+._-", "ſecret", "İ"]
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = ["assign", "access", "hex"]
    some = 0
    for _ in range(20_000):
        text = "".join(chance.choices(pieces, k=chance.randrange(1, 14)))
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        some += len(want)
        assert [s for s in secret_scan.text_secrets(text) if s[0] != "novel"] == [(kinds[k], a, b) for a, k, b in sorted(want)], text
    assert some > 1000


def test_preference_pairs_rebuild_both_conversations(spark):
    # Conversations made up for the test.
    chance = random.Random(9)
    turn = lambda: (chance.choice(["user", "assistant", "system"]), chance.choice(["", "yes", "no 😀", "maybe\nlater"]))
    rows = []
    for i in range(150):
        start = [turn() for _ in range(chance.randrange(5))]
        rows.append((i, start + [turn() for _ in range(chance.randrange(3))], start + [turn() for _ in range(chance.randrange(3))]))
    kind = "array<struct<role:string,text:string>>"
    render = lambda turns: "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in turns)
    for r in preferences.format_preferences(spark.createDataFrame(rows, f"prompt_id int, chosen {kind}, rejected {kind}")).collect():
        _, chosen, rejected = rows[r.prompt_id]
        shared = next((k for k, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))
        assert (r.shared_turns, r.prompt) == (shared, render(chosen[:shared]))
        for turns, text, mask in ((chosen, r.chosen_text, r.chosen_mask), (rejected, r.rejected_text, r.rejected_mask)):
            assert text == render(turns[shared:])
            assert [text[a:b] for a, b in mask] == [f"{said}<|end|>\n" for role, said in turns[shared:] if role == "assistant"]
