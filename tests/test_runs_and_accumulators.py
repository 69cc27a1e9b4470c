"""Number runs across block edges, long windows against pane copies, and accumulators that merge."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators import runs, windows
from tidemark.operators.custom import window_accumulate


def test_runs_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(runs, "BLOCK_BITS", 3)
    chance = random.Random(5)
    numbers = {"a": {n for n in range(-20, 90) if chance.random() < 0.9}, "b": set(range(64)), None: {7, 8, 40}, "c": {8, 15, 16}}
    rows = [(k, n) for k, found in numbers.items() for n in found for _ in range(chance.randrange(1, 3))]
    want = {(k, a, next(b for b in range(a, 100) if b + 1 not in found), a - max((n for n in found if n < a), default=a - 1) - 1)
            for k, found in numbers.items() for a in found if a - 1 not in found}
    found = runs.with_missing(runs.number_runs(spark.createDataFrame(rows, "k string, n int"), ["k"], "n"), ["k"])
    assert {(r.k, r.first, r.last, r.missing) for r in found.collect()} == want


def test_long_windows_equal_copied_panes(spark):
    chance = random.Random(2)
    start = dt.datetime(1969, 12, 31, 23)
    rows = [(chance.choice(["x", "x", None]), start + dt.timedelta(seconds=chance.choice([1, 30]) * chance.randrange(400)), chance.randrange(-9, 99))
            for _ in range(300)] + [("x", None, 5)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v int")
    partials = [("n", "sum", F.lit(1)), ("total", "sum", F.col("v")), ("low", "min", F.col("v")), ("top", "max", F.col("v"))]
    for size, slide in ((600, 30), (90, 90), (60, 5)):
        both = [sorted(map(str, f(df, ["k"], "ts", windows.seconds(size), windows.seconds(slide), partials).collect()))
                for f in (windows.long_sliding_agg, windows.sliding_agg)]
        assert both[0] == both[1] and len(both[0]) > 100 / slide


def test_long_windows_add_each_pane_once(spark):
    # A frame that ends at the far end of a block is added up anew for each of its panes.
    df = spark.createDataFrame([("x", dt.datetime(2025, 3, 3), 1)], "k string, ts timestamp, v int")
    out = windows.long_sliding_agg(df, ["k"], "ts", windows.seconds(600), windows.seconds(5), [("total", "sum", F.col("v"))])
    plan = out._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_states_merge_however_rows_are_split(spark):
    class Spellings:
        """Accumulator whose state is no number: the distinct words of a window."""

        def create(self):
            return set()

        def add(self, state, row):
            return state | {row["word"]}

        def merge(self, left, right):
            return left | right

        def result(self, state):
            return {"words": sorted(state, key=str)}

    day = dt.datetime(2025, 1, 1)
    rows = [(i % 2, day + dt.timedelta(seconds=i // 10), "abcde"[i * i % 5]) for i in range(100)] + [(None, day, None)]
    df = spark.createDataFrame(rows, "k int, ts timestamp, word string")
    found = [sorted(map(str, window_accumulate(df.repartition(n), ["k"], "ts", windows.seconds(5), Spellings(),
                                               "words array<string>").collect())) for n in (1, 7)]
    assert found[0] == found[1] and len(found[0]) == 5 and "words=['a', 'b', 'e']" in "".join(found[0])
