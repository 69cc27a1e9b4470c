"""Ranges of seen numbers over many batches."""

from tidemark.streaming.batches import carried
from tidemark.streaming.seen import unseen

ROWS = "topic string, offset bigint, value string"


def test_memory_stays_small_and_late_rows_are_kept(spark, tmp_path):
    path, got = str(tmp_path / "seen"), []
    # Offsets made up for the test: each batch repeats the last row before it; 25 comes late, and twice.
    batches = [[n for n in range(max(0, 10 * b - 1), 10 * b + 10) if n != 25] for b in range(5)] + [[25, 25, 3], [25, 50]]
    sizes = []
    for number, offsets in enumerate(batches):
        new = unseen(spark.createDataFrame([(t, n, "v") for n in offsets for t in ("a", None)], ROWS), ["topic"], "offset", path, number)
        got += [(r.topic, r.offset) for r in new.collect()]
        sizes.append(carried(spark, path, number, "topic string, first bigint, last bigint").count())
        new.unpersist()
    assert sorted(got, key=str) == sorted([(t, n) for n in range(51) for t in ("a", None)], key=str)
    assert sizes == [2, 2, 4, 4, 4, 2, 2]
