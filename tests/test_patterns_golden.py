"""Login-failure patterns: overlap, interruption, the strict limit and equal times."""

from table_checks import at, text_at

from tidemark.plans import logins

# Login sequence made up for the test.
SEQUENCE = [("AA", 1, -1), ("BB", 2, -1), ("AA", 3, -1), ("BB", 4, 0), ("AA", 5, -1),
            ("BB", 6, -1), ("CC", 10, -1), ("CC", 15, -1), ("DD", 20, -1), ("DD", 20, -1)]


def lines():
    return [(i + 1, f"{u},{text_at(t)},{s}", at(t)) for i, (u, t, s) in enumerate(SEQUENCE)]


def pairs(df):
    return sorted((r.user, r.first_time[-2:], r.second_time[-2:]) for r in df.collect())


def test_adjacent_failures(spark, tables):
    folder = tables(login_lines=lines())
    assert pairs(logins.login_failure_alert(spark, folder)) == [
        ("AA", "01", "03"), ("AA", "03", "05"), ("DD", "20", "20")]


def test_repeated_failures(spark, tables):
    folder = tables(login_lines=lines())
    assert pairs(logins.login_failure_repeated(spark, folder)) == [
        ("AA", "01", "03"), ("AA", "03", "05"), ("BB", "02", "06"), ("CC", "10", "15"),
        ("DD", "20", "20")]


def test_late_lines_are_dropped_before_matching(spark, tables):
    # A failure arriving after a later time is out of order and must not pair.
    rows = [(1, f"u1,{text_at(10)},-1", at(10)), (2, f"u2,{text_at(12)},0", at(12)),
            (3, f"u1,{text_at(11)},-1", at(12))]
    folder = tables(login_lines=rows)
    marks = {r.line_no: r.out_of_order for r in logins.watermark_monotonic(spark, folder).collect()}
    assert marks == {1: False, 2: False, 3: True}
    assert logins.login_failure_alert(spark, folder).count() == 0


def test_two_stage_with_distinct_conditions_matches_brute_force(spark):
    import random

    from pyspark.sql import functions as F

    from tidemark.operators.patterns import two_stage_matches
    rng = random.Random(7)
    rows, t = [], 0
    for i in range(300):
        t += rng.choice([0, 1, 2, 4])
        rows.append((i, rng.choice(["a", "b", "c"]), rng.choice([-1, 0, 1]), at(t)))
    df = spark.createDataFrame(rows, "n long, user string, status int, ts timestamp")
    for contiguous in (True, False):
        out = two_stage_matches(df, ["user"], ["n"], "ts", F.col("status") == -1, F.col("status") == 0,
                                5_000_000, ["n"], contiguous=contiguous)
        got = sorted((r.n, r.next.n) for r in out.collect())
        expect = []
        for user in "abc":
            seq = [r for r in rows if r[1] == user]
            if not contiguous:
                seq = [r for r in seq if r[2] in (-1, 0)]
            for cur, nxt in zip(seq, seq[1:]):
                if cur[2] == -1 and nxt[2] == 0 and (nxt[3] - cur[3]).total_seconds() < 5:
                    expect.append((cur[0], nxt[0]))
        assert got == sorted(expect) and got
