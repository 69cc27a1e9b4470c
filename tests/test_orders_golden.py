"""Order jobs on hand-checked inputs: running and final aggregates, count windows, totals."""

import datetime as dt

import pytest

from tidemark.plans import orders

T0 = dt.datetime(2025, 3, 3, 0, 0, 0)


def order(seq, title, money, user=0, trade=None, ct=T0):
    return (trade or str(seq), title, money, user, ct, T0 + dt.timedelta(seconds=seq), seq)


# Orders made up for the test.  Pottery has a refund before its highest amount, which then comes
# twice; two orders have no title, and one has an empty one.
POTTERY = [order(10, "Pottery", 40, 5, "p1"), order(11, "Pottery", -15, 6, "p2"),
           order(13, "Pottery", 75, 7, "p3"), order(17, "Pottery", 75, 5, "p4")]
OTHERS = [order(14, None, 8, 9, "n1"), order(18, "", 0, 0, "e1"), order(21, None, 3, 6, "n2")]


def rows_by_seq(df, cols):
    return {r.seq: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture
def shop(tables):
    # One order is delivered twice.
    return tables(course_orders=[*POTTERY, *OTHERS, POTTERY[2]])


def test_running_sum_names_the_first_order(spark, shop):
    assert rows_by_seq(orders.running_sum(spark, shop), ["trade_no", "money", "user_id"]) == {
        10: ("p1", 40, 5), 11: ("p1", 25, 5), 13: ("p1", 100, 5), 17: ("p1", 175, 5),
        14: ("n1", 8, 9), 21: ("n1", 11, 9), 18: ("e1", 0, 0)}


def test_running_reduce_keeps_only_the_first_order_whole(spark, shop):
    got = rows_by_seq(orders.running_reduce(spark, shop), ["trade_no", "money", "user_id"])
    assert (got[10], got[11], got[17], got[21]) == (("p1", 40, 5), (None, 25, 0), (None, 175, 0), (None, 11, 0))


def test_running_max_by_earliest_tie(spark, shop):
    got = rows_by_seq(orders.running_max_by(spark, shop), ["trade_no", "money", "user_id"])
    assert (got[11], got[13], got[17], got[21]) == (("p1", 40, 5), ("p3", 75, 7), ("p3", 75, 7), ("n1", 8, 9))


def test_running_max_names_the_first_order(spark, shop):
    got = rows_by_seq(orders.running_max(spark, shop), ["trade_no", "money", "user_id"])
    assert (got[11], got[13], got[17], got[21]) == (("p1", 40, 5), ("p1", 75, 5), ("p1", 75, 5), ("n1", 8, 9))


def test_counts_running_and_final(spark, shop):
    got = rows_by_seq(orders.running_count(spark, shop), ["title", "count"])
    assert got == {10: ("Pottery", 1), 11: ("Pottery", 2), 13: ("Pottery", 3), 17: ("Pottery", 4),
                   14: (None, 1), 21: (None, 2), 18: ("", 1)}
    assert {r.title: r.orders for r in orders.keyed_final(spark, shop).collect()} == {"Pottery": 4, None: 2, "": 1}
    hashed = {r.field: r.value for r in orders.order_counter(spark, shop).collect()}
    assert (hashed["Pottery"], hashed[""]) == ("4", "1")


def test_totals_and_wide_sums(spark, tables):
    folder = tables(course_orders=[order(i + 1, "t", m) for i, m in enumerate([4, 11, 2, 15, 8])])
    assert orders.global_sum(spark, folder).first().total_money == 40
    assert orders.global_avg(spark, folder).first().avg_money == 8.0
    big = tables(course_orders=[order(1, "t", 2_000_000_000), order(2, "t", 2_000_000_000)])
    assert orders.global_sum(spark, big).first().total_money == 4_000_000_000
    assert rows_by_seq(orders.running_sum(spark, big), ["money"])[2] == (4_000_000_000,)


def test_count_windows(spark, tables):
    folder = tables(course_orders=[order(i, "k", i) for i in range(1, 13)])
    assert sorted(r.money for r in orders.count_window_sum(spark, folder).collect()) == [15, 40]
    got = sorted((r.position, r.money) for r in orders.sliding_count_window_sum(spark, folder).collect())
    assert got == [(3, 6), (6, 20), (9, 35), (12, 50)]
    sparse = orders.sliding_count_window_sum(spark, folder, size=2, every=5).collect()
    assert sorted((r.position, r.money) for r in sparse) == [(5, 9), (10, 19)]


def test_export_threshold_and_dates(spark, tables):
    late = dt.datetime(2025, 3, 3, 23, 59, 59)
    folder = tables(course_orders=[order(1, "a", 5), order(2, "a", 6, ct=late), order(3, "a", 7, ct=None)])
    got = sorted((r.trade_no, r.create_time) for r in orders.order_export(spark, folder).collect())
    assert got == [("2", dt.date(2025, 3, 3)), ("3", None)]


def test_dedup_upsert_is_idempotent(spark, shop, tmp_path):
    target = str(tmp_path / "orders")
    from tidemark.sources.tables import read_course_orders
    src = read_course_orders(spark, shop)
    orders.merge_orders(src.where("seq <= 13"), target)
    orders.merge_orders(src, target)
    orders.merge_orders(src, target)
    got = orders.read_order_table(spark, target)
    assert got.count() == 7 and got.select("trade_no").distinct().count() == 7
    assert got.columns == ["trade_no", "title", "money", "user_id", "create_time", "ingest_time", "seq"]


def test_merge_reads_only_the_days_of_its_input(spark, tables, tmp_path):
    target, day = str(tmp_path / "orders"), dt.timedelta(days=1)
    rows = [order(i, "a", i) for i in range(9)]
    where = [c for c in orders.COURSE_ORDERS.fieldNames()].index("ingest_time")
    shifted = [tuple(r[where] + day * (i % 3) if k == where else v for k, v in enumerate(r)) for i, r in enumerate(rows)]
    days = [spark.createDataFrame(shifted[i::3] * 2, orders.COURSE_ORDERS) for i in range(3)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for part, name in [(days[0].union(days[1]), "UTC"), (days[1].union(days[2]), "Asia/Tokyo"), (days[0], "America/Lima")]:
            spark.conf.set("spark.sql.session.timeZone", name)
            orders.merge_orders(part, target)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(r.seq for r in orders.read_order_table(spark, target).collect()) == list(range(9))
    assert len(list((tmp_path / "orders").glob("arrival_day=*/*.parquet"))) == 3


def test_hash_writes_are_safe_to_replay(spark, shop, tmp_path):
    store = str(tmp_path / "hash")
    first = sorted(map(tuple, orders.sink_kv_upsert(spark, shop, store).collect()))
    second = sorted(map(tuple, orders.sink_kv_upsert(spark, shop, store).collect()))
    assert first == second
    assert dict((f, v) for _, f, v in first) == {"Pottery": "75", "": "0"}
