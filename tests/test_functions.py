"""Column functions: comma splitting, blank URLs, line parsing and time rendering."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.parse import with_parsed
from tidemark.functions.text import not_blank, split_tokens
from tidemark.functions.times import epoch_millis, millis_text, parse_utc, utc_text


def test_split_follows_trailing_empty_rule(spark):
    cases = {"java,springboot": ["java", "springboot"], "a,b,,": ["a", "b"], ",a": ["", "a"],
             "a,,b": ["a", "", "b"], "": [""], ",,": [], "a,\r": ["a", "\r"], None: None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.t for r in df.select("v", split_tokens(F.col("v")).alias("t")).collect()}
    assert got == cases


def test_blank_urls(spark):
    cases = {None: False, "": False, " ": False, "\t\n": False, "　": False,
             " a": True, " ": True, "/api": True}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.ok for r in df.select("v", not_blank(F.col("v")).alias("ok")).collect()}
    assert got == cases


def test_line_parsing_reasons(spark):
    # Malformed lines made up for the test.
    lines = {
        "clicks,2025-06-07 08:09:10,-1": None,
        "views,2025-06-07 10-11-12,27": "time",
        "views,2025-06-07 10:11:12,15,extra": None,
        "views,2025-06-07 10:11:12": "fields",
        "views,2025-06-07 10:11:12,1.5": "value",
        "views,2025-06-07 10:11:12,2147483648": "value",
        "views,2025-06-07 10:11:12, 15": "value",
        "views,2025-06-07 10:11:12,15\r": "value",
        "views,2025-06-07 10:11:12,+15": None,
        "java,2025-02-30 10:00:00,1": "time",
        "java,2025-03-03 24:00:00,1": "time",
        "views,2025-06-07 10:11:12,15,,": None,
        "": "fields",
        ",,": "fields",
    }
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    got = {r.line: r.reason for r in with_parsed(df).collect()}
    assert got == lines
    row = with_parsed(spark.createDataFrame([(" k,2025-06-07 10:11:12,-7",)], "line string")).first()
    assert (row.key, row.event_time, row.ts, row.value) == (" k", "2025-06-07 10:11:12",
                                                            dt.datetime(2025, 6, 7, 10, 11, 12), -7)


def test_time_text_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 3, 0, 0, 1, 999999),), (None,)], "t timestamp")
    rows = df.select(utc_text(F.col("t")).alias("a"), epoch_millis(F.col("t")).alias("ms"),
                     millis_text(epoch_millis(F.col("t"))).alias("b"),
                     parse_utc(utc_text(F.col("t"))).alias("c")).collect()
    assert rows[0].a == rows[0].b == "2025-03-03 00:00:01"
    assert rows[0].ms == 1740960001999
    assert rows[0].c == dt.datetime(2025, 3, 3, 0, 0, 1)
    assert rows[1].a is None and rows[1].ms is None
