"""Remove boilerplate: lines that documents of many different sites repeat.

How often a line occurs says little, as one site may repeat it on every page; what counts is
on how many sites.  Each line's sites are sketched (HyperLogLog), sketches of a line merge as
tasks are combined, and only lines whose estimate is near the limit are counted exactly.

A document that many sites copy is no boilerplate, although each of its lines is on all of
them.  So a line must also be in as many different texts; near copies count as one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.hot_keys import join_counted
from tidemark.llm.simhash import fingerprint, fingerprint_links

MIN_SITES = 10
SKETCH_BITS = 12
#: Six standard errors of a sketch of that size.
MARGIN = 6 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _key(value: Column) -> Column:
    """128 bits that stand for a text."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def repeated_lines(docs: DataFrame, min_sites: int = MIN_SITES, text: str = "text", site: str = "source") -> DataFrame:
    """Lines found on at least ``min_sites`` distinct sites: key of the line, and how often it occurs (n).

    Lines are compared without outer spaces.  Blank lines and null sites don't count.
    """
    line = F.trim(F.col("line"))
    lines = (docs.select(F.col(site).cast("string").alias("site"), F.explode(_lines(F.col(text))).alias("line"))
             .where(line != "").select("site", _key(line).alias("line")))
    # Sketches ignore null sites, but a line's occurrences there count towards how common it is.
    sites = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.count(F.lit(1)).alias("n")).where(
        F.col("sites") >= min_sites * (1 - MARGIN) - 1).checkpoint()
    sure = F.col("sites") > min_sites * (1 + MARGIN) + 1
    near = join_counted(lines.where(F.col("site").isNotNull()), sites.where(~sure).select("line", "n"), ["line"], F.spark_partition_id(), how="inner")
    exact = near.select("line", "site").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= min_sites)
    return sites.where(sure).select("line", "n").unionByName(sites.join(exact, "line", "left_semi").select("line", "n")).checkpoint()


def _different_texts(docs: DataFrame, text: str) -> DataFrame:
    """Which texts count as one: the key of each text, and the group of its near copies."""
    prints = docs.select(_key(F.col(text)).alias("_text"), fingerprint(text).alias("node")).distinct().checkpoint()
    groups = connected_components(fingerprint_links(prints.select("node").distinct()))
    return prints.join(groups, "node", "left").select("_text", F.coalesce("component", "node").alias("_group"))


def remove_repeated_lines(docs: DataFrame, min_sites: int = MIN_SITES, text: str = "text", site: str = "source") -> DataFrame:
    """Documents without the lines that many sites repeat in as many different texts.

    Keeps every row and column and adds lines_removed (bigint).  Null texts stay null, and a
    text of such lines alone becomes empty.  Lines that are only in copies and near copies of
    fewer than ``min_sites`` texts stay: document deduplication should judge those.
    """
    keyed = docs.select(F.struct("*").alias("_row"), _key(F.col(text)).alias("_text"))
    line = F.trim(F.col("line"))
    lines = (docs.select(_key(F.col(text)).alias("_text"), F.explode(_lines(F.col(text))).alias("line"))
             .where(line != "").select("_text", _key(line).alias("line")))
    # Equal texts lose equal lines, so what goes is looked up by text and not by row.
    # Repeats within equal texts go first, so a very common line meets the join once per text.
    texts = lines.groupBy("_text", "line").agg(F.count(F.lit(1)).alias("rows"))
    spread = join_counted(texts, repeated_lines(docs, min_sites, text, site), ["line"], "_text", how="inner").checkpoint()
    varied = (spread.join(_different_texts(docs, text), "_text").groupBy("line", "_group").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("line").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n")).where(F.col("texts") >= min_sites)
              .select("line", "n").checkpoint())
    # A text has at most as many copies as any of its lines has rows.
    found = (join_counted(spread, varied, ["line"], "_text", how="inner").groupBy("_text")
             .agg(F.collect_set("line").alias("_lines"), F.min("rows").alias("n")).checkpoint())
    whole = F.col(f"_row.{text}")
    kept = F.filter(_lines(whole), lambda x: ~F.array_contains("_lines", _key(F.trim(x))))
    goes = F.col("_lines").isNotNull()
    joined = join_counted(keyed, found, ["_text"], F.spark_partition_id(), how="left").select(
        "_row", F.when(goes, F.array_join(kept, "\n")).otherwise(whole).alias("_cleaned"),
        F.when(goes, F.size(_lines(whole)) - F.size(kept)).otherwise(0).cast("bigint").alias("lines_removed"))
    return joined.select(*(F.col("_cleaned" if c == text else f"_row.`{c}`").alias(c) for c in docs.columns), "lines_removed")
