"""What buyers do across courses: shared buyers, title spellings, visits that sell, and the way to an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import trim_blank
from tidemark.operators.windows import floor_to, seconds
from tidemark.plans.access_logs import usable
from tidemark.sources.tables import read_access_logs, read_course_orders

VISIT_GAP = seconds(30 * 60)
HOUR = seconds(3600)
#: Ends of the addresses that a buyer requests in turn before an order.
FUNNEL_PAGES = ("/course/detail", "/cart/add", "/checkout/submit")


def title_variant_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Orders per course title regardless of case and outer white space, with the spellings.

    Orders without a title form a row of their own, with no spellings.
    """
    orders = read_course_orders(spark, tables).select("trade_no", "title").distinct()
    spelled = orders.groupBy("title").agg(F.count("*").alias("orders"))
    return (spelled.groupBy(F.lower(trim_blank(F.col("title"))).alias("title_key"))
            .agg(F.sum("orders").alias("orders"), F.array_sort(F.collect_set("title")).alias("variants")))


def course_also_bought(spark: SparkSession, tables: str) -> DataFrame:
    """For each course, the other courses its buyers ordered, and the share of its buyers.

    Unknown buyers, orders without a title and refund corrections don't count.  Buyers with the
    same set of courses are counted together before pairs are formed, so the number of pairs
    follows the number of different sets and not the number of buyers.
    """
    bought = (read_course_orders(spark, tables)
              .where((F.col("user_id") != 0) & F.col("title").isNotNull() & (F.col("money") >= 0))
              .select("user_id", "title").distinct())
    sets = (bought.groupBy("user_id").agg(F.array_sort(F.collect_list("title")).alias("titles"))
            .groupBy("titles").agg(F.count("*").alias("buyers")))
    pairs = (sets.withColumn("title", F.explode("titles")).withColumn("other_title", F.explode("titles"))
             .groupBy("title", "other_title").agg(F.sum("buyers").alias("buyers")))
    # A course paired with itself counts all its buyers.
    own = F.max(F.when(F.col("title") == F.col("other_title"), F.col("buyers"))).over(Window.partitionBy("title"))
    return (pairs.withColumn("share", F.col("buyers") / own).where(F.col("title") != F.col("other_title"))
            .select("title", "other_title", "buyers", "share"))


def visits(spark: SparkSession, tables: str) -> DataFrame:
    """Visits of signed-in users: requests less than 30 minutes apart belong together.

    Requests of one half hour are always in one visit, so they are counted first.  Ordering a
    user's half hours then takes few rows, however many requests the user sent.
    """
    signed_in = F.col("user_id").isNotNull() & ~F.col("user_id").isin("", "0")
    requests = (usable(read_access_logs(spark, tables)).where(signed_in)
                .select("seq", "user_id", F.unix_micros("create_time").alias("t")).distinct())
    halves = requests.groupBy("user_id", floor_to(F.col("t"), VISIT_GAP).alias("half")).agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count("*").alias("requests"))
    by_user = Window.partitionBy("user_id").orderBy("half")
    before = F.lag("last").over(by_user)
    starts = F.when(before.isNull() | (F.col("first") - before >= VISIT_GAP), F.col("first"))
    return (halves.withColumn("starts", starts)
            .withColumn("visit", F.last("starts", ignorenulls=True).over(by_user))
            .groupBy("user_id", "visit").agg(F.max("last").alias("last"), F.sum("requests").alias("requests")))


def visit_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Visits with the orders placed from their first request until 30 minutes after the last.

    Visits and orders meet by user and half hour, so a busy user is spread over many groups.
    """
    orders = (read_course_orders(spark, tables).where(F.col("create_time").isNotNull())
              .select("trade_no", F.col("user_id").cast("string").alias("buyer"), "money",
                      F.unix_micros("create_time").alias("t")).distinct()
              .withColumn("order_half", floor_to(F.col("t"), VISIT_GAP)))
    until = F.col("last") + VISIT_GAP
    halves = F.sequence(floor_to(F.col("visit"), VISIT_GAP), floor_to(until, VISIT_GAP), F.lit(VISIT_GAP))
    spread = visits(spark, tables).withColumn("half", F.explode(halves))
    during = ((F.col("buyer") == F.col("user_id")) & (F.col("order_half") == F.col("half"))
              & (F.col("t") >= F.col("visit")) & (F.col("t") < until))
    sold = spread.join(orders, during, "left").groupBy("user_id", "visit", "last", "requests").agg(
        F.count("trade_no").alias("orders"), F.coalesce(F.sum(F.col("money").cast("bigint")), F.lit(0)).alias("revenue"))
    return sold.select("user_id", F.timestamp_micros("visit").alias("visit_start"),
                       F.timestamp_micros("last").alias("visit_end"), "requests", "orders", "revenue")


def _funnel_events(spark: SparkSession, tables: str) -> DataFrame:
    """When which user took which step; what a user did twice at one moment counts once."""
    page = F.substring_index("url", "?", 1)
    step = F.coalesce(*(F.when(page.endswith(end), n) for n, end in enumerate(FUNNEL_PAGES, 1)))
    requests = (read_access_logs(spark, tables)
                .where(F.col("create_time").isNotNull() & F.col("user_id").isNotNull() & ~F.col("user_id").isin("", "0"))
                .select("user_id", step.alias("step"), F.unix_micros("create_time").alias("t")).where("step is not null"))
    orders = (read_course_orders(spark, tables).where(F.col("create_time").isNotNull() & (F.col("money") >= 0))
              .select(F.col("user_id").cast("string").alias("user_id"), F.lit(4).alias("step"), F.unix_micros("create_time").alias("t")))
    return requests.unionByName(orders).distinct()


def purchase_funnel(spark: SparkSession, tables: str, within_s: float = 3600) -> DataFrame:
    """Per hour, how many users went from a course's page to the cart, the checkout and an order.

    A user reaches a step if all steps up to it follow the page request in turn, less than
    ``within_s`` seconds after it.  Refund corrections are no orders.  Each user's events are cut
    into spans of that length, and each span also sees the next one, so that a busy user's events
    are spread over many groups.
    """
    within = seconds(within_s)
    span = floor_to(F.col("t"), within)
    seen = _funnel_events(spark, tables).withColumn("span", F.explode(F.array(span, span - within)))
    later = Window.partitionBy("user_id", "span").orderBy("t").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    # From the last step back: the earliest time at which the steps after a row can be done.
    for step in (4, 3, 2):
        done = {n: F.col("t") if n == step else F.col(f"done{n}") for n in range(step, 5)}
        seen = seen.withColumns({f"done{n}": F.min(F.when(F.col("step") == step, time)).over(later) for n, time in done.items()})
    reached = sum((F.coalesce(F.col(f"done{n}") < F.col("t") + within, F.lit(False)).cast("int") for n in (2, 3, 4)), F.lit(1))
    users = (seen.where((F.col("step") == 1) & (F.col("span") == span))
             .groupBy(floor_to(F.col("t"), HOUR).alias("hour"), "user_id").agg(F.max(reached).alias("reached")))
    steps = F.array(*(F.struct(F.lit(n).alias("step"), F.count_if(F.col("reached") >= n).alias("users")) for n in range(1, 5)))
    return (users.groupBy("hour").agg(F.count(F.lit(1)).alias("all"), steps.alias("steps"))
            .select("hour", "all", F.inline("steps"))
            .select(F.timestamp_micros("hour").alias("hour_start"), "step", "users", (F.col("users") / F.col("all")).alias("share")))
