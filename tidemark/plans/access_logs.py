"""API access-log jobs: cleaning, monitoring with lateness, error rates and traffic reports.

A request is one distinct ``seq`` (repeated deliveries are exact copies).  A usable
request has a visible character in its URL and an event time; blank-URL requests are
dropped *before* event time is assigned, so they never advance event-time progress.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import not_blank
from tidemark.functions.times import epoch_millis, millis_text, utc_text
from tidemark.operators.arrival import arrival_splits, keyed_running, with_high_water
from tidemark.operators.lateness import window_plan, window_start_us
from tidemark.operators.ranking import top_k
from tidemark.operators.windows import floor_to, seconds, tumbling_agg
from tidemark.session import run_dir
from tidemark.sinks.tables import write_table
from tidemark.sources.tables import read_access_logs

# Label of the per-URL monitoring result, as the monitoring dashboard expects it.  The
# tenth character is the Kangxi radical U+2F1D, not the ideograph U+53E3.
PV_LABEL = "每5秒统计近1分接⼝PV"

WINDOW = seconds(60)
SLIDE = seconds(5)
DELAY = seconds(3)
LATENESS = seconds(60)
#: Windows that start within this time of each other are counted by one task.
STRETCH = 10 * WINDOW


def usable(df: DataFrame) -> DataFrame:
    return df.where(F.col("create_time").isNotNull() & not_blank(F.col("url")))


def quarantine_rows(df: DataFrame) -> DataFrame:
    reason = (F.when(~not_blank(F.col("url")), F.lit("blank_url"))
              .when(F.col("create_time").isNull(), F.lit("no_event_time")))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def access_log_clean(spark: SparkSession, tables: str) -> DataFrame:
    """One row per usable request, all columns as delivered (no trimming or re-casing)."""
    return usable(read_access_logs(spark, tables)).dropDuplicates(["seq"])


def quarantined_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests set aside: ``blank_url`` (checked first) or ``no_event_time``."""
    bad = quarantine_rows(read_access_logs(spark, tables).select("seq", "url", "create_time"))
    return bad.dropDuplicates(["seq"]).select("seq", "url", "create_time", "reason")


def access_log_quarantine(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table of unusable requests (with the reason) and return it."""
    out_dir = out_dir or run_dir(spark, "access_log_quarantine")
    return write_table(quarantined_requests(spark, tables), f"{out_dir}/quarantine")


def access_log_ingest(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Load the clean request table and the quarantine table; return the clean table.

    Both tables are rewritten whole, so a rerun on the same input leaves them unchanged.
    """
    out_dir = out_dir or run_dir(spark, "access_log_ingest")
    clean = write_table(access_log_clean(spark, tables), f"{out_dir}/clean")
    write_table(quarantined_requests(spark, tables), f"{out_dir}/quarantine")
    return clean


def filter_not_blank(spark: SparkSession, tables: str) -> DataFrame:
    """Requests whose URL has a visible character (U+3000 counts as blank, U+00A0 not)."""
    logs = read_access_logs(spark, tables).select("seq", "url")
    return logs.where(not_blank(F.col("url"))).dropDuplicates(["seq"])


def format_times(spark: SparkSession, tables: str) -> DataFrame:
    """Event times as epoch milliseconds and as UTC text, rendered both ways."""
    logs = read_access_logs(spark, tables).select("seq", "create_time").dropDuplicates(["seq"])
    ms = epoch_millis(F.col("create_time"))
    return logs.select("seq", ms.alias("epoch_ms"), utc_text(F.col("create_time")).alias("create_text"),
                       millis_text(ms).alias("ms_text"))


def plan_windows(logs: DataFrame, initial=None, splits: list[float] | None = None) -> DataFrame:
    """Usable requests (repeats adjacent in arrival are dropped) with event-time progress
    ``hi`` and the window plan of each under the monitoring lateness rules."""
    rows = with_high_water(logs, "seq", "create_time", identity=["seq"], initial=initial,
                           splits=splits)
    plan = window_plan(F.col("create_time"), F.col("hi"), WINDOW, SLIDE, DELAY, LATENESS)
    return rows.withColumn("_w", plan)


def _monitored(spark: SparkSession, tables: str, columns: list[str], splits: list[float] | None = None) -> DataFrame:
    raw = read_access_logs(spark, tables)
    return plan_windows(usable(raw).select("seq", *columns), splits=splits or arrival_splits(raw, "seq"))


def window_counts(rows: DataFrame, keys: list[str], leave_out: str = "n_excluded") -> DataFrame:
    """``(keys, _ws, count)`` per key and window start (microseconds).

    ``count`` holds all requests but those that ``leave_out`` (a count of leading windows in
    the window plan) keeps from the window.
    """
    return counted_windows(window_spans(rows, keys, leave_out), keys)


def window_spans(rows: DataFrame, keys: list[str], leave_out: str = "n_excluded") -> DataFrame:
    """Requests that count in the same windows: keys, ``_first`` and ``_last`` window start, ``count``."""
    w = F.col("_w")
    first, last = (window_start_us(w["pane"], j, WINDOW, SLIDE) for j in (w[leave_out], w["n"] - 1))
    return rows.where(w[leave_out] < w["n"]).groupBy(*keys, first.alias("_first"), last.alias("_last")).count()


def counted_windows(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Add up `window_spans` per window: ``(keys, _ws, count)``.

    Spans are dealt out by key and stretch of time and only then spread over their windows, so
    the shuffle carries a span once, or twice where two stretches meet, and not once per window.
    """
    stretches = F.sequence(floor_to(F.col("_first"), STRETCH), floor_to(F.col("_last"), STRETCH), F.lit(STRETCH))
    dealt = spans.withColumn("_stretch", F.explode(stretches)).repartition(*keys, "_stretch")
    starts = F.sequence(F.greatest("_first", "_stretch"), F.least(F.col("_last"), F.col("_stretch") + STRETCH - SLIDE), F.lit(SLIDE))
    return (dealt.withColumn("_ws", F.explode(starts)).groupBy(*keys, "_stretch", "_ws")
            .agg(F.sum("count").alias("count")).drop("_stretch"))


def _fanned(rows: DataFrame, keys: list[str], leave_out: str) -> DataFrame:
    # Requests are counted per pane before any of them is spread over its windows.
    panes = rows.groupBy(*keys, F.col("_w.pane").alias("pane"), F.col(f"_w.{leave_out}").alias("skip"),
                         F.col("_w.n").alias("n")).count()
    fanned = panes.withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    return (fanned.withColumn("counted", F.col("_j") >= F.col("skip"))
            .withColumn("_ws", window_start_us(F.col("pane"), F.col("_j"), WINDOW, SLIDE)))


def format_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Monitoring rows from window counts: bounds as UTC text, code and type as per key set."""
    out = (counts.withColumn("start_time", utc_text(F.timestamp_micros("_ws")))
           .withColumn("end_time", utc_text(F.timestamp_micros(F.col("_ws") + WINDOW))))
    if "http_code" in keys:
        return out.select("url", F.col("http_code").alias("code"), F.col("count").cast("bigint"),
                          "start_time", "end_time", F.lit(None).cast("string").alias("type"))
    return out.select("url", F.lit(None).cast("int").alias("code"), F.col("count").cast("bigint"),
                      "start_time", "end_time", F.lit(PV_LABEL).alias("type"))


LATE_COLUMNS = ["seq", "url", "http_code", "create_time", "user_id", "title"]


def _diverted(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("_w.n_excluded") == F.col("_w.n")).select(*LATE_COLUMNS)


def url_pv_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per URL in 60 s windows every 5 s (3 s delay, 60 s lateness), final counts."""
    keys = ["url"]
    return format_counts(window_counts(_monitored(spark, tables, ["url", "create_time"]), keys), keys)


def url_status_counts(spark: SparkSession, tables: str, splits: list[float] | None = None) -> DataFrame:
    """Requests per URL and status in 60 s windows every 5 s, final counts; null status kept."""
    keys = ["url", "http_code"]
    rows = _monitored(spark, tables, ["url", "http_code", "create_time"], splits)
    return format_counts(window_counts(rows, keys), keys)


def late_requests(spark: SparkSession, tables: str, splits: list[float] | None = None) -> DataFrame:
    """Requests too late for every window they belong to (the monitoring side output)."""
    return _diverted(_monitored(spark, tables, LATE_COLUMNS[1:], splits))


def monitor_url_pv(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write per-URL window counts to a table and return it."""
    out_dir = out_dir or run_dir(spark, "monitor_url_pv")
    return write_table(url_pv_counts(spark, tables), f"{out_dir}/window_counts")


def monitor_url_status(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write per-URL-and-status window counts and the late-request table; return the counts.

    Counting reads only the columns it needs, and nothing is cached: late requests are found in a
    pass of their own over the same arrival ranges.
    """
    out_dir = out_dir or run_dir(spark, "monitor_url_status")
    splits = arrival_splits(read_access_logs(spark, tables), "seq")
    write_table(late_requests(spark, tables, splits), f"{out_dir}/late")
    return write_table(url_status_counts(spark, tables, splits), f"{out_dir}/window_counts")


def monitor_late_logs(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the requests too late for every window to a late table and return it."""
    out_dir = out_dir or run_dir(spark, "monitor_late_logs")
    return write_table(late_requests(spark, tables), f"{out_dir}/late")


def monitor_status_backfill(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Correct the monitoring table with the requests that came too late; return the table.

    ``count`` holds all requests of a window and ``live_count`` those that monitoring counted
    in time.  The table is rewritten whole, so a rerun leaves it unchanged.
    """
    out_dir = out_dir or run_dir(spark, "monitor_status_backfill")
    keys = ["url", "http_code"]
    fanned = _fanned(_monitored(spark, tables, ["url", "http_code", "create_time"]), keys, "n_excluded")
    counts = fanned.groupBy(*keys, "_ws").agg(
        F.sum("count").alias("count"), F.sum(F.when(F.col("counted"), F.col("count")).otherwise(0)).alias("live_count"))
    return write_table(counts.select(
        "url", F.col("http_code").alias("code"), "count", "live_count",
        utc_text(F.timestamp_micros("_ws")).alias("start_time"),
        utc_text(F.timestamp_micros(F.col("_ws") + WINDOW)).alias("end_time")), f"{out_dir}/window_counts")


def late_updates(rows: DataFrame, keys: list[str], splits: list[float] | None = None) -> DataFrame:
    """Accepted late requests, one row per window they update: keys, _ws, seq and ``nth``, the
    number of such requests of the window so far."""
    late = rows.where(F.col("_w.n_excluded") < F.col("_w.n_not_on_time")).withColumn(
        "_j", F.explode(F.sequence(F.col("_w.n_excluded"), F.col("_w.n_not_on_time") - 1)))
    late = late.select(*keys, window_start_us(F.col("_w.pane"), F.col("_j"), WINDOW, SLIDE).alias("_ws"), "seq")
    return keyed_running(late, [*keys, "_ws"], ["seq"], [("nth", "sum", F.lit(1).cast("bigint"))], splits=splits)


def format_firings(firings: DataFrame) -> DataFrame:
    """Emitted results from url, http_code, _ws, trigger_seq and count; other columns stay."""
    others = [c for c in firings.columns if c not in ("url", "http_code", "_ws", "trigger_seq", "count")]
    return firings.select("url", F.col("http_code").alias("code"), utc_text(F.timestamp_micros("_ws")).alias("start_time"),
                          utc_text(F.timestamp_micros(F.col("_ws") + WINDOW)).alias("end_time"), "trigger_seq",
                          F.col("count").cast("bigint").alias("count"), *others)


def with_base(updates: DataFrame, base: DataFrame, keys: list[str]) -> DataFrame:
    """Late updates as emitted results: the window's ``count`` in ``base`` plus ``nth``."""
    window = F.struct(*keys, "_ws")
    joined = updates.withColumn("_k", window).join(base.select(window.alias("_k"), "count"), "_k", "left")
    return joined.select(*keys, "_ws", F.col("seq").alias("trigger_seq"),
                         (F.coalesce("count", F.lit(0)) + F.col("nth")).alias("count"))


def monitor_url_status_firings(spark: SparkSession, tables: str) -> DataFrame:
    """Every emitted result: a window's on-time count, then one update per accepted late request."""
    keys = ["url", "http_code"]
    raw = read_access_logs(spark, tables)
    splits = arrival_splits(raw, "seq")
    rows = plan_windows(usable(raw).select("seq", *keys, "create_time"), splits=splits)
    firsts = window_counts(rows, keys, "n_not_on_time")
    updates = with_base(late_updates(rows, keys, splits), firsts, keys)
    return format_firings(firsts.withColumn("trigger_seq", F.lit(None).cast("bigint")).unionByName(updates))


def url_error_incidents(spark: SparkSession, tables: str, share: float = 0.2) -> DataFrame:
    """Outages: longest runs of consecutive minutes in which at least ``share`` of a URL's
    requests failed with a server error."""
    bad = url_error_rate(spark, tables).where(F.col("error_rate") >= share)
    by_url = Window.partitionBy("url").orderBy("window_start")
    # Consecutive minutes less their position give the same number.
    run = F.unix_micros("window_start") - F.row_number().over(by_url).cast("bigint") * seconds(60)
    return bad.withColumn("_run", run).groupBy("url", "_run").agg(
        F.min("window_start").alias("start_time"), F.max("window_end").alias("end_time"),
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"),
        F.max("error_rate").alias("peak_rate")).drop("_run")


def url_error_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per URL and event-time minute: requests, server errors (5xx) and their share."""
    logs = access_log_clean(spark, tables).select("url", "http_code", "create_time")
    is_error = F.col("http_code").between(500, 599)
    out = tumbling_agg(logs, ["url"], "create_time", seconds(60),
                       [F.count("*").alias("requests"),
                        F.count(F.when(is_error, 1)).alias("errors")])
    return out.select("url", "window_start", "window_end", "requests", "errors",
                      (F.col("errors") / F.col("requests")).alias("error_rate"))


def url_top_k(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs per event-time hour; ties by URL in code-point order."""
    logs = access_log_clean(spark, tables).select("url", "create_time")
    counts = tumbling_agg(logs, ["url"], "create_time", seconds(3600),
                          [F.count("*").alias("requests")])
    ranked = top_k(counts, ["window_start"], [F.col("requests").desc(), F.col("url").asc()], k,
                   spread_col="url")
    return ranked.select(F.col("window_start").alias("hour_start"), F.col("rank").cast("int"),
                         "url", "requests")


def url_distinct_users_approx(spark: SparkSession, tables: str, rsd: float | None = None) -> DataFrame:
    """Distinct signed-in users per URL and hour.

    By default the count is exact: a two-phase distinct aggregate (users deduplicated
    per task, then one shuffle of distinct url-hour-user triples), which meets any
    per-row error bound.  With ``rsd`` a HyperLogLog++ sketch of that relative standard
    error is used instead; its memory per group is fixed, but tiny groups can be off by
    a hash collision, so it suits very large groups only.
    """
    # Repeated deliveries do not change a distinct count, so no deduplication pass is needed.
    logs = usable(read_access_logs(spark, tables)).select("url", "user_id", "create_time")
    signed_in = logs.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    users = F.approx_count_distinct("user_id", rsd) if rsd else F.count_distinct("user_id")
    out = tumbling_agg(signed_in, ["url"], "create_time", seconds(3600), [users.alias("users")])
    return out.select("url", F.col("window_start").alias("hour_start"),
                      F.col("users").cast("double").alias("users"))


def url_status_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Per URL and event-time hour: requests by status class (2xx, 3xx, 4xx, 5xx, other,
    and no status) and the share that succeeded (2xx or 3xx)."""
    logs = access_log_clean(spark, tables).select("url", "http_code", "create_time")
    code = F.col("http_code")

    def klass(lo: int) -> Column:
        return F.count(F.when(code.between(lo, lo + 99), 1))
    out = tumbling_agg(logs, ["url"], "create_time", seconds(3600), [
        F.count("*").alias("requests"), klass(200).alias("s2xx"), klass(300).alias("s3xx"),
        klass(400).alias("s4xx"), klass(500).alias("s5xx"),
        F.count(F.when(code.isNull(), 1)).alias("no_status")])
    other = (F.col("requests") - F.col("s2xx") - F.col("s3xx") - F.col("s4xx") - F.col("s5xx")
             - F.col("no_status"))
    return out.select("url", F.col("window_start").alias("hour_start"), "requests", "s2xx", "s3xx",
                      "s4xx", "s5xx", other.alias("other"), "no_status",
                      ((F.col("s2xx") + F.col("s3xx")) / F.col("requests")).alias("success_share"))


def url_traffic_anomaly(spark: SparkSession, tables: str, history_minutes: int = 60,
                        min_history: int = 30, threshold: float = 4.0,
                        min_requests: int = 5) -> DataFrame:
    """Flag URL-minutes whose request count is far above that URL's recent history.

    The baseline of a minute is the mean and standard deviation of the URL's counts
    over the preceding ``history_minutes`` minutes (minutes without requests count as
    zero).  A minute is anomalous when it has at least ``min_history`` minutes of history of
    which at least half had requests (so the start of traffic after a few stragglers is not
    a spike), at least ``min_requests`` requests, and exceeds the mean by ``threshold``
    deviations, the deviation floored at the Poisson noise ``sqrt(mean)`` and at 1.
    """
    logs = access_log_clean(spark, tables).select("url", "create_time")
    counts = tumbling_agg(logs, ["url"], "create_time", seconds(60),
                          [F.count("*").alias("requests")])
    minute = (F.unix_micros("window_start") / seconds(60)).cast("bigint")
    counts = counts.withColumn("_m", minute)
    by_url = Window.partitionBy("url")
    prev = by_url.orderBy("_m").rangeBetween(-history_minutes, -1)
    h = F.least(F.lit(history_minutes), F.col("_m") - F.min("_m").over(by_url))
    counts = (counts.withColumn("_h", h)
              .withColumn("_active", F.count("requests").over(prev))
              .withColumn("_s", F.coalesce(F.sum("requests").over(prev), F.lit(0)))
              .withColumn("_ss", F.coalesce(F.sum(F.col("requests") * F.col("requests")).over(prev),
                                            F.lit(0))))
    mean = F.when(F.col("_h") > 0, F.col("_s") / F.col("_h"))
    var = F.when(F.col("_h") > 0, F.col("_ss") / F.col("_h")) - mean * mean
    counts = counts.withColumn("baseline_mean", mean).withColumn(
        "baseline_std", F.when(F.col("_h") > 0, F.sqrt(F.greatest(var, F.lit(0.0)))))
    spread = F.greatest(F.col("baseline_std"), F.sqrt(F.col("baseline_mean")), F.lit(1.0))
    score = (F.col("requests") - F.col("baseline_mean")) / spread
    flagged = ((F.col("_h") >= min_history) & (F.col("_active") >= min_history // 2)
               & (F.col("requests") >= min_requests) & (score > threshold))
    return counts.select("url", "window_start", "window_end", "requests", "baseline_mean",
                         "baseline_std", score.alias("score"),
                         F.coalesce(flagged, F.lit(False)).alias("is_anomaly"))
