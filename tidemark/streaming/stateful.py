"""Per-key state across micro-batches with ``applyInPandasWithState``.

Each function gets one key's new rows of a micro-batch (possibly in several pandas
chunks), sorts them by arrival, continues from the saved state, emits one row per input
(or per completed group) and saves the new state.  Times cross the boundary as epoch
microseconds so state never depends on the session time zone.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.operators.windows import floor_to
from tidemark.session import ship_library


def _rows(batches: Iterator[pd.DataFrame], order: str) -> pd.DataFrame:
    frames = [b for b in batches if not b.empty]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")


CLOCK_TOTALS = "title string, ws long, orders long, money long, seq long, trade_no string, user_id long, ct_us long"


def _totals(rows: pd.DataFrame) -> pd.DataFrame:
    """Orders or totals added up per title and window, with the first order's fields."""
    groups = rows.sort_values("seq").groupby(["title", "ws"], dropna=False, sort=False)
    first = groups.head(1).copy()
    for column in ("orders", "money"):
        first[column] = groups[column].sum().to_numpy()
    return first[[c.split()[0] for c in CLOCK_TOTALS.split(", ")]]


def clock_window_stream(orders: DataFrame, size_us: int) -> DataFrame:
    """Orders per title and window of the processing clock, one row when the clock passes its end.

    Tasks add up their own orders first, so that a common title sends few rows to its state.
    """
    ship_library(orders.sparkSession)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield _totals(rows)

    def step(key, batches, state):
        if state.hasTimedOut:
            yield pd.DataFrame([(*key, *state.get)], columns=[c.split()[0] for c in CLOCK_TOTALS.split(", ")]).astype({"ct_us": "Int64"})
            state.remove()
            return
        parts = [*batches]
        if state.exists:
            parts.append(pd.DataFrame([(*key, *state.get)], columns=parts[0].columns))
        total = _totals(pd.concat(parts, ignore_index=True).astype({"ct_us": "Int64"})).iloc[0]
        state.update((int(total.orders), int(total.money), int(total.seq), total.trade_no, int(total.user_id),
                      None if pd.isna(total.ct_us) else int(total.ct_us)))
        state.setTimeoutDuration(max(1, (int(key[1]) + size_us) // 1000 - state.getCurrentProcessingTimeMs()))
    now = F.unix_micros(F.current_timestamp())
    rows = orders.select("title", floor_to(now, size_us).alias("ws"), F.lit(1).cast("long").alias("orders"), F.col("money").cast("long").alias("money"),
                         "seq", "trade_no", "user_id", F.unix_micros("create_time").alias("ct_us"))
    closed = rows.mapInPandas(add_up, CLOCK_TOTALS).groupBy("title", "ws").applyInPandasWithState(
        step, CLOCK_TOTALS, "orders long, money long, seq long, trade_no string, user_id long, ct_us long", "append",
        GroupStateTimeout.ProcessingTimeTimeout)
    return closed.select("title", F.timestamp_micros("ws").alias("window_start"), F.timestamp_micros(F.col("ws") + size_us).alias("window_end"),
                         "orders", "money", "trade_no", "user_id", F.timestamp_micros("ct_us").alias("create_time"))


def highest_so_far(state: int | None, line: dict) -> tuple[int, list[dict]]:
    """Caller logic that keeps a key's highest value and emits it for every line."""
    top = line["value"] if state is None else max(state, line["value"])
    return top, [{"line_no": line["line_no"], "key": line["key"], "max_value": top}]


HIGHEST = StructType([StructField("line_no", LongType()), StructField("key", StringType()),
                      StructField("max_value", IntegerType())])


def keyed_state_stream(rows: DataFrame, key: str, order: str,
                       fn: Callable[[object, dict], tuple[object, list[dict]]], schema: StructType) -> DataFrame:
    """Run ``fn(state, row) -> (state, output rows)`` over each key's rows in ``order``.

    The state is None at first, must be JSON-serialisable, and is kept in the checkpoint.
    """
    ship_library(rows.sparkSession)

    def step(_, batches, saved):
        state = json.loads(saved.get[0]) if saved.exists else None
        out = []
        for row in _rows(batches, order).to_dict("records"):
            state, emitted = fn(state, row)
            out.extend(emitted)
        saved.update((json.dumps(state),))
        yield pd.DataFrame(out, columns=schema.fieldNames())
    return rows.groupBy(key).applyInPandasWithState(step, schema, "state string", "append", GroupStateTimeout.NoTimeout)
