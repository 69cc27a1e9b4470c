"""Caller-supplied logic: per-row functions with a task resource, ordered folds per key,
and functions over all rows of a window.

These are the Python routes; built-in steps elsewhere never use them.  Data moves to
Python in Arrow batches, and no step gathers more than one group (or one task's rows)
at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.operators.windows import floor_to
from tidemark.session import ship_library


def _frame(rows: list[dict], schema: StructType) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=schema.fieldNames())


def map_with_resource(df: DataFrame, open_fn: Callable[[], object],
                      row_fn: Callable[[object, dict], Iterable[dict]],
                      close_fn: Callable[[object], None], schema: StructType) -> DataFrame:
    """Apply ``row_fn(resource, row)`` to every row, emitting any number of rows.

    ``open_fn`` runs once per task before the first row and ``close_fn`` after the last,
    even when a row fails (on a stream: once per task of each micro-batch).
    """
    ship_library(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_fn()
        try:
            for pdf in batches:
                out: list[dict] = []
                for rec in pdf.to_dict("records"):
                    out.extend(row_fn(resource, rec))
                yield _frame(out, schema)
        finally:
            close_fn(resource)
    return df.mapInPandas(run, schema)


class _Folder:
    """Feeds rows sorted by ``tags`` to a fold; state restarts when the tag changes and
    carries over Arrow batch boundaries."""

    def __init__(self, fn, tags: list[str], start=None):
        self.fn, self.tags, self.start = fn, tags, start
        self.current, self.state = object(), None

    def feed(self, rec: dict) -> dict:
        tag = tuple(rec[c] for c in self.tags)
        if tag != self.current:
            self.current = tag
            self.state = self.start(rec) if self.start else None
        self.state, emitted = self.fn(self.state, rec)
        return emitted


def keyed_fold(df: DataFrame, keys: list[str], order: list[str],
               fn: Callable[[object, dict], tuple[object, dict]], schema: StructType,
               combine: Callable[[object, object], object] | None = None) -> DataFrame:
    """Fold each key's rows in ``order`` with ``fn(state, row) -> (state, output_row)``.

    State starts as ``None`` for every key.  Without ``combine`` rows are hash-partitioned
    by key and sorted, then streamed through the fold batch by batch (a key's rows are
    never held in memory at once, but a key is folded by one task).

    With ``combine(a, b)`` -- the state after folding some rows from ``a`` and then rows
    folded separately to ``b`` -- a hot key is split over arrival ranges: each
    (key, range) chunk is folded from ``None``, chunk states are combined in range order
    per key (at most one per range), and each chunk is folded again from its carried
    state.  States must be JSON-serialisable.
    """
    ship_library(df.sparkSession)
    if combine is None:
        prepared = df.repartition(*keys).sortWithinPartitions(*keys, *order)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            current, state = object(), None
            for pdf in batches:
                out = []
                for rec in pdf.to_dict("records"):
                    key = tuple(rec[c] for c in keys)
                    if key != current:
                        current, state = key, None
                    state, emitted = fn(state, rec)
                    out.append(emitted)
                yield _frame(out, schema)
        return prepared.mapInPandas(run, schema)
    return _chunked_fold(df, keys, order, fn, schema, combine)


def _chunked_fold(df, keys, order, fn, schema, combine):
    import json

    from pyspark.sql.types import LongType, StringType, StructField

    from tidemark.operators.arrival import BUCKET, arrival_splits, with_bucket

    splits = arrival_splits(df, order[0])
    chunked = with_bucket(df.withColumn("_k", F.to_json(F.struct(*[F.col(k) for k in keys]))),
                          order[0], splits)
    chunked = chunked.repartition("_k", BUCKET).sortWithinPartitions("_k", BUCKET, *order)
    summary = StructType([StructField("_k", StringType()), StructField(BUCKET, LongType()),
                          StructField("_state", StringType())])

    def chunk_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One final state per (key, range) chunk of this task; a chunk lives in one task.
        folder, last = _Folder(fn, ["_k", BUCKET]), {}
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                folder.feed(rec)
                last[(rec["_k"], rec[BUCKET])] = folder.state
        yield pd.DataFrame([(k, int(b), json.dumps(st)) for (k, b), st in last.items()],
                           columns=summary.fieldNames())

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        # At most one row per arrival range of this key.
        pdf = pdf.sort_values(BUCKET)
        acc, carries = None, []
        for raw in pdf["_state"]:
            carries.append(json.dumps(acc))
            state = json.loads(raw)
            acc = state if acc is None else combine(acc, state)
        return pd.DataFrame({"_k": pdf["_k"], BUCKET: pdf[BUCKET], "_carry": carries})

    states = chunked.mapInPandas(chunk_states, summary)
    carried = states.groupBy("_k").applyInPandas(carry, "_k string, _bucket long, _carry string")
    joined = (chunked.join(carried.withColumn(BUCKET, F.col(BUCKET).cast("int")), ["_k", BUCKET], "left")
              .sortWithinPartitions("_k", BUCKET, *order))

    def start(rec: dict):
        raw = rec.get("_carry")
        return None if raw is None or (isinstance(raw, float) and pd.isna(raw)) else json.loads(raw)

    def refold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folder = _Folder(fn, ["_k", BUCKET], start)
        for pdf in batches:
            yield _frame([folder.feed(rec) for rec in pdf.to_dict("records")], schema)
    return joined.mapInPandas(refold, schema)


def window_custom(df: DataFrame, keys: list[str], ts_col: str, size_us: int,
                  fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: StructType,
                  order: list[str] | None = None) -> DataFrame:
    """Call ``fn((*key, window_start, window_end), rows)`` for each key and tumbling window.

    ``rows`` holds all rows of that window, sorted by ``order`` (by ``ts_col`` if not given).  Windows are epoch-aligned
    ``[start, start + size)``.  Rows are hash-partitioned by key and window and sorted,
    then each task walks its windows in one pass over Arrow batches (a window split
    across two batches is completed before ``fn`` sees it), so there is no per-group
    round trip between the JVM and Python.
    """
    ship_library(df.sparkSession)
    start_us = floor_to(F.unix_micros(F.col(ts_col)), size_us)
    group = [*keys, "window_start", "window_end"]
    prepared = (df.where(F.col(ts_col).isNotNull())
                .withColumn("window_start", F.timestamp_micros(start_us))
                .withColumn("window_end", F.timestamp_micros(start_us + size_us))
                .repartition(*keys, "window_start")
                .sortWithinPartitions(*group, *(order or [ts_col])))

    def emit(frame: pd.DataFrame) -> list[pd.DataFrame]:
        out = []
        for tag, rows in frame.groupby(group, sort=False, dropna=False):
            tag = tuple(None if pd.isna(v) else v for v in tag)
            out.append(fn(tag, rows.reset_index(drop=True)))
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if pdf.empty:
                continue
            keys_now = pdf[group]
            last_row = keys_now.iloc[-1]
            same = (keys_now.eq(last_row) | (keys_now.isna() & last_row.isna())).all(axis=1)
            pending = pdf[same]
            done = emit(pdf[~same]) if (~same).any() else []
            if done:
                yield pd.concat(done, ignore_index=True)[schema.fieldNames()]
        if pending is not None and not pending.empty:
            yield pd.concat(emit(pending), ignore_index=True)[schema.fieldNames()]
    return prepared.mapInPandas(run, schema)


class Accumulator(Protocol):
    """A caller's own aggregate.  A state is any object that pickles."""

    def create(self) -> object:
        """The state before any row."""

    def add(self, state: object, row: dict) -> object:
        """The state after one more row."""

    def merge(self, left: object, right: object) -> object:
        """The state of the rows of both, whatever their order."""

    def result(self, state: object) -> dict:
        """Result columns of a final state."""


#: Groups whose states a task keeps at once before it hands them on.
GROUPS_HELD = 50_000


def window_accumulate(df: DataFrame, keys: list[str], ts_col: str, size_us: int, accumulator: Accumulator,
                      result: str | StructType) -> DataFrame:
    """One row per key and tumbling window: keys, window_start, window_end and the accumulator's result.

    Each task adds its own rows to states first, so a window's rows are never brought together:
    only states are shuffled, and merged one after another.
    """
    ship_library(df.sparkSession)
    result = StructType.fromDDL(result) if isinstance(result, str) else result
    group = [*keys, "_ws"]
    rows = df.where(F.col(ts_col).isNotNull()).withColumn("_ws", floor_to(F.unix_micros(F.col(ts_col)), size_us))
    key_type = StructType([rows.schema[c] for c in group])
    states = StructType([*key_type, *StructType.fromDDL("_state binary")])
    output = StructType([*key_type, *result])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, object] = {}

        def flush() -> pa.RecordBatch:
            rows = [{**dict(zip(group, key)), "_state": pickle.dumps(state)} for key, state in held.items()]
            held.clear()
            return pa.RecordBatch.from_pylist(rows, to_arrow_schema(states))
        for batch in batches:
            for row in batch.to_pylist():
                key = tuple(row[c] for c in group)
                held[key] = accumulator.add(held[key] if key in held else accumulator.create(), row)
            if len(held) >= GROUPS_HELD:
                yield flush()
        yield flush()

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                key, part = tuple(row[c] for c in group), pickle.loads(row["_state"])
                if key == current:
                    state = accumulator.merge(state, part)
                    continue
                if current is not None:
                    done.append({**dict(zip(group, current)), **accumulator.result(state)})
                current, state = key, part
            yield pa.RecordBatch.from_pylist(done, to_arrow_schema(output))
        if current is not None:
            yield pa.RecordBatch.from_pylist([{**dict(zip(group, current)), **accumulator.result(state)}], to_arrow_schema(output))
    merged = rows.mapInArrow(partial, states).repartition(*group).sortWithinPartitions(*group).mapInArrow(final, output)
    return merged.select(*keys, F.timestamp_micros("_ws").alias("window_start"), F.timestamp_micros(F.col("_ws") + size_us).alias("window_end"),
                         *result.fieldNames())
