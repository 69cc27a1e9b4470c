"""Format chosen and rejected conversations for preference training.

Both conversations of a pair usually begin alike.  The turns they share are rendered once, as
the prompt; what follows is rendered for each as a completion with a mask that marks the
characters to learn from: what the assistant says, and the end of its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"


def _same(a: Column, b: Column) -> Column:
    return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns two conversations begin with in common."""
    pairs = F.arrays_zip(F.transform(chosen, lambda t: F.struct(t.alias("t"))), F.transform(rejected, lambda t: F.struct(t.alias("t"))))
    differs = F.transform(pairs, lambda p: ~(p["0"].isNotNull() & p["1"].isNotNull() & _same(p["0"]["t"], p["1"]["t"])))
    first = F.array_position(differs, True)
    return F.when(first > 0, first - 1).otherwise(F.size(pairs)).cast("int")


def _head(turn: Column) -> Column:
    start, end = TURN_START.split("{role}")
    return F.concat(F.lit(start), F.coalesce(turn["role"], F.lit("user")), F.lit(end))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def render(turns: Column) -> Column:
    """Turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def learned_spans(turns: Column) -> Column:
    """Spans (start, end; code points) of the rendered turns that the assistant wrote."""
    nothing = F.expr("cast(struct(0 as at, array() as spans) as struct<at:int,spans:array<struct<start:int,end:int>>>)")

    def step(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(_head(turn))
        end = start + F.length(_body(turn))
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))
    return F.aggregate(turns, nothing, step, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Add prompt, and for each side its completion and the spans to learn from.

    ``chosen`` and ``rejected`` are arrays of turns (role, text); null counts as no turns, a
    null role as user and a null text as empty.  Adds shared_turns, prompt, chosen_text,
    chosen_mask, rejected_text and rejected_mask in place of the two columns; a mask lists the
    spans of the completion that count for learning.  Pairs without any difference have empty
    completions.  Other columns stay as they are.
    """
    row = pairs.select(*(F.col(c) for c in pairs.columns if c not in (chosen, rejected)),
                       F.coalesce(chosen, F.array().cast(pairs.schema[chosen].dataType)).alias("_chosen"),
                       F.coalesce(rejected, F.array().cast(pairs.schema[rejected].dataType)).alias("_rejected"))
    row = row.withColumn("shared_turns", shared_turns(F.col("_chosen"), F.col("_rejected")))
    n = F.col("shared_turns")
    rest = {side: F.slice(F.col(f"_{side}"), n + 1, F.greatest(F.size(f"_{side}") - n, F.lit(0))) for side in ("chosen", "rejected")}
    return row.select("*", render(F.slice("_chosen", F.lit(1), n)).alias("prompt"),
                      *(f(rest[side]).alias(f"{side}_{name}") for side in rest for name, f in (("text", render), ("mask", learned_spans)))
                      ).drop("_chosen", "_rejected")
