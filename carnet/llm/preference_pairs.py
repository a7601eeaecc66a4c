"""Preference formatting: a chosen and a rejected conversation become one prompt and two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written.
START, MIDDLE, END = "<|", "|>\n", "\n<|end|>\n"
TRAINED_ROLE = "assistant"


def head(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(MIDDLE))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(head(t.role), t.text, F.lit(END))), "")


def common_turns(a: Column, b: Column) -> Column:
    """The number of leading turns that two conversations share."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def completion(turns: Column) -> Column:
    """``text`` of the turns after the prompt, and ``trained``, the spans there that a model learns to write.

    Offsets are in code points, the end is exclusive. Turns of other roles are shown but masked.
    """

    def add(seen: Column, turn: Column) -> Column:
        start = F.length(seen.text) + F.length(head(turn.role))
        text = F.concat(seen.text, head(turn.role), turn.text, F.lit(END))
        span = F.array(F.struct(start.alias("start"), F.length(text).alias("end")))
        trained = F.when(turn.role == TRAINED_ROLE, F.concat(seen.trained, span)).otherwise(seen.trained)
        return F.struct(text.alias("text"), trained.alias("trained"))

    nothing = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start:int,end:int>>").alias("trained"))
    return F.aggregate(turns, nothing, add)


def with_formatted_pairs(pairs: DataFrame) -> DataFrame:
    """Adds ``prompt``, ``chosen_completion`` and ``rejected_completion`` to conversations ``chosen`` and ``rejected``.

    Both are arrays of ``(role, text)``. The longest common start is written once, as the prompt. Each
    completion has a ``text`` and the spans of it that are ``trained``. Null conversations are empty, null
    roles and texts empty strings. Equal conversations give two empty completions.
    """

    def text(value: Column) -> Column:
        return F.coalesce(value, F.lit(""))

    def clean(name: str) -> Column:
        turns = F.coalesce(F.col(name), F.array().cast("array<struct<role:string,text:string>>"))
        return F.transform(turns, lambda t: F.struct(text(t.role).alias("role"), text(t.text).alias("text")))

    df = pairs.withColumns({"chosen": clean("chosen"), "rejected": clean("rejected")})
    shared = common_turns(F.col("chosen"), F.col("rejected"))
    rest = {f"{c}_completion": completion(F.slice(c, shared + 1, F.greatest(F.size(c), F.lit(1)))) for c in ("chosen", "rejected")}
    return df.withColumns({"prompt": rendered(F.slice("chosen", 1, shared)), **rest})


def conversations_of(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` from one row for each turn; repeated rows count once.

    Turns without a number come first, null roles and texts stay null, and rows without ``conv_id`` are one conversation.
    """
    turn = F.struct("turn", "role", "text")
    ordered = F.sort_array(F.collect_set(turn))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))
