"""Training rows for preference tuning from pairs of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written: a header with its role, the text, and an end mark.
HEADER, END = "<|{role}|>\n", "<|end|>\n"


def _turns(side: Column) -> Column:
    """Turns as role and text without nulls, in the order given."""
    return F.transform(F.coalesce(side, F.expr("array()").cast("array<struct<role:string,text:string>>")), lambda turn: F.struct(
        F.coalesce(turn["role"], F.lit("unknown")).alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")))


def _header(turn: Column) -> Column:
    before, after = HEADER.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: F.concat(_header(turn), turn["text"], F.lit(END))), "")


def _mask(turns: Column) -> Column:
    """Character ranges of the rendered turns that the model is trained on.

    These are the assistant's texts with their end marks; headers and other
    roles' turns are masked out.
    """
    start = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(_header(turn))
        end = begin + F.length(turn["text"]) + len(END)
        spans = F.when(turn["role"] == "assistant", F.array_append(done["spans"], F.struct(begin.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), spans.otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Render ``chosen`` and ``rejected`` conversations with their common prompt.

    Both are arrays of turns with ``role`` and ``text``. The longest common
    prefix of turns becomes ``prompt``, rendered once; what follows becomes the
    two completions, each with the character ranges to train on. Returns the
    id, ``n_common`` (turns of the prompt), ``prompt``, ``chosen``,
    ``chosen_mask``, ``rejected`` and ``rejected_mask``.

    Equal conversations have no completions (empty texts, no ranges); nor has
    a side that is a prefix of the other. A null or empty side has no turns, so
    nothing is common. Null roles are written ``unknown``, null texts as empty.
    Null and repeated ids are ordinary rows. Other columns are not read.
    """
    rows = pairs.select(F.col(id_col).alias("id"), _turns(F.col("chosen")).alias("good"), _turns(F.col("rejected")).alias("bad"))
    shorter = F.least(F.size("good"), F.size("bad"))
    differ = F.filter(F.sequence(F.lit(0), shorter), lambda k: (k == shorter) | ~F.get("good", k).eqNullSafe(F.get("bad", k)))
    rows = rows.withColumn("n_common", F.array_min(differ))
    rest = lambda side: F.slice(side, F.col("n_common") + 1, F.greatest(F.size(side), F.lit(1)))
    rows = rows.select("id", "n_common", _render(F.slice("good", F.lit(1), F.col("n_common"))).alias("prompt"),
                       rest("good").alias("good"), rest("bad").alias("bad"))
    return rows.select(
        F.col("id").alias(id_col), "n_common", "prompt", _render(F.col("good")).alias("chosen"), _mask(F.col("good")).alias("chosen_mask"),
        _render(F.col("bad")).alias("rejected"), _mask(F.col("bad")).alias("rejected_mask"))


def conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its id and its ``turns`` in order of ``turn``.

    Turns with equal numbers are ordered by role and text; null numbers come first.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy(id_col).agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
