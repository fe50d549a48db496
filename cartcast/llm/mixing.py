"""Mix sources to target sizes with whole copies of documents.

A source that should give 0.7 times its words takes each document with
probability 0.7. Drawing documents independently would miss the target by
chance, so fractions are rounded in pairs that pass mass to each other
(pivotal dependent rounding), which keeps every document's expected number of
copies and holds the sum of words fixed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.session import discard, materialize

#: Rows that one task rounds at once, and open rows combined per tree node.
GROUP_ROWS = 1 << 14


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII blanks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def target_sizes(sources: DataFrame, total: float, most: float = 2.0) -> DataFrame:
    """Share ``total`` among sources by weight, none above ``most`` times its size.

    ``sources`` has one row per source with ``source_size`` and ``weight``;
    ``target`` is added. What a capped source can't take goes to the others by
    weight; when all are capped, less than ``total`` is shared.
    """
    cap = F.col("source_size") * F.lit(float(most))
    full, level = -1, 0.0
    while True:
        over = cap <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.count(F.when(over, 1)).alias("full"), F.sum(F.when(over, cap)).alias("given"),
            F.sum(F.when(~over, F.col("weight"))).alias("weight")).first()
        if row.full == full or not row.weight:
            break
        full, level = row.full, (total - (row.given or 0.0)) / row.weight
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if row.weight else cap)


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the fractions of one group until at most one is left open."""
    rows = rows.sort_values(["draw", "size"], kind="stable")
    part, size, draw = rows["part"].to_numpy(copy=True), rows["size"].to_numpy(float), rows["draw"].to_numpy()
    held = -1
    for k in np.flatnonzero((part > 0) & (part < 1)):
        if size[k] == 0:
            part[k] = float(draw[k] < part[k])
            continue
        if held < 0:
            held = k
            continue
        p, q, v, w = part[held], part[k], size[held], size[k]
        gain, loss = min((1 - p) * v, q * w), min(p * v, (1 - q) * w)
        if draw[k] * (gain + loss) < loss:
            p, q = (1.0, q - gain / w) if (1 - p) * v <= q * w else (p + gain / v, 0.0)
        else:
            p, q = (0.0, q + loss / w) if p * v <= (1 - q) * w else (p - loss / v, 1.0)
        part[held], part[k] = p, q
        if 0 < q < 1:
            held = k
        elif not 0 < p < 1:
            held = -1
    rows["part"] = part
    return rows


def _draw(turn: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("id", F.lit(turn)), 11) / F.lit(float(1 << 53))


def mix(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", size_col: str = "size",
        source_col: str = "source") -> DataFrame:
    """Choose whole copies of documents so that each source meets its target.

    ``targets`` has one row per source with ``source``, ``source_size`` and
    ``target`` (both in words). Returns one row per row of ``docs``: the id,
    ``size``, ``source_size``, ``target`` and ``taken``, the words of all
    copies taken: a whole multiple of the size, the expected number of copies
    rounded down or up. A source's sum of ``taken`` differs from its target by
    less than one document.

    The draws depend on ids only, so reruns agree. A null source is a source
    of its own; null sizes count as 0 and take nothing. Null and repeated ids
    are ordinary rows. Other columns are not read. Groups of bounded size are
    settled in parallel, whatever the source's share of all rows, and what they
    leave open (one row each) is combined level by level.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(size_col), F.lit(0)).cast("bigint").alias("size"),
                       F.col(source_col).alias("source"))
    counted = rows.groupBy("source").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("groups"))
    sources = counted.join(targets.select(F.col("source").alias("other"), "source_size", "target"),
                           F.col("source").eqNullSafe(F.col("other"))).drop("other")
    sources = materialize(sources, "sources")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    open_rows = rows.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source"))).select(
        "id", "size", "source", "source_size", "target", F.floor(ratio).alias("copies"), (ratio % 1).alias("part"),
        F.pmod(F.xxhash64("id", F.lit("group")), F.col("groups")).alias("group"))
    levels = max(sources.agg(F.max("groups")).first()[0] or 1, 1)
    settled, turn = None, 0
    while True:
        drawn = open_rows.withColumn("draw", _draw(turn))
        level = materialize(drawn.groupBy("source", "group").applyInPandas(_settle, drawn.schema), "mix")
        last = levels == 1
        still_open = (F.col("part") > 0) & (F.col("part") < 1)
        done = level if last else level.where(~still_open)
        settled = done if settled is None else settled.unionByName(done)
        if last:
            break
        open_rows = level.where(still_open).drop("draw").withColumn("group", F.floor(F.col("group") / GROUP_ROWS))
        levels, turn = -(-levels // GROUP_ROWS), turn + 1
    discard(sources)
    extra = (F.xxhash64("id", F.lit("last")).bitwiseAND(F.lit((1 << 20) - 1)) / F.lit(1 << 20) < F.col("part")).cast("bigint")
    return settled.select(F.col("id").alias(id_col), "size", "source_size", "target",
                          ((F.col("copies") + extra) * F.col("size")).alias("taken"))
