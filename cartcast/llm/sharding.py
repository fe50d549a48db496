"""Shards of near equal size by sampled splitters over a range-ordered key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartcast.session import materialize

#: Key ranges per shard; one range is the most by which a shard can be off.
RANGES_PER_SHARD = 64
#: Sampled keys per range. The driver sees about this many keys for each range.
SAMPLES_PER_RANGE = 16


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus one, as a record's size."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def _unit(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted splitters are at or below the key (binary search)."""
    if not splitters:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]
    table, size = F.lit(splitters), F.lit(len(splitters))
    return F.aggregate(
        F.lit(steps), F.lit(0),
        lambda at, step: F.when((at + step <= size) & (F.get(table, at + step - 1) <= key), at + step).otherwise(at))


def _splitters(keys: DataFrame, ranges: int) -> list[int]:
    """Keys that cut the rows into ranges of about equal size.

    A row is drawn with probability in proportion to its size, so the quantiles
    of the sample are quantiles by size. A key that spans whole quantiles gets
    a range of its own.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = ranges * SAMPLES_PER_RANGE
    # A row heavier than one draw stands for several.
    share = F.col("size") * F.lit(wanted / max(total, 1))
    drawn = keys.select("key", (F.floor(share) + (_unit(F.col("id"), F.lit("draw")) < share % 1).cast("int")).alias("n"))
    sample = sorted((r.key, r.n) for r in drawn.where("n > 0").groupBy("key").agg(F.sum("n").alias("n")).collect())
    count = sum(n for _, n in sample)
    found, seen, filled = set(), 0, 0
    for key, n in sample:
        seen += n
        now = seen * ranges // max(count, 1)
        if now > filled:
            found.add(key)
            if now > filled + 1 and key < (1 << 63) - 1:
                found.add(key + 1)
        filled = now
    return sorted(found)


def shard(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of near equal bytes.

    Rows are ordered by a hash of their text, then of their id, so equal texts
    lie together and a shard mixes all sources. Splitters drawn from a
    size-weighted sample cut that order into ranges; a range that turns out
    overfull (a text that very many rows share) is cut further by id. Ranges
    go to shards in order of the bytes before them.

    Returns one row per input row: the id, ``size`` (see :func:`text_bytes`),
    ``text_crc32`` (of the UTF-8 text; null counts as empty), ``shard`` and
    ``slot`` (place in the shard, from 0 without gaps). Null and repeated ids
    and texts are ordinary rows; rows equal in both share a range and take
    neighbouring slots. Other columns are not read. A shard exceeds the mean
    by about one range, or by its largest text where that is larger.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keys = materialize(docs.select(
        F.col(id_col).alias("id"), text_bytes(F.col(text_col).cast("string")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "keys")
    ranges = shards * RANGES_PER_SHARD
    placed = keys.withColumn("range", range_of(F.col("key"), _splitters(keys, ranges)))
    held = placed.groupBy("range").agg(F.sum("size").alias("bytes"))
    # One row per range, so these tables stay small at any input size.
    goal = held.agg(F.greatest(F.sum("bytes") / ranges, F.lit(1)).alias("goal"))
    parts = held.join(F.broadcast(goal)).select(
        "range", F.greatest(F.ceil(F.col("bytes") / F.col("goal") / 2), F.lit(1)).alias("parts"))
    placed = materialize(placed.join(F.broadcast(parts), "range").withColumn(
        "part", F.floor(_unit(F.col("id"), F.lit("part")) * F.col("parts")).cast("int")).drop("parts"), "ranges")

    order = Window.orderBy("range", "part")
    held = placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    whole = held.agg(F.sum("bytes").alias("whole"))
    held = held.withColumn("before", F.sum("bytes").over(order) - F.col("bytes")).join(F.broadcast(whole)).withColumn(
        "shard", F.least(F.floor((F.col("before") + F.col("bytes") / 2) * shards / F.col("whole")), F.lit(shards - 1)).cast("int"))
    first = F.sum("rows").over(Window.partitionBy("shard").orderBy("range", "part")) - F.col("rows")
    held = held.select("range", "part", "shard", first.alias("first"))
    within = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "id", "size")) - 1
    return placed.withColumn("within", within).join(F.broadcast(held), ["range", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"))
