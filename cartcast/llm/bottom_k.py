"""Bottom-k sketches of word shingles, as column expressions.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's
shingles. Sketches of parts merge into the sketch of the whole, and two of
them estimate how much their texts share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.session import materialize

K = 128
BLANKS = " \t\n\x0b\f\r"
#: Sketches that one task merges at once.
FAN_IN = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(text: Column, width: int = 3) -> Column:
    """Hashes of all runs of ``width`` words separated by ASCII blanks.

    Fewer words form one shingle; null and blank texts have none.
    """
    stripped = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    runs = let(F.split(stripped, r"[\x20\x09-\x0D]+"), lambda words: F.when(
        F.size(words) < width, F.array(F.xxhash64(words))).otherwise(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0))),
            lambda at: F.xxhash64(*(F.get(words, at + k) for k in range(width))))))
    return F.when(stripped == "", F.expr("array()").cast("array<bigint>")).otherwise(runs)


def _smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)


def sketch(text: Column, width: int = 3, k: int = K) -> Column:
    """The bottom-k sketch of a text; empty for null, empty and blank texts."""
    return _smallest(F.array_distinct(shingle_hashes(text, width)), k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two texts together."""
    return _smallest(F.array_union(a, b), k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated shared part of all shingles of both, 0 to 1.

    Exact when both texts together have at most ``k`` distinct shingles. Two
    empty sketches are alike (1), an empty and another one are not (0).
    """
    return let(merged(a, b, k), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both)))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    largest = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated part of the shingles of ``a`` that ``b`` has too, 0 to 1.

    An empty sketch is contained in every other (1).
    """
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / distinct_shingles(a, k), F.lit(1.0)))


def merge_sketches(parts: DataFrame, key: str, column: str = "sketch", k: int = K) -> DataFrame:
    """One sketch per ``key`` from the sketches of its parts.

    A null key is a key of its own; null sketches count as empty. Parts are
    merged in groups of bounded size, level by level, so a key may have any
    number of parts.
    """
    rows = parts.select(F.col(key).alias("key"), F.coalesce(column, F.expr("array()").cast("array<bigint>")).alias("sketch"))
    while True:
        groups = rows.groupBy("key").agg(F.ceil(F.count("*") / FAN_IN).alias("groups"))
        if (groups.agg(F.max("groups")).first()[0] or 1) == 1:
            group = F.lit(0)
        else:
            rows = rows.withColumnRenamed("key", "of").join(groups, F.col("of").eqNullSafe(F.col("key"))).drop("of")
            group = F.floor(F.rand(7) * F.col("groups"))
        last = "groups" not in rows.columns
        rows = rows.groupBy("key", group.alias("group")).agg(
            _smallest(F.array_distinct(F.flatten(F.collect_list("sketch"))), k).alias("sketch")).drop("group")
        if last:
            return rows.select(F.col("key").alias(key), F.col("sketch").alias(column))
        rows = materialize(rows, "sketches")
