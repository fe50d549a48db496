"""How interest fades: the chance of an order by type and age of earlier actions.

The active days of a user and item fit into one number per action type, one
bit a day. That table answers every cut-off, so the log is read and shuffled
once, whatever the number of cut-offs and ages.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.timeframe import filter_time
from cartcast.settings import ACTION_TYPES, to_date

#: Days that one number can hold.
DAYS = 63


def _active_days(actions: DataFrame, first: dt.date, end: dt.date, kinds: dict[str, Column]) -> DataFrame:
    """Per user and item one bitmap of days from ``first`` for each kind of row."""
    rows = filter_time(actions, first, end).withColumn("bit", F.expr(f"shiftleft(1L, datediff(to_date(time), DATE '{first}'))"))
    return rows.groupBy("user_id", "sku_id").agg(
        *(F.coalesce(F.bit_or(F.when(kind, F.col("bit"))), F.lit(0)).alias(name) for name, kind in kinds.items()))


def _between(bits: str, first: dt.date, start: dt.date, end: dt.date) -> Column:
    """The bits of the days from ``start`` to before ``end``, the first one lowest."""
    return F.shiftright(bits, (start - first).days).bitwiseAND(F.lit((1 << (end - start).days) - 1))


def _spans(cutoffs, before: int, after: int) -> list[list[dt.date]]:
    """Cut-offs in runs whose days fit into one number."""
    spans: list[list[dt.date]] = []
    for c in sorted({to_date(c) for c in cutoffs}):
        if not spans or (c - spans[-1][0]).days + before + after > DAYS:
            spans.append([])
        spans[-1].append(c)
    return spans


def interest_decay(actions: DataFrame, cutoffs, days: int = 15, horizon: int = 5) -> DataFrame:
    """``pairs``, ``buyers`` and ``rate`` for every ``type`` and ``days_before`` a cut-off.

    A pair (user and item) with a row of the type on that day counts once per
    cut-off; it is a buyer if it has an order in the ``horizon`` days from the
    cut-off. All types and days have a row, the rate without pairs is 0.
    """
    counted = []
    for span in _spans(cutoffs, days, horizon):
        first, end = span[0] - dt.timedelta(days=days), span[-1] + dt.timedelta(days=horizon)
        pairs = _active_days(actions, first, end, {f"days_{k}": F.col("type") == k for k in ACTION_TYPES})
        seen = [F.struct(F.lit(k).alias("type"), _between(f"days_{k}", first, c - dt.timedelta(days=days), c).alias("seen"),
                         (_between("days_4", first, c, c + dt.timedelta(days=horizon)) != 0).alias("bought"))
                for c in span for k in ACTION_TYPES]
        counted.append(pairs.select(F.inline(F.filter(F.array(*seen), lambda x: x["seen"] != 0))))
    # Few patterns of days exist, so they are counted before they are spelled out.
    patterns = reduce(DataFrame.unionByName, counted).groupBy("type", "seen", "bought").agg(F.count("*").alias("n"))
    age = F.explode(F.sequence(F.lit(1), F.lit(days)))
    per_day = patterns.select("*", age.alias("days_before")).where(f"(shiftright(seen, {days} - days_before) & 1) = 1")
    found = per_day.groupBy("type", "days_before").agg(F.sum("n").alias("pairs"), F.sum(F.when(F.col("bought"), F.col("n"))).alias("buyers"))
    every = actions.sparkSession.range(1).select(F.explode(F.lit(list(ACTION_TYPES))).alias("type")).select("type", age.alias("days_before"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return every.join(found, ["type", "days_before"], "left").select(
        "type", "days_before", count("pairs").alias("pairs"), count("buyers").alias("buyers"),
        F.coalesce(F.col("buyers") / F.col("pairs"), F.lit(0.0)).alias("rate"))


def time_weighted_scores(actions: DataFrame, rates: DataFrame, cutoffs, target_cate: int, days: int = 15) -> DataFrame:
    """Score each candidate by the best ``rate`` among the types and ages of its actions.

    Candidates at a cut-off are the pairs with a row of the target category in
    the ``days`` before it. ``rates`` has one row per type and age.
    """
    rate = {(r["type"], r.days_before): r.rate for r in rates.collect()}
    scored = []
    for span in _spans(cutoffs, days, 0):
        first = span[0] - dt.timedelta(days=days)
        kinds = {f"days_{k}": F.col("type") == k for k in ACTION_TYPES} | {"target": F.col("cate") == target_cate}
        pairs = _active_days(actions, first, span[-1], kinds)
        for c in span:
            start = c - dt.timedelta(days=days)
            best = F.greatest(*(F.when(_between(f"days_{k}", first, c - dt.timedelta(days=a), c - dt.timedelta(days=a - 1)) != 0, F.lit(float(rate[k, a])))
                                for k in ACTION_TYPES for a in range(1, days + 1)))
            scored.append(pairs.where(_between("target", first, start, c) != 0).select(F.lit(c).alias("cutoff"), "user_id", "sku_id", best.alias("score")))
    return reduce(DataFrame.unionByName, scored)


# DuckDB statement of interest_decay for the eight training cut-offs.
INTEREST_DECAY_SQL = """
WITH c AS (SELECT DATE '2016-03-26' - 5 * i::INTEGER AS c FROM range(8) r(i)),
seen AS (SELECT DISTINCT c, type, c - CAST(time AS DATE) AS age, user_id, sku_id FROM user_actions, c
         WHERE time < c AND CAST(time AS DATE) >= c - 15),
bought AS (SELECT DISTINCT c, user_id, sku_id FROM user_actions, c WHERE type = 4 AND time >= c AND time < c + INTERVAL 5 DAY),
n AS (SELECT type, age, count(*) AS pairs, count(b.c) AS buyers FROM seen s LEFT JOIN bought b USING (c, user_id, sku_id) GROUP BY type, age)
SELECT k::INTEGER AS type, a::INTEGER AS days_before, coalesce(pairs, 0)::BIGINT AS pairs, coalesce(buyers, 0)::BIGINT AS buyers,
  coalesce(buyers / pairs, 0)::DOUBLE AS rate
FROM range(1, 7) t(k) CROSS JOIN range(1, 16) d(a) LEFT JOIN n ON n.type = k AND n.age = a
"""
