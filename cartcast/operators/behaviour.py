"""Features of a pair's recent behaviour: how fresh and steady it is, and what it competes with.

The window is reduced to one row per pair first. All else is counted from
those rows, so a best-seller or a crawler weighs no more than its pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.joins import join_null_safe
from cartcast.functions.timeframe import filter_time, ntz
from cartcast.session import materialize
from cartcast.settings import KEYS, to_date


def behaviour_features(actions: DataFrame, cutoff, days: int = 15, recent_days: int = 3) -> DataFrame:
    """One row per pair acted on in the ``days`` (63 at most) before ``cutoff``.

    ``idle_seconds`` since its last action, ``active_days``, ``in_cart`` (added
    later than any removal or order), ``rivals`` (the user's other items of the
    category), ``cate_share`` (of the user's actions in the category) and
    ``item_trend`` (share of the item's users who acted in the last
    ``recent_days``). A null key is a value like any other.
    """
    if not 0 < days < 64:
        raise ValueError(f"the window must have 1 to 63 days, not {days}")
    end = to_date(cutoff)
    rows = filter_time(actions, end - dt.timedelta(days=days), end)
    last = lambda *types: F.max(F.when(F.col("type").isin(*types), F.col("time")))
    # One bit per day of the window.
    day = F.expr(f"shiftleft(1L, datediff(DATE'{end}', to_date(time)) - 1)")
    pairs = materialize(rows.groupBy(*KEYS).agg(
        F.count("*").alias("actions"), F.max("time").alias("latest"), last(2).alias("added"), last(3, 4).alias("taken_out"),
        F.bit_count(F.bit_or(day)).cast("bigint").alias("active_days")), "recent-pairs")

    per_cate = pairs.groupBy("user_id", "cate", "sku_id").agg(F.sum("actions").alias("actions")).groupBy("user_id", "cate").agg(
        (F.count("*") - 1).alias("rivals"), F.sum("actions").alias("cate_actions"))
    recent = F.col("latest") >= ntz(end - dt.timedelta(days=recent_days))
    per_item = pairs.groupBy("sku_id", "user_id").agg(F.max("latest").alias("latest")).groupBy("sku_id").agg(
        (F.count_if(recent) / F.count("*")).alias("item_trend"))

    idle = (ntz(end) - F.col("latest")).cast("interval second").cast("decimal(18, 6)").cast("double")
    in_cart = F.col("added").isNotNull() & F.coalesce(F.col("added") > F.col("taken_out"), F.lit(True))
    found = join_null_safe(join_null_safe(pairs, per_cate, ["user_id", "cate"]), per_item, ["sku_id"])
    return found.select(*KEYS, idle.alias("idle_seconds"), "active_days", in_cart.cast("int").alias("in_cart"), "rivals",
                        (F.col("actions") / F.col("cate_actions")).alias("cate_share"), "item_trend")


# DuckDB statement of behaviour_features at 2016-03-26.
BEHAVIOUR_FEATURES_SQL = """
WITH w AS (SELECT * FROM user_actions WHERE time >= TIMESTAMP '2016-03-11' AND time < TIMESTAMP '2016-03-26'),
p AS (SELECT user_id, sku_id, cate, brand, count(*) AS n, max(time) AS latest, count(DISTINCT time::DATE) AS active_days,
        max(time) FILTER (type = 2) AS added, max(time) FILTER (type IN (3, 4)) AS taken_out FROM w GROUP BY ALL)
SELECT user_id, sku_id, cate, brand, epoch(TIMESTAMP '2016-03-26') - epoch(latest) AS idle_seconds, active_days,
  (added IS NOT NULL AND (taken_out IS NULL OR added > taken_out))::INTEGER AS in_cart,
  (SELECT count(DISTINCT coalesce(o.sku_id, -1)) - 1 FROM p o WHERE o.user_id IS NOT DISTINCT FROM p.user_id AND o.cate IS NOT DISTINCT FROM p.cate) AS rivals,
  n / (SELECT sum(o.n) FROM p o WHERE o.user_id IS NOT DISTINCT FROM p.user_id AND o.cate IS NOT DISTINCT FROM p.cate) AS cate_share,
  (SELECT count(DISTINCT coalesce(o.user_id, -1)) FILTER (o.latest >= TIMESTAMP '2016-03-23') / count(DISTINCT coalesce(o.user_id, -1))
   FROM p o WHERE o.sku_id IS NOT DISTINCT FROM p.sku_id) AS item_trend
FROM p
"""
