"""Purchase labels, ground truth and catalogue membership.

Labels look only at the horizon ``[cutoff, cutoff + horizon)``; features look
only before the cut-off, so a label never leaks into its own features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.timeframe import cutoff_frame, filter_time
from cartcast.operators.windows import daily_events
from cartcast.settings import DEFAULT_SETTINGS, ORDER_TYPE, to_date


def _orders_in_horizons(events: DataFrame, cutoffs, horizon_days: int) -> DataFrame:
    """Daily order counts paired with every cut-off whose horizon holds their day."""
    dates = sorted({to_date(c) for c in cutoffs})
    rows = events.where((F.col("day") >= F.lit(dates[0]))
                        & (F.col("day") < F.lit(dates[-1] + dt.timedelta(days=horizon_days)))
                        & (F.col(f"action_{ORDER_TYPE}") > 0))
    if len(dates) == 1:
        return rows.where(F.col("day") < F.lit(dates[0] + dt.timedelta(days=horizon_days))) \
            .withColumn("cutoff", F.lit(dates[0]))
    cut = F.broadcast(cutoff_frame(events.sparkSession, dates))
    cond = (rows["day"] >= cut["cutoff"]) & (rows["day"] < F.date_add(cut["cutoff"], horizon_days))
    return rows.join(cut, cond, "inner")


def event_labels(events: DataFrame, cutoffs, horizon_days: int = DEFAULT_SETTINGS.horizon_days) -> DataFrame:
    """:func:`purchase_labels` from daily events (raw one-hot rows or stored daily counts)."""
    orders = _orders_in_horizons(events, cutoffs, horizon_days)
    return orders.groupBy("cutoff", "user_id", "sku_id").agg(
        F.max("cate").alias("cate"), F.max("brand").alias("brand"),
        F.lit(1).alias("label"), F.sum(F.col(f"action_{ORDER_TYPE}")).cast("long").alias("orders"))


def _horizon_rows(actions: DataFrame, cutoffs, horizon_days: int) -> DataFrame:
    dates = sorted({to_date(c) for c in cutoffs})
    rows = filter_time(actions, dates[0], dates[-1] + dt.timedelta(days=horizon_days)) \
        .where(F.col("type") == ORDER_TYPE)
    return daily_events(rows)


def purchase_labels(actions: DataFrame, cutoffs, horizon_days: int = DEFAULT_SETTINGS.horizon_days) -> DataFrame:
    """(cutoff, user, item) ordered in the horizon, any category, with the order count.

    ``cate`` and ``brand`` are the largest among the orders; ``label`` is 1.
    """
    return event_labels(_horizon_rows(actions, cutoffs, horizon_days), cutoffs, horizon_days)


def label_value(orders_col, mode: str = "any"):
    """0/1 label from the horizon order count; ``exactly_one`` labels repeat buyers 0."""
    if mode == "any":
        hit = orders_col >= 1
    elif mode == "exactly_one":
        hit = orders_col == 1
    else:
        raise ValueError(f"unknown label mode {mode!r}")
    return F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int")


def catalog_items(products: DataFrame) -> DataFrame:
    return products.select("sku_id").where(F.col("sku_id").isNotNull())


def catalog_filter(actions: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """Log rows in ``[start, end)`` whose item is in the catalogue (by ``sku_id`` only)."""
    rows = filter_time(actions, start, end).select("user_id", "sku_id", "time", "type", "cate", "brand")
    return rows.join(catalog_items(products), "sku_id", "left_semi") \
        .select("user_id", "sku_id", "time", "type", "cate", "brand")


def ground_truth(actions: DataFrame, products: DataFrame, cutoffs,
                 horizon_days: int = DEFAULT_SETTINGS.horizon_days,
                 target_cate: int = DEFAULT_SETTINGS.target_cate) -> DataFrame:
    """(cutoff, user, item) actually ordered in the horizon: target category, catalogue items."""
    orders = _orders_in_horizons(_horizon_rows(actions.where(F.col("cate") == target_cate), cutoffs, horizon_days),
                                 cutoffs, horizon_days)
    pairs = orders.select("cutoff", "user_id", "sku_id").distinct()
    return pairs.join(catalog_items(products), "sku_id", "left_semi").select("cutoff", "user_id", "sku_id")


# DuckDB statement of purchase_labels at cut-off 2016-03-31.
PURCHASE_LABELS_SQL = """
SELECT user_id, sku_id, max(cate) AS cate, max(brand) AS brand, 1 AS label, count(*)::BIGINT AS orders
FROM user_actions
WHERE type = 4 AND time >= TIMESTAMP '2016-03-31' AND time < TIMESTAMP '2016-04-05'
GROUP BY user_id, sku_id
"""

# DuckDB statement of ground_truth at cut-off 2016-03-31.
GROUND_TRUTH_SQL = """
SELECT DISTINCT a.user_id, a.sku_id
FROM user_actions a
WHERE a.type = 4 AND a.cate = 8
  AND a.time >= TIMESTAMP '2016-03-31' AND a.time < TIMESTAMP '2016-04-05'
  AND a.sku_id IN (SELECT sku_id FROM product_catalog)
"""

# DuckDB statement of catalog_filter over [2016-03-31, 2016-04-05).
CATALOG_FILTER_SQL = """
SELECT user_id, sku_id, time, type, cate, brand
FROM user_actions
WHERE time >= TIMESTAMP '2016-03-31' AND time < TIMESTAMP '2016-04-05'
  AND sku_id IN (SELECT sku_id FROM product_catalog)
"""

# DuckDB statement of multi_cutoff_purchase_labels for the eight training and
# three backtest cut-offs.
MULTI_CUTOFF_PURCHASE_LABELS_SQL = """
WITH c(cutoff) AS (VALUES """ + ", ".join(
    f"(DATE '{d}')" for d in ("2016-03-26", "2016-03-21", "2016-03-16", "2016-03-11", "2016-03-06", "2016-03-01",
                             "2016-02-25", "2016-02-20", "2016-03-31", "2016-04-05", "2016-04-10")) + """)
SELECT c.cutoff, a.user_id, a.sku_id, max(a.cate) AS cate, max(a.brand) AS brand, 1 AS label,
       count(*)::BIGINT AS orders
FROM user_actions a JOIN c ON a.time >= c.cutoff AND a.time < c.cutoff + INTERVAL 5 DAY
WHERE a.type = 4
GROUP BY c.cutoff, a.user_id, a.sku_id
"""
