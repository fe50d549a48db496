"""Bursts of a user's activity, to find accounts that don't shop.

Rows less than 30 minutes apart belong to one session. Rows within one slot
shorter than that always do, so each user is first reduced to slots; a
crawler's millions of rows become some thousand slots and nobody is too large
to be sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds without a row that end a session.
PAUSE = 30 * 60


def user_sessions(actions: DataFrame, pause: int = PAUSE) -> DataFrame:
    """One row per session: ``user_id``, its ``actions``, ``orders``, and ``first`` and ``last`` second."""
    second = F.unix_timestamp(F.col("time").cast("timestamp"))
    slots = actions.groupBy("user_id", F.floor(second / (pause - 1)).alias("slot")).agg(
        F.count("*").alias("actions"), F.count_if(F.col("type") == 4).alias("orders"), F.min(second).alias("first"), F.max(second).alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= pause, F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.sum("actions").alias("actions"), F.sum("orders").alias("orders"), F.min("first").alias("first"), F.max("last").alias("last"))


def noisy_users(actions: DataFrame, many_actions: int = 1000, long_session: int = 12 * 3600) -> DataFrame:
    """Each user's activity and sessions, and whether it is ``noisy``.

    Noisy users have ``many_actions`` rows or more without any order, or a
    session of ``long_session`` seconds or more.
    """
    sessions = user_sessions(actions).groupBy("user_id").agg(
        F.sum("actions").alias("actions"), F.sum("orders").alias("orders"), F.count("*").alias("sessions"),
        F.max("actions").alias("busiest_session"), F.max(F.col("last") - F.col("first")).cast("double").alias("longest_session"))
    items = actions.select("user_id", "sku_id").distinct().groupBy("user_id").agg(F.count("sku_id").alias("items"))
    noisy = ((F.col("actions") >= many_actions) & (F.col("orders") == 0)) | (F.col("longest_session") >= long_session)
    return sessions.join(items, "user_id").select(
        "user_id", "actions", "orders", "items", "sessions", "busiest_session", "longest_session", noisy.alias("noisy"))


# DuckDB statement of noisy_users over the whole log.
NOISY_USERS_SQL = """
WITH t AS (SELECT *, coalesce(epoch(time) - lag(epoch(time)) OVER (PARTITION BY user_id ORDER BY time) >= 1800, true) AS starts FROM user_actions),
n AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY time) AS session FROM t),
s AS (SELECT user_id, session, count(*) AS size, epoch(max(time)) - epoch(min(time)) AS length FROM n GROUP BY ALL),
u AS (SELECT user_id, count(*) AS actions, count(*) FILTER (type = 4) AS orders, count(DISTINCT sku_id) AS items FROM user_actions GROUP BY ALL)
SELECT user_id, actions, orders, items, count(*) AS sessions, max(size) AS busiest_session, max(length)::DOUBLE AS longest_session,
  (any_value(actions) >= 1000 AND any_value(orders) = 0) OR max(length) >= 43200 AS noisy
FROM u JOIN s USING (user_id) GROUP BY ALL
"""
