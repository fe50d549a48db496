"""Window counts with labels, and their multi-cut-off forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.labels import label_value, purchase_labels
from cartcast.operators.windows import log_window_counts, window_column_names
from cartcast.settings import DEFAULT_SETTINGS, KEYS


def labelled_window_counts(actions: DataFrame, cutoffs, settings=DEFAULT_SETTINGS) -> DataFrame:
    """Window counts of every candidate with a 0/1 purchase label per cut-off.

    Pairs ordered without a candidate row add no row; the label matches on
    (cutoff, user, item).
    """
    counts = log_window_counts(actions, cutoffs, settings.windows)
    labels = purchase_labels(actions, cutoffs, settings.horizon_days).select("cutoff", "user_id", "sku_id", "orders")
    return (counts.join(labels, ["cutoff", "user_id", "sku_id"], "left")
            .select("cutoff", *KEYS, *window_column_names(settings.windows),
                    label_value(F.coalesce(F.col("orders"), F.lit(0)), settings.label_mode).alias("label")))


# DuckDB statement of labelled_window_counts at cut-off 2016-03-31.
LABELLED_WINDOW_COUNTS_SQL = """
WITH cand AS (
  SELECT user_id, sku_id, cate, brand,
""" + ",\n".join(
    f"    count(*) FILTER (WHERE type = {k} AND time >= TIMESTAMP '2016-03-31' - INTERVAL {w} DAY)::BIGINT AS action_{k}_{w}"
    for w in (15, 3, 2, 1) for k in (1, 2, 3, 4, 5, 6)
) + """
  FROM user_actions WHERE time >= TIMESTAMP '2016-03-16' AND time < TIMESTAMP '2016-03-31'
  GROUP BY ALL
), lab AS (
  SELECT user_id, sku_id FROM user_actions
  WHERE type = 4 AND time >= TIMESTAMP '2016-03-31' AND time < TIMESTAMP '2016-04-05' GROUP BY ALL
)
SELECT c.*, CASE WHEN lab.user_id IS NULL THEN 0 ELSE 1 END AS label
FROM cand c LEFT JOIN lab ON lab.user_id = c.user_id AND lab.sku_id = c.sku_id
"""


def label_balance(actions: DataFrame, cutoffs, settings=DEFAULT_SETTINGS) -> DataFrame:
    """Per cut-off: candidates, positives and their share, overall and in the target category.

    The class balance of the training rows decides how the purchase threshold
    and any class weighting should be set; it is read from the window counts
    and labels alone, without building the full feature table.
    """
    rows = labelled_window_counts(actions, cutoffs, settings)
    target = F.col("cate") == settings.target_cate
    agg = rows.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("candidates"), F.sum("label").cast("long").alias("positives"),
        F.count_if(target).alias("target_candidates"),
        F.coalesce(F.sum(F.when(target, F.col("label"))), F.lit(0)).cast("long").alias("target_positives"))
    return agg.select("cutoff", "candidates", "positives",
                      (F.col("positives") / F.col("candidates")).alias("positive_share"),
                      "target_candidates", "target_positives",
                      F.when(F.col("target_candidates") == 0, F.lit(0.0))
                      .otherwise(F.col("target_positives") / F.col("target_candidates")).alias("target_positive_share"))


# DuckDB statement of label_balance over the eight training cut-offs.
LABEL_BALANCE_SQL = """
WITH c(cutoff) AS (VALUES """ + ", ".join(
    f"(DATE '{d}')" for d in ("2016-03-26", "2016-03-21", "2016-03-16", "2016-03-11", "2016-03-06", "2016-03-01",
                             "2016-02-25", "2016-02-20")) + """),
cand AS (
  SELECT DISTINCT c.cutoff, a.user_id, a.sku_id, a.cate, a.brand
  FROM user_actions a JOIN c ON a.time >= c.cutoff - INTERVAL 15 DAY AND a.time < c.cutoff
), lab AS (
  SELECT DISTINCT c.cutoff, a.user_id, a.sku_id
  FROM user_actions a JOIN c ON a.time >= c.cutoff AND a.time < c.cutoff + INTERVAL 5 DAY WHERE a.type = 4
), l AS (
  SELECT cand.*, CASE WHEN lab.user_id IS NULL THEN 0 ELSE 1 END AS label
  FROM cand LEFT JOIN lab USING (cutoff, user_id, sku_id)
)
SELECT cutoff, count(*)::BIGINT AS candidates, sum(label)::BIGINT AS positives, sum(label)::DOUBLE / count(*) AS positive_share,
       count(*) FILTER (WHERE cate = 8)::BIGINT AS target_candidates,
       coalesce(sum(label) FILTER (WHERE cate = 8), 0)::BIGINT AS target_positives,
       CASE WHEN count(*) FILTER (WHERE cate = 8) = 0 THEN 0.0
            ELSE coalesce(sum(label) FILTER (WHERE cate = 8), 0)::DOUBLE / count(*) FILTER (WHERE cate = 8) END
         AS target_positive_share
FROM l GROUP BY cutoff
"""
