"""From scores to picks: thresholds, decisions and the top item per user.

The top item per user is a grouped maximum of (score, -sku_id), so ties go to
the lowest item id. It is a hash aggregation with map-side partial results:
a user with very many scored items never gathers in one task, and no sort of
the scores is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.settings import DEFAULT_SETTINGS, to_date


def at_cutoff(scores: DataFrame, cutoff) -> DataFrame:
    return scores.where(F.col("cutoff") == F.lit(to_date(cutoff)))


def decision(score: Column, threshold: float) -> Column:
    """1 when the score reaches the threshold (a tie counts), else 0."""
    return F.when(score >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def score_threshold(scores: DataFrame, threshold: float = DEFAULT_SETTINGS.threshold) -> DataFrame:
    return scores.where(F.col("score") >= F.lit(threshold))


def score_decisions(scores: DataFrame, threshold: float = DEFAULT_SETTINGS.threshold) -> DataFrame:
    return scores.withColumn("decision", decision(F.col("score"), threshold))


def top_item_per_user(scores: DataFrame, group=("cutoff",)) -> DataFrame:
    """One row per (group, user): the best-scoring item, lowest item id on ties."""
    group = [g for g in group if g in scores.columns]
    best = F.max(F.struct(F.col("score").alias("score"), (-F.col("sku_id")).alias("neg_sku")))
    return (scores.where(F.col("score").isNotNull())
            .groupBy(*group, "user_id").agg(best.alias("_best"))
            .select(*group, "user_id", (-F.col("_best.neg_sku")).alias("sku_id"),
                    F.col("_best.score").alias("score")))


def recommendations(scores: DataFrame, threshold: float = DEFAULT_SETTINGS.threshold,
                    group=("cutoff",)) -> DataFrame:
    """One item per likely buyer: the top item among scores at or above the threshold.

    Thresholding before or after choosing the top item gives the same rows,
    and thresholding first shrinks the aggregation.
    """
    return top_item_per_user(score_threshold(scores, threshold), group)


def picks_with_decisions(scores: DataFrame, threshold: float = DEFAULT_SETTINGS.threshold) -> DataFrame:
    """Every scored user's top item with its 0/1 purchase decision."""
    top = top_item_per_user(scores)
    return top.withColumn("decision", decision(F.col("score"), threshold))


# DuckDB statement of top_item_per_user at cut-off 2016-03-31.
TOP_ITEM_PER_USER_SQL = """
SELECT user_id, arg_max(sku_id, (score, -sku_id)) AS sku_id, max(score) AS score
FROM candidate_scores WHERE cutoff = DATE '2016-03-31' GROUP BY user_id
"""

# DuckDB statement of recommendations at cut-off 2016-04-16, threshold 0.04.
RECOMMENDATIONS_SQL = """
SELECT user_id, arg_max(sku_id, (score, -sku_id)) AS sku_id, max(score) AS score
FROM candidate_scores WHERE cutoff = DATE '2016-04-16' AND score >= 0.04 GROUP BY user_id
"""

# DuckDB statement of score_threshold at cut-off 2016-04-16, threshold 0.04.
SCORE_THRESHOLD_SQL = """
SELECT cutoff, user_id, sku_id, score FROM candidate_scores
WHERE cutoff = DATE '2016-04-16' AND score >= 0.04
"""

# DuckDB statement of score_decisions at cut-off 2016-03-31, threshold 0.04.
SCORE_DECISIONS_SQL = """
SELECT user_id, sku_id, score, CASE WHEN score >= 0.04 THEN 1 ELSE 0 END AS decision
FROM candidate_scores WHERE cutoff = DATE '2016-03-31'
"""

# DuckDB statement of store_predictions for the three backtest cut-offs.
STORE_PREDICTIONS_SQL = """
SELECT cutoff, user_id, arg_max(sku_id, (score, -sku_id)) AS sku_id, max(score) AS score,
       CASE WHEN max(score) >= 0.04 THEN 1 ELSE 0 END AS decision
FROM candidate_scores
WHERE cutoff IN (DATE '2016-03-31', DATE '2016-04-05', DATE '2016-04-10')
GROUP BY cutoff, user_id
"""

# DuckDB statement of the rows write_submission writes at 2016-04-16.
WRITE_SUBMISSION_SQL = """
SELECT user_id, arg_max(sku_id, (score, -sku_id)) AS sku_id
FROM candidate_scores WHERE cutoff = DATE '2016-04-16' AND score >= 0.04 GROUP BY user_id
"""
