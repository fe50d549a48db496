"""How well single features tell buyers' pairs from the rest, and how they drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.session import materialize


def feature_analysis(features: DataFrame, names: list[str]) -> DataFrame:
    """Mean per label and area under the ROC curve of every feature in ``names``.

    ``auc`` is the share of all (label 1, label 0) pairs of rows in which the
    first has the larger value, ties counting half. Pairs are never formed:
    rows are counted per distinct value, and a running sum over those counts
    tells how many label-0 rows lie below each value. Without rows of a label
    its mean and every ``auc`` are null.
    """
    values = F.array(*(F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names))
    counts = features.select("label", F.inline(values)).groupBy("feature", "value").agg(
        F.count_if(F.col("label") == 1).cast("double").alias("positive"),
        F.count_if(F.col("label") == 0).cast("double").alias("negative"))
    before = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.withColumn("below", F.coalesce(F.sum("negative").over(before), F.lit(0.0)))
    sums = placed.groupBy("feature").agg(
        F.sum("positive").alias("positives"), F.sum("negative").alias("negatives"),
        F.sum(F.col("value") * F.col("positive")).alias("positive_sum"),
        F.sum(F.col("value") * F.col("negative")).alias("negative_sum"),
        F.sum(F.col("positive") * (F.col("below") + F.col("negative") / 2)).alias("wins"))
    every = features.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    return every.join(sums, "feature", "left").select(
        "feature", F.try_divide("positive_sum", "positives").alias("mean_positive"),
        F.try_divide("negative_sum", "negatives").alias("mean_negative"),
        F.try_divide("wins", F.col("positives") * F.col("negatives")).alias("auc"))


def feature_drift(training: DataFrame, scoring: DataFrame, names: list[str]) -> DataFrame:
    """Means of every feature in two sets of rows, and the largest gap between their distributions.

    ``drift`` is the largest difference, over all values, between the shares of
    the two sets' rows up to that value. Both sets are counted per distinct
    value. The counts are sorted by range, and each range starts from the sum
    of those before it, so a feature with very many values spans many tasks.
    An empty set has no means, and then no feature has a drift.
    """
    def values(rows: DataFrame, training: int) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names))
        return rows.select(F.lit(training).alias("a"), F.lit(1 - training).alias("b"), F.inline(pairs))

    counts = values(training, 1).unionByName(values(scoring, 0)).groupBy("feature", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    ranges = int(training.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialize(materialize(counts, "value-counts").repartitionByRange(ranges, "feature", "value").withColumn(
        "part", F.spark_partition_id()), "value-ranges")
    parts, whole = counts.groupBy("feature", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b")), Window.partitionBy("feature")
    parts = parts.select("feature", "part", *(column for c in "ab" for column in (
        (F.sum(c).over(whole.orderBy("part")) - F.col(c)).alias(f"{c}_before"), F.sum(c).over(whole).alias(f"{c}_all"))))
    within = Window.partitionBy("feature", "part").orderBy("value")
    placed = counts.withColumn("a_within", F.sum("a").over(within)).withColumn("b_within", F.sum("b").over(within)).join(parts, ["feature", "part"])
    share = lambda c: F.try_divide(F.col(f"{c}_before") + F.col(f"{c}_within"), F.col(f"{c}_all"))
    found = placed.groupBy("feature").agg(
        *(F.try_divide(F.sum(F.col("value") * F.col(c)), F.sum(c)).alias(name) for c, name in (("a", "training_mean"), ("b", "scoring_mean"))),
        F.max(F.abs(share("a") - share("b"))).alias("drift"))
    every = training.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    return every.join(found, "feature", "left").select("feature", "training_mean", "scoring_mean", "drift")
