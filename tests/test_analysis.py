"""Feature analysis and the split backtests against plain computations."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from cartcast import jobs
from cartcast.operators.feature_quality import feature_analysis
from cartcast.sources import tables


def test_feature_analysis_equals_all_pairs(spark):
    rows = [(1, 3.0, 5), (1, 1.0, 5), (1, 3.0, 5), (0, 1.0, 5), (0, 2.0, 5), (0, 3.0, 5), (0, 0.0, 5)]
    table = spark.createDataFrame(rows, "label int, a double, same int")
    found = {r.feature: r for r in feature_analysis(table, ["a", "same"]).collect()}
    buyers, others = [a for label, a, _ in rows if label], [a for label, a, _ in rows if not label]
    wins = sum((x > y) + (x == y) / 2 for x in buyers for y in others)
    assert math.isclose(found["a"].auc, wins / len(buyers) / len(others))
    assert math.isclose(found["a"].mean_positive, 7 / 3) and math.isclose(found["a"].mean_negative, 1.5)
    assert found["same"].auc == 0.5
    swapped = feature_analysis(table.withColumn("label", 1 - F.col("label")), ["a"]).first()
    assert math.isclose(swapped.auc, 1 - found["a"].auc)
    for labels in ("label = 0", "false"):
        assert [r.auc for r in feature_analysis(table.where(labels), ["a", "same"]).collect()] == [None, None]


def test_segments_equal_reports_of_their_pairs(spark, data_root):
    for folder in (os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd")):
        segments = jobs.backtest_by_segment(spark, folder).collect()
        whole = next(r for r in jobs.prediction_hits(spark, folder).collect() if r.level == "pair")
        for dimension in ("user_level", "item_brand"):
            rows = [r for r in segments if r.dimension == dimension]
            assert len({r.segment for r in rows}) == len(rows)
            assert tuple(sum(r[c] for r in rows) for c in ("predicted_pairs", "actual_pairs", "hit_pairs")) == (
                whole.predicted, whole.actual, whole.hits)
        for r in segments:
            assert math.isclose(r.pair_precision, r.hit_pairs / r.predicted_pairs if r.predicted_pairs else 0)
            assert math.isclose(r.pair_recall, r.hit_pairs / r.actual_pairs if r.actual_pairs else 0)
            assert r.user_precision >= r.pair_precision  # one pick per user
