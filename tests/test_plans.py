"""Plan shape: pushed filters, pruned columns, no Python in the hot path, no global windows."""

import datetime as dt
import re

from pyspark.sql import functions as F
from cartcast.operators import profile, windows
from cartcast.operators.ratios import event_totals_for_keys
from cartcast.plans import features
from cartcast.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_counts_push_time_bounds_into_the_scan(spark, sf0001):
    plan = _plan(windows.multi_window_counts(tables.actions(spark, sf0001), dt.date(2016, 3, 31)))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,2016-03-16T00:00), LessThan(time,2016-03-31T00:00)" in plan
    assert "model_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_feature_plan_stays_in_the_jvm(spark, sf0001):
    df = features.training_features(tables.actions(spark, sf0001), tables.users(spark, sf0001),
                                    tables.products(spark, sf0001), tables.reviews(spark, sf0001),
                                    dt.date(2016, 3, 26))
    plan = _plan(df)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    # No step of the feature plan funnels rows through a single partition.
    assert "SinglePartition" not in plan


def test_feature_plan_reads_the_daily_table_not_the_log(spark, sf0001):
    df = features.feature_table(tables.actions(spark, sf0001), tables.users(spark, sf0001),
                                tables.products(spark, sf0001), tables.reviews(spark, sf0001),
                                [dt.date(2016, 3, 26), dt.date(2016, 3, 21)])
    files = df.inputFiles()
    assert not any("user_actions.parquet" in f for f in files)
    assert any("cartcast-daily-pair-counts" in f for f in files)
    # The only nested-loop joins pair rows with the broadcast cut-off table.
    assert "CartesianProduct" not in _plan(df)


def test_distinct_counts_do_not_copy_the_log(spark, sf0001):
    log = tables.actions(spark, sf0001)
    assert "Expand" not in _plan(profile.table_profile({"log": log})) + _plan(profile.daily_action_counts(log))


def test_many_cutoffs_are_matched_without_a_join(spark, sf0001):
    counts = windows.log_window_counts(tables.actions(spark, sf0001), [dt.date(2016, 3, 26), dt.date(2016, 3, 21)])
    assert "Join" not in _plan(counts)


def test_tasks_of_many_cutoffs_grow_with_the_log(spark, monkeypatch):
    monkeypatch.setattr(windows, "_TASK_ROWS", 50)
    # Made-up log: each pair has one view on the same day.
    log = spark.range(3000).selectExpr("id AS user_id", "id % 7 AS sku_id", "TIMESTAMP_NTZ '2016-03-20 10:00:00' AS time",
                                       "1 AS type", "CAST(id % 3 AS INT) AS cate", "CAST(id % 2 AS INT) AS brand")
    for n in (1000, 3000):
        counts = windows.log_window_counts(log.where(F.col("user_id") < n), [dt.date(2016, 3, 26), dt.date(2016, 3, 21)])
        assert counts.rdd.getNumPartitions() == n / 50 and counts.count() == 2 * n


def test_events_are_added_up_before_they_are_repeated(spark):
    day = dt.date(2016, 3, 1)
    # User 1 has events before the first and the last cut-off, user 2 only between the first two.
    events = spark.createDataFrame([(u, 7, day + dt.timedelta(d), *[n] * 6) for u, d, n in ((1, 0, 1), (1, 12, 2), (2, 6, 4), (1, 0, 8))],
                                   "user_id long, sku_id long, day date, " + ", ".join(f"action_{k} long" for k in range(1, 7)))
    cutoffs = [day + dt.timedelta(d) for d in (5, 10, 15)]
    totals = event_totals_for_keys(events, ["user_id", "sku_id"], cutoffs)
    found = {(r.entity, r.id, (r.cutoff - day).days): r.n4 for r in totals.collect()}
    assert found == {("user_id", 1, 5): 9, ("user_id", 1, 10): 9, ("user_id", 1, 15): 11, ("user_id", 2, 10): 4, ("user_id", 2, 15): 4,
                     ("sku_id", 7, 5): 9, ("sku_id", 7, 10): 13, ("sku_id", 7, 15): 15}
    # A plan is printed from the result down to the input, one side of a union after the other.
    steps = re.findall("Generate|Aggregate", totals._jdf.queryExecution().optimizedPlan().toString())
    assert steps == ["Generate", "Aggregate"] * 2
