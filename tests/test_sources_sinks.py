"""Readers and writers: GBK users, float-formatted ids, quarantine, partitioned stores, submission files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cartcast.operators import profile, ranking
from cartcast.sources import day_log, ingest, scan, sinks, tables

from tests.fixture_data import frames

CUTS = [dt.date(2016, 3, 31), dt.date(2016, 4, 5)]


def test_gbk_user_file_round_trip(spark, tmp_path):
    # Made-up users, written in GBK with null markers as the raw export has them.
    text = ("user_id,age,sex,user_lv_cd,user_reg_tm\n"
            "1.0,26-35岁,0,3,2015-01-01\n2,-1,2,5,2014-06-30\n3,,NULL,2,\n4,56岁以上,1.0,4,2013-12-31\n5,NULL,1,1, \n")
    path = tmp_path / "users.csv"
    path.write_bytes(text.encode("gbk"))
    users = ingest.normalise_users(ingest.read_users_csv(spark, str(path)))
    got = {r.user_id: (r.age, r.sex, r.user_lv_cd, r.user_reg_tm) for r in users.collect()}
    assert got == {
        1: ("26-35岁", 0, 3, dt.date(2015, 1, 1)), 2: ("-1", 2, 5, dt.date(2014, 6, 30)),
        3: (None, None, 2, None), 4: ("56岁以上", 1, 4, dt.date(2013, 12, 31)), 5: (None, 1, 1, None)}
    assert profile.drop_incomplete_users(users).count() == 3


def test_action_csv_with_float_ids_and_quarantine(spark, tmp_path):
    # Made-up log rows, some deliberately invalid.
    text = ("user_id,sku_id,time,model_id,type,cate,brand\n"
            "7.0,10,2016-03-01 10:00:00,,1,8,100\n"
            "8,11.0,2016-03-01 11:00:00,216.0,6,8,101\n"
            "9,12,2016-03-01 12:00:00,,9,8,100\n"
            ",12,2016-03-01 12:00:00,,1,8,100\n"
            "9,12,2016-05-01 12:00:00,,1,8,100\n")
    path = tmp_path / "actions.csv"
    path.write_text(text)
    raw = ingest.read_actions_csv(spark, str(path))
    stored = ingest.ingest_action_log(raw, str(tmp_path / "log"), str(tmp_path / "quarantine"))
    assert sorted((r.user_id, r.sku_id, r.model_id) for r in stored.collect()) == [(7, 10, None), (8, 11, 216)]
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    assert sorted(r.reason for r in bad.collect()) == ["missing user_id", "time outside the log's calendar",
                                                       "type outside 1-6"]
    assert stored.count() + bad.count() == raw.count()
    again = ingest.ingest_action_log(raw, str(tmp_path / "log"), str(tmp_path / "quarantine"))
    assert again.count() == 2


def test_scan_prunes_days_and_handles_empty_ranges(spark, sf0001, tmp_path):
    a = tables.actions(spark, sf0001)
    stored = ingest.ingest_action_log(a, str(tmp_path / "log"), str(tmp_path / "q"))
    start, end = dt.datetime(2016, 3, 16), dt.datetime(2016, 3, 31)
    got = scan.scan_action_range(stored, start, end)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    expected = a.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end))).count()
    assert got.count() == expected
    empty = scan.scan_action_range(stored, dt.datetime(2017, 1, 1), dt.datetime(2017, 2, 1))
    assert empty.count() == 0 and empty.columns == scan.SCAN_COLUMNS
    across = scan.scan_action_range(stored, dt.datetime(2016, 2, 28), dt.datetime(2016, 3, 2))
    assert {r.time.month for r in across.collect()} == {2, 3}


def test_late_rows_join_their_day_and_other_days_stay(spark, tmp_path):
    a = frames(spark)[0]
    log, path = str(tmp_path / "log"), tmp_path / "by_day"
    stored = lambda: {str(f.relative_to(path)) for f in path.glob("rows/day=*/*/*.parquet")}
    a.coalesce(1).write.parquet(log)
    assert sorted(map(str, day_log.daily_log(spark.read.parquet(log), str(path)).drop("day").collect())) == sorted(map(str, a.collect()))
    first = stored()
    late = a.orderBy("time").limit(1)
    late.coalesce(1).write.mode("append").parquet(log)
    for _ in range(2):
        again = day_log.daily_log(spark.read.parquet(log), str(path))
        assert again.count() == a.count() + 1 and len(stored()) == len(first) + 1 and first < stored()
    day = late.first().time
    found = scan.scan_action_range(again, day, day + dt.timedelta(seconds=1))
    assert found.count() == a.where(F.col("time") == F.lit(day)).count() + 1
    assert "PartitionFilters: [isnotnull(day" in found._jdf.queryExecution().executedPlan().toString()
    # A rewritten log replaces its rows.
    late.write.mode("overwrite").parquet(log)
    assert day_log.daily_log(spark.read.parquet(log), str(path)).count() == 1


def test_products_outside_domains_are_quarantined(spark):
    df = spark.createDataFrame([(1, 1, 1, 1, 8, 5), (2, 4, 1, 1, 8, 5), (3, -1, 3, -1, 8, 5)],
                               "sku_id long, a1 int, a2 int, a3 int, cate int, brand int")
    valid, bad = ingest.validate_products(df)
    assert [r.sku_id for r in valid.collect()] == [1]
    assert sorted(r.reason for r in bad.collect()) == ["a1 outside -1, 1, 2, 3", "a2 outside -1, 1, 2"]


def test_review_conflicts_are_quarantined(spark):
    d = dt.date(2016, 3, 7)
    df = spark.createDataFrame([(d, 1, 2, 0, 0.0), (d, 1, 2, 0, 0.0), (d, 2, 1, 0, 0.0), (d, 2, 2, 1, 0.5)],
                               "dt date, sku_id long, comment_num int, has_bad_comment int, bad_comment_rate double")
    valid, bad = ingest.validate_reviews(df)
    assert [(r.sku_id, r.comment_num) for r in valid.collect()] == [(1, 2)]
    assert bad.count() == 2


def test_store_predictions_replaces_only_written_cutoffs(spark, tmp_path):
    _, _, _, _, s = frames(spark)
    other = s.withColumn("cutoff", F.lit(dt.date(2016, 4, 5)))
    path = str(tmp_path / "pred")
    sinks.store_predictions(ranking.picks_with_decisions(s.unionByName(other)), path, CUTS)
    rewritten = ranking.picks_with_decisions(s.where("user_id <> 6"))
    for _ in range(2):
        sinks.store_predictions(rewritten, path, [dt.date(2016, 3, 31)])
        stored = sinks.read_predictions(spark, path, CUTS)
        per = {r.cutoff: r["count"] for r in stored.groupBy("cutoff").count().collect()}
        assert per == {dt.date(2016, 3, 31): 4, dt.date(2016, 4, 5): 5}


def test_submission_file(spark, tmp_path):
    _, _, _, _, s = frames(spark)
    picks = ranking.recommendations(s, 0.04)
    path, rows = sinks.write_submission(picks, str(tmp_path), single_file=True,
                                        now=dt.datetime(2016, 4, 16, 9, 30, 0))
    assert os.path.basename(path) == "submission_2016-04-16_09-30-00.csv"
    lines = open(path).read().splitlines()
    assert lines == ["user_id,sku_id", "1,10", "2,12", "3,12", "6,10"]
    assert rows.count() == 4


def test_no_scored_users_leave_an_empty_prediction_table(spark, tmp_path):
    _, _, _, _, s = frames(spark)
    stored = sinks.store_predictions(ranking.picks_with_decisions(s.limit(0)), str(tmp_path / "none"), CUTS)
    assert stored.count() == 0


def test_two_submissions_in_one_second_both_survive(spark, tmp_path):
    _, _, _, _, s = frames(spark)
    now = dt.datetime(2016, 4, 16, 9, 30, 0)
    picks = ranking.recommendations(s, 0.04)
    for single in (True, False):
        first, _ = sinks.write_submission(picks, str(tmp_path), single, now)
        second, rows = sinks.write_submission(picks.limit(1), str(tmp_path), single, now)
        assert first != second and os.path.exists(first) and rows.count() == 1


def test_malformed_csv_values_are_quarantined_and_reingest_replaces(spark, tmp_path):
    # Log lines made up for this test.
    head = "user_id,sku_id,time,model_id,type,cate,brand\n"
    log = tmp_path / "log.csv"
    log.write_text(head + "7.0,10,2016-02-29 23:00:00,,1,8,100\n7.5,10,2016-02-28 23:00:00,,1,8,100\n"
                   "x,10,2016-02-28 23:00:00,,1,8,100\n8,10,2016-02-30 23:00:00,,1,8,100\n9,10,2016-03-01 00:00:00,,1,8,100\n")
    table, bad = str(tmp_path / "table"), str(tmp_path / "bad")
    stored = ingest.ingest_action_log(ingest.read_actions_csv(spark, str(log)), table, bad)
    assert {r.user_id for r in stored.collect()} == {7, 9}
    assert sorted(r.reason for r in spark.read.parquet(bad).collect()) == ["missing time", "missing user_id", "missing user_id"]
    log.write_text(head + "9,10,2016-03-01 00:00:00,,1,8,100\n")
    assert ingest.ingest_action_log(ingest.read_actions_csv(spark, str(log)), table, bad).count() == 1
    log.write_text(head)
    assert ingest.ingest_action_log(ingest.read_actions_csv(spark, str(log)), table, bad).count() == 0


def test_daily_buyers_within_their_bounds(spark):
    start = dt.datetime(2016, 3, 1)
    many = spark.range(60_000).select(
        (F.col("id") % 40_000).alias("user_id"), F.lit(1).cast("long").alias("sku_id"), F.lit(start).cast("timestamp_ntz").alias("time"),
        F.when(F.col("id") < 99, 4).otherwise(1).alias("type"))
    quiet = many.limit(5).withColumn("type", F.lit(1)).withColumn("time", F.lit(start + dt.timedelta(1)).cast("timestamp_ntz"))
    first, second = profile.approx_daily_buyers(many.unionByName(quiet)).orderBy("day").collect()
    assert abs(first.active_users - 40_000) < 2_000 and (first.buyers, first.ordered_pairs, first.actions) == (99, 99, 60_000)
    assert (second.buyers, second.ordered_pairs, second.actions) == (0, 0, 5)


def test_monthly_files_read_as_one_log(spark, tmp_path):
    # Made-up monthly exports, one row straddling the range end.
    (tmp_path / "m2.csv").write_text("user_id,sku_id,time,model_id,type,cate,brand\n"
                                     "1,10,2016-02-29 23:00:00,,1,8,100\n1,10,2016-02-29 23:00:00,,1,8,100\n")
    (tmp_path / "m3.csv").write_text("user_id,sku_id,time,model_id,type,cate,brand\n"
                                     "2.0,11,2016-03-01 01:00:00,5,6,8,101\n3,12,2016-03-02 00:00:00,,4,8,100\n")
    log = scan.read_action_files(spark, [str(tmp_path / "m2.csv"), str(tmp_path / "m3.csv")],
                                 dt.datetime(2016, 2, 29), dt.datetime(2016, 3, 2),
                                 transform=lambda df: df.where(F.col("cate") == 8))
    assert "model_id" not in log.columns
    assert sorted((r.user_id, r.type) for r in log.collect()) == [(1, 1), (1, 1), (2, 6)]


def test_a_cutoff_that_loses_its_picks_keeps_none(spark, tmp_path):
    path, early, late = str(tmp_path / "picks"), dt.date(2016, 3, 31), dt.date(2016, 4, 5)
    picks = spark.createDataFrame([(early, 1, 5, 0.5, 1), (late, 1, 6, 0.5, 1)], "cutoff date, user_id long, sku_id long, score double, decision int")
    assert sinks.store_predictions(picks, path, [early, late]).count() == 2
    only_late = picks.where(F.col("cutoff") == F.lit(late))
    assert [r.sku_id for r in sinks.store_predictions(only_late, path, [early, late]).collect()] == [6]
    # A cut-off that isn't asked for stays as it is.
    assert sinks.store_predictions(picks.limit(0), path, [early]).count() == 0
    assert [r.sku_id for r in sinks.read_predictions(spark, path, [early, late]).collect()] == [6]
