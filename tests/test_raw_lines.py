"""Raw CSV files as lines: what is imported, and why the rest is set aside."""

import datetime as dt

from cartcast import jobs
from cartcast.sources import ingest, raw_lines

# All rows in this file are made up, some of them broken on purpose.
ACTIONS = """user_id,sku_id,time,model_id,type,cate,brand
7.0,10,2016-03-01 10:00:00,,1,8,100
7.0,10,2016-03-01 10:00:00,,1,8,100
 8 , 11.0 , 2016-03-02 11:00:00 , 216.0 , 6 , 8 , 101
7.5,10,2016-03-01 10:00:00,,1,8,100
x,10,2016-03-01 10:00:00,,1,8,100
9,10,2016-02-30 10:00:00,,1,8,100
9,10,2016-03-01,,1,8,100
9,10,2016-03-01 10:00:00,,1,8
9,10,2016-03-01 10:00:00,y,1,8,100
9,NULL,2016-03-01 10:00:00,,1,8,100
9,10,2016-03-01 10:00:00,,7,8,100
9,10,2016-03-01 10:00:00,,99999999999,8,100
"""
USERS = """user_id,age,sex,user_lv_cd,user_reg_tm
1.0,26-35岁,0,3,2015-01-01
1,26-35岁,0,3.0,2015-01-01
2,-1,null,5,
3,-1,2,5,2014-06-30
3,-1,1,5,2014-06-30
4,26-35,1,1,2014-06-30
5,56岁以上,3,1,2014-06-30
"""


def test_folder_of_action_files(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "action_201603.csv").write_text(ACTIONS)
    (folder / "action_201604.csv").write_text(ACTIONS.split("\n")[0] + "\n1,2,2016-04-01 00:00:00,,4,8,3\n")
    path = str(tmp_path / "log")
    for _ in range(2):  # a rerun stores the same log
        log = raw_lines.import_actions(raw_lines.csv_file_lines(spark, str(folder)), path)
        assert sorted((r.user_id, r.sku_id, r.model_id, r.day) for r in log.collect() if r.user_id != 7) == [
            (1, 2, None, dt.date(2016, 4, 1)), (8, 11, 216, dt.date(2016, 3, 2))]
        assert log.where("user_id = 7").count() == 2
        rejected = spark.read.parquet(f"{path}/rejected=true")
        assert sorted(r.reason for r in rejected.collect()) == [
            "malformed model_id", "malformed time", "malformed time", "malformed type", "malformed user_id",
            "malformed user_id", "missing sku_id", "type outside 1-6", "wrong number of fields"]
        assert {r.file for r in rejected.collect()} == {"action_201603.csv"}


def test_empty_input_gives_an_empty_log(spark, tmp_path):
    lines = spark.createDataFrame([], "file string, line string")
    assert raw_lines.import_actions(lines, str(tmp_path / "log")).count() == 0
    assert raw_lines.import_users(lines, str(tmp_path / "rejected")).count() == 0


def test_users_in_gbk(spark, tmp_path):
    path = tmp_path / "user.csv"
    path.write_bytes(USERS.encode("gbk") + "6,26-35岁,1,1,2014-06-30\n".encode())
    users = raw_lines.import_users(raw_lines.csv_file_lines(spark, str(path)), str(tmp_path / "rejected"))
    assert sorted(tuple(r) for r in users.collect()) == [
        (1, "26-35岁", 0, 3, dt.date(2015, 1, 1)), (2, "-1", None, 5, None)]
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert sorted(r.reason for r in rejected.collect()) == [
        "differs from another line of the same user_id"] * 2 + ["malformed age"] * 2 + ["sex outside 0-2"]


def test_only_spaces_may_surround_a_field(spark, tmp_path):
    # Made-up lines: a carriage return, another line end, a tab.
    lines = spark.createDataFrame([("f", f"{field},1,1,1,8,5") for field in ("9 ", "9\r", "9\x85", "\t9")], "file string, line string")
    assert [r.sku_id for r in raw_lines.import_products(lines, str(tmp_path / "rejected")).collect()] == [9]
    reasons = spark.read.parquet(str(tmp_path / "rejected")).collect()
    assert [r.reason for r in reasons] == ["malformed sku_id"] * 3


def test_profiles_come_from_a_gbk_file_as_well(spark, tmp_path):
    spark.conf.set("cartcast.work.dir", str(tmp_path / "work"))
    try:
        (tmp_path / "user.csv").write_bytes(USERS.encode("gbk"))
        found = jobs.ingest_user_profiles(spark, str(tmp_path), str(tmp_path / "user.csv"))
        assert sorted((r.user_id, r.age) for r in found.collect()) == [(1, "26-35岁"), (2, "-1")]
    finally:
        spark.conf.unset("cartcast.work.dir")
    ages = spark.createDataFrame([(k, age) for k, age in enumerate(["\t", " \u3000\n", "", " null", "-1", None])], "user_id long, age string")
    rows = ages.selectExpr("*", "1 AS sex", "1 AS user_lv_cd", "DATE '2015-01-01' AS user_reg_tm")
    assert [r.age for r in ingest.normalise_users(rows).orderBy("user_id").collect()] == [None] * 4 + ["-1", None]
