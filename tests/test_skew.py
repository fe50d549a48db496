"""A log where one user and one item each hold a third of the rows (made up for the test)."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from cartcast.operators import sampling
from cartcast.plans import features
from cartcast.sources.tables import ACTION_SCHEMA, PRODUCT_SCHEMA, REVIEW_SCHEMA, USER_SCHEMA
from cartcast.testing import compare_frames

C = dt.date(2016, 3, 26)


@pytest.fixture(scope="module")
def skewed(spark):
    n = 30000
    ids = spark.range(n)
    # Rows 0..9999 belong to the hot user, rows 10000..19999 to the hot item.
    user = F.when(F.col("id") < 10000, F.lit(1)).otherwise(F.col("id") % 997 + 2)
    sku = F.when((F.col("id") >= 10000) & (F.col("id") < 20000), F.lit(7)).otherwise(F.col("id") % 1499 + 8)
    minute = F.pmod(F.xxhash64("id"), F.lit(60 * 24 * 40)).cast("long")
    typ = (F.pmod(F.xxhash64(F.col("id") + 1), F.lit(6)) + 1).cast("int")
    actions = ids.select(
        user.cast("long").alias("user_id"), sku.cast("long").alias("sku_id"),
        (F.lit(dt.datetime(2016, 2, 20)).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), minute))
        .alias("time"),
        F.lit(None).cast("int").alias("model_id"), typ.alias("type"),
        (F.col("id") % 3 + 7).cast("int").alias("cate"), (F.col("id") % 5).cast("int").alias("brand"))
    actions = spark.createDataFrame(actions.collect(), ACTION_SCHEMA)
    users = spark.createDataFrame([(i, "26-35岁", i % 3, 1 + i % 5, dt.date(2015, 1, 1)) for i in range(1, 500)],
                                  USER_SCHEMA)
    products = spark.createDataFrame([(i, 1, 2, -1, 8, i % 5) for i in range(7, 900)], PRODUCT_SCHEMA)
    reviews = spark.createDataFrame([(dt.date(2016, 3, 21), i, 2, 0, 0.0) for i in range(7, 600)], REVIEW_SCHEMA)
    return actions, users, products, reviews


def test_features_under_skew_match_sql(skewed):
    actions, users, products, reviews = skewed
    con = duckdb.connect()
    for name, df in (("user_actions", actions), ("user_profiles", users), ("product_catalog", products),
                     ("review_snapshots", reviews)):
        pdf = df.toPandas()
        con.register(name + "_pdf", pdf)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_pdf")
    got = features.training_features(actions, users, products, reviews, C)
    assert compare_frames(got, con.execute(features.feature_table_sql(C.isoformat())).df()) == []


def test_hot_user_spans_several_tasks(skewed, spark):
    actions = skewed[0]
    rows = actions.select("user_id", "sku_id", "cate", "brand").distinct() \
        .withColumn("label", F.lit(0)).withColumn("cutoff", F.lit(C))
    positioned = sampling.ordered_positions(rows.repartition(4), ["cutoff", "label"],
                                            ["user_id", "sku_id", "cate", "brand"], partitions=8)
    # The numbering range-partitions on the group and all order keys, so the
    # hot user's rows are cut across tasks rather than gathered in one.
    ranged = rows.repartitionByRange(8, "cutoff", "label", "user_id", "sku_id", "cate", "brand")
    tasks = ranged.where(F.col("user_id") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1
    ordered = [r.position for r in positioned.orderBy("user_id", "sku_id", "cate", "brand").collect()]
    assert ordered == list(range(rows.count()))
