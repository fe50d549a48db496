"""Fixed schemas of the four inputs and readers for a folder of Parquet tables.

A data folder holds ``user_actions``, ``user_profiles``, ``product_catalog``,
``review_snapshots`` and, for checking ranking without a model,
``candidate_scores``, each as ``<name>.parquet`` (a file or a folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTION_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("model_id", T.IntegerType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("cate", T.IntegerType()),
    T.StructField("brand", T.IntegerType()),
])

USER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.StringType()),
    T.StructField("sex", T.IntegerType()),
    T.StructField("user_lv_cd", T.IntegerType()),
    T.StructField("user_reg_tm", T.DateType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("sku_id", T.LongType()),
    T.StructField("a1", T.IntegerType()),
    T.StructField("a2", T.IntegerType()),
    T.StructField("a3", T.IntegerType()),
    T.StructField("cate", T.IntegerType()),
    T.StructField("brand", T.IntegerType()),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("dt", T.DateType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("comment_num", T.IntegerType()),
    T.StructField("has_bad_comment", T.IntegerType()),
    T.StructField("bad_comment_rate", T.DoubleType()),
])

SCORE_SCHEMA = T.StructType([
    T.StructField("cutoff", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])

SCHEMAS = {
    "user_actions": ACTION_SCHEMA,
    "user_profiles": USER_SCHEMA,
    "product_catalog": PRODUCT_SCHEMA,
    "review_snapshots": REVIEW_SCHEMA,
    "candidate_scores": SCORE_SCHEMA,
}

INPUT_TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed column order and types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_actions")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_snapshots")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_scores")
