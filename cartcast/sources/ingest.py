"""Ingest of the raw inputs: fixed schemas, validation and quarantine.

Valid rows go to the stored table and invalid rows to a quarantine table with
the first rule they break; together they hold every input row exactly once.
Writes replace their target, so a rerun after a stop leaves the same table.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cartcast.functions.encoding import null_marker_to_null
from cartcast.functions.timeframe import between_half_open, day_of
from cartcast.settings import ACTION_TYPES
from cartcast.sources.tables import ACTION_SCHEMA, PRODUCT_SCHEMA, REVIEW_SCHEMA, USER_SCHEMA

# The log's calendar: 2016-02-01 00:00:00 up to, not including, 2016-04-16.
LOG_START = dt.datetime(2016, 2, 1)
LOG_END = dt.datetime(2016, 4, 16)

ACTION_COLUMNS = [f.name for f in ACTION_SCHEMA.fields]


def whole_number_id(col: Column) -> Column:
    """An id that may be written ``7.0`` in text, as a bigint (``7``); null for anything else."""
    return F.regexp_extract(F.trim(col.cast("string")), r"^([+-]?\d+)(\.0*)?$", 1).try_cast("long")


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null when every check passes."""
    reason = None
    for ok, why in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        reason = F.when(failed, F.lit(why)) if reason is None else reason.when(failed, F.lit(why))
    return reason.otherwise(F.lit(None).cast("string"))


def split_valid(df: DataFrame, checks: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with ``reason``) from one pass of rule checks."""
    marked = df.withColumn("reason", first_failure(checks))
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(F.col("reason").isNotNull())


# ---- actions -----------------------------------------------------------------

def read_actions_csv(spark: SparkSession, paths) -> DataFrame:
    """Read raw action CSV files (with header) into the fixed action schema."""
    raw = spark.read.option("header", True).schema(
        "user_id string, sku_id string, time string, model_id string, type string, cate string, brand string"
    ).csv(paths)
    return raw.select(
        whole_number_id(F.col("user_id")).alias("user_id"),
        whole_number_id(F.col("sku_id")).alias("sku_id"),
        F.trim("time").try_cast("timestamp_ntz").alias("time"),
        whole_number_id(F.col("model_id")).try_cast("int").alias("model_id"),
        whole_number_id(F.col("type")).try_cast("int").alias("type"),
        whole_number_id(F.col("cate")).try_cast("int").alias("cate"),
        whole_number_id(F.col("brand")).try_cast("int").alias("brand"),
    )


def action_checks(start=LOG_START, end=LOG_END) -> list[tuple[Column, str]]:
    checks = [(F.col(c).isNotNull(), f"missing {c}") for c in ("user_id", "sku_id", "time", "type", "cate", "brand")]
    checks.append((F.col("type").isin(list(ACTION_TYPES)), "type outside 1-6"))
    checks.append((between_half_open(F.col("time"), start, end), "time outside the log's calendar"))
    return checks


def validate_actions(actions: DataFrame, start=LOG_START, end=LOG_END) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``day``, quarantined rows with ``reason``)."""
    typed = actions.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in ACTION_SCHEMA.fields])
    valid, bad = split_valid(typed, action_checks(start, end))
    return valid.withColumn("day", day_of(F.col("time"))), bad


def ingest_action_log(actions: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Store valid rows partitioned by ``day`` and quarantine the rest; return the stored log.

    Repeats are kept. Both writes replace their targets, so a rerun converges
    on the same stored table.
    """
    valid, bad = validate_actions(actions)
    # The whole table is replaced, also in sessions that overwrite partition by partition.
    valid.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(table_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return read_action_log(actions.sparkSession, table_path)


def read_action_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The day-partitioned stored log, columns in their fixed order plus ``day``."""
    schema = StructType([*ACTION_SCHEMA.fields, StructField("day", DateType())])
    df = spark.read.schema(schema).parquet(table_path)
    return df.select(*ACTION_COLUMNS, F.col("day").cast("date").alias("day"))


# ---- users ---------------------------------------------------------------------

def _gbk_decoder():
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def decode_gbk(latin: pd.Series) -> pd.Series:
        # Each character of ISO-8859-1 text is one original byte.
        return latin.map(lambda s: None if s is None else s.encode("latin-1").decode("gbk"))

    return decode_gbk


def read_users_csv(spark: SparkSession, path: str, encoding: str = "GBK") -> DataFrame:
    """Read the user file (CSV with header) into the fixed user schema.

    The file is read as ISO-8859-1, which keeps every byte, and only the age
    text is decoded from ``encoding`` (GBK by default) in an Arrow-batched
    function; every other column is ASCII.
    """
    raw = spark.read.option("header", True).option("encoding", "ISO-8859-1").schema(
        "user_id string, age string, sex string, user_lv_cd string, user_reg_tm string").csv(path)
    age = raw["age"]
    if encoding.upper() not in ("ISO-8859-1", "LATIN-1"):
        age = _gbk_decoder()(age) if encoding.upper() in ("GBK", "GB2312", "GB18030") else age
    return raw.select(
        whole_number_id(null_marker_to_null(F.col("user_id"))).alias("user_id"),
        age.alias("age"),
        whole_number_id(null_marker_to_null(F.col("sex"))).cast("int").alias("sex"),
        whole_number_id(null_marker_to_null(F.col("user_lv_cd"))).cast("int").alias("user_lv_cd"),
        F.to_date(F.substring(null_marker_to_null(F.col("user_reg_tm")), 1, 10)).alias("user_reg_tm"),
    )


def normalise_users(users: DataFrame) -> DataFrame:
    """Fixed user schema; empty, blank (of any white space) and ``NULL`` age text become null."""
    typed = users.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in USER_SCHEMA.fields])
    blank = F.col("age").rlike(r"^[\s\p{Z}]*\z")
    return typed.withColumn("age", F.when(~blank, null_marker_to_null(F.col("age"))))


# ---- catalogue -------------------------------------------------------------------

def validate_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid catalogue rows, rows outside the attribute domains with ``reason``)."""
    typed = products.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in PRODUCT_SCHEMA.fields])
    checks = [
        (F.col("sku_id").isNotNull(), "missing sku_id"),
        (F.col("a1").isin(-1, 1, 2, 3), "a1 outside -1, 1, 2, 3"),
        (F.col("a2").isin(-1, 1, 2), "a2 outside -1, 1, 2"),
        (F.col("a3").isin(-1, 1, 2), "a3 outside -1, 1, 2"),
        (F.col("cate").isNotNull(), "missing cate"),
        (F.col("brand").isNotNull(), "missing brand"),
    ]
    return split_valid(typed, checks)


# ---- review snapshots ---------------------------------------------------------------

def validate_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per (dt, sku_id), rows of conflicting pairs with ``reason``).

    Exact repeats collapse to one row. A pair whose rows differ is
    quarantined whole and gets no output row.
    """
    typed = reviews.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA.fields])
    state = F.struct("comment_num", "has_bad_comment", "bad_comment_rate")
    grouped = typed.groupBy("dt", "sku_id").agg(F.min(state).alias("lo"), F.max(state).alias("hi"))
    clean = F.col("lo").eqNullSafe(F.col("hi")) & F.col("dt").isNotNull() & F.col("sku_id").isNotNull()
    valid = grouped.where(clean).select("dt", "sku_id", "lo.comment_num", "lo.has_bad_comment", "lo.bad_comment_rate")
    conflicts = grouped.where(~F.coalesce(clean, F.lit(False))).select("dt", "sku_id")
    bad = typed.join(conflicts, ["dt", "sku_id"], "left_semi").withColumn(
        "reason", F.lit("conflicting rows for one snapshot day and item"))
    return valid, bad


# DuckDB statement of the rows ingest_action_log stores.
INGEST_ACTION_LOG_SQL = """
SELECT user_id, sku_id, time, model_id, type, cate, brand, CAST(time AS DATE) AS day
FROM user_actions
WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND time IS NOT NULL AND type IS NOT NULL
  AND cate IS NOT NULL AND brand IS NOT NULL AND type BETWEEN 1 AND 6
  AND time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-04-16'
"""

# DuckDB statement of ingest_user_profiles.
INGEST_USER_PROFILES_SQL = """
SELECT user_id,
  CASE WHEN age IS NULL OR trim(age) = '' OR upper(trim(age)) = 'NULL' THEN NULL ELSE age END AS age,
  sex, user_lv_cd, user_reg_tm
FROM user_profiles
"""

# DuckDB statement of ingest_product_catalog.
INGEST_PRODUCT_CATALOG_SQL = """
SELECT * FROM product_catalog
WHERE sku_id IS NOT NULL AND a1 IN (-1, 1, 2, 3) AND a2 IN (-1, 1, 2) AND a3 IN (-1, 1, 2)
  AND cate IS NOT NULL AND brand IS NOT NULL
"""

# DuckDB statement of ingest_review_snapshots.
INGEST_REVIEW_SNAPSHOTS_SQL = """
SELECT dt, sku_id, any_value(comment_num) AS comment_num, any_value(has_bad_comment) AS has_bad_comment,
       any_value(bad_comment_rate) AS bad_comment_rate
FROM (SELECT DISTINCT * FROM review_snapshots)
GROUP BY dt, sku_id HAVING count(*) = 1
"""
