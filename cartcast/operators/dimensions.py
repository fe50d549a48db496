"""User and product attributes as model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.encoding import age_code, sex_code
from cartcast.settings import DEFAULT_SETTINGS


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one deterministic row per key (the largest by its other columns).

    The stored tables promise unique keys; this guards joins against a
    repeated key multiplying candidate rows. It is a partial aggregation, so a
    repeated key never gathers in one task.
    """
    others = [c for c in df.columns if c != key]
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max(F.struct(*others)).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in others]))


def user_features(users: DataFrame, settings=DEFAULT_SETTINGS) -> DataFrame:
    """(user_id, age, sex, user_lv_cd) as small integers; missing values -1."""
    return one_row_per_key(users.select(
        "user_id",
        age_code(F.col("age"), settings).alias("age"),
        sex_code(F.col("sex"), settings).alias("sex"),
        F.coalesce(F.col("user_lv_cd"), F.lit(-1)).cast("int").alias("user_lv_cd"),
    ), "user_id")


def product_attributes(products: DataFrame) -> DataFrame:
    """(sku_id, a1, a2, a3, cate, brand), one row per item."""
    return one_row_per_key(products.select("sku_id", "a1", "a2", "a3", "cate", "brand"), "sku_id")


# DuckDB statement of user_features.
USER_FEATURES_SQL = """
SELECT user_id,
  CASE age WHEN '-1' THEN -1 WHEN '15岁以下' THEN 0 WHEN '16-25岁' THEN 1 WHEN '26-35岁' THEN 2
           WHEN '36-45岁' THEN 3 WHEN '46-55岁' THEN 4 WHEN '56岁以上' THEN 5 ELSE -1 END AS age,
  CASE sex WHEN 0 THEN -1 WHEN 1 THEN 0 WHEN 2 THEN 1 ELSE -1 END AS sex,
  coalesce(user_lv_cd, -1) AS user_lv_cd
FROM user_profiles
"""
