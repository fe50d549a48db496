"""Exploration of the inputs: completeness, cohorts, profiles and log monitoring.

Every profile is one aggregation pass per table; cohort and column results
are unpivoted afterwards, so the data is never re-read per cohort or column.
"""

from __future__ import annotations

from functools import reduce

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.encoding import age_lower_bound as age_lb_expr
from cartcast.functions.timeframe import day_of
from cartcast.settings import ORDER_TYPE

USER_ATTRIBUTES = ("age", "sex", "user_lv_cd", "user_reg_tm")
PRODUCT_ATTRIBUTES = ("a1", "a2", "a3")


def _unpivot_counts(row_agg: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """One row per named count of a single-row aggregate."""
    entries = F.array(*[F.struct(F.lit(n).alias(label), F.col(n).cast("long").alias(value)) for n in names])
    return row_agg.select(F.explode(entries).alias("e")).select(f"e.{label}", f"e.{value}")


def drop_incomplete_users(users: DataFrame) -> DataFrame:
    """Users whose age, sex, level and registration day are all present."""
    return users.na.drop("any", subset=list(USER_ATTRIBUTES))


def age_lower_bound(users: DataFrame) -> DataFrame:
    """Complete users with the age band's lower bound in years."""
    return drop_incomplete_users(users).select(
        "user_id", age_lb_expr(F.col("age")).alias("age_lb"), "sex", "user_lv_cd", "user_reg_tm")


def user_cohorts(users: DataFrame) -> DataFrame:
    """Four overlapping cohorts of complete users: unknown age, undisclosed sex, both, fully known."""
    lb = age_lower_bound(users)
    no_age = F.col("age_lb") == -1
    no_sex = F.col("sex") == 2
    full = (F.col("sex") != 2) & (F.col("age_lb").isNull() | (F.col("age_lb") != -1))
    agg = lb.agg(F.count_if(no_age).alias("no_age"), F.count_if(no_sex).alias("no_sex"),
                 F.count_if(no_age & no_sex).alias("no_sex_and_age"), F.count_if(full).alias("full_info"))
    return _unpivot_counts(agg, ["no_age", "no_sex", "no_sex_and_age", "full_info"], "cohort", "users")


def product_cohorts(products: DataFrame) -> DataFrame:
    """Eight overlapping cohorts of catalogue items by which attributes are unknown (-1)."""
    unknown = {a: F.col(a) == -1 for a in PRODUCT_ATTRIBUTES}
    named = {}
    for a in PRODUCT_ATTRIBUTES:
        named[f"no_{a}"] = unknown[a]
    for a, b in combinations(PRODUCT_ATTRIBUTES, 2):
        named[f"no_{a}_{b}"] = unknown[a] & unknown[b]
    named["no_all"] = unknown["a1"] & unknown["a2"] & unknown["a3"]
    named["full_info"] = ~unknown["a1"] & ~unknown["a2"] & ~unknown["a3"]
    agg = products.agg(*[F.count_if(c).alias(n) for n, c in named.items()])
    return _unpivot_counts(agg, list(named), "cohort", "items")


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): the table's rows, the column's nulls and distinct non-null values.

    Each column is counted by its values on its own, so Parquet reads it once
    and no row is copied.
    """
    parts = []
    for name, df in tables.items():
        for c in df.columns:
            values = df.groupBy(F.col(c).alias("value")).agg(F.count("*").alias("n"))
            parts.append(values.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                F.count("value").alias("distinct_values")).select(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "rows", "nulls", "distinct_values"))
    return reduce(DataFrame.unionByName, parts)


def value_frequencies(columns_by_table: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Rows holding each value of small-domain columns, with the share of the table.

    Null is its own value. Each column's shares are taken over the column's
    own value groups, whose total is the table's row count.
    """
    parts = []
    for name, (df, cols) in columns_by_table.items():
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in cols])
        counts = (df.select(F.explode(entries).alias("e"))
                  .groupBy(F.col("e.column_name").alias("column_name"), F.col("e.value").alias("value"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        parts.append(counts.withColumn("table_name", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # A window per (table, column) spans that column's distinct values only.
    total = F.sum("rows").over(Window.partitionBy("table_name", "column_name"))
    return out.select("table_name", "column_name", "value", F.col("rows").cast("long"),
                      (F.col("rows") / total).alias("share"))


def catalog_coverage(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Per category in the log: rows, items, and how much of it the catalogue covers.

    The log is first reduced to one row per (category, item), so the join
    with the catalogue touches distinct items rather than log rows.
    """
    per_item = actions.groupBy("cate", "sku_id").agg(F.count(F.lit(1)).alias("n"))
    catalog = products.select("sku_id").where(F.col("sku_id").isNotNull()).distinct().withColumn("_in", F.lit(1))
    joined = per_item.join(catalog, "sku_id", "left")
    inside = F.col("_in").isNotNull()
    agg = joined.groupBy("cate").agg(
        F.sum("n").alias("action_rows"), F.count("sku_id").alias("distinct_skus"),
        F.count_if(inside & F.col("sku_id").isNotNull()).alias("catalog_skus"),
        F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).alias("catalog_rows"))
    return agg.select("cate", *[F.col(c).cast("long") for c in ("action_rows", "distinct_skus", "catalog_skus",
                                                                  "catalog_rows")],
                      (F.col("catalog_rows") / F.col("action_rows")).alias("catalog_share"))


def daily_action_counts(actions: DataFrame) -> DataFrame:
    """Per (day, type): rows, distinct users and items, rows with a page module.

    Users and items are counted apart, each from one row per day, type and id.
    """
    rows = actions.withColumn("day", day_of(F.col("time")))
    none = F.lit(0).cast("long")
    users = rows.groupBy("day", "type", "user_id").agg(F.count("*").alias("actions"), F.count("model_id").alias("with_model"))
    users = users.select("day", "type", "actions", F.col("user_id").isNotNull().cast("long").alias("users"), none.alias("skus"), "with_model")
    items = rows.select("day", "type", "sku_id").distinct().select(
        "day", "type", none.alias("actions"), none.alias("users"), F.col("sku_id").isNotNull().cast("long").alias("skus"), none.alias("with_model"))
    return users.unionByName(items).groupBy("day", "type").agg(*(F.sum(c).alias(c) for c in ("actions", "users", "skus", "with_model")))


def action_duplicates(actions: DataFrame) -> DataFrame:
    """Rows logged more than once (all seven columns equal, null matching null) and their copies."""
    cols = ["user_id", "sku_id", "time", "model_id", "type", "cate", "brand"]
    return actions.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


# Nominal entries of a theta sketch as a power of two: exact up to about
# 16,000 distinct values, beyond that with a standard error of 0.8%.
SKETCH_ENTRIES = 14


def approx_daily_buyers(actions: DataFrame) -> DataFrame:
    """Per day: active users, buyers and ordered pairs by sketch, and exact rows, in one pass."""
    order = F.col("type") == ORDER_TYPE

    def distinct(value):
        return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_ENTRIES)), F.lit(0)).cast("long")

    return actions.groupBy(day_of(F.col("time")).alias("day")).agg(
        distinct(F.col("user_id")).alias("active_users"),
        distinct(F.when(order, F.col("user_id"))).alias("buyers"),
        distinct(F.when(order, F.xxhash64("user_id", "sku_id"))).alias("ordered_pairs"),
        F.count(F.lit(1)).alias("actions"))


# DuckDB statement of drop_incomplete_users.
DROP_INCOMPLETE_USERS_SQL = """
SELECT * FROM user_profiles
WHERE age IS NOT NULL AND sex IS NOT NULL AND user_lv_cd IS NOT NULL AND user_reg_tm IS NOT NULL
"""

# DuckDB statement of age_lower_bound.
AGE_LOWER_BOUND_SQL = """
SELECT user_id,
  CASE age WHEN '-1' THEN -1 WHEN '15岁以下' THEN 0 WHEN '16-25岁' THEN 16 WHEN '26-35岁' THEN 26
           WHEN '36-45岁' THEN 36 WHEN '46-55岁' THEN 46 WHEN '56岁以上' THEN 56 END AS age_lb,
  sex, user_lv_cd, user_reg_tm
FROM user_profiles
WHERE age IS NOT NULL AND sex IS NOT NULL AND user_lv_cd IS NOT NULL AND user_reg_tm IS NOT NULL
"""

# DuckDB statement of user_cohorts.
USER_COHORTS_SQL = """
WITH lb AS (""" + AGE_LOWER_BOUND_SQL + """)
SELECT 'no_age' AS cohort, count(*) FILTER (WHERE age_lb = -1)::BIGINT AS users FROM lb
UNION ALL SELECT 'no_sex', count(*) FILTER (WHERE sex = 2)::BIGINT FROM lb
UNION ALL SELECT 'no_sex_and_age', count(*) FILTER (WHERE sex = 2 AND age_lb = -1)::BIGINT FROM lb
UNION ALL SELECT 'full_info', count(*) FILTER (WHERE sex <> 2 AND (age_lb IS NULL OR age_lb <> -1))::BIGINT FROM lb
"""

# DuckDB statement of product_cohorts.
PRODUCT_COHORTS_SQL = """
SELECT 'no_a1' AS cohort, count(*) FILTER (WHERE a1 = -1)::BIGINT AS items FROM product_catalog
UNION ALL SELECT 'no_a2', count(*) FILTER (WHERE a2 = -1)::BIGINT FROM product_catalog
UNION ALL SELECT 'no_a3', count(*) FILTER (WHERE a3 = -1)::BIGINT FROM product_catalog
UNION ALL SELECT 'no_a1_a2', count(*) FILTER (WHERE a1 = -1 AND a2 = -1)::BIGINT FROM product_catalog
UNION ALL SELECT 'no_a1_a3', count(*) FILTER (WHERE a1 = -1 AND a3 = -1)::BIGINT FROM product_catalog
UNION ALL SELECT 'no_a2_a3', count(*) FILTER (WHERE a2 = -1 AND a3 = -1)::BIGINT FROM product_catalog
UNION ALL SELECT 'no_all', count(*) FILTER (WHERE a1 = -1 AND a2 = -1 AND a3 = -1)::BIGINT FROM product_catalog
UNION ALL SELECT 'full_info', count(*) FILTER (WHERE a1 <> -1 AND a2 <> -1 AND a3 <> -1)::BIGINT FROM product_catalog
"""

# DuckDB statement of catalog_coverage.
CATALOG_COVERAGE_SQL = """
SELECT cate, count(*)::BIGINT AS action_rows, count(DISTINCT sku_id)::BIGINT AS distinct_skus,
       count(DISTINCT CASE WHEN sku_id IN (SELECT sku_id FROM product_catalog) THEN sku_id END)::BIGINT AS catalog_skus,
       count(*) FILTER (WHERE sku_id IN (SELECT sku_id FROM product_catalog))::BIGINT AS catalog_rows,
       (count(*) FILTER (WHERE sku_id IN (SELECT sku_id FROM product_catalog)))::DOUBLE / count(*) AS catalog_share
FROM user_actions GROUP BY cate
"""

# DuckDB statement of daily_action_counts.
DAILY_ACTION_COUNTS_SQL = """
SELECT CAST(time AS DATE) AS day, type, count(*)::BIGINT AS actions, count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT sku_id)::BIGINT AS skus, count(model_id)::BIGINT AS with_model
FROM user_actions GROUP BY 1, 2
"""

# DuckDB statement of action_duplicates.
ACTION_DUPLICATES_SQL = """
SELECT user_id, sku_id, time, model_id, type, cate, brand, count(*)::BIGINT AS copies
FROM user_actions GROUP BY ALL HAVING count(*) >= 2
"""

# DuckDB statement of value_frequencies.
VALUE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*)::BIGINT AS rows, "
    f"count(*)::DOUBLE / (SELECT count(*) FROM {t}) AS share FROM {t} GROUP BY {c}"
    for t, cols in (("user_profiles", ("age", "sex", "user_lv_cd")),
                    ("product_catalog", ("a1", "a2", "a3", "cate")),
                    ("review_snapshots", ("comment_num", "has_bad_comment")),
                    ("user_actions", ("type", "cate")))
    for c in cols
)

# DuckDB statement of table_profile over the five stored tables.
TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, count(DISTINCT {c})::BIGINT AS distinct_values FROM {t}"
    for t, cols in (("user_profiles", ("user_id", "age", "sex", "user_lv_cd", "user_reg_tm")),
                    ("product_catalog", ("sku_id", "a1", "a2", "a3", "cate", "brand")),
                    ("review_snapshots", ("dt", "sku_id", "comment_num", "has_bad_comment", "bad_comment_rate")),
                    ("user_actions", ("user_id", "sku_id", "time", "model_id", "type", "cate", "brand")),
                    ("candidate_scores", ("cutoff", "user_id", "sku_id", "score")))
    for c in cols
)
