"""The point-in-time feature table: keys, optional label and 45 features.

For each cut-off ``d`` the candidates are the (user, item, category, brand)
keys with any action in the longest window before ``d``. Each gets:

* ``cate`` and ``brand`` as plain numbers;
* 24 counts ``action_{k}_{w}``, types 1-6 in the 15, 3, 2 and 1 days before d;
* five user and five item conversion ratios over all history before d;
* the user's age, sex and level codes (-1, -1, 1 without a profile row);
* the item's catalogue attributes a1, a2, a3 (-1 unless the catalogue row
  matches on item, category and brand);
* the review state of the latest snapshot before d (0 when absent).

The label is 1 when the pair was ordered in ``[d, d + horizon)``. Every
boundary is at midnight, so all counts are sums over daily per-pair counts:
the log is scanned once and reduced to that table, and the window counts,
labels and user and item totals all aggregate it. The joins come after the
aggregations, in an order that lets adaptive execution broadcast the small
sides (profiles, catalogue, review state, labels) at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.timeframe import filter_time
from cartcast.operators.dimensions import product_attributes, user_features
from cartcast.operators.labels import event_labels, label_value
from cartcast.operators.ratios import conversion_ratios, event_totals_for_keys, materialized
from cartcast.operators.reviews import REVIEW_COLUMNS, reviews_as_of
from cartcast.operators.sampling import stratified_half_sample
from cartcast.operators.windows import daily_pair_counts, window_column_names, window_counts
from cartcast.session import materialize
from cartcast.settings import ACTION_TYPES, DEFAULT_SETTINGS, KEYS, RATIO_TYPES, to_date

USER_RATIO_COLUMNS = [f"user_{k}_ratio" for k in RATIO_TYPES]
PRODUCT_RATIO_COLUMNS = [f"product_{k}_ratio" for k in RATIO_TYPES]
PROFILE_COLUMNS = ["age", "sex", "user_lv_cd", "a1", "a2", "a3", *REVIEW_COLUMNS]


def feature_names(windows=DEFAULT_SETTINGS.windows) -> list[str]:
    """The 45 model inputs in the order the model reads them."""
    return ["cate", "brand", *window_column_names(windows), *USER_RATIO_COLUMNS,
            *PRODUCT_RATIO_COLUMNS, *PROFILE_COLUMNS]


def output_columns(labelled: bool, with_cutoff: bool, windows=DEFAULT_SETTINGS.windows) -> list[str]:
    cols = ["cutoff"] if with_cutoff else []
    cols += [*KEYS, *window_column_names(windows)]
    if labelled:
        cols.append("label")
    return cols + USER_RATIO_COLUMNS + PRODUCT_RATIO_COLUMNS + PROFILE_COLUMNS


def daily_counts_for(actions: DataFrame, cutoffs, settings=DEFAULT_SETTINGS, labelled: bool = True) -> DataFrame:
    """Daily per-pair counts covering every interval a feature build reads, checkpointed.

    One scan of the log, reduced by an aggregation, replaces four scans
    (window counts, labels, user and item totals). The result is written
    once under the cluster's checkpoint folder so the four consumers read it
    instead of recomputing it, and its lineage no longer reaches the log.
    """
    dates = sorted({to_date(c) for c in cutoffs})
    first = min(to_date(settings.history_start), dates[0] - dt.timedelta(days=settings.longest_window))
    last = dates[-1] + dt.timedelta(days=settings.horizon_days if labelled else 0)
    daily = daily_pair_counts(filter_time(actions, first, last))
    # Sorting each task's rows by day gives every Parquet row group a narrow
    # day range, so the window and label reads skip most of them.
    return materialize(daily.sortWithinPartitions("day"), "daily-pair-counts")


def feature_table(actions: DataFrame, users: DataFrame, products: DataFrame, reviews: DataFrame,
                  cutoffs, settings=DEFAULT_SETTINGS, labelled: bool = True,
                  target_only: bool = False, daily: DataFrame | None = None, half: int | None = None) -> DataFrame:
    """Feature rows for every cut-off in ``cutoffs``, keyed by ``cutoff`` and the four keys.

    ``daily`` is a stored daily per-pair count table (as kept by the upsert or
    streaming jobs); without it one is derived from ``actions``. Labels need
    the days up to the last cut-off plus the horizon. ``target_only`` keeps
    the target category's candidates; ratios and their medians still cover
    every category and user. With ``half`` (0 or 1) only every second row of
    each cut-off and label stays, chosen before the attributes are joined.
    """
    dates = sorted({to_date(c) for c in cutoffs})
    if daily is None:
        daily = daily_counts_for(actions, dates, settings, labelled)
    counts = window_counts(daily, dates, settings.windows)
    if target_only:
        # A predicate on a grouping key: Catalyst moves it below the aggregation.
        counts = counts.where(F.col("cate") == settings.target_cate)
    rows = counts
    if labelled:
        labels = event_labels(daily, dates, settings.horizon_days).select("cutoff", "user_id", "sku_id", "orders")
        rows = rows.join(labels, ["cutoff", "user_id", "sku_id"], "left") \
            .withColumn("label", label_value(F.coalesce(F.col("orders"), F.lit(0)), settings.label_mode)) \
            .drop("orders")
    if half is not None:
        rows = stratified_half_sample(rows, half)
    # User and item totals come from one aggregation of the daily table,
    # written once and read back per entity kind.
    both = materialized(event_totals_for_keys(daily, ["user_id", "sku_id"], dates, settings.history_start))

    def totals_of(key: str) -> DataFrame:
        return both.where(F.col("entity") == key).select("cutoff", F.col("id").alias(key),
                                                          *[f"n{k}" for k in ACTION_TYPES])

    user_ratios = conversion_ratios(totals_of("user_id"), "user_id", "user", dates, written=True)
    item_ratios = conversion_ratios(totals_of("sku_id"), "sku_id", "product", dates, written=True)
    profile = user_features(users, settings)
    catalog = product_attributes(products).select(
        "sku_id", "a1", "a2", "a3", F.col("cate").alias("_cat_cate"), F.col("brand").alias("_cat_brand"))
    review_state = reviews_as_of(reviews, dates).drop("snapshot_dt")

    if dates[0] - dt.timedelta(days=settings.longest_window) >= to_date(settings.history_start):
        # Every candidate has an event inside the ratio history, hence a
        # ratio row: the user and item attributes join their ratio tables
        # first (small sides), and the candidates take one join per side.
        user_side = user_ratios.join(profile, "user_id", "left")
        item_side = (item_ratios.join(catalog, "sku_id", "left")
                     .join(review_state, ["cutoff", "sku_id"], "left"))
        rows = (rows.join(user_side, ["cutoff", "user_id"], "left")
                .join(item_side, ["cutoff", "sku_id"], "left"))
    else:
        rows = (rows.join(user_ratios, ["cutoff", "user_id"], "left")
                .join(profile, "user_id", "left")
                .join(item_ratios, ["cutoff", "sku_id"], "left")
                .join(catalog, "sku_id", "left")
                .join(review_state, ["cutoff", "sku_id"], "left"))

    matched = (F.col("_cat_cate") == F.col("cate")) & (F.col("_cat_brand") == F.col("brand"))
    age_fill, sex_fill, level_fill = settings.missing_user_fill
    filled = {
        **{c: F.coalesce(F.col(c), F.lit(0.0)) for c in USER_RATIO_COLUMNS + PRODUCT_RATIO_COLUMNS},
        "age": F.coalesce(F.col("age"), F.lit(age_fill)).cast("int"),
        "sex": F.coalesce(F.col("sex"), F.lit(sex_fill)).cast("int"),
        "user_lv_cd": F.coalesce(F.col("user_lv_cd"), F.lit(level_fill)).cast("int"),
        **{a: F.when(matched, F.col(a)).otherwise(F.lit(-1)).cast("int") for a in ("a1", "a2", "a3")},
        "comment_num": F.coalesce(F.col("comment_num"), F.lit(0)).cast("int"),
        "has_bad_comment": F.coalesce(F.col("has_bad_comment"), F.lit(0)).cast("int"),
        "bad_comment_rate": F.coalesce(F.col("bad_comment_rate"), F.lit(0.0)).cast("double"),
    }
    cols = output_columns(labelled, True, settings.windows)
    return rows.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in cols])


def training_features(actions, users, products, reviews, cutoff, settings=DEFAULT_SETTINGS) -> DataFrame:
    """Labelled features of every candidate at one cut-off, all categories."""
    return feature_table(actions, users, products, reviews, [cutoff], settings).drop("cutoff")


def scoring_features(actions, users, products, reviews, cutoff, settings=DEFAULT_SETTINGS) -> DataFrame:
    """Unlabelled features of the target category's candidates at one cut-off.

    Nothing at or after the cut-off is read.
    """
    return feature_table(actions, users, products, reviews, [cutoff], settings,
                         labelled=False, target_only=True).drop("cutoff")


def feature_table_sql(cutoff: str, labelled: bool = True, target_only: bool = False) -> str:
    """DuckDB statement of the feature table at one cut-off over registered input views.

    It restates the definition independently: four filtered counts, the
    ratio rules with DuckDB's exact median, and left joins with the fills.
    """
    d = f"TIMESTAMP '{cutoff}'"
    counts = ",\n".join(
        f"    count(*) FILTER (WHERE type = {k} AND time >= {d} - INTERVAL {w} DAY)::BIGINT AS action_{k}_{w}"
        for w in (15, 3, 2, 1) for k in (1, 2, 3, 4, 5, 6))

    def ratio_ctes(key: str, prefix: str) -> str:
        totals = ",\n".join(f"    count(*) FILTER (WHERE type = {k}) AS n{k}" for k in (1, 2, 3, 4, 5, 6))
        meds = ",\n".join(f"    median(CASE WHEN n4 > 0 AND n{k} > 0 THEN n4::DOUBLE / n{k} END) AS m{k}"
                          for k in RATIO_TYPES)
        vals = ",\n".join(
            f"    CASE WHEN n{k} > 0 THEN n4::DOUBLE / n{k} WHEN n4 = 0 THEN 0.0 ELSE coalesce(m{k}, 0.0) END "
            f"AS {prefix}_{k}_ratio" for k in RATIO_TYPES)
        return (f"{prefix}_t AS (\n  SELECT {key},\n{totals}\n  FROM user_actions\n"
                f"  WHERE time >= TIMESTAMP '2016-02-01' AND time < {d} GROUP BY {key}\n),\n"
                f"{prefix}_m AS (\n  SELECT\n{meds}\n  FROM {prefix}_t\n),\n"
                f"{prefix}_r AS (\n  SELECT {key},\n{vals}\n  FROM {prefix}_t, {prefix}_m\n)")

    label_cte = (f"lab AS (\n  SELECT user_id, sku_id, count(*) AS orders FROM user_actions\n"
                 f"  WHERE type = 4 AND time >= {d} AND time < {d} + INTERVAL 5 DAY GROUP BY user_id, sku_id\n),\n"
                 if labelled else "")
    window_cols = ", ".join(f"c.action_{k}_{w}" for w in (15, 3, 2, 1) for k in (1, 2, 3, 4, 5, 6))
    ratio_cols = ", ".join([f"coalesce(ur.user_{k}_ratio, 0.0) AS user_{k}_ratio" for k in RATIO_TYPES]
                           + [f"coalesce(pr.product_{k}_ratio, 0.0) AS product_{k}_ratio" for k in RATIO_TYPES])
    label_col = "CASE WHEN coalesce(lab.orders, 0) >= 1 THEN 1 ELSE 0 END AS label, " if labelled else ""
    label_join = "LEFT JOIN lab ON lab.user_id = c.user_id AND lab.sku_id = c.sku_id\n" if labelled else ""
    where = "WHERE c.cate = 8\n" if target_only else ""
    return f"""
WITH cand AS (
  SELECT user_id, sku_id, cate, brand,
{counts}
  FROM user_actions
  WHERE time >= {d} - INTERVAL 15 DAY AND time < {d}
  GROUP BY user_id, sku_id, cate, brand
),
{label_cte}{ratio_ctes('user_id', 'user')},
{ratio_ctes('sku_id', 'product')},
uf AS (
  SELECT user_id,
    CASE age WHEN '-1' THEN -1 WHEN '15岁以下' THEN 0 WHEN '16-25岁' THEN 1 WHEN '26-35岁' THEN 2
             WHEN '36-45岁' THEN 3 WHEN '46-55岁' THEN 4 WHEN '56岁以上' THEN 5 ELSE -1 END AS age,
    CASE sex WHEN 0 THEN -1 WHEN 1 THEN 0 WHEN 2 THEN 1 ELSE -1 END AS sex,
    coalesce(user_lv_cd, -1) AS user_lv_cd
  FROM user_profiles
),
rv AS (
  SELECT sku_id, max(comment_num) AS comment_num, max(has_bad_comment) AS has_bad_comment,
         max(bad_comment_rate) AS bad_comment_rate
  FROM review_snapshots
  WHERE dt = (SELECT max(dt) FROM review_snapshots WHERE dt < DATE '{cutoff}')
  GROUP BY sku_id
)
SELECT c.user_id, c.sku_id, c.cate, c.brand, {window_cols}, {label_col}{ratio_cols},
  coalesce(uf.age, -1) AS age, coalesce(uf.sex, -1) AS sex, coalesce(uf.user_lv_cd, 1) AS user_lv_cd,
  coalesce(p.a1, -1) AS a1, coalesce(p.a2, -1) AS a2, coalesce(p.a3, -1) AS a3,
  coalesce(rv.comment_num, 0) AS comment_num, coalesce(rv.has_bad_comment, 0) AS has_bad_comment,
  coalesce(rv.bad_comment_rate, 0.0) AS bad_comment_rate
FROM cand c
{label_join}LEFT JOIN user_r ur ON ur.user_id = c.user_id
LEFT JOIN uf ON uf.user_id = c.user_id
LEFT JOIN product_r pr ON pr.sku_id = c.sku_id
LEFT JOIN product_catalog p ON p.sku_id = c.sku_id AND p.cate = c.cate AND p.brand = c.brand
LEFT JOIN rv ON rv.sku_id = c.sku_id
{where}"""


# DuckDB statements of the labelled table at 2016-03-26 and the unlabelled
# category-8 table at 2016-04-16.
TRAINING_FEATURES_SQL = feature_table_sql("2016-03-26")
SCORING_FEATURES_SQL = feature_table_sql("2016-04-16", labelled=False, target_only=True)

# DuckDB statement of the even half sample of the labelled table at 2016-03-26.
STRATIFIED_HALF_SAMPLE_SQL = f"""
WITH f AS ({TRAINING_FEATURES_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY user_id, sku_id, cate, brand) - 1 AS pos FROM f)
SELECT * EXCLUDE (pos) FROM n WHERE pos % 2 = 0
"""

# DuckDB statement of the unlabelled category-8 tables at the three backtest
# cut-offs, each with its cut-off column.
MULTI_CUTOFF_SCORING_FEATURES_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{c}' AS cutoff, * FROM ({feature_table_sql(c, labelled=False, target_only=True)})"
    for c in ("2016-03-31", "2016-04-05", "2016-04-10"))
