"""Review snapshots: the state as of a cut-off and the snapshot calendar.

One snapshot day serves all items at a cut-off: the latest day strictly
before it. Items missing on that day get no review state, even when an older
snapshot holds them.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.timeframe import cutoff_frame
from cartcast.settings import DEFAULT_SETTINGS, cutoff_series, to_date

REVIEW_COLUMNS = ("comment_num", "has_bad_comment", "bad_comment_rate")


def snapshot_days(reviews: DataFrame) -> DataFrame:
    return reviews.select("dt").where(F.col("dt").isNotNull()).distinct()


def snapshot_for_cutoffs(reviews: DataFrame, cutoffs) -> DataFrame:
    """(cutoff, snapshot_dt): the latest snapshot day before each cut-off, null if none."""
    spark = reviews.sparkSession
    # The cut-off table is the broadcast side: its size is the number of cut-offs.
    cut = F.broadcast(cutoff_frame(spark, cutoffs))
    days = snapshot_days(reviews)
    latest = days.join(cut, days["dt"] < cut["cutoff"], "inner").groupBy("cutoff") \
        .agg(F.max("dt").alias("snapshot_dt"))
    # Cut-offs with no earlier snapshot keep a row with a null day.
    return cutoff_frame(spark, cutoffs).join(F.broadcast(latest), "cutoff", "left")


def reviews_as_of(reviews: DataFrame, cutoffs) -> DataFrame:
    """(cutoff, sku_id, review state, snapshot_dt) from each cut-off's snapshot day.

    Exact repeats of a (day, item) row count once.
    """
    # One row per cut-off.
    chosen = F.broadcast(snapshot_for_cutoffs(reviews, cutoffs).where(F.col("snapshot_dt").isNotNull()))
    rows = reviews.join(chosen, reviews["dt"] == chosen["snapshot_dt"], "inner")
    return rows.groupBy("cutoff", "sku_id").agg(
        *[F.max(c).alias(c) for c in REVIEW_COLUMNS], F.max("snapshot_dt").alias("snapshot_dt"))


def cutoff_calendar(reviews: DataFrame, end, count: int, settings=DEFAULT_SETTINGS) -> DataFrame:
    """The cut-offs of a multi-cut-off run with their windows, horizon and snapshot day."""
    dates = cutoff_series(end, count, settings.step_days)
    index = reviews.sparkSession.createDataFrame([(i, c) for i, c in enumerate(dates)], "i int, cutoff date")
    snaps = snapshot_for_cutoffs(reviews, dates)
    return (index.join(F.broadcast(snaps), "cutoff", "left")
            .select("i", "cutoff",
                    F.lit(to_date(settings.history_start)).alias("history_start"),
                    F.date_sub("cutoff", settings.longest_window).alias("window_start"),
                    F.date_add("cutoff", settings.horizon_days).alias("horizon_end"),
                    "snapshot_dt"))


def snapshots_per_item(reviews: DataFrame) -> DataFrame:
    """Items per number of distinct snapshot days, with their first-day range."""
    per_item = reviews.groupBy("sku_id").agg(
        F.count_distinct("dt").alias("n"), F.min("dt").alias("first_dt"))
    return per_item.groupBy(F.col("n").alias("n_snapshots")).agg(
        F.count(F.lit(1)).alias("items"), F.min("first_dt").alias("first_dt_min"),
        F.max("first_dt").alias("first_dt_max"))


# DuckDB statement of reviews_as_of at cut-off 2016-03-31.
REVIEWS_AS_OF_SQL = """
WITH s AS (SELECT max(dt) AS sdt FROM review_snapshots WHERE dt < DATE '2016-03-31')
SELECT sku_id, max(comment_num) AS comment_num, max(has_bad_comment) AS has_bad_comment,
       max(bad_comment_rate) AS bad_comment_rate, max(dt) AS snapshot_dt
FROM review_snapshots, s WHERE dt = s.sdt GROUP BY sku_id
"""

# DuckDB statement of snapshots_per_item.
SNAPSHOTS_PER_ITEM_SQL = """
WITH per_item AS (
  SELECT sku_id, count(DISTINCT dt) AS n, min(dt) AS first_dt FROM review_snapshots GROUP BY sku_id
)
SELECT n::BIGINT AS n_snapshots, count(*)::BIGINT AS items, min(first_dt) AS first_dt_min, max(first_dt) AS first_dt_max
FROM per_item GROUP BY n
"""

# DuckDB statement of cutoff_calendar for 2016-03-26 and seven earlier cut-offs.
CUTOFF_CALENDAR_SQL = """
WITH c AS (
  SELECT i::INT AS i, (DATE '2016-03-26' - INTERVAL (5 * i) DAY)::DATE AS cutoff FROM range(8) t(i)
)
SELECT i, cutoff, DATE '2016-02-01' AS history_start, (cutoff - INTERVAL 15 DAY)::DATE AS window_start,
       (cutoff + INTERVAL 5 DAY)::DATE AS horizon_end,
       (SELECT max(dt) FROM review_snapshots r WHERE r.dt < c.cutoff) AS snapshot_dt
FROM c
"""
