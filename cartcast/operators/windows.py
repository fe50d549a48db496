"""Action counts per (user, item, category, brand) in look-back windows.

All windows end at a cut-off at midnight, so a window of ``w`` days is the
days ``cutoff - w .. cutoff - 1``. Counting is therefore done on the calendar
day of each action, which lets the same code read either the raw log or the
stored daily counts.

For many cut-offs the log is not re-read per cut-off: each row meets a small
broadcast table of cut-offs and is kept for every cut-off whose longest window
covers its day (at most ``longest window / step`` of them), then one
aggregation keyed by ``cutoff`` counts all windows at once. Map-side partial
aggregation collapses repeats of hot keys to daily counts before the shuffle.
Daily counts are dealt by pair to as many tasks as their number asks for, so
the memory of a task does not grow with the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.encoding import one_hot_columns
from cartcast.functions.timeframe import between_half_open, day_of, filter_time
from cartcast.settings import ACTION_TYPES, DEFAULT_SETTINGS, KEYS, to_date

#: Daily counts that one task repeats for its cut-offs and adds up, about.
_TASK_ROWS = 250_000

COUNT_COLUMNS = tuple(f"action_{k}" for k in ACTION_TYPES)


def window_column_names(windows=DEFAULT_SETTINGS.windows) -> list[str]:
    """``action_{k}_{w}``: types 1-6 for the first window, then the next."""
    return [f"action_{k}_{w}" for w in windows for k in ACTION_TYPES]


def action_one_hot(actions: DataFrame, start, end) -> DataFrame:
    """Each action in ``[start, end)`` with six 0/1 type indicators, repeats kept."""
    rows = filter_time(actions, start, end)
    return rows.select("user_id", "sku_id", "time", "cate", "brand", *one_hot_columns(F.col("type")))


def daily_events(actions: DataFrame) -> DataFrame:
    """Raw log rows as (keys, day, action_1..action_6) with 0/1 weights.

    A stored daily count table has the same shape, so both feed
    :func:`window_counts`.
    """
    return actions.select(*KEYS, day_of(F.col("time")).alias("day"), *one_hot_columns(F.col("type")))


def daily_pair_counts(actions: DataFrame) -> DataFrame:
    """Rows of each type per (day, user, item, category, brand), repeats counted.

    Summing ``action_k`` over days ``d - w .. d - 1`` gives the window count at
    cut-off ``d``, so any midnight-aligned window can be built from this table.
    """
    return (
        actions.groupBy(day_of(F.col("time")).alias("day"), *KEYS)
        .agg(*[F.count_if(F.col("type") == k).alias(f"action_{k}") for k in ACTION_TYPES])
    )


def _attach_cutoffs(events: DataFrame, cutoffs, lookback_days: int) -> DataFrame:
    """Pair each daily event with every cut-off whose look-back covers its day."""
    dates = sorted({to_date(c) for c in cutoffs})
    if len(dates) == 1:
        c = dates[0]
        return (events.where((F.col("day") >= F.lit(c - dt.timedelta(days=lookback_days)))
                             & (F.col("day") < F.lit(c)))
                .withColumn("cutoff", F.lit(c)))
    covering = F.filter(F.array(*(F.lit(c) for c in dates)), lambda c: (
        F.col("day") >= F.date_sub(c, lookback_days)) & (F.col("day") < c))
    return events.withColumn("cutoff", F.explode(covering))


def window_counts(events: DataFrame, cutoffs, windows=DEFAULT_SETTINGS.windows,
                  keys=KEYS, most_rows: int | None = None) -> DataFrame:
    """Counts of each action type in each window before each cut-off.

    ``events`` has ``keys``, ``day`` and ``action_1..action_6`` (0/1 flags from
    :func:`daily_events` or daily totals from :func:`daily_pair_counts`).
    Candidates are the keys with any event in the longest window. Output:
    ``cutoff``, the keys and ``action_{k}_{w}`` for every type and window.
    For several cut-offs ``events`` are counted first, unless ``most_rows``
    says how many there are at most.
    """
    longest = max(windows)
    dates = sorted({to_date(c) for c in cutoffs})
    lo, hi = dates[0] - dt.timedelta(days=longest), dates[-1]
    bounded = events.where((F.col("day") >= F.lit(lo)) & (F.col("day") < F.lit(hi)))
    if len(dates) > 1:
        n = bounded.count() if most_rows is None else most_rows
        cores = events.sparkSession.sparkContext.defaultParallelism
        bounded = bounded.repartition(max(cores, -(-n // _TASK_ROWS)), *keys)
    paired = _attach_cutoffs(bounded, dates, longest)
    aggs: list[Column] = []
    for w in windows:
        inside = F.col("day") >= F.date_sub(F.col("cutoff"), w)
        for k in ACTION_TYPES:
            weight = F.col(f"action_{k}").cast("long")
            expr = weight if w == longest else F.when(inside, weight).otherwise(F.lit(0))
            aggs.append(F.sum(expr).alias(f"action_{k}_{w}"))
    return paired.groupBy("cutoff", *keys).agg(*aggs)


def log_window_counts(actions: DataFrame, cutoffs, windows=DEFAULT_SETTINGS.windows) -> DataFrame:
    """:func:`window_counts` straight from the raw log.

    The union of all look-back intervals is stated on ``time`` first, so the
    Parquet scan skips everything outside it. For several cut-offs the log is
    reduced to daily counts before its rows are repeated for each of them.
    """
    dates = sorted({to_date(c) for c in cutoffs})
    longest = max(windows)
    rows = filter_time(actions, dates[0] - dt.timedelta(days=longest), dates[-1])
    if len(dates) == 1:
        return window_counts(daily_events(rows), dates, windows)
    return window_counts(daily_pair_counts(rows), dates, windows, most_rows=rows.count())


def pair_action_counts(actions: DataFrame, cutoff, window_days: int) -> DataFrame:
    """Counts of each type per pair in the ``window_days`` days before ``cutoff``."""
    c = to_date(cutoff)
    rows = actions.where(between_half_open(F.col("time"), c - dt.timedelta(days=window_days), c))
    return rows.groupBy(*KEYS).agg(*[F.count_if(F.col("type") == k).alias(f"action_{k}") for k in ACTION_TYPES])


def multi_window_counts(actions: DataFrame, cutoff, windows=DEFAULT_SETTINGS.windows) -> DataFrame:
    """All window counts of every candidate pair at one cut-off."""
    return log_window_counts(actions, [cutoff], windows).drop("cutoff")


# DuckDB statement of multi_window_counts at cut-off 2016-03-31 over a
# registered ``user_actions`` view.
MULTI_WINDOW_COUNTS_SQL = """
SELECT user_id, sku_id, cate, brand,
""" + ",\n".join(
    f"  count(*) FILTER (WHERE type = {k} AND time >= TIMESTAMP '2016-03-31' - INTERVAL {w} DAY)::BIGINT AS action_{k}_{w}"
    for w in (15, 3, 2, 1) for k in ACTION_TYPES
) + """
FROM user_actions
WHERE time >= TIMESTAMP '2016-03-16' AND time < TIMESTAMP '2016-03-31'
GROUP BY user_id, sku_id, cate, brand
"""

# DuckDB statement of daily_pair_counts over the whole log.
DAILY_PAIR_COUNTS_SQL = """
SELECT CAST(time AS DATE) AS day, user_id, sku_id, cate, brand,
""" + ",\n".join(f"  count(*) FILTER (WHERE type = {k})::BIGINT AS action_{k}" for k in ACTION_TYPES) + """
FROM user_actions GROUP BY ALL
"""

# DuckDB statement of pair_action_counts at cut-off 2016-03-31, window 15 days.
PAIR_ACTION_COUNTS_SQL = """
SELECT user_id, sku_id, cate, brand,
""" + ",\n".join(f"  count(*) FILTER (WHERE type = {k})::BIGINT AS action_{k}" for k in ACTION_TYPES) + """
FROM user_actions WHERE time >= TIMESTAMP '2016-03-16' AND time < TIMESTAMP '2016-03-31'
GROUP BY ALL
"""

# DuckDB statement of action_one_hot over [2016-03-16, 2016-03-31).
ACTION_ONE_HOT_SQL = """
SELECT user_id, sku_id, time, cate, brand,
""" + ",\n".join(f"  CASE WHEN type = {k} THEN 1 ELSE 0 END AS action_{k}" for k in ACTION_TYPES) + """
FROM user_actions WHERE time >= TIMESTAMP '2016-03-16' AND time < TIMESTAMP '2016-03-31'
"""

# The twelve cut-offs of a full run: eight training cut-offs from 2016-03-26
# back to 2016-02-20, the three backtest cut-offs and the prediction cut-off.
_ALL_CUTOFFS_VALUES = ", ".join(
    f"(DATE '{d}')" for d in ("2016-03-26", "2016-03-21", "2016-03-16", "2016-03-11", "2016-03-06", "2016-03-01",
                             "2016-02-25", "2016-02-20", "2016-03-31", "2016-04-05", "2016-04-10", "2016-04-16"))

# DuckDB statement of multi_cutoff_window_counts for the twelve cut-offs.
MULTI_CUTOFF_WINDOW_COUNTS_SQL = f"""
WITH c(cutoff) AS (VALUES {_ALL_CUTOFFS_VALUES})
SELECT c.cutoff, a.user_id, a.sku_id, a.cate, a.brand,
""" + ",\n".join(
    f"  count(*) FILTER (WHERE a.type = {k} AND a.time >= c.cutoff - INTERVAL {w} DAY)::BIGINT AS action_{k}_{w}"
    for w in (15, 3, 2, 1) for k in ACTION_TYPES
) + """
FROM user_actions a JOIN c ON a.time >= c.cutoff - INTERVAL 15 DAY AND a.time < c.cutoff
GROUP BY ALL
"""
