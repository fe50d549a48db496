"""Time-range scans of the action log.

On the day-partitioned stored log the interval is stated on ``day`` as well
as on ``time``, so only the overlapping day folders are listed and read; on a
flat table the ``time`` bounds reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartcast.functions.timeframe import filter_time

SCAN_COLUMNS = ["user_id", "sku_id", "time", "type", "cate", "brand"]


def scan_action_range(actions: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= time < end``, repeats kept, ``model_id`` dropped.

    An empty range or one outside the log gives zero rows with these columns.
    """
    return filter_time(actions, start, end).select(*SCAN_COLUMNS)


def read_action_files(spark, paths, start=None, end=None, transform=None) -> DataFrame:
    """Read raw action CSV files (for example one per month) as one log.

    The files are unioned with repeats kept; ``start``/``end`` restrict the
    rows to a half-open time range and ``transform`` (a DataFrame function)
    is applied to the lazy scan, so its filters still reach the reader.
    ``model_id`` is dropped, as the feature jobs do not use it.
    """
    from cartcast.sources.ingest import read_actions_csv
    paths = [paths] if isinstance(paths, str) else list(paths)
    log = union_action_logs(*[read_actions_csv(spark, p) for p in paths])
    if start is not None and end is not None:
        log = filter_time(log, start, end)
    if transform is not None:
        log = log.transform(transform)
    return log.drop("model_id")


def union_action_logs(*logs: DataFrame) -> DataFrame:
    """Union-all of several logs (for example monthly files), keeping repeats."""
    out = logs[0].select(*logs[0].columns)
    for other in logs[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


# DuckDB statement of scan_action_range over [2016-03-16, 2016-03-31).
SCAN_ACTION_RANGE_SQL = """
SELECT user_id, sku_id, time, type, cate, brand FROM user_actions
WHERE time >= TIMESTAMP '2016-03-16' AND time < TIMESTAMP '2016-03-31'
"""
