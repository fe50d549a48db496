"""Half-open time intervals over the ``time`` column, cut at midnight.

Timestamps carry no time zone (``timestamp_ntz``), so every boundary is built
from a date or naive datetime literal and cannot move with the session zone.
Literal bounds reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartcast.settings import to_date, to_datetime


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal for a date (midnight), a naive datetime or ISO text."""
    moment = to_datetime(value)
    if moment.time() == dt.time(0):
        return F.lit(moment.date()).cast("timestamp_ntz")
    return F.to_timestamp_ntz(F.lit(moment.isoformat(sep=" ")))


def between_half_open(col: Column, start, end) -> Column:
    """``start <= col < end`` with literal bounds (``between`` is closed)."""
    return (col >= ntz(start)) & (col < ntz(end))


def filter_time(df: DataFrame, start, end, time_col: str = "time") -> DataFrame:
    """Rows with ``start <= time < end``.

    When the log is stored partitioned by ``day``, the same interval is also
    stated on ``day`` so that only the overlapping day folders are listed.
    """
    cond = between_half_open(F.col(time_col), start, end)
    if "day" in df.columns:
        first_day = to_datetime(start).date()
        last_day = (to_datetime(end) - dt.timedelta(microseconds=1)).date()
        cond = cond & (F.col("day") >= F.lit(first_day)) & (F.col("day") <= F.lit(last_day))
    return df.where(cond)


def day_of(col: Column) -> Column:
    """Calendar date of a ``timestamp_ntz``."""
    return F.to_date(col)


def cutoff_frame(spark: SparkSession, cutoffs) -> DataFrame:
    """A one-column table of cut-off dates, one row per requested cut-off.

    Its size is the number of cut-offs the caller lists, so it is always safe
    to broadcast.
    """
    rows = sorted({to_date(c) for c in cutoffs})
    schema = T.StructType([T.StructField("cutoff", T.DateType(), False)])
    return spark.createDataFrame([(c,) for c in rows], schema)

