"""Log aggregates kept up to date batch by batch or from a stream.

Daily pair counts and per-user totals are stored as one small table per batch
and added up when read (:mod:`cartcast.streaming.merge`): a late row adds to
the day of its time, however late it arrives, a batch replayed after a failure
changes nothing, and no streaming state grows with the number of days or users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.encoding import type_indicator
from cartcast.operators.windows import COUNT_COLUMNS, daily_pair_counts
from cartcast.settings import ACTION_TYPES, KEYS
from cartcast.streaming.source import read_action_stream
from cartcast.streaming.merge import add_batch, compact, merged_batches, read_merged

TOTAL_COLUMNS = [f"n{k}" for k in ACTION_TYPES]
#: How the stored tables are read and added up.
PAIR_TABLE = {
    "schema": "day date, user_id bigint, sku_id bigint, cate int, brand int, " + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS),
    "keys": ["day", *KEYS]}
USER_TABLE = {
    "schema": "user_id bigint, " + ", ".join(f"{c} bigint" for c in TOTAL_COLUMNS) + ", first_time timestamp_ntz, last_time timestamp_ntz",
    "keys": ["user_id"], "mins": ["first_time"], "maxs": ["last_time"]}
#: Micro-batches of a stream after which its table is compacted.
COMPACT_EVERY = 100


def merge_daily_pair_counts(rows: DataFrame, table_path: str, batch_id: str) -> bool:
    """Add a batch of log rows to the stored daily per-pair counts; False if it was added before."""
    return add_batch(daily_pair_counts(rows), table_path, batch_id)


def read_daily_pair_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return read_merged(spark, table_path, **PAIR_TABLE)


def user_totals(rows: DataFrame) -> DataFrame:
    """Per user: rows of each type and the first and last action time."""
    return rows.groupBy("user_id").agg(
        *[F.sum(type_indicator(F.col("type"), k)).cast("long").alias(f"n{k}") for k in ACTION_TYPES],
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
    )


def merge_user_totals(rows: DataFrame, table_path: str, batch_id: str) -> bool:
    """Add a batch of log rows to the stored per-user totals; False if it was added before."""
    return add_batch(user_totals(rows), table_path, batch_id)


def read_user_totals(spark: SparkSession, table_path: str) -> DataFrame:
    return read_merged(spark, table_path, **USER_TABLE)


def _run_stream(spark: SparkSession, source_path: str, table_path: str, checkpoint: str, merge, table: dict,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Add every available log file to the table, then stop.

    Micro-batches are numbered by the checkpoint, so a table that another
    checkpoint has filled is refused: its numbers would be taken for done.
    """
    progress = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/metadata")
    started = progress.getFileSystem(spark._jsc.hadoopConfiguration()).exists(progress)
    if not started and merged_batches(spark, table_path):
        raise ValueError(f"{table_path} already holds batches; continue with their checkpoint or name a new table")

    def handle(rows: DataFrame, epoch: int) -> None:
        merge(rows, table_path, f"epoch-{epoch}")
        if epoch % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(spark, table_path, **table)

    stream = read_action_stream(spark, source_path, max_files_per_trigger)
    stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
    return read_merged(spark, table_path, **table)


def stream_daily_pair_counts(spark: SparkSession, source_path: str, table_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold every available log file into the daily pair counts, then stop."""
    return _run_stream(spark, source_path, table_path, checkpoint, merge_daily_pair_counts, PAIR_TABLE, max_files_per_trigger)


def stream_user_totals(spark: SparkSession, source_path: str, table_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold every available log file into per-user totals and first/last times, then stop."""
    return _run_stream(spark, source_path, table_path, checkpoint, merge_user_totals, USER_TABLE, max_files_per_trigger)


# DuckDB statement of the per-user totals over the whole log.
USER_ACTION_TOTALS_SQL = """
SELECT user_id,
""" + ",\n".join(f"  count(*) FILTER (WHERE type = {k})::BIGINT AS n{k}" for k in ACTION_TYPES) + """,
  min(time) AS first_time, max(time) AS last_time
FROM user_actions GROUP BY user_id
"""
