"""Streaming ingest of the action log into a validated, day-partitioned copy.

Valid rows and quarantined rows go to two file sinks, each with its own
checkpoint. The file sink commits each micro-batch in its metadata log, so
after a stop the stream resumes from the recorded progress and readers see
every row exactly once. Nothing is dropped for lateness: a row is written to
the day of its own time whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartcast.sources.ingest import read_action_log, validate_actions
from cartcast.streaming.source import read_action_stream


def stream_action_ingest(spark: SparkSession, source_path: str, table_path: str, quarantine_path: str,
                         checkpoint_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every available log file, then stop; return the stored valid rows."""
    valid, bad = validate_actions(read_action_stream(spark, source_path, max_files_per_trigger))
    root = checkpoint_root.rstrip("/")
    q1 = (valid.writeStream.format("parquet").partitionBy("day").option("checkpointLocation", f"{root}/valid")
          .trigger(availableNow=True).start(table_path))
    q2 = (bad.writeStream.format("parquet").option("checkpointLocation", f"{root}/quarantine")
          .trigger(availableNow=True).start(quarantine_path))
    q1.awaitTermination()
    q2.awaitTermination()
    return read_action_log(spark, table_path)
