"""A copy of the action log by day that follows its source files.

Rows are stored under the day of their time and the file they came from. A
refresh reads new and changed files only, so late rows join their day at once
and other days stay as they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from cartcast.functions.timeframe import day_of
from cartcast.sources.tables import ACTION_SCHEMA


def daily_log(actions: DataFrame, path: str) -> DataFrame:
    """Bring the copy at ``path`` up to date with the stored log ``actions`` and return it, with ``day``.

    Repeats are kept, and rows without a time have a null day. Rows of files
    that the log no longer has don't count. A file is noted as copied once all
    its rows are written; after a stop, the next refresh writes it anew.
    """
    spark = actions.sparkSession
    source = actions.metadataColumn("_metadata")
    # Known before any row is read, so files copied earlier aren't opened.
    file = F.hex(F.xxhash64(source["file_path"], source["file_size"], source["file_modification_time"]))
    rows = actions.select(*ACTION_SCHEMA.names, day_of(F.col("time")).alias("day"), file.alias("file"))
    current = {r.file for r in rows.select("file").distinct().collect()}
    try:
        copied = {r.file for r in spark.read.schema("file string").parquet(f"{path}/copied").collect()}
    except AnalysisException:  # no refresh has ended yet
        copied = set()
    new = sorted(current - copied)
    if new or not copied:
        rows.where(F.col("file").isin(new)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "day", "file").parquet(f"{path}/rows")
        spark.createDataFrame([(f,) for f in new], "file string").write.mode("append").parquet(f"{path}/copied")
    schema = StructType([*ACTION_SCHEMA.fields, StructField("day", DateType()), StructField("file", StringType())])
    return spark.read.schema(schema).parquet(f"{path}/rows").where(F.col("file").isin(sorted(current))).drop("file")
