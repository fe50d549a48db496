"""A streaming reader of the action log from a folder or a single Parquet file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartcast.sources.tables import ACTION_SCHEMA


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_action_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream new Parquet files of the log with the fixed action schema.

    A folder is watched for new files; a single file is read by watching its
    folder for that one name.
    """
    reader = spark.readStream.schema(ACTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source_path.rstrip("/")
    if _is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
