"""Aggregates kept up to date by adding batches, each exactly once.

Every batch is written to a folder of its own, named by its id, and readers
add up all batches: sums add, minimums and maximums combine. No batch touches
another's files, so batches may come in any order and at the same time, and a
stopped one only leaves a folder without its success marker, which readers
skip and a rerun replaces.

:func:`compact` writes the total of all batches as a new version that lists
the batch ids it holds; readers add only later batches to it. The folders of
listed batches are no longer read and may be deleted by the table's owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _complete(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> list[str]:
    """Names of the folders in ``folder`` whose write has ended."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    ended = fs.globStatus(path(f"{folder}/*/{marker}")) or []
    depth = marker.count("/") + 1
    return sorted(status.getPath().toString().split("/")[-depth - 1] for status in ended)


def _version(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the latest complete version."""
    found = _complete(spark, f"{table_path}/versions", "batches/_SUCCESS")
    return f"{table_path}/versions/{found[-1]}" if found else None


def _held(spark: SparkSession, version: str | None) -> set[str]:
    return {r.batch_id for r in spark.read.parquet(f"{version}/batches").collect()} if version else set()


def merged_batches(spark: SparkSession, table_path: str) -> set[str]:
    """Ids of all batches that count in the table."""
    return set(_complete(spark, f"{table_path}/batches")) | _held(spark, _version(spark, table_path))


def add_batch(batch: DataFrame, table_path: str, batch_id: str) -> bool:
    """Add one aggregated batch; return False when a batch of that id was added before."""
    if not batch_id.replace("-", "").replace("_", "").isalnum():
        raise ValueError(f"batch ids are letters, digits, '-' and '_': {batch_id!r}")
    if batch_id in merged_batches(batch.sparkSession, table_path):
        return False
    batch.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{table_path}/batches/{batch_id}")
    return True


def read_merged(spark: SparkSession, table_path: str, schema: str, keys: list[str], mins=(), maxs=()) -> DataFrame:
    """One row per key over all batches; columns other than ``keys``, ``mins`` and ``maxs`` are sums.

    A table without batches has no rows.
    """
    version = _version(spark, table_path)
    paths = [f"{table_path}/batches/{b}" for b in sorted(set(_complete(spark, f"{table_path}/batches")) - _held(spark, version))]
    paths += [f"{version}/rows"] if version else []
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    how = {**dict.fromkeys(mins, F.min), **dict.fromkeys(maxs, F.max)}
    return rows.groupBy(*keys).agg(*(how.get(c, F.sum)(c).alias(c) for c in rows.columns if c not in keys))


def compact(spark: SparkSession, table_path: str, schema: str, keys: list[str], mins=(), maxs=()) -> None:
    """Write the total of all batches as the table's next version, in order of its keys."""
    held, last = merged_batches(spark, table_path), _version(spark, table_path)
    version = f"{table_path}/versions/{int(last.split('/')[-1]) + 1 if last else 0:09d}"
    rows = read_merged(spark, table_path, schema, keys, mins, maxs)
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(f"{version}/rows")
    # The list comes last: a version without it doesn't count.
    spark.createDataFrame([(b,) for b in sorted(held)], "batch_id string").write.mode("overwrite").parquet(f"{version}/batches")
