"""Stored results: predictions and features partitioned by cut-off, and the submission CSV.

Tables partitioned by ``cutoff`` are written with dynamic partition
overwrite: writing a cut-off replaces only that cut-off's folder, so reruns
and restarts converge on the same table and other cut-offs stay untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.settings import to_date


def write_by_cutoff(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the cut-off partitions present in ``df`` and keep all others."""
    (df.write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("cutoff").save(path))


def read_by_cutoff(spark: SparkSession, path: str, cutoffs=None, fmt: str = "parquet") -> DataFrame:
    df = spark.read.format(fmt).load(path)
    if cutoffs is not None:
        df = df.where(F.col("cutoff").isin([to_date(c) for c in cutoffs]))
    return df


PREDICTION_COLUMNS = ["cutoff", "user_id", "sku_id", "score", "decision"]


def store_predictions(picks: DataFrame, path: str, cutoffs) -> DataFrame:
    """Store each cut-off's per-user pick and decision; return the stored rows of ``cutoffs``.

    ``picks`` may have no rows for some or all of the cut-offs. A row without a
    user marks every stored cut-off, so that one without picks also replaces
    what an earlier run stored for it; readers leave these rows out.
    """
    dates = sorted({to_date(c) for c in cutoffs})
    rows = picks.select(*PREDICTION_COLUMNS).where(F.col("cutoff").isin(dates))
    marks = picks.sparkSession.createDataFrame([(c,) for c in dates], "cutoff date")
    write_by_cutoff(rows.unionByName(marks, allowMissingColumns=True), path)
    return read_predictions(picks.sparkSession, path, dates)


def read_predictions(spark: SparkSession, path: str, cutoffs) -> DataFrame:
    """The stored picks and decisions of some cut-offs."""
    stored = spark.read.schema("cutoff date, user_id bigint, sku_id bigint, score double, decision int").parquet(path)
    wanted = F.col("cutoff").isin([to_date(c) for c in cutoffs]) & F.col("user_id").isNotNull()
    return stored.where(wanted).select(*PREDICTION_COLUMNS)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has ended."""
    fs, marker = _hadoop_fs(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker)


def write_submission(picks: DataFrame, folder: str, single_file: bool = False,
                     now: dt.datetime | None = None) -> tuple[str, DataFrame]:
    """Write picks as CSV with header ``user_id,sku_id``, ordered by user; return (path, rows).

    The file name carries its creation time, ``submission_<Y-m-d_H-M-S>``.
    With ``single_file`` the sorted rows are coalesced into one CSV file (picks
    are one row per likely buyer); otherwise Spark writes ordered part files.
    """
    rows = picks.select(F.col("user_id").cast("long"), F.col("sku_id").cast("long"))
    rows = rows.coalesce(1).sortWithinPartitions("user_id") if single_file else rows.orderBy("user_id")
    spark = picks.sparkSession
    staging = f"{folder.rstrip('/')}/_writing_{uuid.uuid4().hex}"
    rows.write.option("header", True).csv(staging)
    fs, source = _hadoop_fs(spark, staging)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if single_file:
        source = next(s.getPath() for s in fs.listStatus(source) if s.getPath().getName().startswith("part-"))
    moment = now or dt.datetime.now()
    while True:
        # A name that an earlier submission has is never reused: the next second is.
        written = f"{folder.rstrip('/')}/submission_{moment:%Y-%m-%d_%H-%M-%S}" + (".csv" if single_file else "")
        if not fs.exists(jvm_path(written)):
            if not fs.rename(source, jvm_path(written)):
                raise OSError(f"could not move the submission to {written}; its rows are in {staging}")
            break
        moment += dt.timedelta(seconds=1)
    if single_file:
        fs.delete(jvm_path(staging), True)
    back = spark.read.option("header", True).schema("user_id long, sku_id long").csv(written)
    return written, back
