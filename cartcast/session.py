"""Session helpers: a shared work folder and a tuned local session for tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "cartcast.work.dir"


def work_dir(spark: SparkSession) -> str:
    """Root for tables this library writes when the caller names none.

    Uses ``cartcast.work.dir`` when set, else a folder under the cluster's
    shared ``spark.checkpoint.dir`` (see :func:`ensure_checkpoint_dir`).
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return checkpoint.rstrip("/") + "/cartcast"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a
    local session without one gets a fresh temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="cartcast-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def local_session(app: str = "cartcast", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings this library is tested under."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", os.environ.get("CARTCAST_DRIVER_MEMORY", "8g"))
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: Folders written by :func:`materialize` in this process and not yet removed.
_written: set[str] = set()


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, but computes the input once and
    lets later readers prune columns and push filters into the scan. Each
    call writes a new folder, so concurrent runs never share one. Pass the
    result to :func:`discard` once nothing reads it any more, or call
    :func:`discard_all` when a run ends.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/cartcast-{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    _written.add(path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored._materialized_at = path
    return stored


def _delete(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def discard(*frames) -> None:
    """Delete the folders that :func:`materialize` wrote for these DataFrames."""
    for df in frames:
        path = getattr(df, "_materialized_at", None)
        if path in _written:
            _written.discard(path)
            _delete(df.sparkSession, path)


def discard_all(spark: SparkSession) -> None:
    """Delete every folder that :func:`materialize` wrote in this process.

    Results that have not been written or collected yet may still read them.
    """
    while _written:
        _delete(spark, _written.pop())
