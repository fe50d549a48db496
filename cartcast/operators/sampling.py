"""Ordered half samples and a repeatable train/validation split.

The half sample keeps every second row of each (cut-off, label) group in the
order of the four keys. A window over each group would put nearly a whole
cut-off into one task, so positions are computed in a distributed way:

1. range-partition the rows by (group, order keys) and sort each partition;
2. number rows inside each partition and count each group per partition
   (one row per partition and group, small enough to broadcast);
3. add to each row the rows of its group in earlier partitions, a running
   sum over that small table.

Range partitioning splits even a single hot user across tasks. The numbered
rows are checkpointed to the cluster's checkpoint folder so the statistics and
the rows come from one materialised partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.session import materialize
from cartcast.settings import DEFAULT_SETTINGS, KEYS


def ordered_positions(df: DataFrame, group_cols: list[str], order_cols: list[str],
                      partitions: int | None = None, position_col: str = "position") -> DataFrame:
    """Add the 0-based position of each row within its group, in ``order_cols`` order.

    ``order_cols`` must identify a row within its group for positions to be
    repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*group_cols, *order_cols]
    numbered = (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
                .withColumn("_pid", F.spark_partition_id())
                # The id holds the partition in its upper bits and the row's
                # place within the sorted partition in its lower 33 bits.
                .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)))
    numbered = materialize(numbered, "positions")
    per_part = numbered.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    # One row per (partition, group): a window per group spans at most the
    # partition count, and each row learns how many rows of its group lie
    # in earlier partitions.
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", *group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    stats = per_part.join(offsets, ["_pid", *group_cols], "inner").select("_pid", *group_cols, "_offset", "_first")
    keyed = numbered.join(F.broadcast(stats), ["_pid", *group_cols], "inner")
    return keyed.withColumn(position_col, F.col("_offset") + F.col("_idx") - F.col("_first")) \
        .drop("_pid", "_idx", "_offset", "_first")


def stratified_half_sample(features: DataFrame, offset: int = 0, by=("cutoff",)) -> DataFrame:
    """Every second row of each label class (per cut-off), from position ``offset``.

    Rows are ordered by user, item, category and brand. The halves with
    offsets 0 and 1 are disjoint and together hold every row. Unlabelled
    input is rejected.
    """
    if "label" not in features.columns:
        raise ValueError("the half sample needs labelled rows")
    if offset not in (0, 1):
        raise ValueError("offset must be 0 or 1")
    group = [c for c in by if c in features.columns] + ["label"]
    positioned = ordered_positions(features, group, list(KEYS))
    return positioned.where((F.col("position") % 2) == offset).drop("position").select(*features.columns)


def assign_split(rows: DataFrame, keys: list[str], seed: int = DEFAULT_SETTINGS.split_seed,
                 validation_share: float = DEFAULT_SETTINGS.validation_share) -> DataFrame:
    """Add ``split``: 'validation' for about ``validation_share`` of rows, else 'train'.

    The choice is a hash of the seed and the row's keys, so it survives
    reruns, repartitioning and lost executors; it is not stratified.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(10000))
    return rows.withColumn("split", F.when(bucket < int(round(validation_share * 10000)), F.lit("validation"))
                           .otherwise(F.lit("train")))
