"""Places of rows in their files and in ordered groups, whatever a group's size."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.session import materialize

#: Bits of a row key that hold the row's place in its file.
ROW_BITS = 40


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique key for each row, and the name of the key's column.

    The key is the number of the row's file and its place in it, so every
    reader of stored documents computes the same one and no text is copied.
    Documents that are not stored yet are stored first. Stored ones must be
    rows as they were read, none of them repeated by a join or a generator.
    """
    def place(rows: DataFrame) -> Column:
        return rows.metadataColumn("_metadata")

    try:
        docs.select(place(docs)["row_index"])
    except AnalysisException:
        docs = materialize(docs, "documents")
    file, row, number = (unused_name(docs, name) for name in ("file", "row", "number"))
    files = docs.select(place(docs)["file_path"].alias(file)).distinct()
    files = materialize(files.withColumn(number, F.row_number().over(Window.orderBy(file)).cast("bigint")), "files")
    placed = docs.select("*", place(docs)["file_path"].alias(file), place(docs)["row_index"].alias(row)).join(files, file)
    return placed.withColumn(row, F.shiftleft(number, ROW_BITS) + F.col(row)).drop(file, number), row


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``at``, a row's place in its group from 0, and ``of``, the rows of its group.

    Rows are sorted by range, so one large group spans many tasks. Nulls come
    first in the order. ``group`` must not be null; ``order`` must tell rows
    apart unless they are equal in all that matters.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = rows.repartitionByRange(partitions, group, *order).sortWithinPartitions(group, *order)
    lines = materialize(in_order.select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line")), "in-order")
    # One row for each group in each partition; places of later partitions start where earlier ones end.
    held = lines.groupBy(group, "part").agg(F.min("line").alias("first"), F.count("*").alias("held"))
    whole = Window.partitionBy(group)
    before = F.sum("held").over(whole.orderBy("part")) - F.col("held")
    held = held.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("held").over(whole).alias("of"))
    return lines.join(held, [group, "part"]).select(*rows.columns, (F.col("line") + F.col("shift")).alias("at"), "of")
