"""From raw documents to training shards, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and works on all rows that the
stage before it kept. All but the last return documents with their columns.
Ids may be null or repeated: stages tell rows apart by a key of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.decontaminate import contaminated
from cartcast.llm.minmax_dedup import near_duplicates
from cartcast.llm.mixing import mix, word_count
from cartcast.llm.places import unused_name, with_row_keys
from cartcast.llm.quality import accepted, fit
from cartcast.llm.queries import weighted_targets
from cartcast.llm.sharding import shard
from cartcast.session import materialize


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality model, learned from ``labels``, accepts."""
    return accepted(docs, fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    rows, key = with_row_keys(docs)
    copies = near_duplicates(rows, width=5, percent=80, id_col=key).where("NOT kept").select(key)
    return rows.join(copies, key, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows, key = with_row_keys(docs)
    found = contaminated(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col=key).select(key)
    return rows.join(found, key, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target size.

    Documents without words add nothing to any source and are left out.
    """
    rows, key = with_row_keys(docs)
    sizes = materialize(rows.select(key, "source", word_count(F.col("text")).alias("size")), "sizes")
    taken = mix(sizes, weighted_targets(sizes), id_col=key).where("taken > 0")
    copy = unused_name(docs, "copy")
    copies = taken.select(key, F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int")).alias(copy))
    return rows.join(copies, key).withColumn(copy, F.explode(copy)).drop(key, copy)


def write_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its ``shard`` and its ``slot`` there, ready to be written in that order.

    Columns of these names in ``docs`` stay; the new ones then start with underscores.
    """
    rows, key = with_row_keys(docs)
    placed = shard(rows, 8, id_col=key).select(key, *(F.col(c).alias(unused_name(docs, c)) for c in ("shard", "slot")))
    return rows.join(placed, key).drop(key)


STAGES = [
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", write_order),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet``, each on the stored result of the one before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
