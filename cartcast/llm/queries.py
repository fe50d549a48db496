"""Jobs that apply the operators to a folder of Parquet tables.

Each takes ``(spark, data_dir)`` and reads ``documents.parquet`` (``doc_id,
text, source, lang``) and, where named, ``labels`` or ``benchmark``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.llm.boilerplate import remove_shared_lines
from cartcast.llm.decontaminate import contaminated
from cartcast.llm.lm_scoring import cross_entropy_difference
from cartcast.llm.minmax_dedup import near_duplicates
from cartcast.llm.mixing import mix, target_sizes, word_count
from cartcast.llm.pieces import decode, encode, read_model
from cartcast.llm.places import with_row_keys
from cartcast.llm.quality import fit, score
from cartcast.llm.sharding import shard
from cartcast.llm.surrogates import replace_entities
from cartcast.session import materialize


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=85)


def weighted_targets(rows: DataFrame, share: float = 1.5) -> DataFrame:
    """Target sizes of the sources of ``rows`` (``source, size``).

    Sources in code-point order (null last) weigh 5, 2, 1 and so on in turn,
    and together take ``share`` times all words, each at most twice its own.
    """
    sources = materialize(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), (place % 3 + 1).cast("int"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    return target_sizes(sources.withColumn("weight", weight), share * total)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    rows = materialize(_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix(rows, weighted_targets(rows))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard (0 to 7, of near equal bytes) and slot of every document."""
    placed = shard(_table(spark, data_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    scores = score(documents, fit(documents, _table(spark, data_dir, "labels").where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like good documents than like all documents."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return cross_entropy_difference(documents, _table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0"))


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without shared lines: short ones of ten or more sources, long ones of three or more."""
    rows, key = with_row_keys(_table(spark, data_dir, "documents"))
    return remove_shared_lines(rows, min_sites=10, key_col=key)


def without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data.

    The secret comes from the setting ``cartcast.surrogate.key``. Without it,
    each run draws one that nobody learns, so its surrogates are its own.
    """
    key = spark.conf.get("cartcast.surrogate.key", None) or secrets.token_hex(32)
    return replace_entities(_table(spark, data_dir, "documents"), key)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with that item."""
    return contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def piece_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and hash of every document's piece ids, and the hash of the text they decode to.

    The model is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR``
    names, unless another path is given.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = encode(_table(spark, data_dir, "documents"), model).select("doc_id", "ids")
    return decode(pieces, model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
