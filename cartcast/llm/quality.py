"""A quality score for texts, learned from preference pairs.

Good documents are preferred to bad ones; a Bradley-Terry model learns one
score per document from such pairs by logistic loss on the difference of
their features. Features are shares of character kinds and of pairs of
neighbouring kinds, and of words that repeat a word just before them, so any
script and length can be scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.wordhash import words

#: Labelled documents that are compared with each other, about; of each class at least ``_LEAST``, if there are so many.
_GROUP, _LEAST = 500, 30
#: Documents of the other class that each one meets in its group, and pairs for one unit of the ridge penalty.
_MEETS, _PAIRS = 4, 40_000

#: Characters of one kind, as bytes of UTF-8; all others are 0 (rare control bytes).
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "|", "#$%&*", "'\"()-:;")
_KIND = np.zeros(256, np.int64)
for _k, _characters in enumerate(_KINDS, 1):
    _KIND[list(_characters.encode())] = _k
_KIND[128:] = len(_KINDS) + 1
_N = len(_KINDS) + 2
#: Distances at which a word may repeat.
_LAGS = (1, 2, 3)
N_FEATURES = _N * _N + 1 + len(_LAGS)
_CHUNK = 1 << 20


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: the log length and the roots of all shares.

    Null and empty texts have zeros only.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    out = np.zeros((len(texts), N_FEATURES))
    for k, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_py()) else np.empty(0, np.uint8)
        if len(data) < 2:
            continue
        for at in range(0, len(data) - 1, _CHUNK):
            kind = _KIND[data[at : at + _CHUNK + 1]]
            out[k, : _N * _N] += np.bincount(kind[:-1] * _N + kind[1:], minlength=_N * _N)
        out[k, : _N * _N] = np.sqrt(out[k, : _N * _N] / (len(data) - 1))
        out[k, _N * _N] = np.log1p(len(data)) / 20
    for first, hashes, offsets in words(texts):
        for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]), first):
            for column, lag in enumerate(_LAGS, _N * _N + 1):
                if b - a > lag:
                    out[k, column] = np.sqrt(np.count_nonzero(hashes[a + lag : b] == hashes[a : b - lag]) / (b - a - lag))
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the score that separates good from bad."""

    weights: np.ndarray
    threshold: float

    def strength(self, texts: pa.Array) -> np.ndarray:
        return features(texts) @ self.weights

    def probability(self, texts: pa.Array, at_threshold: float = 0.7) -> np.ndarray:
        """Scores in (0, 1); the threshold itself maps to ``at_threshold``."""
        shift = np.log(at_threshold / (1 - at_threshold))
        return 1 / (1 + np.exp(-np.clip(self.strength(texts) - self.threshold + shift, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn scores from the texts that ``labels`` calls good (1) or bad (0).

    Every label counts. The labels' ids are looked up in one scan of the texts,
    which never sorts or joins them by a shuffle. Documents are dealt by a hash
    of their id into groups, where each bad one meets several good ones and each
    good one several bad ones; a rare class comes into several groups. All
    groups add to each step of the fit where they are stored. Other labels,
    null ids and ids without a text row are ignored; null texts count as empty.
    Of several rows with one id the smallest text counts. The threshold is the
    quantile of the scores that puts the same share of documents below it as
    is labelled bad.

    With one class only there is nothing to prefer: all weights are 0 and every
    text scores as just good enough.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id IS NOT NULL AND label IN (0, 1)").distinct()
    # Ids and labels alone are broadcast, a few bytes each.
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = texts.join(F.broadcast(marked), "id").groupBy("label", "id").agg(F.min("text").alias("text"))
    found = found.select("text", "label", F.xxhash64("id").alias("rank")).mapInArrow(_featurize, "features binary, label int, rank bigint").persist()
    counts = dict(zip(*found.groupBy("label").count().toArrow().to_pydict().values()))
    if len(counts) < 2:
        found.unpersist()
        return QualityModel(np.zeros(N_FEATURES), 0.0)
    groups = _groups(found, counts).persist()
    weights = np.zeros(N_FEATURES)
    for _ in range(12):  # Newton's method on the ridge-penalised logistic loss
        pairs, gradient, curve = (sum(x) for x in zip(*groups.mapPartitions(lambda part: [_slope(part, weights)]).collect()))
        ridge = pairs / _PAIRS
        weights = weights + np.linalg.solve(curve + ridge * np.eye(N_FEATURES), gradient - ridge * weights)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_matrix(batch.column(0).to_pylist()) @ weights)], ["strength"])

    total = sum(counts.values())
    edge = found.select("features").mapInArrow(strengths, "strength double").agg(
        F.percentile_approx("strength", [counts[0] / total, min(1.0, (counts[0] + 1) / total)], 100_000)).first()[0]
    groups.unpersist()
    found.unpersist()
    return QualityModel(weights, sum(edge) / 2)


def _matrix(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float64).reshape(-1, N_FEATURES)


def _groups(found: DataFrame, counts: dict[int, int]) -> RDD:
    """The features of the bad and of the good documents of each group."""
    n = -(-sum(counts.values()) // _GROUP)
    copies = {label: min(n, -(-_LEAST * n // count)) for label, count in counts.items()}
    # A class with fewer documents than a group needs is in every group.
    places = {label: F.sequence(F.lit(0), F.lit(n - 1)) if k == n else F.transform(
        F.sequence(F.lit(1), F.lit(k)), lambda copy: F.pmod(F.xxhash64("rank", copy), F.lit(n)).cast("int")) for label, k in copies.items()}
    dealt = found.withColumn("group", F.explode(F.when(F.col("label") == 0, places[0]).otherwise(places[1])))
    members = dealt.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("label", "rank", "features"))).alias("members"))
    cores = found.sparkSession.sparkContext.defaultParallelism
    return members.rdd.map(lambda row: tuple(_matrix([m.features for m in row.members if m.label == k]) for k in (0, 1))).coalesce(2 * cores)


def _slope(groups: Iterator[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of pairs, and the gradient and curvature of their loss."""
    pairs, gradient, curve = 0, np.zeros(N_FEATURES), np.zeros((N_FEATURES, N_FEATURES))
    for bad, good in groups:
        if not len(bad) or not len(good):
            continue
        at = np.arange(max(len(bad), len(good)))
        for shift in range(min(_MEETS, len(at))):
            difference = good[at % len(good)] - bad[(at + shift) % len(bad)]
            chance = 1 / (1 + np.exp(-difference @ weights))
            pairs += len(at)
            gradient += difference.T @ (1 - chance)
            curve += (difference * (chance * (1 - chance))[:, None]).T @ difference
    return pairs, gradient, curve


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([x.tobytes() for x in features(batch.column(0))], pa.binary())
        yield pa.RecordBatch.from_arrays([found, *batch.columns[1:]], ["features", *batch.schema.names[1:]])


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row: its id and ``score``, higher for better texts.

    Empty and null texts get the score of a text without any features. Null and
    repeated ids are ordinary rows. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(batch.column(1)))], ["id", "score"])

    return rows.mapInArrow(apply, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def accepted(docs: DataFrame, model: QualityModel, least: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns.

    Rows are scored and kept where they are read, so no text is shuffled or
    stored. Ids play no part, so they may be null or repeated.
    """
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.probability(batch.column(at)) >= least))

    return docs.mapInArrow(keep, docs.schema)
