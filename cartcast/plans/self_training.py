"""Training that also learns from the model's own confident decisions.

Few pairs are labelled, while every cut-off has many candidates without a
label. Each round fits the model, scores those candidates and gives the ones
it is sure of a label, from which the next round learns too.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.joins import join_null_safe
from cartcast.operators import model as gbt
from cartcast.plans.features import scoring_features
from cartcast.plans.store import input_version
from cartcast.plans.training import Inputs, check_no_overlap, stacked_training_set, train_validation_split
from cartcast.session import materialize
from cartcast.settings import DEFAULT_SETTINGS, KEYS, to_date
from cartcast.sources.sinks import is_complete


def label_confident(labelled: DataFrame, candidates: DataFrame, path: str, high: float = 0.8, low: float = 0.01,
                    most_rounds: int = 3, settings=DEFAULT_SETTINGS) -> DataFrame:
    """Score ``candidates`` after at most ``most_rounds`` rounds of labelling them.

    Both tables have ``cutoff``, the keys and the features, ``labelled`` also
    ``label``. A round labels candidates that score ``high`` or more with 1 and
    those of ``low`` or less with 0. Labels stay, and a round without any is
    the last. Each round's labels are stored in a folder of ``path``; a round
    found complete there is read instead of computed. Returns the keys,
    ``score``, ``given_label`` and the ``round`` that gave it.
    """
    spark = labelled.sparkSession
    names = list(dict.fromkeys(["cutoff", *KEYS, *gbt.feature_names(settings.windows)]))
    given = spark.createDataFrame([], candidates.select(*KEYS).schema).withColumns(
        {"given_label": F.lit(None).cast("int"), "round": F.lit(None).cast("int")})

    def scored() -> DataFrame:
        own = join_null_safe(candidates, given, list(KEYS), "inner").withColumn("label", F.col("given_label"))
        rows = labelled.select(*names, "label").unionByName(own.select(*names, "label"))
        scores = gbt.score_rows(gbt.train_model(materialize(rows, "training-rows"), settings), candidates, keep=KEYS)
        return join_null_safe(scores, given, list(KEYS))

    scores = None
    for turn in range(1, most_rounds + 1):
        folder = f"{path}/round={turn}"
        if not is_complete(spark, folder):
            sure = F.when(F.col("score") >= high, 1).when(F.col("score") <= low, 0)
            scores = scored()
            new = scores.where("given_label IS NULL").select(*KEYS, sure.alias("given_label")).where("given_label IS NOT NULL")
            new.write.mode("overwrite").parquet(folder)
        new = spark.read.schema(given.drop("round").schema).parquet(folder)
        if new.isEmpty():
            break
        given, scores = given.unionByName(new.withColumn("round", F.lit(turn))), None
    # After a round without new labels its model is the last one: it learned from the same rows.
    return (scored() if scores is None else scores).select(*KEYS, "score", "given_label", "round")


def self_training(inp: Inputs, end, cutoff, path: str, count: int = 8, settings=DEFAULT_SETTINGS,
                  store_path: str | None = None, **limits) -> DataFrame:
    """Scores of the candidates at ``cutoff`` by a model that also learned from them.

    ``end`` is the last of ``count`` training cut-offs; a ``cutoff`` within its
    labels' days is refused. Rounds are stored under ``path`` by settings and
    input files, so a stopped run goes on where it was and changed input starts
    anew. See :func:`label_confident` for ``limits`` and the result.
    """
    check_no_overlap(end, [cutoff], settings)
    version = input_version([inp.actions, inp.users, inp.products, inp.reviews]) or uuid.uuid4().hex
    made_of = repr((settings, to_date(end), to_date(cutoff), count, sorted(limits.items()), version))
    split = train_validation_split(stacked_training_set(inp, end, count, settings, store_path), settings)
    labelled = materialize(split.where(F.col("split") == "train"), "labelled-rows")
    candidates = scoring_features(inp.actions, inp.users, inp.products, inp.reviews, cutoff, settings)
    candidates = materialize(candidates.withColumn("cutoff", F.lit(to_date(cutoff))), "candidates")
    return label_confident(labelled, candidates, f"{path}/{hashlib.sha256(made_of.encode()).hexdigest()[:16]}", settings=settings, **limits)
