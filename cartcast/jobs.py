"""Named jobs over a data folder, each returning a DataFrame.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the stored tables
(``user_actions``, ``user_profiles``, ``product_catalog``,
``review_snapshots`` and ``candidate_scores`` as ``<name>.parquet``). The
parameters are the defaults of the original competition calendar; the
operators they call take any other value. Jobs that store results write under
:func:`cartcast.session.work_dir`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import hashlib

from cartcast.operators import (associations, behaviour, clusters, dimensions, evaluation, feature_quality, interest, labels, principal, profile, ranking,
                                ratios, reviews as review_ops, sampling, sessions, windows)
from cartcast.operators import model as model_ops
from cartcast.plans import backtest as backtests, counts, features, self_training as self_trained, store, training
from cartcast.session import materialize, work_dir
from cartcast.settings import DEFAULT_SETTINGS, cutoff_series
from cartcast.sources import day_log, ingest, raw_lines, scan, sinks, tables
from cartcast.streaming import aggregates, ingest as stream_ingest

D = dt.date
S = DEFAULT_SETTINGS

# The stacked training calendar: 2016-03-26 and seven earlier cut-offs, five days apart.
TRAINING_CUTOFFS = cutoff_series(D(2016, 3, 26), 8, 5)
# The three backtest cut-offs.
BACKTEST_CUTOFFS = [D(2016, 3, 31), D(2016, 4, 5), D(2016, 4, 10)]
# The unlabelled prediction cut-off.
PREDICTION_CUTOFF = D(2016, 4, 16)


def _single(df: DataFrame) -> DataFrame:
    return df.drop("cutoff")


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable folder for one job's stored output over one data folder.

    Reruns over the same data reuse it, which is what makes partition
    replacement and feature reuse idempotent.
    """
    token = hashlib.sha256(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{token}/{name}"


# ---- window counts -------------------------------------------------------

def action_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.action_one_hot(tables.actions(spark, data_dir), dt.datetime(2016, 3, 16), dt.datetime(2016, 3, 31))


def pair_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.pair_action_counts(tables.actions(spark, data_dir), D(2016, 3, 31), 15)


def multi_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.multi_window_counts(tables.actions(spark, data_dir), D(2016, 3, 31), S.windows)


def daily_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.daily_pair_counts(tables.actions(spark, data_dir))


def multi_cutoff_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = TRAINING_CUTOFFS + BACKTEST_CUTOFFS + [PREDICTION_CUTOFF]
    return windows.log_window_counts(tables.actions(spark, data_dir), dates, S.windows)


def labelled_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(counts.labelled_window_counts(tables.actions(spark, data_dir), [D(2016, 3, 31)], S))


# ---- ratios --------------------------------------------------------------

def user_conversion_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(ratios.user_conversion_ratios(tables.actions(spark, data_dir), [D(2016, 3, 31)], S.history_start))


def product_conversion_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(ratios.product_conversion_ratios(tables.actions(spark, data_dir), [D(2016, 3, 31)], S.history_start))


def multi_cutoff_conversion_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = TRAINING_CUTOFFS + BACKTEST_CUTOFFS + [PREDICTION_CUTOFF]
    return ratios.user_conversion_ratios(tables.actions(spark, data_dir), dates, S.history_start)


def ratio_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(ratios.all_ratio_medians(tables.actions(spark, data_dir), [D(2016, 3, 31)], S.history_start))


def approx_ratio_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(ratios.all_ratio_medians(tables.actions(spark, data_dir), [D(2016, 3, 31)], S.history_start,
                                            exact=False))


# ---- labels, truth, catalogue ---------------------------------------------

def purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(labels.purchase_labels(tables.actions(spark, data_dir), [D(2016, 3, 31)], S.horizon_days))


def multi_cutoff_purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = TRAINING_CUTOFFS + BACKTEST_CUTOFFS
    return labels.purchase_labels(tables.actions(spark, data_dir), dates, S.horizon_days) \
        .select("cutoff", "user_id", "sku_id", "cate", "brand", "label", "orders")


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(labels.ground_truth(tables.actions(spark, data_dir), tables.products(spark, data_dir),
                                       [D(2016, 3, 31)], S.horizon_days, S.target_cate))


def catalog_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.catalog_filter(tables.actions(spark, data_dir), tables.products(spark, data_dir),
                                 dt.datetime(2016, 3, 31), dt.datetime(2016, 4, 5))


# ---- reviews and dimensions -------------------------------------------------

def reviews_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(review_ops.reviews_as_of(tables.reviews(spark, data_dir), [D(2016, 3, 31)]))


def multi_cutoff_reviews_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = TRAINING_CUTOFFS + BACKTEST_CUTOFFS + [PREDICTION_CUTOFF]
    return review_ops.reviews_as_of(tables.reviews(spark, data_dir), dates)


def cutoff_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_ops.cutoff_calendar(tables.reviews(spark, data_dir), D(2016, 3, 26), 8, S)


def snapshots_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_ops.snapshots_per_item(tables.reviews(spark, data_dir))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.user_features(tables.users(spark, data_dir), S)


# ---- feature tables ----------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    return (tables.actions(spark, data_dir), tables.users(spark, data_dir),
            tables.products(spark, data_dir), tables.reviews(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.training_features(*_inputs(spark, data_dir), D(2016, 3, 26), S)


def feature_table_from_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table built from stored daily per-pair counts alone."""
    actions, users, products, reviews = _inputs(spark, data_dir)
    daily = materialize(windows.daily_pair_counts(actions), "daily-counts")
    return features.feature_table(actions, users, products, reviews, [D(2016, 3, 26)], S, daily=daily).drop("cutoff")


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.scoring_features(*_inputs(spark, data_dir), PREDICTION_CUTOFF, S)


# ---- ranking ----------------------------------------------------------------

def _scores_at(spark: SparkSession, data_dir: str, cutoff) -> DataFrame:
    return ranking.at_cutoff(tables.scores(spark, data_dir), cutoff)


def top_item_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(ranking.top_item_per_user(_scores_at(spark, data_dir, D(2016, 3, 31))))


def score_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.score_threshold(_scores_at(spark, data_dir, PREDICTION_CUTOFF), S.threshold)


def score_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(ranking.score_decisions(_scores_at(spark, data_dir, D(2016, 3, 31)), S.threshold))


def write_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    picks = ranking.recommendations(_scores_at(spark, data_dir, PREDICTION_CUTOFF), S.threshold)
    _, written = sinks.write_submission(picks, output_dir(spark, data_dir, "submissions"))
    return written


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    picks = _single(ranking.recommendations(_scores_at(spark, data_dir, PREDICTION_CUTOFF), S.threshold))
    sinks.write_submission(picks, output_dir(spark, data_dir, "submissions"))
    return picks


def store_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = tables.scores(spark, data_dir).where(F.col("cutoff").isin(BACKTEST_CUTOFFS))
    picks = ranking.picks_with_decisions(scored, S.threshold)
    return sinks.store_predictions(picks, output_dir(spark, data_dir, "predictions"), BACKTEST_CUTOFFS)


# ---- evaluation -------------------------------------------------------------

def _truth(spark: SparkSession, data_dir: str, dates) -> DataFrame:
    return labels.ground_truth(tables.actions(spark, data_dir), tables.products(spark, data_dir),
                               dates, S.horizon_days, S.target_cate)


def prediction_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    c = D(2016, 3, 31)
    picks = ranking.picks_with_decisions(_scores_at(spark, data_dir, c), S.threshold)
    return _single(evaluation.prediction_hits(picks, _truth(spark, data_dir, [c]), [c]))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    c = D(2016, 3, 31)
    picks = ranking.picks_with_decisions(_scores_at(spark, data_dir, c), S.threshold)
    return evaluation.evaluation_report(evaluation.prediction_hits(picks, _truth(spark, data_dir, [c]), [c]))


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    c = D(2016, 3, 31)
    candidates = windows.multi_window_counts(tables.actions(spark, data_dir), c, S.windows) \
        .where(F.col("cate") == S.target_cate)
    return evaluation.candidate_coverage(_single(_truth(spark, data_dir, [c])), candidates)


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtests.backtest(tables.scores(spark, data_dir), tables.actions(spark, data_dir),
                              tables.products(spark, data_dir), [D(2016, 3, 31)], S,
                              output_dir(spark, data_dir, "backtest_predictions"))


def backtest_odd_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the half of the candidates that training's half samples leave out."""
    c, actions = D(2016, 3, 31), tables.actions(spark, data_dir)
    return backtests.backtest(backtests.odd_half(tables.scores(spark, data_dir), actions, c, S), actions,
                              tables.products(spark, data_dir), [c], S, output_dir(spark, data_dir, "odd_half_predictions"))


def backtest_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cut-off's backtest report by user level and by item brand."""
    c = D(2016, 3, 31)
    picks = ranking.picks_with_decisions(_scores_at(spark, data_dir, c), S.threshold)
    return evaluation.segment_report(picks, _truth(spark, data_dir, [c]), tables.users(spark, data_dir),
                                     tables.products(spark, data_dir))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtests.rolling_backtest(tables.scores(spark, data_dir), tables.actions(spark, data_dir),
                                      tables.products(spark, data_dir), BACKTEST_CUTOFFS, S,
                                      output_dir(spark, data_dir, "rolling_predictions"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtests.threshold_sweep(tables.scores(spark, data_dir), tables.actions(spark, data_dir),
                                     tables.products(spark, data_dir), D(2016, 3, 31), None, S)


# ---- exploration and monitoring ------------------------------------------------

def drop_incomplete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.drop_incomplete_users(tables.users(spark, data_dir))


def age_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.age_lower_bound(tables.users(spark, data_dir))


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_cohorts(tables.users(spark, data_dir))


def product_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.product_cohorts(tables.products(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile({name: tables.read_table(spark, data_dir, name) for name in tables.INPUT_TABLES})


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_frequencies({
        "user_profiles": (tables.users(spark, data_dir), ["age", "sex", "user_lv_cd"]),
        "product_catalog": (tables.products(spark, data_dir), ["a1", "a2", "a3", "cate"]),
        "review_snapshots": (tables.reviews(spark, data_dir), ["comment_num", "has_bad_comment"]),
        "user_actions": (tables.actions(spark, data_dir), ["type", "cate"]),
    })


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.catalog_coverage(tables.actions(spark, data_dir), tables.products(spark, data_dir))


def daily_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.daily_action_counts(tables.actions(spark, data_dir))


def action_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.action_duplicates(tables.actions(spark, data_dir))


def approx_daily_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_daily_buyers(tables.actions(spark, data_dir))


# ---- ingest ----------------------------------------------------------------------

def ingest_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_action_log(tables.actions(spark, data_dir), output_dir(spark, data_dir, "action_log"),
                                    output_dir(spark, data_dir, "action_log_quarantine"))


def scan_action_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the log from 16 to 30 March, read from its copy by day."""
    log = day_log.daily_log(tables.actions(spark, data_dir), output_dir(spark, data_dir, "log_by_day"))
    return scan.scan_action_range(log, dt.datetime(2016, 3, 16), dt.datetime(2016, 3, 31))


def ingest_user_profiles(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """User profiles with null markers turned into nulls, from the table or from a GBK-encoded CSV file."""
    if csv_path:
        return raw_lines.import_users(raw_lines.csv_file_lines(spark, csv_path), output_dir(spark, data_dir, "rejected_profile_lines"))
    return ingest.normalise_users(tables.users(spark, data_dir))


def ingest_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, bad = ingest.validate_products(tables.products(spark, data_dir))
    bad.write.mode("overwrite").parquet(output_dir(spark, data_dir, "product_quarantine"))
    return valid


def ingest_review_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, bad = ingest.validate_reviews(tables.reviews(spark, data_dir))
    bad.write.mode("overwrite").parquet(output_dir(spark, data_dir, "review_quarantine"))
    return valid


def _csv_lines(spark: SparkSession, data_dir: str, files: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(data_dir, "csv_lines")).where(F.col("file").like(files))


def import_action_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly raw log files as one typed log, stored by day."""
    return raw_lines.import_actions(_csv_lines(spark, data_dir, "action\\_%"), output_dir(spark, data_dir, "imported_actions"))


def import_user_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_lines.import_users(_csv_lines(spark, data_dir, "user.csv"), output_dir(spark, data_dir, "rejected_user_lines"))


def import_product_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_lines.import_products(_csv_lines(spark, data_dir, "product.csv"),
                                     output_dir(spark, data_dir, "rejected_product_lines"))


def import_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_lines.import_reviews(_csv_lines(spark, data_dir, "comment.csv"),
                                    output_dir(spark, data_dir, "rejected_review_lines"))


# ---- training rows and the model ------------------------------------------------------

def _inp(spark: SparkSession, data_dir: str) -> training.Inputs:
    return training.Inputs(*_inputs(spark, data_dir))


def _store(spark: SparkSession, data_dir: str) -> str:
    return output_dir(spark, data_dir, "features")


def stratified_half_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = features.training_features(*_inputs(spark, data_dir), D(2016, 3, 26), S)
    return sampling.stratified_half_sample(rows, offset=0)


def stacked_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.stacked_training_set(_inp(spark, data_dir), D(2016, 3, 26), 8, S)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    stacked = training.stacked_training_set(_inp(spark, data_dir), D(2016, 3, 26), 8, S)
    return training.train_validation_split(stacked, S).select("cutoff", "user_id", "sku_id", "cate", "brand", "split")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_ops.feature_vectors(features.training_features(*_inputs(spark, data_dir), D(2016, 3, 26), S))


def feature_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature alone tells buyers' pairs from the rest."""
    rows = features.training_features(*_inputs(spark, data_dir), D(2016, 3, 26), S)
    return feature_quality.feature_analysis(rows, features.feature_names(S.windows))


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.materialize_features(*_inputs(spark, data_dir), BACKTEST_CUTOFFS, _store(spark, data_dir), S)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the classifier and returns its feature importances, one row per model input."""
    fitted = training.fit(_inp(spark, data_dir), D(2016, 3, 26), 8, S, _store(spark, data_dir))
    return model_ops.feature_importances(spark, fitted.model, S.windows)


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = training.fit(_inp(spark, data_dir), D(2016, 3, 26), 8, S, _store(spark, data_dir))
    rows = fitted.rows
    return model_ops.training_curve(spark, fitted.model, {
        "train": rows.where(F.col("split") == "train"), "validation": rows.where(F.col("split") == "validation")})


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inp(spark, data_dir)
    fitted = training.fit(inp, D(2016, 3, 26), 8, S, _store(spark, data_dir))
    reloaded = model_ops.save_and_reload(fitted.model, output_dir(spark, data_dir, "model_2016-03-26"))
    fitted = training.Fitted(reloaded, fitted.rows, fitted.last_training_cutoff)
    return _single(training.model_scores(fitted, inp, [D(2016, 3, 31)], S))


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inp(spark, data_dir)
    fitted = training.fit(inp, D(2016, 3, 26), 8, S, _store(spark, data_dir))
    return training.model_backtest(fitted, inp, [D(2016, 3, 31)], S, output_dir(spark, data_dir, "model_predictions"))


def rolling_backtest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inp(spark, data_dir)
    fitted = training.fit(inp, D(2016, 3, 26), 8, S, _store(spark, data_dir))
    return training.rolling_backtest_model(fitted, inp, BACKTEST_CUTOFFS, S,
                                           output_dir(spark, data_dir, "rolling_model_predictions"))


def model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inp(spark, data_dir)
    fitted = training.fit(inp, D(2016, 4, 10), 8, S, _store(spark, data_dir))
    picks = materialize(training.model_recommendations(fitted, inp, PREDICTION_CUTOFF, S), "picks")
    sinks.write_submission(picks, output_dir(spark, data_dir, "submissions"))
    return picks


def forecast_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main run: train, backtest three cut-offs, retrain on later data, write the picks.

    The per-cut-off and mean backtest report is stored as a side output.
    """
    inp = _inp(spark, data_dir)
    features_store = _store(spark, data_dir)
    first = training.fit(inp, D(2016, 3, 26), 8, S, features_store)
    report = training.rolling_backtest_model(first, inp, BACKTEST_CUTOFFS, S,
                                             output_dir(spark, data_dir, "forecast_predictions"))
    report.write.mode("overwrite").parquet(output_dir(spark, data_dir, "backtest_report"))
    second = training.fit(inp, D(2016, 4, 10), 8, S, features_store)
    picks = materialize(training.model_recommendations(second, inp, PREDICTION_CUTOFF, S), "picks")
    sinks.write_submission(picks, output_dir(spark, data_dir, "submissions"))
    return picks


def self_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates scored by a model that also learned from those it was sure of."""
    return self_trained.self_training(_inp(spark, data_dir), D(2016, 3, 26), D(2016, 3, 31), output_dir(spark, data_dir, "self_training"),
                                      store_path=_store(spark, data_dir))


# ---- streaming ---------------------------------------------------------------------------

def streaming_action_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, data_dir, "stream_ingest")
    return stream_ingest.stream_action_ingest(spark, tables.table_path(data_dir, "user_actions"), f"{out}/log",
                                              f"{out}/quarantine", f"{out}/_checkpoints")


def streaming_daily_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, data_dir, "stream_daily_pair_counts")
    return aggregates.stream_daily_pair_counts(spark, tables.table_path(data_dir, "user_actions"), f"{out}/table",
                                               f"{out}/_checkpoint")


def streaming_user_action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, data_dir, "stream_user_totals")
    return aggregates.stream_user_totals(spark, tables.table_path(data_dir, "user_actions"), f"{out}/table",
                                         f"{out}/_checkpoint")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the candidates at the eight training cut-offs."""
    return counts.label_balance(tables.actions(spark, data_dir), TRAINING_CUTOFFS, S)


def multi_cutoff_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled target-category features at the three backtest cut-offs, as the model scores them."""
    return features.feature_table(*_inputs(spark, data_dir), BACKTEST_CUTOFFS, S, labelled=False, target_only=True)


# ---- behaviour of users and items ----------------------------------------------------------

def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(associations.baskets(tables.actions(spark, data_dir), S.history_start, PREDICTION_CUTOFF), "baskets")


def item_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules between items that the same users order, as a further source of recommendations."""
    return associations.association_rules(_baskets(spark, data_dir)).drop("attracts")


def association_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each past buyer the catalogue item that their orders suggest most, also written as a submission."""
    picks = materialize(associations.associated_picks(_baskets(spark, data_dir), tables.products(spark, data_dir)), "associated-picks")
    sinks.write_submission(picks, output_dir(spark, data_dir, "association_submissions"))
    return picks


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of items that chains of common buyers join."""
    return associations.item_communities(_baskets(spark, data_dir))


def user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by how often they view, order, follow and so on."""
    return clusters.user_clusters(tables.actions(spark, data_dir), S.history_start, PREDICTION_CUTOFF)


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fresh and steady each pair's interest is, and what it competes with."""
    return behaviour.behaviour_features(tables.actions(spark, data_dir), D(2016, 3, 26))


def noisy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's sessions, and whether the account looks like a crawler."""
    return sessions.noisy_users(tables.actions(spark, data_dir))


def interest_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of an order by type and age of the actions before it."""
    return interest.interest_decay(tables.actions(spark, data_dir), TRAINING_CUTOFFS, S.longest_window, S.horizon_days)


def time_weighted_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A backtest of picks by type and age of past actions alone, which a trained model must beat."""
    training.check_no_overlap(max(TRAINING_CUTOFFS), BACKTEST_CUTOFFS, S)
    actions = tables.actions(spark, data_dir)
    scores = interest.time_weighted_scores(actions, interest_decay(spark, data_dir), BACKTEST_CUTOFFS, S.target_cate, S.longest_window)
    return backtests.rolling_backtest(scores, actions, tables.products(spark, data_dir), BACKTEST_CUTOFFS, S,
                                      output_dir(spark, data_dir, "time_weighted_predictions"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the final model's training rows is from that of the rows it scores."""
    stacked = training.stacked_training_set(_inp(spark, data_dir), D(2016, 4, 10), 8, S)
    return feature_quality.feature_drift(stacked, scoring_features(spark, data_dir), features.feature_names(S.windows))


def feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The principal components of the features; each candidate's coordinates on them are stored."""
    names = features.feature_names(S.windows)
    rows = materialize(features.training_features(*_inputs(spark, data_dir), D(2016, 3, 26), S), "features")
    found = principal.feature_components(rows, names)
    keep = ["user_id", "sku_id", "cate", "brand", "label"]
    principal.component_coordinates(rows, found, names, keep).write.mode("overwrite").parquet(output_dir(spark, data_dir, "component_coordinates"))
    return found
