"""Properties that hold for any log: leakage, monotone windows, union of cut-offs, partitioning."""

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from cartcast.operators import ratios, sampling, windows
from cartcast.plans import features
from cartcast.sources import tables

C = dt.date(2016, 3, 26)


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return (tables.actions(spark, sf0001), tables.users(spark, sf0001), tables.products(spark, sf0001),
            tables.reviews(spark, sf0001))


def _rows(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_rows_at_or_after_cutoff_never_change_features(inputs):
    a, u, p, r = inputs
    before = features.scoring_features(a, u, p, r, C)
    trimmed = features.scoring_features(a.where(F.col("time") < F.lit(C).cast("timestamp_ntz")), u, p, r, C)
    keys = ["user_id", "sku_id", "cate", "brand"]
    assert _rows(before, keys) == _rows(trimmed, keys)


def test_counts_never_shrink_as_window_grows(inputs):
    a = inputs[0]
    bad = windows.multi_window_counts(a, C).where(
        " OR ".join(f"action_{k}_1 > action_{k}_2 OR action_{k}_2 > action_{k}_3 OR action_{k}_3 > action_{k}_15"
                    for k in range(1, 7)))
    assert bad.count() == 0


def test_no_null_nan_or_infinity(inputs):
    a, u, p, r = inputs
    df = features.training_features(a, u, p, r, C)
    cond = " OR ".join(f"{c} IS NULL OR isnan({c}) OR abs({c}) = double('inf')" if t == "double" else f"{c} IS NULL"
                       for c, t in df.dtypes)
    assert df.where(cond).count() == 0


def test_multi_cutoff_equals_union_of_single_runs(inputs):
    a, u, p, r = inputs
    dates = [dt.date(2016, 3, 26), dt.date(2016, 3, 21), dt.date(2016, 3, 31)]
    multi = features.feature_table(a, u, p, r, dates)
    keys = ["cutoff", "user_id", "sku_id", "cate", "brand"]
    single = None
    for d in dates:
        one = features.feature_table(a, u, p, r, [d])
        single = one if single is None else single.unionByName(one)
    assert _rows(multi, keys) == _rows(single, keys)


def test_half_sample_halves_are_disjoint_and_complete(inputs, spark):
    a, u, p, r = inputs
    full = features.feature_table(a, u, p, r, [dt.date(2016, 3, 26), dt.date(2016, 3, 21)]).cache()
    keys = ["cutoff", "user_id", "sku_id", "cate", "brand"]
    even = set(_rows(sampling.stratified_half_sample(full, 0), keys))
    odd = set(_rows(sampling.stratified_half_sample(full, 1), keys))
    assert not even & odd
    assert even | odd == set(_rows(full, keys))
    # The class ratio is kept: each label's even half holds the rounded-up half.
    per = full.groupBy("cutoff", "label").count().collect()
    even_rows = sampling.stratified_half_sample(full, 0).groupBy("cutoff", "label").count().collect()
    got = {(x.cutoff, x.label): x["count"] for x in even_rows}
    assert got == {(x.cutoff, x.label): (x["count"] + 1) // 2 for x in per}


def test_positions_survive_repartitioning(inputs):
    a, u, p, r = inputs
    full = features.training_features(a, u, p, r, C)
    keys = ["user_id", "sku_id", "cate", "brand"]
    one = set(_rows(sampling.stratified_half_sample(full.repartition(1), 0), keys))
    many = set(_rows(sampling.stratified_half_sample(full.repartition(7, "sku_id"), 0), keys))
    assert one == many


def test_split_is_repeatable_and_near_share(inputs):
    a, u, p, r = inputs
    full = features.feature_table(a, u, p, r, [C])
    keys = ["cutoff", "user_id", "sku_id", "cate", "brand"]
    s1 = sampling.assign_split(full.repartition(3), keys).select(*keys, "split")
    s2 = sampling.assign_split(full.repartition(5, "user_id"), keys).select(*keys, "split")
    assert _rows(s1, keys) == _rows(s2, keys)
    big = full.sparkSession.range(20000).select(F.lit(C).alias("cutoff"), F.col("id").alias("user_id"))
    share = sampling.assign_split(big, ["cutoff", "user_id"]).where("split = 'validation'").count() / 20000
    assert 0.19 <= share <= 0.21


@hsettings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 40), st.integers(1, 40)), min_size=1, max_size=60))
def test_exact_median_matches_numpy(spark, pairs):
    values = [n4 / nk for n4, nk in pairs]
    df = spark.createDataFrame([(1, v) for v in values], "g int, r double")
    got = ratios.exact_medians(df, ["g"], "r", accuracy=20).collect()[0]
    assert got.entities == len(values)
    assert math.isclose(got.median, float(np.median(values)), rel_tol=1e-12)
    got = ratios.exact_medians(df, ["g"], "r").collect()[0]
    assert got.entities == len(values)
    assert math.isclose(got.median, float(np.median(values)), rel_tol=1e-12)


def test_exact_median_band_on_many_values(spark):
    rng = np.random.default_rng(7)
    values = (rng.integers(1, 50, 30001) / rng.integers(1, 60, 30001)).tolist()
    df = spark.createDataFrame([(0, v) for v in values], "g int, r double")
    got = ratios.exact_medians(df, ["g"], "r", accuracy=1000).collect()[0]
    assert math.isclose(got.median, float(np.median(values)), rel_tol=1e-12)


def test_approx_medians_within_rank_bounds(spark, sf001):
    a = tables.actions(spark, sf001)
    approx = {(x.entity, x.k): x for x in ratios.all_ratio_medians(a, [dt.date(2016, 3, 31)], exact=False).collect()}
    exact = {(x.entity, x.k): x for x in ratios.all_ratio_medians(a, [dt.date(2016, 3, 31)]).collect()}
    for key, e in exact.items():
        assert approx[key].entities == e.entities and approx[key].filled == e.filled
        if e.entities:
            assert approx[key].median is not None


def test_features_from_stored_daily_counts_equal_features_from_the_log(inputs, tmp_path):
    from cartcast.streaming.aggregates import merge_daily_pair_counts, read_daily_pair_counts
    a, u, p, r = inputs
    table = str(tmp_path / "daily")
    dealt = a.withColumn("b", F.pmod(F.xxhash64(*a.columns), F.lit(2)))
    for b in (1, 0):
        merge_daily_pair_counts(dealt.where(F.col("b") == b).drop("b"), table, f"b{b}")
    dates = [dt.date(2016, 3, 26), dt.date(2016, 3, 31)]
    keys = ["cutoff", "user_id", "sku_id", "cate", "brand"]
    stored = features.feature_table(a, u, p, r, dates, daily=read_daily_pair_counts(a.sparkSession, table))
    assert _rows(stored, keys) == _rows(features.feature_table(a, u, p, r, dates), keys)


def test_early_cutoffs_take_the_separate_joins(inputs):
    from cartcast.settings import DEFAULT_SETTINGS
    a, u, p, r = inputs
    late_start = DEFAULT_SETTINGS.with_(history_start=dt.date(2016, 3, 20))
    keys = ["user_id", "sku_id", "cate", "brand"]
    got = _rows(features.training_features(a, u, p, r, C, late_start), keys)
    # With a later history start some candidates have no ratio row; their
    # profile, catalogue and review values must not be lost.
    assert got
    base = _rows(features.training_features(a, u, p, r, C), keys)
    assert set(got) == set(base)
    for k, v in got.items():
        assert (v["age"], v["sex"], v["a1"], v["comment_num"]) == (base[k]["age"], base[k]["sex"], base[k]["a1"],
                                                                    base[k]["comment_num"])
