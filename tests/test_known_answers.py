"""Known answers on the hand-made fixture."""

import datetime as dt

import pytest

from cartcast.operators import labels, profile, reviews, sampling
from cartcast.plans import features
from cartcast.settings import DEFAULT_SETTINGS

from tests.fixture_data import frames

C = dt.date(2016, 3, 31)


@pytest.fixture(scope="module")
def inputs(spark):
    return frames(spark)


@pytest.fixture(scope="module")
def table(inputs):
    a, u, p, r, _ = inputs
    rows = features.training_features(a, u, p, r, C).collect()
    return {(x.user_id, x.sku_id): x.asDict() for x in rows}


def test_candidates(table):
    assert set(table) == {(1, 10), (2, 11), (3, 12), (4, 20), (5, 13)}


def test_window_edges_and_duplicates(table):
    r = table[(1, 10)]
    assert (r["action_1_15"], r["action_1_3"], r["action_1_2"]) == (2, 1, 0)
    assert [r[f"action_2_{w}"] for w in (15, 3, 2, 1)] == [1, 1, 1, 1]
    assert r["action_4_15"] == 0  # the order at the cut-off is a label, not a feature
    r = table[(2, 11)]
    assert [r[f"action_1_{w}"] for w in (15, 3, 2, 1)] == [1, 1, 1, 0]
    r = table[(4, 20)]
    assert (r["action_3_15"], r["action_5_15"]) == (1, 1)
    assert [r[f"action_6_{w}"] for w in (15, 3, 2, 1)] == [2, 2, 2, 2]


def test_labels(table):
    assert {k: v["label"] for k, v in table.items()} == {(1, 10): 1, (2, 11): 1, (3, 12): 0, (4, 20): 0, (5, 13): 1}


def test_exactly_one_mode_labels_repeat_buyers_zero(inputs):
    a, u, p, r, _ = inputs
    rows = features.training_features(a, u, p, r, C, DEFAULT_SETTINGS.with_(label_mode="exactly_one")).collect()
    got = {(x.user_id, x.sku_id): x.label for x in rows}
    assert got[(2, 11)] == 0 and got[(1, 10)] == 1


def test_ratios_and_median_fill(table):
    assert table[(1, 10)]["user_1_ratio"] == 0.5 and table[(1, 10)]["user_2_ratio"] == 1.0
    assert table[(2, 11)]["user_1_ratio"] == 1.0 and table[(2, 11)]["user_2_ratio"] == 1.0
    assert table[(3, 12)]["user_1_ratio"] == 0.75 and table[(3, 12)]["user_2_ratio"] == 1.0
    for k in (3, 5, 6):
        assert all(row[f"user_{k}_ratio"] == 0.0 for row in table.values())
    for row in table.values():
        for k in (1, 2, 3, 5, 6):
            assert row[f"product_{k}_ratio"] == row[f"user_{k}_ratio"]


def test_dimensions_and_fills(table):
    assert [table[(1, 10)][c] for c in ("age", "sex", "user_lv_cd", "a1", "comment_num")] == [2, -1, 3, 1, 3]
    assert [table[(2, 11)][c] for c in ("age", "sex", "user_lv_cd", "a1", "comment_num")] == [-1, 1, 5, -1, 0]
    assert [table[(3, 12)][c] for c in ("age", "sex", "user_lv_cd")] == [-1, -1, 2]
    assert [table[(4, 20)][c] for c in ("age", "sex", "user_lv_cd", "a1")] == [5, 0, 4, -1]
    assert [table[(5, 13)][c] for c in ("age", "sex", "user_lv_cd")] == [-1, -1, 1]


def test_snapshot_choice(inputs):
    r = inputs[3]
    at31 = reviews.reviews_as_of(r, [C]).collect()
    assert {x.sku_id for x in at31} == {10} and at31[0].snapshot_dt == dt.date(2016, 3, 28)
    at28 = reviews.reviews_as_of(r, [dt.date(2016, 3, 28)]).collect()
    assert {x.snapshot_dt for x in at28} == {dt.date(2016, 3, 21)}
    assert reviews.reviews_as_of(r, [dt.date(2016, 3, 1)]).count() == 0


def test_ground_truth(inputs):
    a, _, p, _, _ = inputs
    truth = labels.ground_truth(a, p, [C]).collect()
    assert {(x.user_id, x.sku_id) for x in truth} == {(1, 10), (2, 11), (4, 10)}


def test_half_sample(inputs):
    a, u, p, r, _ = inputs
    full = features.training_features(a, u, p, r, C)
    even = {(x.user_id, x.sku_id) for x in sampling.stratified_half_sample(full, 0).collect()}
    odd = {(x.user_id, x.sku_id) for x in sampling.stratified_half_sample(full, 1).collect()}
    assert even == {(1, 10), (5, 13), (3, 12)}
    assert odd == {(2, 11), (4, 20)}


def test_half_sample_rejects_unlabelled(inputs):
    a, u, p, r, _ = inputs
    with pytest.raises(ValueError):
        sampling.stratified_half_sample(features.scoring_features(a, u, p, r, C), 0)


def test_cohorts(inputs):
    _, u, p, _, _ = inputs
    assert profile.drop_incomplete_users(u).count() == 3
    assert {x.cohort: x.users for x in profile.user_cohorts(u).collect()} == \
        {"no_age": 1, "no_sex": 1, "no_sex_and_age": 1, "full_info": 2}
    assert {x.cohort: x.items for x in profile.product_cohorts(p).collect()} == {
        "no_a1": 2, "no_a2": 1, "no_a3": 2, "no_a1_a2": 1, "no_a1_a3": 2, "no_a2_a3": 1, "no_all": 1,
        "full_info": 1}
