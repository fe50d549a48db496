"""Associations, communities, clusters, sessions, drift and components against plain computations."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast import jobs
from cartcast.operators import associations, clusters, feature_quality, interest, principal, sessions

LOG = "user_id long, sku_id long, time timestamp_ntz, type int, cate int, brand int"


def _log(spark, rows):
    """A made-up log of (user, item, time, type)."""
    return spark.createDataFrame([(u, s, t, k, 8, 1) for u, s, t, k in rows], LOG)


@pytest.fixture(scope="module")
def held(spark):
    rng = random.Random(1)
    rows = {(u, int(rng.paretovariate(0.7)) % 40) for u in range(80) for _ in range(rng.randint(1, 6))}
    rows |= {(500, s) for s in range(40)}  # one user ordered everything
    return spark.createDataFrame(sorted(rows), "user_id long, sku_id long"), rows


@pytest.mark.parametrize("block_items", [3, 256])
def test_pairs_equal_plain_counting_for_any_block(spark, held, block_items):
    table, rows = held
    of_user = defaultdict(set)
    for user, item in rows:
        of_user[user].add(item)
    counts = Counter(pair for items in of_user.values() for pair in itertools.combinations(sorted(items), 2))
    found = {(r.sku_id, r.other_sku_id): r.users for r in associations.shared_baskets(table, 2, block_items).collect()}
    assert found == {pair: n for pair, n in counts.items() if n >= 2}


def test_a_large_basket_spans_several_keys(spark):
    basket = spark.range(3000).select(F.explode(F.array(F.lit(1), F.lit(2))).alias("user_id"), F.col("id").alias("sku_id"))
    pairs = associations.shared_baskets(basket)
    assert pairs.count() == 3000 * 2999 // 2 and pairs.where("users != 2").isEmpty()
    assert associations.BLOCK_ITEMS < 3000


def test_picks_are_the_best_applicable_rule(spark, held):
    table, rows = held
    rules = [r for r in associations.association_rules(table).collect() if r.attracts and r.other_sku_id % 3]
    products = spark.createDataFrame([(s,) for s in range(40) if s % 3], "sku_id long")
    found = {r.user_id: (r.sku_id, r.score) for r in associations.associated_picks(table, products).collect()}
    expected = {}
    for user in {u for u, _ in rows}:
        basket = {s for u, s in rows if u == user}
        offers = [(-r.confidence, r.other_sku_id) for r in rules if r.sku_id in basket and r.other_sku_id not in basket]
        if offers:
            expected[user] = (min(offers)[1], -min(offers)[0])
    assert found == expected and 500 not in found


def test_communities_follow_chains_of_any_length(spark):
    # Two users order each two neighbours of a long chain, so only neighbours are linked.
    rows = [(2 * k + twin, item) for k in range(60) for twin in (0, 1) for item in (k, k + 1)]
    rows += [(1000 + k, 900) for k in range(3)] + [(2000, 901), (2000, 902)]
    found = {r.sku_id: (r.community, r["items"]) for r in associations.item_communities(spark.createDataFrame(rows, "user_id long, sku_id long")).collect()}
    assert found == {k: (0, 61) for k in range(61)} | {k: (k, 1) for k in (900, 901, 902)}


def test_linked_items_share_exactly_five_percent(spark):
    rows = [(k, 1) for k in range(20)] + [(k, 2) for k in range(18, 40)]  # 2 of 40 baskets
    table = spark.createDataFrame(rows, "user_id long, sku_id long")
    assert {r["items"] for r in associations.item_communities(table).collect()} == {2}
    assert {r["items"] for r in associations.item_communities(table.union(spark.createDataFrame([(99, 2)], table.schema))).collect()} == {1}


def test_clusters_keep_users_with_their_nearest_mean(spark, sf001):
    rows = jobs.user_clusters(spark, sf001).collect()
    counts = jobs.tables.actions(spark, sf001).where("time < '2016-04-16'").groupBy("user_id").pivot("type", list(range(1, 7))).count().fillna(0)
    point = {r[0]: np.log1p(np.array(r[1:], float)) for r in counts.collect()}
    assert len(rows) == len(point) and {r.cluster for r in rows} == set(range(8))
    means = np.array([np.mean([point[r.user_id] for r in rows if r.cluster == k], axis=0) for k in range(8)])
    apart = np.array([np.linalg.norm(means - point[r.user_id], axis=1) for r in rows])
    own = apart[np.arange(len(rows)), [r.cluster for r in rows]]
    assert np.allclose(own, [r.distance for r in rows]) and np.mean(own > apart.min(axis=1) + 1e-9) <= 0.01


def test_fewer_points_than_clusters(spark):
    day = dt.datetime(2016, 3, 1)
    log = _log(spark, [(u, 1, day, 1 + u % 3) for u in range(9)])
    found = clusters.user_clusters(log, "2016-02-01", "2016-04-16").collect()
    assert len({r.cluster for r in found}) == 3 and all(r.distance == 0 for r in found)
    assert clusters.user_clusters(log.limit(0), "2016-02-01", "2016-04-16").count() == 0


def test_sessions_end_after_a_pause_of_thirty_minutes(spark):
    start = dt.datetime(2016, 3, 1, 23, 50)
    at = lambda *seconds: [(1, 7, start + dt.timedelta(seconds=s), 1) for s in seconds]
    found = sessions.noisy_users(_log(spark, at(0, 0, 1799, 3598, 5398, 9000))).first()
    assert (found.actions, found.sessions, found.busiest_session, found.longest_session, found.noisy) == (6, 3, 4, 3598.0, False)
    crawler = _log(spark, [(2, s, start + dt.timedelta(seconds=60 * s), 6) for s in range(1000)])
    assert sessions.noisy_users(crawler).first().noisy
    assert not sessions.noisy_users(crawler.limit(700)).first().noisy


def test_decay_is_the_same_when_days_need_several_numbers(spark, sf001):
    actions = jobs.tables.actions(spark, sf001)
    dates = [dt.date(2016, 2, 20), dt.date(2016, 4, 10)]
    total = lambda rows: {(r["type"], r.days_before): (r.pairs, r.buyers) for r in rows.collect()}
    each = [total(interest.interest_decay(actions, [c])) for c in dates]
    assert total(interest.interest_decay(actions, dates)) == {k: (each[0][k][0] + each[1][k][0], each[0][k][1] + each[1][k][1]) for k in each[0]}


def test_time_weighted_scores_equal_a_plain_search(spark, sf001):
    actions, cutoff = jobs.tables.actions(spark, sf001), dt.date(2016, 3, 31)
    rates = jobs.interest_decay(spark, sf001)
    rate = {(r["type"], r.days_before): r.rate for r in rates.collect()}
    best, candidates = defaultdict(float), set()
    for r in actions.where("time >= '2016-03-16' AND time < '2016-03-31'").collect():
        best[r.user_id, r.sku_id] = max(best[r.user_id, r.sku_id], rate[r["type"], (cutoff - r.time.date()).days])
        if r.cate == 8:
            candidates.add((r.user_id, r.sku_id))
    found = {(r.user_id, r.sku_id): r.score for r in interest.time_weighted_scores(actions, rates, [cutoff], 8).collect()}
    assert found == {pair: best[pair] for pair in candidates}
    report = jobs.time_weighted_backtest(spark, sf001).collect()
    assert len(report) == 4 and all(0 <= r.score <= 1 for r in report)


def test_drift_equals_the_largest_gap_of_two_samples(spark):
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 9, (300, 2)).astype(float), rng.integers(2, 12, (200, 2)).astype(float)
    b[:, 1] = a[:200, 1]
    table = lambda rows: spark.createDataFrame(rows.tolist(), "x double, y double")
    found = {r.feature: r for r in feature_quality.feature_drift(table(a), table(b), ["x", "y"]).collect()}
    for k, name in enumerate("xy"):
        gap = max(abs(np.mean(a[:, k] <= v) - np.mean(b[:, k] <= v)) for v in range(12))
        assert math.isclose(found[name].drift, gap) and math.isclose(found[name].training_mean, a[:, k].mean())
        assert math.isclose(found[name].scoring_mean, b[:, k].mean())
    empty = feature_quality.feature_drift(table(a), table(a).limit(0), ["x"]).first()
    assert empty.drift is None and empty.scoring_mean is None and empty.training_mean is not None


def test_components_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 3))
    values = np.column_stack([base @ rng.normal(size=(3, 5)) * [1, 10, 0.1, 5, 2], np.full(400, 7.0)])
    names = list("abcdef")
    table = spark.createDataFrame(values.tolist(), ", ".join(f"{n} double" for n in names))
    found = principal.feature_components(table, names)
    rows = found.collect()
    scaled = (values[:, :5] - values[:, :5].mean(axis=0)) / values[:, :5].std(axis=0)
    variances = np.linalg.eigvalsh(scaled.T @ scaled / 400)[::-1]
    assert np.allclose([r.variance for r in rows], variances[: len(rows)]) and math.isclose(sum(variances), 5)
    assert rows[-1].cumulative_share >= 0.95 and all(r.cumulative_share < 0.95 for r in rows[:-1])
    assert all(r.loadings[5] == 0 and math.isclose(np.linalg.norm(r.loadings), 1) for r in rows)
    points = np.array([r.coordinates for r in principal.component_coordinates(table, found, names, ["a"]).collect()])
    assert np.allclose(np.cov(points.T, bias=True), np.diag(variances[: len(rows)]), atol=1e-9)
    assert principal.feature_components(table, ["f"]).count() == 0
