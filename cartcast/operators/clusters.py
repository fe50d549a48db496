"""Clusters of users with similar shopping behaviour."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.timeframe import filter_time
from cartcast.session import materialize
from cartcast.settings import ACTION_TYPES

AXES = [f"x{k}" for k in ACTION_TYPES]
#: Share of users that may be nearer to another cluster's mean when clustering ends.
SETTLED = 0.005


def _map_points(rows: DataFrame, first: str, function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` to batches of the column ``first`` and the points beside it; it returns columns."""
    names = [column.split()[0] for column in schema.split(", ")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in function(batch.column(0).to_numpy(), np.column_stack(batch.columns[1:]))], names)

    return rows.select(first, *AXES).mapInArrow(apply, schema)


def _squares(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centers) ** 2).sum(axis=2)


def _farthest(points: DataFrame, centers: np.ndarray) -> np.ndarray | None:
    """The point that adds most to the squared distances of all users, or None if all lie on a centre."""
    def best(users: np.ndarray, at: np.ndarray) -> list:
        weight = users * (_squares(at, centers).min(axis=1) if len(centers) else 1.0)
        return [weight[[weight.argmax()]], *at[[weight.argmax()]].T]

    axes = ", ".join(f"{x} double" for x in AXES)
    found = _map_points(points, "users", best, f"weight double, {axes}").agg(F.max(F.struct("weight", *AXES)).alias("best")).first().best
    return np.array(found[1:]) if found and found.weight > 0 else None


def user_clusters(actions: DataFrame, start, cutoff, clusters: int = 8) -> DataFrame:
    """Group users by how often they do what: ``user_id, cluster, distance``.

    A user's point has the logarithm of one plus the count of each action type
    in ``[start, cutoff)``. The distance is that to the mean of the cluster.
    Users with equal points share a cluster, so the rounds run on distinct
    points and their number of users; only sums per cluster reach the driver.
    With fewer distinct points than ``clusters`` each is a cluster. Rows
    without a user are left out.
    """
    users = materialize(filter_time(actions.where("user_id IS NOT NULL"), start, cutoff).groupBy("user_id").agg(
        *(F.log1p(F.count_if(F.col("type") == k)).alias(x) for k, x in zip(ACTION_TYPES, AXES))), "user-points")
    points = materialize(users.groupBy(*AXES).agg(F.count("*").alias("users")), "points")
    centers = np.empty((0, len(AXES)))
    while len(centers) < clusters and (far := _farthest(points, centers)) is not None:
        centers = np.vstack([centers, far])
    before, sums = None, ", ".join(f"{x} double" for x in AXES)
    while len(centers):
        def total(users: np.ndarray, at: np.ndarray) -> list:
            own = _squares(at, centers).argmin(axis=1)
            moved = users * (own != _squares(at, before).argmin(axis=1)) if before is not None else users
            add = lambda weights: np.bincount(own, weights, len(centers))
            return [np.arange(len(centers)), add(users), add(moved), *(add(users * x) for x in at.T)]

        # One pass finds who is nearer to another mean than to the own one, and the next means.
        found = _map_points(points, "users", total, f"cluster bigint, users double, moved double, {sums}").groupBy("cluster").agg(
            *(F.sum(c).alias(c) for c in ("users", "moved", *AXES))).orderBy("cluster").toPandas().to_numpy()[:, 1:]
        if found[:, 1].sum() <= SETTLED * found[:, 0].sum():
            break
        empty = np.flatnonzero(found[:, 0] == 0)
        means = found[:, 2:] / np.maximum(found[:, :1], 1)
        if len(empty):
            # An empty cluster starts anew where the others fit worst.
            means[empty[0]] = _farthest(points, np.delete(means, empty, axis=0))
        before, centers = None if len(empty) else centers, means

    def assign(ids: np.ndarray, at: np.ndarray) -> list:
        own = _squares(at, before).argmin(axis=1)
        return [ids, own.astype(np.int32), np.sqrt(((at - centers[own]) ** 2).sum(axis=1))]

    return _map_points(users, "user_id", assign, "user_id bigint, cluster int, distance double")
