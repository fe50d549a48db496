"""The few directions that hold most of the features' variation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feature_components(features: DataFrame, names: list[str], share: float = 0.95) -> DataFrame:
    """Principal components of the standardised features, as few as hold ``share`` of their variance.

    Returns ``component`` from 1, its ``variance``, ``share`` and
    ``cumulative_share``, and ``loadings``, one weight for each name. Spark sums
    up the correlations in one pass; only that matrix, as wide as there are
    features, reaches the driver. Constant features have no weight, and if all
    are constant there are no components.
    """
    schema = "component int, variance double, share double, cumulative_share double, loadings array<double>"
    varies = features.agg(*(F.coalesce(F.min(n) != F.max(n), F.lit(False)).alias(n) for n in names)).first()
    varying = [k for k, n in enumerate(names) if varies[n]]
    if not varying:
        return features.sparkSession.createDataFrame([], schema)
    vectors = VectorAssembler(inputCols=[names[k] for k in varying], outputCol="vector").transform(features)
    variances, directions = np.linalg.eigh(Correlation.corr(vectors.select("vector"), "vector").first()[0].toArray())
    variances, directions = np.clip(variances[::-1], 0, None), directions[:, ::-1]
    shares = variances / len(varying)
    kept = int(np.searchsorted(np.cumsum(shares), share * (1 - 1e-12))) + 1
    loadings = np.zeros((kept, len(names)))
    loadings[:, varying] = directions[:, :kept].T
    rows = zip(range(1, kept + 1), variances.tolist(), shares.tolist(), np.cumsum(shares).tolist(), loadings.tolist())
    return features.sparkSession.createDataFrame(list(rows), schema)


def component_coordinates(features: DataFrame, components: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """Each row's ``keep`` columns and its ``coordinates`` on the components."""
    weights = np.array([r.loadings for r in components.orderBy("component").collect()]).reshape(-1, len(names))
    moments = features.agg(*(F.array(F.avg(n), F.stddev_pop(F.col(n).cast("double"))).alias(n) for n in names)).first()
    mean, spread = np.array([moments[n] if moments[n][0] is not None else [0, 1] for n in names], float).T
    spread[spread == 0] = 1

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([batch.column(n).cast(pa.float64()).to_numpy(zero_copy_only=False) for n in names]).T
            found = (values - mean) / spread @ weights.T
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(list(found), pa.list_(pa.float64()))], [*keep, "coordinates"])

    rows = features.select(*dict.fromkeys([*keep, *names]))
    return rows.mapInArrow(project, features.select(*keep).withColumn("coordinates", F.array(F.lit(0.0))).schema)
