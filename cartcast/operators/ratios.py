"""Conversion ratios per user and per item, with median and zero fills.

For an entity with ``n4`` orders and ``nk`` actions of type ``k`` over all
history before the cut-off, the ratio is ``n4 / nk``; 0 when both are 0; and
when ``nk = 0 < n4`` (an infinite ratio) the median of the finite ratios over
entities with ``n4 > 0`` and ``nk > 0``, or 0 if there are none.

The exact median never gathers a whole group in one task. An approximate
quantile sketch (bounded memory, merged map-side) brackets the middle ranks in
a narrow value band; a second pass counts the values below the band and
builds a histogram of the band's distinct values, whose size is bounded by
the sketch's rank error rather than by the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.timeframe import filter_time
from cartcast.operators.windows import daily_events
from cartcast.session import materialize
from cartcast.settings import ACTION_TYPES, DEFAULT_SETTINGS, ORDER_TYPE, RATIO_TYPES, to_date

# Sketch accuracy: rank error at most m / ACCURACY for m values.
SKETCH_ACCURACY = 10000


def event_totals(events: DataFrame, key, cutoffs, history_start=DEFAULT_SETTINGS.history_start) -> DataFrame:
    """Per (cutoff, entity): actions of each type on days ``history_start .. cutoff - 1``.

    ``events`` has ``key``, ``day`` and ``action_1..action_6`` weights: the raw
    log as :func:`cartcast.operators.windows.daily_events` or stored daily counts.

    The cut-offs split the history into segments; segment ``s`` holds the
    days on or after ``s`` of the cut-offs and before the next one. Events are
    added up per entity and segment, and the totals at the ``j``-th cut-off are
    the sums of segments ``0..j``. Only the finished totals are repeated for
    cut-offs without new events, so the shuffle does not grow with the number
    of cut-offs.
    An entity appears at a cut-off when it has any event before it.
    """
    keys = [key] if isinstance(key, str) else list(key)
    dates = sorted({to_date(c) for c in cutoffs})
    start = to_date(history_start)
    rows = events.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(dates[-1])))
    segment = F.lit(0)
    for c in dates[:-1]:
        segment = segment + F.when(F.col("day") >= F.lit(c), F.lit(1)).otherwise(F.lit(0))
    sums = rows.groupBy(*keys, segment.alias("_seg")).agg(*[F.sum(f"action_{k}").alias(f"n{k}") for k in ACTION_TYPES])
    # Each window holds at most one row per cut-off.
    w = Window.partitionBy(*keys).orderBy("_seg")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = sums.select(*keys, "_seg", F.lead("_seg", 1, len(dates)).over(w).alias("_next"),
                          *[F.coalesce(F.sum(f"n{k}").over(so_far), F.lit(0)).cast("long").alias(f"n{k}") for k in ACTION_TYPES])
    served = F.slice(F.array(*[F.lit(c) for c in dates]), F.col("_seg") + 1, F.col("_next") - F.col("_seg"))
    return running.select(F.explode(served).alias("cutoff"), *keys, *[f"n{k}" for k in ACTION_TYPES])


def event_totals_for_keys(events: DataFrame, keys: list[str], cutoffs,
                          history_start=DEFAULT_SETTINGS.history_start) -> DataFrame:
    """:func:`event_totals` for several entity keys in one table.

    Each event counts once under every key; the output has ``entity`` (the
    key's name) and ``id`` in place of the key column.
    """
    totals = [event_totals(events, k, cutoffs, history_start)
              .select("cutoff", F.lit(k).alias("entity"), F.col(k).cast("long").alias("id"), *[f"n{k}" for k in ACTION_TYPES]) for k in keys]
    return reduce(DataFrame.unionByName, totals)


def entity_totals(actions: DataFrame, key: str, cutoffs, history_start=DEFAULT_SETTINGS.history_start) -> DataFrame:
    """Per (cutoff, entity): rows of each action type in ``[history_start, cutoff)`` of the raw log."""
    dates = sorted({to_date(c) for c in cutoffs})
    rows = filter_time(actions, to_date(history_start), dates[-1])
    return event_totals(daily_events(rows), key, dates, history_start)


def _finite_ratios_long(totals: DataFrame, key: str) -> DataFrame:
    """(cutoff, k, r) for every entity with n4 > 0 and nk > 0."""
    entries = F.array(*[
        F.struct(F.lit(k).alias("k"),
                 F.when(F.col(f"n{k}") > 0, F.col(f"n{ORDER_TYPE}") / F.col(f"n{k}")).alias("r"))
        for k in RATIO_TYPES
    ])
    return (totals.where(F.col(f"n{ORDER_TYPE}") > 0)
            .select("cutoff", F.explode(entries).alias("e"))
            .select("cutoff", F.col("e.k").alias("k"), F.col("e.r").alias("r"))
            .where(F.col("r").isNotNull()))


def exact_medians(values: DataFrame, group_cols: list[str], value_col: str = "r",
                  accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact median per group (mean of the two middle values for even counts).

    Output: ``group_cols``, ``entities`` (values in the group) and ``median``.
    Memory is bounded by the sketch error, whatever the group's size: the
    approximate quantiles at 0.5 -+ 3 / accuracy bracket the middle ranks, and
    only values inside that band are counted one by one. Should a band ever
    miss a middle rank, the job fails instead of returning a wrong median.
    """
    margin = 3.0 / accuracy
    stats = values.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("entities"),
        F.percentile_approx(value_col, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("q"),
    ).select(*group_cols, "entities", F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"))
    # One row per group: bounded by the number of cut-offs times ratio types.
    banded = values.join(F.broadcast(stats), list(group_cols), "inner")
    # Values below the band collapse onto one key that sorts first, values
    # above it onto one that sorts last; inside it, each distinct value keeps
    # its own key. The histogram is bounded by the band, not by the data.
    v = F.col(value_col)
    place = F.when(v < F.col("lo"), F.lit(-1)).when(v > F.col("hi"), F.lit(1)).otherwise(F.lit(0))
    hist = (banded.groupBy(*group_cols, place.alias("_place"),
                           F.when(place == 0, v).alias(value_col), "entities")
            .agg(F.count(F.lit(1)).alias("n")))
    w = (Window.partitionBy(*group_cols).orderBy("_place", value_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (hist.withColumn("upto", F.sum("n").over(w))
              .withColumn("first", F.col("upto") - F.col("n"))
              .where(F.col("_place") == 0))
    lower_rank = F.floor((F.col("entities") - 1) / 2)
    upper_rank = F.floor(F.col("entities") / 2)

    def at(rank):
        return F.min(F.when((F.col("first") <= rank) & (rank < F.col("upto")), F.col(value_col)))

    picked = ranked.groupBy(*group_cols).agg(at(lower_rank).alias("m1"), at(upper_rank).alias("m2"))
    return (stats.select(*group_cols, "entities")
            .join(picked, list(group_cols), "left")
            .select(*group_cols, "entities", F.when(
                F.col("m1").isNull() | F.col("m2").isNull(),
                F.raise_error(F.lit("the sketch's band missed a middle rank; raise the accuracy")).cast("double"))
                .otherwise((F.col("m1") + F.col("m2")) / 2).alias("median")))


def _median_grid(spark, cutoffs) -> DataFrame:
    """Every (cutoff, k) pair; its size is the number of cut-offs times five."""
    rows = [(to_date(c), k) for c in sorted({to_date(c) for c in cutoffs}) for k in RATIO_TYPES]
    return spark.createDataFrame(rows, "cutoff date, k int")


def ratio_medians(totals: DataFrame, key: str, entity: str, cutoffs, exact: bool = True,
                  accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per (cutoff, k): entities with a finite ratio, their median and how many take it.

    ``exact=False`` returns the sketch's median instead (rank error at most
    ``1 / accuracy`` of the entities), for monitoring very large cut-offs.
    """
    long = _finite_ratios_long(totals, key)
    if exact:
        med = exact_medians(long, ["cutoff", "k"], "r", accuracy)
    else:
        med = long.groupBy("cutoff", "k").agg(
            F.count(F.lit(1)).alias("entities"), F.percentile_approx("r", 0.5, accuracy).alias("median"))
    filled = totals.where(F.col(f"n{ORDER_TYPE}") > 0).groupBy("cutoff").agg(
        *[F.count_if(F.col(f"n{k}") == 0).alias(f"f{k}") for k in RATIO_TYPES])
    filled_long = filled.select("cutoff", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"f{k}").alias("filled")) for k in RATIO_TYPES])).alias("e")) \
        .select("cutoff", "e.k", "e.filled")
    grid = F.broadcast(_median_grid(totals.sparkSession, cutoffs))
    return (grid.join(F.broadcast(filled_long), ["cutoff", "k"], "left")
            .join(F.broadcast(med), ["cutoff", "k"], "left")
            .select("cutoff", "k",
                    F.lit(entity).alias("entity"),
                    F.col("median").cast("double").alias("median"),
                    F.coalesce(F.col("entities"), F.lit(0)).cast("long").alias("entities"),
                    F.coalesce(F.col("filled"), F.lit(0)).cast("long").alias("filled")))


def materialized(totals: DataFrame) -> DataFrame:
    """Write per-entity totals to the checkpoint folder once.

    The medians, the fill counts and the final ratios all read the totals;
    one materialised copy (one row per entity and cut-off, far smaller than
    the log) replaces recomputing them from the log for each reader.
    """
    return materialize(totals, "totals")


def conversion_ratios(totals: DataFrame, key: str, prefix: str, cutoffs, written: bool = False) -> DataFrame:
    """``{prefix}_{k}_ratio`` per (cutoff, entity), no null, NaN or infinity.

    ``written`` says the totals already come from a written table.
    """
    if not written:
        totals = materialized(totals)
    medians = ratio_medians(totals, key, prefix, cutoffs)
    wide = medians.groupBy("cutoff").agg(
        *[F.max(F.when(F.col("k") == k, F.col("median"))).alias(f"m{k}") for k in RATIO_TYPES])
    # One row per cut-off.
    joined = totals.join(F.broadcast(wide), ["cutoff"], "left")
    n4 = F.col(f"n{ORDER_TYPE}")
    cols = []
    for k in RATIO_TYPES:
        nk = F.col(f"n{k}")
        value = (F.when(nk > 0, n4 / nk)
                 .when(n4 == 0, F.lit(0.0))
                 .otherwise(F.coalesce(F.col(f"m{k}"), F.lit(0.0))))
        cols.append(value.cast("double").alias(f"{prefix}_{k}_ratio"))
    return joined.select("cutoff", key, *cols)


def user_conversion_ratios(actions: DataFrame, cutoffs, history_start=DEFAULT_SETTINGS.history_start) -> DataFrame:
    return conversion_ratios(entity_totals(actions, "user_id", cutoffs, history_start), "user_id", "user", cutoffs)


def product_conversion_ratios(actions: DataFrame, cutoffs, history_start=DEFAULT_SETTINGS.history_start) -> DataFrame:
    return conversion_ratios(entity_totals(actions, "sku_id", cutoffs, history_start), "sku_id", "product", cutoffs)


def all_ratio_medians(actions: DataFrame, cutoffs, history_start=DEFAULT_SETTINGS.history_start,
                      exact: bool = True) -> DataFrame:
    """Ten rows per cut-off: entity 'user' or 'product' times k in 1, 2, 3, 5, 6."""
    users = ratio_medians(materialized(entity_totals(actions, "user_id", cutoffs, history_start)), "user_id", "user",
                          cutoffs, exact)
    items = ratio_medians(materialized(entity_totals(actions, "sku_id", cutoffs, history_start)), "sku_id", "product",
                          cutoffs, exact)
    return users.unionByName(items).select("cutoff", "entity", "k", "median", "entities", "filled")


_RATIO_SQL = """
WITH totals AS (
  SELECT {key},
""" + ",\n".join(f"    count(*) FILTER (WHERE type = {k}) AS n{k}" for k in ACTION_TYPES) + """
  FROM user_actions
  WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-03-31'
  GROUP BY {key}
), med AS (
  SELECT
""" + ",\n".join(
    f"    median(CASE WHEN n4 > 0 AND n{k} > 0 THEN n4::DOUBLE / n{k} END) AS m{k}" for k in RATIO_TYPES
) + """
  FROM totals
)
SELECT {key},
""" + ",\n".join(
    f"  CASE WHEN n{k} > 0 THEN n4::DOUBLE / n{k} WHEN n4 = 0 THEN 0.0 ELSE coalesce(m{k}, 0.0) END AS {{prefix}}_{k}_ratio"
    for k in RATIO_TYPES
) + """
FROM totals, med
"""

# DuckDB statements of the user and item ratios at cut-off 2016-03-31.
USER_CONVERSION_RATIOS_SQL = _RATIO_SQL.format(key="user_id", prefix="user")
PRODUCT_CONVERSION_RATIOS_SQL = _RATIO_SQL.format(key="sku_id", prefix="product")

# DuckDB statement of the ten ratio medians at cut-off 2016-03-31.
RATIO_MEDIANS_SQL = """
WITH u AS (
  SELECT user_id AS id,
""" + ",\n".join(f"    count(*) FILTER (WHERE type = {k}) AS n{k}" for k in ACTION_TYPES) + """
  FROM user_actions WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-03-31' GROUP BY user_id
), p AS (
  SELECT sku_id AS id,
""" + ",\n".join(f"    count(*) FILTER (WHERE type = {k}) AS n{k}" for k in ACTION_TYPES) + """
  FROM user_actions WHERE time >= TIMESTAMP '2016-02-01' AND time < TIMESTAMP '2016-03-31' GROUP BY sku_id
), t AS (
  SELECT 'user' AS entity, * FROM u UNION ALL SELECT 'product' AS entity, * FROM p
), l AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT entity, {k} AS k, n4, n{k} AS nk FROM t" for k in RATIO_TYPES
) + """
)
SELECT entity, k::INT AS k,
       median(CASE WHEN n4 > 0 AND nk > 0 THEN n4::DOUBLE / nk END) AS median,
       count(*) FILTER (WHERE n4 > 0 AND nk > 0)::BIGINT AS entities,
       count(*) FILTER (WHERE n4 > 0 AND nk = 0)::BIGINT AS filled
FROM l GROUP BY entity, k
"""

# DuckDB statement of multi_cutoff_conversion_ratios for the twelve cut-offs of
# a full run (eight training, three backtest, one prediction).
MULTI_CUTOFF_CONVERSION_RATIOS_SQL = """
WITH c(cutoff) AS (VALUES """ + ", ".join(
    f"(DATE '{d}')" for d in ("2016-03-26", "2016-03-21", "2016-03-16", "2016-03-11", "2016-03-06", "2016-03-01",
                             "2016-02-25", "2016-02-20", "2016-03-31", "2016-04-05", "2016-04-10", "2016-04-16")) + """),
totals AS (
  SELECT c.cutoff, a.user_id,
""" + ",\n".join(f"    count(*) FILTER (WHERE a.type = {k}) AS n{k}" for k in ACTION_TYPES) + """
  FROM user_actions a JOIN c ON a.time >= TIMESTAMP '2016-02-01' AND a.time < c.cutoff
  GROUP BY c.cutoff, a.user_id
), med AS (
  SELECT cutoff,
""" + ",\n".join(
    f"    median(CASE WHEN n4 > 0 AND n{k} > 0 THEN n4::DOUBLE / n{k} END) AS m{k}" for k in RATIO_TYPES
) + """
  FROM totals GROUP BY cutoff
)
SELECT t.cutoff, t.user_id,
""" + ",\n".join(
    f"  CASE WHEN n{k} > 0 THEN n4::DOUBLE / n{k} WHEN n4 = 0 THEN 0.0 ELSE coalesce(m{k}, 0.0) END AS user_{k}_ratio"
    for k in RATIO_TYPES
) + """
FROM totals t JOIN med USING (cutoff)
"""
