"""Items that the same users order: association rules, picks from them, and communities.

A user's basket is the set of items they ordered. Pairs are counted within
baskets, which grows with the square of a basket, so items in too few baskets
go first and large baskets are cut into blocks whose pairs spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.timeframe import filter_time
from cartcast.session import discard, materialize

ORDER = 4
#: Items of a basket that meet each other in one task.
BLOCK_ITEMS = 256


def baskets(actions: DataFrame, start, cutoff) -> DataFrame:
    """Distinct ``user_id, sku_id`` ordered in ``[start, cutoff)``; repeated orders count once."""
    return filter_time(actions.where(F.col("type") == ORDER), start, cutoff).select("user_id", "sku_id").distinct()


def item_users(held: DataFrame) -> DataFrame:
    return held.groupBy("sku_id").agg(F.count("*").alias("item_users"))


def shared_baskets(held: DataFrame, min_users: int = 2, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of items that at least ``min_users`` baskets both hold: ``sku_id < other_sku_id, users``."""
    frequent = item_users(held).where(F.col("item_users") >= min_users)
    kept = held.join(frequent, "sku_id", "left_semi")
    sizes = kept.groupBy("user_id").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block_items)
    dealt = kept.join(sizes, "user_id").select("user_id", "sku_id", F.pmod(F.xxhash64("sku_id"), blocks).alias("own"),
                                               F.sequence(F.lit(0).cast("bigint"), blocks - 1).alias("all"))
    dealt = materialize(dealt, "basket-blocks")
    # Every two blocks of a basket meet under a key of their own.
    first = dealt.select("user_id", "sku_id", F.col("own").alias("a"), F.explode("all").alias("b"))
    second = dealt.select("user_id", F.col("sku_id").alias("other_sku_id"), F.explode("all").alias("a"), F.col("own").alias("b"))
    pairs = first.join(second, ["user_id", "a", "b"]).where("sku_id < other_sku_id")
    return pairs.groupBy("sku_id", "other_sku_id").agg(F.count("*").alias("users")).where(F.col("users") >= min_users)


def association_rules(held: DataFrame, min_users: int = 2) -> DataFrame:
    """Support, confidence and lift of every ordered pair of items that enough baskets share.

    ``users`` baskets hold both. Lift is computed alike in both directions, so
    it is equal there to the last digit.
    """
    pairs = shared_baskets(held, min_users)
    both = pairs.select(F.inline(F.array(
        F.struct("sku_id", "other_sku_id", "users"),
        F.struct(F.col("other_sku_id").alias("sku_id"), F.col("sku_id").alias("other_sku_id"), "users"))))
    items = item_users(held)
    others = items.select(F.col("sku_id").alias("other_sku_id"), F.col("item_users").alias("other_users"))
    everyone = held.agg(F.count_distinct("user_id").alias("everyone"))
    rows = both.join(items, "sku_id").join(others, "other_sku_id").join(F.broadcast(everyone))
    return rows.select(
        "sku_id", "other_sku_id", "users", (F.col("users") / F.col("everyone")).alias("support"),
        (F.col("users") / F.col("item_users")).alias("confidence"),
        (F.col("users") * F.col("everyone") / (F.col("item_users") * F.col("other_users"))).alias("lift"),
        (F.col("users") * F.col("everyone") > F.col("item_users") * F.col("other_users")).alias("attracts"))


def associated_picks(held: DataFrame, products: DataFrame, min_users: int = 2) -> DataFrame:
    """For each user the catalogue item that their orders suggest most: ``user_id, sku_id, score``.

    Only rules whose items attract each other (lift above 1) count, and nobody
    gets an item they have. The score is the rule's confidence; the lowest item
    id wins ties. A basket of ``n`` items can rule out at most ``n - 1`` of an
    item's suggestions, so only the first ``n`` of them are looked at.
    """
    rules = association_rules(held, min_users).where("attracts").join(
        products.select(F.col("sku_id").alias("other_sku_id")).distinct(), "other_sku_id", "left_semi")
    best_first = Window.partitionBy("sku_id").orderBy(F.desc("confidence"), "other_sku_id")
    rules = rules.select("sku_id", "other_sku_id", "confidence", F.row_number().over(best_first).alias("place"))
    sized = held.join(held.groupBy("user_id").agg(F.count("*").alias("size")), "user_id")
    offers = sized.join(rules, "sku_id").where("place <= size").select("user_id", F.col("other_sku_id").alias("sku_id"), "confidence")
    best = offers.join(held, ["user_id", "sku_id"], "left_anti").groupBy("user_id").agg(
        F.max(F.struct("confidence", (-F.col("sku_id")).alias("minus_id"))).alias("best"))
    return best.select("user_id", (-F.col("best.minus_id")).alias("sku_id"), F.col("best.confidence").alias("score"))


def _lowest_reachable(links: DataFrame) -> DataFrame:
    """The lowest item that a chain of ``a, b`` links joins to each linked item: ``sku_id, community``.

    In every turn each item tells its neighbours the lowest id it knows of, and
    then takes over what that item knows, so long chains shorten by leaps.
    """
    both = materialize(links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))), "links")
    known = materialize(both.groupBy(F.col("a").alias("sku_id")).agg(F.least(F.min("a"), F.min("b")).alias("community")), "communities")
    while True:
        told = both.join(known, F.col("b") == F.col("sku_id")).groupBy("a").agg(F.min("community").alias("told"))
        nearer = known.join(told, F.col("sku_id") == F.col("a")).select("sku_id", F.col("community").alias("last"), F.least("community", "told").alias("at"))
        leap = known.select(F.col("sku_id").alias("at"), F.col("community").alias("beyond"))
        after = materialize(nearer.join(leap, "at").select("sku_id", "last", F.least("at", "beyond").alias("community")), "communities")
        discard(known)
        known = after.drop("last")
        if after.where("community < last").isEmpty():
            return known


def item_communities(held: DataFrame, min_users: int = 2, percent: int = 5) -> DataFrame:
    """Groups of items that chains of shared baskets join: ``sku_id, community, items``.

    Two items are linked if enough baskets hold both and these are at least
    ``percent`` of the baskets that hold either. A community is named by its
    lowest item; an item without links is one of its own.
    """
    items = item_users(held)
    others = items.select(F.col("sku_id").alias("other_sku_id"), F.col("item_users").alias("other_users"))
    pairs = shared_baskets(held, min_users).join(items, "sku_id").join(others, "other_sku_id")
    either = F.col("item_users") + F.col("other_users") - F.col("users")
    links = pairs.where(F.col("users") * 100 >= either * percent).select(F.col("sku_id").alias("a"), F.col("other_sku_id").alias("b"))
    named = items.join(_lowest_reachable(links), "sku_id", "left").select("sku_id", F.coalesce("community", "sku_id").alias("community"))
    return named.join(named.groupBy("community").agg(F.count("*").alias("items")), "community").select("sku_id", "community", "items")


# DuckDB statement of the rules at cut-off 2016-04-16 with two users at least.
ITEM_ASSOCIATIONS_SQL = """
WITH b AS (SELECT DISTINCT user_id, sku_id FROM user_actions WHERE type = 4 AND time >= '2016-02-01' AND time < '2016-04-16'),
u AS (SELECT sku_id, count(*) AS n FROM b GROUP BY sku_id), e AS (SELECT count(DISTINCT user_id) AS n FROM b)
SELECT x.sku_id, y.sku_id AS other_sku_id, count(*)::BIGINT AS users, count(*) / any_value(e.n) AS support,
  count(*) / any_value(u.n) AS confidence, count(*) * any_value(e.n) / (any_value(u.n) * any_value(v.n)) AS lift
FROM b x JOIN b y ON x.user_id = y.user_id AND x.sku_id <> y.sku_id
JOIN u ON u.sku_id = x.sku_id JOIN u v ON v.sku_id = y.sku_id CROSS JOIN e
GROUP BY x.sku_id, y.sku_id HAVING count(*) >= 2
"""
