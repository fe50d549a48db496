"""The trie of conversations that share their first turns.

Depth is halved again and again: a conversation is cut in the middle, its
first half is named, and both halves go on alike, the second under the name of
the first. All halves of one length are handled in one job, so ``longest``
turns take about log2(longest) jobs. Totals of subtrees climb the same way:
the forests below a cut are grafted onto the upper half that they hang from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.places import number_rows
from cartcast.session import materialize

ROOT = hashlib.sha256(b"root").digest()


def _name(*parts: Column) -> Column:
    """A name for what the parts (names of fixed length) say together."""
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _halves(turns: DataFrame, longest: int) -> list[DataFrame]:
    """Names of runs of 1, 2, 4 ... turns: ``conv, at, name`` and the names of their halves, ``left`` and ``right``."""
    found = [turns.select("conv", "at", "name")]
    while 1 << len(found) - 1 < longest:
        side = lambda k: F.max(F.when(F.col("at") % 2 == k, F.col("name")))
        pairs = found[-1].groupBy("conv", F.floor(F.col("at") / 2).alias("at")).agg(side(0).alias("left"), side(1).alias("right"))
        # A run that ends early needs no name: nothing follows it.
        found.append(materialize(pairs.withColumn("name", _name(F.col("left"), F.coalesce("right", F.lit(b"")))), "halves"))
    return found


def _ways(turns: DataFrame, longest: int) -> DataFrame:
    """For every turn the names of all turns before it (``parent``) and with it (``node``)."""
    halves = _halves(turns, longest)
    ways = halves[-1].withColumn("parent", F.lit(ROOT)).withColumn("node", _name(F.col("parent"), F.col("name")))
    for half in reversed(halves[:-1]):
        cut = ways.select("conv", "at", "parent", "node", "right", _name(F.col("parent"), F.col("left")).alias("cut"))
        first = F.struct((F.col("at") * 2).alias("at"), F.col("parent").alias("parent"), F.col("cut").alias("node"))
        second = F.struct((F.col("at") * 2 + 1).alias("at"), F.col("cut").alias("parent"), F.col("node").alias("node"))
        both = F.array_compact(F.array(first, F.when(F.col("right").isNotNull(), second)))
        ways = cut.select("conv", F.inline(both)).join(half, ["conv", "at"])
    return ways.select("conv", "at", "parent", "node")


def _graft(nodes: DataFrame, ways: DataFrame, longest: int) -> DataFrame:
    """``nodes`` with ``leaves`` and ``saved`` summed over their subtrees."""
    half = 1
    while half < longest:
        place = F.col("depth") - 1
        # What hangs below a cut, by the node above it; any of its conversations knows the way up.
        forests = nodes.where(place % (2 * half) == half).groupBy("parent").agg(
            F.min("conv_id").alias("conv"), F.first("depth").alias("depth"), F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        above = forests.select("conv", "more_leaves", "more_saved", F.explode(F.sequence(place - half, place - 1)).alias("at"))
        grafts = above.join(ways.select("conv", "at", "node"), ["conv", "at"]).groupBy("node").agg(
            F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"))
        nodes = nodes.join(grafts, "node", "left")
        for total in ("leaves", "saved"):
            nodes = nodes.withColumn(total, F.col(total) + F.coalesce(f"more_{total}", F.lit(0)))
        nodes = materialize(nodes.drop("more_leaves", "more_saved"), "totals")
        half *= 2
    return nodes


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal nodes: its first place and its ids, joined by commas."""
    for batch in batches:
        if not batch.num_rows:
            continue
        node, line, ids = batch.columns
        changes = pc.indices_nonzero(pc.not_equal(node.slice(1), node.slice(0, len(node) - 1))).to_pylist()
        starts, ids = [0, *(k + 1 for k in changes)], ids.to_pylist()
        texts = [",".join(ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])]
        yield pa.RecordBatch.from_arrays([node.take(starts), line.take(starts), pa.array(texts, pa.string())], ["node", "line", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each node, fed piece by piece."""
    last, running = None, None
    for batch in batches:
        found = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if node == last:
                running.update(b",")
            else:
                if running:
                    found.append((last, running.hexdigest()))
                last, running = node, hashlib.sha256()
            running.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.binary()), pa.array([h for _, h in found], pa.string())], ["node", "ends_sha256"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([running.hexdigest()])], ["node", "ends_sha256"])


def _ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node.

    A hash has to see all ids in order, but never at once: sorted ranges are
    joined to long texts first, and one task streams the few texts of a node.
    """
    partitions = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = ends.repartitionByRange(partitions, "node", "conv").sortWithinPartitions("node", "conv")
    pieces = in_order.select("node", F.monotonically_increasing_id().alias("line"), F.col("conv").cast("string").alias("ids")).mapInArrow(
        _join_ids, "node binary, line bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "line").mapInArrow(_hash_ids, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Every distinct sequence of first turns of the ``conversations``, as one node each.

    ``turns`` has the id, ``turn``, ``role`` and ``text``; ``conversations``
    has the ids, also those without turns. Turns go by their number, null
    first, then by a hash of what they say. Null roles and texts are empty;
    turns that say the same in the same role are equal. Rows with a null id are
    ignored, repeated ids in ``conversations`` count once, and other columns
    are not read. Without conversations there is no node, not even the root.

    Returns the id of the smallest member (a conversation that starts so), the
    ``depth``, ``parent_conv_id`` (the parent's smallest member, null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes
    of the subtree), ``saved_tokens`` (bytes of text in the subtree that need
    no second reading: members less one, times the node's own text) and
    ``ends_sha256`` (of the ids that end here, ascending and joined by commas).
    """
    empty = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    said = F.concat(F.octet_length(empty("role")).cast("string"), F.lit(":"), empty("role"), empty("text"))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), "turn", F.unhex(F.sha2(said, 256)).alias("name"), F.octet_length(empty("text")).cast("bigint").alias("bytes"))
    rows = materialize(number_rows(materialize(rows, "turns"), "conv", ["turn", "name"]), "numbered-turns")
    every = materialize(conversations.select(F.col(id_col).alias("conv")).where("conv IS NOT NULL").distinct(), "conversations")
    longest = rows.agg(F.max("of")).first()[0] or 0
    ways = materialize(_ways(rows, longest).join(rows.select("conv", "at", "of", "bytes"), ["conv", "at"]), "ways")

    root = every.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = ways.groupBy("node", "parent", (F.col("at") + 1).alias("depth")).agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"))
    nodes = nodes.unionByName(root.select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("bigint").alias("depth"), "conv_id", "n_convs",
        F.lit(0).cast("bigint").alias("bytes")))
    nodes = materialize(nodes, "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("bigint").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    nodes = _graft(materialize(nodes, "totals"), ways, longest)
    whole = nodes.where("depth = 1").agg(F.sum("leaves").alias("all_leaves"), F.sum("saved").alias("all_saved"))

    members = every.join(ways.where("at = of - 1").select("conv", "node"), "conv", "left")
    ends = _ends(materialize(members.select("conv", F.coalesce("node", F.lit(ROOT)).alias("node")), "ends"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    at_root = F.col("depth") == 0
    return nodes.join(parents, "parent", "left").join(ends, "node", "left").join(F.broadcast(whole)).select(
        F.col("conv_id").alias(id_col), "depth", "parent_conv_id", "n_convs", "n_children",
        F.when(at_root, F.coalesce("all_leaves", "leaves")).otherwise(F.col("leaves")).alias("n_leaves"),
        F.when(at_root, F.coalesce("all_saved", "saved")).otherwise(F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
