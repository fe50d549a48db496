"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes gives two signature values, its
minimum and its maximum, so half as many permutations are evaluated as with
minima alone. Bands of the signature propose candidates, and every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.components import connected_components
from cartcast.llm.wordhash import mix, shingle_sets
from cartcast.session import discard, materialize

#: Signature values per band, and bands. Half of the bands hold minima, half
#: maxima. Two texts of similarity 0.85 miss all bands with probability 2e-7,
#: two of similarity 0.8 with 8e-5.
ROWS, BANDS = 7, 40
#: Shingles times permutations evaluated at once (four bytes each).
_BLOCK = 1 << 10
#: Bits of a set's bitmap, and members of a bucket that one task compares at once.
BITS, BLOCK = 1 << 12, 1 << 11

_random = np.random.default_rng(20160416)
_FACTORS = _random.integers(0, 1 << 32, ROWS * BANDS // 2, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, ROWS * BANDS // 2, dtype=np.uint64).astype(np.uint32)
_WEIGHTS = _random.integers(0, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)


def _signature(found: np.ndarray) -> np.ndarray:
    """Minima, then maxima, of the hashes under every permutation."""
    values = (found >> np.uint64(32)).astype(np.uint32)
    low = high = None
    for at in range(0, len(values), _BLOCK):
        permuted = np.multiply.outer(_FACTORS, values[at : at + _BLOCK])
        permuted += _SHIFTS[:, None]
        a, b = permuted.min(axis=1), permuted.max(axis=1)
        low, high = (a, b) if low is None else (np.minimum(low, a), np.maximum(high, b))
    return np.concatenate([low, high])


def _bands(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal values in the same band."""
    values = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    return mix((values * _WEIGHTS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _sign(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, signatures = [], [], []
            for found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                nodes.append(int(mix(found).sum(dtype=np.uint64)))
                if len(found):
                    signatures.append(_signature(found))
            sizes = np.array(sizes, np.int64)
            ends = np.concatenate(([0], np.cumsum((sizes > 0) * BANDS))).astype(np.int32)
            keys = _bands(np.array(signatures)).ravel() if signatures else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(np.array(nodes, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64)))],
                names=["id", "n_shingles", "node", "bands"])
    return sign


def _confirm(width: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(0), batch.column(1)
            keep = np.zeros(len(batch), bool)
            last, left = None, None
            # Rows come sorted by one end, so its text is hashed once per run.
            for k, right in enumerate(shingle_sets(batch.column(3), width)):
                if a[k] != last:
                    last, left = a[k], next(shingle_sets(batch.column(2).slice(k, 1), width))
                both = len(left) + len(right) - len(np.union1d(left, right))
                keep[k] = 100 * both >= percent * (len(left) + len(right) - both)
            kept = pa.array(keep)
            yield pa.RecordBatch.from_arrays([a.filter(kept), b.filter(kept)], names=["a", "b"])
    return confirm


def _bitmaps(width: int):
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for found in shingle_sets(batch.column(1), width):
                bits = np.zeros(BITS, bool)
                bits[(found & np.uint64(BITS - 1)).astype(np.int64)] = True
                maps.append(np.packbits(bits).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(maps, pa.binary())], names=["node", "bits"])
    return draw


def _may_be_close(rows: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one block that may be similar enough, judged by their bitmaps.

    A bit that only one set has stands for a shingle that the other lacks, so
    the bound on what both share is certain and no similar pair is left out.
    """
    node, n, component = (rows[c].to_numpy() for c in ("node", "n", "component"))
    apart = rows["apart"].to_numpy(zero_copy_only=False)
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(len(node), -1)
    others = np.flatnonzero(~apart)
    sizes, maps, groups = n[others], bits[others], component[others]
    left, right = [], []
    for k in np.flatnonzero(apart):
        near = np.flatnonzero((groups != component[k]) & (100 * np.minimum(sizes, n[k]) >= percent * np.maximum(sizes, n[k])))
        only = np.bitwise_count(bits[k] & ~maps[near]).sum(axis=1, dtype=np.int64)
        lacks = np.bitwise_count(maps[near] & ~bits[k]).sum(axis=1, dtype=np.int64)
        both = np.minimum(n[k] - only, sizes[near] - lacks)
        near = near[100 * both >= percent * (n[k] + sizes[near] - both)]
        left.append(np.full(len(near), node[k]))
        right.append(node[others[near]])
    a, b = np.concatenate(left or [node[:0]]), np.concatenate(right or [node[:0]])
    return np.minimum(a, b), np.maximum(a, b)


def _compare(percent: int):
    """Compare the members of each block; rows come sorted by block."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close(table: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
            pairs = [_may_be_close(table.slice(a, b - a), percent) for a, b in zip(ends[:-1], ends[1:])]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([p[k] for p in pairs])) for k in (0, 1)], names=["a", "b"])

        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            block = table["block"].to_numpy()
            ends = np.concatenate(([0], np.flatnonzero(block[1:] != block[:-1]) + 1))
            if len(ends) > 1:
                yield close(table, ends)
            held = table.slice(ends[-1])
        if held is not None and len(held):
            yield close(held, np.array([0, len(held)]))
    return compare


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap enough.

    Two documents are linked when their sets share at least ``percent``
    hundredths of their union; groups are what links connect. Returns one row
    per row of ``docs``: the id, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id of the group) and ``kept`` (whether the row
    has that id).

    Null, empty and blank texts have no shingles and stay alone. A text of
    fewer than ``width`` words has its whole sequence as its only shingle.
    Rows with a null id are grouped with nothing: their ``component_id`` is
    null and they are kept. Rows that repeat an id share one fate. Other
    columns, whatever their names, are not read.

    Copies are first reduced to one node per distinct set, so a group of equal
    texts never meets itself. Within a bucket of equal band keys every node is
    compared with two leaders; only nodes that are then still apart from their
    leader's group are compared with the other members, in blocks of bounded
    size and by bitmaps that rule out most pairs for certain.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    signed = materialize(
        rows.mapInArrow(_sign(width), f"id {id_type}, n_shingles bigint, node bigint, bands array<bigint>"),
        "signatures")
    linkable = signed.where("id IS NOT NULL AND n_shingles > 0")

    member = linkable.select(F.explode("bands").alias("key"), "node", F.col("n_shingles").alias("n"))
    shared = member.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    buckets = materialize(member.join(shared.select("key"), "key").distinct(), "buckets")

    chosen = linkable.groupBy("node").agg(F.min("id").alias("id")).join(
        buckets.select("node").distinct(), "node", "left_semi")
    texts = materialize(rows.join(chosen, "id").dropDuplicates(["node"]).select("node", "text"), "texts")

    close = F.expr(f"100 * least(n, other_n) >= {int(percent)} * greatest(n, other_n)")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        left = texts.select(F.col("node").alias("a"), F.col("text").alias("a_text"))
        right = texts.select(F.col("node").alias("b"), F.col("text").alias("b_text"))
        both = pairs.join(right, "b").join(left, "a").select("a", "b", "a_text", "b_text")
        return materialize(both.mapInArrow(_confirm(width, percent), "a bigint, b bigint"), name)

    leaders = buckets.groupBy("key").agg(*(
        F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("rank"), F.col("node").alias("a"), F.col("n").alias("other_n")))
        .alias(f"leader{turn}") for turn in range(2)))
    led = buckets.join(leaders, "key")
    starred = led.select("node", "n", F.explode(F.array("leader0", "leader1")).alias("leader")).select(
        "node", "n", "leader.a", "leader.other_n")
    first = confirmed(starred.where(close).where("a != node").select("a", F.col("node").alias("b")).distinct(), "links")

    groups = materialize(connected_components(first), "groups")
    placed = buckets.join(groups, "node", "left").select(
        "key", "node", "n", F.coalesce("component", "node").alias("component"))
    heads = placed.join(leaders.select("key", F.col("leader0.a").alias("node")), ["key", "node"], "left_semi").select(
        "key", F.col("component").alias("head"))
    apart = F.col("component") != F.col("head")
    open_buckets = placed.join(heads, "key").groupBy("key", "head").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"), F.ceil(F.count(F.when(apart, 1)) / BLOCK).alias("apart_blocks"))
    members = placed.join(open_buckets.where("apart_blocks > 0"), "key").withColumn("apart", F.explode(
        F.when(apart, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))
    # Every block of nodes that are apart meets every block of members once.
    own, other = F.when(F.col("apart"), F.col("apart_blocks")).otherwise(F.col("blocks")), F.when(
        F.col("apart"), F.col("blocks")).otherwise(F.col("apart_blocks"))
    members = members.select(
        "key", "node", "n", "component", "apart", F.pmod(F.xxhash64("node"), own).alias("own"),
        F.explode(F.sequence(F.lit(0), other - 1)).alias("other"))
    members = members.withColumn("block", F.when(F.col("apart"), F.struct("own", "other")).otherwise(
        F.struct(F.col("other").alias("own"), F.col("own").alias("other"))))
    maps = texts.join(members.select("node").distinct(), "node", "left_semi").select("node", "text").mapInArrow(
        _bitmaps(width), "node bigint, bits binary")
    blocks = members.join(maps, "node").select(
        F.xxhash64("key", "block").alias("block"), "node", "n", "component", "apart", "bits")
    rest = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(
        _compare(percent), "a bigint, b bigint").distinct()
    tested = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    second = confirmed(rest.join(tested, ["a", "b"], "left_anti"), "links")

    final = materialize(connected_components(
        second.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))), "groups")
    component = linkable.join(final, "node", "left").select(
        "node", "id", F.coalesce("component", "node").alias("component"))
    smallest = component.groupBy("component").agg(F.min("id").alias("component_id"))
    named = component.select("node", "component").distinct().join(smallest, "component").select("node", "component_id")
    named = materialize(named, "components")
    discard(buckets, texts, first, second, groups, final)
    result = signed.drop("bands").withColumn("linked", F.expr("CASE WHEN id IS NOT NULL AND n_shingles > 0 THEN node END"))
    result = result.join(named.withColumnRenamed("node", "linked"), "linked", "left")
    return result.select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id")))
