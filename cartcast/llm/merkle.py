"""A hash tree over a dataset that proves single rows against one root.

Rows are leaves of their group's tree (three children to a node) and the
groups' roots are leaves of a last tree. A parent keeps the state that its
hash had before each child, so a changed child is folded to a new root from
there: the hash resumes with the replacement and the siblings to its right.

Trees are cut into runs of 3 ** ``LEVELS`` leaves. One task hashes a run, the
runs' roots form the next storey, and so on, so no task holds a whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.places import number_rows
from cartcast.llm.sha_states import START, absorb, finish, hex_text
from cartcast.session import materialize

FAN_OUT, LEVELS = 3, 7
#: A parent: its children, the state before each of them, their number, and (on a path) the child that the path comes from.
PARENT = np.dtype([("states", np.uint32, (FAN_OUT, 8)), ("children", np.uint32, (FAN_OUT, 8)), ("size", np.int64), ("slot", np.int64)])
_KEY = "tree string, run bigint"


def record_hash(*columns: Column) -> Column:
    """SHA-256 of values that are told apart: ``-`` for a null, else the byte length, a colon and the value."""
    def written(column: Column) -> Column:
        value = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*(written(c) for c in columns)), 256))


def _numbers(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), ">u4").astype(np.uint32).reshape(-1, 8)


def _bytes(digests: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in digests.astype(">u4")]


def _parents(children: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parents of every three consecutive nodes, and their digests."""
    found = np.zeros(-(-len(children) // FAN_OUT), PARENT)
    padding = np.zeros((len(found) * FAN_OUT - len(children), 8), np.uint32)
    found["children"] = np.concatenate([children, padding]).reshape(-1, FAN_OUT, 8)
    found["size"] = np.minimum(len(children) - FAN_OUT * np.arange(len(found)), FAN_OUT)
    state = np.tile(START, (len(found), 1))
    for slot in range(FAN_OUT):
        held = found["size"] > slot
        found["states"][held, slot] = state[held]
        state[held] = absorb(state[held], found["children"][held, slot])
    return found, finish(state, found["size"])


def _levels_left(leaves: int) -> int:
    """How often a tree of so many nodes is hashed until one remains."""
    left = 0
    while leaves > 1:
        leaves, left = -(-leaves // FAN_OUT), left + 1
    return left


def _hash_run(key: tuple, rows: pa.Table, levels: int) -> pa.Table:
    rows = rows.sort_by("at")
    nodes, found = _numbers(rows["digest"]), []
    for _ in range(min(levels, _levels_left(rows["of"][0].as_py()))):
        parents, nodes = _parents(nodes)
        found.append(parents)
    held = np.concatenate(found).tobytes() if found else b""
    return pa.table({"tree": [key[0].as_py()], "run": [key[1].as_py()], "leaves": [len(rows)], "of": [rows["of"][0].as_py()],
                     "parents": pa.array([held], pa.binary()), "digest": pa.array(_bytes(nodes), pa.binary())})


def _by_level(parents: bytes, leaves: int) -> list[np.ndarray]:
    held, levels, at = np.frombuffer(parents, PARENT), [], 0
    while at < len(held):
        leaves = -(-leaves // FAN_OUT)
        levels.append(held[at : at + leaves])
        at += leaves
    return levels


def _storeys(leaves: DataFrame, name: str, levels: int) -> list[DataFrame]:
    """Runs of the trees, storey by storey, until each tree has a single root.

    ``leaves`` has ``tree, at, of, digest``.
    """
    found, run = [], FAN_OUT**levels
    hash_run = lambda key, rows: _hash_run(key, rows, levels)
    longest = leaves.agg(F.max("of")).first()[0] or 0
    while True:
        rows = leaves.select("tree", F.floor(F.col("at") / run).alias("run"), "at", "of", "digest")
        runs = rows.groupBy("tree", "run").applyInArrow(
            hash_run, f"{_KEY}, leaves bigint, of bigint, parents binary, digest binary")
        found.append(materialize(runs, name))
        if longest <= run:
            return found
        leaves = found[-1].select("tree", F.col("run").alias("at"), F.ceil(F.col("of") / run).alias("of"), "digest")
        longest = -(-longest // run)


def _paths(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """The way from each leaf of a run to the last root, as parents from below."""
    for batch in batches:
        for run in batch.to_pylist():
            at, ways = np.arange(run["leaves"]), []
            for parents in _by_level(run["parents"], run["leaves"]):
                step = parents[at // FAN_OUT]
                step["slot"] = at % FAN_OUT
                ways.append(step)
                at = at // FAN_OUT
            steps = [b"".join(way[k].tobytes() for way in ways) + run["path"] for k in range(run["leaves"])]
            first = run["run"] * FAN_OUT**levels
            yield pa.RecordBatch.from_pydict({
                "tree": [run["tree"]] * len(steps), "run": np.arange(first, first + len(steps)),
                "path": pa.array(steps, pa.binary()), "root": pa.array([run["root"]] * len(steps), pa.binary())})


@dataclass(frozen=True)
class Manifest:
    """``leaves``: the rows with their place; ``runs``: the stored parents of each run of them and its way to the root."""

    leaves: DataFrame
    runs: DataFrame
    levels: int


def build(rows: DataFrame, group_col: str, order_cols: list[str], digest_col: str, levels: int = LEVELS) -> Manifest:
    """Hash the leaves ``digest_col`` (32 bytes) of all rows up to one root.

    A group's leaves are in the order of ``order_cols``, then of their digest;
    groups are in the order of their UTF-8 text, null first. Equal rows are
    leaves of their own. A table without rows has no runs.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group_col).cast("string")), F.lit("0"))
    named = materialize(rows.select(tree.alias("tree"), F.struct(*rows.columns).alias("row"), F.col(digest_col).alias("digest"),
                                    *(F.col(c).alias(f"order{k}") for k, c in enumerate(order_cols))), "leaves")
    leaves = number_rows(named, "tree", [*(f"order{k}" for k in range(len(order_cols))), "digest"])
    leaves = materialize(leaves.select("tree", "row", "digest", "at", "of"), "leaves")
    storeys = _storeys(leaves, "runs", levels)
    # The groups' roots are the leaves of the last tree.
    subroots = number_rows(storeys[-1].select(F.lit("").alias("all"), "tree", "digest"), "all", ["tree"])
    subroots = materialize(subroots.select(F.col("all").alias("tree"), F.col("tree").alias("group"), "at", "of", "digest"), "subroots")
    top = _storeys(subroots, "top-runs", levels)

    above = top[-1].withColumn("path", F.lit(b"")).withColumn("root", F.col("digest"))

    def ways_from(runs: DataFrame) -> DataFrame:
        runs = runs.select("tree", "run", "leaves", "parents", "path", "root")
        return runs.mapInArrow(partial(_paths, levels=levels), f"{_KEY}, path binary, root binary")

    for storey in reversed(top[:-1]):
        above = storey.join(ways_from(above), ["tree", "run"])
    ways = ways_from(above).join(subroots.select("tree", F.col("at").alias("run"), "group", F.col("digest").alias("subroot")), ["tree", "run"])
    ways = ways.select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("run"), "path", "root", "subroot")
    runs = storeys[-1].join(ways, ["tree", "run"])
    for storey in reversed(storeys[:-1]):
        subroot = runs.select("tree", "subroot").distinct()
        runs = storey.join(ways_from(runs), ["tree", "run"]).join(subroot, "tree")
    return Manifest(leaves, materialize(runs.select("tree", "run", "leaves", "parents", "path", "root", "subroot"), "manifest"), levels)


def _fold(digests: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """New roots when each row's leaf is replaced by a digest."""
    for parents, slot in steps:
        state = absorb(parents["states"][np.arange(len(slot)), slot], digests)
        for right in range(1, FAN_OUT):
            later = (right > slot) & (right < parents["size"])
            if later.any():
                state[later] = absorb(state[later], parents["children"][later, right])
        digests = finish(state, parents["size"])
    return digests


def _siblings(rows: int, steps: list[tuple[np.ndarray, np.ndarray]]) -> list[bytes]:
    """Hashes of each row's siblings, from below and from left to right."""
    if not steps:
        return [hashlib.sha256().digest()] * rows
    texts = np.concatenate([hex_text(parents["children"]) for parents, _ in steps], axis=1)
    places = np.arange(FAN_OUT)
    others = np.concatenate([(places != slot[:, None]) & (places < parents["size"][:, None]) for parents, slot in steps], axis=1)
    return [hashlib.sha256(text[other].tobytes()).digest() for text, other in zip(texts, others)]


def _prove(leaves: pa.Table, runs: pa.Table, levels: int) -> pa.Table:
    run = runs.to_pylist()[0]
    at, steps = leaves["at"].to_numpy() % FAN_OUT**levels, []
    for parents in _by_level(run["parents"], run["leaves"]):
        steps.append((parents[at // FAN_OUT], at % FAN_OUT))
        at = at // FAN_OUT
    for parent in np.frombuffer(run["path"], PARENT):
        steps.append((np.repeat(parent, len(leaves)), np.repeat(parent["slot"], len(leaves))))
    same = lambda name: pa.array([run[name]] * len(leaves), pa.binary())
    return pa.table({
        "row": leaves["row"], "subroot": same("subroot"), "root": same("root"), "proof": pa.array(_siblings(len(leaves), steps), pa.binary()),
        "folded_root": pa.array(_bytes(_fold(_numbers(leaves["digest"]), steps)), pa.binary())})


def prove(manifest: Manifest, digest_col: str) -> DataFrame:
    """Fold each row's ``digest_col``, its leaf as it is now, to a root.

    Returns the rows with ``subroot`` and ``root`` of the manifest, ``proof``
    (the hash of all siblings on the way), ``folded_root``, and ``verified``:
    whether that equals the root, so the row is unchanged. Columns of ``rows``
    with these names are replaced.
    """
    own = ["subroot", "root", "proof", "folded_root"]
    levels = manifest.levels
    leaves = manifest.leaves.select("tree", F.floor(F.col("at") / FAN_OUT**levels).alias("run"), "at", "row", F.col("row")[digest_col].alias("digest"))
    schema = f"row {leaves.schema['row'].dataType.simpleString()}, " + ", ".join(f"{name} binary" for name in own)
    found = leaves.groupBy("tree", "run").cogroup(manifest.runs.groupBy("tree", "run")).applyInArrow(
        lambda rows, runs: _prove(rows, runs, levels), schema)
    kept = [c for c in found.schema["row"].dataType.names if c not in [*own, "verified"]]
    return found.select(*(F.col("row")[c].alias(c) for c in kept), *own, (F.col("folded_root") == F.col("root")).alias("verified"))
