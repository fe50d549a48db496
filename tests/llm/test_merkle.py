"""The hash tree against a plain Python version."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast.llm import merkle, sha_states


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _climb(nodes):
    """The root of a run of digests, and the siblings on the way from each."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = place // 3 * 3
            ways[k] += [nodes[j] for j in range(run, min(run + 3, len(nodes))) if j != place]
            at[k] = place // 3
        nodes = [_hash(*nodes[j : j + 3]) for j in range(0, len(nodes), 3)]
    return nodes[0], ways


def test_states_resume_like_one_hash():
    digests = np.random.default_rng(1).integers(0, 1 << 32, (5, 3, 8), dtype=np.uint32)
    state = np.tile(sha_states.START, (5, 1))
    for k in range(3):
        state = sha_states.absorb(state, digests[:, k])
        found = [x.tobytes() for x in sha_states.finish(state, np.full(5, k + 1)).astype(">u4")]
        assert found == [hashlib.sha256(sha_states.hex_text(row[: k + 1]).tobytes()).digest() for row in digests]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_plain_hashing(spark, levels):
    random.seed(levels)
    # One source holds half of all rows; others have one or a few; some rows are repeated or null.
    rows = [(k, random.choice(["hot"] * 4 + ["a", "é", None, "z"]), f"text {k}\n" if k % 7 else None) for k in range(60)]
    rows += [(None, "hot", "x"), (None, "hot", "x"), (3, "hot", ""), (100, "alone", "long " * 30_000)]
    docs = spark.createDataFrame([(*r, "own", True) for r in rows], "doc_id long, source string, text string, root string, verified boolean")
    docs = docs.withColumn("leaf", merkle.record_hash(F.col("doc_id"), F.col("source"), F.col("text"))).withColumn(
        "now", merkle.record_hash(F.col("doc_id"), F.col("source"), F.replace("text", F.lit("\n"), F.lit(""))))
    found = merkle.prove(merkle.build(docs, "source", ["doc_id"], "leaf", levels), "now").collect()

    written = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda row: _hash(*map(written, row))
    ordered = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    trees = [(source, list(held)) for source, held in groupby(ordered, key=lambda r: r[1])]
    climbed = [_climb([leaf(r) for r in held]) for _, held in trees]
    root, ways = _climb([subroot for subroot, _ in climbed])
    expected = []
    for (_, held), (subroot, own), above in zip(trees, climbed, ways):
        expected += [(leaf(r), subroot, root, _hash(*way, *above), "\n" not in (r[2] or "")) for r, way in zip(held, own)]
    assert sorted((r.leaf.hex(), r.subroot.hex(), r.root.hex(), r.proof.hex(), r.verified) for r in found) == sorted(expected)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_a_folded_root_is_that_of_the_changed_table(spark):
    docs = spark.range(40).select("id", F.lit("s").alias("source"), merkle.record_hash(F.col("id")).alias("leaf"))
    changed = docs.withColumn("leaf", F.when(F.col("id") == 17, merkle.record_hash(F.lit("other"))).otherwise(F.col("leaf")))
    now = docs.join(changed.select("id", F.col("leaf").alias("now")), "id")
    folded = merkle.prove(merkle.build(now, "source", ["id"], "leaf"), "now").where("id = 17").first().folded_root
    assert merkle.build(changed, "source", ["id"], "leaf").runs.first().root == folded


def test_an_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([], "id long, source string, leaf binary")
    assert merkle.prove(merkle.build(docs, "source", ["id"], "leaf"), "leaf").count() == 0
