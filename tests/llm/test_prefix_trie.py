"""The prefix trie against a plain Python version, on invented turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from cartcast.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, at int"


def _plain(turns, ids):
    convs = {c: [] for c in ids}
    for c, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        convs[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c, said in convs.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    rows = []
    for path, held in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(held) if len(convs[c]) == len(path))
        rows.append((min(held), len(path), min(members[path[:-1]]) if path else None, len(held), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _found(spark, turns, ids):
    rows = spark.createDataFrame([(*t, "own", 1) for t in turns], SCHEMA)
    return sorted((tuple(r) for r in prefix_trie(rows, spark.createDataFrame([(c,) for c in ids], "conv_id long")).collect()), key=str)


@pytest.mark.parametrize("longest", [1, 2, 5, 13])
def test_nodes_equal_plain_counting(spark, longest):
    random.seed(longest)
    turns = []
    for c in range(40):
        # Most conversations begin alike; some have no turn at all.
        turns += [(c, turn, random.choice([None, "user"]) if turn % 4 == 1 else "bot", random.choice(["é", "é", "é", None, "other words"]))
                  for turn in range(random.randint(0, longest))]
    turns += [(90, None, "bot", "é"), (90, 3, "bot", "long " * 20_000), (91, 5, "", ""), (92, 7, None, None)]
    ids = [*range(40), 90, 91, 92, 92]
    assert _found(spark, turns, ids) == _plain(turns, ids)


def test_ids_are_joined_in_order_beyond_one_batch(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        ids = [*range(95, 130), *range(1000, 1020)]
        turns = [(c, 0, "bot", "hello") for c in ids]
        assert _found(spark, turns, ids) == _plain(turns, ids)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations_and_no_turns(spark):
    assert _found(spark, [], []) == []
    assert _found(spark, [(None, 0, "bot", "lost")], [3, None, 4]) == _plain([], [3, 4])
