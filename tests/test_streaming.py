"""Merges and streams: order independence, idempotence and restarts."""

import pytest
from pyspark.sql import functions as F

from cartcast.operators.windows import daily_pair_counts
from cartcast.sources import tables
from cartcast.streaming import aggregates, ingest as stream_ingest, merge


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_is_order_independent_and_idempotent(spark, sf0001, tmp_path):
    log = tables.actions(spark, sf0001)
    dealt = log.withColumn("b", F.pmod(F.xxhash64(*log.columns), F.lit(3)))
    expected = daily_pair_counts(log)
    t1, t2 = str(tmp_path / "t1"), str(tmp_path / "t2")
    for b in (0, 1, 2):
        assert aggregates.merge_daily_pair_counts(dealt.where(F.col("b") == b).drop("b"), t1, f"b{b}")
    for b in (2, 0, 1):
        aggregates.merge_daily_pair_counts(dealt.where(F.col("b") == b).drop("b"), t2, f"b{b}")
    assert not aggregates.merge_daily_pair_counts(dealt.where(F.col("b") == 1).drop("b"), t1, "b1")
    assert _same(aggregates.read_daily_pair_counts(spark, t1), expected)
    assert _same(aggregates.read_daily_pair_counts(spark, t2), expected)
    merge.compact(spark, t1, **aggregates.PAIR_TABLE)
    assert merge.merged_batches(spark, t1) == {"b0", "b1", "b2"}
    assert not aggregates.merge_daily_pair_counts(log, t1, "b1")
    assert _same(aggregates.read_daily_pair_counts(spark, t1), expected)


def test_stopped_batch_counts_once_after_its_rerun(spark, sf0001, tmp_path):
    log = tables.actions(spark, sf0001)
    parts = [log.where(F.pmod(F.xxhash64(*log.columns), F.lit(3)) == b) for b in range(3)]
    table = tmp_path / "t"
    aggregates.merge_daily_pair_counts(parts[0], str(table), "a")
    aggregates.merge_daily_pair_counts(parts[1], str(table), "b")
    # As if the second batch had stopped before its write ended.
    (table / "batches" / "b" / "_SUCCESS").unlink()
    aggregates.merge_daily_pair_counts(parts[2], str(table), "c")
    assert _same(aggregates.read_daily_pair_counts(spark, str(table)), daily_pair_counts(parts[0].unionAll(parts[2])))
    assert aggregates.merge_daily_pair_counts(parts[1], str(table), "b")
    assert _same(aggregates.read_daily_pair_counts(spark, str(table)), daily_pair_counts(log))


def test_tables_without_batches_are_empty(spark, tmp_path):
    assert aggregates.read_user_totals(spark, str(tmp_path / "none")).count() == 0


def test_stream_resumes_without_loss_or_repeats(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(aggregates, "COMPACT_EVERY", 2)
    src = tmp_path / "src"
    src.mkdir()
    log = tables.actions(spark, sf0001)
    dealt = log.withColumn("b", F.pmod(F.xxhash64(*log.columns), F.lit(4)))
    staging = tmp_path / "staging"
    for b in range(4):
        dealt.where(F.col("b") == b).drop("b").coalesce(1).write.parquet(str(staging / f"p{b}"))
    import glob
    import shutil
    files = [glob.glob(str(staging / f"p{b}" / "*.parquet"))[0] for b in range(4)]
    table, cp = str(tmp_path / "table"), str(tmp_path / "cp")
    totals, tcp = str(tmp_path / "totals"), str(tmp_path / "tcp")
    out, qcp = str(tmp_path / "out"), str(tmp_path / "qcp")
    for f in files[:2]:
        shutil.copy(f, src / f"{len(list(src.iterdir()))}.parquet")
    aggregates.stream_daily_pair_counts(spark, str(src), table, cp, max_files_per_trigger=1)
    aggregates.stream_user_totals(spark, str(src), totals, tcp, max_files_per_trigger=1)
    stream_ingest.stream_action_ingest(spark, str(src), out, out + "_q", qcp, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(f, src / f"{len(list(src.iterdir()))}.parquet")
    got = aggregates.stream_daily_pair_counts(spark, str(src), table, cp, max_files_per_trigger=1)
    assert _same(got, daily_pair_counts(log))
    again = aggregates.stream_daily_pair_counts(spark, str(src), table, cp)
    assert _same(again, daily_pair_counts(log))
    with pytest.raises(ValueError, match="already holds batches"):
        aggregates.stream_daily_pair_counts(spark, str(src), table, str(tmp_path / "new"))
    users = aggregates.stream_user_totals(spark, str(src), totals, tcp, max_files_per_trigger=1)
    expected_users = aggregates.user_totals(log)
    assert _same(users, expected_users.select(*users.columns))
    stored = stream_ingest.stream_action_ingest(spark, str(src), out, out + "_q", qcp)
    assert stored.count() == log.count()
