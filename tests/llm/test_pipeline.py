"""Every stage of the corpus pipeline on documents with null and repeated ids."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def _words(seed, n):
    return " ".join(random.Random(seed).choices([a + b for a in "bdfgklmnprst" for b in ("a", "en", "ir", "os", "um")], k=n))


def _shout(text):
    return text.upper().replace(" ", "!! ")


@pytest.fixture
def texts(spark):
    def run(stage, rows, data_dir=""):
        return Counter(r.text for r in stage(spark, spark.createDataFrame(rows, SCHEMA), str(data_dir)).collect())
    return run


def test_poor_rows_go_whatever_their_id(spark, texts, tmp_path):
    spark.createDataFrame([(k, k % 2) for k in range(100)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(k, _words(k, 40) if k % 2 else _shout(_words(k, 40)), "s") for k in range(100)]
    odd = [(None, _words(200, 40), "s"), (None, _shout(_words(201, 40)), "s"), (500, _words(202, 40), "s"), (500, _shout(_words(203, 40)), "s")]
    found = texts(corpus_pipeline.drop_poor, rows + odd, tmp_path)
    assert [found[text] for _, text, _ in odd] == [1, 0, 1, 0]


def test_one_row_of_each_group_of_copies_stays(texts):
    a, b, c = (_words(k, 60) for k in range(3))
    rows = [(None, a, "s"), (None, a, "s"), (1, a, "s"), (2, b, "s"), (2, b, "s"), (2, c, "s")]
    assert texts(corpus_pipeline.drop_near_duplicates, rows) == {a: 1, b: 1, c: 1}


def test_contaminated_rows_go_whatever_their_id(spark, texts, tmp_path):
    item, a, b = _words(1, 30), _words(2, 60), _words(3, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{a} {item}", "s"), (None, a, "s"), (2, f"{b} {item}", "s"), (2, b, "s")]
    assert texts(corpus_pipeline.drop_contaminated, rows, tmp_path) == {a: 1, b: 1}


def test_mixing_copies_each_row_by_itself(texts):
    rows = [(None if k < 20 else 7 if k < 40 else k, _words(k, 10), "s") for k in range(60)]
    found = texts(corpus_pipeline.mix_sources, rows)
    assert len(found) == 60 and set(found.values()) == {1, 2} and abs(sum(found.values()) - 90) <= 1


def test_every_row_gets_a_slot(spark):
    rows = spark.createDataFrame([(None if k % 2 else 7, _words(k % 5, 10), "s") for k in range(40)], SCHEMA)
    found = [(r.shard, r.slot) for r in corpus_pipeline.write_order(spark, rows, "").collect()]
    assert len(found) == len(set(found)) == 40


STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", STAGES)
def test_columns_named_like_the_stages_own_survive(spark, tmp_path, name):
    spark.createDataFrame([(k, k % 2) for k in range(10)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, _words(999, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    own = ["copy", "copies", "row", "_row", "file", "number", "shard", "slot", "size", "taken"]
    rows = [(k, _words(k, 40), "s", *range(len(own))) for k in range(10)] + [(11, _words(50, 20_000), None, *range(len(own)))]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {c} int" for c in own))
    found = STAGES[name](spark, docs, str(tmp_path))
    assert found.columns[: len(docs.columns)] == docs.columns and found.count() > 0
    assert {r[3:13] for r in found.collect()} == {tuple(range(len(own)))}


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_empty_tables(spark, tmp_path, name):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert STAGES[name](spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).count() == 0


def test_poor_rows_of_a_kind_that_few_labels_name_go_too(spark, texts, tmp_path):
    # Made-up texts: only the last 1,000 of 5,000 bad labels, by the hash of their id, are of texts with bars.
    bad = [r.id for r in spark.range(1, 10_000, 2).orderBy(F.xxhash64("id")).collect()]
    text = dict.fromkeys(range(0, 10_000, 2), "ab cd ef gh") | dict.fromkeys(bad[:4000], "AB CD EF GH") | dict.fromkeys(bad[4000:], "ab | cd | ef")
    spark.createDataFrame([(k, 1 - k % 2) for k in text], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert texts(corpus_pipeline.drop_poor, [(k, t, "s") for k, t in text.items()], tmp_path) == {"ab cd ef gh": 5000}
