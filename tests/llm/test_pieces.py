"""Pieces and normalised texts against the library, on made-up texts of odd characters."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from cartcast.llm import pieces

ODD = " \n\tabcdeé漢字😀▁́　ABC.,<s></s>0123  ﬁ​\0ｆ①Å½㌀"


def _texts(seed, n, longest):
    rng = random.Random(seed)
    return ["".join(rng.choices(ODD, k=rng.randint(0, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc", "nfkc_cf"])
def test_normalised_bytes_know_their_origin(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    rules = pieces._fields(pieces._fields(library.serialized_model_proto())[3][-1])
    characters = pieces.CharacterMap(rules.get(2, [b""])[-1])
    for text in _texts(1, 800, 12):
        normal, places = characters.normalise(text)
        starts = [len(normal[:k].encode()) for k in range(len(normal) + 1)]
        found = [len(text.encode()[: places[k]].decode()) for k in starts]
        assert (normal, found) == library.normalize(text, with_offsets=True)


def test_ids_and_spans_equal_the_librarys(spark, model):
    texts = [*_texts(2, 400, 40), None, "", " ", "word " * 30_000, "x" * 50_000]
    docs = spark.createDataFrame([(k, t, "own", "own") for k, t in enumerate(texts)] + [(None, "a", "", ""), (3, "b", "", "")],
                                 "doc_id long, text string, id string, ids string")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = pieces.encode(docs, model, begin_end=False)
    numbers = lambda packed: np.frombuffer(packed, "<u4").tolist()
    expected = []
    for k, text in [*enumerate(texts), (None, "a"), (3, "b")]:
        own = library.encode(text or "", return_type="proto").pieces
        expected.append((k, [p.id for p in own], [p.begin for p in own], [p.end for p in own]))
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, *map(numbers, r[1:]))) for r in found.collect())


def test_decoded_ids_give_the_text_back(spark, model):
    texts = [*_texts(3, 200, 40), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pieces.decode(pieces.encode(docs, model), model).collect()}
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[k].ids, "<u4").tolist() == ids and found[k].decoded == library.decode(ids)
    assert pieces.encode(docs.limit(0), model).count() == 0
