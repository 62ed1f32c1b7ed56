"""SentencePiece ids against the library's own."""

import hashlib
import os
import random

import numpy as np
import pytest

from reviewlens.llm import jobs, pieces


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECES))


def test_ids_equal_the_librarys(model):
    encoder, rng = pieces.PieceEncoder(model), random.Random(6)
    vocabulary = list(encoder.ids)
    parts = [" ", "  ", "▁", "a", "aa", "the", "\n", "\t", "\0", "é", "é", "中", "國", "\U0001F600", "<s>", "</s>", "<0x41>", "00", "==", "--"]
    texts = ["", " ", "▁", "   ", "\n\n"]
    for _ in range(3000):
        texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))), "".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 8))),
                  "".join(rng.choice("etaoinshr ") for _ in range(rng.randint(1, 60))),
                  rng.choice("ab -=.0") * rng.randint(1, 70) + rng.choice(vocabulary) + rng.choice(" =-0") * rng.randint(0, 40)]
    for text in texts:
        assert encoder.encode(text) == np.array(encoder.library.encode(text), "<u4").tobytes(), repr(text)


def test_time_grows_with_the_text_alone(model):
    encoder = pieces.PieceEncoder(model)
    for text in ("ab" * 200_000, " " * 300_000, "x" * 300_000):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.library.encode(text)


def test_the_job_gives_digests_of_ids_and_decoded_text(spark, sf0001, model):
    library = pieces.PieceEncoder(model).library
    texts = {r.doc_id: r.text or "" for r in jobs.read(spark, sf0001, "documents").collect()}
    found = jobs.document_pieces(spark, sf0001).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_odd_rows(spark, model):
    rows = [(1, None, "x"), (1, "", "x"), (None, "again", "x"), (None, "again", "x")]
    coded = pieces.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), model)
    back = pieces.decode_ids(coded, model).collect()
    assert sorted((r.doc_id or 0, len(r.ids) // 4, r.text) for r in back) == [(0, 3, "again"), (0, 3, "again"), (1, 2, ""), (1, 2, "")]
    assert pieces.encode_texts(coded.selectExpr("doc_id", "'' text").limit(0), model).count() == 0
    nothing = spark.createDataFrame([(1, None), (2, bytearray())], "doc_id long, ids binary")
    assert sorted((r.doc_id, r.text) for r in pieces.decode_ids(nothing, model).collect()) == [(1, None), (2, "")]
