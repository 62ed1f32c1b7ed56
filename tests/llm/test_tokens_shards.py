"""Token totals and training shards: exact round trips."""

import glob
import os
import random

import numpy as np
import pytest

from reviewlens.llm import shards, token_totals
from reviewlens.llm.jobs import vocabulary_path
from reviewlens.llm.tokens import Encoder, read_vocabulary


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary(vocabulary_path()))


def test_encoding_equals_the_plain_one_and_takes_endless_white_space(encoder, spark, sf0001):
    rng = random.Random(4)
    texts = ["".join(rng.choice((" ", " ", "  ", "\n", "\t", "\xa0", "a", "It's", "42", "!?", "é", "\U0001F600", "word", " " * 12_000, "\n " * 7000))
                     for _ in range(rng.randint(1, 30))) for _ in range(300)]
    texts += [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    for text in texts:
        if text:
            assert encoder.encode(text) == np.array(encoder.bpe.encode_ordinary(text), "<u2").tobytes(), repr(text[:200])
    for text in (" " * 3_000_000, "a" + "\n " * 1_000_000 + "b"):
        assert encoder.bpe.decode(np.frombuffer(encoder.encode(text), "<u2").tolist()) == text


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 17, 1000, 4097):
        slots = shards.permute(np.arange(n), n, 7)
        assert sorted(slots.tolist()) == list(range(n))
    assert not np.array_equal(shards.permute(np.arange(1000), 1000, 7), shards.permute(np.arange(1000), 1000, 8))


def test_shards_hold_every_text_once(spark, sf0001, scratch, encoder):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(7001, None), (7002, ""), (7003, "again"), (7003, "again"), (None, "no id"), (7004, "long " * 9000)],
                                "doc_id long, text string")
    docs.unionByName(odd).repartition(3).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    index = shards.write_shards(docs, f"{scratch}/out", vocabulary_path(), sequence_tokens=64, shard_sequences=500).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    records = {}
    for shard in range(-(-len(index) // 500)):
        file, = glob.glob(f"{scratch}/out/shard={shard}/part-*")
        with open(file, "rb") as f:
            ids = shards.read_shard(f.read(), 64)
        assert os.path.getsize(file) == len(ids) * 130 and len(ids) == min(500, len(index) - 500 * shard)
        records |= {(shard, k): row for k, row in enumerate(ids)}
    found = []
    for r in index:
        row = records[r.shard, r.record]
        text = encoder.bpe.decode([t for t in row[:r.tokens].tolist() if t != encoder.end], errors="ignore")
        found.append((r, text))
        assert (row[r.tokens:] == encoder.end).all() and r.doc_ids
    total = sum(len(encoder.encode(d.text)) // 2 + 1 for d in docs.collect() if d.text)
    assert sum(r.tokens for r in index) == total
    assert sum(t.count("again") for _, t in found) == 2
    assert shards.write_shards(docs.limit(0), f"{scratch}/none", vocabulary_path()).count() == 0


def test_totals_follow_signed_batches(spark, scratch, encoder):
    docs = spark.createDataFrame([(1, "one two", "a", "en", 5), (2, "three", "a", None, 5), (3, None, None, "en", 5), (4, "", "a", "en", 5)],
                                 "doc_id long, text string, source string, lang string, tokens int")
    count = lambda df, version="v1": token_totals.count_tokens(df, vocabulary_path(), version)
    store = f"{scratch}/totals"
    assert token_totals.totals(spark, store).count() == 0
    assert token_totals.commit(store, "load", token_totals.changes(count(docs)))
    assert not token_totals.commit(store, "load", token_totals.changes(count(docs)))
    n = len(encoder.encode("one two")) // 2
    get = lambda: {tuple(r)[:3]: (r.documents, r.tokens) for r in token_totals.totals(spark, store).collect()}
    assert get() == {("a", "en", "v1"): (2, n), ("a", None, "v1"): (1, len(encoder.encode("three")) // 2), (None, "en", "v1"): (1, 0)}
    revised = spark.createDataFrame([(1, "one two three four", "a", "en")], "doc_id long, text string, source string, lang string")
    old = count(docs.where("doc_id = 1"))
    assert token_totals.commit(store, "revise", token_totals.changes(count(revised), old))
    assert token_totals.commit(store, "delete", token_totals.changes(deleted=count(docs.where("doc_id = 2"))))
    assert get() == {("a", "en", "v1"): (2, len(encoder.encode("one two three four")) // 2), (None, "en", "v1"): (1, 0)}
    assert token_totals.fold(spark, store) == 3 and token_totals.fold(spark, store) == 0
    folded = get()
    assert token_totals.commit(store, "again", token_totals.changes(count(docs.where("doc_id = 2"))))
    assert not token_totals.commit(store, "load", token_totals.changes(count(docs)))
    assert len(token_totals._live(spark, store)) == 2 and get() == folded | {("a", None, "v1"): (1, len(encoder.encode("three")) // 2)}
    assert token_totals.fold(spark, store) == 2 and len(token_totals._live(spark, store)) == 1 and len(get()) == 3


def test_the_attempt_recorded_first_counts(spark, scratch):
    row = lambda n: spark.createDataFrame([("s", "en", "v1", 1, n)], "source string, lang string, tokenizer string, documents long, tokens long")
    store = f"{scratch}/race"
    slow = token_totals._write(store, row(5))  # written first, recorded last
    assert token_totals.commit(store, "load", row(7))
    token_totals._record(spark, f"{store}/commits", ("load", slow), token_totals._COMMITS)
    assert [r.tokens for r in token_totals.totals(spark, store).collect()] == [7]
