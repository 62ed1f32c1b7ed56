"""Repeated passages against a plain restatement."""

import random
import re

from reviewlens.llm.substrings import repeated_passages


def plain(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (doc, _), w in zip(rows, words):
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            first[key] = min(first.get(key, float("inf")), float("inf") if doc is None else doc)
    out = []
    for (doc, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < (float("inf") if doc is None else doc):
                gone |= set(range(i, i + window))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.n_words, sum(e - s for s, e in r.repeats), r.kept_text) for r in df.collect()), key=str)


def test_planted_repeats_match_plain_version(spark):
    rng = random.Random(3)
    passages = [[f"p{k}x{i}" for i in range(n)] for k, n in enumerate((5, 12, 13, 14, 40, 90))]
    rows = []
    for doc in range(150):
        text = []
        for _ in range(rng.randint(0, 6)):
            text += [f"w{rng.randint(0, 10**6)}" for _ in range(rng.randint(0, 30))]
            text += rng.choice(passages)[rng.randint(0, 3):]
        rows.append((rng.choice((doc, doc, 7)), rng.choice((" ", "\n", "\t ")).join(text)))
    rows += [(None, " ".join(passages[5])), (None, " ".join(passages[5])), (900, None), (901, ""), (902, " \x0b "),
             (903, "é " * 400), (904, "é " * 40), (905, "one two\x1fthree")]
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, pack int, keys string")
    for window in (13, 8):
        assert result(repeated_passages(df, window, pack_bytes=4000, bucket_bytes=9000)) == plain(rows, window)


def test_documents_match_plain_version(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    want = plain([tuple(r) for r in docs.collect()], 13)
    assert result(repeated_passages(docs)) == want
    assert any(n for _, _, n, _ in want)


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
