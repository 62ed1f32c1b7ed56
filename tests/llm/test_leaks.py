"""Benchmark leaks against a plain search, and their removal."""

import random
import re

from reviewlens.llm import leaks
from reviewlens.llm.leaks import find_leaks, remove_leaks


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def test_documents_that_hold_an_item(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    joined = {d.doc_id: " " + " ".join(words(d.text)) + " " for d in docs.collect()}
    want = {(d, i.item_id) for i in items.collect() for d, t in joined.items() if " " + " ".join(words(i.text)) + " " in t}
    got = find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and want
    clean = remove_leaks(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(joined) - {d for d, _ in want}


def test_edits_lengths_and_odd_rows(spark):
    rng = random.Random(2)
    text = lambda n: [f"w{rng.randint(0, 3000)}" for _ in range(n)]
    items = {1: text(40), 2: text(400), 3: text(6), 4: text(40)}
    edited = list(items[1])
    edited[3] = "other"
    rows = [(1, text(500) + items[1] + text(300)), (2, items[2]), (3, text(9) + items[3]), (4, text(50) + edited + text(50)),
            (5, items[1][:20] + text(200)), (6, text(200) + items[1][20:]), (7, text(5000)), (7, items[4]), (None, items[4])]
    docs = spark.createDataFrame([(d, " ".join(w).upper(), 0.5) for d, w in rows] + [(8, None, 0.1), (9, "", 0.1), (10, "?!", 0.1)],
                                 "doc_id long, text string, score double")
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(5, None), (6, "..."), (None, "")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, table).collect()}
    # One changed word costs five of sixteen shingles in its half, so document 4 is no leak at 0.8.
    assert got == {(1, 1), (2, 2), (3, 3), (7, 4), (None, 4)}
    assert (4, 1) in {(r.doc_id, r.item_id) for r in find_leaks(docs, table, min_overlap=0.6).collect()}
    assert remove_leaks(docs, table).count() == 7
    assert find_leaks(docs, table.limit(0)).count() == 0 and remove_leaks(docs.limit(0), table).count() == 0


def test_punctuation_and_scripts_without_spaces(spark):
    item = "which of the two rivers that meet below the old town carries more water in spring"
    docs = [(1, f"He asked\u2014\u201c{item}\u201d\u2014and left."), (2, item.replace(" ", "\u00a0")),
            (3, "昨天有人问：「法国的首都是哪座城市？」没有人回答。"), (4, "法国的城市很多，首都是一座大城。"), (5, "เขาถามว่าเมืองหลวงของฝรั่งเศสคืออะไรแล้วก็ไป")]
    items = [(1, item), (2, "法国的首都是哪座城市"), (3, "เมืองหลวงของฝรั่งเศสคืออะไร")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1), (3, 2), (5, 3)}


def test_short_items_are_found_only_as_a_whole(spark):
    long = " ".join(f"w{i}" for i in range(60))
    docs = [(1, "Nobody knew what is the matter. It is the old capital of France."), (2, "So: what is the capital of France?"), (3, "Paris")]
    items = [(1, "What is the capital of France"), (2, long), (3, "paris")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 1), (3, 3)}


def test_short_and_long_items_share_one_pass(spark, monkeypatch):
    rng = random.Random(5)
    items = [(n, " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))) for n in (12, 40, 300, 900, 5000)]
    docs = [(n, f"before {text} after") for n, text in items] + [(0, " ".join(text for _, text in items))]
    docs, items = (spark.createDataFrame(rows, f"{key} long, text string") for key, rows in (("doc_id", docs), ("item_id", items)))
    passes = lambda: find_leaks(docs, items)._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
    found = lambda: sorted(tuple(r) for r in find_leaks(docs, items).collect())
    once = found()
    assert passes() == 1 and [r[:2] for r in once] == [(0, n) for n in (12, 40, 300, 900, 5000)] + [(n, n) for n in (12, 40, 300, 900, 5000)]
    monkeypatch.setattr(leaks, "PASS_BYTES", 1)
    assert passes() > 1 and found() == once
