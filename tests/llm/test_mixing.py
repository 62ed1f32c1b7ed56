"""Source mixing against a plain water-filling and the limits of its samples."""

from collections import defaultdict

import pytest

from reviewlens.llm.mixing import STEPS, _random, mix_sources, mixed_documents, weight_step


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, target, free = sum(sizes.values()), {}, set(names)
    while free:
        rest = total - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        target |= {s: most * sizes[s] for s in over} if over else share
        free = free - over if over else set()
    return target


def check(rows):
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 3
    target = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source], abs=1e-6)
    for s in sizes:
        assert abs(taken[s] - target[s]) <= max(r.size for r in rows if r.source == s), s


def test_targets_and_samples(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = mix_sources(docs).collect()
    check(rows)
    again = mix_sources(docs.repartition(5)).collect()
    key = lambda r: r.doc_id
    assert sorted(rows, key=key) == sorted(again, key=key)


def test_odd_rows(spark):
    rows = [(i, "word " * (i % 50), s, "x") for i in range(400) for s in ("b", None, "", "\U0001F600", "￮")[:1 + i % 5]]
    rows += [(1, None, "b", "x"), (None, "some text", "alone", "x"), (2, None, "empty", "x"), (3, "a b c", "c", "x")] * 2
    check(mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, size string")).collect())
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def plain_copies(docs, target, most=3):
    """Copies of each document (doc_id, size, weight, u) of one source, by bisection and a plain ranking."""
    low, high = 0.0, 1e9
    for _ in range(300):
        scale = (low + high) / 2
        short = sum(s * min(most, scale * w) for _, s, w, _ in docs) < target
        low, high = (scale, high) if short else (low, scale)
    expected = {i: min(most, high * w) for i, _, w, _ in docs}
    copies = {i: int(e + 1e-7) for i, e in expected.items()}
    left = target - sum(s * copies[i] for i, s, _, _ in docs)
    ranked = []
    for i, s, _, u in docs:
        if (p := expected[i] - copies[i]) > 1e-7:
            ranked.append((u / (1 - u) / (p / (1 - p)), i, s))
    for _, i, s in sorted(ranked):
        if s / 2 > left:
            break
        copies[i] += 1
        left -= s
    return copies


def test_weighted_documents_match_a_plain_ranking(spark):
    rows = [(i, "word " * (1 + i % 37), "abc"[i % 3] if i % 5 else "a", [0.5, 1.0, 7.0, 40.0, None, 0.0, float("nan")][i % 7])
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, prior double")
    found = mix_sources(docs, document_weight="prior").collect()
    check(found)
    own = {r.doc_id: (2 ** (r.step / STEPS), r.u) for r in docs.select("doc_id", weight_step(docs.prior).alias("step"), _random(0).alias("u")).collect()}
    for source in "abc":
        part = [r for r in found if r.source == source]
        want = plain_copies([(r.doc_id, r.size, *own[r.doc_id]) for r in part], part[0].target)
        assert {r.doc_id: r.copies for r in part} == want, source
    taken = mixed_documents(docs, document_weight="prior").groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in taken} == {r.doc_id: r.copies for r in found if r.copies}
