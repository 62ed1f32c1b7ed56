"""Fingerprints against a plain restatement, trie links against all pairs."""

import random
import re

import numpy as np
import xxhash

from reviewlens.llm import simhash
from reviewlens.llm.components import connected_components


def plain_fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    h = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def roots(ids, pairs):
    up = {i: i for i in ids}

    def find(i):
        while up[i] != i:
            i = up[i]
        return i

    for a, b in pairs:
        a, b = find(a), find(b)
        up[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def near_pairs(prints, k):
    items = list(prints)
    return [(a, b) for n, a in enumerate(items) for b in items[:n] if (prints[a] ^ prints[b]).bit_count() <= k]


def test_fingerprint_matches_plain_version():
    for text in (None, "", "  \t", "One", "One TWO three", "a b c d", "É Ab c d\x0be f g h a b c d a b c d", "x " * 500):
        assert simhash.fingerprint(text and text.encode(), 4) == plain_fingerprint(text), text


def test_near_duplicates_match_all_pairs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    extra = spark.createDataFrame([(90001, None), (90002, " "), (90003, "one"), (90003, "one"), (None, "one")],
                                  "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(extra)
    rows = docs.collect()
    prints = {n: plain_fingerprint(r.text) for n, r in enumerate(rows)}
    root = roots(prints, near_pairs(prints, 4))
    members = {}
    for n, r in enumerate(rows):
        members.setdefault(root[n], []).append(r.doc_id)
    want = sorted((r.doc_id or -1, prints[n], min(d for d in members[root[n]] if d is not None))
                  for n, r in enumerate(rows))
    got = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.fingerprint % 2**64, r.component_id) for r in got) == want


def test_trie_join_finds_every_close_pair(spark):
    rng = random.Random(5)
    values = {0, 2**64 - 1}
    for _ in range(60):
        seed = rng.getrandbits(64)
        for _ in range(rng.choice((1, 3, 40))):
            v = seed
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                v ^= 1 << bit
            values.add(v)
    prints = {v: v for v in values}
    table = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint long")
    for distance in (1, 3, 4):
        want = roots(prints, near_pairs(prints, distance))
        groups = sorted(sorted(g for g in want if want[g] == r) for r in set(want.values()))
        for cell_rows in (simhash.CELL_ROWS, 20):
            pairs = [(a % 2**64, b % 2**64) for a, b in simhash.links(table, distance, cell_rows).collect()]
            assert all(want[a] == want[b] for a, b in pairs)
            got = roots(prints, pairs)
            assert sorted(sorted(g for g in got if got[g] == r) for r in set(got.values())) == groups


def test_components_of_chains_hubs_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 200)] + [(7, 7), (300, 300), (-5, 400), (400, -5)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    want = roots({x for e in edges for x in e}, edges)
    assert got == {i: r for i, r in want.items() if i != r}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_clashing_ids_lose_no_text(spark):
    a, b, c = "the quick brown fox jumps", "an entirely different sentence stands here", "a third text"
    rows = [(1, a), (7, a), (7, b), (9, b), (20, c), (20, c), (21, c), (30, None), (30, a), (None, b), (None, b)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id int, text string, row string, `group` string")
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect()), key=repr) == sorted([(0, b), (0, b), (1, a), (7, b), (20, c), (30, None)], key=repr)
