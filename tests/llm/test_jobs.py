"""What the jobs return, column by column, against plain versions on made-up tables."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from reviewlens.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{rng.randint(0, 400)}" for _ in range(n))
    shared, long = text(30), text(400)
    texts = [None, "", " \t", "One two", "one TWO", shared, long, long, long + " end", f"{text(20)} {shared}  {text(9)}",
             f"{shared} {shared}", "same " * 60, *(text(rng.randint(5, 90)) for _ in range(30))]
    docs = [(3 * i + 1, t, "en", [None, "a", "b"][i % 3]) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    near = np.random.default_rng(3).normal(size=(40, 8))
    near[20:30] = near[:10] + 0.1 * near[10:20]
    vectors = [(i, [float(x) for x in v], 0) for i, v in enumerate(near)] + [(40, None, 0), (41, [0.0] * 8, 1), (42, [float("nan")] * 8, 1)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder, docs


def components(ids, linked):
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            group[a] = min(group[b] for b in ids if a == b or linked(a, b))
    return group


def test_near_duplicate_documents(spark, base):
    folder, docs = base
    prints = {}
    for i, text, *_ in docs:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        h = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    group = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = jobs.document_near_duplicates(spark, folder).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == [(i, f"{prints[i]:016x}", group[i]) for i in sorted(prints)]


def test_repeated_passages(spark, base):
    folder, docs = base
    first, want = {}, []
    split = {i: WORD.findall(text or "") for i, text, *_ in docs}
    windows = lambda words: [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
    for i in sorted(split):
        for w in windows(split[i]):
            first.setdefault(w, i)
    for i, words in sorted(split.items()):
        gone = {k + d for k, w in enumerate(windows(words)) if first[w] < i for d in range(13)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = jobs.repeated_passages(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, found)) == want and any(removed for _, _, removed, _ in want)


def test_source_mix(spark, base):
    folder, docs = base
    found = {r.doc_id: r for r in jobs.source_mix(spark, folder).collect()}
    assert len(found) == len(docs)
    for source in (None, "a", "b"):
        own = [found[i] for i, *_, s in docs if s == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
    for i, text, *_ in docs:
        r = found[i]
        assert r.size == len(WORD.findall(text or "")) and r.taken in [k * r.size for k in range(4)]


def test_near_duplicate_vectors(spark, base):
    folder, _ = base
    vectors = {r.vec_id: np.array(r.embedding or [0.0], float) for r in jobs.read(spark, folder, "embeddings").collect()}
    usable = {i for i, v in vectors.items() if np.isfinite(v).all() and v.any()}
    linked = lambda a, b: (a != b and {a, b} <= usable and
                           vectors[a] @ vectors[b] >= 0.9 * np.linalg.norm(vectors[a]) * np.linalg.norm(vectors[b]))
    group = components(list(vectors), linked)
    want = [(i, sum(linked(i, j) for j in vectors), group[i], group[i] == i) for i in sorted(vectors)]
    found = jobs.embedding_near_duplicates(spark, folder).select("vec_id", "n_links", "component_id", "kept").collect()
    assert sorted(map(tuple, found)) == want and any(n for _, n, *_ in want)
