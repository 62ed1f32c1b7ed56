"""Vector links against all pairs."""

import numpy as np
import pytest

from reviewlens.llm import embeddings
from reviewlens.llm.embeddings import near_duplicates


def plain(rows, least):
    n = len(rows)
    links, root = [0] * n, list(range(n))
    usable = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    for i in range(n):
        for j in range(i):
            if usable[i] and usable[j]:
                a, b = np.array(rows[i][1], float), np.array(rows[j][1], float)
                if a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= least:
                    links[i] += 1
                    links[j] += 1
                    a, b = root[i], root[j]
                    root = [min(a, b) if r in (a, b) else r for r in root]
    first = {r: min(rows[i][0] for i in range(n) if root[i] == r) for r in set(root)}
    return sorted((rows[i][0], links[i], first[root[i]]) for i in range(n))


def test_clusters_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    rows = []
    for center in rng.normal(size=(25, 12)):
        for _ in range(rng.integers(1, 14)):
            rows.append((center + rng.normal(size=12) * rng.choice([0, 0.1, 0.3])).tolist())
    rows += [rows[0]] * 5 + [[2.0 * x for x in rows[0]], None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12,
                             [float("inf")] + [0.0] * 11]
    order = rng.permutation(len(rows)) * 3 - 50
    rows = [(int(i), v) for i, v in zip(order, rows)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, cell int, links string")
    for cell_rows in (8_000, 30, 10):
        got = near_duplicates(table, 0.9, cell_rows).collect()
        assert sorted(map(tuple, got)) == plain(rows, 0.9), cell_rows


def test_repeated_and_missing_ids(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (None, [1.0, 0.0])],
                                  "vec_id long, embedding array<double>")
    assert sorted(map(tuple, near_duplicates(table).collect())) == [(1, 2, 1), (2, 0, 2)]
    assert near_duplicates(table.where("vec_id > 9")).count() == 0
    with pytest.raises(Exception, match="dimension"):
        near_duplicates(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")).collect()


def test_vectors_without_clusters_are_copied_few_times(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(3000, 48))
    rows[1500:1520] = rows[:20] + rng.normal(size=(20, 48)) * 0.1
    dealt, meetings = [], embeddings._meetings
    monkeypatch.setattr(embeddings, "_meetings", lambda *a: dealt.append(meetings(*a)) or dealt[-1])
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(table, 0.9, 40).collect()}
    assert got == {i: (1, i % 1500) if i % 1500 < 20 else (0, i) for i in range(3000)}
    # About 19 blocks of 160 vectors: each vector goes to no more groups than there are blocks, give or take uneven cells.
    assert dealt[0].count() < 3000 * 19 * 2
