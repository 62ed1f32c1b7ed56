"""Hard negatives against a search over all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import negatives
from reviewlens.llm.negatives import hard_negatives, spanning_tree

FIELDS = "vec_id long, label int, embedding array<double>, score string"


def over_all_pairs(rows, is_anchor, scale=256, positives=5, keep=3):
    rows = [(i, label, [int(np.floor(x * scale)) for x in v]) for i, label, v, _ in rows
            if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, label, vector in rows:
        if is_anchor(i):
            near = sorted((-sum(a * b for a, b in zip(vector, v)), j, other) for j, other, v in rows if j != i)
            for minus, j, _ in [n for n in near if n[2] == label][:positives]:
                window = [n for n in near if n[2] != label and 50 * -minus <= 100 * -n[0] <= 95 * -minus]
                out += [(i, j, k, n[1], -minus, -n[0]) for k, n in enumerate(window[:keep], 1)]
    return sorted(out)


def random_rows(n, seed, spread=0.3, size=1.0):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, size) for _ in range(8)] for _ in range(6)]
    rows = [(i, rng.randrange(3), [c + rng.gauss(0, spread * size) for c in rng.choice(centres)], "extra") for i in range(n)]
    return rows + [(n + i, rng.randrange(3), rows[i][2], "extra") for i in range(0, 40)]  # equal vectors, equal scores


@pytest.mark.parametrize("tree, held, block", [(512, 32_768, 4_096), (16, 32, 50)])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, tree, held, block):
    for name, value in (("TREE_ANCHORS", tree), ("PASS_ANCHORS", held), ("BLOCK_ROWS", block)):
        monkeypatch.setattr(negatives, name, value)
    rows = random_rows(600, 1) + [
        (None, 1, [1.0] * 8, "x"), (9000, None, [1.0] * 8, "x"), (9010, 1, None, "x"), (9020, 1, [], "x"), (9030, 1, [0.0] * 8, "x"),
        (9040, 1, [float("nan")] + [1.0] * 7, "x"), (9050, 1, [float("inf")] + [1.0] * 7, "x"), (9060, 1, [None] + [1.0] * 7, "x"),
        (9070, 7, [1.0] * 8, "x"), (9080, 1, [-5.0] * 8, "x")]
    found = hard_negatives(spark.createDataFrame(rows, FIELDS).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == over_all_pairs(rows, lambda i: i % 10 == 0)


def test_large_components_keep_exact_scores(spark):
    rows = random_rows(120, 2, size=2.0 ** 19)
    found = hard_negatives(spark.createDataFrame(rows, FIELDS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == over_all_pairs(rows, lambda i: i % 10 == 0)


def test_the_tree_joins_near_anchors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16)) * 1000
    points = np.rint(centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 16)) * 20)
    order, parent, edge = spanning_tree(points[:200])
    assert sorted(order) == list(range(200)) and parent[order[0]] == -1
    assert np.allclose(edge[order[1:]], [np.linalg.norm(points[i] - points[parent[i]]) for i in order[1:]])
    # Within a group edges are short, so there is one long edge per group at most.
    assert (edge > 500).sum() < 40


def test_empty_tables_and_repeated_ids(spark):
    none = hard_negatives(spark.createDataFrame([], FIELDS), F.col("vec_id") % 10 == 0)
    assert none.count() == 0
    rows = [(10, 1, [1.0, 0.0], "x"), (10, 1, [1.0, 0.0], "x"), (11, 1, [1.0, 0.1], "x"), (12, 2, [0.8, 0.0], "x"), (12, 2, [0.8, 0.0], "x")]
    found = hard_negatives(spark.createDataFrame(rows, FIELDS), F.col("vec_id") == 10).collect()
    assert [(r.positive_id, r["rank"], r.negative_id) for r in sorted(found)] == [(11, 1, 12), (11, 2, 12)]
