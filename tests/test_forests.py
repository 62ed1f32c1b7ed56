"""Forests on sparse features: as good as Spark's own, whatever the width of the vectors, and loadable by Spark alone."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from reviewlens.plans import forests, models


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up counts: the label depends on two features and on how large one of them is; the others are noise.
    def features(i):
        return Vectors.sparse(9, {j: v for j, v in enumerate([i % 3 and 1.5, 1.0 + (i % 3 == 2) * (1 + i % 2), *((i * j) % 5 // 3 for j in range(2, 9))]) if v})

    return spark.createDataFrame([(i, i % 3, 1.0 + i % 2, features(i)) for i in range(600)],
                                 ["review_id", "label", "weight", "features"])


def test_large_tables_get_a_forest_on_sparse_rows(spark, rows, scratch, monkeypatch):
    dense = models.classifier("random_forest", numTrees=20, maxDepth=4).fit(rows)
    monkeypatch.setattr(models, "FOREST_BYTES", 1)
    sparse = models.classifier("random_forest", numTrees=20, maxDepth=4).fit(rows)
    assert isinstance(sparse, PipelineModel) and forests.parameters(sparse) == {"numTrees": 20, "maxDepth": 4}
    wrong = [models.predict(m, rows, ("label",)).where("label <> prediction").count() for m in (dense, sparse)]
    assert wrong == [0, 0]
    shares = [m.transform(rows).select("review_id", vector_to_array("probability").alias("p")).orderBy("review_id").collect() for m in (dense, sparse)]
    assert all(abs(sum(b.p) - 1) < 1e-9 for b in shares[1])
    # Other random numbers, the same method: the shares of the classes are close on average.
    assert sum(abs(x - y) for a, b in zip(*shares) for x, y in zip(a.p, b.p)) / 1800 < 0.1
    sparse.save(f"{scratch}/forest")
    loaded = PipelineModel.load(f"{scratch}/forest")
    assert models.predict(loaded, rows).exceptAll(models.predict(sparse, rows)).isEmpty()
    again = models.classifier("random_forest", numTrees=20, maxDepth=4).fit(rows.repartition(5))
    assert again.stages[0].getStatement() == sparse.stages[0].getStatement()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_rows_follow_the_splits_of_their_features(rows):
    tree = forests.Tree()
    # Feature 0 above 1 moves rows to region 1, from there feature 1 above 2 to region 2.
    tree.splits = [(0, 0, 1), (1, 2, 3)]
    tree.leaves = [np.array(x, float) for x in ([3, 1, 0], [1, 4, 0], [0, 0, 5])]
    model = forests.forest_stages([tree], (np.array([0, 1, 1]), np.array([1.0, 0.5, 2.0])), 9, 3, 2)
    found = {tuple(r) for r in model.transform(rows).select("features", vector_to_array("probability"), "prediction").rdd.map(
        lambda r: (r[0][0] > 1, r[0][1] > 2, tuple(r[1]), r[2])).collect()}
    assert found == {(False, False, (0.75, 0.25, 0.0), 0.0), (True, False, (0.2, 0.8, 0.0), 1.0), (True, True, (0.0, 0.0, 1.0), 2.0)}


def test_a_smaller_forest_is_part_of_a_larger_one(rows):
    growth = forests.Growth(6, 4)
    shared, alone = (forests.SparseForest(3, 2, growth=g).fit(rows) for g in (growth, None))
    assert len(growth.grown[0]) == 6
    assert [s.getStatement() for s in shared.stages[:2]] == [s.getStatement() for s in alone.stages[:2]]
