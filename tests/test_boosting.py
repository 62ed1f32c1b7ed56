"""Boosted trees on sparse features: the predictions of Spark's own learner, whatever the width of the vectors."""

from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F

from reviewlens.plans import models


def test_boosted_trees_need_no_room_for_absent_features(spark):
    # Made-up counts: the label depends on two features and on how large one of them is.
    rows = [(i, (i % 3) if i % 11 else 0, float(1 + i % 2), {j: 1.0 + (i // 7) % 3 for j in range(6) if i % 3 == j % 3 or (i * j) % 5 == 1})
            for i in range(150)]
    schema = "review_id long, label int, weight double"
    spread = F.udf(lambda terms, values, step, size: Vectors.sparse(size, [t * step for t in terms], values), VectorUDT())
    data = spark.createDataFrame([(*r[:3], sorted(r[3]), [r[3][t] for t in sorted(r[3])]) for r in rows],
                                 schema + ", terms array<int>, counts array<double>")
    narrow, wide = (data.select("review_id", "label", "weight", spread("terms", "counts", F.lit(step), F.lit(size)).alias("features"))
                    for step, size in ((1, 6), (300_000_000, 2_000_000_000)))
    learner = GBTClassifier(weightCol="weight", maxIter=3, maxDepth=3, seed=models.SEED)
    expected = OneVsRest(classifier=learner, weightCol="weight").fit(narrow)
    want = sorted(models.predict(expected, narrow).collect())
    assert len({r.prediction for r in want}) == 3
    for table in (narrow, wide):
        model = models.classifier("boosted_trees", maxIter=3, maxDepth=3).fit(table)
        assert sorted(models.predict(model, table).collect()) == want
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_a_feature_with_many_values_shares_its_ranges_evenly(spark):
    rows = spark.createDataFrame([(i, i // 100, 1.0, Vectors.sparse(1, {0: 1.0 + i})) for i in range(200)],
                                 ["review_id", "label", "weight", "features"])
    model = models.classifier("boosted_trees", maxIter=1, maxDepth=5).fit(rows)
    assert len(model.ranges[0]) == 31
    found = [r.prediction for r in models.predict(model, rows).orderBy("review_id").collect()]
    # The classes meet at row 100; only the range of values around it may be on the wrong side.
    assert found == sorted(found) and abs(found.index(1) - 100) <= 200 / 31
