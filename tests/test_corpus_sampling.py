"""Labelled corpus, hash splits, samples and oversampling."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reviewlens import tables
from reviewlens.operators import corpus, sampling
from reviewlens.plans import feature_jobs


def test_split_is_reproducible_and_partition_free(spark, sf001):
    rows = feature_jobs.nonempty_corpus(spark, sf001).select("review_id", "label")
    a = {r["review_id"]: r["split"] for r in sampling.split_dataset(rows).collect()}
    b = {r["review_id"]: r["split"] for r in sampling.split_dataset(rows.repartition(7, "label")).collect()}
    assert a == b
    n = len(a)
    for name, p in zip(sampling.SPLITS, sampling.DEFAULT_SHARES):
        count = sum(1 for s in a.values() if s == name)
        assert abs(count - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    other_seed = {r["review_id"]: r["split"] for r in sampling.split_dataset(rows, seed=7).collect()}
    assert other_seed != a


def test_split_sizes_add_up(spark, sf001):
    rows = feature_jobs.nonempty_corpus(spark, sf001)
    sizes = {r["split"]: r["count"] for r in sampling.split_sizes(rows).collect()}
    assert set(sizes) == set(sampling.SPLITS)
    assert sum(sizes.values()) == rows.count()
    empty = spark.createDataFrame([], "review_id long")
    assert sorted(tuple(r) for r in sampling.split_sizes(empty).collect()) == [
        ("test", 0), ("train", 0), ("validation", 0)]


def test_sample_is_exact_and_stable(spark, sf001):
    records = tables.review_records(spark, sf001)
    a = sorted(r["review_id"] for r in sampling.sample_reviews(records, 50, 42).collect())
    b = sorted(r["review_id"] for r in sampling.sample_reviews(records.repartition(5), 50, 42).collect())
    c = sorted(r["review_id"] for r in sampling.sample_reviews(records, 50, 43).collect())
    assert a == b and len(a) == 50 and len(set(a)) == 50 and a != c
    small = records.limit(0)
    assert sampling.sample_reviews(small, 50).count() == 0


def test_oversample_counts_within_bounds(spark, sf001):
    rows = feature_jobs.training_rows(spark, sf001).select("review_id", "review_text", "label")
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    out = sampling.oversample(rows, 5.0, 42)
    got = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert got[2] == n[2]
    for label in (0, 1):
        assert abs(got[label] - 5 * n[label]) <= 4 * math.sqrt(5 * n[label]) + 1
    counts = {r["label"]: r["count"] for r in sampling.oversampled_label_counts(rows, 5.0, 42).collect()}
    assert counts == got
    # Rows are only repeated, never altered.
    assert out.select("review_id", "review_text", "label").subtract(rows).count() == 0


def test_poisson_draw_mean_and_variance(spark):
    for mean, rows in ((5.0, 20000), (1000.0, 2000)):
        drawn = spark.range(rows).select(
            sampling.poisson_draw(F.lit(mean), F.col("id").cast("string"), 1, "a").alias("k"))
        average, variance = drawn.agg(F.avg("k"), F.variance("k")).first()
        assert abs(average - mean) < 5 * (mean / rows) ** 0.5
        assert abs(variance / mean - 1) < 0.2


def test_corpus_filters_keep_copies(spark, sf001):
    records = tables.review_records(spark, sf001)
    complete = corpus.complete_reviews(records)
    labelled = corpus.prepare_labelled_corpus(records)
    assert labelled.count() == complete.count()
    nonempty = corpus.nonempty_clean_text(labelled)
    assert nonempty.where(F.col("review_text").rlike("^ | $|  ")).count() == 0
    assert labelled.where(F.col("review_text").isNull()).count() == 0
    assert labelled.where(~F.col("review_text").rlike("^[a-z0-9 ]*$")).count() == 0


def test_preview_returns_smallest_distinct_ids(spark, sf001):
    records = tables.review_records(spark, sf001)
    got = [r["review_id"] for r in corpus.preview_reviews(records, 5).collect()]
    ids = sorted({r["review_id"] for r in records.select("review_id").collect()})
    assert got == ids[:5]
