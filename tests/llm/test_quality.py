"""Quality classifier: held-out accuracy, site shrinkage and odd rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reviewlens.llm import quality, words


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    found = quality.classify(docs, labels.where(~held_out))
    right = (found.select("doc.doc_id", "keep").join(labels.where(held_out), "doc_id")
             .agg(F.avg((F.col("keep") == F.col("good")).cast("int")), F.count("*")).first())
    assert found.count() == docs.count() and right[1] > 50 and right[0] > 0.95
    assert found.select("doc.*").schema.names == docs.columns


def test_sparse_sites_lean_on_their_parents(spark):
    rows = [("good", "a", 0.9)] * 500 + [("bad", "a", 0.1)] * 500 + [("small", "a", 0.1)] + [(None, None, 0.9)] * 50
    scores = spark.createDataFrame(rows, "host string, part string, p double")
    sites = {(r.host, r.part): r.site for r in quality.site_posteriors(scores, ["host", "part"]).collect()}
    assert sites["good", "a"] > 0.85 and sites["bad", "a"] < 0.15
    assert 0.1 < sites["small", "a"] < 0.6 and sites[None, None] > 0.7


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "s", "x", True), (2, " ", None, None, None), (3, "fine words here", "s", "x", False),
                                  (None, "fine words", "t", None, True)],
                                 "doc_id long, text string, source string, lang string, keep boolean")
    labels = spark.createDataFrame([(3, True), (None, False), (1, None)], "doc_id long, good boolean")
    rows = {r.doc.doc_id: r for r in quality.classify(docs, labels).collect()}
    assert len(rows) == 4 and not rows[1].keep and not rows[2].keep and rows[1].quality is None and rows[3].doc.keep is False
    assert quality.classify(docs.limit(0), labels).count() == 0


def test_marks_are_words_and_shared_beginnings():
    # Made-up texts: one with two forms of a word, one with a single form, an empty and a null one.
    texts = pa.array(["Ungeheuerlich und ungeheuerliches", "ungeheuerlich und gut", "", None])
    data, offsets = words.flat(texts)
    known, doc, _ = quality.text_marks(words.LOWER[data], offsets)
    assert np.bincount(doc, minlength=4).tolist() == [4, 3, 0, 0]
    assert quality.features(texts, known)[:, quality.WORDS_AT + 1:].sum(1).tolist() == [4, 3, 0, 0]
