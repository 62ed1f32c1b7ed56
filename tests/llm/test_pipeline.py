"""The corpus pipeline: what each stage keeps."""

import corpus_pipeline
from reviewlens.llm import jobs


def test_stages(spark, sf0001):
    docs = jobs.read(spark, sf0001, "documents")
    columns, before = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf0001).persist()
        assert after.columns == columns, name
        assert 0 < after.count() and (name == "source_mix" or after.count() <= before.count())
        assert after.select("doc_id").subtract(before.select("doc_id")).isEmpty()
        before = after
    labels = jobs.good_documents(spark, sf0001)
    kept = jobs.read(spark, sf0001, "documents").join(labels.where("good"), "doc_id")
    clean = corpus_pipeline.keep_quality(spark, docs, sf0001)
    assert kept.join(clean.select("doc_id"), "doc_id", "left_anti").count() <= 0.03 * kept.count()
    index = corpus_pipeline.run(spark, sf0001)
    assert index.count() and index.where("size(doc_ids) = 0").isEmpty()
