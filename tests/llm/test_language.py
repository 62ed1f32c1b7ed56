"""Language models: probabilities that sum to 1, held-out accuracy, odd texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reviewlens.llm import language


def test_probabilities_sum_to_one():
    text = "the cat sat on the mat and the dog sat on the log"
    g = language.grams(language.symbols(text, language.letter_table()))
    keys, n = np.unique(g, return_counts=True)
    models = language.fit(pa.table({"lang": ["x"] * len(keys), "gram": keys.view(np.int64), "n": n}))
    for context in ("the", " th", "zzz", "sat"):
        before = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(context))
        every = np.arange(0x10000, dtype=np.uint64) + np.uint64(before)
        assert abs(np.exp(models.score(every).astype(float)).sum() - 1) < 1e-3, context


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = language.train(docs.where(~held_out))
    found = language.predict(docs.where(held_out), models, keep=("lang",))
    right, rejected = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert right > 0.98 and rejected <= 0.01
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "12 !?", None), (None, "x", "a"), (5, "the of and " * 200_000, "a")],
                                "doc_id long, text string, lang_pred string")
    rows = language.predict(odd, models).collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and [r.score for r in rows[:3]] == [0.0] * 3
    assert rows[4].lang_pred == "en" and 0 <= rows[3].score <= 1


def test_no_language_is_lost_beside_a_large_one(spark):
    # Made-up words: each n-gram of the small language is rarer than all of the large one.
    large = [(i, "the cat sat on the mat and the dog sat on the log", "en") for i in range(50)]
    docs = spark.createDataFrame([*large, (50, "кот сидел на окне", "ru"), (51, None, "en")], "doc_id long, text string, lang string")
    texts = spark.createDataFrame([(1, "кот на окне"), (2, "the dog and the cat"), (3, None), (4, "12"), (None, "zzz кот")],
                                  "doc_id long, text string")
    small, tables = language.train(docs), language.train(docs, 10)
    assert isinstance(small, language.Models) and isinstance(tables, language.ModelTables)
    one, other = ({r.doc_id: r for r in language.predict(texts, m).collect()} for m in (small, tables))
    assert len(one) == 5 and one.keys() == other.keys() and np.allclose(small.limits, tables.limits, atol=1e-4)
    for i, row in one.items():
        assert (row.lang_pred, row.rejected) == (other[i].lang_pred, other[i].rejected)
        assert np.allclose([row.score, row.entropy or 0], [other[i].score, other[i].entropy or 0], atol=1e-4)
    assert [other[i].lang_pred for i in (1, 2, 3, 4)] == ["ru", "en", "und", "und"]


def test_limits_come_from_all_texts_of_a_language(spark):
    # Made-up sentences; the small language has five among thousands.
    small = ["кот сидел на окне", "собака спит", "на окне кот", "щука живёт в реке", "кот и собака"]
    docs = spark.createDataFrame([*((i, "the cat sat on the mat", "en") for i in range(20_000)), *((20_000 + i, t, "ru") for i, t in enumerate(small))],
                                 "doc_id long, text string, lang string")
    models = language.train(docs)
    found = language.predict(docs.where("lang = 'ru'"), models).collect()
    assert not any(r.rejected for r in found)
    # Each text is judged by the models of the other half, which know it less well than the final ones.
    part, unseen = language.half(F.col("text")), []
    for this in (0, 1):
        other = language.train(docs.where(part != this))
        unseen += language.predict(docs.where((part == this) & (F.col("lang") == "ru")), other).where("lang_pred = 'ru'").collect()
    limit = models.limits[models.langs.index("ru")]
    assert np.isclose(limit, max(r.entropy for r in unseen)) and limit > max(r.entropy for r in found)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.predict(docs, language.train(docs)).first().lang_pred == "und"
    assert language.predict(docs.limit(0), language.train(docs)).count() == 0


def test_letters_beyond_16_bits_are_letters(spark):
    # Made-up texts of rare Chinese characters and of Gothic letters.
    docs = spark.createDataFrame([(1, "\U00020020\U00020021\U00020022", "zh"), (2, "\U00010330\U00010331\U00010332", "got")],
                                 "doc_id long, text string, lang string")
    found = language.predict(docs, language.train(docs)).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "zh"), (2, "got")]
    alone = spark.createDataFrame([(3, "\U00020020")], "doc_id long, text string")
    assert language.predict(alone, language.train(docs)).first().lang_pred == "zh"
