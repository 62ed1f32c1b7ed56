"""Tokens, bigrams, vocabulary, TF-IDF, hashing, label index, metrics and reports."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import dashboard, features, metrics
from reviewlens.plans import feature_jobs


def test_tokenizer_keeps_leading_and_inner_empty_tokens(spark):
    df = spark.createDataFrame([(1, "A  b"), (2, ""), (3, " a "), (4, " a  b")], "review_id long, clean_text string")
    rows = features.long_form(features.tokenizer().transform(df), "tokens", "token").collect()
    got = {}
    for r in rows:
        got.setdefault(r["review_id"], []).append((r["position"], r["token"]))
    assert [t for _, t in sorted(got[1])] == ["a", "", "b"]
    assert [t for _, t in sorted(got[2])] == [""]
    assert [t for _, t in sorted(got[3])] == ["", "a"]
    assert [t for _, t in sorted(got[4])] == ["", "a", "", "b"]


def test_hashed_buckets_match_known_values(spark):
    df = spark.createDataFrame([(1, ["good"]), (2, ["cable"]), (3, ["bad"]), (4, [""]), (5, ["good", "good", "bad"])],
                               "review_id long, tokens array<string>")
    got = {(r["review_id"], r["bucket"]): r["count"] for r in features.hashed_vectors(df).collect()}
    assert got == {(1, 168): 1, (2, 357): 1, (3, 956): 1, (4, 372): 1, (5, 168): 2, (5, 956): 1}


def test_tf_idf_weights(spark):
    docs = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "c"]), (3, ["a", "b"])], "review_id long, bigrams array<string>")
    vocab = features.bigram_vocabulary(docs, 10)
    weights = features.tf_idf(features.count_vectors(docs, vocab), 3)
    by_term = {}
    for r in weights.join(vocab, "term_index").collect():
        by_term[r["bigram"]] = round(r["weight"], 4)
    assert by_term == {"a": 0.0, "b": 0.2877, "c": 0.6931}


def test_vocabulary_breaks_ties_by_string(spark):
    docs = spark.createDataFrame([(1, ["y z", "a b", "m n"]), (2, ["y z", "a b"]), (3, ["c d"])],
                                 "review_id long, bigrams array<string>")
    rows = features.bigram_vocabulary(docs, 3).orderBy("term_index").collect()
    assert [(r["term_index"], r["bigram"], r["total"]) for r in rows] == [(0, "a b", 2), (1, "y z", 2), (2, "c d", 1)]


def test_index_labels_is_frequency_order(spark):
    rows = spark.createDataFrame([(2,)] * 5 + [(1,)] * 2 + [(0,)], "label int")
    got = {r["label"]: r["label_index"] for r in features.index_labels(rows).collect()}
    assert got == {2: 0.0, 1: 1.0, 0: 2.0}


def test_weighted_f1_and_accuracy_example(spark):
    pairs = [(0, 0), (0, 2), (1, 2), (2, 2), (2, 2), (2, 0)]
    df = spark.createDataFrame(pairs, "label int, predicted_label int")
    assert round(metrics.weighted_f1(df).first()["f1"], 6) == 0.452381
    assert metrics.accuracy(df).first()["accuracy"] == 0.5
    empty = spark.createDataFrame([], "label int, predicted_label int")
    assert metrics.weighted_f1(empty).first()["f1"] is None


def test_majority_baseline(spark):
    df = spark.createDataFrame([(2,), (2,), (1,), (1,), (0,)], "label int")
    row = metrics.majority_baseline(df).first()
    assert row["majority_label"] == 1 and row["share"] == 0.4
    assert math.isclose(row["weighted_f1"], 2 * 0.16 / 1.4)


def test_sentiment_counts_zero_fill_and_kpis(spark):
    empty = spark.createDataFrame([], "predicted_sentiment string")
    assert sorted(tuple(r) for r in dashboard.sentiment_counts(empty).collect()) == [
        ("Negative", 0), ("Neutral", 0), ("Positive", 0)]
    assert tuple(dashboard.sentiment_kpis(empty).first()) == (0, 0, 0, 0)
    log = spark.createDataFrame([("Positive",), ("Positive",), ("Unknown",)], "predicted_sentiment string")
    assert sorted(tuple(r) for r in dashboard.sentiment_counts(log).collect()) == [
        ("Negative", 0), ("Neutral", 0), ("Positive", 2), ("Unknown", 1)]
    assert dashboard.sentiment_kpis(log).first()["total"] == 2
    assert sorted(tuple(r) for r in dashboard.sentiment_breakdown(log).collect()) == [("Positive", 2), ("Unknown", 1)]


def _java_tokens(text):
    """Java's String.split: an empty text gives [""], trailing empty pieces are dropped."""
    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_token_jobs_match_brute_force(spark, sf0001):
    from reviewlens.functions.stopwords import spark_english_stop_words

    cleaned = {r["review_id"]: r["clean_text"]
               for r in feature_jobs.message_tokens(spark, sf0001).collect()}
    stop = {w.lower() for w in spark_english_stop_words()}
    expect_tokens, expect_kept, expect_pairs = Counter(), Counter(), Counter()
    for rid, t in cleaned.items():
        toks = _java_tokens(t)
        kept = [w for w in toks if w.lower() not in stop]
        for i, w in enumerate(toks):
            expect_tokens[(rid, i, w)] += 1
        for i, w in enumerate(kept):
            expect_kept[(rid, i, w)] += 1
        for i in range(len(kept) - 1):
            expect_pairs[(rid, i, kept[i] + " " + kept[i + 1])] += 1
    assert Counter(tuple(r) for r in feature_jobs.tokenize(spark, sf0001).collect()) == expect_tokens
    assert Counter(tuple(r) for r in feature_jobs.filter_tokens(spark, sf0001).collect()) == expect_kept
    assert Counter(tuple(r) for r in feature_jobs.bigrams(spark, sf0001).collect()) == expect_pairs


def test_hashed_counts_sum_to_token_counts(spark, sf0001):
    hashed = feature_jobs.hashed_vectors(spark, sf0001).groupBy("review_id").agg(F.sum("count").alias("n"))
    tokens = feature_jobs.tokenize(spark, sf0001).groupBy("review_id").agg(F.count("*").alias("n"))
    assert sorted(tuple(r) for r in hashed.collect()) == sorted(tuple(r) for r in tokens.collect())


@pytest.fixture(scope="module")
def corpus_rows(spark, sf0001):
    return [tuple(r) for r in feature_jobs.nonempty_corpus(spark, sf0001).collect()]


def test_vocabulary_counts_and_tf_idf_match_brute_force(spark, sf0001, corpus_rows):
    from reviewlens.functions.stopwords import spark_english_stop_words

    stop = {w.lower() for w in spark_english_stop_words()}

    def grams(text):
        kept = [w for w in _java_tokens(text) if w.lower() not in stop]
        return [kept[i] + " " + kept[i + 1] for i in range(len(kept) - 1)]

    totals = Counter(g for row in corpus_rows for g in grams(row[1]))
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:3000]
    vocab = {g: i for i, (g, _) in enumerate(ranked)}
    got_vocab = {(r["term_index"], r["bigram"], r["total"]) for r in feature_jobs.bigram_vocabulary(spark, sf0001).collect()}
    assert got_vocab == {(i, g, totals[g]) for g, i in vocab.items()}
    docs = {row[0]: row[1] for row in corpus_rows}
    counts = Counter()
    for rid, t in docs.items():
        for g in grams(t):
            if g in vocab:
                counts[(rid, vocab[g])] += 1
    got_counts = {(r["review_id"], r["term_index"]): r["count"] for r in feature_jobs.count_vectors(spark, sf0001).collect()}
    assert got_counts == dict(counts)
    df = Counter(t for (_, t) in counts)
    n = len(docs)
    expected = {k: c * math.log((n + 1) / (df[k[1]] + 1)) for k, c in counts.items()}
    got = {(r["review_id"], r["term_index"]): r["weight"] for r in feature_jobs.tf_idf(spark, sf0001).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9, abs_tol=1e-12) for k in got)


def test_history_defaults_fill_only_missing_values(spark):
    from reviewlens.operators import history

    rows = spark.createDataFrame(
        [("a", "2026-01-02", None, "", None, float("nan")), ("b", None, "B01", "t", "positif", None)],
        "doc_id string, date string, asin string, text string, sentiment string, score double")
    got = {r["doc_id"]: tuple(r)[1:] for r in history.history(rows).collect()}
    assert got["a"][:4] == ("2026-01-02", "", "", "") and math.isnan(got["a"][4])
    assert got["b"] == ("", "B01", "t", "positif", 0.0)
    offline = {r["doc_id"]: tuple(r)[1:] for r in history.history(rows, history.OFFLINE_HISTORY_DEFAULTS).collect()}
    assert offline["a"][:4] == ("2026-01-02", "N/A", "", "neutre")
    assert [r["doc_id"] for r in history.history(rows).collect()] == ["a", "b"]
