"""Label rules, class names, keyword rule and topic-payload outcomes."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reviewlens.functions import labels
from reviewlens.operators import messages


def _apply(spark, values, fn, ddl="v double"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {ddl}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_rating_label_and_sentiment(spark):
    values = [1.0, 2.5, 3.0, 3.5, 5.0, 0.0, -1.0, 6.0, 10.0, None, float("nan")]
    assert _apply(spark, values, labels.rating_label) == [0, 0, 1, 2, 2, 0, 0, 2, 2, None, None]
    assert _apply(spark, values, labels.rating_sentiment) == [
        "negative", "negative", "neutral", "positive", "positive", "negative", "negative",
        "positive", "positive", None, None]


def test_prediction_name_truncates(spark):
    values = [0.0, 1.9, 2.0, 3.0, -1.0, None, float("nan")]
    assert _apply(spark, values, labels.prediction_name) == [
        "Negative", "Neutral", "Positive", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_keyword_rule(spark):
    values = ["EXCELLENT mais mauvais", "carbon case", "commande annulée", "good", "", None, "Bonus"]
    assert _apply(spark, values, labels.keyword_sentiment, "v string") == [
        "positif", "positif", "négatif", "neutre", "neutre", "neutre", "positif"]
    assert _apply(spark, values, labels.keyword_label, "v string") == [2, 2, 0, 1, 1, 1, 2]


def test_normalize_sentiment(spark):
    values = ["positif", "POSITIVE", "Négatif", "negatif", "NEGATIVE", "neutre", "Neutral",
              " positif ", "négatif", "inconnu", "", None]
    assert _apply(spark, values, labels.normalize_sentiment, "v string") == [
        2, 2, 0, 0, 0, 1, 1, None, None, None, None, None]


def test_day_key_ignores_session_zone(spark):
    # 2026-03-02T03:30:00Z is still March 1st in Los Angeles.
    micros = 1772422200 * 1_000_000
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.range(1).select(labels.day_key(F.timestamp_micros(F.lit(micros))).alias("d"),
                                    F.date_format(F.timestamp_micros(F.lit(micros)), "yyyy-MM-dd").alias("local")
                                    ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["d"] == "2026-03-02"
    assert row["local"] == "2026-03-01"


# Payloads below are made up for the test.
PAYLOAD_CASES = [
    ('{"reviewText":"Solid","overall":5.0,"label":2}', None),
    ('{"reviewText":"123!"}', None),
    ('{"reviewText":" \\t"}', "empty_text"),
    ('{"reviewText":"\\u200b"}', None),
    ('{"reviewText":null}', "invalid_text"),
    ('{"reviewText":5}', "invalid_text"),
    ('{"reviewText":["a"]}', "invalid_text"),
    ('{"overall":4.0}', "invalid_message"),
    ('{"ReviewText":"x"}', "invalid_message"),
    ("[1]", "invalid_message"),
    ("null", "invalid_message"),
    ('"text"', "invalid_message"),
    ("5", "invalid_message"),
    ("{broken", "malformed_json"),
    ('{"reviewText":"a"} trailing', "malformed_json"),
    ('﻿{"reviewText":"a"}', "malformed_json"),
    ("", "malformed_json"),
    (None, "malformed_json"),
    ('{"reviewText":"a","reviewText":"  "}', "empty_text"),
    ('{"reviewText":"x","overall":NaN}', None),
    ('{"reviewText":"half \\ud800 pair, whole \\ud83d\\ude00"}', None),
]


def test_payload_outcomes(spark):
    records = spark.createDataFrame(
        [(0, i, v) for i, (v, _) in enumerate(PAYLOAD_CASES)], "partition int, offset bigint, value string")
    got = {r["offset"]: r["reject_reason"] for r in messages.classify_messages(records).collect()}
    assert [got[i] for i in range(len(PAYLOAD_CASES))] == [c[1] for c in PAYLOAD_CASES]


def test_decoded_fields_keep_types_and_nan(spark):
    # Made-up payload exercising every field type.
    value = ('{"review_id": 7, "asin": "B0X", "reviewText": "ok", "overall": NaN, "label": 2.0, '
             '"summary": 3, "unixReviewTime": 1500000000}')
    records = spark.createDataFrame([(0, 0, value), (0, 1, '{"label": 3000000000, "overall": 4}')],
                                    "partition int, offset bigint, value string")
    rows = {r["offset"]: r for r in messages.decode_messages(records).collect()}
    first, second = rows[0], rows[1]
    assert first["review_id"] == 7 and first["asin"] == "B0X" and first["reviewText"] == "ok"
    assert math.isnan(first["overall"])
    assert first["label"] is None and first["summary"] is None
    assert first["unix_review_time"] == 1500000000
    assert second["label"] is None and second["overall"] == 4.0


def test_unpaired_surrogate_does_not_break_the_batch(spark):
    # Made-up payload: an escaped unpaired surrogate is valid JSON but not valid UTF-8.
    records = spark.createDataFrame([(0, 0, '{"reviewText": "a \\ud800 b \\ud83d\\ude00"}')],
                                    "partition int, offset bigint, value string")
    row = messages.decode_messages(records).first()
    assert row["reviewText"] == "a \ufffd b \U0001F600"


def test_encode_then_decode_round_trips(spark):
    reviews = spark.createDataFrame(
        [(1, "B01", "Très \"bon\"\n😀", 5.0), (2, None, "x", float("nan")), (3, "B02", "", None)],
        "review_id bigint, asin string, review_text string, overall double")
    encoded = messages.encode_messages(reviews).select(
        F.lit(0).alias("partition"), F.col("review_id").alias("offset"), "value")
    decoded = {r["offset"]: r for r in messages.decode_messages(encoded).collect()}
    assert decoded[1]["reviewText"] == "Très \"bon\"\n😀" and decoded[1]["label"] == 2
    assert decoded[1]["asin"] == "B01" and decoded[1]["overall"] == 5.0
    assert decoded[2]["overall"] is None and decoded[2]["label"] is None
    assert decoded[3]["reviewText"] == "" and decoded[3]["review_id"] == 3


def _random_payloads(n=300, seed=5):
    import json
    import random

    rnd = random.Random(seed)
    pool = [None, True, 0, -7, 2**31, 2**63, 3.5, float("nan"), float("inf"), "", " ", "Très bon 😀",
            " x", [1], {"a": 1}, "a\\nb"]
    out = []
    for _ in range(n):
        doc = {}
        for key in ("review_id", "asin", "reviewText", "overall", "label", "summary", "unixReviewTime"):
            if rnd.random() < 0.8:
                doc[key] = rnd.choice(pool)
        out.append(json.dumps(doc, ensure_ascii=rnd.random() < 0.5))
    return out
