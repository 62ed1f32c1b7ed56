"""Multinomial naive Bayes in closed form, as Spark aggregates.

With ``n_c`` rows of label ``c`` among ``N`` rows and ``K`` labels present,
``prior_c = ln((n_c + 1) / (N + K))``.  With ``W_ct`` the sum of feature
``t`` over rows of label ``c``, ``S_c = sum_t W_ct`` and ``V`` terms,
``theta_ct = ln((W_ct + 1) / (S_c + V))``.  A document ``x`` scores

    s_c = prior_c + sum_t x_t theta_ct
        = prior_c - ln(S_c + V) * sum_t x_t + sum_{t: W_ct > 0} x_t ln(W_ct + 1)

so only terms seen with a class need a lookup.  The fitted table has at most
``K * V`` rows (``V`` is the vocabulary size), which bounds its broadcast;
per-class constants are ``K`` numbers.  Scoring is a broadcast join and one
aggregate per document, with the class scores kept as columns, so no document
is paired with every class by a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators import broadcast


@dataclass
class NaiveBayesFit:
    classes: list[int]
    priors: dict[int, float]
    log_norms: dict[int, float]
    weights: DataFrame  # (label, term_index, log_w): ln(W_ct + 1) for W_ct > 0


def fit(rows: DataFrame, x: DataFrame, vocabulary_size: int, smoothing: float = 1.0) -> NaiveBayesFit:
    """Fits on labelled rows (``review_id``, ``label``; copies count) and features ``x``.

    ``x`` holds (``review_id``, ``term_index``, ``weight``) once per distinct review.
    """
    copies = rows.groupBy("review_id", "label").agg(F.count(F.lit(1)).alias("m"))
    per_class = copies.groupBy("label").agg(F.sum("m").alias("n")).collect()
    n_total = sum(r["n"] for r in per_class)
    k = len(per_class)
    weighted = (x.join(copies, "review_id")
                .groupBy("label", "term_index")
                .agg(F.sum(F.col("weight") * F.col("m")).alias("w")))
    sums = {r["label"]: r["s"] for r in weighted.groupBy("label").agg(F.sum("w").alias("s")).collect()}
    classes = sorted(r["label"] for r in per_class)
    priors = {r["label"]: math.log((r["n"] + smoothing) / (n_total + k * smoothing)) for r in per_class}
    log_norms = {c: math.log(sums.get(c, 0.0) + vocabulary_size * smoothing) for c in classes}
    weights = weighted.select("label", "term_index", F.log(F.col("w") + smoothing).alias("log_w"))
    return NaiveBayesFit(classes, priors, log_norms, weights)


def predict(model: NaiveBayesFit, docs: DataFrame, x: DataFrame, all_classes=(0, 1, 2),
            vocabulary_size: int = 3000) -> DataFrame:
    """Per document: predicted class (smallest on ties) and class probabilities.

    ``docs`` lists every document (``review_id``), including those without
    features; classes absent from training get probability 0.
    """
    totals = x.groupBy("review_id").agg(F.sum("weight").alias("x_total"))
    bound = len(model.classes) * vocabulary_size
    sparse = (x.join(broadcast.bounded(model.weights, bound), "term_index")
              .groupBy("review_id")
              .agg(*[F.sum(F.when(F.col("label") == c, F.col("weight") * F.col("log_w")).otherwise(0.0))
                     .alias(f"sparse_{c}") for c in model.classes]))
    scored = (docs.select("review_id").distinct()
              .join(totals, "review_id", "left").join(sparse, "review_id", "left")
              .fillna(0.0))
    score = {c: (F.lit(model.priors[c]) - F.lit(model.log_norms[c]) * F.col("x_total") + F.col(f"sparse_{c}"))
             for c in model.classes}
    scored = scored.select("review_id", *[score[c].alias(f"s_{c}") for c in model.classes])
    top = F.greatest(*[F.col(f"s_{c}") for c in model.classes]) if len(model.classes) > 1 else F.col(
        f"s_{model.classes[0]}")
    denom = sum((F.exp(F.col(f"s_{c}") - top) for c in model.classes), F.lit(0.0))
    prediction = None
    for c in model.classes:
        cond = F.col(f"s_{c}") == top
        prediction = F.when(cond, F.lit(c)) if prediction is None else prediction.when(cond, F.lit(c))
    probs = [(F.exp(F.col(f"s_{c}") - top) / denom if c in model.classes else F.lit(0.0)).alias(f"probability_{c}")
             for c in all_classes]
    return scored.select("review_id", prediction.cast("int").alias("prediction"), *probs)
