"""Classification metrics from one confusion-count aggregate.

Every metric is derived from ``(label, prediction, count)`` rows, so scoring
a model costs a single scan and one tiny aggregate, however many metrics are
reported.  The derived tables have at most (classes x classes) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(rows: DataFrame, label: str = "label", prediction: str = "predicted_label") -> DataFrame:
    """Rows per (true label, predicted label) pair; rows without a label are skipped."""
    return (rows.where(F.col(label).isNotNull())
            .groupBy(F.col(label).alias("label"), F.col(prediction).alias("predicted_label"))
            .agg(F.count(F.lit(1)).alias("count")))


def scores_from_confusion(confusion: DataFrame) -> DataFrame:
    """One row: support-weighted F1 and accuracy (null when there are no rows).

    With ``support_c`` the rows of true class ``c``, ``predicted_c`` the rows
    predicted as ``c`` and ``tp_c`` both, F1 is
    ``sum_c support_c / N * 2 tp_c / (support_c + predicted_c)`` over true
    classes only; predictions of other classes count as wrong.
    """
    hit = F.when(F.col("label") == F.col("predicted_label"), F.col("count")).otherwise(0)
    sides = F.array(
        F.struct(F.col("label").alias("c"), F.col("count").alias("support"), hit.alias("tp"), F.lit(0).alias("predicted")),
        F.struct(F.col("predicted_label").alias("c"), F.lit(0).alias("support"), F.lit(0).alias("tp"),
                 F.col("count").alias("predicted")))
    # Each count goes to its true and to its predicted class, so the confusion rows are computed once.
    per_class = (confusion.select(F.explode(sides).alias("s")).groupBy("s.c")
                 .agg(*[F.sum(f"s.{x}").alias(x) for x in ("support", "tp", "predicted")]))
    n = F.sum("support")
    f1 = F.sum(F.col("support") * F.lit(2.0) * F.col("tp") / (F.col("support") + F.col("predicted")))
    return per_class.agg((f1 / n).alias("f1"), (F.sum("tp") / n).alias("accuracy"))


def weighted_f1(rows: DataFrame, label: str = "label", prediction: str = "predicted_label") -> DataFrame:
    """One row with the support-weighted F1 of ``prediction`` against ``label``."""
    return scores_from_confusion(confusion_counts(rows, label, prediction)).select("f1")


def accuracy(rows: DataFrame, label: str = "label", prediction: str = "predicted_label") -> DataFrame:
    """One row with the share of rows whose prediction equals the label."""
    return scores_from_confusion(confusion_counts(rows, label, prediction)).select("accuracy")


def majority_baseline(rows: DataFrame, label: str = "label") -> DataFrame:
    """Scores of always answering the commonest label (the smallest on ties).

    With share ``p``, accuracy is ``p`` and weighted F1 is ``2 p^2 / (1 + p)``.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    top = counts.agg(
        F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("majority_label"),
        (F.max("n") / F.sum("n")).alias("share"))
    return top.select(
        F.col("majority_label").cast("int").alias("majority_label"), "share",
        F.col("share").alias("accuracy"),
        (F.lit(2.0) * F.col("share") * F.col("share") / (F.lit(1.0) + F.col("share"))).alias("weighted_f1"))
