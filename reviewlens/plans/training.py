"""The training job: labelled corpus, split, features, tuned families, leaderboard, saved model.

Steps, each a Spark job over the whole corpus:

1. prepare the labelled corpus from the raw dump and write it as headed CSV;
   the rest of the job reads that file back, which also cuts the lineage of
   the (Python) entity decoder;
2. keep non-empty texts and assign train / validation / test by a hash of
   the key (80/10/10, copies share a side); write the split sizes;
3. fit the ranked bigram vocabulary and IDF on training rows only, and
   featurize every row once (persisted for all fits);
4. tune each family on an inner 80/20 split of the training rows and refit
   its best candidate on all of them;
5. score each family on validation and test, write the leaderboard, pick the
   winner on the named split and save it as one ``PipelineModel``.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import tables, workspace
from reviewlens.operators import corpus, metrics
from reviewlens.operators.sampling import split_column, split_sizes
from reviewlens.plans import models
from reviewlens.sources import csv_files


BOARD = ("position int, family string, f1_test double, accuracy_test double, f1_validation double, "
         "accuracy_validation double")


@dataclass
class Prepared:
    """Non-empty labelled rows with their split, and the path of the written corpus."""

    rows: DataFrame
    corpus_path: str


def prepare(spark: SparkSession, base: str, work: str, seed: int = models.SEED) -> Prepared:
    """Writes the labelled corpus as CSV, reads it back, keeps non-empty rows, adds ``split``."""
    labelled = corpus.prepare_labelled_corpus(tables.review_records(spark, base))
    path = f"{work}/labelled_corpus"
    csv_files.write_labelled_csv(labelled, path)
    rows = corpus.nonempty_clean_text(csv_files.read_labelled_csv(spark, path))
    return Prepared(rows.withColumn("split", split_column("review_id", seed)), path)


@dataclass
class Featurized:
    stages: list
    rows: DataFrame


@contextmanager
def featurize_splits(prepared: DataFrame) -> Iterator[Featurized]:
    """Fits bigram features on training rows; gives the stages and every row featurized, kept until the block ends."""
    rows = prepared.withColumnRenamed("review_text", "clean_text")
    stages = models.bigram_feature_stages(rows.where(F.col("split") == "train"))
    featurized = (models.featurize(stages, rows)
                  .select("review_id", "label", "split", "features")
                  .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        yield Featurized(stages, featurized)
    finally:
        featurized.unpersist()


def leaderboard(spark: SparkSession, fitted: dict, rows: DataFrame) -> DataFrame:
    """One row per family: weighted F1 and accuracy on test and validation.

    Each family is scored with one confusion aggregate over both splits, and
    the families are scored concurrently.
    """
    held_out = rows.where(F.col("split").isin("test", "validation"))

    def score(family):
        predicted = fitted[family].transform(held_out).select(
            "split", "label", F.col("prediction").cast("int").alias("predicted_label"))
        counts = (predicted.groupBy("split", "label", "predicted_label").agg(F.count(F.lit(1)).alias("count"))
                  .collect())
        per_split = {}
        for split in ("test", "validation"):
            conf = spark.createDataFrame([(r["label"], r["predicted_label"], r["count"]) for r in counts
                                          if r["split"] == split], "label int, predicted_label int, count bigint")
            per_split[split] = metrics.scores_from_confusion(conf).first()
        return per_split

    families = list(fitted)
    with ThreadPoolExecutor(max_workers=len(families) or 1) as pool:
        scored = list(pool.map(score, families))
    out = [(position, family, s["test"]["f1"], s["test"]["accuracy"], s["validation"]["f1"],
            s["validation"]["accuracy"]) for position, (family, s) in enumerate(zip(families, scored), start=1)]
    return spark.createDataFrame(out, BOARD)


HASHED_FAMILY = "hashed_logistic_regression"


def hashed_candidate(spark: SparkSession, base: str, seed: int = models.SEED):
    """Fits the hashed-unigram recipe on the raw text of the same training rows.

    Returns the fitted unit and its scores ({"f1", "accuracy"}) per held-out
    split, measured on raw text through the unit's own cleaner.
    """
    labelled = corpus.nonempty_clean_text(corpus.labelled_with_raw_text(tables.review_records(spark, base)))
    rows = workspace.materialize(labelled.withColumn("split", split_column("review_id", seed)), "hashed-corpus")
    raw = rows.select("review_id", F.col("raw_text").alias("review_text"), "label", "split")
    unit = models.fit_hashed_unit(raw.where(F.col("split") == "train"))
    held_out = raw.where(F.col("split").isin("test", "validation"))
    predicted = unit.transform(held_out).select("split", "label", "prediction")
    scored = {split: models.scores(predicted.where(F.col("split") == split)) for split in ("test", "validation")}
    return unit, scored


def select_model(board: DataFrame, split: str = "test") -> DataFrame:
    """The family with the highest weighted F1 on ``split``; the smallest position wins ties."""
    return (board.orderBy(F.desc_nulls_last(f"f1_{split}"), F.asc("position")).limit(1)
            .select("family", "f1_test", "accuracy_test", "f1_validation", "accuracy_validation"))


def majority_baseline(rows: DataFrame) -> DataFrame:
    """Leaderboard row of always answering the commonest training label; it has no position.

    One count per split and label gives all of its scores: with share p of that label in a split, accuracy is
    p and weighted F1 is 2 p^2 / (1 + p).
    """
    counts = rows.groupBy("split", "label").count().collect()
    train = [(-r["count"], r.label) for r in counts if r.split == "train"]
    scores = []
    for split in ("test", "validation"):
        total = sum(r["count"] for r in counts if r.split == split)
        hits = sum(r["count"] for r in counts if r.split == split and train and r.label == min(train)[1])
        share = hits / total if total and train else None
        scores += [share and 2 * share ** 2 / (1 + share), share]
    return rows.sparkSession.createDataFrame([(None, "majority_baseline", *scores)], BOARD)


@dataclass
class TrainingRun:
    result: DataFrame
    board: DataFrame
    tuning: dict
    split_sizes: DataFrame
    model: PipelineModel
    model_path: str
    work: str


def train_sentiment_model(spark: SparkSession, base: str, select_on: str = "test", seed: int = models.SEED,
                          families: tuple = models.FAMILIES, parallelism: int = 8,
                          oversample: float | None = None, recipes: tuple = ("bigram",)) -> TrainingRun:
    """Runs the whole training job and saves the chosen model under a path of its own.

    ``oversample`` (off by default) resamples neutral and negative training
    rows by that factor inside tuning, after the inner split.  With
    ``"hashed"`` in ``recipes``, the hashed-unigram recipe joins the
    leaderboard as one more candidate, fitted on the same training rows.
    """
    work = workspace.fresh_dir(spark, "training")
    model_path = f"{work}/model"
    prepared = prepare(spark, base, work, seed)
    sizes = split_sizes(prepared.rows, seed)
    sizes.write.mode("overwrite").parquet(f"{work}/split_sizes")
    sizes = spark.read.parquet(f"{work}/split_sizes")
    with featurize_splits(prepared.rows) as feats:
        train = feats.rows.where(F.col("split") == "train")
        tuning = models.tune_families(families, train, seed, parallelism, oversample)
        fitted = {family: t.model for family, t in tuning.items()}
        board = leaderboard(spark, fitted, feats.rows)
        baseline = majority_baseline(feats.rows)
    units = {family: None for family in fitted}
    if "hashed" in recipes:
        hashed_unit, hashed_scores = hashed_candidate(spark, base, seed)
        units[HASHED_FAMILY] = hashed_unit
        board = board.unionByName(spark.createDataFrame(
            [(len(fitted) + 1, HASHED_FAMILY, hashed_scores["test"]["f1"], hashed_scores["test"]["accuracy"],
              hashed_scores["validation"]["f1"], hashed_scores["validation"]["accuracy"])], BOARD))
    workspace.append_report(board.unionByName(baseline), "leaderboard")
    board.write.mode("overwrite").parquet(f"{work}/leaderboard")
    board = spark.read.parquet(f"{work}/leaderboard")
    chosen = select_model(board, select_on)
    winner = chosen.first()["family"]
    unit = units.get(winner) or models.bigram_unit(feats.stages, fitted[winner])
    unit.save(model_path)
    result = chosen.select(
        "family", "f1_validation", "accuracy_validation", "f1_test", "accuracy_test",
        F.lit(baseline.first()["f1_test"]).cast("double").alias("baseline_f1"))
    return TrainingRun(result, board, tuning, sizes, unit, model_path, work)
