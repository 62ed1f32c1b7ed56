"""Model jobs: single families, tuning, the leaderboard, scoring and model persistence.

Each job reads the review dump, builds the labelled corpus and the 80/10/10
split, fits features on training rows only and then does its own part.
Jobs that need a trained model use :func:`load_model`, which trains once per
version of the review dump (its folder, size and modification time) and keeps
the saved model under the shared checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import tables, workspace
from reviewlens.functions.labels import prediction_name
from reviewlens.functions.text import is_nonblank
from reviewlens.operators import corpus, features, metrics
from reviewlens.operators.sampling import split_column
from reviewlens.plans import feature_jobs, models, training
from reviewlens.plans import naive_bayes as nb


def _split_rows(spark: SparkSession, base: str) -> DataFrame:
    """Non-empty labelled rows with their split, written once: features make several passes."""
    rows = feature_jobs.nonempty_corpus(spark, base)
    return workspace.materialize(rows.withColumn("split", split_column("review_id")), "split-corpus")


def _test_predictions(spark: SparkSession, base: str, family: str, **params) -> DataFrame:
    """Fits ``family`` and classifies the test rows; its scores and the baseline's go to ``model-scores``."""
    with training.featurize_splits(_split_rows(spark, base)) as feats:
        train = models.training_layout(feats.rows.where(F.col("split") == "train"))
        model = models.classifier(family, **params).fit(models.for_short_steps(train) if family == "linear_svm" else train)
        test = feats.rows.where(F.col("split") == "test").dropDuplicates(["review_id"])
        found = workspace.materialize(models.predict(model, test, ("review_id", "label")), "predictions")
        majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    own, baseline = (metrics.scores_from_confusion(metrics.confusion_counts(rows, prediction="prediction")).select(
        F.col("f1").alias(f"{name}f1"), F.col("accuracy").alias(f"{name}accuracy"))
        for name, rows in (("", found), ("baseline_", found.withColumn("prediction", F.lit(majority and majority["label"])))))
    workspace.append_report(own.crossJoin(baseline).select(F.lit(family).alias("family"), "*"), "model-scores")
    return found.select("review_id", "prediction")


def logistic_regression(spark: SparkSession, base: str) -> DataFrame:
    """Test-row predictions of multinomial logistic regression (10 iterations, r = 0.01)."""
    return _test_predictions(spark, base, "logistic_regression")


def random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Test-row predictions of a seeded random forest (50 trees, depth 5)."""
    return _test_predictions(spark, base, "random_forest")


def linear_svm(spark: SparkSession, base: str) -> DataFrame:
    """Test-row predictions of one-versus-rest linear SVMs (100 iterations, no regularisation)."""
    return _test_predictions(spark, base, "linear_svm")


def boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    """Test-row predictions of one-versus-rest boosted trees (20 rounds, depth 5)."""
    return _test_predictions(spark, base, "boosted_trees")


def tune_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Every candidate of the three grids with its inner-validation F1 and the best flag."""
    with training.featurize_splits(_split_rows(spark, base)) as feats:
        tuned = models.tune_families(models.FAMILIES, feats.rows.where(F.col("split") == "train"))
    out = [(family, cand["params"], cand["validation_f1"], i == result.best_index)
           for family, result in tuned.items() for i, cand in enumerate(result.candidates)]
    return spark.createDataFrame(out, "family string, params string, validation_f1 double, best boolean")


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Leaderboard of the three tuned families on test and validation rows.

    The same rows and, beside them, the majority baseline's scores go to the report table ``leaderboard``.
    """
    with training.featurize_splits(_split_rows(spark, base)) as feats:
        tuned = models.tune_families(models.FAMILIES, feats.rows.where(F.col("split") == "train"))
        board = training.leaderboard(spark, {family: t.model for family, t in tuned.items()}, feats.rows)
        workspace.append_report(board.unionByName(training.majority_baseline(feats.rows)), "leaderboard")
    return board


def select_model(spark: SparkSession, base: str) -> DataFrame:
    """The leaderboard's winner by test weighted F1, the earliest family on ties."""
    return training.select_model(compare_models(spark, base), "test")


def train_sentiment_model(spark: SparkSession, base: str) -> DataFrame:
    """Runs the whole training job; returns the chosen family's scores and the baseline.

    The chosen model becomes the current ``bigram`` model of the dump, see :func:`load_model`.
    """
    return _train(spark, base, "bigram").result


def hashed_sentiment_model(spark: SparkSession, base: str) -> DataFrame:
    """The training job with the hashed single-word recipe as fourth candidate.

    Returns the chosen candidate's scores and the baseline.  The chosen model becomes the current
    ``sentiment`` model of the dump, which the scoring jobs load.
    """
    return _train(spark, base, "sentiment").result


# Published models and the recipes that compete to be them.
RECIPES = {"bigram": ("bigram",), "sentiment": ("bigram", "hashed")}


def _train(spark: SparkSession, base: str, name: str) -> training.TrainingRun:
    run = training.train_sentiment_model(spark, base, recipes=RECIPES[name])
    workspace.publish(spark, published_name(spark, base, name), run.model_path)
    return run


def published_name(spark: SparkSession, base: str, name: str) -> str:
    """Name under which a model of the dump in ``base`` is published; a changed dump gets a new one."""
    dump = tables.table_path(base, "review_records")
    key = f"{base.rstrip('/')}|{workspace.path_fingerprint(spark, dump)}"
    return f"models/{name}-{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def model_path(spark: SparkSession, base: str, name: str = "sentiment") -> str:
    """Folder of the current model ``name`` of the dump in ``base``, which is trained first if there is none.

    Spark alone can load it (``PipelineModel.load``) and score raw ``review_text``.
    """
    published = published_name(spark, base, name)
    if workspace.published(spark, published) is None:
        _train(spark, base, name)
    return workspace.published(spark, published)


def load_model(spark: SparkSession, base: str, name: str = "sentiment") -> PipelineModel:
    """The current model ``name`` of the dump in ``base``; see :func:`model_path`."""
    return PipelineModel.load(model_path(spark, base, name))


def scorable_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Distinct reviews whose raw text has a character outside white space."""
    reviews = corpus.distinct_reviews(tables.review_records(spark, base), "review_text")
    return reviews.where(is_nonblank("review_text"))


def batch_score_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct non-blank review scored by the trained model, with the class name."""
    model = load_model(spark, base)
    scored = models.predict(model, scorable_reviews(spark, base))
    return scored.select("review_id", "prediction", prediction_name("prediction").alias("predicted_sentiment"))


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Classes of every review from a freshly trained model in memory, and from the same model saved and loaded by name."""
    run = _train(spark, base, "bigram")
    before = models.predict(run.model, scorable_reviews(spark, base), ("review_id", "review_text"))
    before = workspace.materialize(before.withColumnRenamed("prediction", "prediction_before"), "before-saving")
    after = models.predict(load_model(spark, base, "bigram"), before, ("review_id", "prediction_before"))
    return after.select("review_id", "prediction_before", F.col("prediction").alias("prediction_after"))


def _test_raw_text(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    test_ids = rows.where(F.col("split") == "test").select("review_id").distinct()
    raw = corpus.distinct_reviews(tables.review_records(spark, base), "review_text")
    return raw.join(test_ids, "review_id", "left_semi")


def bigram_tfidf_model(spark: SparkSession, base: str) -> DataFrame:
    """The bigram recipe fitted on training rows and applied to raw test texts."""
    rows = _split_rows(spark, base)
    with training.featurize_splits(rows) as feats:
        train = models.training_layout(feats.rows.where(F.col("split") == "train"))
        unit = models.bigram_unit(feats.stages, models.classifier("logistic_regression").fit(train))
    return models.predict(unit, _test_raw_text(spark, base, rows))


def hashed_tfidf_model(spark: SparkSession, base: str) -> DataFrame:
    """The hashed recipe fitted on raw training texts and applied to raw test texts."""
    labelled = corpus.nonempty_clean_text(corpus.labelled_with_raw_text(tables.review_records(spark, base)))
    rows = workspace.materialize(labelled.withColumn("split", split_column("review_id")), "raw-split-corpus")
    train = rows.where(F.col("split") == "train").select(
        "review_id", F.col("raw_text").alias("review_text"), "label")
    test = (rows.where(F.col("split") == "test").select("review_id", F.col("raw_text").alias("review_text"))
            .dropDuplicates(["review_id"]))
    unit = models.fit_hashed_unit(train)
    return models.predict(unit, test)


def naive_bayes(spark: SparkSession, base: str) -> DataFrame:
    """Closed-form multinomial naive Bayes on TF-IDF bigram weights of the whole corpus."""
    rows = feature_jobs.corpus_bigrams(spark, base)
    docs = rows.select("review_id", "bigrams").dropDuplicates(["review_id"])
    vocab = workspace.materialize(features.bigram_vocabulary(rows), "nb-vocabulary")
    counts = features.count_vectors(docs, vocab)
    x = workspace.materialize(features.tf_idf(counts, docs.count()), "nb-weights")
    size = vocab.count()
    fitted = nb.fit(rows.select("review_id", "label"), x, size)
    return nb.predict(fitted, docs, x, vocabulary_size=size)


def _split_scores(predicted: DataFrame, split: str) -> tuple:
    rows = predicted.where(F.col("split") == split)
    return tuple(models.scores(rows).values())


def compare_recipes(spark: SparkSession, base: str) -> DataFrame:
    """Both model recipes and the majority baseline, scored on the same validation and test rows.

    The bigram recipe (logistic regression on 3,000 ranked bigrams) and the
    hashed recipe (logistic regression on 1,000 hashed unigram buckets) are
    fitted on the same training rows and applied to the raw text of the
    held-out rows, cleaner included, as a saved model would be.
    """
    labelled = corpus.nonempty_clean_text(corpus.labelled_with_raw_text(tables.review_records(spark, base)))
    rows = workspace.materialize(labelled.withColumn("split", split_column("review_id")), "recipe-corpus")
    held_out = rows.where(F.col("split").isin("validation", "test")).select(
        "review_id", F.col("raw_text").alias("review_text"), "label", "split")
    with training.featurize_splits(rows.drop("raw_text")) as feats:
        train = models.training_layout(feats.rows.where(F.col("split") == "train"))
        bigram = models.bigram_unit(feats.stages, models.classifier("logistic_regression").fit(train))
    hashed = models.fit_hashed_unit(rows.where(F.col("split") == "train").select(
        "review_id", F.col("raw_text").alias("review_text"), "label"))
    majority = (rows.where(F.col("split") == "train").groupBy("label").count()
                .orderBy(F.desc("count"), F.asc("label")).first())
    out = []
    for recipe, unit in (("bigram_logistic_regression", bigram), ("hashed_logistic_regression", hashed)):
        predicted = unit.transform(held_out).select("split", "label", "prediction")
        out.append((recipe, *_split_scores(predicted, "test"), *_split_scores(predicted, "validation")))
    if majority is not None:
        constant = held_out.select("split", "label", F.lit(float(majority["label"])).alias("prediction"))
        out.append(("majority_baseline", *_split_scores(constant, "test"), *_split_scores(constant, "validation")))
    return spark.createDataFrame(out, "recipe string, f1_test double, accuracy_test double, "
                                      "f1_validation double, accuracy_validation double")


def product_model_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Reviews per product and class predicted by the trained model: the per-product dashboard view.

    Products ride along with each review through scoring, so no join is
    needed; a product holding a large share of the reviews is combined
    map-side in the final count.
    """
    model = load_model(spark, base)
    reviews = corpus.distinct_reviews(tables.review_records(spark, base), "asin", "review_text")
    scorable = reviews.where(is_nonblank("review_text"))
    scored = models.predict(model, scorable, ("review_id", "asin"))
    return (scored.groupBy("asin", prediction_name("prediction").alias("predicted_sentiment"))
            .agg(F.count(F.lit(1)).alias("total")))
