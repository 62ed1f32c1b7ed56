"""Model recipes, tuning, evaluation and selection with ``pyspark.ml``.

Two recipes are offered, both saved as one ``PipelineModel`` whose first
stage is the text cleaner, so a loaded model scores raw text with no other
code:

* the bigram recipe: corpus cleaner, tokens, stop words, bigrams, counts over
  a ranked 3,000-bigram vocabulary, IDF, classifier;
* the hashed recipe: serving cleaner, tokens, 1,000 hashed buckets, IDF,
  logistic regression.

Classifiers are trained on the integer ``label`` itself (no label indexer),
so a prediction is a class code, never a frequency rank.

Tuning fits features once on the training rows and reuses them for every
candidate; candidates are fitted concurrently, as ``TrainValidationSplit``
does, but the inner 80/20 split is a hash of the key, so it does not change
with partitioning.  Training data is hash-partitioned by key and sorted
within partitions before fitting, which makes seeded random forests and
boosted trees give the same model on any input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass, field
from threading import BoundedSemaphore

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import IDF, CountVectorizerModel, IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import text as text_fn
from reviewlens.operators import features, metrics, sampling
from reviewlens.operators.sampling import split_column
from reviewlens.plans.boosting import BoostedTrees
from reviewlens.plans.forests import Growth, SparseForest

SEED = 42


def cleaner_stage(expression: str) -> SQLTransformer:
    """The cleaner given as SQL, as the pipeline stage that makes ``clean_text``; Spark alone can load it."""
    return SQLTransformer(statement=f"SELECT *, {expression} AS clean_text FROM __THIS__")


class RankedBigramVocabulary(Estimator, HasInputCol, HasOutputCol):
    """Fits a ``CountVectorizerModel`` over the ``k`` most frequent terms.

    Ties at the cut are broken by the term's string, so the vocabulary does
    not depend on partitioning.  Only the ``k`` terms reach the driver.
    """

    size = Param(Params._dummy(), "size", "vocabulary size", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "bigrams", outputCol: str = "term_counts",
                 size: int = features.VOCABULARY_SIZE):
        super().__init__()
        self._setDefault(inputCol="bigrams", outputCol="term_counts", size=features.VOCABULARY_SIZE)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> Model:
        vocab = features.bigram_vocabulary(dataset, self.getOrDefault(self.size), self.getInputCol())
        terms = [r["bigram"] for r in vocab.orderBy("term_index").collect()]
        if not terms:
            raise ValueError("cannot fit a vocabulary: the training rows have no terms")
        return CountVectorizerModel.from_vocabulary(terms, inputCol=self.getInputCol(),
                                                    outputCol=self.getOutputCol())


# While it fits, Spark's forest keeps each row as one int per feature, however few of them occur.
# Forests fitted at the same time may keep this many bytes together.
FOREST_BYTES = 1 << 30


class Forest(Estimator):
    """A random forest by Spark's learner or, where its rows would take more than ``FOREST_BYTES``, by the sparse one."""

    def __init__(self, dense: RandomForestClassifier, sparse: SparseForest):
        super().__init__()
        self.dense, self.sparse = dense, sparse

    def _fit(self, dataset: DataFrame) -> Model:
        first = dataset.first()
        large = first and 4 * dataset.count() * first["features"].size > FOREST_BYTES
        return (self.sparse if large else self.dense).fit(dataset)


# Classifier families in leaderboard order, with their tuning grids.
FAMILIES = ("logistic_regression", "random_forest", "naive_bayes")


def classifier(family: str, **params):
    """A classifier of the family on ``features`` and ``label``, with the given parameters.

    Rows carry a ``weight`` (the number of copies they stand for, see
    :func:`collapse_copies`); every family honours it.
    """
    common = {"featuresCol": "features", "labelCol": "label", "predictionCol": "prediction",
              "weightCol": "weight"}
    if family == "logistic_regression":
        args = {"maxIter": 10, "regParam": 0.01, "family": "multinomial",
                "standardization": True, "fitIntercept": True}
        args.update(params)
        return LogisticRegression(**common, **args)
    if family == "random_forest":
        args = {"numTrees": 50, "maxDepth": 5, "seed": SEED}
        args.update(params)
        growth = args.pop("growth", None)
        return Forest(RandomForestClassifier(**common, **args), SparseForest(**args, growth=growth))
    if family == "naive_bayes":
        args = {"smoothing": 1.0, "modelType": "multinomial"}
        args.update(params)
        return NaiveBayes(**common, **args)
    if family == "linear_svm":
        args = {"maxIter": 100, "regParam": 0.0}
        args.update(params)
        return OneVsRest(classifier=LinearSVC(featuresCol="features", labelCol="label", **args),
                         parallelism=3, **common)
    if family == "boosted_trees":
        return BoostedTrees(**params)
    raise ValueError(f"unknown family {family!r}")


def parameter_grid(family: str) -> list[dict]:
    """The tuning candidates of a family, in grid order."""
    if family == "logistic_regression":
        return [{"regParam": r} for r in (0.01, 0.1, 0.5)]
    if family == "random_forest":
        return [{"numTrees": t, "maxDepth": d} for t in (50, 100) for d in (5, 10)]
    # Naive Bayes and the one-versus-rest families have one default candidate.
    return [{}]


def format_params(params: dict) -> str:
    """A candidate's parameters as text, e.g. ``numTrees=50, maxDepth=5``."""
    return ", ".join(f"{k}={v}" for k, v in params.items()) or "default"


def bigram_feature_stages(train: DataFrame, text_col: str = "clean_text",
                          vocabulary_size: int = features.VOCABULARY_SIZE,
                          token_stop_words: Iterable[str] | None = None) -> list:
    """Fits the bigram feature stages on already corpus-cleaned training text.

    Returns the fitted stages from tokens to TF-IDF ``features``.
    """
    tok = features.tokenizer(text_col, "tokens")
    stop = features.stop_word_remover("tokens", "filtered", token_stop_words)
    grams = features.bigram_maker("filtered", "bigrams")
    arrays = grams.transform(stop.transform(tok.transform(train)))
    vocab = RankedBigramVocabulary(inputCol="bigrams", outputCol="term_counts", size=vocabulary_size).fit(arrays)
    idf = IDF(inputCol="term_counts", outputCol="features", minDocFreq=0).fit(vocab.transform(arrays))
    return [tok, stop, grams, vocab, idf]


def featurize(stages: Sequence, df: DataFrame) -> DataFrame:
    """Applies fitted feature stages in order."""
    for stage in stages:
        df = stage.transform(df)
    return df


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per (review, label) with ``weight`` = the number of copies it stands for.

    Copies of a review are equal rows with equal features.  Training on one
    weighted row instead of ``c`` copies gives naive Bayes exactly the same
    model and the other learners the same loss (logistic regression's
    standardisation uses the weighted variance, a slightly different
    correction); a review copied a million times no longer lands a million
    rows in one partition.  The grouping is a partial-then-final aggregate,
    so hot groups are combined before the shuffle.
    """
    return (df.groupBy("review_id", "label")
            .agg(F.first("features").alias("features"), F.count(F.lit(1)).cast("double").alias("weight")))


def oversample_weights(collapsed: DataFrame, factor: float = 5.0, seed: int = SEED,
                       minority: Sequence[int] = (0, 1)) -> DataFrame:
    """Resamples minority-label rows with replacement by redrawing their weights.

    A row standing for ``w`` copies is drawn Poisson(``factor * w``) times, the
    same distribution as resampling each copy Poisson(``factor``) times;
    other labels keep their weight.  Rows drawn zero times drop out.
    """
    lam = F.col("weight") * F.lit(float(factor))
    key = F.col("review_id").cast("string")
    drawn = sampling.poisson_draw(lam, key, seed, "oversample").cast("double")
    weight = F.when(F.col("label").isin(list(minority)), drawn).otherwise(F.col("weight"))
    return collapsed.withColumn("weight", weight).where(F.col("weight") > 0)


# Training rows per partition of the fit layout, up to so many partitions; beyond, partitions grow as well.
ROWS_PER_FIT_PARTITION = 4_000
EVEN_FIT_PARTITIONS = 16


def fit_partitions(rows: int) -> int:
    """Partitions of the fit layout for ``rows`` training rows.

    In every step of a forest's fit each partition sends tree statistics to all others, however few rows it
    holds, so the traffic grows with the square of their number.  On many rows that number therefore grows
    with the square root of the rows.
    """
    even = max(1, math.ceil(rows / ROWS_PER_FIT_PARTITION))
    return even if even <= EVEN_FIT_PARTITIONS else math.ceil(math.sqrt(EVEN_FIT_PARTITIONS * even))


def training_layout(df: DataFrame, partitions: int | None = None, oversample: float | None = None,
                    seed: int = SEED) -> DataFrame:
    """Collapses copies, hash-partitions rows by key and sorts them, so seeded fits are repeatable.

    The partition count comes from the number of (collapsed) rows, not from
    cluster settings, so the layout - and with it every seeded fit - depends
    only on the rows, never on how the input happened to be partitioned or
    on ``spark.sql.shuffle.partitions``.  ``oversample`` resamples the
    neutral and negative rows by that factor (off by default).
    """
    rows = collapse_copies(df)
    if oversample:
        rows = oversample_weights(rows, oversample, seed)
    if partitions is None:
        partitions = fit_partitions(rows.count())
    return rows.repartition(partitions, "review_id").sortWithinPartitions("review_id", "label")


# Tasks per step of a fit with hundreds of short steps.
STEP_TASKS = 64


def for_short_steps(train: DataFrame) -> DataFrame:
    """A fit layout in at most ``STEP_TASKS`` partitions.

    Every task reports to the driver in every step, whatever its rows, so learners with hundreds of steps get fewer
    and larger partitions.  Smaller layouts stay as they are.
    """
    return train.coalesce(STEP_TASKS)


def label_indexer(input_col: str = "label", output_col: str = "label_index") -> StringIndexer:
    """Numbers class labels by falling frequency (ties by the label's string), as a pipeline stage."""
    return StringIndexer(inputCol=input_col, outputCol=output_col, stringOrderType="frequencyDesc")


def label_decoder(indexer_model, input_col: str = "prediction", output_col: str = "predicted_class") -> IndexToString:
    """Turns predicted indices back into the labels an indexer was fitted on.

    A model trained on indexed labels predicts frequency ranks; without this
    stage, rank 0 (the commonest class) would be read as class 0.
    """
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=indexer_model.labels)


def scores(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    """Weighted F1 and accuracy from one confusion aggregate (one small row to the driver)."""
    conf = predictions.select(F.col(label).alias("label"), F.col(prediction).cast("int").alias("predicted_label"))
    row = metrics.scores_from_confusion(metrics.confusion_counts(conf)).first()
    return {"f1": row["f1"], "accuracy": row["accuracy"]}


@dataclass
class TuningResult:
    family: str
    candidates: list[dict] = field(default_factory=list)
    best_index: int = 0
    model: object = None


def forests_at_once(rows: int, n_features: int, parallelism: int) -> int:
    """How many forests on ``rows`` rows may be fitted at the same time; one always may."""
    return max(1, min(parallelism, FOREST_BYTES // max(1, 4 * rows * n_features)))


def tune_families(families: Sequence[str], train: DataFrame, seed: int = SEED, parallelism: int = 8,
                  oversample: float | None = None) -> dict[str, TuningResult]:
    """Tunes several families at once: every candidate of every grid shares one pool of fits.

    Each candidate is fitted on the inner 80 % of ``train`` and scored by
    weighted F1 on the inner 20 %; per family the best candidate (first in
    grid order on ties) is refitted on all of ``train``, the refits also
    running concurrently.  On many rows, forests take turns, so that they do not
    push each other's rows out of memory.  ``oversample`` rebalances only the rows a
    candidate is fitted on, after the inner split, so resampled copies never
    reach the inner validation rows.
    """
    inner = train.withColumn("_inner", split_column("review_id", seed, (0.8, 0.2), ("fit", "check"), salt="tune"))
    # Laid out once and kept for every candidate, instead of one shuffle per fit.
    fit_rows = training_layout(inner.where(F.col("_inner") == "fit"), oversample=oversample,
                               seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    all_rows = training_layout(train, oversample=oversample, seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    check_rows = inner.where(F.col("_inner") == "check")
    candidates = [(family, i, params) for family in families for i, params in enumerate(parameter_grid(family))]

    def fit(family, params, rows):
        with turns if family == "random_forest" else nullcontext():
            return classifier(family, **params).fit(rows)

    def score(candidate):
        family, _, params = candidate
        if family == "random_forest":
            params = params | {"growth": growth}
        return scores(fit(family, params, fit_rows).transform(check_rows))["f1"]

    # Forests on many rows take turns, and the smaller candidates are part of the largest.
    forest_grid = parameter_grid("random_forest")
    growth = Growth(*(max(params[name] for params in forest_grid) for name in ("numTrees", "maxDepth")))
    results = {family: TuningResult(family) for family in families}
    try:
        first = all_rows.first()
        turns = BoundedSemaphore(forests_at_once(all_rows.count(), first["features"].size if first else 1, parallelism))
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(candidates)))) as pool:
            f1s = list(pool.map(score, candidates))
            for (family, _, params), f1 in zip(candidates, f1s):
                results[family].candidates.append({"params": format_params(params), "validation_f1": f1})
            for family, result in results.items():
                f1 = [c["validation_f1"] if c["validation_f1"] is not None else -1.0 for c in result.candidates]
                result.best_index = max(range(len(f1)), key=lambda i: (f1[i], -i))

            def refit(family):
                return fit(family, parameter_grid(family)[results[family].best_index], all_rows)

            for family, model in zip(families, pool.map(refit, families)):
                results[family].model = model
    finally:
        fit_rows.unpersist()
        all_rows.unpersist()
    return results


def tune(family: str, train: DataFrame, seed: int = SEED, parallelism: int = 4,
         oversample: float | None = None) -> TuningResult:
    """Tunes one family; see :func:`tune_families`."""
    return tune_families([family], train, seed, parallelism, oversample)[family]


def bigram_unit(feature_stages: Sequence, classifier_model, stop_words: Iterable[str] | None = None) -> PipelineModel:
    """The persisted bigram model: corpus cleaner on raw ``review_text``, features, classifier."""
    cleaner = cleaner_stage(text_fn.clean_corpus_sql("review_text", stop_words))
    return PipelineModel(stages=[cleaner, *feature_stages, classifier_model])


def hashed_stages(buckets: int = features.HASH_BUCKETS) -> list:
    """The stages of the hashed recipe that need no fitting: serving cleaner, tokens, hashed counts."""
    return [cleaner_stage(text_fn.clean_message_sql("review_text")), features.tokenizer("clean_text", "tokens"),
            features.hasher("tokens", "term_counts", buckets)]


def fit_hashed_counts(counted: DataFrame) -> list:
    """The fitted stages of the hashed recipe: IDF over ``term_counts``, then logistic regression.

    ``counted`` is read several times, so it should be kept or stored.
    """
    idf = IDF(inputCol="term_counts", outputCol="features", minDocFreq=0).fit(counted)
    lr = classifier("logistic_regression", regParam=0.0).fit(training_layout(idf.transform(counted)))
    return [idf, lr]


def fit_hashed_unit(train_raw: DataFrame, buckets: int = features.HASH_BUCKETS) -> PipelineModel:
    """Fits the hashed recipe on raw ``review_text`` and ``label``.

    Serving cleaner, tokens, hashed counts, IDF over the training rows, then
    multinomial logistic regression: 10 iterations, no regularisation,
    standardised, with intercept.  All stages are Spark's own, so the saved
    unit scores raw text wherever Spark runs.  Each text is cleaned once.
    """
    stages = hashed_stages(buckets)
    counted = (featurize(stages, train_raw).select("review_id", "label", "term_counts")
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return PipelineModel(stages=[*stages, *fit_hashed_counts(counted)])
    finally:
        counted.unpersist()


def predict(model, df: DataFrame, keep: Sequence[str] = ("review_id",)) -> DataFrame:
    """Applies a model and returns ``keep`` columns plus an integer ``prediction``."""
    return model.transform(df).select(*keep, F.col("prediction").cast("int").alias("prediction"))


def keyword_rule_model(text_col: str = "review_text") -> PipelineModel:
    """The dashboard's keyword rule as a model: no fitting, same interface as a trained model.

    Positive keywords give 2, then negative keywords 0, else 1, matched as
    substrings of the lower-cased text.  Useful wherever a stream or a report
    needs a classifier before one is trained.
    """
    from reviewlens.functions.labels import NEGATIVE_KEYWORDS, POSITIVE_KEYWORDS

    lowered = f"lower(coalesce({text_col}, ''))"

    def any_of(words):
        return " OR ".join(f"instr({lowered}, '{w}') > 0" for w in words)

    statement = (f"SELECT *, CAST(CASE WHEN {any_of(POSITIVE_KEYWORDS)} THEN 2 "
                 f"WHEN {any_of(NEGATIVE_KEYWORDS)} THEN 0 ELSE 1 END AS DOUBLE) AS prediction FROM __THIS__")
    return PipelineModel(stages=[SQLTransformer(statement=statement)])
