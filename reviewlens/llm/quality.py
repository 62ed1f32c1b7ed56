"""Quality classifier: what a text looks like, and what its site is usually like.

A logistic regression on measures of the text and on telling words gives each document
its own evidence.  Sites add a prior: the mean quality of a host is drawn towards that of all
documents, and that of a section of the host towards the host's.  How strongly follows from
how much hosts (or sections) differ, so a site with few documents hardly counts (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.llm import words
from reviewlens.workspace import materialize

# Labelled documents the text classifier is fitted on, and marks it may know.
TRAINING_DOCS = 20_000
TELLING_WORDS = 400
# Words count as forms of one if they begin with the same bytes; so many share it in a text that is about it.
STEM_BYTES, STEM_SHARE = 6, 0.01
# Column of ``features`` that is 0 for texts without words.
WORDS_AT = 7
# Byte classes: blank, lower-case or non-ASCII letter, capital, digit, sentence mark, other symbol.
_CLASS = np.array([0 if not words.NOT_BLANK[b] else 1 if b >= 0x80 or 97 <= b <= 122 else 2 if 65 <= b <= 90
                   else 3 if 48 <= b <= 57 else 4 if chr(b) in ".,;:?'\"()-" else 5 for b in range(256)], np.uint8)


def text_marks(plain: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None):
    """Which marks each text has: (hashes ``known``, texts, positions in ``known``).

    A mark is a word that occurs, or a beginning that several words of the text share: compounds and
    inflected forms are rare one by one.  By default all marks of the texts are known.
    """
    starts, ends, first = words.spans(plain, offsets, words.ALPHANUMERIC)
    size = np.diff(first)
    doc = np.repeat(np.arange(len(size)), size)
    long = np.flatnonzero(ends - starts >= STEM_BYTES)
    word = words.hashes(plain, starts, ends)
    stem = words.hashes(plain, starts[long], starts[long] + STEM_BYTES) ^ np.uint64(1)
    if known is None:
        known = np.unique(np.concatenate((word, stem)))
    if not len(known):
        return known, np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = []
    for mark, text, least in ((word, doc, np.ones(len(size))), (stem, doc[long], np.maximum(2, STEM_SHARE * size))):
        at = np.minimum(np.searchsorted(known, mark), len(known) - 1)
        hit = known[at] == mark
        pairs, times = np.unique(text[hit] * len(known) + at[hit], return_counts=True)
        found.append(pairs[times >= least[pairs // len(known)]])
    return known, *np.divmod(np.concatenate(found), len(known))


def features(texts: pa.Array, telling: np.ndarray) -> np.ndarray:
    """A row per text: shares of byte classes, word lengths, repeats, and which telling marks it has."""
    data, offsets = words.flat(texts)
    n = len(offsets) - 1
    kind = _CLASS[data]
    count = np.stack([np.diff(np.concatenate(([0], np.cumsum(kind == k)))[offsets]) for k in range(1, 6)], 1)
    starts, ends, first = words.spans(data, offsets)
    size = np.diff(first)
    total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[first])
    plain = words.LOWER[data]  # keeps the offsets of all words
    hashed = words.hashes(plain, starts, ends)
    again = np.concatenate(([False], hashed[1:] == hashed[:-1]))[:len(hashed)]
    marks = total(kind[starts] >= 4) if len(starts) else size
    some = np.maximum(size, 1)
    rows = np.column_stack([count[:, 1:] / np.maximum(count.sum(1), 1)[:, None], total(ends - starts) / some,
                            total(again) / some, marks / some, np.log1p(size)])
    found = np.zeros((n, len(telling)))
    _, doc, at = text_marks(plain, offsets, telling)
    found[doc, at] = 1
    return np.column_stack([rows, found])


def telling_words(labelled: DataFrame, n: int = TELLING_WORDS) -> np.ndarray:
    """Hashes of the ``n`` marks whose presence says most about ``good`` in ``labelled`` (text, good)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch, 0):
                data, offsets = words.flat(piece.column(0))
                word, doc, where = text_marks(words.LOWER[data], offsets)
                good = np.asarray(piece.column(1).to_numpy(zero_copy_only=False), float)[doc]
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(np.bincount(where, good, len(word))),
                                                  pa.array(np.bincount(where, 1 - good, len(word)))], ["word", "good", "bad"])

    counts = (labelled.select("text", "good").mapInArrow(run, "word long, good double, bad double")
              .groupBy("word").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).where("good + bad >= 5"))
    size = labelled.agg(F.sum(F.col("good").cast("int")), F.count("*")).first()
    odds = F.log((F.col("bad") + 0.5) / (size[1] - size[0] + 1)) - F.log((F.col("good") + 0.5) / (size[0] + 1))
    weight = F.abs(odds) / F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    top = counts.orderBy(weight.desc(), "word").limit(n).select("word").toArrow()["word"].to_numpy()
    return np.sort(top.view(np.uint64))


def fit(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> tuple[np.ndarray, np.ndarray, float]:
    """Telling words, weights and intercept from ``labels`` (doc_id, good); rows with a null are left out.

    The fit uses at most ``training_docs`` labelled documents, chosen by hash.  With only one
    class among them, texts give no evidence.
    """
    some = (labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs))
    rows = materialize(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(some), "doc_id")
                       .select("text", "good"), "labelled")
    if rows.select("good").distinct().count() < 2:
        return np.zeros(0, np.uint64), np.zeros(features(pa.array([""]), np.zeros(0, np.uint64)).shape[1]), 0.0
    telling = telling_words(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch, 0):
                yield pa.RecordBatch.from_arrays([pa.array(list(features(piece.column(0), telling)), pa.list_(pa.float64())),
                                                  piece.column(1).cast(pa.float64())], ["x", "label"])

    rows = (rows.select("text", F.col("good").cast("int").alias("good")).mapInArrow(run, "x array<double>, label double")
            .select(array_to_vector("x").alias("features"), "label").persist())
    model = LogisticRegression(regParam=1e-5, maxIter=100).fit(rows)
    share = rows.agg(F.avg("label")).first()[0]
    rows.unpersist()
    # Without the share of good training rows, what is left is the text's own evidence.
    return telling, model.coefficients.toArray(), float(model.intercept - np.log(share / (1 - share)))


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def site_posteriors(scores: DataFrame, levels: list[str]) -> DataFrame:
    """The expected quality ``site`` of each combination of ``levels``, widest first, from ``scores`` (levels, p).

    Each level is shrunk towards the one above by the weight of so many documents as
    the spread between its groups suggests.
    """
    groups = materialize(scores.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("p").alias("s")), "sites")
    mean = groups.agg(F.sum("s") / F.sum("n")).first()[0] or 0.5
    out = groups.withColumn("site", F.lit(mean))
    for k in range(1, len(levels) + 1):
        own = groups.groupBy(*levels[:k]).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        parent = out.groupBy(*levels[:k]).agg(F.first("site").alias("parent"))
        own = _join(own, parent, levels[:k])
        spread = (own.agg(F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - F.col("parent"), 2)), F.count("*"),
                          F.sum("n"), F.sum(F.col("n") * F.col("n"))).first())
        noise = mean * (1 - mean)
        free = spread[2] - spread[3] / spread[2] if spread[2] else 0
        between = max((spread[0] - (spread[1] - 1) * noise) / free, 1e-6) if free > 0 else 1e-6
        strength = float(max(noise / between - 1, 1.0))
        own = own.select(*levels[:k], ((F.col("s") + F.col("parent") * strength) / (F.col("n") + strength)).alias("own"))
        out = materialize(_join(out, own, levels[:k]).withColumn("site", F.col("own")).drop("own"), "sites")
    return out.select(*levels, "site")


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which null keys match each other."""
    right = right.toDF(*[f"_{c}" if c in keys else c for c in right.columns])
    return left.join(right, reduce(Column.__and__, [left[k].eqNullSafe(right[f"_{k}"]) for k in keys]), "left").drop(
        *[f"_{k}" for k in keys])


def classify(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = ("source", "lang"),
             training_docs: int = TRAINING_DOCS, min_quality: float = 0.5) -> DataFrame:
    """A row per document: ``doc`` (all its columns), ``evidence``, ``site``, ``quality`` and ``keep``.

    - evidence: log-odds of the text alone;
    - site: expected quality of where it comes from, by the columns ``levels``, widest first; null is a value;
    - quality: probability that the document is good, from both;
    - keep: whether that is at least ``min_quality``.

    A text that is null or has no words is never kept; its evidence and quality are null.
    """
    telling, weights, intercept = fit(docs, labels, training_docs)
    rows = docs.select(F.struct("*").alias("doc"), *[F.col(c).cast("string").alias(f"level{i}") for i, c in enumerate(levels)],
                       F.col("text").cast("string").alias("text"))
    names = [f"level{i}" for i in range(len(levels))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch, batch.num_columns - 1):
                x = features(piece.column(piece.num_columns - 1), telling)
                odds = pa.array(x @ weights + intercept, mask=x[:, WORDS_AT] == 0)
                yield pa.RecordBatch.from_arrays(piece.columns[:-1] + [odds], piece.schema.names[:-1] + ["evidence"])

    def scored(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(run, StructType(rows.schema.fields[:-1]).add("evidence", "double"))

    p = 1 / (1 + F.exp(-F.col("evidence")))
    sites = site_posteriors(scored(rows.drop("doc")).where("evidence is not null").select(*names, p.alias("p")), names)
    quality = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.coalesce("site", F.lit(0.5))))))
    return (_join(scored(rows), sites, names).withColumn("quality", quality)
            .select("doc", "evidence", "site", "quality", F.coalesce(F.col("quality") >= min_quality, F.lit(False)).alias("keep")))
