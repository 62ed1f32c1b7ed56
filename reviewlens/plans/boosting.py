"""Gradient-boosted trees on sparse features, one ensemble per label against the rest, as Spark jobs.

The trees are those of ``GBTClassifier``: the first one fits the classes -1 and 1, each later one the gradient of the
logistic loss and counts a tenth; nodes are split where the variance falls most.  That learner keeps one number per row
and feature, however few features a row has.  Here rows keep only the features that they have, so memory and work grow
with the words of the texts, not with the vocabulary.

Each value range of a feature is a *cell*; the cells of a feature follow each other by value, and a value of zero has
none.  For one level of a tree, each partition adds up weights and targets per node and cell, and Spark brings the sums
of a node together to find its best split.  All labels' trees grow in the same jobs.  Only splits reach the driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

# Workers get these functions by value, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 32  # value ranges per feature, zero included
STEP = 0.1
# Every partition sends its sums to the nodes, so partitions are large.
ROWS_PER_PARTITION = 100_000

BLOCK = "classes int, owners binary, cells binary, labels binary, weights binary"


def _entries(vector: str) -> tuple[Column, Column]:
    """Feature numbers and values that a vector column stores."""
    v = F.unwrap_udt(vector)
    return F.coalesce(v["indices"], F.sequence(F.lit(0), F.size(v["values"]) - 1)), v["values"]


def value_ranges(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Feature and lower bound of every cell, ordered by both.

    A feature with few values has a cell for each; otherwise its cells hold about equally many rows.  Bounds lie
    midway between neighbouring values.
    """
    terms, values = _entries("features")
    counts = (rows.select(F.explode(F.arrays_zip(terms.alias("term"), values.alias("value"))).alias("e"))
              .select("e.term", "e.value").where("value <> 0").groupBy("term", "value").agg(F.count("*").alias("n")))
    whole, upto = Window.partitionBy("term"), Window.partitionBy("term").orderBy("value")
    share = F.floor((F.sum("n").over(upto) - F.col("n")) * (MAX_BINS - 1) / F.sum("n").over(whole))
    ranges = (counts.withColumn("cell", F.when(F.count("*").over(whole) < MAX_BINS, F.row_number().over(upto)).otherwise(share))
              .groupBy("term", "cell").agg(F.min("value").alias("low"), F.max("value").alias("high"))
              .orderBy("term", "low").collect())
    if any(r.low < 0 for r in ranges):
        raise ValueError("boosted trees need features that are not negative")
    before = [0.0, *(r.high for r in ranges)]
    bounds = [(r.low + (before[i] if i and ranges[i - 1].term == r.term else 0.0)) / 2 for i, r in enumerate(ranges)]
    return np.array([r.term for r in ranges], np.int64), np.array(bounds, float)


def _cells(terms: pa.ListArray, values: pa.ListArray, ranges: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The row number and the cell of every value that has a cell."""
    features, bounds = ranges
    owners = np.repeat(np.arange(len(terms), dtype=np.int32), terms.value_lengths().to_numpy(zero_copy_only=False))
    term, value = terms.flatten().to_numpy(zero_copy_only=False), values.flatten().to_numpy(zero_copy_only=False)
    first, stop = np.searchsorted(features, term), np.searchsorted(features, term, "right")
    cell = first - 1
    for _ in range(MAX_BINS):
        higher = np.flatnonzero(cell + 1 < stop)
        higher = higher[value[higher] > bounds[cell[higher] + 1]]
        if not len(higher):
            break
        cell[higher] += 1
    known = cell >= first
    return owners[known], cell[known].astype(np.int32)


def _descend(levels: list, owners: np.ndarray, cells: np.ndarray, rows: int) -> np.ndarray:
    """The node that each row reaches: right where it has a cell from the node's start to before its stop, else left."""
    node = np.zeros(rows, np.int64)
    for start, stop in levels:
        at = node[owners]
        right = owners[(cells >= start[at]) & (cells < stop[at])]
        node *= 2
        node[right] += 1
    return node


def _unpack(row: Row) -> tuple:
    labels, weights = np.frombuffer(row.labels, np.int32), np.frombuffer(row.weights)
    return np.frombuffer(row.owners, np.int32), np.frombuffer(row.cells, np.int32), labels, weights, np.zeros((row.classes, len(labels)))


def _level_sums(blocks: RDD, trees: list, size: int, first: bool) -> RDD:
    """Per node of the next level of every label's tree: partition, weights and targets by cell; cell ``size`` is the whole node."""
    width = 1 << len(trees[0])

    def add(part, blocks):
        sums = np.zeros((2, len(trees), width * (size + 1)))
        for owners, cells, labels, weights, margins in blocks:
            for k, levels in enumerate(trees):
                y = np.where(labels == k, 1.0, -1.0)
                target = y if first else 4 * y / (1 + np.exp(2 * y * margins[k]))
                at = _descend(levels, owners, cells, len(labels)) * (size + 1)
                where = np.concatenate([at[owners] + cells, at + size])
                for total, x in zip(sums[:, k], (weights, weights * target)):
                    total += np.bincount(where, np.concatenate([x[owners], x]), len(total))
        for node, pair in enumerate(sums.reshape(2, -1, size + 1).swapaxes(0, 1)):
            if pair[0, size]:
                yield node, (part, pair)

    return blocks.mapPartitionsWithIndex(add)


def _best_split(parts: Iterable[tuple], features: np.ndarray) -> tuple[int, int, float, float]:
    """A node's best split (from cell, to cell) and the mean targets left and right; without a useful one, all rows go left."""
    # Added in the order of the partitions, so that equal rows always give equal trees.
    weight, target = sum(pair for _, pair in sorted(parts, key=lambda p: p[0]))
    (right_w, all_w), (right_t, all_t) = ((x[:-1], x[-1]) for x in (weight, target))
    place = np.arange(len(features)) - np.searchsorted(features, features)
    for i in range(place.max(initial=0), 0, -1):
        upper = np.flatnonzero(place == i)
        right_w[upper - 1] += right_w[upper]
        right_t[upper - 1] += right_t[upper]
    both = np.flatnonzero((right_w > 0) & (right_w < all_w))
    base = all_t ** 2 / all_w
    if len(both):
        left_w, left_t, right_w, right_t = all_w - right_w[both], all_t - right_t[both], right_w[both], right_t[both]
        gain = right_t ** 2 / right_w + left_t ** 2 / left_w - base
        i = int(gain.argmax())
        if gain[i] > 1e-12 * base:
            start = int(both[i])
            return start, int(np.searchsorted(features, features[start], "right")), left_t[i] / left_w[i], right_t[i] / right_w[i]
    return 0, 0, all_t / all_w, 0.0


class BoostedTrees(Estimator):
    """Fits on ``review_id``, ``features``, ``label`` (0, 1, ...) and ``weight``."""

    def __init__(self, maxIter: int = 20, maxDepth: int = 5):
        super().__init__()
        self.rounds, self.depth = maxIter, maxDepth

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        size = dataset.agg(F.count("*").alias("rows"), F.max("label").alias("label")).first()
        if not size.rows:
            raise ValueError("cannot fit boosted trees: there are no training rows")
        classes, ranges = int(size.label) + 1, value_ranges(dataset)
        terms, values = _entries("features")
        rows = (dataset.repartition(math.ceil(size.rows / ROWS_PER_PARTITION), "review_id").sortWithinPartitions("review_id", "label")
                .select(terms.alias("terms"), values.alias("values"), F.col("label").cast("int").alias("label"), "weight"))

        def pack(batches):
            for b in batches:
                parts = (*_cells(b["terms"], b["values"], ranges), b["label"].to_numpy(), b["weight"].to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array([classes], pa.int32()), *(pa.array([p.tobytes()]) for p in parts)],
                                                 ["classes", "owners", "cells", "labels", "weights"])

        blocks = rows.mapInArrow(pack, BLOCK).rdd.map(_unpack).persist(StorageLevel.MEMORY_AND_DISK)
        features, older, ensemble = ranges[0], None, []
        try:
            for i in range(self.rounds):
                trees = [[] for _ in range(classes)]
                for level in range(self.depth):
                    width = 1 << level
                    start, stop, means = np.zeros(classes * width, int), np.zeros(classes * width, int), np.zeros((classes * width, 2))
                    sums = _level_sums(blocks, trees, len(features), i == 0)
                    tasks = min(classes * width, sums.getNumPartitions())
                    for node, split in sums.groupByKey(tasks).mapValues(lambda parts: _best_split(parts, features)).collect():
                        start[node], stop[node], means[node] = split[0], split[1], split[2:]
                    for k, levels in enumerate(trees):
                        levels.append((start[k * width:(k + 1) * width], stop[k * width:(k + 1) * width]))
                    if older is not None:
                        older.unpersist()
                        older = None
                leaves = means.reshape(classes, -1) * (STEP if i else 1.0)
                ensemble.append((trees, leaves))
                if i + 1 < self.rounds:
                    older, blocks = blocks, _advance(blocks, trees, leaves).persist(StorageLevel.MEMORY_AND_DISK)
        finally:
            for kept in (older, blocks):
                if kept is not None:
                    kept.unpersist()
        return BoostedTreesModel(ranges, ensemble)


def _advance(blocks: RDD, trees: list, leaves: np.ndarray) -> RDD:
    """The blocks with a further tree of each label counted in their margins."""
    def add(block):
        owners, cells, labels, weights, margins = block
        return owners, cells, labels, weights, margins + _margins([(trees, leaves)], owners, cells, len(labels))

    return blocks.map(add)


def _margins(ensemble: list, owners: np.ndarray, cells: np.ndarray, rows: int) -> np.ndarray:
    """What the trees of each label add up to, by label and row."""
    return sum(np.array([leaves[k][_descend(levels, owners, cells, rows)] for k, levels in enumerate(trees)])
               for trees, leaves in ensemble)


class BoostedTreesModel(Model):
    """Adds ``prediction``: the label whose trees give the highest margin, the smaller one on ties."""

    def __init__(self, ranges: tuple[np.ndarray, np.ndarray], ensemble: list):
        super().__init__()
        self.ranges, self.ensemble = ranges, ensemble

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ranges, ensemble = self.ranges, self.ensemble

        @F.arrow_udf("double")
        def classify(terms: pa.Array, values: pa.Array) -> pa.Array:
            owners, cells = _cells(terms, values, ranges)
            margins = _margins(ensemble, owners, cells, len(terms))
            return pa.array(margins.argmax(axis=0).astype(float))

        return dataset.withColumn("prediction", classify(*_entries("features")))
