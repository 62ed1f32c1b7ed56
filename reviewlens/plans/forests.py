"""Random forests on sparse features, as Spark jobs; the fitted forest is made of Spark's own pipeline stages.

``RandomForestClassifier`` keeps one number per row and feature, however few features a row has, and visits every
candidate feature of a node for every row.  Here rows keep only the features that they have, and a row meets a
candidate feature only where it has it.  The rest is that learner's method: each tree draws every row a Poisson(1)
number of times, a node tries the square root of the number of features, splits where the Gini impurity falls most,
and sibling leaves of the same class are one leaf; a forest averages the class shares of the leaves.

The rows of a tree are divided into *regions*.  A split moves the rows that have more than some value of a feature into
a new region; all others stay.  For each level of the trees, partitions add up class weights per region and value range
(*cell*, see :mod:`reviewlens.plans.boosting`), and Spark brings the sums of a tree together to find its splits.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reviewlens.plans import boosting

# Workers get these functions by value, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = "owners binary, starts binary, labels binary, weights binary"
NOWHERE = -(1 << 30)
# Chances of at most 0, 1, ... draws of a row; a tree draws it once on average.
DRAWS = np.cumsum([math.exp(-1.0) / math.factorial(k) for k in range(16)])


def fit_partitions(rows: int) -> int:
    """Partitions for a fit on ``rows`` rows.  Each sends its sums for every tree, so on many rows they grow as well."""
    return max(1, min(math.ceil(rows / 10_000), math.ceil(math.sqrt(rows) / 25)))


def _blocks(dataset: DataFrame, rows: int, ranges: tuple[np.ndarray, np.ndarray]) -> RDD:
    """One block per partition: which rows each cell has, and the rows' labels and weights."""
    terms, values = boosting._entries("features")
    laid_out = (dataset.repartition(fit_partitions(rows), "review_id").sortWithinPartitions("review_id", "label")
                .select(terms.alias("terms"), values.alias("values"), F.col("label").cast("int").alias("label"), "weight"))

    def pack(batches):
        parts, n = [], 0
        for b in batches:
            owners, cells = boosting._cells(b["terms"], b["values"], ranges)
            parts.append((owners + np.int32(n), cells, b["label"].to_numpy(), b["weight"].to_numpy()))
            n += b.num_rows
        if parts:
            owners, cells, labels, weights = map(np.concatenate, zip(*parts))
            order = np.argsort(cells, kind="stable")
            starts = np.searchsorted(cells[order], np.arange(len(ranges[0]) + 1))
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in (owners[order], starts, labels, weights)],
                                             ["owners", "starts", "labels", "weights"])

    return laid_out.mapInArrow(pack, BLOCK).rdd.map(_unpack)


def _unpack(row: Row) -> tuple:
    return tuple(np.frombuffer(x, kind) for x, kind in ((row.owners, np.int32), (row.starts, np.int64), (row.labels, np.int32), (row.weights, float)))


class Tree:
    """Splits in the order they were made; split ``i`` moves rows with a cell from ``start`` to ``stop`` to region ``i + 1``."""

    def __init__(self):
        self.splits: list[tuple[int, int, int]] = []  # region, start, stop
        self.leaves: list[np.ndarray] = [np.zeros(1)]  # class weights by region
        self.growing = [0]
        self.tried = np.zeros((1, 0), int)  # features that each growing region tries
        self.levels: list[tuple[int, list[np.ndarray]]] = []  # number of splits and the leaves after each level

    def upto(self, depth: int) -> Tree:
        """The tree as it was at a smaller depth."""
        tree = Tree()
        size, tree.leaves = self.levels[min(depth, len(self.levels)) - 1]
        tree.splits = self.splits[:size]
        return tree

    def regions(self, owners: np.ndarray, starts: np.ndarray, rows: int) -> np.ndarray:
        region = np.zeros(rows, np.int32)
        for i, (old, start, stop) in enumerate(self.splits, start=1):
            having = owners[starts[start]:starts[stop]]
            region[having[region[having] == old]] = i
        return region


def _slots(tried: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the cells of each region's features lie in the tree's sums, and their number."""
    sizes = (first[tried + 1] - first[tried]).ravel()
    return np.concatenate([[0], np.cumsum(sizes)]), sizes


def _level_sums(blocks: RDD, trees: list[Tree], first: np.ndarray, classes: int, seed: int) -> RDD:
    """For every growing tree: partition, class weights by region, and those by region and cell where they are not zero."""
    def add(part, blocks):
        for owners, starts, labels, weights in blocks:
            cells = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            feature = np.searchsorted(first, cells, "right") - 1
            width = len(first) - 1
            # Used again for every tree: by far the largest arrays here.
            key, found = np.empty_like(feature), np.empty_like(feature)
            for t, tree in enumerate(trees):
                count = len(tree.growing)
                if not count:
                    continue
                chance = np.random.default_rng([seed, t, part]).random(len(labels))
                drawn = weights * sum(chance > limit for limit in DRAWS)
                growing = np.full(len(tree.splits) + 1, count)
                growing[tree.growing] = np.arange(count)
                place = growing[tree.regions(owners, starts, len(labels))]
                place[drawn == 0] = count
                at, _ = _slots(tree.tried, first)
                # The slot of a cell is its number plus this, for the features that its region tries.
                shift = np.full((count + 1, width), NOWHERE)
                np.put_along_axis(shift[:count], tree.tried, at[:-1].reshape(count, -1) - first[tree.tried], 1)
                np.take(place * width, owners, out=key, mode="clip")
                np.add(key, feature, out=key)
                np.take(shift, key, out=found, mode="clip")
                hit = np.flatnonzero(found > NOWHERE)
                rows = owners[hit]
                sums = np.bincount((found[hit] + cells[hit]) * classes + labels[rows], drawn[rows], at[-1] * classes)
                total = np.bincount(place * classes + labels, drawn, (count + 1) * classes)[:count * classes]
                some = np.flatnonzero(sums)
                yield t, (part, total, some.astype(np.int32), sums[some])

    return blocks.mapPartitionsWithIndex(add)


def _best_splits(tree: Tree, parts: Iterable[tuple], first: np.ndarray, classes: int) -> tuple[np.ndarray, list]:
    """Class weights of the tree's growing regions, and the best split of each that has one: region, cell, weights beyond it."""
    at, sizes = _slots(tree.tried, first)
    count = len(tree.growing)
    total, sums = np.zeros((count, classes)), np.zeros(at[-1] * classes)
    # Added in the order of the partitions, so that equal rows always give equal trees.
    for _, whole, some, values in sorted(parts, key=lambda p: p[0]):
        total += whole.reshape(count, classes)
        sums[some] += values
    below = np.concatenate([np.zeros((1, classes)), np.cumsum(sums.reshape(-1, classes), axis=0)])
    right = below[np.repeat(at[1:], sizes)] - below[:-1]
    region = np.repeat(np.arange(count), sizes.reshape(count, -1).sum(axis=1))
    left = total[region] - right
    cell = np.arange(at[-1]) + np.repeat(first[tree.tried].ravel() - at[:-1], sizes)
    weight_left, weight_right = left.sum(axis=1), right.sum(axis=1)
    both = np.flatnonzero((weight_left > 1e-9) & (weight_right > 1e-9))
    purity = (left[both] ** 2).sum(axis=1) / weight_left[both] + (right[both] ** 2).sum(axis=1) / weight_right[both]
    base = (total ** 2).sum(axis=1) / np.maximum(total.sum(axis=1), 1e-9)
    useful = purity > base[region[both]] * (1 + 1e-12)
    both, purity = both[useful], purity[useful]
    order = np.lexsort((both, -purity, region[both]))
    best = both[order[np.unique(region[both][order], return_index=True)[1]]]
    return total, [(int(region[i]), int(cell[i]), right[i]) for i in best]


@dataclass
class Growth:
    """The largest of several forests on the same rows; the others are part of it and need no fit of their own."""

    numTrees: int
    maxDepth: int
    grown: tuple | None = None


class SparseForest(Estimator):
    """Fits on ``review_id``, ``features``, ``label`` (0, 1, ...) and ``weight``; see :func:`forest_stages` for the model.

    A tree's random numbers depend on its number and level only, so a smaller forest is the beginning of a larger one.
    Fits with the same ``growth`` share it; they must be on the same rows, with the same seed, and take turns.
    """

    def __init__(self, numTrees: int = 50, maxDepth: int = 5, seed: int = 42, growth: Growth | None = None):
        super().__init__()
        self.trees, self.depth, self.seed = numTrees, maxDepth, seed
        self.growth = growth or Growth(numTrees, maxDepth)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        if self.growth.grown is None:
            self.growth.grown = self._grow_all(dataset, self.growth.numTrees, self.growth.maxDepth)
        trees, *rest = self.growth.grown
        return forest_stages([tree.upto(self.depth) for tree in trees[:self.trees]], *rest, self.depth)

    def _grow_all(self, dataset: DataFrame, count: int, depth: int) -> tuple:
        size = dataset.agg(F.count("*").alias("rows"), F.max("label").alias("label")).first()
        if not size.rows:
            raise ValueError("cannot fit a forest: there are no training rows")
        width = dataset.first()["features"].size
        classes, ranges = int(size.label) + 1, boosting.value_ranges(dataset)
        first = np.searchsorted(ranges[0], np.arange(width + 1))
        tries = math.ceil(math.sqrt(width)) if count > 1 else width
        trees = [Tree() for _ in range(count)]
        blocks = _blocks(dataset, size.rows, ranges).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for level in range(depth):
                for t, tree in enumerate(trees):
                    draw = np.random.default_rng([self.seed, t, level, 1])
                    tree.tried = np.array([draw.choice(width, tries, replace=False) for _ in tree.growing], int).reshape(-1, tries)
                sums = _level_sums(blocks, trees, first, classes, self.seed)
                tasks = min(count, sums.getNumPartitions())
                found = sums.groupByKey(tasks).map(lambda kv: (kv[0], _best_splits(trees[kv[0]], kv[1], first, classes))).collect()
                for t, (total, splits) in found:
                    self._grow(trees[t], total, splits, ranges[0])
                for t in set(range(count)) - {t for t, _ in found}:
                    trees[t].growing = []
        finally:
            blocks.unpersist()
        return trees, ranges, width, classes

    @staticmethod
    def _grow(tree: Tree, total: np.ndarray, splits: list, features: np.ndarray) -> None:
        for region, weights in zip(tree.growing, total):
            tree.leaves[region] = weights
        grown, tree.growing = tree.growing, []
        for place, start, right in splits:
            region = grown[place]
            tree.splits.append((region, start, int(np.searchsorted(features, features[start], "right"))))
            tree.leaves[region] = total[place] - right
            tree.leaves.append(right)
            # Only regions with several classes can be split further.
            tree.growing += [r for r in (region, len(tree.splits)) if np.count_nonzero(tree.leaves[r] > 1e-9) > 1]
        tree.levels.append((len(tree.splits), list(tree.leaves)))


def _pruned(tree: Tree) -> tuple[list[tuple[int, int]], dict[int, np.ndarray]]:
    """The splits (region, number) that lead to different classes, and the class shares of the regions that they leave."""
    weights, kept, divided = list(tree.leaves), [], set()
    for i in range(len(tree.splits), 0, -1):
        region = tree.splits[i - 1][0]
        if region not in divided and i not in divided and weights[region].argmax() == weights[i].argmax():
            weights[region] = weights[region] + weights[i]
        else:
            divided.add(region)
            kept.append((region, i))
    return kept[::-1], {r: weights[r] / max(weights[r].sum(), 1e-9) for r in {0, *(i for _, i in kept)}}


def _array(values: Iterable, kind: str) -> str:
    """An array constant; Spark reads the text once for each query."""
    text = ",".join(map(repr, values))
    return f"CAST({f"split('{text}', ',')" if text else 'array()'} AS array<{kind}>)"


def forest_stages(trees: list[Tree], ranges: tuple[np.ndarray, np.ndarray], width: int, classes: int, depth: int) -> PipelineModel:
    """The forest as stages that Spark alone can load; adds ``probability`` and ``prediction``, the smaller label on ties.

    A row starts in the first region of every tree and can only be moved by splits of features that it has.  So the splits
    of all trees are listed by feature, and each carries how it changes the row's class shares.
    """
    splits, start = [], np.zeros(classes)  # feature, bound, region, change of the shares
    for tree in trees:
        kept, shares = _pruned(tree)
        start += np.broadcast_to(shares[0], classes)
        # A region is named by the split that fills it, the first one of a tree by a negative number of its own.
        names = {0: -1 - len(splits)} | {i: len(splits) + n for n, (_, i) in enumerate(kept)}
        for region, i in kept:
            cell = tree.splits[i - 1][1]
            splits.append((int(ranges[0][cell]), float(ranges[1][cell]), names[region], shares[i] - shares[region]))
    listed = sorted(range(len(splits)), key=lambda g: splits[g][0])
    begins = np.searchsorted([splits[g][0] for g in listed], np.arange(width + 1)).tolist()
    bound, region = _array((x[1] for x in splits), "double"), _array((x[2] for x in splits), "int")
    begin, order = _array(begins, "int"), _array(listed, "int")

    vector = "from_json(to_json(struct(features)), 'features struct<indices: array<int>, values: array<double>>').features"
    having = "zip_with(coalesce(v.indices, sequence(0, size(v.values) - 1)), v.values, (term, value) -> "
    passed = f"{having}filter(slice({order}, {begin}[term] + 1, {begin}[term + 1] - {begin}[term]), g -> value > {bound}[g]))"
    inside = f"({region}[g] < 0 OR array_contains(moves, {region}[g])) AND NOT exists(moves, m -> {region}[m] = {region}[g])"
    moves = f"aggregate(array_sort(flatten({passed})), CAST(array() AS array<int>), (moves, g) -> IF({inside}, array_append(moves, g), moves))"
    changes = [_array((float(x[3][k]) for x in splits), "double") for k in range(classes)]
    # Rounded, since sums of changes may miss a share of zero, or a tie, by a hair.
    votes = [f"round(({float(start[k])!r}D + aggregate(_moves, 0D, (s, g) -> s + {change}[g])) / {len(trees)}, 12) AS _p{k}"
             for k, change in enumerate(changes)]
    shares = [f"_p{k}" for k in range(classes)]
    every = f"array({', '.join(shares)})"
    return PipelineModel(stages=[
        # The vector is a function's argument, so that it is read once and not at every use.
        SQLTransformer(statement=f"SELECT *, transform(array({vector}), v -> {moves})[0] AS _moves FROM __THIS__ "
                                 f"/* numTrees={len(trees)}, maxDepth={depth} */"),
        SQLTransformer(statement=f"SELECT * EXCEPT (_moves), {', '.join(votes)} FROM __THIS__"),
        VectorAssembler(inputCols=shares, outputCol="probability"),
        SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(shares)}), CAST(array_position({every}, array_max({every})) - 1 AS double) AS prediction "
                                 "FROM __THIS__")])


def parameters(model: PipelineModel) -> dict[str, int]:
    """The parameters that a forest was fitted with."""
    statement = model.stages[0].getStatement()
    return {name: int(value) for name, value in re.findall(r"(numTrees|maxDepth)=(\d+)", statement[-80:])}
