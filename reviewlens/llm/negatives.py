"""Hard negatives: for anchors and their nearest vectors of the same label, near vectors of other labels.

Anchors are searched together.  Some hundred of them form a minimum spanning tree, whose edges join
anchors that lie close to each other.  A vector's score with an anchor differs from its score with the
anchor's parent by at most the length of the edge times the length of the vector.  So each score on the
way down bounds the next ones, and only vectors whose bounds reach into a window that is still open are
scored again.  Every task goes over its own vectors once per pass and returns a few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.workspace import fresh_dir, materialize

TREE_ANCHORS = 512
# Anchors searched in one pass over all vectors; bounds what is sent to each task.
PASS_ANCHORS = 32_768
BLOCK_ROWS = 4_096
# Whole numbers that a double holds exactly, and the longest vector whose scores fit a long.
EXACT, LONGEST = 2.0 ** 53, 2.0 ** 31


def _vectors(column: pa.Array) -> np.ndarray:
    """The rows of a column of equally long number lists."""
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.zeros((0, 0))
    sizes = pc.unique(pc.list_value_length(column))
    if len(sizes) > 1:
        raise ValueError("vectors differ in dimension")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, each component being floor(scale * x)."""
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall(F.col("embedding").cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), vector.alias("vector"))
            .where(length < LONGEST ** 2))


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order, parent and edge length of a minimum spanning tree; parents come first, the root has parent -1."""
    n = len(points)
    order, parent, edge = np.zeros(n, np.int64), np.full(n, -1), np.full(n, np.inf)
    edge[0], left = 0.0, np.ones(n, bool)
    for i in range(n):
        at = order[i] = int(np.where(left, edge, np.inf).argmin()) if i else 0
        left[at] = False
        away = np.sqrt(((points - points[at]) ** 2).sum(1))
        nearer = left & (away < edge)
        edge[nearer], parent[nearer] = away[nearer], at
    return order, parent, edge


def _plant(table: pa.Table) -> pa.Table:
    """The anchors of one tree, parents first; ``parent`` is a place in that order."""
    order, parent, edge = spanning_tree(_vectors(table["vector"]))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    up = np.where(parent[order] < 0, -1, place[parent[order]])
    return table.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order)))).append_column(
        "parent", pa.array(up)).append_column("edge", pa.array(edge[order]))


class _Search:
    """The best vectors in the score windows of one tree's anchors, over all blocks of a task."""

    def __init__(self, tree: pa.Table, same_label: bool, keep: int):
        self.ids, self.labels, self.same, self.keep = tree["vec_id"].to_numpy(), tree["label"].to_pylist(), same_label, keep
        self.points, self.parent, self.edge = _vectors(tree["vector"]), tree["parent"].to_numpy(), tree["edge"].to_numpy()
        self.longest = np.sqrt((self.points ** 2).sum(1)).max()
        self.ends = [[w["high"] for w in windows] for windows in tree["windows"].to_pylist()]
        self.floors = [[w["low"] for w in windows] for windows in tree["windows"].to_pylist()]
        self.best = [[(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(w) for w in self.ends]
        # All windows of an anchor lie between its floor and its top; without windows nothing does.
        self.floor = np.array([min(f, default=2 ** 62) for f in self.floors])
        self.top = np.array([max(e, default=-2 ** 62) for e in self.ends])
        depth = np.zeros(len(self.ids), np.int64)
        for i, up in enumerate(self.parent[1:], 1):
            depth[i] = depth[up] + 1
        self.levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]

    def add(self, ids: np.ndarray, labels: pa.DictionaryArray, vectors: np.ndarray) -> None:
        """Goes down the tree a level at a time; only rows that some window of the level may hold are scored."""
        sizes = np.sqrt((vectors ** 2).sum(1))
        exact = np.float64 if sizes.max() * self.longest < EXACT else np.int64
        points, vectors = self.points.astype(exact), vectors.astype(exact)
        numbers = {name: i for i, name in enumerate(labels.dictionary.to_pylist())}
        own = np.array([numbers.get(name, -1) for name in self.labels])
        codes = labels.indices.to_numpy()
        low, high = np.full((2, len(self.ids), len(ids)), [[[-np.inf]], [[np.inf]]])
        for depth, level in enumerate(self.levels):
            if depth:
                # The small share of the longest anchor and the one forgive rounding.
                reach = (self.edge[level] + 1e-9 * self.longest)[:, None] * sizes + 1
                low[level], high[level] = low[self.parent[level]] - reach, high[self.parent[level]] + reach
            inside = ((high[level] >= self.floor[level][:, None]) & (low[level] <= self.top[level][:, None])
                      & ((codes == own[level][:, None]) == self.same))
            rows = np.flatnonzero(inside.any(0)) if depth else np.arange(len(ids))
            if not len(rows):
                continue
            scores = (points[level] @ vectors[rows].T).astype(np.int64)
            low[level[:, None], rows] = high[level[:, None], rows] = scores
            hits = inside[:, rows] & (scores >= self.floor[level][:, None]) & (scores <= self.top[level][:, None])
            for i in np.flatnonzero(hits.any(1)):
                found = hits[i] & (ids[rows] != self.ids[level[i]])
                self.merge(level[i], scores[i, found], ids[rows[found]])

    def merge(self, anchor: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keeps the first rows of each window by falling score, then id; a full window opens only above its last score."""
        floors = self.floors[anchor]
        for w, end in enumerate(self.ends[anchor]):
            near = (scores >= floors[w]) & (scores <= end)
            if near.any():
                pair = [np.concatenate(both) for both in zip(self.best[anchor][w], (scores[near], ids[near]))]
                first = np.lexsort((pair[1], -pair[0]))[:self.keep]
                self.best[anchor][w] = pair[0][first], pair[1][first]
                if len(first) == self.keep:
                    floors[w] = int(pair[0][first[-1]])
        self.floor[anchor] = min(floors)

    def found(self) -> Iterator[tuple]:
        for anchor, best in zip(self.ids.tolist(), self.best):
            for w, (scores, ids) in enumerate(best):
                for score, other in zip(scores.tolist(), ids.tolist()):
                    yield anchor, w, other, score


def _search(vectors: DataFrame, anchors: DataFrame, same_label: bool, keep: int, label: str) -> DataFrame:
    """(anchor_id, window, rank, vec_id, score): the first ``keep`` vectors in every window of every anchor.

    ``anchors`` are planted trees with ``windows``, a list of lowest and highest scores.
    """
    spark, path = vectors.sparkSession, fresh_dir(vectors.sparkSession, label)
    last, step = anchors.agg(F.max("tree")).first()[0] or 0, PASS_ANCHORS // TREE_ANCHORS
    for start in range(0, last + 1, step):
        group = anchors.where((F.col("tree") >= start) & (F.col("tree") < start + step)).orderBy("tree", "place").toArrow()
        sent = spark.sparkContext.broadcast([group.filter(pc.equal(group["tree"], t)) for t in pc.unique(group["tree"])])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = [_Search(tree, same_label, keep) for tree in sent.value]
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK_ROWS):
                    block = batch.slice(at, BLOCK_ROWS)
                    ids, labels, points = block.column(0).to_numpy(), block.column(1).dictionary_encode(), _vectors(block.column(2))
                    for search in searches:
                        search.add(ids, labels, points)
            for search in searches:
                rows = list(zip(*search.found())) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int32()), *[pa.array(r, pa.int64()) for r in rows[2:]]],
                                                 ["anchor_id", "window", "vec_id", "score"])

        (vectors.select("vec_id", "label", "vector").mapInArrow(run, "anchor_id long, window int, vec_id long, score long")
         .write.mode("append").parquet(path))
        sent.unpersist()
    found = spark.read.parquet(path)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50,
                   high_percent: int = 95, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``embeddings`` (vec_id, label, embedding).

    ``anchors`` is the condition on ``vec_id`` that makes a row an anchor.  Components become floor(``scale`` * x), so
    scores, the inner products, are exact.  An anchor's positives are the ``positives`` rows of its label with
    the highest scores.  For each, the negatives are the first ``negatives`` rows of other labels whose score lies
    between ``low_percent`` and ``high_percent`` percent of the positive's.  Equal scores go by smaller vec_id.

    Rows with a null id, label or vector, an empty vector, or null or non-finite components take no part, nor do vectors
    too long for scores in 64 bits.  Rows with the anchor's own id are never its positives or negatives.  Of several
    anchors with one id, one is searched; other repeated rows count each time.  Vectors of different dimension are an error.
    """
    if not 0 <= low_percent < high_percent:
        raise ValueError("low_percent must be at least 0 and below high_percent")
    vectors = materialize(usable_vectors(embeddings, scale), "scaled-vectors")
    chosen = vectors.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    trees = -(-chosen.count() // TREE_ANCHORS) or 1
    fields = "vec_id long, label string, vector array<double>, tree int"
    planted = materialize(chosen.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int")).groupBy("tree")
                          .applyInArrow(_plant, fields + ", place long, parent long, edge double"), "anchor-trees")
    window = lambda low, high: F.struct(F.lit(low).cast("long").alias("low"), F.lit(high).cast("long").alias("high"))
    everything = planted.withColumn("windows", F.array(window(-2 ** 62, 2 ** 62)))
    near = materialize(_search(vectors, everything, True, positives, "positives")
                       .select("anchor_id", F.col("rank").alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                       "anchor-positives")
    # The whole scores s with low * p <= 100 * s <= high * p; a negative p has none.
    product = lambda percent: f"{percent} * cast(positive_score as decimal(20,0))"
    bounds = near.where("positive_score >= 0").select(
        "anchor_id", F.struct("positive", F.expr(f"({product(low_percent)} + 99) div 100").alias("low"),
                              F.expr(f"{product(high_percent)} div 100").alias("high")).alias("window"))
    bounds = bounds.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list("window")).alias("windows"))
    wanted = materialize(planted.join(bounds, "vec_id", "left").withColumn("windows", F.coalesce("windows", F.array())), "anchor-windows")
    found = _search(vectors, wanted, False, negatives, "negatives")
    return (found.select("anchor_id", (F.col("window") + 1).alias("positive"), "rank", F.col("vec_id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
            .join(near, ["anchor_id", "positive"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
