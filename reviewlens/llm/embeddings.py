"""Embedding near-duplicates: all pairs of vectors within a cosine, exactly.

A metric range join.  Vectors are scaled to length 1, where a cosine of at least
``c`` is a distance of at most ``e = sqrt(2 - 2c)``.  A bounded sample of vectors serves as
pivots, and every vector lives in the cell of its nearest pivot.  By the triangle
inequality a cell can hold a partner of ``x`` only if ``x`` is within ``e`` of the
plane half-way to its pivot and within ``e`` plus the cell's radius of the pivot
itself; only those cells get a copy of ``x``, and of two cells only the lower one.
A cell's own vectors and its visitors are cut in blocks, and each two blocks are joined in a task.

Where vectors have no clusters the bounds rule out little, and almost all pairs must be compared.  Disk then
grows with the number of copies, so large tables get few large cells: about one for each block of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components, unite
from reviewlens.workspace import materialize

MAX_PIVOTS = 256
CELL_ROWS = 8_000
# Vectors in a block, in cells; a task holds two blocks.
BLOCK_CELLS = 4
# Cells that even a table of few blocks is cut into, if it has the rows.
LEAST_PIVOTS = 16
# Rounding that the distance bounds must forgive.
SLACK = 1e-9


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have a direction, and their vectors scaled to length 1 in double precision.

    Null vectors, and those with null or non-finite components or no length, have none.
    Vectors of another dimension than the first usable one are an error.
    """
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    begin = np.cumsum(lengths) - lengths
    rows = np.flatnonzero(lengths)
    if not len(rows):
        return rows, np.zeros((0, 0))
    whole = np.add.reduceat((~np.isfinite(values)).astype(np.int64), begin[rows]) == 0
    rows = rows[whole]
    if not len(rows):
        return rows, np.zeros((0, 0))
    size = lengths[rows[0]]
    if (lengths[rows] != size).any():
        raise ValueError("vectors differ in dimension")
    vectors = values[begin[rows][:, None] + np.arange(size)]
    vectors = vectors / np.maximum(np.abs(vectors).max(1), np.finfo(float).tiny)[:, None]
    norm = np.sqrt((vectors * vectors).sum(1))
    return rows[norm > 0], vectors[norm > 0] / norm[norm > 0][:, None]


def _pivots(vectors: DataFrame, n: int) -> np.ndarray:
    """``n`` vectors chosen by hash, each far from a copy of another."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * n).select("vector").toArrow()
    points = unit_vectors(rows["vector"])[1]
    chosen = [0]
    far = 2 - 2 * points @ points[0]
    while len(chosen) < min(n, len(points)) and far.max() > 1e-6:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, 2 - 2 * points @ points[chosen[-1]])
    return points[chosen]


def _meetings(points: DataFrame, n: int, reach: float, cell_rows: int) -> DataFrame:
    """The ``n`` points (vec_id, vector, copies) once for each group (cell, low, high) that compares them.

    A group joins the blocks ``low`` and ``high`` of a cell, or one block with itself; ``second`` marks the rows of
    ``high``.  Any two points within ``reach`` meet in exactly one group.
    """
    block_rows = BLOCK_CELLS * cell_rows
    pivots = _pivots(points, min(MAX_PIVOTS, max(-(-n // block_rows), min(LEAST_PIVOTS, -(-n // cell_rows)))))
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    np.fill_diagonal(between, np.inf)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Home cell and distance to its pivot."""
        for batch in batches:
            cosine = unit_vectors(batch.column(0))[1] @ pivots.T
            home = cosine.argmax(1)
            away = np.sqrt(np.maximum(2 - 2 * cosine.max(1), 0))
            yield pa.RecordBatch.from_arrays([pa.array(home.astype(np.int32)), pa.array(away)], ["cell", "away"])

    radius = np.full(len(pivots), -np.inf)
    for r in points.select("vector").mapInArrow(measure, "cell int, away double").groupBy("cell").agg(F.max("away").alias("away")).collect():
        radius[r.cell] = r.away

    def cells(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Home cell of each vector, and for every cell whether it gets the vector: its own, or it may hold partners."""
        cosine = unit_vectors(column)[1] @ pivots.T
        home = cosine.argmax(1)
        margin = (cosine.max(1)[:, None] - cosine) / between[home]
        away = np.sqrt(np.maximum(2 - 2 * cosine, 0))
        # Two cells meet in the lower one, so every pair is compared once.
        there = (margin <= reach) & (away <= radius + reach) & (np.arange(len(pivots)) < home[:, None])
        there[np.arange(len(home)), home] = True
        return home, there

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Own vectors and visitors of each cell."""
        own, all_rows = np.zeros((2, len(pivots)), np.int64)
        for batch in batches:
            if batch.num_rows:
                home, there = cells(batch.column(0))
                own += np.bincount(home, minlength=len(pivots))
                all_rows += there.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pivots), dtype=np.int32)), pa.array(own), pa.array(all_rows - own)],
                                         ["cell", "own", "visitors"])

    blocks = np.zeros((len(pivots), 2), np.int64)
    for r in (points.select("vector").mapInArrow(count, "cell int, own long, visitors long")
              .groupBy("cell").agg(F.sum("own").alias("own"), F.sum("visitors").alias("visitors")).collect()):
        blocks[r.cell] = -(-r.own // block_rows), -(-r.visitors // block_rows)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sends each vector to the groups where its block meets others."""
        for batch in batches:
            if not batch.num_rows:
                continue
            home, there = cells(batch.column(1))
            spread = batch.column(3).to_numpy()
            for cell in np.flatnonzero(there.any(0)):
                rows = np.flatnonzero(there[:, cell])
                own, visiting = blocks[cell]
                block = np.where(home[rows] == cell, spread[rows] % max(own, 1), own + spread[rows] % max(visiting, 1))
                # Two visitors of a cell meet elsewhere, if at all.
                at, other = np.nonzero((block[:, None] < own) | (np.arange(own + visiting) < own))
                block, rows = block[at], pa.array(rows[at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), cell, np.int32)), pa.array(np.minimum(block, other).astype(np.int32)),
                     pa.array(np.maximum(block, other).astype(np.int32)), pa.array(block > other),
                     *[c.take(rows) for c in batch.columns[:3]]],
                    ["cell", "low", "high", "second", "vec_id", "vector", "copies"])

    return points.select("vec_id", "vector", "copies", F.xxhash64("vec_id").alias("spread")).mapInArrow(
        deal, "cell int, low int, high int, second boolean, vec_id long, vector array<double>, copies long")


def near_duplicates(embeddings: DataFrame, min_cosine: float = 0.9, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id) of every vector of ``embeddings`` (vec_id, embedding).

    ``n_links`` counts the other vectors with a cosine of at least
    ``min_cosine``; ``component_id`` is the smallest vec_id that links reach.
    Equal vectors are compared once and counted as often as they occur.  Vectors without a
    direction (null, zero, or with null or non-finite components) link with nothing.  A
    repeated vec_id gets one row, with the sum of its rows' links; a null vec_id is
    no vector and has no row.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    reach = float(np.sqrt(2 - 2 * min_cosine)) + SLACK

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = unit_vectors(batch.column(1))
            lists = np.full(batch.num_rows, -1)
            lists[rows] = np.arange(len(rows))
            vectors = [None if i < 0 else vectors[i] for i in lists]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.list_(pa.float64()))],
                                             ["vec_id", "vector"])

    rows = (embeddings.where("vec_id is not null")
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .mapInArrow(scale, "vec_id long, vector array<double>"))
    rows = materialize(rows.withColumn("copy_of", F.xxhash64("vector")), "vectors")
    # Rows of equal direction are one point; the hash only narrows the grouping by the vector itself.
    points = materialize(rows.where("vector is not null").groupBy("copy_of", "vector")
                         .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "points")
    n = points.count()
    ids = rows.groupBy("vec_id").agg(F.count("*").alias("rows"))
    if not n:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    tasks = _meetings(points, n, reach, cell_rows)

    def compare(table: pa.Table) -> pa.Table:
        """Link counts of the pairs that meet here, and one link per linked vector to its group."""
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        vectors = unit_vectors(table["vector"])[1]
        second = table["second"].to_numpy(zero_copy_only=False)
        count, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        same = table["low"][0].as_py() == table["high"][0].as_py()
        left, right = (np.arange(len(ids)),) * 2 if same else (np.flatnonzero(~second), np.flatnonzero(second))
        for at in range(0, len(left), 1000):
            a, others = left[at:at + 1000], right[at:] if same else right
            for to in range(0, len(others), 4000):
                b = others[to:to + 4000]
                x, y = np.nonzero(vectors[a] @ vectors[b].T >= min_cosine)
                x, y = a[x], b[y]
                if same:
                    x, y = x[x < y], y[x < y]
                if len(x):
                    count += np.bincount(x, copies[y], len(ids)).astype(np.int64)
                    count += np.bincount(y, copies[x], len(ids)).astype(np.int64)
                    unite(labels, x, y)
        linked = np.flatnonzero(count)
        return pa.table({"vec_id": ids[linked], "links": count[linked], "to": ids[labels[linked]]})

    found = materialize(tasks.groupBy("cell", "low", "high").applyInArrow(compare, "vec_id long, links long, to long"),
                        "links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    points = points.join(counts, "vec_id", "left").select(
        "copy_of", "vector", F.col("vec_id").alias("point"), F.coalesce("links", F.lit(0)).alias("links"), "copies")
    # Links between rows: each row with its point, and points with each other.
    member = materialize(rows.where("vector is not null").join(points, ["copy_of", "vector"])
                         .select("vec_id", "point", (F.col("links") + F.col("copies") - 1).alias("links")), "members")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("to").alias("b"))
                                  .unionByName(member.select(F.col("vec_id").alias("a"), F.col("point").alias("b"))))
    links = member.groupBy("vec_id").agg(F.sum("links").alias("links"))
    return (ids.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))
