"""Connected components, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.workspace import materialize


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the groups of ``a[i]`` and ``b[i]`` in place; a group's label is its smallest member."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels[:] = up


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that is linked to a smaller one.

    ``edges`` has long columns ``a`` and ``b``; loops and repeats are allowed.
    A component is named by its smallest node, which has no row of its own.

    Alternates large-star and small-star steps: each node passes its
    neighbours the smallest node it knows, until all edges point at the roots.
    Neighbour lists are never gathered.  A node's minimum is a partial
    aggregate and comes back by a join, which adaptive execution can split, so
    a hub with a third of all edges is no hot spot.  Each step is a table in
    shared storage, so a lost executor costs one step.
    """
    star = materialize(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = _state(star)
    while state[0]:
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(least.select("a", F.least("a", "m").alias("m")), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = materialize(large, "edges")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.withColumnRenamed("m", "b")).distinct())
        star = materialize(small, "edges")
        before, state = state, _state(star)
        if state == before:
            break
    return star.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum: equal when a step changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
