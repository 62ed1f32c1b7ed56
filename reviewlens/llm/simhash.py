"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

The fingerprints are read as a binary trie that is joined with itself.  Node
pairs are followed downwards together, the bits in which they differ are added
up, and a pair is dropped once it exceeds its error budget.

The budget grows with the depth.  Cut the bits into ``max_distance + 1``
blocks on a ring: for any two fingerprints within ``max_distance`` bits there is
a starting block from which the first ``j`` blocks differ in at most ``j - 1``
bits, for every ``j``.  So one trie is joined per starting block, its first block
must agree exactly, and that block is the key by which Spark deals out the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components, unite
from reviewlens.operators.broadcast import bounded
from reviewlens.workspace import materialize

BITS = 64
SEED = 42
# Fingerprints that one task joins at a time; larger cells are cut in parts.
CELL_ROWS = 500_000
# Node pairs that are followed at a time.
FRONTIER = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the shingles' hashes.

    A-Z are lower-cased, words are runs of non-blank characters, and shingles
    count as often as they occur.  A shorter text is one shingle; without words it is 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], stops[:-1])).tolist()
    stops = (stops - 1)[min(shingle_words, len(words)) - 1:].tolist()
    ones, n = np.zeros(BITS, np.int64), len(stops)
    for k in range(0, n, 1 << 16):
        part = [joined[a:b] for a, b in zip(starts[k:k + (1 << 16)], stops[k:k + (1 << 16)])]
        h = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(SEED)), np.uint64, len(part))
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every document, whole texts; the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).cast(pa.binary()).to_pylist()],
                              np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def block_bounds(max_distance: int) -> list[int]:
    """First bit of each block, and the end."""
    blocks = max_distance + 1
    return [i * BITS // blocks for i in range(blocks + 1)]


def _rotated(c: Column, by: int) -> Column:
    return c if by == 0 else F.shiftleft(c, by).bitwiseOR(F.shiftrightunsigned(c, BITS - by))


def links(prints: DataFrame, max_distance: int = 4, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints within ``max_distance`` bits.

    Not every linked pair has a row: a task joins whole cells and returns one
    link per fingerprint to its group there, so large groups stay linear.
    A cell of over ``cell_rows`` fingerprints is cut in parts, and
    each pair of parts is joined on its own.
    """
    if not 0 < max_distance < 8:
        raise ValueError("max_distance must be between 1 and 7")
    bounds = block_bounds(max_distance)
    cells = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(r).alias("start"), _rotated(F.col("fingerprint"), bounds[r]).alias("bits"))
        for r in range(max_distance + 1)])).alias("c")).select("fingerprint", "c.*")
    width = F.element_at(F.array(*[F.lit(b - a) for a, b in zip(bounds, bounds[1:])]), F.col("start") + 1)
    cells = cells.withColumn("cell", F.call_function("shiftrightunsigned", "bits", F.lit(BITS) - width))
    large = (cells.groupBy("start", "cell").count().where(F.col("count") > cell_rows)
             .select("start", "cell", F.ceil(F.col("count") / cell_rows).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = (cells.join(large, ["start", "cell"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("start", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "bits"))
    keys = ["start", "cell", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, start, bits in _whole_cells(batches, cell_rows):
            a, b = join_cells(cell, start, bits, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def _whole_cells(batches, rows: int):
    """Joins sorted batches up to about ``rows`` rows, never cutting a cell."""
    held: list[np.ndarray] = []

    def ready(table):
        new = np.any(table[1:, :4] != table[:-1, :4], axis=1)
        return np.concatenate(([0], np.cumsum(new))), table[:, 0], table[:, 4].view(np.uint64)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(np.column_stack([np.asarray(c).astype(np.int64) for c in batch.columns]))
        if sum(map(len, held)) >= rows:
            table = np.concatenate(held)
            earlier = np.flatnonzero(np.any(table[:, :4] != table[-1, :4], axis=1))
            cut = earlier[-1] + 1 if len(earlier) else 0
            if cut:
                yield ready(table[:cut])
            held = [table[cut:]]
    if held:
        yield ready(np.concatenate(held))


def join_cells(cell: np.ndarray, start: np.ndarray, bits: np.ndarray, max_distance: int):
    """Joins the trie of each cell with itself; returns linked fingerprints, one link per grouped row."""
    order = np.lexsort((bits, cell))
    cell, start, bits = cell[order], start[order], bits[order]
    bounds = block_bounds(max_distance)
    widths = np.diff(bounds)
    # allowed[s, d]: bits in which nodes of depth d may differ if block s comes first
    allowed = np.array([np.searchsorted(np.cumsum(np.roll(widths, -s)), np.arange(BITS + 1)) for s in range(len(widths))])
    labels = np.arange(len(bits))
    low = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    high = np.append(low[1:], len(bits))
    # A first pass with one bit joins most of a dense group, whose nodes the second then skips.
    for budget in (1, max_distance) if max_distance > 1 else (1,):
        _traverse(bits, start, labels, low, high, np.minimum(allowed, budget), budget, widths.min())
    group = np.flatnonzero(labels != np.arange(len(bits)))
    turn = np.array(bounds[:-1], np.uint64)[start]

    def back(i):
        by = turn[i]
        return np.where(by == 0, bits[i], (bits[i] >> by) | (bits[i] << ((np.uint64(BITS) - by) % np.uint64(BITS))))

    return back(group), back(labels[group])


def _traverse(bits, start, labels, low, high, allowed, budget, depth) -> None:
    """Follows node pairs downwards; a node is a range [a, b) or [c, d) of the sorted fingerprints."""
    stack = [(int(depth), low, high, low, high, np.zeros(len(low), np.int64))]
    while stack:
        depth, a, b, c, d, diff = stack.pop()
        # A pair that lies wholly in one group brings nothing new.
        changes = np.concatenate(([0], np.cumsum(labels[1:] != labels[:-1])))
        live = (changes[b - 1] != changes[a]) | (changes[d - 1] != changes[c]) | (labels[a] != labels[c])
        a, b, c, d, diff = a[live], b[live], c[live], d[live], diff[live]
        small = (b - a) * (d - c) <= 16
        _link(bits, labels, a[small], b[small], c[small], d[small], budget)
        a, b, c, d, diff = a[~small], b[~small], c[~small], d[~small], diff[~small]
        if not len(a) or depth == BITS:
            continue
        if len(a) > FRONTIER:
            for part in np.array_split(np.arange(len(a)), len(a) // FRONTIER + 1):
                stack.append((depth, a[part], b[part], c[part], d[part], diff[part]))
            continue
        ones = np.concatenate(([0], np.cumsum((bits >> np.uint64(BITS - 1 - depth)) & np.uint64(1)).astype(np.int64)))
        m, n = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        same = a == c
        apart = ~same
        a, b, c, d, diff = (np.concatenate(x) for x in zip(
            (a, m, c, n, diff), (m, b, n, d, diff), (a, m, n, d, diff + 1),
            (m[apart], b[apart], c[apart], n[apart], diff[apart] + 1)))
        keep = (b > a) & (d > c)
        a, b, c, d, diff = a[keep], b[keep], c[keep], d[keep], diff[keep]
        keep = diff <= allowed[start[a], depth + 1]
        stack.append((depth + 1, a[keep], b[keep], c[keep], d[keep], diff[keep]))


def _link(bits, labels, a, b, c, d, budget) -> None:
    """Compares all fingerprints of small node pairs and merges those within the budget."""
    wide = d - c
    sizes = (b - a) * wide
    at = np.repeat(np.arange(len(a)), sizes)
    k = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    i, j = a[at] + k // wide[at], c[at] + k % wide[at]
    near = np.bitwise_count(bits[i] ^ bits[j]) <= budget
    unite(labels, i[near], j[near])


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """(doc_id, fingerprint, group, component_id) of every document; ``group`` is a fingerprint and tells groups apart."""
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(links(prints, max_distance))
    first = (first.join(groups, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")))
    first = materialize(first, "fingerprint-groups")
    least = first.groupBy("group").agg(F.min("first").alias("component_id"))
    return (prints.join(first.join(least, "group").select("fingerprint", "group", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "group", "component_id"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents link if their fingerprints differ in at most ``max_distance``
    bits; the component is named by its smallest doc_id.  Texts that are null,
    empty or blank have fingerprint 0 and link like any other.  Rows that repeat a doc_id
    keep a row each.  A null doc_id keeps its row and never names a component,
    unless all its members are null.
    """
    return _grouped(docs, shingle_words, max_distance).drop("group")


def keep_first(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with all its columns, one document of each group: the one with the smallest doc_id.

    Rows that share a doc_id are told apart by their texts, so each group keeps one row even if ids of
    different texts clash.  Rows without a doc_id all stay.  The documents that go are fewer than those that
    stay, so it is their ids that ``docs`` is compared with.
    """
    found = _grouped(docs, shingle_words, max_distance).where("doc_id is not null")
    gone = materialize(found.groupBy("doc_id").agg(F.first("component_id").alias("first"), F.count("*").alias("n"))
                       .where("doc_id <> first or n > 1"), "near-duplicates")
    kept = docs.join(bounded(gone.select("doc_id"), gone.count()), "doc_id", "left_anti").select(*docs.columns)
    shared = gone.where("n > 1").select("doc_id")
    if shared.isEmpty():
        return kept
    # An id that several rows share does not say which of them leads a group; their own fingerprints do.
    rows = materialize(docs.join(shared, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")),
                       "shared-ids")
    prints = fingerprints(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words).withColumnRenamed("doc_id", "row")
    leaders = found.where("doc_id = component_id").select("doc_id", "fingerprint", "group").distinct()
    first = (rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id")).join(prints, "row")
             .join(leaders, ["doc_id", "fingerprint"]).groupBy("group").agg(F.min("row").alias("row")))
    return kept.unionByName(rows.join(first, "row", "left_semi").select("doc.*"))
