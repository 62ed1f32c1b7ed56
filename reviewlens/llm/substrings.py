"""Exact repeats: passages of a document that an earlier document already holds.

Reference blocks of ``(window + 1) // 2`` words are taken side by side from every
document, so any repeated window holds a whole block of the document it repeats.
The blocks are indexed and probed with every rolling run of that length.
Only the windows around a hit are then compared in full; neighbouring windows that
match make up the maximal repeat.

Documents are dealt out once, in packs of some megabytes.  A pack asks its questions
in bulk: it sends sorted distinct hashes to the bucket each belongs to,
and gets one bit back for each.  A passage that a third of all documents share
is therefore one hash per pack, and no bucket depends on how often it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import words

PACK_BYTES = 4 << 20
BUCKET_BYTES = 12 << 20
_ASK = "bucket int, pack int, keys binary, docs binary, flags binary"
_ANSWER = "pack int, bucket int, bits binary"
_LAST = np.iinfo(np.int64).max


class _Pack:
    """The words of one pack's documents, ordered by doc_id and text (null ids last)."""

    def __init__(self, table: pa.Table):
        ids = pc.fill_null(table["doc_id"], _LAST)
        order = pc.sort_indices(pa.table({"i": ids, "t": table["text"]}), [("i", "ascending"), ("t", "ascending")])
        self.ids = np.asarray(ids.take(order))
        self.doc_id = table["doc_id"].take(order)
        self.data, self.offsets = words.flat(table["text"].take(order))
        self.starts, self.ends, self.first = words.spans(self.data, self.offsets)
        self.words = words.hashes(self.data, self.starts, self.ends)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``length`` words and whether it lies in one document."""
        return words.runs(self.words, length), words.fits(self.first, length)

    def doc_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, at, "right") - 1


def _bits(mask: np.ndarray) -> bytes:
    return np.packbits(mask).tobytes()


def _mask(bits: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)


def _edges(sorted_keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted 64-bit keys; buckets are equal ranges."""
    bounds = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    return np.concatenate(([0], np.searchsorted(sorted_keys, bounds), [len(sorted_keys)]))


def _answers(table: pa.Table, total: int) -> np.ndarray:
    """A pack's answers in the order of its sorted keys."""
    rows = sorted(zip(table["bucket"].to_pylist(), table["bits"].to_pylist()))
    parts = [_mask(bits[4:], int.from_bytes(bits[:4], "little")) for b, bits in rows if b >= 0]
    out = np.concatenate(parts) if parts else np.zeros(0, bool)
    if len(out) != total:
        raise RuntimeError(f"a pack asked about {total} runs and got {len(out)} answers")
    return out


def repeated_passages(docs: DataFrame, window: int = 13, pack_bytes: int = PACK_BYTES,
                      bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every document with its repeated passages and what is left of its text.

    Words are runs of non-blank characters, unchanged.  A word is repeated if a
    window of ``window`` words around it also starts in a document with a smaller doc_id;
    all windows are judged on the given texts.  Returns

    - doc_id, n_words;
    - repeats: array of (start, end), the repeated word ranges, end exclusive;
    - kept_text: the other words joined by one space.

    A null, empty or blank text has no words.  Rows of equal doc_id do not repeat each
    other.  A null doc_id counts as larger than all others.
    """
    if window < 2:
        raise ValueError("a window has at least 2 words")
    block = (window + 1) // 2
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    packs, buckets = max(1, size // pack_bytes), max(1, size // bucket_bytes)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(packs)).cast("int").alias("pack"))

    def ask(pack: int, keys: np.ndarray, sent: np.ndarray, docs_of=None, flags=None) -> pa.Table:
        """One row per bucket with ``sent`` for the sorted ``keys`` that belong there."""
        edges = _edges(keys, buckets).tolist()
        full = [b for b in range(buckets) if edges[b + 1] > edges[b]]
        columns = [[None if x is None else x[edges[b]:edges[b + 1]].tobytes() for b in full]
                   for x in (sent, docs_of, flags)]
        return _rows(_ASK, full, [pack] * len(full), *columns)

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        """Sends the distinct rolling runs; flags: 1 it is a reference block, 2 it occurs again here."""
        pack = _Pack(table)
        runs, fits = pack.runs(block)
        at = np.flatnonzero(fits)
        keys, where, count = np.unique(runs[at], return_inverse=True, return_counts=True)
        flags = np.where(count > 1, 2, 0).astype(np.uint8)
        aligned = (at - pack.first[pack.doc_of(at)]) % block == 0
        flags[where[aligned]] |= 1
        # Half of each key will do here: a chance hit is found out by the full comparison.
        return ask(key[0].as_py(), keys, keys.astype(np.uint32), flags=flags)

    def find(key: tuple, table: pa.Table) -> pa.Table:
        """True for runs that are a reference block somewhere and occur more than once."""
        keys = [np.frombuffer(k, np.uint32) for k in table["keys"].to_pylist()]
        flags = np.concatenate([np.frombuffer(f, np.uint8) for f in table["flags"].to_pylist()])
        all_keys = np.concatenate(keys)
        order = np.argsort(all_keys, kind="stable")
        ranked = all_keys[order]
        begin = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
        seen = np.add.reduceat(1 + (flags[order] >> 1), begin, dtype=np.int64)
        hit = (seen > 1) & (np.bitwise_or.reduceat(flags[order], begin) & 1 == 1)
        return _reply(key, table, order, np.repeat(hit, np.diff(np.append(begin, len(ranked)))), keys)

    def candidates(pack: _Pack, answers: pa.Table) -> np.ndarray:
        """First words of the windows that hold a hit."""
        runs, fits = pack.runs(block)
        at = np.flatnonzero(fits)
        keys, where = np.unique(runs[at], return_inverse=True)
        hit = np.zeros(len(runs) + 1, np.int64)
        hit[at + 1] = _answers(answers, len(keys))[where]
        hit = np.cumsum(hit)
        _, fits = pack.runs(window)
        s = np.arange(len(fits))
        return np.flatnonzero(fits & (hit[s + window - block + 1] > hit[s])) if len(fits) else s

    def extend(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        """Sends the candidate windows in full, each with the smallest doc_id that has it here."""
        if not left.num_rows:
            return _rows(_ASK, [], [], [], [], [])
        pack, n = _Pack(left), key[0].as_py()
        at = candidates(pack, right)
        keys, first = np.unique(pack.runs(window)[0][at], return_index=True)
        mask = np.zeros(len(pack.words), bool)
        mask[at] = True
        out = ask(n, keys, keys, pack.ids[pack.doc_of(at[first])])
        # The pack will need its candidates again: they come back with the answers.
        return pa.concat_tables([out, _rows(_ASK, [-1 - n], [n], [_bits(mask)], [None], [None])])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        """True for windows that a smaller doc_id of another pack has too."""
        if key[0].as_py() < 0:
            return _rows(_ANSWER, table["pack"], table["bucket"], table["keys"])
        keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        ids = np.concatenate([np.frombuffer(d, np.int64) for d in table["docs"].to_pylist()])
        all_keys = np.concatenate(keys)
        order = np.argsort(all_keys, kind="stable")
        ranked, ids = all_keys[order], ids[order]
        begin = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
        least = np.repeat(np.minimum.reduceat(ids, begin), np.diff(np.append(begin, len(ranked))))
        return _reply(key, table, order, least < ids, keys)

    def finish(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        pack = _Pack(left)
        kept = np.ones(len(pack.words), bool)
        own = [bits for b, bits in zip(right["bucket"].to_pylist(), right["bits"].to_pylist()) if b < 0]
        if own:
            at = np.flatnonzero(_mask(own[0], len(kept)))
            keys, first, where = np.unique(pack.runs(window)[0][at], return_index=True, return_inverse=True)
            doc = pack.ids[pack.doc_of(at)]
            repeated = at[_answers(right, len(keys))[where] | (doc[first][where] < doc)]
            cover = np.zeros(len(kept) + 1, np.int64)
            np.add.at(cover, repeated, 1)
            np.add.at(cover, repeated + window, -1)
            kept = np.cumsum(cover[:-1]) == 0
        texts, repeats = [], []
        data = pack.data.tobytes()
        for a, b in zip(pack.first[:-1].tolist(), pack.first[1:].tolist()):
            # Words are joined from their bytes; text[start:end] of a kept run is split again at its blanks.
            turn = np.flatnonzero(np.diff(np.concatenate(([True], kept[a:b], [True])).astype(np.int8)))
            repeats.append([{"start": int(s), "end": int(e)} for s, e in turn.reshape(-1, 2)])
            edge = np.concatenate(([0], turn, [b - a])).reshape(-1, 2) + a
            texts.append(b" ".join(w for s, e in edge.tolist() if e > s
                                   for w in data[pack.starts[s]:pack.ends[e - 1]].split()))
        return pa.table({"doc_id": pack.doc_id, "n_words": pa.array(np.diff(pack.first)),
                         "repeats": pa.array(repeats, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})

    hits = (docs.groupBy("pack").applyInArrow(probe, _ASK)
            .groupBy("bucket").applyInArrow(find, _ANSWER))
    repeats = (docs.groupBy("pack").cogroup(hits.groupBy("pack")).applyInArrow(extend, _ASK)
               .groupBy("bucket").applyInArrow(compare, _ANSWER))
    return docs.groupBy("pack").cogroup(repeats.groupBy("pack")).applyInArrow(
        finish, "doc_id long, n_words long, repeats array<struct<start:long,end:long>>, kept_text string")


_TYPES = {"int": pa.int32(), "binary": pa.binary()}


def _rows(schema: str, *columns) -> pa.Table:
    fields = [x.split() for x in schema.split(", ")]
    return pa.table({name: c.cast(_TYPES[kind]) if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c, _TYPES[kind])
                     for (name, kind), c in zip(fields, columns)})


def _reply(key, table, order, ranked, keys) -> pa.Table:
    """Returns each pack its answers, one bit per key, in the order in which it asked."""
    mask = np.empty(len(order), bool)
    mask[order] = ranked
    ends = np.cumsum([len(k) for k in keys])
    bits = [len(k).to_bytes(4, "little") + _bits(mask[e - len(k):e]) for k, e in zip(keys, ends.tolist())]
    return _rows(_ANSWER, table["pack"], [key[0].as_py()] * len(bits), bits)
