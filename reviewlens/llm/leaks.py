"""Benchmark decontamination: training passages that hold a test item.

The test items are put in a BM25 inverted index, and every passage of every document is
a query against it.  An item's score is its share of what its own text would get, so
one threshold fits all.  The search skips, in order: passages whose words could not reach the threshold
even with their best postings; blocks of items whose block maxima sum to less;
items whose exact score is less.  What is left is verified by shared word shingles, for the first half
of the item (the question) and the second (the answer) alike; short items must be there word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import words

K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
SHINGLE_WORDS = 5
# Text of the items that one index holds; more items, and items of other lengths, make more indexes.
INDEX_BYTES = 16 << 20
# Text of the items whose indexes are probed in one pass over the documents.
PASS_BYTES = 32 << 20
SHORT_ITEM_WORDS = 128
# Scripts written without spaces; each of their characters is a word.
UNSPACED = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")
_FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def cut(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of lower-cased texts, and the number of the first word of each text (plus the total)."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()))
    texts = pc.replace_substring_regex(texts, f"[{''.join(rf'\p{{{s}}}' for s in UNSPACED)}]", r" \0 ")
    # ASCII is left to the byte mask.
    data, offsets = words.flat(pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{N}]+", " "))
    starts, ends, first = words.spans(data, offsets, words.ALPHANUMERIC)
    return words.hashes(data, starts, ends), first


def build_index(items: pa.Table, min_score: float) -> dict:
    """The inverted index of ``items`` (item_id, text) as plain arrays."""
    hashed, first = cut(items["text"])
    vocabulary, term = np.unique(hashed, return_inverse=True)
    length = np.diff(first)
    n = len(length)
    posting, tf = np.unique(term * n + np.repeat(np.arange(n), length), return_counts=True)
    term_of, item = posting // max(n, 1), posting % max(n, 1)
    df = np.bincount(term_of, minlength=len(vocabulary))
    idf = np.log1p((n - df + 0.5) / (df + 0.5))
    impact = idf[term_of] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[item] / max(length.mean(), 1)))
    impact /= np.bincount(item, impact, n)[item]
    # Postings are sorted by term and item, so those of a term and block stand together.
    blocks = -(-n // BLOCK_ITEMS)
    block, begin = np.unique(term_of * blocks + item // BLOCK_ITEMS, return_index=True)
    # Words of many items are looked up last.  Together they must bring no item near the threshold.
    often = max(4, n // 50)
    while (by_common := np.bincount(item, impact * (df > often)[term_of], n)).max() > min_score / 2:
        often *= 2
    by_common = np.maximum.reduceat(by_common, np.arange(0, n, BLOCK_ITEMS))
    return {"common": df > often, "by_common": by_common, "ids": items["item_id"].to_pylist(), "vocabulary": vocabulary, "words": vocabulary[term], "first": first,
            "item": item, "impact": impact, "begin": np.append(begin, len(item)), "block": block % blocks,
            "block_max": np.maximum.reduceat(impact, begin), "blocks": blocks, "longest": int(length.max()),
            "term_blocks": np.searchsorted(block // blocks, np.arange(len(vocabulary) + 1))}


def _spread(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [begin, end), one range after the other."""
    size = end - begin
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)


def search(index: dict, terms: np.ndarray, min_score: float) -> list[tuple[int, float]]:
    """Items that score at least ``min_score`` for a passage's distinct terms."""
    at = _spread(index["term_blocks"][terms], index["term_blocks"][terms + 1])
    bound = np.bincount(index["block"][at], index["block_max"][at], index["blocks"])
    at = at[bound[index["block"][at]] >= min_score]
    at = _spread(index["begin"][at], index["begin"][at + 1])
    items, where = np.unique(index["item"][at], return_inverse=True)
    score = np.bincount(where, index["impact"][at], len(items))
    return [(int(i), float(s)) for i, s in zip(items, score) if s >= min_score]


def overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the distinct word shingles of ``part`` that the passage has."""
    return float(np.isin(np.unique(words.runs(part, SHINGLE_WORDS)), words.runs(passage, SHINGLE_WORDS)).mean())


def overlaps(item: np.ndarray, passage: np.ndarray) -> list[float]:
    """Overlap of the first and second half of an item.

    If a half is no longer than one shingle, the words of both could stand apart by chance; then the
    whole item must be in the passage as one run.
    """
    half = len(item) // 2
    if half <= SHINGLE_WORDS:
        return [float(np.isin(words.runs(item, len(item)), words.runs(passage, len(item))).all())] * 2
    return [overlap(part, passage) for part in (item[:half], item[half:])]


def leaks_in(texts: pa.Array, indexes: list[dict], min_score: float, min_overlap: float) -> Iterator[tuple]:
    """(row, item id, score, question overlap, answer overlap), the best passage of each leaked item."""
    hashed, first = cut(texts)
    if len(hashed):
        for index in indexes:
            yield from _probe(index, hashed, first, min_score, min_overlap)


def _probe(index: dict, hashed: np.ndarray, first: np.ndarray, min_score: float, min_overlap: float) -> Iterator[tuple]:
    term = np.minimum(np.searchsorted(index["vocabulary"], hashed), len(index["vocabulary"]) - 1)
    known = index["vocabulary"][term] == hashed
    # Passages twice as long as any item, half overlapping, so an item is always whole in one.
    step = index["longest"]
    count = -(-np.diff(first) // step)
    begin = np.cumsum(count) - count
    row = np.repeat(np.arange(len(count)), count)
    start = first[row] + (np.arange(len(row)) - begin[row]) * step
    end = np.minimum(start + 2 * step, first[row + 1])
    # The most that the items of a block can get from a passage's distinct words, common ones aside.
    at = np.flatnonzero(known & ~index["common"][term])
    doc = np.searchsorted(first, at, "right") - 1
    part = (at - first[doc]) // step
    second = part > 0
    size = len(index["vocabulary"])
    pairs = np.concatenate((begin[doc] + part, (begin[doc] + part - 1)[second])) * size
    pairs = np.sort(pairs + np.concatenate((term[at], term[at][second])))
    passage, word = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], size)
    lists = index["term_blocks"][word], index["term_blocks"][word + 1]
    at = _spread(*lists)
    pairs, where = np.unique(np.repeat(passage, lists[1] - lists[0]) * index["blocks"] + index["block"][at], return_inverse=True)
    reach = np.bincount(where, index["block_max"][at], len(pairs)) + index["by_common"][pairs % index["blocks"]]
    passages = np.unique(pairs[reach >= min_score] // index["blocks"])
    best: dict[tuple[int, int], tuple] = {}
    for p in passages.tolist():
        a, b = start[p], end[p]
        for item, score in search(index, np.unique(term[a:b][known[a:b]]), min_score):
            own = index["words"][index["first"][item]:index["first"][item + 1]]
            both = overlaps(own, hashed[a:b])
            if min(both) >= min_overlap:
                key = (int(row[p]), item)
                best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, *both))
    for (r, item), found in best.items():
        yield r, index["ids"][item], *found


def _indexes(items: DataFrame, min_score: float) -> Iterator:
    """Broadcast lists of indexes over items of like length; each list is of bounded size and serves one pass."""
    text = F.col("text").cast("string")
    alone = "".join(rf"\p{{Is{s}}}" for s in UNSPACED)
    n = F.regexp_count(text, F.lit(rf"[\p{{L}}\p{{N}}&&[{alone}]]|[\p{{L}}\p{{N}}&&[^{alone}]]+"))
    items = (items.select(F.col("item_id").cast("long").alias("item_id"), text.alias("text"), n.alias("n")).where("n > 0")
             .withColumn("size", F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / SHORT_ITEM_WORDS))).cast("int")))
    share, held, volume_held = items.sparkSession.sparkContext.broadcast, [], 0
    for size, volume in sorted(tuple(r) for r in items.groupBy("size").agg(F.sum(F.octet_length("text"))).collect()):
        parts = -(-volume // INDEX_BYTES)
        for part in range(parts):
            own = items.where((F.col("size") == size) & (F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part))
            table = own.select("item_id", "text").orderBy("item_id", "text").toArrow()
            if not table.num_rows:
                continue
            if held and volume_held + table.nbytes > PASS_BYTES:
                yield share(held)
                held, volume_held = [], 0
            held.append(build_index(table, min_score))
            volume_held += table.nbytes
    if held:
        yield share(held)


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = 0.6, min_overlap: float = 0.8) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) of every document and item it holds.

    Texts are lower-cased and words are runs of letters and digits, or single characters in scripts
    without spaces.  Null or wordless texts hold
    nothing, and items without a word are never found.  Repeated documents or items have a row each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], _FOUND)
    for indexes in _indexes(items, min_score):
        def run(batches: Iterator[pa.RecordBatch], indexes=indexes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in words.pieces(batch, 1):
                    rows = [(piece.column(0)[r].as_py(), *x)
                            for r, *x in leaks_in(piece.column(1), indexes.value, min_score, min_overlap)]
                    yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, r)) for r in rows], schema=_SCHEMA)

        found = found.unionByName(docs.mapInArrow(run, _FOUND))
    return found


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                     ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])


def remove_leaks(docs: DataFrame, items: DataFrame, min_score: float = 0.6, min_overlap: float = 0.8) -> DataFrame:
    """``docs`` with all its columns, without the documents that hold a test item."""
    for indexes in _indexes(items, min_score):
        def run(batches: Iterator[pa.RecordBatch], indexes=indexes, at=docs.columns.index("text")) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in words.pieces(batch, at):
                    clean = np.ones(piece.num_rows, bool)
                    clean[[r for r, *_ in leaks_in(piece.column(at), indexes.value, min_score, min_overlap)]] = False
                    yield piece.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
