"""Language identification with interpolated Kneser-Ney character models.

One model per language, counted over all training texts.  The models share sorted arrays of
packed n-grams with one column of log-probabilities per language, so a text is scored in
all languages by one search.  The language of the lowest cross-entropy per character wins.
Models too large to broadcast stay tables, and blocks of texts are joined with the n-grams they hold.
Texts that even their best language predicts worse than almost all of its texts are marked as
rejected.  What is usual is measured on unseen texts: models of each half of the training texts judge the other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.workspace import materialize

ORDER = 4
# Log-probabilities (n-grams times languages) up to which models are broadcast; larger ones stay tables.
BROADCAST_VALUES = 10_000_000
# Text that is joined with the tables as one block.
BLOCK_BYTES = 32 << 20
UNKNOWN = "und"
_BLANK = 32
# Characters scored at a time; a longer text is scored in pieces and summed.
PIECE = 1 << 20


def letter_table() -> np.ndarray:
    """Maps each code point to its lower-case letter, or to a blank if it is no letter.

    Letters beyond 16 bits share the 6,400 private code points, which are no letters themselves.
    """
    table = np.full(0x110000, _BLANK, np.uint16)
    for c in range(0x110000):
        if (s := chr(c)).isalpha():
            letter = ord(s.lower()[0])
            table[c] = letter if letter < 0x10000 else 0xE000 + letter % 6400
    return table


def symbols(text: str, table: np.ndarray) -> np.ndarray:
    """Lower-case letters with single blanks between words and at both ends; empty without letters."""
    s = table[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    s = np.concatenate(([_BLANK], s, [_BLANK])).astype(np.uint16)
    s = s[(s != _BLANK) | np.concatenate(([True], s[:-1] != _BLANK))]
    return s if len(s) > 1 else s[:0]


def grams(s: np.ndarray, order: int = ORDER) -> np.ndarray:
    """All n-grams, 16 bits a character; the text is led in by blanks."""
    s = np.concatenate((np.full(order - 2, _BLANK, np.uint64), s.astype(np.uint64)))
    out = np.zeros(max(0, len(s) - order + 1), np.uint64)
    for k in range(order):
        out = out << np.uint64(16) | s[k:k + len(out)]
    return out


def half(text: Column) -> Column:
    """Which half of the training texts a text belongs to; copies share theirs."""
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def count_grams(docs: DataFrame) -> DataFrame:
    """(lang, half, gram, n) over the whole texts of ``docs`` (text, lang)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, held, size = letter_table(), {}, 0

        def flush():
            for (lang, part), parts in held.items():
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array([part] * len(keys), pa.int32()),
                     pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "half", "gram", "n"])
            held.clear()

        for batch in batches:
            for lang, part, text in zip(*(column.to_pylist() for column in batch.columns)):
                for at in range(0, len(text), PIECE):
                    held.setdefault((lang, part), []).append(g := grams(symbols(text[at:at + PIECE], letters)))
                    size += len(g)
                    if size > 4 * PIECE:
                        yield from flush()
                        size = 0
        yield from flush()

    return (docs.where("lang is not null and text is not null").select("lang", half(F.col("text")), "text")
            .mapInArrow(run, "lang string, half int, gram long, n long").groupBy("lang", "half", "gram").agg(F.sum("n").alias("n")))


@dataclass
class Models:
    """``keys[k]`` and ``logp[k]``: n-grams of k + 1 characters; ``contexts`` and ``backoff``: weights of what precedes."""

    langs: list[str]
    keys: list[np.ndarray]
    logp: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    limits: np.ndarray

    def score(self, g: np.ndarray, order: int | None = None) -> np.ndarray:
        """Natural log-probabilities of the last character of each n-gram, a column per language."""
        k = len(self.keys) - 1 if order is None else order
        if k < 0:
            return np.full((len(g), len(self.langs)), -np.log(0x10000), np.float32)
        at = np.minimum(np.searchsorted(self.keys[k], g), len(self.keys[k]) - 1)
        out = self.logp[k][at]
        miss = np.flatnonzero(self.keys[k][at] != g)
        if len(miss):
            lower = self.score(g[miss] & np.uint64((1 << 16 * k) - 1), k - 1)
            before = g[miss] >> np.uint64(16)
            c = np.minimum(np.searchsorted(self.contexts[k], before), len(self.contexts[k]) - 1)
            known = (self.contexts[k][c] == before)[:, None]
            out[miss] = lower + np.where(known, self.backoff[k][c], 0)
        return out


def _sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(keys, return_inverse=True)
    return keys, np.bincount(where, n, len(keys))


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key, or -1."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def fit(counts: pa.Table, order: int = ORDER) -> Models:
    """Interpolated Kneser-Ney from the n-gram counts (lang, gram, n) of the highest order.

    Lower orders count in how many different contexts an n-gram occurs.  Each order
    takes a discount off every count and gives it to the order below; the lowest one shares
    it among all characters.
    """
    lang = np.array(counts["lang"].to_pylist(), object)
    gram, n = counts["gram"].to_numpy().view(np.uint64), counts["n"].to_numpy().astype(float)
    langs = sorted(set(lang))
    levels = []
    for name in langs:
        g, c = gram[lang == name], n[lang == name]
        own = [None] * order
        for k in range(order - 1, -1, -1):
            own[k] = _sums(g, c)
            g = own[k][0] & np.uint64((1 << 16 * k) - 1)
            c = np.ones(len(g))
        levels.append(own)
    out = Models(langs, [], [], [], [], np.full(len(langs), np.inf))
    for k in range(order if langs else 0):
        keys = np.unique(np.concatenate([own[k][0] for own in levels]))
        contexts = np.unique(keys >> np.uint64(16))
        lower = out.score(keys & np.uint64((1 << 16 * k) - 1), k - 1)
        logp, backoff = np.empty((len(keys), len(langs)), np.float32), np.zeros((len(contexts), len(langs)), np.float32)
        for j, own in enumerate(levels):
            g, c = own[k]
            once, twice = (c == 1).sum(), (c == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            where = np.searchsorted(contexts, g >> np.uint64(16))
            total = np.bincount(where, c, len(contexts))
            share = np.where(total > 0, discount * np.bincount(where, minlength=len(contexts)) / np.maximum(total, 1), 1)
            backoff[:, j] = np.log(share)
            at = _find(g, keys)
            before = np.searchsorted(contexts, keys >> np.uint64(16))
            seen = np.where(at >= 0, np.maximum(c[at] - discount, 0) / np.maximum(total[before], 1), 0)
            logp[:, j] = np.log(seen + share[before] * np.exp(lower[:, j]))
        out.keys.append(keys)
        out.logp.append(logp)
        out.contexts.append(contexts)
        out.backoff.append(backoff)
    return out


@dataclass
class ModelTables:
    """Models of any size as a table (level, key, found), where ``found`` holds (lang, p) for each language with the key.

    Level 2k has the n-grams of k + 1 characters with their discounted shares, level 2k + 1 what
    precedes them with the weight of the order below.  ``lang`` is a position in ``langs``.
    """

    langs: list[str]
    table: DataFrame
    limits: np.ndarray


def tabulate(counts: DataFrame, langs: list[str], order: int = ORDER) -> ModelTables:
    """The models of ``fit`` from counts (lang, gram, n) of any number."""
    names = F.create_map(*[F.lit(x) for pair in zip(langs, range(len(langs))) for x in pair])
    own, parts = counts.select(names[F.col("lang")].alias("lang"), "gram", "n"), []
    for k in range(order - 1, -1, -1):
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discount = own.groupBy("lang").agg(
            F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5).alias("discount"))
        before = F.shiftrightunsigned("gram", 16)
        same = Window.partitionBy("lang", "before")
        seen = own.withColumn("before", before).withColumn("total", F.sum("n").over(same)).join(F.broadcast(discount), "lang")
        parts.append(seen.select(F.lit(2 * k).alias("level"), F.col("gram").alias("key"), "lang",
                                 (F.greatest(F.col("n") - F.col("discount"), F.lit(0.0)) / F.col("total")).alias("p")))
        parts.append(seen.groupBy("lang", "before").agg((F.first("discount") * F.count("*") / F.first("total")).alias("p"))
                     .select(F.lit(2 * k + 1).alias("level"), F.col("before").alias("key"), "lang", "p"))
        if k:
            own = materialize(own.groupBy("lang", F.col("gram").bitwiseAND(F.lit((1 << 16 * k) - 1)).alias("gram"))
                              .agg(F.count("*").alias("n")), "language-grams")
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    table = table.groupBy("level", "key").agg(F.collect_list(F.struct("lang", "p")).alias("found"))
    return ModelTables(langs, materialize(table, "language-models"), np.full(len(langs), np.inf))


def _keys(texts: list[str | None], letters: np.ndarray, order: int = ORDER) -> list[np.ndarray]:
    """What a block of texts looks up at each level of ``ModelTables``."""
    own = [np.unique(grams(symbols(text[at:at + PIECE], letters))) for text in texts if text for at in range(0, len(text), PIECE)]
    own, levels = np.unique(np.concatenate([np.zeros(0, np.uint64), *own])), []
    for k in range(order - 1, -1, -1):
        levels[:0] = [own, np.unique(own >> np.uint64(16))]
        own = np.unique(own & np.uint64((1 << 16 * k) - 1))
    return levels


def _extract(found: pa.Table, levels: list[np.ndarray], langs: list[str], limits: np.ndarray) -> Models:
    """Models of just the n-grams in ``levels`` from their rows (level, key, lang, p)."""
    level, key = found["level"].to_numpy(), found["key"].to_numpy().view(np.uint64)
    lang, p = found["lang"].to_numpy(), found["p"].to_numpy()

    def values(at: int, missing: float) -> np.ndarray:
        out, own = np.full((len(levels[at]), len(langs)), missing), level == at
        out[np.searchsorted(levels[at], key[own]), lang[own]] = p[own]
        return out

    lower = np.full((1, len(langs)), 1 / 0x10000)
    for k in range(len(levels) // 2):
        keys = levels[2 * k]
        suffix = np.searchsorted(levels[2 * k - 2], keys & np.uint64((1 << 16 * k) - 1)) if k else np.zeros(len(keys), int)
        before = np.searchsorted(levels[2 * k + 1], keys >> np.uint64(16))
        lower = values(2 * k, 0.0) + values(2 * k + 1, 1.0)[before] * lower[suffix]
    return Models(langs, [keys], [np.log(lower).astype(np.float32)], [], [], limits)


def train(docs: DataFrame, broadcast_values: int = BROADCAST_VALUES) -> Models | ModelTables:
    """Models of every non-null ``lang`` in ``docs`` (doc_id, text, lang).

    Every text is counted and every n-gram kept.  Each language's rejection limit comes from all of its texts, each
    judged by models that have not seen it.  A language whose texts all fall into one half, as a single text does,
    rejects nothing.
    """
    counts = materialize(count_grams(docs), "language-grams")
    size = {(r["lang"], r["half"]): r["count"] for r in counts.groupBy("lang", "half").count().collect()}
    small = sum(size.values()) * len({lang for lang, _ in size}) <= broadcast_values

    def learn(halves: tuple[int, ...]) -> Models | ModelTables:
        own = counts.where(F.col("half").isin(*halves)).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        return fit(own.toArrow()) if small else tabulate(own, sorted({lang for lang, part in size if part in halves}))

    models, unseen = learn((0, 1)), []
    for part in sorted({part for _, part in size}):
        if any(other != part for _, other in size):
            texts = docs.where(F.col("lang").isNotNull() & (half(F.col("text")) == part))
            unseen.append(predict(texts, learn((1 - part,)), keep=("lang",)))
    if unseen:
        limits = dict(reduce(DataFrame.unionByName, unseen).where("lang = lang_pred").groupBy("lang")
                      .agg(F.percentile_approx("entropy", F.lit(0.999), F.lit(100_000))).collect())
        models.limits = np.array([limits.get(x, np.inf) for x in models.langs])
    return models


def _judge(texts: list[str | None], m: Models, letters: np.ndarray) -> list[pa.Array]:
    """lang_pred, score, entropy and rejected of each text."""
    rows = []
    for text in texts:
        total, n = np.zeros(len(m.langs)), 0
        for at in range(0, len(text or ""), PIECE):
            g = grams(symbols(text[at:at + PIECE], letters))
            if len(g) and len(m.langs):
                total += m.score(g).sum(0, dtype=np.float64)
                n += len(g)
        if not n:
            rows.append((UNKNOWN, 0.0, None, True))
            continue
        entropy = -total / n
        best = int(entropy.argmin())
        share = 1 / np.exp((entropy[best] - entropy) * min(n, 50)).sum()
        rows.append((m.langs[best], float(share), float(entropy[best]), bool(entropy[best] > m.limits[best])))
    columns = list(zip(*rows)) if rows else [()] * 4
    return [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.float64(), pa.bool_()))]


def _predict_joined(docs: DataFrame, models: ModelTables, schema: StructType) -> DataFrame:
    """Joins blocks of texts with the n-grams they hold; the last column of ``docs`` is the text."""
    size = docs.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "_text"), F.lit(-(-size // BLOCK_BYTES) or 1)).alias("_block")
    blocks = docs.select(block, "*").groupBy("_block")
    langs, limits = models.langs, models.limits

    def ask(texts: pa.Table) -> pa.Table:
        levels = _keys(texts["_text"].to_pylist(), letter_table())
        sizes = [len(keys) for keys in levels]
        return pa.table({"_block": pa.array(np.full(sum(sizes), texts["_block"][0].as_py())),
                         "level": pa.array(np.repeat(np.arange(len(levels), dtype=np.int32), sizes)),
                         "key": pa.array(np.concatenate(levels).view(np.int64))})

    def judge(found: pa.Table, texts: pa.Table) -> pa.Table:
        letters, column = letter_table(), texts["_text"].to_pylist()
        m = _extract(found, _keys(column, letters), langs, limits)
        return pa.Table.from_arrays([*texts.columns[1:-1], *_judge(column, m, letters)], schema.names)

    found = (blocks.applyInArrow(ask, "_block long, level int, key long").join(models.table, ["level", "key"])
             .select("_block", "level", "key", F.inline("found")))
    return found.groupBy("_block").cogroup(blocks).applyInArrow(judge, schema)


def predict(docs: DataFrame, models: Models | ModelTables, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id and the columns ``keep`` of ``docs`` with the language of each whole text.

    - lang_pred: the language of the lowest cross-entropy, ties by name; ``und`` if the text
      is null or has no letter, or nothing was learned;
    - score: 0 to 1, its share against the others at their entropies over (at most) 50 characters;
    - entropy: cross-entropy per character in nats, null for ``und``;
    - rejected: no language was learned that predicts the text well.
    """
    names = ["doc_id", *keep]
    docs = docs.select(*names, F.col("text").alias("_text"))
    schema = (StructType(docs.schema.fields[:-1]).add("lang_pred", "string").add("score", "double")
              .add("entropy", "double").add("rejected", "boolean"))
    if isinstance(models, ModelTables):
        return _predict_joined(docs, models, schema)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(models).values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, letters = Models(*shared.value), letter_table()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + _judge(batch.column(len(names)).to_pylist(), m, letters), schema.names)

    return docs.mapInArrow(run, schema)
