"""Source divergence: how far the word use of a corpus's sources lies apart, and which words set each apart.

Within a language, each source gives every common term a share, its count there smoothed and scaled to
whole numbers.  Two sources differ by the sum of the differences of their shares over all terms.

Most terms are missing from most sources.  So the sum starts from two sources without any term and adds
what the terms that occur change.  What a term changes for one source alone needs only that source's shares.
What it changes for two together comes from a frequent-pattern tree: a term is a path of the sources that have
it, in a fixed order, with their shares.  Equal paths are one path with a multiplicity, and paths that begin alike
share their first nodes, so each node meets each node above it once, for all of its terms together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.workspace import materialize

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
# Counts that a task holds at a time.
HELD_TERMS = 500_000
# ASCII letters, lower-cased, and all characters beyond ASCII form terms; every other byte parts them.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, occurrences, documents) over all documents; a null term counts a group's documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, documents, held = {}, {}, 0

        def rows() -> pa.RecordBatch:
            keys = [(*group, term) for group, terms in documents.items() for term in terms]
            columns = [*zip(*keys)] or [()] * 3
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.binary()),
                 pa.array([occurrences[lang, source][term] for lang, source, term in keys], pa.int64()),
                 pa.array([documents[lang, source][term] for lang, source, term in keys], pa.int64())],
                ["lang", "source", "term", "occurrences", "documents"])

        for batch in batches:
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                terms = (text or b"").translate(_TERM_BYTES).split()
                here = documents.setdefault((lang, source), Counter())
                held -= len(here)
                here.update({None, *terms})
                held += len(here)
                occurrences.setdefault((lang, source), Counter()).update(terms)
                if held > HELD_TERMS:
                    yield rows()
                    occurrences, documents, held = {}, {}, 0
        yield rows()

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                        F.col("text").cast("string").cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "lang string, source string, term binary, occurrences long, documents long")
    return (counted.groupBy("lang", "source", F.col("term").cast("string").alias("term"))
            .agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")))


def _share(count: Column | str, total: str, terms: str = "terms") -> Column:
    """The share of a term in whole numbers from 1 up; decimals keep the product exact."""
    count = F.col(count) if isinstance(count, str) else count
    whole = (count.cast("decimal(19,0)") + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    parts = (F.col(total) + SMOOTHING * F.col(terms)).cast("decimal(20,0)")
    return F.call_function("div", whole, parts) + 1


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over node pairs of the tree that the sorted paths (lang, path, terms) of one task form.

    Paths come in order, so only the current one is held; a node is done once a path leaves it.
    """
    lang, nodes, sums = None, [], Counter()

    def leave(depth: int) -> None:
        while len(nodes) > depth:
            (zero, source, share), terms = nodes.pop()
            for (other_zero, other, other_share), _ in nodes:
                both = abs(share - other_share) - abs(share - other_zero) - abs(other_share - zero) + abs(zero - other_zero)
                sums[lang, *sorted((source, other))] += terms * both
            if nodes:
                nodes[-1][1] += terms

    for batch in batches:
        for next_lang, path, terms in zip(*(batch.column(i).to_pylist() for i in range(3))):
            path = [tuple(step.values()) for step in path]
            shared = 0
            if next_lang == lang:
                while shared < min(len(nodes), len(path)) and nodes[shared][0] == path[shared]:
                    shared += 1
            leave(shared)
            lang = next_lang
            nodes += [[step, 0] for step in path[shared:]]
            nodes[-1][1] += terms
    leave(0)
    keys = [*zip(*sums)] or [()] * 3
    yield pa.RecordBatch.from_arrays([*[pa.array(k, pa.string()) for k in keys], pa.array(sums.values(), pa.int64())],
                                     ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for ``docs`` (text, lang, source), whose nulls count as empty strings.

    Terms are runs of letters, where every character beyond ASCII counts as a letter; only A to Z are lower-cased.
    A language keeps the terms that at least ``min_documents`` of its documents hold.  Part ``pair`` gives the
    difference from each other source of the language, part ``term`` the ``top_terms`` terms that the source uses
    more than its language does.  Ranks go by falling value, then item.  Sources without terms, or a language without
    kept ones, still have their pairs.  Repeated rows count each time; other columns are ignored.
    """
    counted = materialize(count_terms(docs), "term-counts")
    by_term = counted.where("term is not null").groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("in_lang"),
        F.collect_list(F.struct("source", "occurrences")).alias("sources"))
    kept = materialize(by_term.where(F.col("documents") >= min_documents).select("lang", "term", "in_lang", F.inline("sources")), "kept-terms")

    sources = (counted.where("term is null").select("lang", "source")
               .join(kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("n")), ["lang", "source"], "left"))
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("occurrences").alias("lang_n"))
    sources = (sources.join(langs, "lang", "left").withColumns({"n": F.coalesce("n", F.lit(0)), "terms": F.coalesce("terms", F.lit(0))})
               .withColumn("zero", F.when(F.col("terms") > 0, _share(F.lit(0), "n")).otherwise(0)))
    sources = materialize(sources, "sources")
    used = materialize(kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "zero", _share("occurrences", "n").alias("share"), _share("in_lang", "lang_n").alias("lang_share")), "shares")

    # Small sources first: their few different counts make most terms begin alike.
    paths = (used.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("zero", "source", "share")), asc=False).alias("path"))
             .groupBy("lang", "path").agg(F.count("*").alias("terms")))
    paths = materialize(paths, "paths")
    together = (paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
                .mapInArrow(_walk, "lang string, source string, item string, value long"))
    others = sources.select("lang", F.col("source").alias("item"), F.col("zero").alias("item_zero"))
    alone = (used.groupBy("lang", "source", "zero", "share").agg(F.count("*").alias("n")).join(others, "lang")
             .where("source <> item").select("lang", "source", "item", F.expr("n * (abs(share - item_zero) - abs(zero - item_zero))").alias("value")))
    start = (sources.join(others, "lang").where("source <> item")
             .select("lang", "source", "item", F.expr("terms * abs(zero - item_zero)").alias("value")))
    both_ways = F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = (start.unionByName(alone.unionByName(together).select("lang", "value", both_ways))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))
    terms = used.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"), F.lit("term").alias("part"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, COALESCE(lang, '') AS lang, COALESCE(source, '') AS source,
           regexp_extract_all(translate(COALESCE(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY lang, term HAVING COUNT(DISTINCT doc) >= 30),
size AS (SELECT lang, COUNT(*) AS v FROM kept GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, COUNT(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
filled AS (
    SELECT lang, source, term, COALESCE(n, 0)::HUGEINT AS n, v::HUGEINT AS v
    FROM sources JOIN kept USING (lang) JOIN size USING (lang) LEFT JOIN counts USING (lang, source, term)),
shares AS (
    SELECT *, 1 + (1000000000 * (n + 5)) // (SUM(n) OVER (PARTITION BY lang, source)::HUGEINT + 5 * v) AS p,
           1 + (1000000000 * (SUM(n) OVER (PARTITION BY lang, term)::HUGEINT + 5))
               // (SUM(n) OVER (PARTITION BY lang)::HUGEINT + 5 * v) AS q
    FROM filled),
pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, SUM(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
items AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, COALESCE(value, 0) AS value
    FROM sources a JOIN sources b USING (lang) LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    WHERE a.source <> b.source
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM items)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 50
"""
