"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A document whose expected number of
copies is at least 1 is certain to be taken that many whole times.  The rest of the
target is a sample without replacement: documents are ranked by random odds divided
by their inclusion odds, and taken in that order until the words are used up.
Documents may have weights of their own: one of twice the weight of another of its source is expected
twice as often, as far as the limit of copies allows.
The random numbers are hashes of doc_id, so the same table gives the same mix
on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.workspace import materialize

CYCLE = (1, 2, 3)
MAX_COPIES = 3
# Weights of documents are rounded to so many steps for each doubling, and kept between 1/1024 and 1024.
STEPS = 16
DOUBLINGS = 10
# Ranks are first summed in so many slices per source; only the slice at the cut is sorted.
SLICES = 4096
# A table with a row per source is broadcast up to this size.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = CYCLE, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target): shares of all words by weight.

    Sources in code-point order, null last, take the weights in turn.  No
    target exceeds ``max_copies`` times its source; the excess goes to the others by
    weight.  Sources fill up in the order of size over weight, so the common
    level of the others follows from running sums.
    """
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), F.pmod(F.col("n") - 1, F.lit(len(weights))) + 1)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # The null-safe order of binary strings is that of their code points.
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    totals = totals.withColumn("n", F.row_number().over(by_name).cast("int")).withColumn("weight", w)
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), "n")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cap = F.col("source_size") * max_copies
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The level at which the first source stays below its cap holds for it and all after it.
    totals = (totals.withColumn("level", level)
              .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= cap, F.struct(
                  F.col("source_size") / F.col("weight"), "n", "level"))).over(everything)["level"]))
    return totals.select("source", "source_size",
                         F.least(cap.cast("double"), F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target"))


def weight_step(weight: Column) -> Column:
    """The rounded logarithm of a document's weight; null and NaN count as 1, zero and less as the smallest weight."""
    w = F.least(F.greatest(F.coalesce(F.nanvl(weight.cast("double"), F.lit(1.0)), F.lit(1.0)),
                           F.lit(2.0 ** -DOUBLINGS)), F.lit(2.0 ** DOUBLINGS))
    return F.round(F.log2(w) * STEPS).cast("int")


def _expected_copies(steps: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Adds ``expected`` copies of a document to ``steps`` (source, step, size).

    They grow with the weight up to ``max_copies``, and each source's expected words are its target.
    The heaviest documents reach the limit first, so the common scale of the others follows from running sums.
    """
    weight = F.pow(F.lit(2.0), F.col("step") / STEPS)
    heaviest = Window.partitionBy("source").orderBy(F.desc("step"))
    full = F.coalesce(F.sum("size").over(heaviest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * max_copies
    rest = F.sum(F.col("size") * F.col("weight")).over(heaviest.rowsBetween(0, Window.unboundedFollowing))
    steps = (_join(steps, targets).withColumn("weight", weight)
             .withColumn("scale", F.try_divide(F.col("target") - full, rest)))
    below = F.when(F.col("scale") * F.col("weight") <= max_copies, F.struct((-F.col("step")).alias("first"), "scale"))
    scale = F.min(below).over(Window.partitionBy("source"))["scale"]
    expected = F.least(F.coalesce(scale * F.col("weight"), F.lit(max_copies)), F.lit(max_copies)).cast("double")
    return (steps.withColumn("expected", F.when(F.col("source_size") > 0, expected).otherwise(0.0))
            .drop("weight", "scale"))


def source_plan(sizes: DataFrame, weights: tuple[float, ...] = CYCLE, max_copies: int = MAX_COPIES,
                seed: int = 0) -> DataFrame:
    """How to mix each source of ``sizes`` (doc_id, source, size, step).

    (source, step, source_size, target, certain, chance, last_rank): every document of that source and weight is
    taken ``certain`` times, and once more if its rank for ``chance`` is at most ``last_rank``.
    """
    steps = materialize(sizes.groupBy("source", "step").agg(F.sum("size").alias("size")), "weights")
    targets = materialize(source_targets(steps, weights, max_copies), "targets")
    sure = F.sum(F.col("certain") * F.col("size")).over(Window.partitionBy("source"))
    steps = (_expected_copies(steps, targets, max_copies)
             .withColumn("certain", F.floor(F.col("expected") + 1e-9).cast("int"))
             .withColumn("chance", F.greatest(F.col("expected") - F.col("certain"), F.lit(0.0)))
             .withColumn("left", F.col("target") - sure).drop("size", "expected"))
    steps = materialize(steps, "copies")
    ranked = (_join(sizes.where("size > 0"), steps, keys=("source", "step")).withColumn("rank", _rank(seed))
              .where("rank is not null").withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES).cast("int")))
    slices = ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.max("rank").alias("top"),
                                                   F.first("left").alias("left"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (slices.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
            .withColumn("top", F.max("top").over(earlier))
            .where("left > before and left <= before + words").select("source", "slice", "before", "top"))
    cuts = materialize(cuts, "cuts")
    running = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    at_cut = (_join(ranked, cuts.withColumnRenamed("slice", "cut")).where("slice = cut")
              .withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(running), F.lit(0))))
    last = at_cut.groupBy("source").agg(F.coalesce(
        F.max(F.when(F.col("before") + F.col("size") / 2 <= F.col("left"), F.col("rank"))), F.max("top")).alias("last_rank"))
    return materialize(_join(steps.drop("left"), last, "left"), "mix")


def _random(seed: int) -> Column:
    """A fixed number in (0, 1) for each doc_id."""
    return (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _rank(seed: int) -> Column:
    """Random odds over inclusion odds; null if ``chance`` is 0."""
    u = _random(seed)
    return F.when(F.col("chance") > 1e-9, F.try_divide(u / (1 - u), F.try_divide("chance", 1 - F.col("chance"))))


def _join(rows: DataFrame, small: DataFrame, how: str = "inner", keys: tuple[str, ...] = ("source",)) -> DataFrame:
    """Joins a table with a row per source (and weight), null included; it is broadcast unless it is large."""
    small = small.withColumnsRenamed({k: f"_{k}" for k in keys})
    if small.count() <= BROADCAST_SOURCES:
        small = F.broadcast(small)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(small, same, how).drop(*[f"_{k}" for k in keys])


def _step(weight: str | None) -> Column:
    return (F.lit(0) if weight is None else weight_step(F.col(weight))).alias("step")


def document_sizes(docs: DataFrame, weight: str | None = None) -> DataFrame:
    """(doc_id, source, size, step) of ``docs`` (doc_id, source, text and the column ``weight``, if given)."""
    return materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                   word_count(F.col("text").cast("string")).alias("size"), _step(weight)), "sizes")


def apply_plan(sizes: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Adds the plan's columns and ``copies``, how often the mix takes each row of ``sizes`` (doc_id, source, size, step)."""
    once_more = F.coalesce(_rank(seed) <= F.col("last_rank"), F.lit(False)).cast("int")
    return (_join(sizes, plan, keys=("source", "step"))
            .withColumn("copies", F.when(F.col("size") > 0, F.col("certain") + once_more).otherwise(0))
            .drop("step", "certain", "chance", "last_rank"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = CYCLE, max_copies: int = MAX_COPIES,
                seed: int = 0, document_weight: str | None = None) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of every document of ``docs`` (doc_id, source, text).

    ``copies`` is how often the mix takes a document, 0 to ``max_copies``.  A source's taken words
    miss its target by about half a document at most.  Null or blank texts have size 0 and are
    never taken.  Rows that repeat a doc_id within a source and weight share its rank and are taken together.
    ``document_weight`` names a column by which documents of a source are preferred (see ``weight_step``); without
    it all are equal.
    """
    sizes = document_sizes(docs, document_weight)
    return apply_plan(sizes, source_plan(sizes, weights, max_copies, seed), seed)


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = CYCLE, max_copies: int = MAX_COPIES,
                    seed: int = 0, document_weight: str | None = None) -> DataFrame:
    """The rows of ``docs``, all columns, each as often as the mix takes it."""
    plan = source_plan(document_sizes(docs, document_weight), weights, max_copies, seed)
    keys = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("source").cast("string").alias("source"), _step(document_weight),
                       F.coalesce(F.col("text").cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).cast("int").alias("size"))
    return (apply_plan(keys, plan, seed).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))
