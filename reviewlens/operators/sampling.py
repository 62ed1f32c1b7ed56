"""Reproducible splits, samples and oversampling.

Spark's ``randomSplit`` and ``sample`` seed their generators per partition,
so the same seed gives different rows when the data is partitioned
differently.  Everything here instead derives its randomness from a hash of
the seed and the row's key, so the answer depends only on the seed and the
data.  Splits use MD5, which DuckDB computes identically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators import broadcast

SPLITS = ("train", "validation", "test")
DEFAULT_SHARES = (0.8, 0.1, 0.1)


def _hex_cut(fraction: float) -> str:
    """Eight-hex-digit threshold below which a uniform MD5 prefix falls with ``fraction``."""
    return f"{min(int(fraction * 2**32), 2**32 - 1):08x}"


def md5_prefix(key: Column, seed: int, salt: str) -> Column:
    """First eight hex digits of ``md5('<salt>:<seed>:<key>')``: a uniform draw per key."""
    text = F.concat_ws(":", F.lit(salt), F.lit(str(seed)), key.cast("string"))
    return F.substring(F.md5(text), 1, 8)


def split_column(key: Column | str, seed: int = 42,
                 shares: Sequence[float] = DEFAULT_SHARES,
                 names: Sequence[str] = SPLITS, salt: str = "split") -> Column:
    """Split name for a key, from an MD5 bucket; copies of a key share a side."""
    key = F.col(key) if isinstance(key, str) else key
    h = md5_prefix(key, seed, salt)
    expr = None
    cumulative = 0.0
    for name, share in zip(names[:-1], shares[:-1]):
        cumulative += share
        cond = h < F.lit(_hex_cut(cumulative))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(names[-1])


def split_dataset(rows: DataFrame, seed: int = 42) -> DataFrame:
    """One row per distinct ``review_id`` with its split: about 80/10/10, not stratified."""
    return (rows.select("review_id").distinct()
            .select("review_id", split_column("review_id", seed).alias("split")))


def split_sizes(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Row counts of the three splits, copies included, 0 for an empty split.

    The split is a function of the key, so it is computed on the rows
    themselves with no join; zero rows for absent splits ride along in the
    same aggregate.
    """
    spark = rows.sparkSession
    zeros = spark.createDataFrame([(s, 0) for s in SPLITS], "split string, n int")
    counted = rows.select(split_column("review_id", seed).alias("split"), F.lit(1).alias("n"))
    return (counted.unionByName(zeros).groupBy("split")
            .agg(F.sum("n").cast("bigint").alias("count")))


def sample_reviews(records: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, distinct reviews)`` reviews, drawn by a seeded hash of the key.

    Every review has the same chance.  The draw is made on the ids alone (a
    de-duplicating shuffle of ids, then a per-partition top-n and a small
    merge); only the ``n`` drawn reviews are then read back with their text,
    so no text is shuffled for reviews that are not drawn.
    """
    rank = F.xxhash64(F.lit(seed), F.col("review_id"))
    drawn = (records.select("review_id").where(F.col("review_id").isNotNull()).distinct()
             .orderBy(rank, "review_id").limit(n))
    chosen = records.join(broadcast.bounded(drawn, n), "review_id", "left_semi")
    return chosen.select("review_id", "review_text", "overall").dropDuplicates(["review_id"])


def sample_rows(rows: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` rows without replacement, by a seeded hash of the row's key.

    Copies of a row share a hash, so a drawn row's copies come with it only
    if there is room; which copy is taken does not matter since they are equal.
    """
    rank = F.xxhash64(F.lit(seed), F.col("review_id"))
    return rows.orderBy(rank, *rows.columns).limit(n)


# Largest Poisson mean drawn at once; a larger one is a sum of draws with smaller means.
_POISSON_PART = 100.0
# Copies are emitted in chunks of this many rows, so a hot group is spread out.
_CHUNK = 10_000


def uniform(key: Column, seed: int, salt: str) -> Column:
    """Uniform in (0, 1) from an MD5 prefix of the seed and key."""
    h = md5_prefix(key, seed, salt)
    return (F.conv(h, 16, 10).cast("double") + F.lit(0.5)) / F.lit(float(2**32))


def poisson_draw(lam: Column, key: Column, seed: int, salt: str) -> Column:
    """A Poisson(``lam``) draw for ``key``, fully native and exact for any mean.

    The inverse CDF is built term by term in an ``aggregate``.  Independent Poisson draws
    add up to a Poisson draw of the summed means, so large means are drawn in parts.
    """
    parts = F.greatest(F.lit(1), F.ceil(lam / F.lit(_POISSON_PART)).cast("int"))
    mean = lam / parts
    # Terms up to mean + 12 sd cover the distribution to far below 1e-12.
    terms = F.sequence(F.lit(1), F.ceil(mean + F.lit(12.0) * F.sqrt(mean) + F.lit(20.0)).cast("int"))
    init = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("cdf"), F.lit(0).alias("k"))

    def draw(part):
        u = uniform(F.concat_ws("#", key, part.cast("string")), seed, salt)

        def step(acc, i):
            p = acc["p"] * mean / i.cast("double")
            return F.struct(p.alias("p"), (acc["cdf"] + p).alias("cdf"),
                            (acc["k"] + F.when(acc["cdf"] < u, 1).otherwise(0)).alias("k"))

        return F.aggregate(terms, init, step)["k"]

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0).cast("long"), lambda n, part: n + draw(part))


def _draws(rows: DataFrame, factor: float, seed: int) -> DataFrame:
    """Distinct rows with their copy count and the number of times they are drawn.

    Copies of a row cannot be told apart, so instead of drawing per copy the
    sum over ``c`` copies is drawn at once: a sum of independent Poisson(f)
    draws is Poisson(c * f).
    """
    cols = rows.columns
    grouped = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols])
    lam = F.col("copies").cast("double") * F.lit(float(factor))
    return grouped.withColumn(
        "draws", poisson_draw(lam, key, seed, "draw"))


def oversample(rows: DataFrame, factor: float = 5.0, seed: int = 42,
               minority: Sequence[int] = (0, 1), label_col: str = "label") -> DataFrame:
    """Rows of the minority labels repeated a Poisson(``factor``) number of times each.

    Rows of other labels appear exactly once.  Rows are never altered, only
    repeated.  Output is produced in chunks spread by a hash of the row and
    the chunk number, so one heavily repeated group does not land in a
    single task (and adaptive execution can still coalesce small outputs).
    """
    cols = rows.columns
    is_minority = F.col(label_col).isin(list(minority))
    majority = rows.where(~is_minority | F.col(label_col).isNull())
    drawn = _draws(rows.where(is_minority), factor, seed).where(F.col("draws") > 0)
    chunks = (drawn
              .withColumn("chunk", F.explode(F.sequence(
                  F.lit(0), ((F.col("draws") - 1) / F.lit(_CHUNK)).cast("long"))))
              .withColumn("size", F.least(F.lit(_CHUNK).cast("long"),
                                          F.col("draws") - F.col("chunk") * F.lit(_CHUNK)))
              .repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("chunk"))))
    repeated = (chunks.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("size").cast("int"))))
                .select(*cols))
    return majority.unionByName(repeated)


def oversampled_label_counts(rows: DataFrame, factor: float = 5.0, seed: int = 42,
                             minority: Sequence[int] = (0, 1), label_col: str = "label") -> DataFrame:
    """Rows per label of :func:`oversample`'s output, computed without materialising the copies."""
    is_minority = F.col(label_col).isin(list(minority))
    majority = rows.where(~is_minority | F.col(label_col).isNull()).select(
        label_col, F.lit(1).cast("long").alias("n"))
    drawn = _draws(rows.where(is_minority), factor, seed).select(label_col, F.col("draws").alias("n"))
    return (majority.unionByName(drawn).groupBy(label_col)
            .agg(F.sum("n").cast("bigint").alias("count")))
