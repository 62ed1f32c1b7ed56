"""What reviews say about each product: words of complaint, and the day its reviews turned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens import tables
from reviewlens.functions.labels import epoch_day_key, usable_rating
from reviewlens.functions.text import ascii_words
from reviewlens.operators import corpus
from reviewlens.operators.contrast import contrast_score, contrast_sql
from reviewlens.plans.review_jobs import _ASCII_SQL


def _rated(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Distinct reviews with a usable rating; ``bad`` is 1 for negative ones, else 0."""
    reviews = corpus.distinct_reviews(tables.review_records(spark, base), "asin", "overall", *columns)
    return reviews.where(usable_rating("overall").isNotNull()).withColumn("bad", (F.col("overall") < 3).cast("int"))


def complaint_words(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """For each product, the words that most set its negative reviews apart from its others.

    A word counts once per review.  Products need reviews of both kinds.
    """
    reviews = _rated(spark, base, "review_text")
    products = reviews.groupBy("asin").agg(F.sum("bad").alias("all_negative"), F.sum(1 - F.col("bad")).alias("all_others"))
    words = reviews.select("asin", "bad", F.explode(F.array_distinct(F.split(ascii_words("review_text"), " "))).alias("word"))
    counts = (words.where("word <> ''").groupBy("asin", "word")
              .agg(F.sum("bad").alias("negative"), F.sum(1 - F.col("bad")).alias("others")))
    # Compared as products of counts, so that no share is rounded.
    telling = (counts.join(products.where("all_negative > 0 and all_others > 0"), "asin")
               .where("negative * all_others > others * all_negative"))
    a, b = F.col("negative"), F.col("others")
    scored = telling.withColumn("score", contrast_score(a, F.col("all_negative") - a, b, F.col("all_others") - b))
    rank = F.row_number().over(Window.partitionBy("asin").orderBy(F.desc("score"), "word"))
    return (scored.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("asin", "rank", "word", "negative", "others", "score"))


_RATED_SQL = "overall IS NOT NULL AND NOT isnan(overall)"

COMPLAINT_WORDS_SQL = f"""
WITH reviews AS (
    SELECT DISTINCT review_id, asin, CAST(overall < 3 AS INTEGER) AS bad, {_ASCII_SQL} AS text FROM review_records WHERE {_RATED_SQL}),
products AS (SELECT asin, SUM(bad) AS n, SUM(1 - bad) AS m FROM reviews GROUP BY asin),
words AS (SELECT asin, bad, unnest(list_distinct(string_split(text, ' '))) AS word FROM reviews),
counts AS (SELECT asin, word, SUM(bad) AS negative, SUM(1 - bad) AS others FROM words WHERE word <> '' GROUP BY asin, word),
scored AS (
    SELECT *, {contrast_sql('negative', '(n - negative)', 'others', '(m - others)')} AS score
    FROM counts JOIN products USING (asin) WHERE n > 0 AND m > 0 AND negative * m > others * n)
SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY score DESC, word) AS INTEGER) AS rank, word,
       CAST(negative AS BIGINT) AS negative, CAST(others AS BIGINT) AS others, score
FROM scored QUALIFY rank <= 10
"""


def product_turning_points(spark: SparkSession, base: str) -> DataFrame:
    """For each product, the day from which its share of negative reviews changed most.

    Reviews are counted per day first, so a product has as many rows to go through as it has review days.
    """
    day = epoch_day_key("unix_review_time").cast("date")
    days = (_rated(spark, base, "unix_review_time").groupBy("asin", day.alias("day"))
            .agg(F.count("*").alias("reviews"), F.sum("bad").alias("negative")))
    product = Window.partitionBy("asin")
    earlier = product.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sides = days.select(
        "asin", "day", F.sum("reviews").over(earlier).alias("reviews_before"), F.sum("negative").over(earlier).alias("negative_before"),
        F.sum("reviews").over(product).alias("reviews"), F.sum("negative").over(product).alias("negative"))
    sides = sides.where("reviews_before is not null").select(
        "asin", "day", "reviews_before", "negative_before", (F.col("reviews") - F.col("reviews_before")).alias("reviews_after"),
        (F.col("negative") - F.col("negative_before")).alias("negative_after"))
    before, after = F.col("negative_before"), F.col("negative_after")
    scored = sides.withColumn("score", contrast_score(before, F.col("reviews_before") - before, after, F.col("reviews_after") - after))
    best = F.max_by(F.struct(*[c for c in scored.columns if c != "asin"]), F.struct("score", -F.unix_date("day")))
    return scored.where("score > 0").groupBy("asin").agg(best.alias("best")).select("asin", "best.*")


PRODUCT_TURNING_POINTS_SQL = f"""
WITH reviews AS (
    SELECT DISTINCT review_id, asin, CAST(overall < 3 AS INTEGER) AS bad,
           DATE '1970-01-01' + CAST(floor(unix_review_time / 86400.0) AS INTEGER) AS day
    FROM review_records WHERE {_RATED_SQL}),
days AS (SELECT asin, day, COUNT(*) AS n, SUM(bad) AS bad FROM reviews GROUP BY asin, day),
sides AS (
    SELECT a.asin, a.day, SUM(b.n) FILTER (b.day < a.day) AS rb, SUM(b.bad) FILTER (b.day < a.day) AS nb,
           SUM(b.n) FILTER (b.day >= a.day) AS ra, SUM(b.bad) FILTER (b.day >= a.day) AS na
    FROM days a JOIN days b ON a.asin = b.asin GROUP BY a.asin, a.day)
SELECT asin, CAST(day AS DATE) AS day, CAST(rb AS BIGINT) AS reviews_before, CAST(nb AS BIGINT) AS negative_before,
       CAST(ra AS BIGINT) AS reviews_after, CAST(na AS BIGINT) AS negative_after,
       {contrast_sql('nb', '(rb - nb)', 'na', '(ra - na)')} AS score
FROM sides WHERE rb > 0 AND score > 0 QUALIFY row_number() OVER (PARTITION BY asin ORDER BY score DESC, day) = 1
"""
