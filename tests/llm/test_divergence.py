"""Source divergence against SQL over every pair and term, odd rows included."""

import random

import duckdb

from reviewlens.llm import jobs
from reviewlens.llm.divergence import SOURCE_DIVERGENCE_SQL, _share, count_terms, source_divergence


def by_sql(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    return sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def test_equals_sql_over_the_given_documents(spark, sf0001):
    assert sorted(map(tuple, jobs.source_divergence(spark, sf0001).collect())) == by_sql(f"{sf0001}/documents.parquet")


def test_equals_sql_over_odd_rows(spark, scratch):
    rng = random.Random(3)
    words = ["The", "the", "THE", "naïve", "ÉTÉ", "été", "中文", "a1b", "x-y", "\U0001F600", "​zero", "tab\tnew\nline", "{|}", "@[`"]
    rows = [(" ".join(rng.choice(words) for _ in range(rng.randint(0, 30))), rng.choice(["en", "fr", None, ""]),
             rng.choice(["a", "b", "ç", "Z", None, ""]), "extra") for _ in range(600)]
    rows += [("the the", "en", "a", "extra")] * 200  # repeated rows
    rows += [(None, "en", "silent", "extra"), ("123 456", "en", "digits", "extra"), ("rare", "xx", "s", "extra"), (None, "xx", "t", "extra"),
             ("long " * 30_000 + "the", "en", "long", "extra")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term string").repartition(7)
    docs.coalesce(1).write.parquet(f"{scratch}/documents")
    found = source_divergence(docs)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == by_sql(f"{scratch}/documents/*.parquet")
    assert source_divergence(docs.limit(0)).count() == 0


def test_counts_are_the_same_when_a_task_hands_over_in_parts(spark, monkeypatch):
    docs = spark.createDataFrame([(f"w{chr(97 + i % 20)} common", "en", "s") for i in range(200)], "text string, lang string, source string")
    whole = sorted(map(repr, count_terms(docs).collect()))
    monkeypatch.setattr("reviewlens.llm.divergence.HELD_TERMS", 3)
    assert sorted(map(repr, count_terms(docs).collect())) == whole


def test_shares_of_enormous_counts_are_exact(spark):
    counts = [(0, 1, 1), (7 * 10**12, 9 * 10**13, 10**9), (4 * 10**17, 4 * 10**17, 3)]
    rows = spark.createDataFrame(counts, "n long, total long, terms long").select(_share("n", "total").alias("p")).collect()
    assert [r.p for r in rows] == [1 + 10**9 * (n + 5) // (total + 5 * terms) for n, total, terms in counts]
