"""Tokenisers and hashtag extraction."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tessera.operators import extensions, text


def test_word_modes(spark):
    df = spark.createDataFrame([("café über a",)], "value string")
    uni = {r["word"] for r in text.word_counts(df, unicode=True).collect()}
    ascii_ = {r["word"] for r in text.word_counts(df, unicode=False).collect()}
    assert uni == {"café", "über", "a"}
    assert ascii_ == {"caf", "ber", "a"}
    top = text.word_counts(df, unicode=True, min_length=3).collect()
    assert {r["word"] for r in top} == {"café", "über"}


def test_word_counts_case_and_order(spark):
    df = spark.createDataFrame([("The the THE cat's cat-nap",), ("",), ("   ",)], "value string")
    rows = text.word_counts(df, unicode=True).collect()
    assert [(r["word"], r["n"]) for r in rows][:2] == [("the", 3), ("cat", 2)]


def test_hashtags_as_written(spark):
    # Posts are made up for the test.
    posts = spark.createDataFrame(
        [(1, "saw #Launch! and #launch"), (2, "##x #a#b bare # http://x.io/#frag"), (3, None), (4, ""),
         (5, "#Café_2 ok")],
        "tweet_id long, text string",
    )
    occ = sorted((r["tweet_id"], r["hashtag"]) for r in text.hashtag_occurrences(posts).collect())
    assert occ == [(1, "#Launch"), (1, "#launch"), (2, "#a"), (2, "#b"), (2, "#frag"), (2, "#x"), (5, "#Café_2")]
    counts = {r["tweet_id"]: r["hashtag_count"] for r in text.hashtag_counts(posts).collect()}
    assert counts == {1: 2, 2: 4, 3: 0, 4: 0, 5: 1}
    freq = {r["hashtag"]: (r["occurrences"], r["posts"]) for r in text.hashtag_frequencies(posts).collect()}
    assert freq["#launch"] == (2, 1)


def test_table_function_of_a_user_in_sql(spark):
    # Sentences are made up for the test.
    posts = spark.createDataFrame([(1, "new #PySpark, #BigData"), (2, "Just #learning"), (3, "none"), (4, None)], "tweet_id long, text string")
    extensions.register_udtf(spark, "tags_of", extensions.each_value(lambda t: re.findall(r"#\w+", t), "hashtag"))
    lateral = spark.sql("SELECT tweet_id, hashtag FROM {posts} AS p, LATERAL tags_of(p.text)", posts=posts)
    builtin = sorted(tuple(r) for r in text.hashtag_occurrences(posts).collect())
    assert sorted(tuple(r) for r in lateral.collect()) == builtin == [(1, "#BigData"), (1, "#PySpark"), (2, "#learning")]


def test_pandas_profiles_equal_builtin(spark):
    # Members are made up for the test.
    rows = [(1, "Zoë", 31), (2, "Al ", None), (3, "Bo", 13), (4, "Cy", 50), (4, "Cy", 50), (5, "Di", 49)]
    members = spark.createDataFrame(rows, "user_id long, name string, age int").withColumn("friends", F.lit(1))
    got = sorted(tuple(r) for r in extensions.profiles_with_pandas(members).collect())
    want = sorted(tuple(r) for r in _profiles(members).collect())
    assert got == want


def _profiles(members):
    from tessera.functions.bands import age_group

    return members.select(
        "user_id", "name", "age", (F.col("age") + 10).alias("age_in_10_years"), age_group("age").alias("age_group"),
        F.concat("name", F.lit(" is of age "), F.col("age").cast("string")).alias("description"),
    )


def test_fold_with_user_code(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").cast("double").alias("x"))
    out = extensions.fold(
        df, (0.0, 0), lambda acc, b: (acc[0] + float(b["x"].sum()), acc[1] + len(b)),
        lambda a, b: (a[0] + b[0], a[1] + b[1]), "total double, n long",
    ).first()
    assert (out["total"], out["n"]) == (499500.0, 1000)
