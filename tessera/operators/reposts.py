"""Trace reposts such as ``RT @anna: some text`` back to the posts that they pass on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.indexing import latest_before
from tessera.runtime import checkpoint_root


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def repost_sources(posts: DataFrame) -> DataFrame:
    """``(tweet_id, created_at, source_id, source_author)`` of every repost whose source is found.

    A source is the latest earlier post that a repost quotes in full, by its author and
    text.  So the text of a repost equals its source's text put into the form of a repost,
    and both are matched by the digest of that text.
    """
    written = posts.filter(F.col("text").isNotNull())
    quoted = F.concat(F.lit("RT "), "author", F.lit(": "), "text")
    source = F.struct(F.col("tweet_id").alias("source_id"), F.col("author").alias("source_author"))
    order = ["created_at", "tweet_id"]
    sources = written.filter(F.col("author").rlike(r"^@\S+$")).select(_digest(quoted).alias("quote"), *order, source.alias("source"))
    reposts = written.filter(F.col("text").startswith("RT @")).select(_digest(F.col("text")).alias("quote"), *order, F.lit(None).cast(sources.schema["source"].dataType).alias("source"))
    found = latest_before(sources.unionByName(reposts), "quote", order, "source", "_source")
    return found.filter(F.col("source").isNull() & F.col("_source").isNotNull()).select("tweet_id", "created_at", "_source.*")


def repost_reach(posts: DataFrame) -> DataFrame:
    """``(tweet_id, author, reposts, levels, last_repost_at)`` of every original that was reposted.

    Reposts of reposts count for the original at the end of their chain.  Each round
    replaces a repost's source by the source of that source, so the rounds grow with the
    logarithm of the longest chain.  ``levels`` is the length of that chain.
    """
    checkpoint_root(posts.sparkSession)
    chains = repost_sources(posts).withColumn("levels", F.lit(1)).checkpoint()
    while True:
        further = chains.select(F.col("tweet_id").alias("source_id"), F.struct("source_id", "source_author", "levels").alias("_further"))
        on = F.col("_further").isNotNull()
        stepped = chains.join(further, "source_id", "left").select(
            "tweet_id", "created_at", F.when(on, F.col("_further.source_id")).otherwise(F.col("source_id")).alias("source_id"),
            F.when(on, F.col("_further.source_author")).otherwise(F.col("source_author")).alias("source_author"),
            (F.col("levels") + F.coalesce("_further.levels", F.lit(0))).alias("levels"), on.alias("_moved"),
        ).checkpoint()
        chains = stepped.drop("_moved")
        if stepped.filter("_moved").isEmpty():
            break
    return chains.groupBy(F.col("source_id").alias("tweet_id"), F.col("source_author").alias("author")).agg(
        F.count(F.lit(1)).alias("reposts"), F.max("levels").alias("levels"), F.max("created_at").alias("last_repost_at")
    )
