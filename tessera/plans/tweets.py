"""Post jobs: hashtag occurrences, counts per post, popular tags and daily trends."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.text import HASHTAG
from tessera.operators import extensions, indexing, reposts, text
from tessera.sources import tables


def tweet_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag occurrence, as written."""
    return text.hashtag_occurrences(tables.tweets(spark, data_dir))


def tweet_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences in every post, 0 for NULL or empty text."""
    return text.hashtag_counts(tables.tweets(spark, data_dir))


def hashtag_frequencies(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most used case-folded tags with occurrence and post counts."""
    return text.hashtag_frequencies(tables.tweets(spark, data_dir), n=n)


def hashtag_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per calendar day and case-folded tag."""
    return text.hashtag_daily_posts(tables.tweets(spark, data_dir))


def hashtag_occurrence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag occurrence with a unique 64-bit id (no shuffle)."""
    return indexing.with_unique_id(tweet_hashtags(spark, data_dir), "occurrence_id")


def repost_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each original post spread, reposts of reposts included."""
    return reposts.repost_reach(tables.tweets(spark, data_dir))


_OCC = f"SELECT tweet_id, created_at, UNNEST(regexp_extract_all(text, '{HASHTAG}')) AS hashtag FROM tweets"

TWEET_HASHTAGS_SQL = f"SELECT tweet_id, hashtag FROM ({_OCC}) t"

TWEET_HASHTAG_COUNTS_SQL = f"""
SELECT tweet_id, CAST(COALESCE(len(regexp_extract_all(text, '{HASHTAG}')), 0) AS INTEGER) AS hashtag_count FROM tweets
"""

HASHTAG_FREQUENCIES_SQL = f"""
SELECT lower(hashtag) AS hashtag, COUNT(*) AS occurrences, COUNT(DISTINCT tweet_id) AS posts
FROM ({_OCC}) t GROUP BY 1 ORDER BY occurrences DESC, hashtag LIMIT 100
"""

HASHTAG_DAILY_TRENDS_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, lower(hashtag) AS hashtag, COUNT(DISTINCT tweet_id) AS posts
FROM ({_OCC}) t GROUP BY 1, 2
"""


def find_handles(text: str) -> list[str]:
    """Handles such as ``@anna_1``, as written."""
    return re.findall(r"@\w+", text)


def mentioned_handles(spark: SparkSession, data_dir: str, find: Callable[[str], Iterable[str]] = find_handles) -> DataFrame:
    """Mentions, posts and authors per handle; ``find`` says which handles a text mentions."""
    extensions.register_udtf(spark, "handles_of", extensions.each_value(find, "handle"))
    return spark.sql(
        "SELECT handle, count(*) AS mentions, count(DISTINCT tweet_id) AS posts, count(DISTINCT author) AS authors "
        "FROM {tweets} AS t, LATERAL handles_of(t.text) GROUP BY handle",
        tweets=tables.tweets(spark, data_dir),
    )


MENTIONED_HANDLES_SQL = r"""
SELECT handle, count(*) AS mentions, count(DISTINCT tweet_id) AS posts, count(DISTINCT author) AS authors
FROM (SELECT tweet_id, author, unnest(regexp_extract_all(text, '@[\p{L}\p{N}_]+')) AS handle FROM tweets)
GROUP BY handle
"""

REPOST_REACH_SQL = r"""
WITH RECURSIVE r AS (SELECT *, regexp_extract(text, '(?s)^RT (@\S+): (.*)$', 1) AS handle, regexp_extract(text, '(?s)^RT (@\S+): (.*)$', 2) AS rest
           FROM tweets WHERE regexp_matches(text, '(?s)^RT @\S+: ')),
up AS (SELECT r.tweet_id, r.created_at, arg_max(s.tweet_id, (s.created_at, s.tweet_id)) AS source_id
       FROM r JOIN tweets s ON s.author = r.handle AND s.text = r.rest AND (s.created_at, s.tweet_id) < (r.created_at, r.tweet_id)
       GROUP BY r.tweet_id, r.created_at),
chain AS (SELECT tweet_id, created_at, source_id, 1 AS levels FROM up
          UNION ALL SELECT c.tweet_id, c.created_at, up.source_id, c.levels + 1 FROM chain c JOIN up ON up.tweet_id = c.source_id)
SELECT t.tweet_id, t.author, COUNT(*) AS reposts, MAX(c.levels) AS levels, MAX(c.created_at) AS last_repost_at
FROM chain c JOIN tweets t ON t.tweet_id = c.source_id
WHERE c.source_id NOT IN (SELECT tweet_id FROM up) GROUP BY t.tweet_id, t.author
"""
