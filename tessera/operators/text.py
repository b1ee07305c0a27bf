"""Word and hashtag analytics over whole text tables.

Tokenising is a JVM regex inside whole-stage code generation; counting is a
partial aggregate, so the most frequent words are pre-combined in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import hashtag_count, hashtags, words
from tessera.runtime import checkpoint_root


def word_counts(
    df: DataFrame,
    col: str = "value",
    *,
    unicode: bool = True,
    min_length: int = 1,
    n: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Occurrences per lower-cased word, most frequent first, word ascending on ties.

    ``unicode=True`` takes runs of Unicode letters, digits and underscore;
    ``unicode=False`` takes runs of ASCII ``a-z0-9_`` so accented letters split
    words.  ``n`` keeps only the top rows; ``ordered=False`` saves the sort where the
    order doesn't matter.
    """
    tokens = df.select(F.explode(words(col, unicode=unicode)).alias("word"))
    if min_length > 1:
        tokens = tokens.filter(F.length("word") >= min_length)
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    if n is None and not ordered:
        return counts
    ranked = counts.orderBy(F.desc("n"), F.asc("word"))
    return ranked.limit(n) if n is not None else ranked


def hashtag_occurrences(df: DataFrame, key: str = "tweet_id", col: str = "text") -> DataFrame:
    """One row per hashtag occurrence, as written; NULL or tag-free text gives none."""
    return df.select(key, F.explode(hashtags(col)).alias("hashtag"))


def hashtag_counts(df: DataFrame, key: str = "tweet_id", col: str = "text") -> DataFrame:
    """Occurrences per post, 0 for NULL or empty text."""
    return df.select(key, hashtag_count(col).alias("hashtag_count"))


def hashtag_frequencies(df: DataFrame, key: str = "tweet_id", col: str = "text", n: int = 100) -> DataFrame:
    """Case-folded tags with total occurrences and distinct posts, the ``n`` most used.

    Occurrences are first combined per (post, tag), so the post count is a
    plain count afterwards instead of a distinct aggregate.
    """
    occ = hashtag_occurrences(df, key, col).select(key, F.lower("hashtag").alias("hashtag"))
    per_post = occ.groupBy(key, "hashtag").agg(F.count(F.lit(1)).alias("_c"))
    tags = per_post.groupBy("hashtag").agg(
        F.sum("_c").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("posts")
    )
    return tags.orderBy(F.desc("occurrences"), F.asc("hashtag")).limit(n)


def hashtag_daily_posts(df: DataFrame, key: str = "tweet_id", col: str = "text", ts: str = "created_at") -> DataFrame:
    """Distinct posts per (calendar day, case-folded tag)."""
    occ = df.select(
        key, F.to_date(ts).alias("day"), F.explode(hashtags(col)).alias("hashtag")
    ).select(key, "day", F.lower("hashtag").alias("hashtag"))
    per_post = occ.groupBy("day", "hashtag", key).agg(F.count(F.lit(1)).alias("_c"))
    return per_post.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts"))


#: A chapter heading: the word CHAPTER and a number, alone on a line.
CHAPTER_HEADING = r"^\s*CHAPTER [0-9]+\s*$"
_BLOCK = 1_000


def with_chapters(lines: DataFrame) -> DataFrame:
    """Book lines without the headings, with ``chapter_line``: the line of the heading above, 0 if there is none.

    Only headings are ordered per book.  Each chapter is listed for every block of lines
    that it touches, and lines look theirs up by book and block, so a book of any length is
    spread over many tasks.
    """
    heading = F.coalesce(F.col("value").rlike(CHAPTER_HEADING), F.lit(False))
    last = lines.groupBy("file_name").agg(F.max("line_no").alias("_last"))
    starts = lines.filter(heading).select("file_name", F.col("line_no").alias("chapter_line"))
    starts = starts.unionByName(last.select("file_name", F.lit(0).cast("long").alias("chapter_line"))).distinct()
    following = F.lead("chapter_line").over(Window.partitionBy("file_name").orderBy("chapter_line"))
    chapters = starts.withColumn("_next", following).join(last, "file_name").withColumn("_next", F.coalesce("_next", F.col("_last") + 1))
    blocks = F.sequence(F.floor(F.col("chapter_line") / _BLOCK), F.floor(F.col("_next") / _BLOCK))
    listed = chapters.select("file_name", "chapter_line", "_next", F.explode(blocks).alias("_block"))
    found = lines.withColumn("_block", F.floor(F.col("line_no") / _BLOCK)).join(listed, ["file_name", "_block"])
    return found.filter((F.col("line_no") > F.col("chapter_line")) & (F.col("line_no") < F.col("_next"))).drop("_block", "_next")


def keywords(texts: DataFrame, unit: list[str], col: str = "value", *, k: int = 5, min_length: int = 3) -> DataFrame:
    """The ``k`` words that set each unit apart: ``(*unit, word, n, score)``.

    ``score`` is ``n * ln(units with words / units with this word)``, to six decimals; words
    of every unit score 0 and are left out.  Ties go to the smaller word.
    """
    checkpoint_root(texts.sparkSession)
    tokens = texts.select(*unit, F.explode(words(col)).alias("word")).filter(F.length("word") >= min_length)
    counts = tokens.groupBy(*unit, "word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.select(*unit).distinct().count()
    weights = counts.groupBy("word").agg(F.log(F.lit(float(total)) / F.count(F.lit(1))).alias("_weight")).filter(F.col("_weight") > 0)
    scored = counts.join(weights, "word").withColumn("score", F.round(F.col("n") * F.col("_weight"), 6)).filter(F.col("score") > 0)
    best = F.row_number().over(Window.partitionBy(*unit).orderBy(F.desc("score"), "word"))
    return scored.withColumn("_place", best).filter(F.col("_place") <= k).select(*unit, "word", "n", "score")
