"""Movie rating jobs: popularity, per-movie and per-user summaries, genres, catalog coverage.

The ratings table is large and skewed (one blockbuster holds a large share of
rows; some users rate thousands of movies).  Every summary is a partial plus
final aggregate, and titles are attached after aggregation or after the
top-k, so the join sees one row per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import indexing, relational, summaries
from tessera.runtime import checkpoint_root
from tessera.sources import tables


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "movies", "movie_id", "title")


def most_popular_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie with most distinct raters (lowest id on ties) and its title."""
    r = tables.ratings(spark, data_dir)
    raters = r.groupBy("movie_id").agg(F.count_distinct("user_id").alias("raters"))
    top = relational.top_k(raters, [F.desc("raters")], ["movie_id"], 1)
    return relational.attach_names(top, _titles(spark, data_dir), "movie_id").select(
        "movie_id", "title", "raters"
    )


def movie_title_lookup(spark: SparkSession, data_dir: str, movie_id: int = 1) -> DataFrame:
    """The catalog row of one movie id (no rows when absent)."""
    return relational.lookup(_titles(spark, data_dir), "movie_id", movie_id)


def per_movie(ratings: DataFrame) -> DataFrame:
    """Per movie: rated rows, distinct raters and mean rating."""
    return ratings.groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"),
        F.count_distinct("user_id").alias("raters"),
        F.avg("rating").alias("avg_rating"),
    )


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count, distinct raters, mean rating and title for every rated movie."""
    summary = per_movie(tables.ratings(spark, data_dir))
    return relational.attach_names(summary, _titles(spark, data_dir), "movie_id").select(
        "movie_id", "title", "n_ratings", "raters", "avg_rating"
    )


def top_rated_movies(spark: SparkSession, data_dir: str, min_ratings: int = 100, k: int = 20) -> DataFrame:
    """The ``k`` best mean ratings among movies with at least ``min_ratings`` ratings."""
    r = tables.ratings(spark, data_dir).filter(F.col("rating").isNotNull())
    agg = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    top = relational.top_k(
        agg.filter(F.col("n_ratings") >= min_ratings), [F.desc("avg_rating"), F.desc("n_ratings")], ["movie_id"], k
    )
    return relational.attach_names(top, _titles(spark, data_dir), "movie_id").select(
        "movie_id", "title", "n_ratings", "avg_rating"
    ).orderBy(F.desc("avg_rating"), F.desc("n_ratings"), "movie_id")


def movie_charts(spark: SparkSession, data_dir: str, min_ratings: int = 100) -> DataFrame:
    """Two charts of all movies with at least ``min_ratings`` ratings, place by place.

    ``popular_*`` follows the number of distinct raters, ``rated_*`` the mean rating.
    """
    checkpoint_root(spark)
    charted = per_movie(tables.ratings(spark, data_dir)).filter(F.col("n_ratings") >= min_ratings)
    charted = relational.attach_names(charted, _titles(spark, data_dir), "movie_id").checkpoint()
    popular = charted.select(F.col("movie_id").alias("popular_id"), F.col("title").alias("popular_title"), "raters")
    rated = charted.select(F.col("movie_id").alias("rated_id"), F.col("title").alias("rated_title"), "avg_rating", "n_ratings")
    places = indexing.zip_rows(popular, rated, [F.desc("raters"), "popular_id"], [F.desc("avg_rating"), F.desc("n_ratings"), "rated_id"], "place")
    return places.drop("n_ratings").withColumn("place", F.col("place") + 1)


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, mean rating and rated movies per genre.

    Ratings are first reduced to one row per movie (count and sum), and only
    those rows are joined to the movie-genre pairs; the mean is the ratio of
    the summed sums and counts, which equals the mean over all rating rows.
    """
    r = tables.ratings(spark, data_dir).filter(F.col("rating").isNotNull())
    per = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    genres = tables.read_table(spark, data_dir, "movies", "movie_id", "genres").select(
        "movie_id", F.explode(F.split("genres", r"\|")).alias("genre")
    ).distinct()
    joined = genres.join(per, "movie_id")
    return joined.groupBy("genre").agg(
        F.sum("_n").cast("long").alias("n_ratings"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"),
        F.count(F.lit(1)).alias("movies"),
    )


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows, distinct movies, mean rating and first / last rating time."""
    r = tables.ratings(spark, data_dir)
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def movie_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie id of the catalog or the ratings, with rating rows and catalog presence."""
    counts = tables.ratings(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    catalog = _titles(spark, data_dir).withColumn("_in", F.lit(True))
    return catalog.join(counts, "movie_id", "full").select(
        "movie_id",
        "title",
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("_in", F.lit(False)).alias("in_catalog"),
    )


def unnamed_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalog, with their rating rows."""
    counts = tables.ratings(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(_titles(spark, data_dir).select("movie_id"), "movie_id", "left_anti")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value (NULL ratings left out), by value."""
    return summaries.value_counts(tables.ratings(spark, data_dir), "rating", "n", drop_null=True)


def approx_distinct_raters(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """Distinct raters per movie from one HLL sketch per movie, merged map-side.

    With ``lg_k = 12`` the error for popular movies is about 1.6 % (10 % is six
    standard errors); movies with few raters are held as exact coupon lists.
    """
    return summaries.distinct_count_by(tables.ratings(spark, data_dir), "movie_id", "user_id", "raters", sketch_lg_k=lg_k)


def user_movie_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie id each user rated, ascending, repeats kept."""
    return summaries.collect_by(tables.ratings(spark, data_dir), "user_id", "movie_id", "movies")


def rating_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with exact repeated rows removed (NULL equals NULL)."""
    return tables.ratings(spark, data_dir).dropDuplicates()


MOST_POPULAR_MOVIE_SQL = """
WITH r AS (SELECT movie_id, COUNT(DISTINCT user_id) AS raters FROM movie_ratings GROUP BY movie_id
           ORDER BY raters DESC, movie_id LIMIT 1)
SELECT r.movie_id, m.title, r.raters FROM r LEFT JOIN movies m ON m.movie_id = r.movie_id
"""

MOVIE_TITLE_LOOKUP_SQL = "SELECT movie_id, title FROM movies WHERE movie_id = 1"

MOVIE_RATING_SUMMARY_SQL = """
WITH s AS (SELECT movie_id, COUNT(rating) AS n_ratings, COUNT(DISTINCT user_id) AS raters, AVG(rating) AS avg_rating
           FROM movie_ratings GROUP BY movie_id)
SELECT s.movie_id, m.title, s.n_ratings, s.raters, s.avg_rating FROM s LEFT JOIN movies m ON m.movie_id = s.movie_id
"""

TOP_RATED_MOVIES_SQL = """
WITH s AS (SELECT movie_id, COUNT(*) AS n_ratings, AVG(rating) AS avg_rating
           FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING COUNT(*) >= 100
           ORDER BY avg_rating DESC, n_ratings DESC, movie_id LIMIT 20)
SELECT s.movie_id, m.title, s.n_ratings, s.avg_rating FROM s LEFT JOIN movies m ON m.movie_id = s.movie_id
ORDER BY s.avg_rating DESC, s.n_ratings DESC, s.movie_id
"""

GENRE_RATING_SUMMARY_SQL = """
WITH g AS (SELECT DISTINCT movie_id, UNNEST(string_split(genres, '|')) AS genre FROM movies)
SELECT g.genre, COUNT(*) AS n_ratings, AVG(r.rating) AS avg_rating, COUNT(DISTINCT r.movie_id) AS movies
FROM g JOIN movie_ratings r ON r.movie_id = g.movie_id
WHERE r.rating IS NOT NULL GROUP BY g.genre
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, COUNT(*) AS n_rows, COUNT(DISTINCT movie_id) AS movies, AVG(rating) AS avg_rating,
       MIN(rated_at) AS first_rated_at, MAX(rated_at) AS last_rated_at
FROM movie_ratings GROUP BY user_id
"""

MOVIE_CATALOG_COVERAGE_SQL = """
WITH c AS (SELECT movie_id, COUNT(*) AS n FROM movie_ratings GROUP BY movie_id)
SELECT COALESCE(m.movie_id, c.movie_id) AS movie_id, m.title, COALESCE(c.n, 0) AS n_rows,
       m.movie_id IS NOT NULL AS in_catalog
FROM movies m FULL OUTER JOIN c ON c.movie_id = m.movie_id
"""

UNNAMED_RATED_MOVIES_SQL = """
SELECT movie_id, COUNT(*) AS n_rows FROM movie_ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""

RATING_HISTOGRAM_SQL = """
SELECT rating, COUNT(*) AS n FROM movie_ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating
"""

USER_MOVIE_LISTS_SQL = """
SELECT user_id, list_sort(list(movie_id)) AS movies FROM movie_ratings GROUP BY user_id
"""

RATING_DEDUPE_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at FROM movie_ratings"

MOVIE_CHARTS_SQL = """
WITH m AS (SELECT movie_id, COUNT(rating) AS n, COUNT(DISTINCT user_id) AS raters, AVG(rating) AS avg_rating
           FROM movie_ratings GROUP BY movie_id HAVING COUNT(rating) >= 100),
t AS (SELECT m.*, movies.title FROM m LEFT JOIN movies ON movies.movie_id = m.movie_id),
p AS (SELECT *, ROW_NUMBER() OVER (ORDER BY raters DESC, movie_id) AS place FROM t),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY avg_rating DESC, n DESC, movie_id) AS place FROM t)
SELECT p.place, p.movie_id AS popular_id, p.title AS popular_title, p.raters,
       r.movie_id AS rated_id, r.title AS rated_title, r.avg_rating
FROM p JOIN r ON r.place = p.place
"""
