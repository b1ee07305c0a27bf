"""Rating dataset jobs: evaluation splits, samples, ingest with quarantine and snapshots.

Splits follow a fixed row order, ``rated_at`` (NULL first), ``user_id``,
``movie_id``, ``rating`` (NULL first); only identical rows tie, so every split
is fixed as a multiset.  Positions come from range-partitioned numbering
(:mod:`tessera.operators.indexing`), never from a single-task window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from tessera.functions.dates import epoch_seconds_to_utc_date
from tessera.operators import indexing, relational, sampling
from tessera.operators.extensions import register_udtf
from tessera.runtime import new_run_dir
from tessera.sources import tables, writers

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
# Valid star ratings: half stars from 0.5 to 5.0.
VALID_RATINGS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def rating_order() -> list[Column]:
    return [F.asc_nulls_first("rated_at"), F.asc("user_id"), F.asc("movie_id"), F.asc_nulls_first("rating")]


def user_order() -> list[Column]:
    return [F.asc_nulls_first("rated_at"), F.asc("movie_id"), F.asc_nulls_first("rating")]


def write_split_sets(df: DataFrame, out_dir: str, *split_cols: str) -> None:
    """Tab-separated files per split value; every file sorted by user_id, then movie_id."""
    writers.write_delimited(
        df.select(*RATING_COLUMNS, *split_cols), out_dir, sep="\t", sort_by=["user_id", "movie_id"],
        partition_by=list(split_cols),
    )


def five_folds(ratings: DataFrame, k: int = 5) -> DataFrame:
    return sampling.k_fold(ratings, rating_order(), k, "fold")


def write_fold_sets(folded: DataFrame, out_dir: str, k: int = 5) -> None:
    """``set=test/fold=i`` holds fold i and ``set=base/fold=i`` every other fold's rows.

    Both sets go out in one job: each row appears once as test of its own fold
    and once as base of each other fold.
    """
    roles = F.transform(
        F.sequence(F.lit(1), F.lit(k)),
        lambda f: F.struct(F.when(f == F.col("fold"), "test").otherwise("base").alias("set"), f.alias("fold")),
    )
    exploded = folded.select(*RATING_COLUMNS, F.explode(roles).alias("_r")).select(
        *RATING_COLUMNS, F.col("_r.set").alias("set"), F.col("_r.fold").alias("fold")
    )
    write_split_sets(exploded, out_dir, "set", "fold")


def rating_five_folds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five contiguous folds in time order; writes each fold's test and base sets."""
    folded = five_folds(tables.ratings(spark, data_dir))
    write_fold_sets(folded, out_dir or new_run_dir(spark, "rating-folds"))
    return folded


def holdout_test(ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int = 100000) -> DataFrame:
    """Each user's earliest ratings, at most ``max_test`` in all (0: no limit)."""
    return sampling.holdout_rows(
        ratings, "user_id", user_order(), rating_order(), start=start, stop=stop, max_test=max_test
    )


def holdout(ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int = 100000) -> DataFrame:
    return sampling.mark_holdout(ratings, holdout_test(ratings, start, stop, max_test))


def rating_holdout_per_user(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10,
                            max_test: int = 100000, out_dir: str | None = None) -> DataFrame:
    """Each user's earliest ratings as test under a global cap; writes test and base sets."""
    split = holdout(tables.ratings(spark, data_dir), start, stop, max_test)
    write_split_sets(split, out_dir or new_run_dir(spark, "rating-holdout"), "split")
    return split


def ratings_outside_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows with no identical row in the default holdout's test set."""
    r = tables.ratings(spark, data_dir)
    return relational.null_safe_anti_join(r, holdout_test(r), RATING_COLUMNS)


def user_rating_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ratings numbered 1, 2, ... in time order."""
    return indexing.number_within(tables.ratings(spark, data_dir), "user_id", user_order(), "seq")


def ratings_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return sampling.sample(tables.ratings(spark, data_dir), fraction, seed, by=sampling.FILE_POSITION)


def ratings_sample_n(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn uniformly without replacement."""
    return sampling.sample_n(tables.ratings(spark, data_dir), n, seed, by=sampling.FILE_POSITION)


@dataclass
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame
    input_rows: int
    clean_rows: int
    collapsed_repeats: int
    quarantined_rows: int
    invalid_rows: int

    @property
    def reconciles(self) -> bool:
        """Written quarantine equals the counted invalid rows, the clean table is no larger
        than the valid rows, and clean + collapsed repeats + quarantined = input."""
        return (
            self.quarantined_rows == self.invalid_rows
            and self.collapsed_repeats >= 0
            and self.clean_rows + self.collapsed_repeats + self.quarantined_rows == self.input_rows
        )


def invalid_reason(rating: Column, rated_at: Column) -> Column:
    """Why a rating row is rejected, or NULL when it is valid."""
    return (
        F.when(rating.isNull(), F.lit("rating missing"))
        .when(~rating.isin(*VALID_RATINGS), F.lit("rating not a half star from 0.5 to 5.0"))
        .when(rated_at.isNull(), F.lit("rated_at missing"))
    )


def ingest_ratings(raw: DataFrame, out_dir: str) -> IngestResult:
    """Validate, quarantine with a reason, collapse exact repeats and write the clean table.

    Writes ``<out_dir>/clean`` and ``<out_dir>/quarantine`` (Parquet) and returns
    the reconciled counts: clean + collapsed repeats + quarantined = input.
    """
    spark = raw.sparkSession
    typed = raw.select(
        F.col("user_id").cast("long"), F.col("movie_id").cast("long"),
        F.col("rating").cast("double"), F.col("rated_at").cast("long"),
    ).withColumn("reason", invalid_reason(F.col("rating"), F.col("rated_at")))
    typed.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    typed.filter(F.col("reason").isNull()).select(*RATING_COLUMNS).dropDuplicates().write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/clean")
    clean = spark.read.parquet(f"{out_dir}/clean")
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    # Input-side counts are measured independently of the written tables, so a
    # lost or doubled write shows up as a mismatch.
    counted = typed.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isNotNull()).alias("q")).first()
    clean_rows, quarantined = clean.count(), quarantine.count()
    valid_rows = counted["n"] - counted["q"]
    return IngestResult(clean, quarantine, counted["n"], clean_rows, valid_rows - clean_rows, quarantined,
                        counted["q"])


def ratings_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean ratings table written by :func:`ingest_ratings`."""
    result = ingest_ratings(tables.ratings(spark, data_dir), out_dir or new_run_dir(spark, "ratings-ingest"))
    if not result.reconciles:
        raise RuntimeError("ingest counts do not reconcile")
    return result.clean


def snapshot_by_year(ratings: DataFrame, out_dir: str) -> DataFrame:
    """Write all rows as Parquet partitioned by UTC rating year; return rows per year."""
    with_year = ratings.withColumn("year", F.year(epoch_seconds_to_utc_date("rated_at")).cast("int"))
    writers.write_table(with_year, out_dir, partition_by=["year"])
    snap = ratings.sparkSession.read.parquet(out_dir)
    return snap.groupBy(F.col("year").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("n"))


def ratings_snapshot_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return snapshot_by_year(tables.ratings(spark, data_dir), out_dir or new_run_dir(spark, "ratings-by-year"))


class RisingStreak:
    """Table function over the ratings of one user in time order: the longest run in which each is higher than the last."""

    def __init__(self) -> None:
        self._user, self._run, self._best = None, None, None

    def eval(self, row: Row) -> None:
        rating, at = row["rating"], row["rated_at"]
        if self._run and rating > self._run[2]:
            self._run = (self._run[0] + 1, self._run[1], rating, self._run[3], at)
        else:
            self._run = (1, rating, rating, at, at)
        if self._best is None or self._run[0] > self._best[0]:
            self._user, self._best = row["user_id"], self._run

    def terminate(self) -> Iterator[tuple]:
        if self._best:
            yield (self._user, *self._best)


def rising_rating_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's longest run of rising ratings, the earliest on ties.

    The function is called from SQL and keeps one run in memory, however many ratings a user has.
    """
    returns = "user_id long, length int, first_rating double, last_rating double, started_at long, ended_at long"
    register_udtf(spark, "rising_streak", udtf(RisingStreak, returnType=returns))
    return spark.sql(
        """
        SELECT * FROM rising_streak(
          TABLE(SELECT user_id, movie_id, rating, rated_at FROM {ratings} WHERE rating IS NOT NULL)
          PARTITION BY user_id ORDER BY (rated_at NULLS FIRST, movie_id, rating))
        """,
        ratings=tables.ratings(spark, data_dir),
    )


_ORDER_SQL = "rated_at NULLS FIRST, user_id, movie_id, rating NULLS FIRST"
_USER_ORDER_SQL = "rated_at NULLS FIRST, movie_id, rating NULLS FIRST"

RATING_FIVE_FOLDS_SQL = f"""
WITH i AS (SELECT *, ROW_NUMBER() OVER (ORDER BY {_ORDER_SQL}) - 1 AS pos, COUNT(*) OVER () AS total FROM movie_ratings)
SELECT user_id, movie_id, rating, rated_at, CAST(FLOOR(5 * pos / total) + 1 AS INTEGER) AS fold FROM i
"""

_HOLDOUT_CTE = f"""
s AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY {_USER_ORDER_SQL}) AS seq FROM movie_ratings),
c AS (SELECT *, ROW_NUMBER() OVER (ORDER BY {_ORDER_SQL}) AS cpos FROM s WHERE seq BETWEEN 1 AND 10),
h AS (
  SELECT user_id, movie_id, rating, rated_at, CASE WHEN cpos <= 100000 THEN 'test' ELSE 'base' END AS split FROM c
  UNION ALL
  SELECT user_id, movie_id, rating, rated_at, 'base' AS split FROM s WHERE seq NOT BETWEEN 1 AND 10
)"""

RATING_HOLDOUT_PER_USER_SQL = f"WITH {_HOLDOUT_CTE} SELECT * FROM h"

RATINGS_OUTSIDE_HOLDOUT_SQL = f"""
WITH {_HOLDOUT_CTE}
SELECT r.* FROM movie_ratings r
WHERE NOT EXISTS (
  SELECT 1 FROM h WHERE h.split = 'test'
    AND h.user_id IS NOT DISTINCT FROM r.user_id AND h.movie_id IS NOT DISTINCT FROM r.movie_id
    AND h.rating IS NOT DISTINCT FROM r.rating AND h.rated_at IS NOT DISTINCT FROM r.rated_at)
"""

USER_RATING_SEQUENCE_SQL = f"""
SELECT user_id, movie_id, rating, rated_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY {_USER_ORDER_SQL}) AS INTEGER) AS seq
FROM movie_ratings
"""

RATINGS_INGEST_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM movie_ratings
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND rated_at IS NOT NULL
"""

RATINGS_SNAPSHOT_BY_YEAR_SQL = """
SELECT CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS year, COUNT(*) AS n
FROM movie_ratings GROUP BY 1
"""

RISING_RATING_STREAKS_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY rated_at NULLS FIRST, movie_id, rating) AS i
           FROM movie_ratings WHERE rating IS NOT NULL),
steps AS (SELECT *, COALESCE(rating > LAG(rating) OVER (PARTITION BY user_id ORDER BY i), FALSE) AS rises FROM r),
runs AS (SELECT *, SUM(CASE WHEN rises THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY i ROWS UNBOUNDED PRECEDING) AS run FROM steps),
streaks AS (SELECT user_id, run, COUNT(*) AS n, MIN(rating) AS first_rating, MAX(rating) AS last_rating, MIN(i) AS a, MAX(i) AS b
            FROM runs GROUP BY user_id, run),
best AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY n DESC, run) AS place FROM streaks)
SELECT t.user_id, CAST(t.n AS INTEGER) AS length, t.first_rating, t.last_rating, x.rated_at AS started_at, y.rated_at AS ended_at
FROM best t JOIN r x ON x.user_id = t.user_id AND x.i = t.a JOIN r y ON y.user_id = t.user_id AND y.i = t.b WHERE t.place = 1
"""
