"""Social-network member jobs: friends per age, age counts and member profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.bands import age_group
from tessera.operators import extensions, summaries
from tessera.sources import tables


def friends_mean_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean friend count per age, half up to two decimals, by age."""
    return summaries.mean_by(tables.friends(spark, data_dir), "age", "friends", "avg_friends")


def teen_friends_mean_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`friends_mean_by_age`, for ages 13 to 19 inclusive."""
    return summaries.mean_by(
        tables.friends(spark, data_dir), "age", "friends", "avg_friends", where=F.col("age").between(13, 19)
    )


def friends_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows per age value; NULL ages form one group."""
    return summaries.value_counts(tables.friends(spark, data_dir), "age", "people")


def friend_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row: age in ten years, age group and a one-line description (NULL without an age)."""
    f = tables.friends(spark, data_dir)
    age = F.col("age")
    return f.select(
        "user_id",
        "name",
        "age",
        (age + 10).cast("int").alias("age_in_10_years"),
        age_group(age).alias("age_group"),
        F.concat(F.col("name"), F.lit(" is of age "), age.cast("string")).alias("description"),
    )


def friend_profiles_pandas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member profiles of :func:`friend_profiles`, computed in pandas, batch by batch."""
    return extensions.profiles_with_pandas(tables.friends(spark, data_dir))


def _mean_sql(where: str) -> str:
    return f"""
SELECT age, CAST(((200 * SUM(friends) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DOUBLE) AS avg_friends
FROM friends WHERE age IS NOT NULL AND friends IS NOT NULL {where}
GROUP BY age ORDER BY age
"""


FRIENDS_MEAN_BY_AGE_SQL = _mean_sql("")
TEEN_FRIENDS_MEAN_BY_AGE_SQL = _mean_sql("AND age BETWEEN 13 AND 19")

FRIENDS_COUNT_BY_AGE_SQL = """
SELECT age, COUNT(*) AS people FROM friends GROUP BY age ORDER BY age NULLS FIRST
"""

FRIEND_PROFILES_SQL = """
SELECT user_id, name, age, CAST(age + 10 AS INTEGER) AS age_in_10_years,
       CASE WHEN age IS NULL THEN NULL WHEN age < 30 THEN 'Twenties' WHEN age < 40 THEN 'Thirties'
            WHEN age < 50 THEN 'Forties' ELSE 'Fifties' END AS age_group,
       name || ' is of age ' || CAST(age AS VARCHAR) AS description
FROM friends
"""
