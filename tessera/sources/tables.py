"""Readers for the Parquet tables the jobs consume.

Each reader selects only the columns a job declares, so Parquet column pruning
reaches the scan.  Table names are the file stems inside a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.runtime import table_path


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings", "user_id", "movie_id", "rating", "rated_at")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def hero_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hero_lines", "value")


def hero_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hero_names", "hero_id", "name")


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines", "file_name", "line_no", "value")


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines", "file_name", "line_no", "value")


def friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friends", "user_id", "name", "age", "friends")


def shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders", "customer_id", "item_id", "amount")


def station_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_obs")


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets", "tweet_id", "author", "created_at", "text")


def houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "houses")


def xy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "xy_points", "point_id", "label", "feature")
