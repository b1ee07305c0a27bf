"""Joins, set operations and top-k with a deterministic tie-break.

Spark picks broadcast or sort-merge joins from table statistics and its
``autoBroadcastJoinThreshold`` size check; explicit broadcasts here are only
used for sides whose size is bounded by construction (a top-k result, a
parameter list).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], tie_break: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` then ``tie_break`` ascending (a ``TakeOrderedAndProject``)."""
    return df.orderBy(*order, *[F.asc(c) for c in tie_break]).limit(k)


def attach_names(df: DataFrame, names: DataFrame, key: str, *, default: dict[str, object] | None = None) -> DataFrame:
    """Left equi-join of a lookup table (every ``df`` row kept, lookup columns NULL on a miss).

    ``default`` maps lookup columns to the value used when a key has no match.
    """
    joined = df.join(names, key, "left")
    for column, value in (default or {}).items():
        joined = joined.withColumn(column, F.coalesce(F.col(column), F.lit(value)))
    return joined


def keep_right(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Right outer equi-join: every right row, with left columns where a key matches."""
    return left.join(right, list(keys), "right")


def null_safe_anti_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left rows with no right row equal on all ``cols`` (NULL equals NULL); duplicates stay."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols]).dropDuplicates()
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols])
    return left.join(r, cond, "left_anti")


def subtract_keep_duplicates(left: DataFrame, right: DataFrame) -> DataFrame:
    """RDD-style ``subtract``: left rows absent from right, surviving duplicates kept."""
    return null_safe_anti_join(left, right, left.columns)


def intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present on both sides."""
    return left.intersect(right)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenation by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_out: str, right_out: str) -> DataFrame:
    """Per key, both sides' values as ascending arrays; an empty array where a side lacks the key.

    Each side is aggregated before the full outer join, so the join sees one
    row per key and side.
    """
    lg = left.groupBy(key).agg(F.sort_array(F.collect_list(left_value)).alias(left_out))
    rg = right.groupBy(F.col(key).alias("_tessera_key")).agg(F.sort_array(F.collect_list(right_value)).alias(right_out))
    # Null-safe: a NULL key is one group on each side, as in pair-RDD cogroup.
    joined = lg.join(rg, lg[key].eqNullSafe(rg["_tessera_key"]), "full")
    return joined.select(
        F.coalesce(lg[key], rg["_tessera_key"]).alias(key),
        F.coalesce(left_out, F.array().cast(lg.schema[left_out].dataType)).alias(left_out),
        F.coalesce(right_out, F.array().cast(rg.schema[right_out].dataType)).alias(right_out),
    )


def lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose key equals ``value`` (none when it is absent)."""
    return df.filter(F.col(key) == F.lit(value))
