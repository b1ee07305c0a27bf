"""Keyed summaries, extremes and whole-table statistics.

Every aggregation here is a single ``groupBy().agg()`` so Spark plans a
partial (map-side) and a final aggregate: a key holding a large share of the
rows is pre-combined in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import MONEY, mean_half_up


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_totals(df: DataFrame, key: str, amount: str, n: int = 10) -> DataFrame:
    """Exact sum of ``amount`` per key (NULL amounts ignored); the ``n`` largest, key breaking ties."""
    totals = (
        df.filter(F.col(amount).isNotNull())
        .groupBy(key)
        .agg(F.sum(F.col(amount).cast(MONEY)).cast(MONEY).alias("total_amount"))
    )
    return totals.orderBy(F.desc("total_amount"), F.asc(key)).limit(n)


def spend_summary(df: DataFrame, key: str, amount: str) -> DataFrame:
    """Exact total, row count and half-up average per key, largest total first."""
    cents = F.col(amount).cast(MONEY)
    summary = (
        df.filter(F.col(amount).isNotNull())
        .groupBy(key)
        .agg(F.sum(cents).cast(MONEY).alias("total_amount"), F.count(F.lit(1)).alias("order_count"))
    )
    return summary.select(
        key,
        "total_amount",
        "order_count",
        F.round(F.col("total_amount") / F.col("order_count"), 2).cast(MONEY).alias("avg_order_amount"),
    ).orderBy(F.desc("total_amount"), F.asc(key))


def mean_by(df: DataFrame, key: str, value: str, out: str, where: Column | None = None) -> DataFrame:
    """Exact mean of an integer column per key, rounded half up to two decimals, sorted by key."""
    rows = df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
    if where is not None:
        rows = rows.filter(where)
    sums = rows.groupBy(key).agg(F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n"))
    return sums.select(key, mean_half_up(F.col("_s"), F.col("_n")).alias(out)).orderBy(key)


def value_counts(df: DataFrame, col: str, out: str = "n", *, drop_null: bool = False) -> DataFrame:
    """Rows per distinct value (NULL is its own group unless dropped), sorted by value."""
    rows = df.filter(F.col(col).isNotNull()) if drop_null else df
    return rows.groupBy(col).agg(F.count(F.lit(1)).alias(out)).orderBy(F.asc_nulls_first(col))


def distinct_count_by(df: DataFrame, key: str, col: str, out: str, *, sketch_lg_k: int | None = None) -> DataFrame:
    """Distinct values of ``col`` per key; an HLL sketch estimate when ``sketch_lg_k`` is given.

    The sketch (Apache DataSketches HLL, ``2^lg_k`` registers) keeps small
    groups as compact coupon lists, which count exactly and weigh a few bytes
    per value, and switches a group to fixed-size registers only once it grows;
    so many small groups stay cheap to shuffle, and a huge group costs a few
    kilobytes per task.  Relative error for large groups is about
    ``1.04 / sqrt(2^lg_k)``.
    """
    if sketch_lg_k is None:
        return df.groupBy(key).agg(F.count_distinct(col).alias(out))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(col, sketch_lg_k))
    return df.groupBy(key).agg(estimate.alias(out))


def _packed(value: Column, date_int: Column) -> Column:
    """Order-preserving long of (value, yyyyMMdd date) so min/max stay hash aggregates."""
    return value.cast("long") * F.lit(100_000_000) + date_int.cast("long")


def _unpack(packed: Column) -> tuple[Column, Column]:
    date_int = F.pmod(packed, F.lit(100_000_000))
    value = F.call_function("div", packed - date_int, F.lit(100_000_000)).cast("int")
    return value, F.to_date(date_int.cast("string"), "yyyyMMdd")


def extremes(
    df: DataFrame,
    key: str,
    value: str,
    date: str,
    measure: str,
    min_measure: str | None = "TMIN",
    max_measure: str | None = "TMAX",
) -> DataFrame:
    """Per key: smallest ``min_measure`` value with its date (earliest on ties) and largest
    ``max_measure`` value with its date (latest on ties), in one pass.

    ``date`` must be a DATE column; NULL values and dates are ignored.  Value and
    date are packed into one long so both extremes are plain hash aggregates.
    """
    date_int = F.date_format(F.col(date), "yyyyMMdd").cast("long")
    packed = _packed(F.col(value), date_int)
    valid = F.col(value).isNotNull() & F.col(date).isNotNull()
    aggs, cols = [], [key]
    if min_measure is not None:
        aggs.append(F.min(F.when(valid & (F.col(measure) == min_measure), packed)).alias("_min"))
        v, d = _unpack(F.col("_min"))
        cols += [v.alias("min_value"), d.alias("min_date")]
    if max_measure is not None:
        aggs.append(F.max(F.when(valid & (F.col(measure) == max_measure), packed)).alias("_max"))
        v, d = _unpack(F.col("_max"))
        cols += [v.alias("max_value"), d.alias("max_date")]
    return df.groupBy(key).agg(*aggs).select(*cols)


def stats(df: DataFrame, col: str) -> DataFrame:
    """Count, exact decimal sum, extremes, mean and population variance / deviation."""
    v = F.col(col)
    rows = df.filter(v.isNotNull())
    out = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(v.cast(MONEY)).cast(MONEY).alias("total"),
        F.min(v).cast("double").alias("min_amount"),
        F.max(v).cast("double").alias("max_amount"),
        F.var_pop(v).alias("variance"),
    )
    return out.select(
        "n",
        "total",
        "min_amount",
        "max_amount",
        (F.col("total").cast("double") / F.col("n")).alias("mean"),
        "variance",
        F.sqrt("variance").alias("stddev"),
    )


def histogram(df: DataFrame, col: str, buckets: int = 10) -> DataFrame:
    """Equal-width histogram with ``buckets`` buckets between the column's extremes.

    The extremes come from one tiny aggregate; every row then gets its bucket by
    arithmetic and the counts are joined to the fixed list of buckets so empty
    buckets appear with 0.  The last bucket includes the maximum.
    """
    v = F.col(col).cast("double")
    rows = df.filter(F.col(col).isNotNull()).select(v.alias("_v"))
    spark = df.sparkSession
    bounds = rows.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "bucket int, lower double, upper double, n bigint")
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    n_buckets = 1 if lo == hi else buckets
    width = (hi - lo) / n_buckets
    if lo == hi:
        bucket = F.lit(1)
    else:
        bucket = F.least(F.floor((F.col("_v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(n_buckets))
    counts = rows.groupBy(bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    edges = spark.range(1, n_buckets + 1).select(F.col("id").cast("int").alias("bucket"))
    lower = F.lit(lo) + (F.col("bucket") - 1) * F.lit(width)
    upper = F.when(F.col("bucket") == n_buckets, F.lit(hi)).otherwise(F.lit(lo) + F.col("bucket") * F.lit(width))
    return (
        edges.join(F.broadcast(counts), "bucket", "left")
        .select(
            "bucket",
            lower.cast("double").alias("lower"),
            upper.cast("double").alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
        .orderBy("bucket")
    )


def histogram_edges(df: DataFrame, col: str, edges: list[float]) -> DataFrame:
    """Counts in given buckets ``[edges[i], edges[i+1])``; the last bucket includes its
    upper edge and values outside all buckets are left out."""
    if len(edges) < 2 or sorted(edges) != list(edges):
        raise ValueError("edges must be ascending with at least two values")
    v = F.col(col).cast("double")
    last = len(edges) - 1
    bucket = F.lit(None).cast("int")
    for i in range(last, 0, -1):
        lo, hi = float(edges[i - 1]), float(edges[i])
        inside = (v >= lo) & ((v <= hi) if i == last else (v < hi))
        bucket = F.when(inside, F.lit(i)).otherwise(bucket)
    spark = df.sparkSession
    counts = df.select(bucket.alias("bucket")).filter(F.col("bucket").isNotNull()).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n")
    )
    table = spark.createDataFrame(
        [(i, float(edges[i - 1]), float(edges[i])) for i in range(1, last + 1)], "bucket int, lower double, upper double"
    )
    return table.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    ).orderBy("bucket")


def collect_by(df: DataFrame, key: str, value: str, out: str, *, keep_nulls: bool = False) -> DataFrame:
    """All values per key as one ascending array (repeats kept).

    ``collect_list`` skips NULLs; with ``keep_nulls`` each value is wrapped in a
    struct so NULLs survive, and they sort first.
    """
    if not keep_nulls:
        return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(out))
    wrapped = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"))))
    return df.groupBy(key).agg(F.transform(wrapped, lambda s: s["v"]).alias(out))


def as_map(df: DataFrame, key: str, value: str, out: str = "counts") -> DataFrame:
    """A small two-column table as one row holding a map (keys must be unique and few)."""
    return df.agg(F.map_from_entries(F.collect_list(F.struct(key, value))).alias(out))


def reduce_by(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Keyed reduction with partial and final aggregation."""
    return df.groupBy(*keys).agg(*aggs)


def count_rows(df: DataFrame) -> DataFrame:
    """Row count as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias("n"))
