"""Global and per-key row numbering without funnelling rows through one task.

A window without ``partitionBy`` sends every row to a single task, and a
per-key window sends a hot key's rows to one task.  Instead the rows are
range-partitioned on the ordering (a hot key is split across partitions),
materialised once so partition boundaries are fixed, and numbered as
``partition offset + position within partition``.  The offsets table has one
row per partition, so its size is bounded by the partition count and it is
safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id = partition id << 33 | position in partition


def _order_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_index_and_count(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "index",
    *,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add a consecutive 0-based ``name`` following ``order`` and return the row count.

    The range-partitioned, sorted rows are checkpointed, which cuts lineage and
    pins the partition boundaries and row order.  Row counts per partition (one
    small row each, so bounded by the partition count) come to the driver and
    become the offsets table that is broadcast back.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_cols(order)
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_tessera_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_tessera_mid"), _POS_BITS)
    pos = F.col("_tessera_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    counts = sorted(
        (r[0], r[1]) for r in ranged.groupBy(pid.alias("p")).agg(F.count(F.lit(1))).collect()
    )
    offsets, running = [], 0
    for p, c in counts:
        offsets.append((p, running))
        running += c
    table = spark.createDataFrame(offsets or [(0, 0)], "_tessera_pid long, _tessera_offset long")
    numbered = ranged.withColumn("_tessera_pid", pid).join(F.broadcast(table), "_tessera_pid")
    out = numbered.withColumn(name, (F.col("_tessera_offset") + pos).cast("long")).drop(
        "_tessera_pid", "_tessera_offset", "_tessera_mid"
    )
    return out, running


def with_index(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "index",
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Add a consecutive 0-based ``name`` following ``order`` (ties in any order)."""
    return with_index_and_count(df, order, name, partitions=partitions)[0]


def number_within(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    name: str = "seq",
) -> DataFrame:
    """1-based running number per ``key`` following ``order``, safe for very large keys.

    Rows get a global index over ``(key, *order)``; a key's number is its
    global index minus the key's first index plus one.  The per-key minimum is
    a partial aggregate, and the join back is skew-handled by adaptive
    execution.
    """
    indexed = with_index(df, [F.col(key), *_order_cols(order)], "_tessera_gix")
    first = indexed.groupBy(F.col(key).alias("_tessera_key")).agg(F.min("_tessera_gix").alias("_tessera_first"))
    # Null-safe: rows whose key is NULL form one group and are kept.
    return (
        indexed.join(first, indexed[key].eqNullSafe(first["_tessera_key"]))
        .withColumn(name, (F.col("_tessera_gix") - F.col("_tessera_first") + 1).cast("int"))
        .drop("_tessera_gix", "_tessera_first", "_tessera_key")
    )


def with_unique_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Unique, non-consecutive 64-bit ids (no shuffle)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def zip_rows(left: DataFrame, right: DataFrame, order_left: Sequence[Column | str],
             order_right: Sequence[Column | str], name: str | None = None) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` by their orders.

    Rows of the longer side without a counterpart are left out.  With ``name``, the
    0-based i becomes a column.
    """
    li = with_index(left, order_left, "_tessera_zip")
    ri = with_index(right, order_right, "_tessera_zip")
    pairs = li.join(ri, "_tessera_zip")
    return pairs.withColumnRenamed("_tessera_zip", name) if name else pairs.drop("_tessera_zip")


def latest_before(df: DataFrame, key: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the latest ``value`` that isn't NULL among the earlier rows of the same ``key``.

    ``order`` tells the rows of a key apart; keys must not be NULL.  Safe for very large
    keys: rows are range-partitioned on ``(key, *order)`` and checkpointed, each part is
    searched on its own, and only the keys that a border cuts, at most one for each part,
    carry a value over to the next parts.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    part = "_tessera_part"
    ranged = df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), key, *order).withColumn(part, F.spark_partition_id()).checkpoint()
    before = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy(part, key).orderBy(*order).rowsBetween(*before)
    found = ranged.withColumn("_tessera_found", F.last(value, ignorenulls=True).over(inside))

    borders = ranged.groupBy(part).agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
    cut = borders.select(F.explode(F.array_distinct(F.array("_low", "_high"))).alias(key)).groupBy(key).count().filter("count > 1").select(key)
    known = F.when(F.col(value).isNotNull(), F.struct(*order))
    lasts = ranged.join(F.broadcast(cut), key).groupBy(key, part).agg(F.max_by(value, known).alias("_last"))
    across = Window.partitionBy(key).orderBy(part).rowsBetween(*before)
    carried = lasts.select(key, part, F.last("_last", ignorenulls=True).over(across).alias("_tessera_carried"))
    return (
        found.join(F.broadcast(carried), [key, part], "left")
        .withColumn(name, F.coalesce("_tessera_found", "_tessera_carried"))
        .drop(part, "_tessera_found", "_tessera_carried")
    )
