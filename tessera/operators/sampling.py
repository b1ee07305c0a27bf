"""Samples, cross-validation folds and per-key holdout splits."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.indexing import with_index, with_index_and_count
from tessera.runtime import checkpoint_root


#: Copies of one row that a task numbers at once.
COPIES_AT_ONCE = 100_000


#: Where a row of a table read from Parquet files lies; tells all rows apart.
FILE_POSITION = ("_metadata.file_name", "_metadata.row_index")


def _drawn(df: DataFrame, seed: int, by: Sequence[str]) -> DataFrame:
    """``df`` with a number ``_tessera_r`` in [0, 1) that depends on the seed and the row alone.

    With columns ``by`` that tell all rows apart, it is a hash of them, and no row moves.
    Otherwise the row itself is hashed.
    Equal rows are counted and numbered, so that each gets a number of its own; the
    copies of a very frequent row are numbered by many tasks.  How the input is split
    into tasks makes no difference.
    """
    if by:
        return df.select(*df.columns, (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by), 11) * 2.0**-53).alias("_tessera_r"))
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_tessera_n"))
    first, n, step = F.col("_tessera_first"), F.col("_tessera_n"), F.lit(COPIES_AT_ONCE).cast("long")
    few = copies.filter(n <= step).withColumn("_tessera_first", F.lit(1).cast("long"))
    many = copies.filter(n > step).withColumn("_tessera_first", F.explode(F.sequence(F.lit(1).cast("long"), n, step)))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a given number, as such small rows would be merged
    parts = few.unionByName(many.repartition(tasks, "_tessera_first", *df.columns))
    numbered = parts.withColumn("_tessera_copy", F.explode(F.sequence(first, F.least(n, first + step - 1))))
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_tessera_copy", *df.columns), 11)
    return numbered.select(*df.columns, (bits * 2.0**-53).alias("_tessera_r"))


def _poisson_bounds(mean: float) -> list[float]:
    """Chances of at most 0, 1, 2, ... events, as far as a draw of 53 bits tells them from 1."""
    bounds, total, k = [], 0.0, 0
    while True:
        chance = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        if k > mean and chance < 2.0**-54:
            return bounds
        total += chance
        bounds.append(total)
        k += 1


def sample(df: DataFrame, fraction: float, seed: int, *, replace: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Each row kept independently with probability ``fraction``; the same seed gives the same rows.

    With ``replace``, each row comes a Poisson-distributed number of times, ``fraction``
    on average, which may exceed 1.  Columns ``by`` that tell all rows apart, such as
    ``FILE_POSITION``, save a shuffle of the whole table.
    """
    drawn = _drawn(df, seed, by)
    if not replace or fraction <= 0:
        return drawn.filter(F.col("_tessera_r") < fraction).drop("_tessera_r")
    bounds = F.array(*map(F.lit, _poisson_bounds(fraction)))
    times = F.size(F.filter(bounds, lambda bound: bound <= F.col("_tessera_r")))
    return drawn.withColumn("_tessera_r", F.explode(F.array_repeat(F.lit(0), times))).drop("_tessera_r")


def sample_n(df: DataFrame, n: int, seed: int, *, by: Sequence[str] = ()) -> DataFrame:
    """Exactly ``min(n, rows)`` rows uniformly without replacement; the same seed gives the same rows.

    The rows with the ``n`` smallest draws win.  They are numbered in the order of their
    draws, over many tasks; draws too large to be among them are left out before.
    For ``by`` see :func:`sample`.
    """
    total = df.count()
    if n <= 0 or total == 0:
        return df.limit(0)
    drawn, order = _drawn(df, seed, by), ["_tessera_r", *df.columns]
    likely = drawn.filter(F.col("_tessera_r") < (n + 8 * n**0.5 + 30) / total)
    indexed, found = with_index_and_count(likely, order, "_tessera_i")
    if found < min(n, total):
        indexed = with_index(drawn, order, "_tessera_i")
    return indexed.filter(F.col("_tessera_i") < n).drop("_tessera_i", "_tessera_r")


def sample_n_with_replacement(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` rows drawn uniformly with replacement.

    Rows are numbered once (range-partitioned, see ``with_index``); ``n`` random
    positions are drawn on the executors and joined back, so a row drawn k times
    appears k times.
    """
    indexed, total = with_index_and_count(df, [F.monotonically_increasing_id()], "_tessera_pos")
    if total == 0 or n <= 0:
        return df.limit(0)
    draws = df.sparkSession.range(0, n).select(
        F.floor(F.rand(seed) * F.lit(total)).cast("long").alias("_tessera_pos")
    )
    return draws.join(indexed, "_tessera_pos").drop("_tessera_pos")


def split(df: DataFrame, weights: Sequence[float] = (0.5, 0.5), *, seed: int = 0,
          key: Column | None = None) -> list[DataFrame]:
    """Random disjoint splits.  With ``key``, rows go by a hash of the key, which does not
    depend on partitioning; without it Spark's seeded ``randomSplit`` is used."""
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    u = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0))
    out, lo = [], 0.0
    for w in weights:
        hi = lo + w / total
        out.append(df.filter((u >= lo) & (u < hi) if hi < 1.0 else (u >= lo)))
        lo = hi
    return out


def k_fold(df: DataFrame, order: Sequence[Column | str], k: int = 5, name: str = "fold") -> DataFrame:
    """Fold ``floor(k * i / N) + 1`` for the row at 0-based position i of ``order``:
    contiguous blocks whose sizes differ by at most one."""
    indexed, total = with_index_and_count(df, order, "_tessera_i")
    fold = (F.floor(F.col("_tessera_i") * F.lit(k) / F.lit(max(total, 1))) + 1).cast("int")
    return indexed.withColumn(name, fold).drop("_tessera_i")


def holdout_rows(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    global_order: Sequence[Column | str],
    *,
    start: int = 1,
    stop: int = 10,
    max_test: int = 0,
) -> DataFrame:
    """Each key's rows numbered ``start..stop`` (in ``order``), of these the first ``max_test``
    in ``global_order`` (all if ``max_test <= 0``).

    Every task keeps only the first ``stop`` rows of a key before the shuffle, so a
    large key costs no more than a small one.  The rows are checkpointed: ties are
    settled once.
    """
    checkpoint_root(df.sparkSession)
    number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    numbered = df.withColumn("_tessera_seq", number).filter(F.col("_tessera_seq") <= stop)
    candidates = numbered.filter(F.col("_tessera_seq") >= start).drop("_tessera_seq")
    if max_test <= 0:
        return candidates.checkpoint()
    return with_index(candidates, global_order, "_tessera_c").filter(F.col("_tessera_c") < max_test).drop("_tessera_c")


def mark_holdout(df: DataFrame, test: DataFrame, name: str = "split") -> DataFrame:
    """All rows of ``df``, marked 'test' if they are among ``test`` (see ``holdout_rows``), else 'base'.

    Of repeated rows, as many are marked as ``test`` holds.
    """
    return test.withColumn(name, F.lit("test")).unionByName(df.exceptAll(test).withColumn(name, F.lit("base")))
