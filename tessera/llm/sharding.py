"""Deal documents into shards that all match the mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.indexing import with_index, with_index_and_count


def interleaved_shards(docs: DataFrame, shards: int, *, stratum: str = "source", order: tuple[Column, ...], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, .. in the shard) to every row.

    Rows of each stratum are shuffled by a seeded hash of ``order`` and ranked.  All rows
    are then sorted by ``(rank + 1/2) / rows of the stratum``, which spreads every stratum
    evenly, and cut into shards whose sizes differ by one at most.

    ``order`` should tell rows apart; equal rows take adjacent ranks, in any order.  NULL
    strata form a stratum of their own.  Ranks come from range-partitioned, numbered
    rows, so a stratum of any size is spread over many tasks.  Pass narrow rows: they
    are shuffled twice.  No rows give no rows.  Columns named ``shard`` or ``slot`` are
    replaced; all others are kept, whatever their names.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    ties = [f"tie{i}" for i in range(len(order))]
    shuffled = docs.select(
        F.struct(F.lit(0).alias("shard"), *kept).alias("row"), F.col(stratum).alias("stratum"), F.xxhash64(F.lit(seed), *order).alias("draw"),
        *[c.alias(tie) for c, tie in zip(order, ties, strict=True)],
    )
    numbered = with_index(shuffled, ["stratum", "draw", *ties], "at").drop(*ties)
    strata = numbered.groupBy(F.col("stratum").alias("own")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    ranked = numbered.join(F.broadcast(strata) if strata.count() <= 100_000 else strata, F.col("stratum").eqNullSafe(F.col("own")))
    fraction = (F.col("at") - F.col("first") + 0.5) / F.col("rows")
    dealt, total = with_index_and_count(ranked.select("row", "draw", "at", fraction.alias("fraction")), ["fraction", "draw", "at"], "place")
    placed = dealt.withColumn("shard", F.expr(f"cast(place * {shards} div {max(total, 1)} as int)"))
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.select(*[F.col("row")[c].alias(c) for c in kept], "shard", (F.col("place") - first).alias("slot"))
