"""Approximate nearest neighbours by p-stable hashing with several probes per table.

Each table cuts space into cells by a few random projections.  A query visits its own
cell and the cells around it, those first whose borders lie nearest to it, and all
candidates met are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import checkpoint_root

#: Vectors, and queries, that one task compares at a time.
BLOCK = 4_000
#: Distances that one task keeps in memory at a time.
DISTANCES = 500_000


@dataclass(frozen=True)
class Tables:
    """``width`` is in units of the vectors' root mean square length."""

    tables: int = 6
    projections: int = 4
    width: float = 1.2
    probes: int = 40

    def project(self, table: int, vectors: np.ndarray, scale: float) -> np.ndarray:
        random = np.random.default_rng(table)
        lines = random.standard_normal((self.projections, vectors.shape[1]))
        return vectors @ lines.T / (self.width * scale) + random.random(self.projections)

    def cells(self, table: int, vectors: np.ndarray, scale: float) -> np.ndarray:
        return _code(np.floor(self.project(table, vectors, scale)).astype(np.int64))

    def probe(self, table: int, vectors: np.ndarray, scale: float) -> np.ndarray:
        """Codes of the cells to visit, one row per query, likeliest first."""
        at = self.project(table, vectors, scale)
        home = np.floor(at).astype(np.int64)
        inside = at - home
        steps = np.array(list(product((0, -1, 1), repeat=self.projections)))
        gaps = np.stack((inside, np.zeros_like(inside), 1 - inside)) ** 2  # for steps -1, 0 and 1
        cost = sum(gaps[steps[:, i] + 1, :, i] for i in range(self.projections))
        best = np.argsort(cost, axis=0, kind="stable")[: self.probes].T
        return _code(home[:, None, :] + steps[best])


def _code(cells: np.ndarray) -> np.ndarray:
    code = np.zeros(cells.shape[:-1], dtype=np.int64)
    for i in range(cells.shape[-1]):
        code = code * 1_000_003 + cells[..., i]
    return code


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Neither NULL nor empty nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _compare(k: int, left: pa.Table, right: pa.Table) -> pa.Table:
    """The ``k`` nearest of the vectors ``right`` for each query of ``left``, ties included."""
    found: list[tuple[int, list[int], float]] = []
    if left.num_rows and right.num_rows:
        names, sought = left.column("query").to_pylist(), _matrix(left.column("sought"))
        vectors, ids = _matrix(right.column("vector")), right.column("ids").to_pylist()
        squares, last = (vectors**2).sum(axis=1), min(k, len(vectors)) - 1
        few = max(1, DISTANCES // len(vectors))
        for at in range(0, len(names), few):
            queries = sought[at : at + few]
            near = queries @ (-2 * vectors.T)
            near += squares
            near += (queries**2).sum(axis=1)[:, None]
            slack = 1e-9 * (max(near.max(), -near.min()) + 1)
            kth = np.partition(near, last, axis=1)[:, last]
            for q, name in enumerate(names[at : at + few]):
                own = np.flatnonzero(near[q] <= kth[q] + slack)
                exact = np.sqrt(((vectors[own] - queries[q]) ** 2).sum(axis=1))
                found += sorted(((name, ids[i], float(d)) for i, d in zip(own, exact, strict=True)), key=lambda x: (x[2], x[1][0]))[:k]
    query, lists, scores = zip(*found, strict=True) if found else ((), (), ())
    return pa.table({"query": pa.array(query, pa.int64()), "ids": pa.array(lists, pa.list_(pa.int64())), "score": pa.array(scores, pa.float64())})


def _search(index: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Compare queries and vectors of the same cell; full cells are split into blocks on both sides."""
    cell = ["table", "cell"]
    blocks = (
        index.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("v_blocks"))
        .join(probes.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("q_blocks")), cell)
    )
    vectors = (
        index.join(blocks, cell).withColumn("v_block", F.pmod(F.xxhash64("vector"), "v_blocks"))
        .withColumn("q_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("q_blocks") - 1)))
    )
    queries = (
        probes.join(blocks, cell).withColumn("q_block", F.pmod(F.xxhash64("vector"), "q_blocks"))
        .withColumn("v_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("v_blocks") - 1)))
    )
    key = [*cell, "v_block", "q_block"]
    left = queries.select(*key, "query", F.col("vector").alias("sought")).groupBy(*key)
    right = vectors.select(*key, "ids", "vector").groupBy(*key)
    return left.cogroup(right).applyInArrow(lambda a, b: _compare(k, a, b), "query long, ids array<bigint>, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, *, shape: Tables = Tables()) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the ``k`` nearest other vectors found.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` chooses the queries among
    its rows.  Nearness is the Euclidean distance, ties go to the smaller id.  Vectors
    that are NULL, zero or not finite take no part, nor do those of another length than
    most.  Rows that share a ``vec_id`` count as separate vectors, and what is found for
    them is ranked together.  Equal vectors are searched once: only the ``k + 1`` smallest ids of each can
    be in a result.  Queries whose cells hold too few vectors are compared with all, in
    blocks.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    # Single precision stays so on the way, at half the size; all distances are taken in double precision.
    kind = "array<float>" if vectors.select("embedding").schema[0].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    length = rows.select(F.mode(F.size("vector"))).first()[0] or 0
    rows = rows.filter(F.size("vector") == length)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    total, mean = rows.agg(F.count(F.lit(1)), F.avg(square)).first()
    scale = float(np.sqrt(mean or 1.0))

    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    groups = rows.withColumn("_n", place).filter(F.col("_n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = rows.filter("asks").groupBy("vector").agg(F.min("vec_id").alias("query"))

    def index_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for t in range(shape.tables):
                cells = shape.cells(t, _matrix(batch.column("vector")), scale)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cells), t, np.int32)), pa.array(cells), batch.column("ids"), batch.column("vector")],
                    ["table", "cell", "ids", "vector"])

    def probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for t in range(shape.tables):
                for cells in shape.probe(t, _matrix(batch.column("vector")), scale).T:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(cells), t, np.int32)), pa.array(np.ascontiguousarray(cells)), batch.column("query"), batch.column("vector")],
                        ["table", "cell", "query", "vector"])

    index = groups.select("ids", "vector").mapInArrow(index_cells, f"table int, cell long, ids array<bigint>, vector {kind}")
    probes = asked.select("query", "vector").mapInArrow(probe_cells, f"table int, cell long, query long, vector {kind}")
    nearest = Window.partitionBy("query").orderBy("score", F.col("ids")[0])

    def best(found: DataFrame) -> DataFrame:
        once = found.groupBy("query", "ids").agg(F.min("score").alias("score"))
        return once.withColumn("_n", F.row_number().over(nearest)).filter(F.col("_n") <= k + 1).drop("_n")

    found = best(_search(index, probes, k + 1)).checkpoint()
    enough = found.groupBy("query").agg(F.sum(F.size("ids")).alias("n")).filter(F.col("n") >= min(k + 1, total))
    short = asked.join(enough, "query", "left_anti").checkpoint()
    if not short.isEmpty():
        everywhere = [F.lit(0).alias("table"), F.lit(0).cast("long").alias("cell")]
        rest = best(_search(groups.select(*everywhere, "ids", "vector"), short.select(*everywhere, "query", "vector"), k + 1))
        found = found.join(short, "query", "left_anti").unionByName(rest)

    queries = rows.filter("asks").select("vec_id", "vector").join(asked, "vector").select(F.col("vec_id").alias("query_id"), "query")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        queries.join(found.select("query", "score", F.explode("ids").alias("vec_id")), "query")
        .filter(F.col("vec_id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
