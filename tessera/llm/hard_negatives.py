"""Hard negatives: vectors of another label that lie nearly as close to an anchor as its positives.

Scores are integer inner products.  To avoid most of them, every vector is turned and stored
as the signs of its components, one bit each, with the length of its projection on that
code.  What the code leaves over is turned and coded again, some times, and the length of
the last rest is stored.  An anchor's inner product with the codes comes from counting bits;
by the inequality of Cauchy and Schwarz, the true score differs from it by at most the
anchor's length times that of the rest.  Only vectors whose interval allows them into the
result are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import checkpoint_root, new_run_dir

#: Codes of each vector, and bits of an anchor's components that are compared with them.
CODES = 6
PLANES = 7
#: Most rows, and anchors, that one task compares with each other.
ROWS_AT_ONCE = 30_000
ANCHORS_AT_ONCE = 10_000
#: Pairs whose intervals, and whose scores, are held at once.
PAIRS_AT_ONCE = 400_000
SCORED_AT_ONCE = 50_000
_STORED = "vec_id long, label long, asks boolean, vector binary, codes binary, lengths binary"


@lru_cache(maxsize=4)
def _turns(width: int) -> np.ndarray:
    """Random orthogonal matrices, the same in every task."""
    random = np.random.default_rng(width)
    return np.stack([np.linalg.qr(random.standard_normal((width, width)))[0] for _ in range(CODES)])


def _bits(on: np.ndarray) -> np.ndarray:
    """Booleans along the last axis packed into 64-bit words."""
    packed = np.packbits(on, axis=-1)
    spare = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (on.ndim - 1) + [(0, spare)]).view(np.uint64)


@dataclass
class Coded:
    """Vectors with their codes (rows x codes x words) and lengths: on each code, of the rest, of the whole."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def read(table: pa.Table) -> Coded:
        def matrix(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind).reshape(table.num_rows, -1)

        return Coded(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), matrix("vector", "<i4").astype(np.int64),
                     matrix("codes", "<u8").reshape(table.num_rows, CODES, -1), matrix("lengths", "<f8"))

    def only(self, rows: np.ndarray) -> Coded:
        return Coded(self.ids[rows], self.labels[rows], self.vectors[rows], self.codes[rows], self.lengths[rows])


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and lengths of integer vectors, as in :class:`Coded`."""
    codes, lengths = [], []
    rest = vectors.astype(np.float64)
    whole = np.linalg.norm(rest, axis=1)
    for turn in _turns(vectors.shape[1]):
        rest = rest @ turn
        up = rest > 0
        along = np.abs(rest).mean(axis=1)
        rest = rest - np.where(up, along[:, None], -along[:, None])
        codes.append(_bits(up))
        lengths.append(along)
    return np.stack(codes, axis=1), np.stack([*lengths, np.linalg.norm(rest, axis=1), whole], axis=1)


def intervals(anchors: np.ndarray, rows: Coded) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner product of every anchor with every row, and how far the true one may lie from it."""
    asked = anchors.astype(np.float64)
    length = np.linalg.norm(asked, axis=1)
    estimate = np.zeros((len(asked), len(rows.ids)))
    slack = length[:, None] * (rows.lengths[:, CODES] + 1e-9 * rows.lengths[:, CODES + 1]) + 1e-6
    for k, turn in enumerate(_turns(anchors.shape[1])):
        asked = asked @ turn
        low = asked.min(axis=1, keepdims=True)
        step = np.maximum((asked.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-12)
        whole = np.rint((asked - low) / step).astype(np.int64)
        used, code = low + step * whole, rows.codes[:, k]
        counted = np.zeros(estimate.shape, dtype=np.int32)
        for plane in range(PLANES):
            part = _bits((whole >> plane) & 1 == 1)
            for word in range(code.shape[1]):
                counted += np.bitwise_count(part[:, word, None] & code[:, word]).astype(np.int32) << plane
        ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
        # A code holds 1 where its bit is set, else -1.
        estimate += rows.lengths[:, k] * (2 * (step * counted + low * ones) - used.sum(axis=1, keepdims=True))
        slack += np.abs(asked - used).sum(axis=1, keepdims=True) * rows.lengths[:, k]
    return estimate, slack


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th largest value of each line, or minus infinity if it has fewer."""
    if values.shape[1] < k:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, -k, axis=1)[:, [-k]]


def _scores(anchors: np.ndarray, rows: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    parts = range(0, len(pairs[0]), SCORED_AT_ONCE)
    return np.concatenate([np.zeros(0, dtype=np.int64)] + [
        (anchors[pairs[0][a : a + SCORED_AT_ONCE]] * rows[pairs[1][a : a + SCORED_AT_ONCE]]).sum(axis=1) for a in parts
    ])


def _best(asked: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best entries for each value of ``asked``: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, asked))
    sorted_by = asked[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_by, sorted_by) < k]


def _tiles(count: int, rows: int) -> Iterator[np.ndarray]:
    step = max(1, PAIRS_AT_ONCE // max(1, rows))
    for a in range(0, count, step):
        yield np.arange(a, min(a + step, count))


def nearest_of_label(anchors: Coded, rows: Coded, k: int) -> pa.Table:
    """For each anchor, the ``k`` best other rows of its label: ``anchor_id``, ``positive_id``, ``positive_score``."""
    found: list[tuple[np.ndarray, ...]] = []
    for label in np.intersect1d(anchors.labels, rows.labels):
        own, others = np.flatnonzero(anchors.labels == label), rows.only(np.flatnonzero(rows.labels == label))
        for tile in _tiles(len(own), len(others.ids)):
            asked = own[tile]
            estimate, slack = intervals(anchors.vectors[asked], others)
            estimate[anchors.ids[asked][:, None] == others.ids] = -np.inf
            pairs = np.nonzero((estimate + slack >= _kth(estimate - slack, k)) & (estimate > -np.inf))
            scores = _scores(anchors.vectors[asked], others.vectors, pairs)
            best = _best(pairs[0], others.ids[pairs[1]], scores, k)
            found.append((anchors.ids[asked[pairs[0][best]]], others.ids[pairs[1][best]], scores[best]))
    return _as_table(found, ["anchor_id", "positive_id", "positive_score"])


def _as_table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    none = np.zeros(0, dtype=np.int64)
    return pa.table({name: np.concatenate([none, *(part[i] for part in found)]) for i, name in enumerate(names)})


def negatives_below(anchors: Coded, positives: pa.Table, rows: Coded, k: int, share: tuple[int, int]) -> pa.Table:
    """For each anchor and positive, the ``k`` best rows of another label within ``share`` percent of the positive's score."""
    by_anchor = np.argsort(anchors.ids)
    of = by_anchor[np.searchsorted(anchors.ids, positives.column("anchor_id").to_numpy(), sorter=by_anchor)]
    names, score = positives.column("positive_id").to_numpy(), positives.column("positive_score").to_numpy()
    least, most = -(-score * share[0] // 100), score * share[1] // 100
    order = np.argsort(of, kind="stable")
    found: list[tuple[np.ndarray, ...]] = []
    for tile in _tiles(len(anchors.ids), len(rows.ids)):
        estimate, slack = intervals(anchors.vectors[tile], rows)
        low, high = estimate - slack, estimate + slack
        other = anchors.labels[tile][:, None] != rows.labels
        own = order[np.searchsorted(of, tile[0], sorter=order) : np.searchsorted(of, tile[-1], side="right", sorter=order)]
        own = own[least[own] <= most[own]]
        wanted = np.zeros(estimate.shape, dtype=bool)
        for p in own:
            a = of[p] - tile[0]
            sure = other[a] & (low[a] >= least[p]) & (high[a] <= most[p])
            floor = max(least[p], _kth(low[a][sure][None], k)[0, 0])
            wanted[a] |= other[a] & (high[a] >= floor) & (low[a] <= most[p])
        pairs = np.nonzero(wanted)
        scores = _scores(anchors.vectors[tile], rows.vectors, pairs)
        at = np.searchsorted(pairs[0], np.arange(len(tile) + 1))
        for p in own:
            a = of[p] - tile[0]
            mine = np.arange(at[a], at[a + 1])
            mine = mine[(scores[mine] >= least[p]) & (scores[mine] <= most[p])]
            best = mine[_best(np.zeros(len(mine), dtype=np.int64), rows.ids[pairs[1][mine]], scores[mine], k)]
            same = np.ones(len(best), dtype=np.int64)
            found.append((anchors.ids[tile[a]] * same, names[p] * same, score[p] * same, rows.ids[pairs[1][best]], scores[best]))
    return _as_table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _stored(rows: DataFrame, width: int, scale: int) -> DataFrame:
    """Scaled integer vectors with their codes; those whose scores might not fit 64 bits are left out."""
    limit = min(2**31 - 1, int((2**62 / width) ** 0.5))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            scaled = np.floor(scale * batch.column("vector").flatten().to_numpy().reshape(-1, width))
            small = (np.abs(scaled) <= limit).all(axis=1)
            vectors = scaled[small].astype("<i4")
            codes, lengths = encode(vectors)
            blobs = [pa.array([x.tobytes() for x in part], pa.binary()) for part in (vectors, codes.astype("<u8"), lengths.astype("<f8"))]
            kept = batch.filter(pa.array(small))
            yield pa.RecordBatch.from_arrays([kept.column("vec_id"), kept.column("label"), kept.column("asks"), *blobs], [c.split()[0] for c in _STORED.split(", ")])

    return rows.mapInArrow(store, _STORED)


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, scale: int = 256, positives: int = 5, negatives: int = 10,
                   share: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` chooses the anchors.
    Components are multiplied by ``scale`` and rounded down; a score is the inner product of
    two such vectors, and ties go to the smaller id.  An anchor's positives are the best
    other rows of its label.  Its negatives for a positive are the best rows of other labels
    whose score lies within ``share`` percent of the positive's, both ends included.

    Every anchor is compared with every row, in blocks, and results are exact.  Rows with
    a NULL id, label, vector or component, or with one that isn't finite, take no part, nor do
    vectors of another length than most or with components so large that a score might
    not fit 64 bits.  Rows that share an id count once: the least by label and vector.
    Anchors without positives or fitting negatives are absent; other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("asks")).filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    width = rows.select(F.mode(F.size("vector"))).first()[0] or 1
    once = rows.filter(F.size("vector") == width).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("_r")).select("vec_id", "_r.*")
    path = new_run_dir(spark, "coded-vectors")
    _stored(once, width, scale).write.parquet(path)
    stored, asking = spark.read.parquet(path), spark.read.parquet(path).filter("asks").drop("asks")
    total, asked = stored.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    row_blocks = max(2 * spark.sparkContext.defaultParallelism, -(-total // ROWS_AT_ONCE))
    anchor_blocks = max(1, -(-asked // ANCHORS_AT_ONCE))

    def dealt(df: DataFrame, id_column: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Rows with their own block and a copy for every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64(id_column), F.lit(blocks)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    row_side = dealt(stored.drop("asks"), "vec_id", "i", row_blocks, "j", anchor_blocks).groupBy("i", "j")
    anchor_side = dealt(asking, "vec_id", "j", anchor_blocks, "i", row_blocks)

    def near(left: pa.Table, right: pa.Table) -> pa.Table:
        return nearest_of_label(Coded.read(left), Coded.read(right), positives) if len(left) and len(right) else _as_table([], ["anchor_id", "positive_id", "positive_score"])

    met = anchor_side.groupBy("i", "j").cogroup(row_side).applyInArrow(near, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = met.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= positives).drop("_n").checkpoint()
    per_anchor = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def below(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return _as_table([], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
        lists = left.column("positives").combine_chunks()
        flat = lists.flatten()
        wanted = pa.table({"anchor_id": np.repeat(left.column("vec_id").to_numpy(), lists.value_lengths().to_numpy()),
                           "positive_id": flat.field("positive_id"), "positive_score": flat.field("positive_score")})
        return negatives_below(Coded.read(left), wanted, Coded.read(right), negatives, share)

    with_positives = dealt(asking.join(per_anchor, "vec_id"), "vec_id", "j", anchor_blocks, "i", row_blocks).groupBy("i", "j")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = with_positives.cogroup(row_side).applyInArrow(below, schema).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
