"""Near-duplicate documents by fast similarity sketches, banding and exact comparison.

A sketch has a fixed number of cells.  In every turn each shingle of a set is thrown into
one cell by that turn's hash, and the smallest value of the earliest turn stays.  Large sets
fill all cells in one or two turns; from a certain turn on every cell is filled in order,
so that none is ever left empty.  Two sets agree in a cell with the probability of their
similarity, and the share of equal cells keeps close to it.

Sets that agree in all cells of a band meet.  Those whose whole sketches are alike enough
form candidate groups, in which the full sets are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import scanning
from tessera.llm.schemas import map_batches
from tessera.operators.graph import component_labels
from tessera.runtime import checkpoint_root, new_run_dir

WORDS = 4
CELLS = 160
#: Bands are as long as they can be while a link at the lowest similarity is missed less often than this.
MISSED = 1e-5
#: Sketches, and shingles of full sets, of one group that a task holds at once; twice as many if the group is larger.
SKETCHES_AT_ONCE = 20_000
SHINGLES_AT_ONCE = 1_000_000
#: Rows of (document, group) that are sent to every executor at once (about 40 bytes each).
BROADCAST_ROWS = 1_000_000
_EMPTY = np.uint64((1 << 64) - 1)
_FACTORS = scanning.mix(np.arange(1, 2 * WORDS + 1, dtype=np.uint64) << np.uint64(16)) | np.uint64(1)


def word_runs(chunk: scanning.Chunk) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of four words.

    Words end at white space; capitals A to Z count as small letters.  A text of fewer
    words has the whole sequence as its only run, a text without words has none.
    """
    w = scanning.words(chunk, scanning.NOT_SPACE)
    bounds = w.bounds(len(chunk)).tolist()
    runs = np.zeros(max(0, len(w.hash) - WORDS + 1), dtype=np.uint64)
    for i in range(WORDS):
        runs += w.hash[i : i + len(runs)] * _FACTORS[i]
    runs = scanning.mix(runs)
    for a, b in zip(bounds, bounds[1:], strict=False):
        if b - a < WORDS:
            short = (w.hash[a:b] * _FACTORS[WORDS : WORDS + b - a]).sum(keepdims=True) + np.uint64(b - a)
            yield scanning.mix(short)[: b - a]
        else:
            yield np.unique(runs[a : b - WORDS + 1])


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit number for each set."""
    size = np.array(list(map(len, sets)), dtype=np.int64)
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(scanning.mix(np.concatenate(sets) ^ np.uint64(WORDS)), dtype=np.uint64)))
    ends = np.cumsum(size)
    return scanning.mix(total[ends] - total[ends - size] + size.astype(np.uint64)).view(np.int64)


def sketches(sets: list[np.ndarray], cells: int = CELLS) -> np.ndarray:
    """One row of ``cells`` numbers for each set; the sets mustn't be empty."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    items = np.concatenate(sets)
    least = np.full((len(sets), cells), _EMPTY)
    for turn in range(2 * cells):
        drawn = scanning.mix(items + scanning.mix(np.array([turn + 1], dtype=np.uint64)))
        cell = ((drawn >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64) if turn < cells else turn - cells
        value = (drawn & np.uint64(0xFFFFFFFF)) | np.uint64(turn << 32)
        np.minimum.at(least.reshape(-1), owner * cells + cell, value)
        unfilled = (least == _EMPTY).any(axis=1)[owner]
        if not unfilled.all():
            owner, items = owner[unfilled], items[unfilled]
        if not len(owner):
            break
    return least


def band_length(percent: int, cells: int = CELLS) -> int:
    """The longest band by which sets of similarity ``percent`` still meet almost surely."""
    alike = percent / 100
    return max([r for r in range(1, cells + 1) if (1 - alike**r) ** (cells // r) <= MISSED], default=1)


def bands(sketch: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit number for each band of each sketch."""
    count = sketch.shape[1] // length
    code = np.tile(np.arange(1, count + 1, dtype=np.uint64), (len(sketch), 1))
    for i in range(length):
        code = scanning.mix(code + sketch[:, i : count * length : length])
    return code.view(np.int64)


def least_equal(percent: int, cells: int = CELLS) -> int:
    """Six standard deviations below the number of equal cells to be expected."""
    alike = percent / 100
    return int(cells * alike - 6 * (cells * alike * (1 - alike)) ** 0.5)


def connected(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Smallest position that each of ``count`` items is connected with.

    ``near(i, rest)`` tells which of ``rest`` are linked with ``i``.  Each item is compared only
    with those that nothing has reached yet, so a dense group is done after a few steps.
    """
    label, rest, reached = np.arange(count), np.arange(count), []
    while len(rest):
        if reached:
            i = reached.pop()
        else:
            i, rest = rest[0], rest[1:]
        found = near(i, rest) if len(rest) else np.zeros(0, dtype=bool)
        if found.any():
            label[rest[found]] = label[i]
            reached += rest[found].tolist()
            rest = rest[~found]
    return label


class Overlaps:
    """Tells which full sets of a group are similar to one of them."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self._size = np.array(list(map(len, sets)), dtype=np.int64)
        self._sets, self._percent = sets, percent
        self._rest, self._items = np.arange(0), np.zeros(0, dtype=np.uint64)

    def near(self, i: int, rest: np.ndarray) -> np.ndarray:
        if len(rest) != len(self._rest):
            self._rest, self._items = rest, np.concatenate([self._sets[k] for k in rest])
        own, size = self._sets[i], self._size[rest]
        place = np.minimum(np.searchsorted(own, self._items), len(own) - 1)
        shared = np.add.reduceat(own[place] == self._items, np.cumsum(size) - size, dtype=np.int64)
        return 100 * shared >= self._percent * (size + len(own) - shared)


def _whole_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Rows of each group, from batches in which the rows of a group follow each other."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in filter(len, batches):
        keys = np.stack([batch.column(c).to_numpy() for c in by])
        begin = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)))).tolist()
        if rest and tuple(keys[:, 0]) != last:
            yield pa.Table.from_batches(rest)
            rest = []
        for a, b in zip(begin, begin[1:], strict=False):
            yield pa.Table.from_batches([*rest, batch.slice(a, b - a)])
            rest = []
        rest.append(batch.slice(begin[-1]))
        last = tuple(keys[:, -1])
    if rest:
        yield pa.Table.from_batches(rest)


def edges_within(rows: DataFrame, total: str, limit: int, group: str, label: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Edges ``(src, dst)`` between the ``key`` of rows that ``label`` connects within each group.

    A group whose ``total`` is over ``limit`` is dealt into blocks, and every two blocks are
    compared by a task of their own.
    """
    blocks = F.ceil(F.col(total) / limit).cast("int")
    own = F.pmod(F.xxhash64("key"), blocks).cast("int")
    others = F.when(blocks <= 1, F.array(own)).otherwise(F.array_remove(F.sequence(F.lit(0), blocks - 1), own))
    spread = rows.withColumn("_other", F.explode(others)).select(
        group, F.least(own, "_other").alias("i"), F.greatest(own, "_other").alias("j"), "key", *[c for c in rows.columns if c not in (group, "key", total)]
    )
    by = [group, "i", "j"]

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src, dst = [], []
        for table in _whole_groups(batches, by):
            keys, once = np.unique(table.column("key").to_numpy(), return_index=True)
            if len(keys) > 1:
                found = label(table.take(once))
                joined = np.flatnonzero(found != np.arange(len(keys)))
                src.append(keys[found[joined]])
                dst.append(keys[joined])
            if len(src) >= 10_000:
                yield pa.RecordBatch.from_arrays([np.concatenate(src), np.concatenate(dst)], ["src", "dst"])
                src, dst = [], []
        if src:
            yield pa.RecordBatch.from_arrays([np.concatenate(src), np.concatenate(dst)], ["src", "dst"])

    return map_batches(spread.repartition(*by).sortWithinPartitions(*by), connect, "src long, dst long")


def _described(docs: DataFrame, length: int) -> DataFrame:
    """Per row: ``doc_id``, set size ``n``, ``key``, and bands and sketch where the task meets the set first."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in filter(len, batches):
            sets = [s for chunk in scanning.chunks(batch.column("text")) for s in word_runs(chunk)]
            n, keys = np.array(list(map(len, sets)), dtype=np.int64), set_keys(sets)
            new = []
            for i, key in enumerate(keys.tolist()):
                if n[i] and key not in seen:
                    seen.add(key)
                    new.append(i)
            if len(seen) > 1_000_000:
                seen.clear()
            sketch = sketches([sets[i] for i in new]) if new else np.zeros((0, CELLS), dtype=np.uint64)
            place = np.full(len(sets), -1)
            place[new] = np.arange(len(new))
            place = pa.array(place, mask=place < 0)
            codes = bands(sketch, length)
            ends = pa.array(np.arange(len(new) + 1) * codes.shape[1], pa.int32())
            short = pa.array([row.tobytes() for row in sketch.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(keys), pa.ListArray.from_arrays(ends, codes.reshape(-1)).take(place), short.take(place)],
                ["doc_id", "n", "key", "bands", "sketch"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), describe, "doc_id long, n long, key long, bands array<bigint>, sketch binary")


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Edges between sets that share a band and whose sketches are alike enough.

    Bands that the same sets share are compared once.
    """
    entries = sets.select("key", F.explode("bands").alias("band"))
    met = entries.groupBy("band").agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("key")).alias("code")).filter("members > 1")
    groups = entries.join(met, "band").select(F.xxhash64("code", "members").alias("meeting"), "members", "key").distinct()
    least = least_equal(percent)

    def alike(table: pa.Table) -> np.ndarray:
        cells = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(table.num_rows, -1)
        return connected(len(cells), lambda i, rest: (cells[rest] == cells[i]).sum(axis=1) >= least)

    return edges_within(groups.join(sets.select("key", "sketch"), "key"), "members", SKETCHES_AT_ONCE, "meeting", alike)


def _links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Edges between similar sets of each candidate group, from the whole text of one document for each set."""
    shingles = members.groupBy("group").agg(F.sum("n").alias("shingles"))
    members = members.join(shingles, "group").select("doc_id", F.col("key").alias("expected"), "group", "shingles")
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in scanning.chunks(batch.column("text")):
                part, sets = batch.slice(chunk.first, len(chunk)), list(word_runs(chunk))
                right = pa.array(set_keys(sets) == part.column("expected").to_numpy())
                columns = [part.column("expected"), part.column("group"), part.column("shingles"), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "group", "shingles", "items"]).filter(right)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(members, "doc_id")
    sets = map_batches(texts, full_sets, "key long, group long, shingles long, items binary")

    def similar(table: pa.Table) -> np.ndarray:
        full = [np.frombuffer(s, dtype=np.uint64) for s in table.column("items").to_pylist()]
        return connected(len(full), Overlaps(full, percent).near)

    return edges_within(sets, "shingles", SHINGLES_AT_ONCE, "group", similar)


def near_duplicates(docs: DataFrame, *, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Two texts are linked if their sets of four-word runs overlap in at least ``percent`` of
    their union; every link counts only after a comparison of the full sets.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept`` marks that
    document.  Texts that are NULL, empty or without words have no runs, are linked with
    nothing and kept.  Rows with equal sets are handled as one, so copies of one text cost no
    comparison; of rows that share a ``doc_id``, each goes by its own text.  Rows without
    a ``doc_id`` are grouped with equal sets only.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = new_run_dir(spark, "similarity-sketches")
    _described(docs, band_length(percent)).write.parquet(path)
    rows = spark.read.parquet(path)
    sets = rows.filter(F.col("n") > 0).groupBy("key", "n").agg(F.min("doc_id").alias("doc_id"), F.max("bands").alias("bands"), F.max("sketch").alias("sketch")).checkpoint()
    groups = component_labels(_candidates(sets, percent)).select(F.col("node").alias("key"), F.col("label").alias("group"))
    members = sets.select("doc_id", "key", "n").join(groups, "key").checkpoint()
    linked = component_labels(_links(docs, members, percent)).select(F.col("node").alias("key"), "label")
    labelled = sets.select("key", "doc_id").join(linked, "key", "left").withColumn("label", F.coalesce("label", "key"))
    least = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = rows.select("doc_id", "n", "key").join(labelled.select("key", "label").join(least, "label"), "key", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
