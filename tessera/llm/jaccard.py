"""Exact similarity join of texts by the Jaccard similarity of their five-word shingles.

Two sets of similarity t share at least k elements among the first ``n - ceil(t n) + k``
of each, in any common order of all elements.  Small sets therefore list all pairs of
their first elements (k = 2), which few unrelated texts share; large sets, which have too
many pairs, list single elements (k = 1).  Elements that many texts hold come last in the
order, so that a common passage brings nothing together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import scanning
from tessera.llm.schemas import map_batches
from tessera.llm.shingles import shingle_sets
from tessera.llm.sketching import connected, edges_within
from tessera.operators.graph import component_labels
from tessera.runtime import checkpoint_root, new_run_dir

#: A shingle is common if more than one text in so many holds it; at most this number times
#: the mean set size are, which bounds what is broadcast at any number of texts.
COMMON_ONE_IN = 5_000
#: Shingles that a task gathers before it counts them.
COUNTED_AT_ONCE = 3_000_000
LEAST_COMMON = 50
#: Lists up to this length give pairs of texts; in longer ones, profiles are compared first.
PAIRED_LIST = 200
#: Profiles of a long list that a task compares at once; twice as many if the list is longer.
PROFILES_AT_ONCE = 20_000
#: Shingles of the texts that one task compares with each other.
BLOCK_SHINGLES = 400_000
#: Rows of (document, group) that are sent to every executor at once (about 40 bytes each).
BROADCAST_ROWS = 1_000_000
_LAST = np.uint64(1 << 63)


def _least_shared(n: int, percent: int) -> int:
    return -(-n * percent // 100)


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit number for a set, as a signed integer."""
    if not len(shingles):
        return 0
    mixed = scanning.mix(shingles * np.uint64(0x9E3779B97F4A7C15) + np.uint64(len(shingles)))
    return int(scanning.mix(np.array([mixed.sum()], dtype=np.uint64)).view(np.int64)[0])


def profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of some equal ranges, about eight in each; 255 at most."""
    cells = 1 << max(5, (len(shingles) // 8).bit_length())
    counts = np.bincount((shingles >> np.uint64(65 - cells.bit_length())).astype(np.int64), minlength=cells)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def may_match(n: int, a: bytes, m: int, b: bytes, percent: int) -> bool:
    """False only if profiles rule out that two sets of ``n`` and ``m`` shingles are similar.

    The difference of two profiles is at most the number of shingles that only one has.
    """
    x, y = (np.frombuffer(p, dtype=np.uint8).astype(np.int64) for p in (a, b))
    if len(x) != len(y):  # sums of neighbours; a count cut off at 255 can't be compared that way
        if max(x.max(), y.max()) == 255:
            return True
        x, y = (v.reshape(min(len(x), len(y)), -1).sum(axis=1) for v in (x, y))
    return int(np.abs(x - y).sum()) * (100 + percent) <= (n + m) * (100 - percent)


class Profiles:
    """Tells which sets of a group may be similar to one of them, as :func:`may_match` does, for many at once."""

    def __init__(self, sizes: np.ndarray, profiles: list[bytes], percent: int) -> None:
        self._size, self._percent = sizes, percent
        cells = [np.frombuffer(p, dtype=np.uint8) for p in profiles]
        self._cells = np.array(list(map(len, cells)))
        self._full = np.array([c.max() == 255 for c in cells])
        self._place = np.zeros(len(cells), dtype=np.int64)
        self._at: dict[tuple[int, int], np.ndarray] = {}  # by own number of cells, and by that after adding up neighbours
        for n in np.unique(self._cells).tolist():
            own = np.flatnonzero(self._cells == n)
            self._place[own] = np.arange(len(own))
            self._at[n, n] = np.stack([cells[i] for i in own]).astype(np.int32)

    def _summed(self, own: int, cells: int) -> np.ndarray:
        if (own, cells) not in self._at:
            self._at[own, cells] = self._at[own, own].reshape(-1, cells, own // cells).sum(axis=2, dtype=np.int32)
        return self._at[own, cells]

    def near(self, i: int, rest: np.ndarray) -> np.ndarray:
        n, own = self._size[i], int(self._cells[i])
        size = self._size[rest]
        maybe = (size * 100 >= n * self._percent) & (n * 100 >= size * self._percent)
        for other in np.unique(self._cells[rest[maybe]]).tolist():
            cells = min(own, other)
            these = np.flatnonzero(maybe & (self._cells[rest] == other))
            apart = np.abs(self._summed(other, cells)[self._place[rest[these]]] - self._summed(own, cells)[self._place[i]]).sum(axis=1)
            ruled_out = apart * (100 + self._percent) > (n + size[these]) * (100 - self._percent)
            if own != other:  # a count cut off at 255 can't be added up
                ruled_out &= ~(self._full[i] | self._full[rest[these]])
            maybe[these[ruled_out]] = False
        return maybe


def _list_keys(shingles: np.ndarray, common: np.ndarray, percent: int, pairs_up_to: int) -> np.ndarray:
    """The lists that a set enters: pairs of its first shingles if it is small, else single ones."""
    n = len(shingles)
    spare = n - _least_shared(n, percent)
    if spare == 0 and _least_shared(n + 1, percent) > n:
        return shingles[:0]  # only an equal set is similar
    order = shingles >> np.uint64(1)
    if len(common):
        place = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        order = np.sort(np.where(common[place] == shingles, order | _LAST, order))
    keys = []
    if n <= pairs_up_to:
        first = order[: spare + 2]
        a, b = np.triu_indices(len(first), 1)
        keys.append(scanning.mix(first[a] * np.uint64(0xC2B2AE3D27D4EB4F) + first[b]))
    if n * 100 > pairs_up_to * percent:  # sets just below the limit also meet larger ones
        keys.append(order[: spare + 1])
    return np.concatenate(keys)


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Shingles that many texts hold, counted over all texts, and the largest set that should list pairs.

    Each task reports what occurs at least twice among ``COUNTED_AT_ONCE`` shingles.  A small set
    pays for its pairs of shingles as long as they are fewer than the other texts that it
    would meet in lists of single shingles.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []
        held = 0
        for chunk in (c for batch in batches for c in scanning.chunks(batch.column("text"))):
            for s in shingle_sets(chunk):
                sets.append(s)
                held += len(s)
            if held > COUNTED_AT_ONCE:
                yield counted(sets)
                sets, held = [], 0
        yield counted(sets)

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate([*sets, np.zeros(0, dtype=np.uint64)]), return_counts=True)
        often = n > 1
        shingles = pa.concat_arrays([pa.nulls(2, pa.int64()), pa.array(found[often].view(np.int64))])
        return pa.RecordBatch.from_arrays([shingles, pa.array(np.concatenate(([len(sets), n.sum()], n[often])).astype(np.int64))], ["shingle", "n"])

    spark = docs.sparkSession
    counts = map_batches(docs.select("text"), count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).checkpoint()
    rows = docs.count()
    often = max(LEAST_COMMON, rows // COMMON_ONE_IN)
    common = counts.filter(F.col("shingle").isNotNull() & (F.col("n") > often)).select("shingle").toPandas()["shingle"]
    total, met = counts.agg(
        F.sum(F.when(F.col("shingle").isNull(), F.col("n"))), F.sum(F.when(F.col("n") <= often, F.col("n") * F.col("n")))
    ).first()
    # n / 5 first shingles make about n**2 / 50 pairs, or n / 5 lists with so many other texts each
    others = (met or 0) / max(1, (total or 0) - rows)
    return np.sort(common.to_numpy(dtype=np.int64).view(np.uint64)), int(10 * others)


def _describe(docs: DataFrame, common: np.ndarray, percent: int, pairs_up_to: int) -> DataFrame:
    """Per row: ``doc_id``, set size, set key, profile, and lists to enter (empty if its task has met the set)."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for chunk in scanning.chunks(batch.column("text")):
                n, keys, profiles, lists = [], [], [], []
                for s in shingle_sets(chunk):
                    key = set_key(s)
                    new = len(s) > 0 and key not in seen
                    n.append(len(s))
                    keys.append(key)
                    profiles.append(profile(s) if new else None)
                    lists.append(_list_keys(s, shared.value, percent, pairs_up_to) if new else s[:0])
                    seen.add(key)
                if len(seen) > 1_000_000:
                    seen.clear()
                ends = np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(chunk.first, len(chunk)), pa.array(n, pa.int64()), pa.array(keys, pa.int64()),
                     pa.array(profiles, pa.binary()), pa.ListArray.from_arrays(ends, np.concatenate(lists).view(np.int64))],
                    ["doc_id", "n", "key", "profile", "lists"])

    return map_batches(docs.select("doc_id", "text"), describe, "doc_id long, n long, key long, profile binary, lists array<bigint>")


def _meetings(rows: DataFrame, percent: int) -> DataFrame:
    """``(a, b, long)``: pairs of sets that share a list; for a long list, the list and each of its sets."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), dtype=np.int64)  # the last list may go on in the next batch
        for batch in filter(len, batches):
            rest = _fresh(np.concatenate((rest, np.stack([batch.column(c).to_numpy() for c in ("list", "key", "n")])), axis=1))
            cut = int(np.searchsorted(rest[0], rest[0, -1]))
            yield _pairs_of(rest[:, :cut], percent)
            rest = rest[:, cut:]
            if rest.shape[1] > 4 * PAIRED_LIST:  # what stays is still a long list
                cut = rest.shape[1] - PAIRED_LIST - 1
                yield _pairs_of(rest[:, : cut + 1], percent)
                rest = rest[:, cut:]
        yield _pairs_of(rest, percent)

    entries = rows.select(F.explode("lists").alias("list"), "key", "n").repartition("list").sortWithinPartitions("list", "n", "key")
    return map_batches(entries, pair, "a long, b long, long boolean").distinct()


def _fresh(entries: np.ndarray) -> np.ndarray:
    """Without repeated entries of one set in one list, which follow each other."""
    new = np.ones(entries.shape[1], dtype=bool)
    new[1:] = (entries[:2, 1:] != entries[:2, :-1]).any(axis=0)
    return entries[:, new]


def _pairs_of(entries: np.ndarray, percent: int) -> pa.RecordBatch:
    """Pairs within each list (first row) of sets (second row), sorted by size (third row)."""
    begin = np.flatnonzero(np.concatenate(([True], entries[0, 1:] != entries[0, :-1]))) if entries.shape[1] else np.zeros(0, dtype=np.int64)
    length = np.diff(np.append(begin, entries.shape[1]))
    own = np.repeat(length, length)
    kept = own > 1
    keys, sizes = entries[1, kept], entries[2, kept]
    place = (np.arange(entries.shape[1]) - np.repeat(begin, length))[kept]
    own = own[kept]
    first, second = [], []
    for gap in range(1, min(int(own.max(initial=0)), PAIRED_LIST)):
        a = np.flatnonzero((place + gap < own) & (own <= PAIRED_LIST))
        a = a[sizes[a] * 100 >= sizes[a + gap] * percent]
        first.append(keys[a])
        second.append(keys[a + gap])
    member = np.flatnonzero(own > PAIRED_LIST)
    a, b = np.concatenate([np.zeros(0, dtype=np.int64), *first]), np.concatenate([np.zeros(0, dtype=np.int64), *second])
    long = np.arange(len(a) + len(member)) >= len(a)
    lists = entries[0][kept][member]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate((np.minimum(a, b), lists))), pa.array(np.concatenate((np.maximum(a, b), keys[member]))), pa.array(long)], ["a", "b", "long"])


def _filtered(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges ``(src, dst)`` between sets that their profiles allow to be similar; those of long lists connect such sets."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, a, m, b = (batch.column(c).to_pylist() for c in ("n_a", "profile_a", "n_b", "profile_b"))
            kept = [may_match(*x, percent) for x in zip(n, a, m, b, strict=True)]
            yield batch.select(["a", "b"]).rename_columns(["src", "dst"]).filter(pa.array(kept, pa.bool_()))

    def compare(table: pa.Table) -> np.ndarray:
        profiles = Profiles(table.column("n").to_numpy(), table.column("profile").to_pylist(), percent)
        return connected(table.num_rows, profiles.near)

    sides = [sets.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("profile").alias(f"profile_{x}")) for x in "ab"]
    pairs = map_batches(meetings.filter(~F.col("long")).join(sides[0], "a").join(sides[1], "b"), keep, "src long, dst long")
    members = meetings.filter("long").select(F.col("a").alias("list"), F.col("b").alias("key"))
    # Lists of the same sets are compared once.
    lists = members.groupBy("list").agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("key")).alias("code"))
    groups = members.join(lists, "list").select(F.xxhash64("code", "members").alias("meeting"), "members", "key").distinct()
    return pairs.unionByName(edges_within(groups.join(sets.select("key", "n", "profile"), "key"), "members", PROFILES_AT_ONCE, "meeting", compare))


def linked_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest position linked with each set, directly or through others; and each set's number of links.

    Overlaps are counted by reading, for each set, the lists of the sets that hold each of
    its shingles.
    """
    size = np.array(list(map(len, sets)), dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), size)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(token, kind="stable")]
    ends = np.cumsum(np.bincount(token))
    count = np.diff(ends, prepend=0)
    label, links = np.arange(len(sets)), np.zeros(len(sets), dtype=np.int64)
    at = np.concatenate(([0], np.cumsum(size)))
    for i in range(len(sets)):
        own = token[at[i] : at[i + 1]]
        n = count[own]
        take = np.repeat(ends[own] - np.cumsum(n), n) + np.arange(n.sum())
        overlap = np.bincount(holders[take], minlength=len(sets))
        near = np.flatnonzero(100 * overlap >= percent * (size + size[i] - overlap))
        links[i] = len(near) - 1
        groups = np.unique(label[near])
        if len(groups) > 1:
            label[np.isin(label, groups)] = groups[0]
    return label, links


def _links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Edges ``(src, dst)`` that connect similar sets, from the texts of one document for each set.

    ``members`` has ``doc_id``, ``key``, ``n`` and ``blob``, sets that may be connected.  A
    large blob is split into blocks, and each pair of blocks is compared by one task.
    """
    blocks = members.groupBy("blob").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own))
    placed = members.join(blocks, "blob").select("doc_id", F.col("key").alias("expected"), "blob", own.alias("own"), others.alias("others"))
    few = placed.count() <= BROADCAST_ROWS

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in scanning.chunks(batch.column("text")):
                part = batch.slice(chunk.first, len(chunk))
                sets = list(shingle_sets(chunk))
                right = pa.array([set_key(s) == k for s, k in zip(sets, part.column("expected").to_pylist(), strict=True)], pa.bool_())
                columns = [part.column("expected"), part.column("blob"), part.column("own"), part.column("others"), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "blob", "own", "others", "shingles"]).filter(right)

    texts = docs.select("doc_id", "text").join(F.broadcast(placed) if few else placed, "doc_id")
    sets = map_batches(texts, sets_of, "key long, blob long, own int, others array<int>, shingles binary")
    spread = sets.withColumn("other", F.explode("others")).select(
        "blob", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "key", "shingles"
    )

    def connect(table: pa.Table) -> pa.Table:
        keys = np.array(table.column("key").to_pylist(), dtype=np.int64)
        _, once = np.unique(keys, return_index=True)
        shingles = table.column("shingles").to_pylist()
        label, _ = linked_sets([np.frombuffer(shingles[i], dtype=np.uint64) for i in once], percent)
        joined = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"src": keys[once][label[joined]], "dst": keys[once][joined]})

    return spread.groupBy("blob", "i", "j").applyInArrow(connect, "src long, dst long")


def similar_groups(docs: DataFrame, *, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Two texts are linked if their sets of shingles overlap in at least ``percent`` of their
    union; ``component_id`` is the smallest ``doc_id`` that links lead to.  Texts without
    words have no shingles and are linked with nothing.  Equal sets are handled as one.
    All links that connect different texts are found; those inside a group that is
    connected already are not listed.  Rows that share a ``doc_id`` are told apart by text.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = new_run_dir(spark, "shingle-sets")
    common, pairs_up_to = common_shingles(docs)
    _describe(docs, common, percent, pairs_up_to).write.parquet(path)
    rows = spark.read.parquet(path)
    sets = rows.filter(F.col("n") > 0).groupBy("key", "n").agg(F.min("doc_id").alias("doc_id"), F.max("profile").alias("profile"))
    edges = _filtered(_meetings(rows, percent).checkpoint(), sets, percent)
    blobs = component_labels(edges)
    members = sets.select("doc_id", "key", "n").join(blobs.select(F.col("node").alias("key"), F.col("label").alias("blob")), "key").checkpoint()
    linked = component_labels(_links(docs, members, percent)).select(F.col("node").alias("key"), "label")
    labelled = sets.select("key", "doc_id").join(linked, "key")
    least = labelled.groupBy("label").agg(F.min("doc_id").alias("least"))
    joined = labelled.join(least, "label").select("key", "least")
    alone = sets.join(joined, "key", "left").select("key", F.coalesce("least", "doc_id").alias("component_id"))
    return (
        rows.select("doc_id", "n", "key").join(alone, "key", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )
