"""Find benchmark passages in documents with one Aho-Corasick automaton over word windows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import scanning
from tessera.llm.schemas import map_batches, with_columns

#: Benchmark text that one automaton holds; a larger benchmark is searched with several, one after another.
AUTOMATON_BYTES = 2 << 20
HITS = "n_words long, hit_words array<int>, item_ids array<bigint>, hit_spans array<int>"


class WindowIndex:
    """All windows of ``width`` words of the given items (a shorter item is one window)."""

    def __init__(self, items: list[tuple[int, str]], width: int) -> None:
        texts, owners = [t for _, t in items], [i for i, _ in items]
        found: dict[tuple[int, ...], set[int]] = {}
        hashes: list[np.ndarray] = []
        for chunk in scanning.chunks(pa.array(texts, pa.string())):
            w = scanning.words(chunk, scanning.ALPHANUMERIC)
            bounds = w.bounds(len(chunk))
            hashes += [w.hash[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, dtype=np.uint64)]))
        for owner, words in zip(owners, hashes, strict=True):
            ids = (np.searchsorted(self.vocabulary, words) + 1).tolist()
            for at in range(max(1, len(ids) - width + 1) if ids else 0):
                found.setdefault(tuple(ids[at : at + width]), set()).add(owner)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, own in found.items():
            self.automaton.add_word(window, (len(window), tuple(own)))
        if found:
            self.automaton.make_automaton()
        self.shortest = min(map(len, found), default=0)

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[int, int, tuple[int, ...]]]:
        """``(first word, last word + 1, items)`` of every window found among hashed words.

        A word that no item has ends every match, so only runs of known words are searched.
        """
        if not self.shortest or not len(words):
            return
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        ids = np.where(self.vocabulary[place] == words, place + 1, 0)
        gaps = np.concatenate(([-1], np.flatnonzero(ids == 0), [len(ids)]))
        for i in np.flatnonzero(np.diff(gaps) > self.shortest):
            first = int(gaps[i]) + 1
            for end, (length, owners) in self.automaton.iter(tuple(ids[first : gaps[i + 1]].tolist())):
                yield first + end + 1 - length, first + end + 1, owners


def _search(
    column: pa.Array, index: WindowIndex, earlier: Iterable[tuple[list[int], list[int]]]
) -> Iterator[tuple[int, np.ndarray, list[int], np.ndarray]]:
    """Per text: number of words, numbers of the hit words, items, and character offsets of hit runs.

    ``earlier`` has the hit words and items that other portions of the benchmark gave for each text.
    """
    earlier = iter(earlier)
    for chunk in scanning.chunks(column):
        w = scanning.words(chunk, scanning.ALPHANUMERIC)
        bounds = w.bounds(len(chunk)).tolist()
        offsets = None
        for i in range(len(chunk)):
            a, b = bounds[i], bounds[i + 1]
            hit_before, items_before = next(earlier)
            items = set(items_before)
            change = None
            for first, last, owners in index.occurrences(w.hash[a:b]):
                change = np.zeros(b - a + 1, dtype=np.int64) if change is None else change
                change[first] += 1
                change[last] -= 1
                items.update(owners)
            hit = np.flatnonzero(np.cumsum(change[:-1]) > 0) if change is not None else np.zeros(0, dtype=np.int64)
            if hit_before:
                hit = np.union1d(hit, np.array(hit_before, dtype=np.int64))
            if not len(hit):
                yield b - a, np.zeros(0, dtype=np.int64), [], np.zeros(0, dtype=np.int64)
                continue
            if offsets is None:  # characters before each byte
                offsets = np.concatenate(([0], np.cumsum((chunk.data & 0xC0) != 0x80)))
            begins = hit[np.concatenate(([True], np.diff(hit) > 1))]
            ends = hit[np.concatenate((np.diff(hit) > 1, [True]))]
            spans = np.stack((w.start[a + begins], w.end[a + ends]), axis=1).ravel()
            yield b - a, hit, sorted(items), offsets[spans] - offsets[chunk.offsets[i]]


def find_passages(docs: DataFrame, benchmark: DataFrame, *, width: int = 13) -> DataFrame:
    """Add to every row of ``docs`` which of its words occur in a window of ``benchmark`` text.

    Words are runs of ASCII letters, digits and characters beyond ASCII; capitals A to Z
    count as small letters.  New columns: ``n_words``, ``hit_words`` (numbers of the hit
    words), ``item_ids`` (items with a window in the text, ascending) and ``hit_spans``
    (beginning and end of each hit run, as character offsets in the original text).
    Texts that are NULL or empty, and items without words, match nothing.  Every row is
    judged by itself, repeated ones too; columns that already have a new one's name are
    replaced.  Without documents there are no rows, without items no hits.

    Benchmark texts come to the driver in portions of ``AUTOMATON_BYTES``.
    """
    spark = docs.sparkSession
    items = benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = -(-size // AUTOMATON_BYTES) or 1
    names = [x.split()[0] for x in HITS.split(", ")]
    kept = [c for c in docs.columns if c.lower() not in names]
    found = docs.select(*kept)
    for portion in range(portions):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == portion)
        shared = spark.sparkContext.broadcast([tuple(r) for r in own.collect()])

        def search(batches: Iterator[pa.RecordBatch], shared=shared, later=portion > 0) -> Iterator[pa.RecordBatch]:
            index = WindowIndex(shared.value, width)
            for batch in batches:
                earlier = zip(*(batch.column(c).to_pylist() for c in ("hit_words", "item_ids")), strict=True) if later else repeat(([], []))
                rows = list(_search(batch.column("text"), index, earlier))
                columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(_KINDS)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, *names])

        found = map_batches(found, search, with_columns(docs.select(*kept), HITS))
    return found


_KINDS = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32()))


def with_contamination(found: DataFrame) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: at least one word in twenty lies in a benchmark window."""
    hit = F.size("hit_words").cast("long")
    return found.withColumn("n_hit", hit).withColumn("contaminated", (hit > 0) & (20 * hit >= F.col("n_words")))
