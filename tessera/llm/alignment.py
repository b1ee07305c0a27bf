"""Alignment of two tokenizers' tokens over the same texts, and how often their ids meet.

Both tokenizers encode the whole text.  Where both end a token at the same byte and both
go on with a token that begins with a space, the text falls into windows.  What happens
inside a window depends on its token ids alone, so each distinct pair of id tuples is
aligned once and kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import scanning
from tessera.llm.schemas import map_batches, with_columns
from tessera.llm.tokens import TextEncoder
from tessera.runtime import checkpoint_root, new_run_dir

#: Window alignments kept by one Python worker; beyond this the store starts afresh.
MAX_WINDOWS = 200_000
#: Pairs of ids (about 40 bytes each) up to which their counts are sent to every executor.
BROADCAST_PAIRS = 3_000_000
ADDED = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "linked_a array<int>, linked_b array<int>, times array<int>"
)
_SPACE = 0x20
_open: dict[tuple[str, str], Aligner] = {}


def aligner(path_a: str, path_b: str) -> Aligner:
    """This process's aligner for two tokenizer files; it keeps the windows seen so far."""
    if (path_a, path_b) not in _open:
        _open[path_a, path_b] = Aligner(path_a, path_b)
    return _open[path_a, path_b]


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions ``start[i] .. start[i] + size[i] - 1``, one range after the other."""
    ends = np.cumsum(size)
    return np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


def _bounds(size: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(size))).astype(np.int64)


class Strings:
    """Many short byte strings, to be joined in any order without a Python object for each."""

    def __init__(self, values: list[bytes]) -> None:
        self.size = np.array(list(map(len, values)), dtype=np.int64)
        self.start = _bounds(self.size)[:-1]
        self.data = np.frombuffer(b"".join(values), dtype=np.uint8)
        self.spaced = np.array([v[:1] == b" " for v in values], dtype=bool)

    def join(self, which: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.start[which], self.size[which])]


@dataclass
class Tokens:
    """Ids of consecutive texts, and where each text's ids begin and end."""

    ids: np.ndarray
    bounds: np.ndarray

    def only(self, texts: np.ndarray) -> Tokens:
        size = np.diff(self.bounds)[texts]
        return Tokens(self.ids[ranges(self.bounds[:-1][texts], size)], _bounds(size))


class _PlainTextEncoder(TextEncoder):
    """Special tokens' strings inside a text are ordinary text."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self._tokenizer.encode_special_tokens = True

    def token_bytes(self) -> list[bytes]:
        """Bytes of every token; in a vocabulary, each byte is written as one visible character."""
        seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in seen]
        byte_of = {chr(b): bytes([b]) for b in seen} | {chr(256 + i): bytes([b]) for i, b in enumerate(hidden)}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        pieces = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            pieces[i] = b"".join(byte_of.get(c, c.encode()) for c in piece)
        return pieces


def _piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of every piece: U+2581 is a space, and a byte piece ``<0xHH>`` that byte."""
    return [
        bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]


class Aligner:
    """Aligns a byte-level tokenizer (A) with a sentence-piece model (B), which puts a space before each text."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self._a = _PlainTextEncoder(path_a)
        self._b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_a, self.bytes_b = Strings(self._a.token_bytes()), Strings(_piece_bytes(self._b))
        ids = max(len(self.bytes_a.size), len(self.bytes_b.size))
        # Each id in decimal after each of the four marks that may stand before it.
        self._marked = Strings([mark + b"%d" % i for mark in (b";", b",", b"|", b"") for i in range(ids)])
        self._ids = ids
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[int, int] = {}  # by a 64-bit code of both tuples of ids
        self._texts: list[bytes] = []
        self._groups = np.zeros(0, dtype=np.int64)
        self._starts = np.zeros(1, dtype=np.int64)
        self._links = np.zeros(0, dtype=np.int64)

    def align(self, a: Tokens, b: Tokens) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """For windows whose joined bytes are equal on both sides: the groups as text, how many
        there are, the linked pairs of ids of all windows, and where each window's pairs begin and end.

        A pair is one number, the A id times the larger vocabulary's size plus the B id.  Two tokens are linked if their bytes overlap.
        """
        end_a, end_b = np.cumsum(self.bytes_a.size[a.ids]), np.cumsum(self.bytes_b.size[b.ids])
        flags = np.zeros((2, int(end_a[-1]) + 1), dtype=bool)
        flags[0, end_a] = True
        flags[1, end_b] = True
        shared_a, shared_b = flags[1, end_a], flags[0, end_b]
        # Every end of either side closes one stretch of bytes that lies in one token of each.
        stretch = np.flatnonzero(flags[0] | flags[1])
        pairs = a.ids[np.searchsorted(end_a, stretch)] * self._ids + b.ids[np.searchsorted(end_b, stretch)]
        links = np.concatenate(([0], np.searchsorted(stretch, end_a[a.bounds[1:] - 1], side="right")))

        first_a, first_b = np.concatenate(([True], shared_a[:-1])), np.concatenate(([True], shared_b[:-1]))
        group_a, group_b = np.cumsum(first_a), np.cumsum(first_b)
        in_a, in_b = np.bincount(group_a, minlength=2), np.bincount(group_b, minlength=2)
        order = np.zeros(len(a.ids) + len(b.ids), dtype=np.int64)
        mark = np.where(first_a, 0, 1)
        mark[a.bounds[:-1]] = 3
        order[np.arange(len(a.ids)) + np.cumsum(in_b)[group_a - 1]] = mark * self._ids + a.ids
        order[np.arange(len(b.ids)) + np.cumsum(in_a)[group_b]] = np.where(first_b, 2, 1) * self._ids + b.ids
        text = self._marked.join(order).tobytes()
        at = _bounds(self._marked.size[order])[a.bounds + b.bounds].tolist()
        groups = np.diff(np.concatenate(([0], group_a[a.bounds[1:] - 1])))
        return [text[i:j] for i, j in zip(at, at[1:], strict=False)], groups, pairs, links

    def _window_slots(self, a: Tokens, b: Tokens) -> np.ndarray:
        """Where each window's alignment is kept; those not yet known are aligned together."""
        if len(self._slots) > MAX_WINDOWS:
            self._forget()
        size_a, size_b = np.diff(a.bounds), np.diff(b.bounds)
        code = np.zeros(len(size_a), dtype=np.uint64)
        for ids, bounds, size in ((a.ids, a.bounds, size_a), (b.ids, b.bounds, size_b)):
            place = (np.arange(len(ids)) - np.repeat(bounds[:-1], size)).astype(np.uint64)
            code = scanning.mix(code + np.add.reduceat(scanning.mix((place << np.uint64(32)) + ids.astype(np.uint64) + np.uint64(1)), bounds[:-1]))
        code, at, window = np.unique(code, return_index=True, return_inverse=True)
        keys = code.tolist()
        slots = np.fromiter(map(self._slots.get, keys, repeat(-1)), dtype=np.int64, count=len(keys))
        new = np.flatnonzero(slots < 0)
        if len(new):
            texts, groups, pairs, links = self.align(a.only(at[new]), b.only(at[new]))
            slots[new] = np.arange(len(self._texts), len(self._texts) + len(new))
            self._slots.update(zip(code[new].tolist(), slots[new].tolist(), strict=True))
            self._texts += texts
            self._groups = np.concatenate((self._groups, groups))
            self._starts = np.concatenate((self._starts, self._starts[-1] + links[1:]))
            self._links = np.concatenate((self._links, pairs))
        return slots[window]

    def _windows(self, a: Tokens, b: Tokens) -> tuple[Tokens, Tokens, np.ndarray]:
        """Both sides cut at the anchors and at the ends of texts, and the text of each window."""
        end_a, end_b = np.cumsum(self.bytes_a.size[a.ids]), np.cumsum(self.bytes_b.size[b.ids])
        flags = np.zeros((2, int(end_a[-1]) + 1), dtype=bool)  # ends that a space or another text follows
        for side, end, ids, strings, bounds in ((0, end_a, a.ids, self.bytes_a, a.bounds), (1, end_b, b.ids, self.bytes_b, b.bounds)):
            flags[side, end[:-1][strings.spaced[ids[1:]]]] = True
            flags[side, end[bounds[1:] - 1]] = True
        anchors = np.flatnonzero(flags[0] & flags[1])
        cut_a = np.concatenate(([0], np.searchsorted(end_a, anchors) + 1))
        cut_b = np.concatenate(([0], np.searchsorted(end_b, anchors) + 1))
        return Tokens(a.ids, cut_a), Tokens(b.ids, cut_b), np.searchsorted(a.bounds, cut_a[:-1], side="right") - 1

    def _comparable(self, chunk: scanning.Chunk, a: Tokens, b: Tokens) -> np.ndarray:
        """Texts that aren't empty and that the bytes of either side's tokens give back, after a space."""
        size = np.diff(chunk.offsets)
        good = size > 0
        for tokens, strings in ((a, self.bytes_a), (b, self.bytes_b)):
            total = _bounds(strings.size[tokens.ids])[tokens.bounds]
            good &= np.diff(total) == size + 1
        for tokens, strings in ((a, self.bytes_a), (b, self.bytes_b)):
            texts = np.flatnonzero(good)
            joined = strings.join(tokens.only(texts).ids)
            begin = _bounds(size[texts] + 1)
            want = np.full(len(joined), _SPACE, dtype=np.uint8)
            own = np.ones(len(joined), dtype=bool)
            own[begin[:-1]] = False
            want[own] = chunk.data[ranges(chunk.offsets[:-1][texts], size[texts])]
            wrong = _bounds(joined != want)[begin]
            good[texts[np.diff(wrong) > 0]] = False
        return np.flatnonzero(good)

    def describe(self, column: pa.Array) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Per group of texts: index of the first, and the columns of ``ADDED``."""
        for chunk in scanning.chunks(column):
            texts = [t or "" for t in column.slice(chunk.first, len(chunk)).to_pylist()]
            spaced = pa.array([" " + t for t in texts], pa.large_string())
            parts = list(self._a.encode(spaced))
            a = Tokens(np.concatenate([ids for _, ids, _ in parts]).astype(np.int64), _bounds(np.concatenate([np.diff(at) for _, _, at in parts])))
            lists = self._b.encode(texts, num_threads=1)
            size = np.array(list(map(len, lists)), dtype=np.int64)
            b = Tokens(np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=int(size.sum())), _bounds(size))
            yield chunk.first, self._describe(len(chunk), self._comparable(chunk, a, b), a, b)

    def _describe(self, n: int, texts: np.ndarray, a: Tokens, b: Tokens) -> pa.RecordBatch:
        counts = np.zeros((4, n), dtype=np.int64)
        digests, found, times, kinds = [""] * n, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), self._ids**2
        if len(texts):
            a, b = a.only(texts), b.only(texts)
            window_a, window_b, owner = self._windows(a, b)
            slots = self._window_slots(window_a, window_b)
            links = self._starts[slots + 1] - self._starts[slots]
            counts[:, texts] = (np.diff(a.bounds), np.diff(b.bounds), np.bincount(owner, self._groups[slots]), np.bincount(owner, links))
            at, order = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist(), slots.tolist()
            for i, text in enumerate(texts.tolist()):
                digests[text] = hashlib.sha256(b";".join(map(self._texts.__getitem__, order[at[i] : at[i + 1]]))).hexdigest()
            pairs = self._links[ranges(self._starts[slots], links)]
            found, times = np.unique(np.repeat(texts[owner], links) * kinds + pairs, return_counts=True)
        ends = pa.array(np.searchsorted(found, np.arange(n + 1) * kinds), pa.int32())
        pairs = found % kinds
        lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (pairs // self._ids, pairs % self._ids, times)]
        return pa.RecordBatch.from_arrays([*map(pa.array, counts), pa.array(digests), *lists], [c.split()[0] for c in ADDED.split(", ")])


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``docs`` with the columns of ``ADDED``: how both tokenizers cut each whole ``text``.

    ``linked_a``, ``linked_b`` and ``times`` list the distinct pairs of ids whose tokens
    overlap, and how often each pair does in the text.  ``groups_sha256`` is the digest of
    the groups between shared ends, as in ``a1,a2|b1;a3|b2,b3``.  A text that is NULL or empty,
    or that the tokens don't give back byte for byte, has zeros, empty lists and an empty
    digest.  Input columns with the name of an added one are replaced; all rows are kept.
    """
    names = [c.split()[0] for c in ADDED.split(", ")]
    kept = docs.drop(*names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pc.cast(batch.column("text"), pa.large_string())
            for first, found in aligner(path_a, path_b).describe(column):
                own = batch.slice(first, found.num_rows)
                yield pa.RecordBatch.from_arrays([*own.columns, *found.columns], [*own.schema.names, *names])

    return map_batches(kept, align, with_columns(kept, ADDED))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``linked_a``, ``linked_b``, ``n_docs`` (rows that hold the pair), ``is_best`` (no other pair of that A id is in more)."""
    pairs = aligned.select(F.inline(F.arrays_zip("linked_a", "linked_b")))
    counts = pairs.groupBy("linked_a", "linked_b").agg(F.count(F.lit(1)).alias("n_docs")).checkpoint()
    best = counts.groupBy("linked_a").agg(F.max("n_docs").alias("most"))
    return counts.join(best, "linked_a").select("linked_a", "linked_b", "n_docs", (F.col("n_docs") == F.col("most")).alias("is_best"))


def with_link_counts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the counts and digest of :func:`align_tokens`, ``n_best`` and ``count_sum``.

    ``count_sum`` adds up, over all links of the text, how many texts of the corpus hold
    that pair of ids; ``n_best`` counts the links whose pair is the most frequent of its A id,
    ties included.  Texts are encoded once and their links written to the shared folder.
    Counts that are too many to be sent to every executor are joined by a shuffle.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = new_run_dir(spark, "token-links")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    align_tokens(rows, path_a, path_b).drop("text").write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    counts = pair_counts(aligned).checkpoint()
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.inline(F.arrays_zip("linked_a", "linked_b", "times"))).join(counts, ["linked_a", "linked_b"])
    sums = links.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")
    )
    zero = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"
    )
