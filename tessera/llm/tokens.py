"""Token ids of whole texts from a tokenizer file, at the cost of its distinct words.

Texts are cut where every supported tokenizer starts a new piece anyway: before a
single space or line end, and between a letter and a punctuation mark.  Each distinct
piece is encoded once and kept, so that repeated words cost a look-up.  When the store
is full, words that came only once make room; frequent ones stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm import scanning

#: Pieces kept by one Python worker; beyond this, those that didn't come back are dropped.
MAX_PIECES = 1_000_000
_LETTER = scanning.byte_class((65, 90), (97, 122))
#: Second bytes of the letters from À to ÿ, whose first byte is 0xC3.
_ACCENTED = scanning.byte_class((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE, _LINE, _MARK = 1, 2, 3
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[32], _KIND[10], _KIND[list(b",.;:!?")] = _SPACE, _LINE, _MARK
_VISIBLE = scanning.byte_class((0x21, 0x7E), (0x80, 0xFF))
#: First bytes of the characters beyond ASCII that may be white space (U+0085, U+00A0, U+1680, U+2000.. and U+3000).
_MAYBE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: The visible character that stands for each byte in a byte-level vocabulary.
_seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = np.zeros(256, dtype="<u2")
BYTE_CHARACTERS[_seen] = _seen
BYTE_CHARACTERS[BYTE_CHARACTERS == 0] = np.arange(256, 512 - len(_seen))
_open: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file; it keeps the pieces seen so far."""
    if path not in _open:
        _open[path] = TextEncoder(path)
    return _open[path]


def cuts(chunk: scanning.Chunk) -> np.ndarray:
    """Where pieces begin: at every text, and where a tokenizer surely begins a new piece."""
    data, n = chunk.data, len(chunk.data)
    at = np.flatnonzero(_KIND[data[:-1]])
    at = at[at > 2]
    kind, before, after = _KIND[data[at]], data[at - 1], data[at + 1]
    # The character before or after may be a space of two or three bytes; such places are left alone.
    safe = _VISIBLE[before] & _VISIBLE[after] & ~_MAYBE_SPACE[after]
    safe &= (before < 0x80) | ~(_MAYBE_SPACE[data[at - 2]] | _MAYBE_SPACE[data[at - 3]])
    flags = np.zeros(n + 1, dtype=bool)
    flags[at[safe & (kind < _MARK) | _LETTER[before] & (kind == _MARK)]] = True
    flags[at[safe & (kind == _LINE)] + 1] = True
    flags[chunk.offsets] = True
    flags[n] = False
    return np.flatnonzero(flags)


class PieceStore:
    """Token ids of pieces, found by the pieces' 64-bit hashes, for whole arrays at a time."""

    def __init__(self) -> None:
        self._clear(1 << 16)

    def __len__(self) -> int:
        return self._n

    def _clear(self, room: int) -> None:
        self._n = 0
        self._table = np.full(4 * room, -1, dtype=np.int32)  # numbers of pieces, each at its hash or the next free place
        self._hashes = np.zeros(room, dtype=np.uint64)
        self._returned = np.zeros(room, dtype=bool)
        self._starts = np.zeros(room + 1, dtype=np.int64)
        self._ids = np.zeros(4 * room, dtype=np.uint32)

    def _enter(self, first: int) -> None:
        numbers, mask = np.arange(first, self._n, dtype=np.int32), len(self._table) - 1
        place = (self._hashes[first : self._n] & np.uint64(mask)).astype(np.int64)
        while len(numbers):
            free = self._table[place] < 0
            self._table[place[free]] = numbers[free]
            left = self._table[place] != numbers
            numbers, place = numbers[left], (place[left] + 1) & mask

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece; -1: not kept."""
        mask = len(self._table) - 1
        place = (hashes & np.uint64(mask)).astype(np.int64)
        numbers = self._table[place]
        other = np.flatnonzero((numbers >= 0) & (self._hashes[numbers] != hashes))
        while len(other):
            place[other] = (place[other] + 1) & mask
            numbers[other] = now = self._table[place[other]]
            other = other[(now >= 0) & (self._hashes[now] != hashes[other])]
        self._returned[numbers[numbers >= 0]] = True
        return numbers

    def add(self, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Keep pieces with ``sizes`` ids each, all of them new and different; returns their numbers."""
        first, self._n = self._n, self._n + len(hashes)
        used = int(self._starts[first])
        while used + len(ids) > len(self._ids):
            self._ids = np.concatenate((self._ids, np.zeros_like(self._ids)))
        grows = self._n > len(self._hashes)
        while self._n > len(self._hashes):
            self._hashes = np.concatenate((self._hashes, np.zeros_like(self._hashes)))
            self._returned = np.concatenate((self._returned, np.zeros_like(self._returned)))
            self._starts = np.concatenate((self._starts, np.zeros(len(self._starts) - 1, dtype=np.int64)))
        self._hashes[first : self._n] = hashes
        self._starts[first + 1 : self._n + 1] = used + np.cumsum(sizes)
        self._ids[used : used + len(ids)] = ids
        if grows:
            self._table = np.full(4 * len(self._hashes), -1, dtype=np.int32)
        self._enter(0 if grows else first)
        return np.arange(first, self._n)

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces one after another, and where each piece's begin, with their end."""
        start = self._starts[numbers]
        bounds = np.concatenate(([0], np.cumsum(self._starts[numbers + 1] - start)))
        take = np.repeat(start - bounds[:-1], np.diff(bounds))
        take += np.arange(len(take))
        return self._ids[take], bounds

    def drop_rare(self, most: int) -> None:
        """Keep only pieces that were found again since the last time, the ``most`` oldest of them."""
        kept = np.flatnonzero(self._returned[: self._n])[:most]
        hashes, (ids, bounds) = self._hashes[kept], self.ids_of(kept)
        self._clear(1 << 16)
        self.add(hashes, np.diff(bounds), ids)


class TextEncoder:
    """``encode`` equals ``Tokenizer.encode_batch(texts, add_special_tokens=False)``.

    Supported are byte-level tokenizers whose pieces never join letters with
    punctuation or reach over white space; others are refused.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._folds = "Lowercase" in repr(self._tokenizer.normalizer)
        if "ByteLevel" not in repr(self._tokenizer.pre_tokenizer):
            raise ValueError(f"{path} is not a byte-level tokenizer")
        self._model = self._tokenizer.model
        self._drops_space = not self._tokenizer.encode(" ", add_special_tokens=False).ids
        self._store = PieceStore()

    def _encode_pieces(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[list[int]]:
        """Ids of byte ranges.  Words of Latin letters go straight to the model, written as its vocabulary writes them."""
        accented = (data[:-1] == 0xC3) & _ACCENTED[data[1:]]
        letter = _LETTER[data]
        letter[:-1] |= accented
        letter[1:] |= accented
        others = np.concatenate(([0], np.cumsum(~letter)))
        word = start + (data[start] == 32)
        plain = (word < end) & (others[word] == others[end])
        raw, known = data.tobytes(), data
        if self._folds:
            known = _LOWER[data]
            known[1:][accented & (data[1:] < 0x9F)] += 32
        written = BYTE_CHARACTERS[known].tobytes().decode("utf-16-le")
        begin = np.where(plain, word, start) if self._drops_space else start
        tokenize, encode = self._model.tokenize, self._tokenizer.encode
        return [
            [t.id for t in tokenize(written[i:j])] if p else encode(raw[i:j].decode("utf-8", "replace"), add_special_tokens=False).ids
            for i, j, p in zip(begin.tolist(), end.tolist(), plain.tolist(), strict=True)
        ]

    def _encode_chunk(self, chunk: scanning.Chunk, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        store = self._store
        if len(store) > MAX_PIECES:
            store.drop_rare(MAX_PIECES // 2)
        start = cuts(chunk) if len(chunk.data) else np.zeros(0, dtype=np.int64)
        end = np.append(start[1:], len(chunk.data))[: len(start)]
        hashes = scanning.hashes(chunk, start, end)
        pieces = store.find(hashes)
        new = np.flatnonzero(pieces < 0)
        if len(new):
            keys, at, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            found = self._encode_pieces(chunk.data, start[new[at]], end[new[at]])
            sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            ids = np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes.sum()))
            pieces[new] = store.add(keys, sizes, ids)[which]
        ids, bounds = store.ids_of(pieces)
        bounds = bounds[np.searchsorted(start, chunk.offsets)]
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
        return ids, bounds

    def encode(self, column: pa.Array | pa.ChunkedArray, end_id: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per group of texts: index of the first, ids of all (uint32), and where each text's ids begin and end.

        ``end_id`` follows the ids of every text.  NULL and empty texts have no ids of their own.
        """
        for chunk in scanning.chunks(column):
            yield chunk.first, *self._encode_chunk(chunk, end_id)
