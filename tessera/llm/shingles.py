"""Sets of hashed word shingles, for whole columns of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tessera.llm import scanning

WORDS = 5
_FACTORS = scanning.mix(np.arange(1, 2 * WORDS + 1, dtype=np.uint64) << np.uint64(8)) | np.uint64(1)


def shingle_sets(chunk: scanning.Chunk) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of five words.

    Words end at white space; capitals A to Z count as small letters.  A text of fewer
    words has the whole sequence as its only shingle, a text without words has none.
    """
    w = scanning.words(chunk, scanning.NOT_SPACE)
    bounds = w.bounds(len(chunk))
    count = np.diff(bounds)
    runs = np.zeros(max(0, len(w.hash) - WORDS + 1), dtype=np.uint64)
    for i in range(WORDS):
        runs += w.hash[i : i + len(runs)] * _FACTORS[i]
    runs = scanning.mix(runs)
    for a, n in zip(bounds[:-1].tolist(), count.tolist(), strict=True):
        if n >= WORDS:
            yield np.unique(runs[a : a + n - WORDS + 1])
        elif n:
            yield scanning.mix((w.hash[a : a + n] * _FACTORS[WORDS : WORDS + n]).sum(keepdims=True) + np.uint64(n))
        else:
            yield np.zeros(0, dtype=np.uint64)
