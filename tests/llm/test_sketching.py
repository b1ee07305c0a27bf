"""Near-duplicate groups against a comparison of all pairs.  All texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tessera.llm import sketching


def runs(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(rows: list[tuple[int, str | None]]) -> list[tuple]:
    sets = [runs(text) for _, text in rows]
    group = [i for i, _ in rows]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g, i == g) for (i, _), s, g in zip(rows, sets, group, strict=True)]


def changed(rng: random.Random, text: str, words: int) -> str:
    """A near copy: some words of the text replaced."""
    out = text.split()
    for i in rng.sample(range(len(out)), words):
        out[i] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(8)
    own = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice([2, 5, 9, 40, 150, 400]))) for _ in range(60)]
    near = [changed(rng, t, max(1, len(t.split()) * k // 100)) for t in own if len(t.split()) > 30 for k in (1, 2, 3, 5, 8)]
    chain = [" ".join(f"c{i}" for i in range(a, a + 200)) for a in range(0, 300, 15)]  # only neighbours are alike
    return [*own, *near, *chain, *own[:6], own[7].upper(), None, "", " \n ", "one", "One", "a b", " ".join(own)]


@pytest.mark.parametrize("at_once", [(20_000, 1_000_000), (7, 900)])
def test_groups_equal_all_pairs(spark, texts, at_once, monkeypatch):
    monkeypatch.setattr(sketching, "SKETCHES_AT_ONCE", at_once[0])
    monkeypatch.setattr(sketching, "SHINGLES_AT_ONCE", at_once[1])
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, n int").repartition(3)
    assert sorted(map(tuple, sketching.near_duplicates(docs).collect())) == expected(rows)


def test_missing_and_repeated_ids_and_no_rows(spark):
    text = "some words that are long enough to count"
    docs = spark.createDataFrame([(4, text), (4, "other words"), (4, text), (None, text), (None, "alone"), (2, text)], "doc_id long, text string")
    found = sorted(map(tuple, sketching.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(4, 5, 2, False)] * 2 + [(4, 1, 4, True), (None, 5, 2, True), (None, 1, None, True), (2, 5, 2, True)], key=str)
    assert sketching.near_duplicates(docs.limit(0)).count() == 0


def test_equal_cells_follow_the_similarity():
    rng = np.random.default_rng(1)
    for shared, own in ((1, 0), (3, 1), (40, 30), (4000, 500)):
        a, b, c = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (shared, own, own))
        sketch = sketching.sketches([np.concatenate((a, b)), np.concatenate((a, c))])
        assert (sketch != sketching._EMPTY).all()
        alike = shared / (shared + 2 * own)
        assert abs((sketch[0] == sketch[1]).mean() - alike) <= 5 * (alike * (1 - alike) / sketching.CELLS) ** 0.5
    assert sketching.band_length(80) == 5
