"""Token alignment against a plain search over byte ranges.  All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from tessera.llm import alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PARTS = [*"ab Z,.\n\t'é“—漢1²▁\x00", "  ", " the", " token", "izer", "<|endoftext|>", "<s>", "<0x41>", " don't", "naïve", "🙂"]


def spans(parts: list[bytes]) -> list[tuple[int, int]]:
    ends = [0]
    for p in parts:
        ends.append(ends[-1] + len(p))
    return list(zip(ends, ends[1:], strict=False))


def expected(texts: list[str | None]) -> list[tuple]:
    """Every result by comparing all tokens of a text with each other."""
    plain = Tokenizer.from_file(PATHS[0])
    plain.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    unhidden = byte_characters()
    rows, links = [], []
    for text in texts:
        a = plain.encode(" " + (text or ""), add_special_tokens=False)
        a_bytes = [b"".join(unhidden[c] for c in t) for t in a.tokens]
        b_ids = model.encode(text or "")
        b_bytes = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [model.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        sa, sb = spans(a_bytes), spans(b_bytes)
        links.append([(i, j) for i, (p, q) in zip(a.ids, sa, strict=True) for j, (r, s) in zip(b_ids, sb, strict=True) if max(p, r) < min(q, s)])
        groups, start = [], 0
        for end in sorted({q for _, q in sa} & {s for _, s in sb}):
            sides = ([str(i) for i, (p, _) in zip(ids, at, strict=True) if start <= p < end] for ids, at in ((a.ids, sa), (b_ids, sb)))
            groups.append("|".join(map(",".join, sides)))
            start = end
        rows.append((len(sa), len(sb), len(groups), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(pair for found in links for pair in set(found))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [
        (i, *row[:4], sum(counts[p] == most[p[0]] for p in found), sum(counts[p] for p in found), row[4])
        for i, (row, found) in enumerate(zip(rows, links, strict=True))
    ]


def byte_characters() -> dict[str, bytes]:
    """The bytes behind a vocabulary's characters, read off the tokenizer's own byte step."""
    step = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    letters = [chr(c) for c in (*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000))]
    return {shown: bytes([byte]) for c in letters for shown, byte in zip(step.pre_tokenize_str(c)[0][0], c.encode(), strict=True)}


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    return [*made, *made[:5], None, "", " ", "  two", "trailing ", "plain words and the tokenizer " * 300]


@pytest.mark.parametrize("broadcast", [10**6, 0])
def test_alignment_equals_plain_search(spark, texts, broadcast, monkeypatch):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, alignment.with_link_counts(docs, *PATHS).collect())) == expected(texts)


def test_store_starts_afresh_and_input_columns_stay(spark, texts, monkeypatch):
    monkeypatch.setattr(alignment, "MAX_WINDOWS", 50)
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, times int, `n_a b` string")
    rows = sorted(alignment.align_tokens(docs, *PATHS).collect(), key=lambda r: r["doc_id"])
    assert [(r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups_sha256"]) for r in rows] == [(*w[1:5], w[7]) for w in expected(texts)]
    assert all(r["n_a b"] == "x" and sum(r["times"]) == r["n_links"] for r in rows)


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "same words"), (1, "same words"), (None, None)], "doc_id long, text string")
    assert alignment.with_link_counts(docs.limit(0), *PATHS).count() == 0
    rows = alignment.with_link_counts(docs, *PATHS).collect()
    assert sorted((r["doc_id"] or 0, r["count_sum"]) for r in rows) == [(0, 0), (1, 4), (1, 4)]
