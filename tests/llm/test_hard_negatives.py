"""Hard negatives against a plain search over all scores.  All vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as hn


def expected(rows: list[tuple], step: int) -> list[tuple]:
    whole = [(i, [math.floor(256 * float(x)) for x in v], label) for i, v, label in rows]
    out = []
    for a, va, la in whole:
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v, strict=True)), i, label) for i, v, label in whole if i != a)
        for p, positive, _ in [s for s in scored if s[2] == la][:5]:
            fitting = [(-s, i) for s, i, label in scored if label != la and -30 * p <= -100 * s <= -90 * p]
            out += [(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(fitting[:10], 1)]
    return sorted(out)


def made(width: int, count: int) -> list[tuple]:
    rng = np.random.default_rng(width)
    v = rng.standard_normal((count, width))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    v[count // 2 : count // 2 + count // 4] = v[0]  # many equal vectors, and so many ties
    v[count - 1] = 0
    return [(i, [float(x) for x in v[i]], int(rng.integers(0, 4))) for i in range(count)]


SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("width", [64, 5, 70])
def test_results_equal_plain_search(spark, width, monkeypatch):
    monkeypatch.setattr(hn, "ROWS_AT_ONCE", 20)
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 7)
    monkeypatch.setattr(hn, "PAIRS_AT_ONCE", 50)
    rows = made(width, 200)
    nan, inf = float("nan"), float("inf")
    odd = [(1000, None, 1), (1010, [nan] * width, 1), (1020, [inf] * width, 1), (1030, [None] * width, 1), (1040, [1.0], 1),
           (1050, [0.1] * width, None), (None, [0.1] * width, 1), (1060, [1e30] * width, 1), rows[3]]
    df = spark.createDataFrame(rows + odd, SCHEMA).withColumn("rank", F.lit("x")).repartition(3)
    assert sorted(map(tuple, hn.hard_negatives(df, F.col("vec_id") % 10 == 0).collect())) == expected(rows, 10)


def test_too_few_rows(spark):
    df = spark.createDataFrame(made(8, 3), SCHEMA)
    assert hn.hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hn.hard_negatives(df.withColumn("label", F.lit(1)), F.lit(True)).count() == 0
    assert hn.hard_negatives(df, F.lit(None).cast("boolean")).count() == 0


def test_intervals_hold_the_score_and_rule_out_most_rows():
    rng = np.random.default_rng(2)
    v = np.floor(256 * rng.standard_normal((3000, 64)) / 8).astype(np.int64)
    codes, lengths = hn.encode(v)
    rows = hn.Coded(np.arange(3000), np.zeros(3000), v, codes, lengths)
    estimate, slack = hn.intervals(v[:50], rows)
    exact = v[:50] @ v.T
    assert (np.abs(estimate - exact) <= slack).all()
    fifth = np.partition(estimate - slack, -6, axis=1)[:, [-6]]
    assert (estimate + slack >= fifth).mean() < 0.05
