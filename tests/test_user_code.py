"""Aggregates and table functions of a user's own, and the ledger sink.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tessera.operators.extensions import fold_by_key
from tessera.plans import ratings, stations
from tessera.sources import ledger


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("keys_at_once", [1, 100_000])
def test_user_aggregate_does_not_depend_on_partitions(spark, partitions, keys_at_once):
    rng = random.Random(4)
    rows = [(rng.choice([None, 7, 7, 7, (1 << 60) + 1, *range(20)]), rng.randrange(100)) for _ in range(900)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(partitions)
    found = fold_by_key(
        df, "k", lambda state, part: max(state or (0, 0), (int(part["v"].max()), len(part))), max,
        lambda state: [(state[0], str(state[0]))] if state[0] % 2 else [], "top long, text string", keys_at_once=keys_at_once)
    tops = {k: max(v for q, v in rows if q == k) for k, _ in rows}
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(k, v, str(v)) for k, v in tops.items() if v % 2], key=str)
    assert fold_by_key(df.limit(0), "k", max, max, lambda s: [(1,)], "n int").count() == 0


def test_dry_spells_equal_plain_python():
    import pandas as pd

    rng, epoch = random.Random(2), dt.date(1970, 1, 1)
    for _ in range(200):
        rows = [(rng.randrange(19000, 19060), rng.choice([0, 0, 0, 5, -1])) for _ in range(rng.randrange(1, 90))]
        wet = {d for d, v in rows if v > 0}
        dry = {d for d, _ in rows} - wet
        want = max(((next(n for n in range(1, 99) if d + n not in dry), -d) for d in dry if d - 1 not in dry), default=None)
        cut = rng.randrange(len(rows) + 1)
        parts = [stations.DrySpell.step(None, pd.DataFrame(p, columns=["day", "value"])) for p in (rows[:cut], rows[cut:]) if p]
        found = list(stations.DrySpell.finish(parts[0] if len(parts) == 1 else stations.DrySpell.merge(*parts)))
        assert found == ([(want[0], epoch + dt.timedelta(days=-want[1]), epoch + dt.timedelta(days=-want[1] + want[0] - 1))] if want else [])


def test_longest_rising_streak_of_each_user():
    rng = random.Random(3)
    for _ in range(200):
        rows = [{"user_id": 5, "rating": rng.randrange(1, 6), "rated_at": rng.choice([None, i])} for i in range(rng.randrange(1, 25))]
        best = None
        for i in range(len(rows)):
            j = i
            while j + 1 < len(rows) and rows[j + 1]["rating"] > rows[j]["rating"]:
                j += 1
            if best is None or j - i + 1 > best[1]:
                best = (5, j - i + 1, rows[i]["rating"], rows[j]["rating"], rows[i]["rated_at"], rows[j]["rated_at"])
        streak = ratings.RisingStreak()
        for row in rows:
            streak.eval(row)
        assert list(streak.terminate()) == [best]


ORDERS = [(1, 2, 12.5), (1, 2, 12.5), (3, 4, None), (None, -5, -0.1), (7, 1 << 60, 1e-7), (8, 8, 1e21)]
SCHEMA = "customer_id long, item_id long, amount double"


def test_ledger_exports_are_complete_or_absent(spark, tmp_path):
    spark.dataSource.register(ledger.LedgerSource)
    path = f"{tmp_path}/books"
    assert spark.read.format("ledger").load(path).count() == 0
    orders = spark.createDataFrame(ORDERS, SCHEMA).repartition(3)
    orders.write.format("ledger").mode("append").save(path)
    first = sorted(os.listdir(path))
    fail = F.when(F.col("item_id") == 8, F.raise_error(F.lit("made up failure"))).otherwise(F.col("amount"))
    with pytest.raises(Exception, match="made up failure"):
        orders.withColumn("amount", fail.cast("double")).write.format("ledger").mode("append").save(path)
    assert sorted(os.listdir(path)) == first and len(first) == 1
    assert sorted(map(tuple, spark.read.format("ledger").load(path).collect()), key=str) == sorted(ORDERS, key=str)
    orders.limit(0).write.format("ledger").mode("append").save(path)
    orders.limit(1).write.format("ledger").mode("append").save(path)
    assert spark.read.format("ledger").load(path).count() == len(ORDERS) + 1
    with pytest.raises(Exception, match="never replaced"):
        orders.write.format("ledger").mode("overwrite").save(path)
    folder = f"{path}/{first[0]}"
    assert sum(int(open(f"{folder}/{name}").read().splitlines()[-1].split(";")[1]) for name in os.listdir(folder)) == len(ORDERS)
    with open(f"{folder}/cut.txt", "w") as file:
        file.write("1;2;3\nEND;2\n")
    with pytest.raises(PythonException, match="holds 1 orders"):
        spark.read.format("ledger").load(path).collect()


def test_ledger_leaves_out_files_of_lost_attempts(tmp_path, monkeypatch):
    """A task that ran twice leaves two files; only the one it reported is published."""
    import pyarrow as pa

    monkeypatch.setattr(ledger, "ORDERS_PER_FILE", 2)
    monkeypatch.setattr(ledger.TaskContext, "get", lambda: type("Context", (), {"partitionId": lambda self: 0})())
    batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ORDERS, strict=True), ledger.COLUMNS.values(), strict=True)], list(ledger.COLUMNS))
    writer = ledger.LedgerWriter(f"file:{tmp_path}/books")
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch.slice(0, 3), batch.slice(3)])), None])
    reader = ledger.LedgerReader(f"{tmp_path}/books")
    parts = reader.partitions()
    rows = [tuple(r.values()) for p in parts for b in reader.read(p) for r in b.to_pylist()]
    assert len(parts) == 3 and sorted(rows, key=str) == sorted(ORDERS, key=str)
