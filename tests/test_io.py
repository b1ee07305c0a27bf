"""Readers and writers round-trip their data."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tessera.sources import writers


def test_key_values_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 2), ("b", 1)], "word string, n long")
    out = str(tmp_path / "kv")
    writers.write_key_values(df, out, "word", "n")
    back = writers.read_key_values(spark, out, "word string, n long")
    assert sorted(tuple(r) for r in back.collect()) == [("a", 2), ("b", 1)]
    writers.write_key_values(df.limit(0), f"{out}-empty", "word", "n")
    empty = writers.read_key_values(spark, f"{out}-empty", "word string, n long")
    assert empty.count() == 0 and empty.dtypes == df.dtypes


def test_sorted_delimited_files(spark, tmp_path):
    df = spark.range(0, 200).select((200 - F.col("id")).alias("user_id"), (F.col("id") % 3).alias("part"))
    out = str(tmp_path / "sorted")
    writers.write_delimited(df, out, sort_by=["user_id"], partition_by=["part"])
    for part in os.listdir(out):
        if not part.startswith("part="):
            continue
        for name in sorted(os.listdir(os.path.join(out, part))):
            if name.endswith(".csv"):
                values = [int(x) for x in open(os.path.join(out, part, name)).read().split()]
                assert values == sorted(values)


def test_table_snapshot_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    out = str(tmp_path / "snap")
    writers.write_table(df, out, partition_by=["v"])
    back = spark.read.parquet(out)
    assert sorted((r["k"], r["v"]) for r in back.collect()) == [(1, None), (2, "x")]


def test_year_snapshot_reads_back_as_input(spark, sf0001, tmp_path):
    from collections import Counter

    from tessera.plans import ratings
    from tessera.sources import tables

    r = tables.ratings(spark, sf0001)
    out = str(tmp_path / "by_year")
    counts = ratings.snapshot_by_year(r, out)
    back = spark.read.parquet(out).select(*r.columns)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, r.collect()))
    assert sum(x["n"] for x in counts.collect()) == r.count()


def test_parse_job_writes_records_and_quarantine(spark, sf0001, tmp_path):
    from tessera.operators.access_log import PARSED_SCHEMA
    from tessera.plans import access
    from tessera.sources import tables

    lines = tables.access_lines(spark, sf0001)
    result = access.parse_to_tables(lines, str(tmp_path / "parsed"))
    assert result.reconciles and result.quarantined_rows > 0 and result.valid_rows > 0
    assert result.records.schema == PARSED_SCHEMA
    assert result.quarantine.columns == ["file_name", "line_no", "value"]
