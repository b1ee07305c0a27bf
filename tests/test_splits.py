"""Numbering, folds, holdouts and samples."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.operators import indexing, sampling
from tessera.plans import ratings
from tessera.sources import tables


def test_with_index_is_consecutive_with_a_hot_key(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3 == 0).cast("int").alias("k"), "id")
    idx = indexing.with_index(df, ["k", "id"], "i", partitions=7)
    rows = idx.orderBy("i").collect()
    assert [r["i"] for r in rows] == list(range(5000))
    assert [(r["k"], r["id"]) for r in rows] == sorted((r["k"], r["id"]) for r in rows)


def test_number_within_hot_key(spark):
    df = spark.range(0, 3000).select(F.when(F.col("id") < 2500, 1).otherwise(F.col("id")).alias("u"), "id")
    seq = indexing.number_within(df, "u", ["id"], "seq")
    hot = [r["seq"] for r in seq.filter("u = 1").orderBy("id").collect()]
    assert hot == list(range(1, 2501))
    assert seq.filter("u <> 1").agg(F.max("seq")).first()[0] == 1


def test_holdout_cap_follows_global_order(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("b", 4)], "user_id string, t int")
    out = sampling.mark_holdout(df, sampling.holdout_rows(df, "user_id", ["t"], ["t"], start=1, stop=2, max_test=3)).orderBy("t").collect()
    assert [r["split"] for r in out] == ["test", "test", "test", "base"]


def test_folds_are_contiguous_and_complete(spark, sf0001):
    r = tables.ratings(spark, sf0001)
    folded = ratings.five_folds(r)
    sizes = [x["count"] for x in folded.groupBy("fold").count().orderBy("fold").collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1 and sum(sizes) == r.count()


def test_holdout_splits_are_disjoint_and_complete(spark, sf0001):
    r = tables.ratings(spark, sf0001)
    split = ratings.holdout(r, 1, 10, 50)
    assert split.count() == r.count()
    assert split.filter("split = 'test'").count() == 50


def test_samples(spark, sf0001):
    r = tables.ratings(spark, sf0001)
    n = r.count()
    s = sampling.sample(r, 0.1, 3)
    assert abs(s.count() - 0.1 * n) <= 5 * (n * 0.1 * 0.9) ** 0.5
    assert s.subtract(r).count() == 0
    exact = sampling.sample_n(r, 25, 5)
    assert exact.count() == 25
    assert sorted(map(tuple, exact.collect())) == sorted(map(tuple, sampling.sample_n(r, 25, 5).collect()))
    assert sampling.sample_n(r, n + 10, 5).count() == n


def test_samples_by_file_position_move_no_rows(spark, sf0001):
    r = tables.ratings(spark, sf0001)
    n, by = r.count(), sampling.FILE_POSITION
    kept = sampling.sample(r, 0.2, 3, by=by)
    rows = sorted(map(tuple, kept.collect()), key=str)
    assert rows == sorted(map(tuple, sampling.sample(r, 0.2, 3, by=by).collect()), key=str)
    assert abs(len(rows) - 0.2 * n) <= 5 * (n * 0.2 * 0.8) ** 0.5 and kept.exceptAll(r).count() == 0
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
    exact = sampling.sample_n(r, 40, 5, by=by)
    assert exact.count() == 40 and exact.exceptAll(r).count() == 0 and sampling.sample_n(r, n + 1, 5, by=by).count() == n


def test_key_split_is_disjoint(spark):
    df = spark.range(0, 1000)
    a, b = sampling.split(df, (0.7, 0.3), seed=1, key=F.col("id"))
    assert a.count() + b.count() == 1000 and a.intersect(b).count() == 0


def test_ingest_reconciles(spark, data_root, tmp_path):
    raw = tables.ratings(spark, f"{data_root}/odd")
    result = ratings.ingest_ratings(raw, str(tmp_path / "ingest"))
    assert result.reconciles
    assert result.quarantine.filter(F.col("reason").isNull()).count() == 0


def test_sample_with_replacement_draws_exactly_n(spark):
    df = spark.range(0, 10).select(F.col("id").alias("v"))
    out = sampling.sample_n_with_replacement(df, 50, 3)
    vals = [r["v"] for r in out.collect()]
    assert len(vals) == 50 and set(vals) <= set(range(10)) and len(set(vals)) < 50


def test_fold_files_hold_test_and_base_sets(spark, sf0001, tmp_path):
    out = str(tmp_path / "folds")
    folded = ratings.rating_five_folds(spark, sf0001, out_dir=out)
    n = folded.count()
    back = spark.read.option("sep", "\t").csv(out)
    for k in range(1, 6):
        test = back.filter((F.col("set") == "test") & (F.col("fold") == k)).count()
        base = back.filter((F.col("set") == "base") & (F.col("fold") == k)).count()
        assert test == folded.filter(F.col("fold") == k).count() and test + base == n


def test_number_within_keeps_null_keys(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 5)], "k string, t int")
    rows = sorted((r["k"] or "", r["t"], r["seq"]) for r in indexing.number_within(df, "k", ["t"], "seq").collect())
    assert rows == [("", 1, 1), ("", 2, 2), ("a", 5, 1)]


def test_samples_do_not_depend_on_how_rows_are_split(spark):
    rows = spark.range(500).selectExpr("id % 100 AS a", "cast(id % 7 AS double) AS b")
    for draw in (lambda df: sampling.sample(df, 0.3, 4), lambda df: sampling.sample_n(df, 120, 4)):
        one, many = (sorted(map(tuple, draw(rows.repartition(n)).collect())) for n in (1, 9))
        assert one == many
    same = spark.range(1000).selectExpr("1 AS v")
    assert 200 < sampling.sample(same, 0.3, 1).count() < 400
    assert sampling.sample_n(same, 120, 1).count() == 120


def test_samples_spread_large_results_and_frequent_rows(spark, monkeypatch):
    same = spark.range(1000).selectExpr("1 AS v")
    monkeypatch.setattr(sampling, "COPIES_AT_ONCE", 30)
    assert sampling.sample(same, 1.0, 1).groupBy(F.spark_partition_id()).count().count() > 1
    rows = spark.range(3000).selectExpr("id % 900 AS v")
    large = sampling.sample_n(rows, 2000, 1)
    assert large.count() == 2000 and large.exceptAll(rows).count() == 0
    assert large.groupBy(F.spark_partition_id()).count().count() > 1


def test_sample_with_replacement_repeats_rows(spark):
    rows = spark.range(4000)
    for fraction in (0.5, 3.0):
        drawn = sampling.sample(rows, fraction, 2, replace=True)
        times = [r["count"] for r in drawn.groupBy("id").count().collect()]
        assert abs(sum(times) - 4000 * fraction) < 5 * (4000 * fraction) ** 0.5
        assert abs(4000 - len(times) - 4000 * math.exp(-fraction)) < 5 * (4000 * math.exp(-fraction)) ** 0.5
        assert drawn.exceptAll(sampling.sample(rows.repartition(7), fraction, 2, replace=True)).count() == 0
    assert sampling.sample(rows, 0, 2, replace=True).count() == 0
