"""Keyed summaries, extremes and whole-table statistics on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tessera.functions.dates import yyyymmdd_to_date
from tessera.operators import summaries


def test_spend_summary_rounds_the_rounded_total(spark):
    df = spark.createDataFrame([(1, 1.00), (1, 2.01), (1, None)], "customer_id long, amount double")
    row = summaries.spend_summary(df, "customer_id", "amount").first()
    assert row["total_amount"] == Decimal("3.01")
    assert row["order_count"] == 2
    assert row["avg_order_amount"] == Decimal("1.51")


def test_spend_summary_negative_totals_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, -1.00), (1, -2.01)], "customer_id long, amount double")
    assert summaries.spend_summary(df, "customer_id", "amount").first()["avg_order_amount"] == Decimal("-1.51")


def test_top_totals_break_ties_by_key(spark):
    df = spark.createDataFrame([(3, 5.0), (2, 5.0), (1, 1.0), (4, None)], "customer_id long, amount double")
    rows = summaries.top_totals(df, "customer_id", "amount", 2).collect()
    assert [r["customer_id"] for r in rows] == [2, 3]


def test_mean_by_rounds_exact_halves_up(spark):
    # 1 and 2 -> 1.5 exactly; 1, 1, 2 -> 1.3333
    df = spark.createDataFrame([(20, 1), (20, 2), (30, 1), (30, 1), (30, 2), (40, None), (None, 4)],
                               "age int, friends int")
    rows = summaries.mean_by(df, "age", "friends", "avg").collect()
    assert [(r["age"], r["avg"]) for r in rows] == [(20, 1.5), (30, 1.33)]


def test_mean_by_half_cent(spark):
    # mean 1.005 exactly must round to 1.01
    df = spark.createDataFrame([(1, 1000), (1, 1010)] + [(1, 1005)] * 198, "age int, friends int")
    assert summaries.mean_by(df, "age", "friends", "avg").first()["avg"] == 1005.0
    df2 = spark.createDataFrame([(1, 201)] + [(1, 201)] * 198 + [(1, 202)], "age int, friends int")
    # (199*201 + 202) / 200 = 201.005
    assert summaries.mean_by(df2, "age", "friends", "avg").first()["avg"] == 201.01


def test_stats_variance_is_population(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (2.0,)], "amount double")
    row = summaries.stats(df, "amount").first()
    assert row["variance"] == 0.25 and row["stddev"] == 0.5 and row["n"] == 4 and row["mean"] == 1.5


def test_histogram_last_bucket_holds_the_maximum(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "amount double")
    rows = summaries.histogram(df, "amount", 2).collect()
    assert [(r["bucket"], r["n"]) for r in rows] == [(1, 1), (2, 2)]


def test_histogram_single_value_is_one_bucket(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "amount double")
    rows = summaries.histogram(df, "amount", 4).collect()
    assert [(r["bucket"], r["lower"], r["upper"], r["n"]) for r in rows] == [(1, 3.0, 3.0, 2)]


def test_histogram_keeps_empty_buckets(spark):
    df = spark.createDataFrame([(0.0,), (10.0,)], "amount double")
    rows = summaries.histogram(df, "amount", 5).collect()
    assert [r["n"] for r in rows] == [1, 0, 0, 0, 1]


def test_extremes_tie_rules_and_missing_measure(spark):
    rows = [
        ("A", 20230101, "TMIN", -5), ("A", 20230105, "TMIN", -5), ("A", 20230102, "TMAX", 30),
        ("A", 20230109, "TMAX", 30), ("B", 20230101, "TMIN", 7), ("A", 20230230, "TMIN", -99),
        ("A", 2023011, "TMIN", -98), ("A", 20230103, "TMIN", None),
    ]
    df = spark.createDataFrame(rows, "station_id string, obs_date int, measure string, value int")
    df = df.withColumn("day", yyyymmdd_to_date("obs_date"))
    out = {r["station_id"]: r for r in summaries.extremes(df, "station_id", "value", "day", "measure").collect()}
    assert (out["A"]["min_value"], out["A"]["min_date"]) == (-5, dt.date(2023, 1, 1))
    assert (out["A"]["max_value"], out["A"]["max_date"]) == (30, dt.date(2023, 1, 9))
    assert out["B"]["max_value"] is None and out["B"]["max_date"] is None


def test_extremes_large_values_round_trip(spark):
    df = spark.createDataFrame([("A", dt.date(2023, 5, 6), "TMAX", 2_000_000_000),
                                ("A", dt.date(2023, 5, 7), "TMIN", -2_000_000_000)],
                               "station_id string, day date, measure string, value int")
    r = summaries.extremes(df, "station_id", "value", "day", "measure").first()
    assert r["max_value"] == 2_000_000_000 and r["min_value"] == -2_000_000_000
    assert r["min_date"] == dt.date(2023, 5, 7)


def test_as_map_and_collect_by(spark):
    df = spark.createDataFrame([(200, 3), (404, 1)], "status int, requests long")
    assert summaries.as_map(df, "status", "requests").first()["counts"] == {200: 3, 404: 1}
    lists = spark.createDataFrame([(1, 5), (1, 2), (1, 5)], "user_id long, movie_id long")
    assert summaries.collect_by(lists, "user_id", "movie_id", "movies").first()["movies"] == [2, 5, 5]


def test_value_counts_keeps_null_group(spark):
    df = spark.createDataFrame([(None,), (1,), (1,)], "age int")
    rows = summaries.value_counts(df, "age", "people").collect()
    assert [(r["age"], r["people"]) for r in rows] == [(None, 1), (1, 2)]
    assert summaries.count_rows(df).first()["n"] == 3


def test_histogram_given_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (11.0,), (None,)], "amount double")
    rows = summaries.histogram_edges(df, "amount", [0, 5, 10]).collect()
    assert [(r["bucket"], r["n"]) for r in rows] == [(1, 1), (2, 2)]


def test_collect_by_can_keep_nulls(spark):
    df = spark.createDataFrame([(1, 5), (1, None), (1, 2)], "k long, v long")
    assert summaries.collect_by(df, "k", "v", "vs").first()["vs"] == [2, 5]
    assert summaries.collect_by(df, "k", "v", "vs", keep_nulls=True).first()["vs"] == [None, 2, 5]


def test_cogroup_keeps_both_sides_and_null_keys(spark):
    from tessera.operators import relational

    left = spark.createDataFrame([(1, "a"), (1, "b"), (None, "n"), (2, "c")], "k int, v string")
    right = spark.createDataFrame([(1, 10), (3, 30), (None, 0)], "k int, w int")
    got = {r["k"]: (r["vs"], r["ws"]) for r in relational.cogroup(left, right, "k", "v", "w", "vs", "ws").collect()}
    assert got == {1: (["a", "b"], [10]), 2: (["c"], []), 3: ([], [30]), None: (["n"], [0])}
