"""Jobs that look at what came before or after a row, on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from tessera.operators import access_log, graph, indexing, reposts, text
from tessera.sources import weather


def test_latest_before_carries_values_over_many_parts(spark):
    """One key has most rows, and its values are far apart."""
    rng = random.Random(3)
    rows = [("hot" if i % 5 else f"k{rng.randrange(9)}", i, i if rng.random() < 0.01 else None) for i in range(3000)]
    want, last = {}, {}
    for key, i, value in rows:
        want[i] = last.get(key)
        last[key] = value if value is not None else last.get(key)
    df = spark.createDataFrame(rows, "key string, i long, value long").repartition(5)
    got = indexing.latest_before(df, "key", ["i"], "value", "before")
    assert {r["i"]: r["before"] for r in got.collect()} == want
    assert set(got.columns) == {"key", "i", "value", "before"}


def test_latest_before_of_no_rows(spark):
    assert indexing.latest_before(spark.createDataFrame([], "key string, i long, value long"), "key", ["i"], "value", "before").count() == 0


def test_reposts_follow_long_chains(spark):
    start = datetime(2024, 3, 1)
    posts = [(1, "@ann", "hello"), (2, "@ann", "hello")]
    quoted = "hello"
    for i in range(3, 12):  # each one reposts the one before; the first takes the later of two equal posts
        quoted = f"RT @{'ann' if i == 3 else f'u{i - 1}'}: {quoted}"
        posts.append((i, f"@u{i}", quoted))
    posts += [(20, "@bob", "RT @ann: Hello"), (21, "@bob", None), (22, "@bob", "RT @bob: RT @ann: Hello"), (23, "@eve", ""), (24, "@bob", "RT @eve: "),
              (25, "not a handle", "x"), (26, "@bob", "RT not a handle: x"), (27, "@bob", "RT @zoe: later"), (28, "@zoe", "later")]
    df = spark.createDataFrame([(i, a, start + timedelta(hours=i), t) for i, a, t in posts], "tweet_id long, author string, created_at timestamp_ntz, text string")
    got = {tuple(r) for r in reposts.repost_reach(df).collect()}
    at = {i: start + timedelta(hours=i) for i in range(30)}
    assert got == {(2, "@ann", 9, 9, at[11]), (20, "@bob", 1, 1, at[22]), (23, "@eve", 1, 1, at[24])}


@pytest.mark.parametrize("hub", [False, True])
def test_clustering_matches_brute_force(spark, hub):
    rng = random.Random(8)
    edges = [(rng.randrange(25), rng.randrange(25)) for _ in range(90)] + ([(0, i) for i in range(1, 25)] if hub else [])
    linked = defaultdict(set)
    for a, b in edges:
        if a != b:
            linked[a].add(b)
            linked[b].add(a)
    want = {99: (0, 0, 0.0)}
    for node in {x for e in edges for x in e}:
        pairs = list(combinations(linked[node], 2))
        n = sum(b in linked[a] for a, b in pairs)
        want[node] = (len(linked[node]), n, n / len(pairs) if pairs else 0.0)
    nodes = spark.createDataFrame([(n,) for n in want], "node long")
    got = graph.clustering(spark.createDataFrame(edges, "src long, dst long"), nodes).collect()
    assert {r["node"]: (r["partners"], r["triangles"], pytest.approx(r["clustering"])) for r in got} == want


def test_page_transitions_over_borders_of_stretches(spark):
    day = datetime(2024, 3, 1)
    visits = [("a", day.replace(hour=5, minute=59, second=59), "/x?q=1"), ("a", day.replace(hour=6, minute=29, second=59), "/y"),
              ("a", day.replace(hour=7), "/x"), ("a", day.replace(hour=23, minute=50), "/x"), ("a", day + timedelta(days=1), "/x"),
              ("b", day.replace(hour=6), "/y"), ("b", day.replace(hour=6, minute=1), None)]
    rows = [(h, t, "f", i, p) for i, (h, t, p) in enumerate(visits)]
    log = spark.createDataFrame(rows, "host string, event_time timestamp_ntz, file_name string, line_no long, endpoint string")
    got = {(r["from_page"], r["to_page"]): (r["n"], r["share"]) for r in access_log.page_transitions(log).collect()}
    assert got == {("/x", "/y"): (1, 0.25), ("/x", "/x"): (1, 0.25), ("/x", "end of visit"): (2, 0.5), ("/y", "end of visit"): (2, 1.0)}


def test_chapters_longer_than_a_block(spark):
    heads = {3, 4, 2500, 2999, 3000}
    rows = [("b", i, " CHAPTER 7 \r" if i in heads else f"line {i}") for i in range(1, 3200)] + [("c", 1, "CHAPTER 1"), ("d", 1, "CHAPTER x")]
    got = {(r["file_name"], r["line_no"]): r["chapter_line"] for r in text.with_chapters(spark.createDataFrame(rows, "file_name string, line_no long, value string")).collect()}
    assert got == {("b", i): max((h for h in heads if h < i), default=0) for i in range(1, 3200) if i not in heads} | {("d", 1): 0}


def test_keywords_leave_out_words_of_all_units(spark):
    rows = [(1, "the Cat the cat"), (2, "the dog"), (3, "an it"), (4, None)]
    got = {tuple(r) for r in text.keywords(spark.createDataFrame(rows, "unit long, value string"), ["unit"]).collect()}
    assert got == {(1, "cat", 2, 1.386294), (2, "dog", 1, 0.693147)}


REPORTS = {
    "a": ["S1,20240131,TMAX,10,x", "S1,20240131,TMAX, 11 ", "S1,20240131,TMIN,-5", "S1,20240230,TMIN,1", "S1,20240131,TMAX"],
    "b": ["S1,20240131,TMAX,12", "S2,20240201,PRCP,0", "S2,20240201,SNOW,3", "S2,20240201,PRCP,1.5"],
    "c": ["S1,20240131,PRCP,7", "", "S2,2024020,PRCP,4", "S2,20240201,PRCP,99999999999"],
}
DAYS = {("S1", date(2024, 1, 31), 12, -5, 7), ("S2", date(2024, 2, 1), None, None, 0)}


@pytest.mark.parametrize("deliveries", ["abc", "c b a", "b a a c b", "ab bc a"])
def test_weather_table_is_the_same_for_any_deliveries(spark, tmp_path, deliveries):
    root = str(tmp_path / "weather")
    weather.create_weather_table(spark, root)
    assert weather.read_weather_table(spark, root).count() == 0
    for files in deliveries.split():
        rows = [(f, i, line) for f in files for i, line in enumerate(REPORTS[f], 1)]
        weather.merge_delivery(spark.createDataFrame(rows, "file_name string, line_no long, value string"), root)
    assert {tuple(r) for r in weather.read_weather_table(spark, root).collect()} == DAYS
    invalid = sorted((r["file_name"], r["line_no"]) for r in weather.read_quarantine(spark, root).collect())
    assert invalid == [("a", 4), ("a", 5), ("b", 3), ("b", 4), ("c", 2), ("c", 3), ("c", 4)]


def test_weather_load_cut_short_is_not_seen(spark, tmp_path):
    """Day files without their record of the load, as a crash would leave them."""
    root = str(tmp_path / "weather")
    weather.create_weather_table(spark, root)
    lines = spark.createDataFrame([("a", i, v) for i, v in enumerate(REPORTS["a"])], "file_name string, line_no long, value string")
    weather.merge_delivery(lines, root)
    before = weather.read_weather_table(spark, root).collect()
    spark.read.parquet(f"{root}/days").filter("month > 0").drop("load").write.partitionBy("month").parquet(f"{root}/days/load=load-unfinished")
    assert weather.read_weather_table(spark, root).collect() == before
