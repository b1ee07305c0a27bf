"""Approximate and id-assigning jobs satisfy their stated error bounds and uniqueness."""

from __future__ import annotations

import math
from collections import Counter

from table_checks import duck_rows
from tessera.plans import access, movies, tweets


def test_distinct_raters_within_ten_percent(spark, sf001):
    got = {r["movie_id"]: r["raters"] for r in movies.approx_distinct_raters(spark, sf001).collect()}
    _, exact = duck_rows("SELECT movie_id, COUNT(DISTINCT user_id) FROM movie_ratings GROUP BY 1", sf001)
    assert set(got) == {m for m, _ in exact}
    for movie, n in exact:
        assert abs(got[movie] - n) <= 0.10 * n


def test_distinct_clients_per_day_within_five_percent(spark, sf001):
    got = {r["day"].isoformat(): r["clients"] for r in access.approx_distinct_clients_per_day(spark, sf001).collect()}
    sql = f"WITH {access.PARSED_CTE} SELECT CAST(event_time AS DATE), COUNT(DISTINCT host) FROM parsed GROUP BY 1"
    _, exact = duck_rows(sql, sf001)
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_size_quantiles_rank_bound(spark, sf001):
    got = {r["status"]: r for r in access.approx_response_size_quantiles(spark, sf001).collect()}
    sql = f"WITH {access.PARSED_CTE} SELECT status, list_sort(list(size)) FROM parsed WHERE size IS NOT NULL GROUP BY 1"
    _, exact = duck_rows(sql, sf001)
    assert set(got) == {s for s, _ in exact}
    for status, sizes in exact:
        row = got[status]
        n = len(sizes)
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = row[col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(sizes) if s == value]
            assert ranks, (status, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_occurrence_ids_are_unique_and_complete(spark, sf001):
    rows = tweets.hashtag_occurrence_ids(spark, sf001).collect()
    ids = [r["occurrence_id"] for r in rows]
    assert None not in ids and len(set(ids)) == len(ids)
    _, exact = duck_rows(tweets.TWEET_HASHTAGS_SQL, sf001)
    assert Counter((r["tweet_id"], r["hashtag"]) for r in rows) == Counter(exact)


def test_small_days_are_counted_exactly(spark, sf0001):
    got = {r["day"].isoformat(): r["clients"] for r in access.approx_distinct_clients_per_day(spark, sf0001).collect()}
    sql = f"WITH {access.PARSED_CTE} SELECT CAST(event_time AS DATE), COUNT(DISTINCT host) FROM parsed GROUP BY 1"
    _, exact = duck_rows(sql, sf0001)
    assert got == dict(exact)
