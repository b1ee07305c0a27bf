"""Property checks: partition independence, parser and similarity against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from table_checks import rows_of
from tessera.operators import access_log as al
from tessera.plans import access, heroes, movies, ratings, stations, tweets


@pytest.mark.parametrize("job", [movies.movie_rating_summary, stations.station_temp_extremes,
                                 ratings.user_rating_sequence, heroes.hero_distances])
def test_results_do_not_depend_on_partitioning(spark, sf0001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(job(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = rows_of(job(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and len(a) > 0


# A plain-Python statement of the log format, used only to check the Spark parser.
_NS = r"[^ \t\n\r\f\x0B]+"
_PY_LINE = re.compile(
    rf"({_NS}) ({_NS}) ({_NS}) \[([0-9]{{2}})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{{4}}):"
    rf"([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}}) ([+-])([0-9]{{2}})([0-9]{{2}})\] "
    r'"([^"]*)" ([0-9]{3}) ([0-9]+|-)( "([^"]*)" "([^"]*)")?[ \t\n\r\f\x0B]*'
)
_PY_REQ = re.compile(rf"([A-Z]+) ({_NS})(?: ({_NS}))?")
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def _py_parse(line: str):
    m = _PY_LINE.fullmatch(line)
    if not m:
        return None
    g = m.groups()
    try:
        local = dt.datetime(int(g[5]), _MONTHS.index(g[4]) + 1, int(g[3]), int(g[6]), int(g[7]), int(g[8]))
    except ValueError:
        return None
    offset = (int(g[10]) * 60 + int(g[11])) * (-1 if g[9] == "-" else 1)
    req = _PY_REQ.fullmatch(g[12])
    return (
        g[0], g[1], g[2], local - dt.timedelta(minutes=offset), g[12],
        req.group(1) if req else None, req.group(2) if req else None, (req.group(3) if req else None),
        int(g[13]), None if g[14] == "-" else int(g[14]),
        g[16] if g[15] else None, g[17] if g[15] else None,
    )


_token = st.text(alphabet=st.sampled_from(list("ab9.:-_/\x01\x02é")), min_size=1, max_size=6)
_lines = st.builds(
    lambda host, ident, day, mon, hour, sign, off, method, target, proto, status, size, tail, ws:
        f'{host} {ident} - [{day:02d}/{mon}/2024:{hour:02d}:07:09 {sign}{off:04d}] '
        f'"{method} {target}{proto}" {status} {size}{tail}{ws}',
    _token, st.sampled_from(["-", "bob"]), st.integers(1, 31), st.sampled_from(_MONTHS + ["Foo"]),
    st.integers(0, 25), st.sampled_from("+-"), st.sampled_from([0, 100, 530, 1400]),
    st.sampled_from(["GET", "post", "-", ""]), _token, st.sampled_from([" HTTP/1.1", "", " x y"]),
    st.integers(99, 600), st.sampled_from(["-", "0", "123", "12a"]),
    st.sampled_from(["", ' "-" "ua/1"', ' "r"', ' "" ""']), st.sampled_from(["", " ", "\r", "\t\r"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(_lines, st.text(max_size=30)), min_size=1, max_size=30))
def test_parser_matches_plain_python(spark, lines):
    # Log lines are generated for the test.
    df = spark.createDataFrame([(f"f", i, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")
    got = {r["line_no"]: r for r in al.parse_access_log(df).collect()}
    for i, line in enumerate(lines):
        want = _py_parse(line)
        row = got[i]
        assert row["is_valid"] == (want is not None), line
        if want is not None:
            cols = ["host", "ident", "user", "event_time", "request", "method", "endpoint", "protocol", "status",
                    "size", "referrer", "user_agent"]
            assert tuple(row[c] for c in cols) == want, line


def _brute_similarity(rows):
    by_user = {}
    for u, m, r in rows:
        if r is not None:
            by_user.setdefault(u, []).append((m, r))
    pairs = {}
    for items in by_user.values():
        for (m1, r1), (m2, r2) in itertools.permutations(items, 2):
            if m1 < m2:
                pairs.setdefault((m1, m2), []).append((r1, r2))
    out = {}
    for key, xy in pairs.items():
        n = len(xy)
        sx, sy = sum(x for x, _ in xy), sum(y for _, y in xy)
        sxx, syy, sxy = sum(x * x for x, _ in xy), sum(y * y for _, y in xy), sum(x * y for x, y in xy)
        den = math.sqrt(sxx) * math.sqrt(syy)
        f1, f2 = n * sxx - sx * sx, n * syy - sy * sy
        both = sum(1 for x, y in xy if x >= 3 and y >= 3)
        either = sum(1 for x, y in xy if x >= 3 or y >= 3)
        out[key] = (n, sxy / den if den else 0.0,
                    (n * sxy - sx * sy) / math.sqrt(f1 * f2) if f1 > 0 and f2 > 0 else 0.0,
                    both / either if either else 0.0)
    return out


@pytest.mark.parametrize("job", [access.hourly_request_counts, access.clients_on_both_days,
                                 ratings.ratings_snapshot_by_year, tweets.hashtag_daily_trends])
def test_results_do_not_depend_on_session_time_zone(spark, sf0001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = rows_of(job(spark, sf0001).collect())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        b = rows_of(job(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b and len(a) > 0
