"""Access-log parsing on made-up lines covering each format rule."""

from __future__ import annotations

import datetime as dt

from tessera.operators import access_log as al

# Log lines below are made up for the test.
LINES = [
    '10.0.0.1 - - [01/Mar/2024:10:00:00 +0100] "GET /a?q=1 HTTP/1.1" 200 512',
    '2001:db8::1 - bob [01/Mar/2024:10:00:00 -0530] "POST /b HTTP/2" 404 - "-" "agent/1.0"',
    'localhost - - [29/Feb/2024:23:30:00 +0000] "GET /nop" 500 7 "http://r/" "ua"\r',
    'h - - [01/Mar/2024:10:00:00 +0000] "-" 400 0',
    'h - - [01/Mar/2024:10:00:00 +0000] "\x01junk\x02" 400 1',
    'h - - [30/Feb/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 1',
    'h - - [01/Mar/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "only-referrer"',
    'garbage line',
    '',
]


def _parsed(spark):
    df = spark.createDataFrame([(f"f{i}", i, v) for i, v in enumerate(LINES)], "file_name string, line_no long, value string")
    return {r["line_no"]: r for r in al.parse_access_log(df).collect()}


def test_valid_lines(spark):
    p = _parsed(spark)
    assert [i for i in sorted(p) if p[i]["is_valid"]] == [0, 1, 2, 3, 4]
    assert p[0]["event_time"] == dt.datetime(2024, 3, 1, 9, 0, 0)
    assert p[1]["event_time"] == dt.datetime(2024, 3, 1, 15, 30, 0)
    assert (p[0]["method"], p[0]["endpoint"], p[0]["protocol"], p[0]["size"]) == ("GET", "/a?q=1", "HTTP/1.1", 512)
    assert (p[1]["user"], p[1]["size"], p[1]["referrer"], p[1]["user_agent"]) == ("bob", None, "-", "agent/1.0")
    assert (p[2]["host"], p[2]["protocol"], p[2]["status"], p[2]["user_agent"]) == ("localhost", None, 500, "ua")
    assert (p[3]["request"], p[3]["method"], p[3]["endpoint"]) == ("-", None, None)
    assert p[4]["request"] == "\x01junk\x02"
    assert p[0]["referrer"] is None


def test_invalid_lines_have_no_fields(spark):
    p = _parsed(spark)
    for i in (5, 6, 7, 8):
        assert not p[i]["is_valid"] and p[i]["host"] is None and p[i]["status"] is None


def test_quarantine_plus_valid_is_input(spark):
    df = spark.createDataFrame([(f"f{i}", i, v) for i, v in enumerate(LINES)], "file_name string, line_no long, value string")
    assert al.valid_requests(df).count() + al.quarantined_lines(df).count() == len(LINES)


def test_odd_times_spaces_and_quotes(spark):
    # Made up for the test: second 60, hour 24, quotes in the user's name, spaces after the last field.
    lines = ['h"[ i "u [31/Dec/2023:23:59:60 +0000] "a  b" 200 5 \t', 'h - - [31/Dec/2023:24:00:00 +0000] "GET /" 200 5',
             'h - - [01/Jan/2024:00:00:00 +0000] "GET /" 200 99999999999999999999 "" "x\x01" \r']
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")
    first, second, third = al.parse_access_log(df).orderBy("line_no").collect()
    assert (first["host"], first["ident"], first["user"], first["request"], first["size"]) == ('h"[', "i", '"u', "a  b", 5)
    assert first["event_time"] == third["event_time"] == dt.datetime(2024, 1, 1) and not second["is_valid"]
    assert (third["size"], third["referrer"], third["user_agent"]) == (None, "", "x\x01")


def test_each_line_is_matched_once(spark):
    df = spark.createDataFrame([("f", 0, LINES[0])], "file_name string, line_no long, value string")
    log = al.valid_requests(df).filter("size > 0").select("host", "event_time", "size")
    plan = log._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("rlike") == 1 and "regexp" not in plan
