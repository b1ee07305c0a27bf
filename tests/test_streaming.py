"""Streams drained with availableNow equal the batch jobs, also across a restart."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from tessera.operators import access_log as al
from tessera.streaming import access_streams as st

# Log lines below are made up for the test.
LINE = '10.0.0.{h} - - [0{d}/Mar/2024:0{hh}:00:00 +0000] "GET /x HTTP/1.1" {s} 10'


def _land(spark, landing, rows):
    spark.createDataFrame(rows, "value string, file_name string, line_no long").write.mode("append").parquet(landing)


def _run(spark, build, sink, landing, ckpt, mode):
    st.run_available(build(st.read_log_stream(spark, landing)), sink, name=f"t_{uuid.uuid4().hex[:8]}",
                     checkpoint=ckpt, mode=mode, timeout_s=300)


def test_total_survives_restart(spark, tmp_path):
    landing, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    _land(spark, landing, [(LINE.format(h=1, d=1, hh=1, s=200), "a", 1), ("junk", "a", 2), ("", "a", 3)])
    _run(spark, st.line_total, st.snapshot_writer(out), landing, ckpt, "complete")
    assert st.latest_snapshot(spark, out).first()["total"] == 3
    _land(spark, landing, [(LINE.format(h=2, d=1, hh=2, s=404), "b", 1)])
    _run(spark, st.line_total, st.snapshot_writer(out), landing, ckpt, "complete")
    assert st.latest_snapshot(spark, out).first()["total"] == 4


def test_status_and_windows_equal_batch(spark, tmp_path):
    landing, out1, out2 = str(tmp_path / "in"), str(tmp_path / "o1"), str(tmp_path / "o2")
    rows = [(LINE.format(h=i % 3, d=1, hh=i % 4, s=(200, 404, 500)[i % 3]), f"f{i // 5}", i) for i in range(20)]
    rows.append(("not a log line", "f9", 99))
    _land(spark, landing, rows[:10])
    _run(spark, st.status_counts, st.snapshot_writer(out1), landing, str(tmp_path / "c1"), "complete")
    _run(spark, st.windowed_requests, st.update_writer(out2), landing, str(tmp_path / "c2"), "update")
    _land(spark, landing, rows[10:])
    _run(spark, st.status_counts, st.snapshot_writer(out1), landing, str(tmp_path / "c1"), "complete")
    _run(spark, st.windowed_requests, st.update_writer(out2), landing, str(tmp_path / "c2"), "update")
    batch = spark.createDataFrame(rows, "value string, file_name string, line_no long")
    want = sorted(((r["status"], r["lines"]) for r in al.parse_access_log(batch).groupBy("status").count()
                   .withColumnRenamed("count", "lines").collect()), key=repr)
    got = sorted(((r["status"], r["lines"]) for r in st.latest_snapshot(spark, out1).collect()), key=repr)
    assert got == want
    hourly = sorted((r["hour"], r["requests"]) for r in al.hourly_counts(al.valid_requests(batch)).collect())
    windows = sorted((r["window_start"], r["requests"]) for r in st.latest_per_key(spark, out2, ["window_start"]).collect())
    assert windows == hourly


def test_table_sink_is_exactly_once(spark, tmp_path):
    landing, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    _land(spark, landing, [(LINE.format(h=1, d=1, hh=1, s=200), "a", 1), ("junk", "a", 2)])
    sink = st.table_writer(f"{out}/records", f"{out}/quarantine")
    _run(spark, st.parsed_records, sink, landing, ckpt, "append")
    _land(spark, landing, [(LINE.format(h=2, d=1, hh=2, s=200), "b", 1)])
    _run(spark, st.parsed_records, sink, landing, ckpt, "append")
    _run(spark, st.parsed_records, sink, landing, ckpt, "append")
    records = st.appended_table(spark, f"{out}/records", al.PARSED_SCHEMA)
    assert sorted((r["file_name"], r["line_no"]) for r in records.collect()) == [("a", 1), ("b", 1)]
    assert st.appended_table(spark, f"{out}/quarantine").count() == 1


def test_text_files_and_long_running_query(spark, tmp_path):
    logs, ckpt = tmp_path / "logs", str(tmp_path / "ckpt")
    logs.mkdir()
    (logs / "a.log").write_text(LINE.format(h=1, d=1, hh=1, s=200) + "\njunk\n")
    query = st.start(st.line_total(st.read_text_log_stream(spark, str(logs))), f"t_{uuid.uuid4().hex[:8]}",
                     checkpoint=ckpt, mode="complete", sink="memory")
    try:
        query.processAllAvailable()
        assert spark.sql(f"SELECT total FROM {query.name}").first()["total"] == 2
    finally:
        query.stop()
    assert not query.isActive


def test_unfinished_attempt_never_counts(spark, tmp_path):
    out = f"{tmp_path}/out"
    st.snapshot_writer(out)(spark.range(10), 0)
    # Made up for the test: what a task leaves when its application dies half-way.
    spark.range(2).write.parquet(f"{out}/batch_id=0/attempt=0")
    assert st.committed(spark, out).count() == 10


def _visits(requests: list[tuple[str, int, int]]) -> list[tuple]:
    """Runs of requests (host, minute, size) of a host that are at most 30 minutes apart, in plain Python."""
    out: list[list] = []
    for host, minute, size in sorted(requests):
        if out and out[-1][0] == host and minute - out[-1][2] <= 30:
            out[-1][2:] = [minute, out[-1][3] + 1, out[-1][4] + size]
        else:
            out.append([host, minute, minute, 1, size])
    return sorted(map(tuple, out))


@pytest.mark.parametrize("arrivals", [[6], [2, 4], [1, 1, 1, 1, 1, 1]])
def test_visits_do_not_depend_on_batches(spark, tmp_path, arrivals):
    """Late lines lengthen visits and join two; each arrival is one run of the stream."""
    start = dt.datetime(2024, 3, 1)
    files = [[("a", 0), ("b", 5), ("a", 70)], [("a", 30), ("a", 101)], [("a", 40), ("b", 36), ("b", 36)], [("a", 2900), ("junk", 0)],
             [("b", 2860), ("c", 100)], [("a", 9000)]]  # made up for the test
    logs, out, ckpt = tmp_path / "logs", f"{tmp_path}/out", f"{tmp_path}/ckpt"
    requests, n = [], 0
    for count in arrivals:
        for rows in files[n : n + count]:
            n += 1
            text = []
            for host, minute in rows:
                at = start + dt.timedelta(minutes=minute)
                text.append("junk" if host == "junk" else f'{host} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET /x HTTP/1.1" 200 {minute}')
                requests += [(host, minute, minute)] if host != "junk" else []
            (logs / f"h{n}").mkdir(parents=True)
            (logs / f"h{n}" / "a.log").write_text("\n".join(text) + "\n")
            os.utime(logs / f"h{n}" / "a.log", (n, n))
        st.run_available(st.client_sessions(st.read_text_log_stream(spark, str(logs), 2)), st.snapshot_writer(out), name=f"t_{uuid.uuid4().hex[:8]}",
                         checkpoint=ckpt, mode="append")
    minutes = [(r["host"], *((r[c] - start).total_seconds() / 60 for c in ("session_start", "session_end")), r["requests"], r["bytes"])
               for r in st.all_sessions(spark, out, ckpt).collect()]
    assert sorted(minutes) == _visits(requests)
    assert spark.read.format("statestore").load(ckpt).count() == 1  # only the last visit is still kept


def test_a_run_that_takes_too_long_ends(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(spark, landing, [("junk", "a", 1)])
    with pytest.raises(TimeoutError):
        st.run_available(st.line_total(st.read_log_stream(spark, landing)), st.snapshot_writer(out), name=f"t_{uuid.uuid4().hex[:8]}",
                         checkpoint=str(tmp_path / "ckpt"), mode="complete", timeout_s=0.001, attempts=1)
    _run(spark, st.line_total, st.snapshot_writer(out), landing, str(tmp_path / "ckpt"), "complete")
    assert st.latest_snapshot(spark, out).first()["total"] == 1
