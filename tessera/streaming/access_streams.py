"""Streaming jobs over a landing folder of access-log files.

The landing folder receives plain text log files, or Parquet files holding raw
lines (``value, file_name, line_no``) where a job needs to know each line's
place; files are picked up in the order of their modification times.  Every job
reuses the batch parser, so a drained stream gives the same answer as the batch
job over the same lines.

Exactly-once output: sinks write through ``foreachBatch`` into a fresh folder
``batch_id=<id>/attempt=<uuid>`` for every attempt of a micro-batch, and never
delete anything.  A batch replayed after a restart writes another attempt with
the same content; readers keep one committed attempt per batch id, so output is
never doubled.  The checkpoint folder carries the source offsets and
aggregation state across restarts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.functions.dates import hour_start
from tessera.operators import access_log as al

LINES_SCHEMA = StructType(
    [
        StructField("value", StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
    ]
)
LATENESS = "48 hours"
VISIT_GAP_S = 1800


def _file_stream(spark: SparkSession, max_files_per_trigger: int | None) -> DataStreamReader:
    """Oldest files first, from all folders below; files of any age, so that a backlog may be worked off in small batches."""
    reader = spark.readStream.option("latestFirst", "false").option("recursiveFileLookup", "true").option("maxFileAge", "3650d")
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def read_log_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines of every Parquet file that lands anywhere below ``landing_dir``."""
    return _file_stream(spark, max_files_per_trigger).schema(LINES_SCHEMA).parquet(landing_dir)


def read_text_log_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines of plain-text log files as they appear anywhere below ``log_dir``, with the file they came from.

    Text files carry no line numbers, so ``line_no`` is NULL; the Parquet
    landing folder of :func:`read_log_stream` keeps them.
    """
    return _file_stream(spark, max_files_per_trigger).option("lineSep", "\n").text(log_dir).select(
        "value", F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no")
    )


def status_counts(lines: DataFrame) -> DataFrame:
    """Running lines per status; lines that do not parse count under NULL.  Complete mode."""
    parsed = al.parse_access_log(lines)
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def line_total(lines: DataFrame) -> DataFrame:
    """Running count of every line received.  Complete mode."""
    return lines.groupBy().agg(F.count(F.lit(1)).alias("total"))


def client_counts(lines: DataFrame) -> DataFrame:
    """Running valid requests per host.  Update mode: only changed hosts are emitted."""
    valid = al.parse_access_log(lines).filter("is_valid")
    return valid.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _timed_requests(lines: DataFrame, lateness: str) -> DataFrame:
    """Valid requests with a watermark on ``event_instant``: UTC seconds since the epoch, taken without the session zone."""
    instant = F.timestamp_seconds(F.timestamp_diff("SECOND", _epoch(), F.col("event_time")))
    return al.parse_access_log(lines).filter("is_valid").withColumn("event_instant", instant).withWatermark("event_instant", lateness)


def windowed_requests(lines: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Requests and bytes per event-time hour, accepting lines up to ``lateness`` late.

    The watermark lets Spark drop a window's state once the largest event time
    seen is more than ``lateness`` past the window's end.  Update mode.
    """
    return (
        _timed_requests(lines, lateness)
        .groupBy(F.window("event_instant", "1 hour"), hour_start("event_time").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"))
        .select("window_start", "requests", "bytes")
    )


def client_sessions(lines: DataFrame, gap_s: int = VISIT_GAP_S, lateness: str = LATENESS) -> DataFrame:
    """Each host's visits: runs of requests that follow each other within ``gap_s`` seconds.  Append mode.

    A visit stays in the state, and may grow or be joined with another by a late line,
    until the largest event time seen is more than ``lateness`` past its end; then it is
    written and forgotten.  :func:`all_sessions` adds those still open.  A busy host's
    requests are merged in every task before they meet.
    """
    lines.sparkSession.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    # Times are whole seconds: half a second more than the gap makes it include its end.
    window = F.session_window("event_instant", f"{gap_s * 1000 + 500} milliseconds")
    return _timed_requests(lines, lateness).groupBy("host", window).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.coalesce("size", F.lit(0))).alias("bytes")
    )


def all_sessions(spark: SparkSession, out_dir: str, checkpoint: str, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """``host, session_start, session_end, requests, bytes``: visits written by :func:`client_sessions`, and those still open.

    Open visits are read from the state that the checkpoint keeps; only batches that it
    has recorded as finished count.
    """
    names = ["host", "session_window", "requests", "bytes"]
    last = spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]
    closed = committed(spark, out_dir).filter(F.col("batch_id") <= F.lit(last)).select(*names)
    kept = spark.read.format("statestore").option("batchId", last).load(checkpoint).select("value.*").toDF(*names)

    def at(seconds: Column) -> Column:
        return F.timestamp_add("SECOND", seconds, _epoch())

    return closed.unionByName(kept).select(
        "host", at(F.unix_seconds("session_window.start")).alias("session_start"),
        at(F.unix_seconds("session_window.end") - gap_s).alias("session_end"), "requests", "bytes",
    )


def parsed_records(lines: DataFrame) -> DataFrame:
    """Every line parsed, with its validity flag, for the append-only table job."""
    return al.parse_access_log(lines)


def _write_attempt(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write a batch to a fresh attempt folder, and note the attempt as complete once it is."""
    attempt = uuid.uuid4().hex
    rows.write.mode("errorifexists").parquet(f"{root}/batch_id={batch_id}/attempt={attempt}")
    done = rows.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
    done.coalesce(1).write.mode("errorifexists").parquet(f"{_done_dir(root)}/{attempt}")


def _done_dir(root: str) -> str:
    return f"{root.rstrip('/')}-complete"


def snapshot_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Complete-mode sink: each batch's full result goes to a fresh attempt folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_attempt(batch, out_dir, batch_id)

    return write


def update_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Update-mode sink: changed keys of each batch go to a fresh attempt folder."""
    return snapshot_writer(out_dir)


def table_writer(records_dir: str, quarantine_dir: str) -> Callable[[DataFrame, int], None]:
    """Append-only record table plus quarantine table, idempotent per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_attempt(batch.filter("is_valid").select(*al.PARSED_COLUMNS), records_dir, batch_id)
            _write_attempt(batch.filter(~F.col("is_valid")).select(*al.QUARANTINE_COLUMNS), quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    return write


def run_available(
    result: DataFrame,
    sink: Callable[[DataFrame, int], None],
    *,
    name: str,
    checkpoint: str,
    mode: str,
    timeout_s: float = 600,
    attempts: int = 6,
) -> None:
    """Process everything that has landed, then stop.

    The query is named, checkpointed and triggered with ``availableNow``, so it
    drains the files present at start and terminates on its own.  A run that takes
    longer than ``timeout_s`` is stopped, and the next one goes on from the checkpoint;
    after ``attempts`` runs the wait ends with an error, and a later call with the
    same checkpoint continues there.
    """
    for _ in range(attempts):
        query: StreamingQuery = (
            result.writeStream.queryName(name)
            .outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(sink)
            .trigger(availableNow=True)
            .start()
        )
        try:
            if query.awaitTermination(timeout_s):
                return
        finally:
            if query.isActive:
                query.stop()
    raise TimeoutError(f"stream {name} isn't done after {attempts} runs of {timeout_s} seconds; its checkpoint keeps what it did")


def start(
    result: DataFrame,
    name: str,
    *,
    checkpoint: str,
    mode: str = "complete",
    sink: str = "console",
    options: dict[str, str] | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a long-running named query on a built-in sink (console, parquet, memory, ...).

    The caller owns the returned query: ``awaitTermination(timeout)`` bounds a
    wait and ``stop()`` ends it cleanly.  A restart with the same checkpoint
    resumes from the committed offsets and state.
    """
    writer = (
        result.writeStream.queryName(name).outputMode(mode).format(sink).option("checkpointLocation", checkpoint)
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _complete_attempts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``batch_id, attempt``: the smallest complete attempt of every batch."""
    return spark.read.parquet(f"{_done_dir(out_dir)}/*").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def committed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of one complete attempt per batch id (the smallest attempt name).

    An attempt that a crash cut short isn't noted as complete and never counts.
    Complete attempts of one batch hold the same rows.  The chosen attempts form a table of one row per batch, which is
    small and broadcast into a semi join.
    """
    chosen = _complete_attempts(spark, out_dir)
    return spark.read.parquet(out_dir).join(F.broadcast(chosen), ["batch_id", "attempt"], "left_semi").drop("attempt")


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The complete result of the last batch written by :func:`snapshot_writer`; earlier batches aren't read."""
    last = _complete_attempts(spark, out_dir).orderBy(F.desc("batch_id")).first()
    return spark.read.parquet(f"{out_dir}/batch_id={last['batch_id']}/attempt={last['attempt']}")


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Fold update-mode output: for every key the row of the latest batch that changed it."""
    rows = committed(spark, out_dir)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def appended_table(spark: SparkSession, out_dir: str, schema: StructType | None = None) -> DataFrame:
    """Rows appended by :func:`table_writer`, one committed attempt per batch."""
    df = committed(spark, out_dir).drop("batch_id")
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df
