"""Access-log parsing (Common and combined formats) and request analytics.

The same column expressions serve batch DataFrames and streams.  A line is
valid when the whole line matches :data:`ACCESS_LINE`; time is converted to
UTC with integer arithmetic on the logged offset, so results never depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tessera.functions.dates import hour_start
from tessera.runtime import checkpoint_root

_NS = r"[^ \t\n\r\f\x0B]+"  # a run of non-space characters
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Whole-line pattern.  Groups: 1 host, 2 ident, 3 user, 4 day, 5 month, 6 year,
# 7 hour, 8 minute, 9 second, 10 offset sign, 11 offset hours, 12 offset minutes,
# 13 request, 14 status, 15 size, 16 optional tail, 17 referrer, 18 user agent.
ACCESS_LINE = (
    rf"^({_NS}) ({_NS}) ({_NS}) "
    rf"\[(\d{{2}})/({_MONTHS})/(\d{{4}}):(\d{{2}}):(\d{{2}}):(\d{{2}}) ([+-])(\d{{2}})(\d{{2}})\] "
    r'"([^"]*)" (\d{3}) (\d+|-)( "([^"]*)" "([^"]*)")?[ \t\n\r\f\x0B]*$'
)
# 'METHOD target' or 'METHOD target protocol', METHOD in upper-case letters.
REQUEST_LINE = rf"^([A-Z]+) ({_NS})(?: ({_NS}))?$"
# What may follow the last field; a match also allows for one of the last three at the very end.
_SPACES = " \t\n\r\f\x0b"
_LINE_ENDS = "\u0085\u2028\u2029"

PARSED_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("host", StringType()),
        StructField("ident", StringType()),
        StructField("user", StringType()),
        StructField("event_time", TimestampNTZType()),
        StructField("request", StringType()),
        StructField("method", StringType()),
        StructField("endpoint", StringType()),
        StructField("protocol", StringType()),
        StructField("status", IntegerType()),
        StructField("size", LongType()),
        StructField("referrer", StringType()),
        StructField("user_agent", StringType()),
    ]
)
PARSED_COLUMNS = [f.name for f in PARSED_SCHEMA.fields]
QUARANTINE_COLUMNS = ["file_name", "line_no", "value"]


def _event_time(rest: Column) -> Column:
    """UTC time of a valid line from ``[dd/Mon/yyyy:hh:mm:ss +hhmm]``, or NULL if there is no such time."""

    def part(start: int, length: int) -> Column:
        return F.substring(rest, start, length)

    month = ((F.instr(F.lit(_MONTHS.replace("|", "")), part(5, 3)) + 2) / 3).cast("int")
    text = F.concat(part(9, 4), F.lit("-"), month.cast("string"), F.lit("-"), part(2, 2), F.lit(" "), part(14, 8))
    # A text can't name second 60, which is the start of the next minute.
    leap = F.try_make_timestamp_ntz(
        part(9, 4).cast("int"), month, part(2, 2).cast("int"), part(14, 2).cast("int"), part(17, 2).cast("int"), F.lit(60)
    )
    local = F.when(part(20, 2) == "60", leap).otherwise(text.try_cast("timestamp_ntz"))
    offset_min = (part(24, 2).cast("int") * 60 + part(26, 2).cast("int")) * F.when(part(23, 1) == "-", -1).otherwise(1)
    return F.when(part(24, 4) == "0000", local).otherwise(F.timestamp_add("MINUTE", -offset_min, local))


def parse_access_log(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Parse every line; returns ``keep`` columns, ``value``, ``is_valid`` and the parsed fields.

    ``is_valid`` is true when the line matches the format and its time is a
    real calendar time.  Parsed fields are NULL on invalid lines.

    One regex pass tells whether a line matches.  The fields of a matching line are then cut
    at its first three spaces and at its quotes, which is much faster than capturing groups.
    """
    # Both cuts sit in one-row generators: filters on parsed fields cannot be
    # pushed below a Generate, so each line is matched, cut and dated once instead of
    # once more for every pushed-down predicate.
    words = F.when(F.col(value).rlike(ACCESS_LINE), F.split(value, " ", 4))
    cut = lines.select(*keep, value, F.inline(F.array(F.struct(words.alias("_words")))))
    rest = F.get("_words", 3)
    cut = cut.select(
        *keep, value, "_words", F.inline(F.array(F.struct(_event_time(rest).alias("_time"), F.split(rest, '"').alias("_quoted"))))
    )

    def quoted(i: int) -> Column:
        return F.get("_quoted", i)

    request, numbers = quoted(1), quoted(2)  # numbers: ' 200 123' and spaces
    req_ok = request.rlike(REQUEST_LINE)
    size = F.rtrim(F.substring(numbers, 6, 2**31 - 1), F.lit(_SPACES + _LINE_ENDS))
    parsed = cut.select(
        *keep,
        value,
        F.col("_time").isNotNull().alias("is_valid"),
        F.get("_words", 0).alias("host"),
        F.get("_words", 1).alias("ident"),
        F.get("_words", 2).alias("user"),
        F.col("_time").alias("event_time"),
        request.alias("request"),
        F.when(req_ok, F.regexp_extract(request, REQUEST_LINE, 1)).alias("method"),
        F.when(req_ok, F.regexp_extract(request, REQUEST_LINE, 2)).alias("endpoint"),
        F.when(req_ok, F.nullif(F.regexp_extract(request, REQUEST_LINE, 3), F.lit(""))).alias("protocol"),
        F.substring(numbers, 2, 3).cast("int").alias("status"),
        F.when(size != "-", size.try_cast("long")).alias("size"),
        quoted(3).alias("referrer"),
        F.concat(quoted(5), F.translate(quoted(6), _SPACES, "")).alias("user_agent"),
    )
    cols = [c for c in PARSED_COLUMNS if c not in keep]
    invalid = ~F.col("is_valid")
    return parsed.select(
        *keep, value, "is_valid",
        *[F.when(invalid, F.lit(None).cast(PARSED_SCHEMA[c].dataType)).otherwise(F.col(c)).alias(c) for c in cols],
    )


def valid_requests(lines: DataFrame) -> DataFrame:
    """Parsed records of the valid lines only, in the declared schema."""
    return parse_access_log(lines).filter("is_valid").select(*PARSED_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    return parse_access_log(lines).filter(~F.col("is_valid")).select(*QUARANTINE_COLUMNS)


def requests_per(log: DataFrame, key: str, out: str = "requests") -> DataFrame:
    return log.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def top_by_requests(log: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with most requests, key ascending on ties (NULL keys skipped)."""
    counts = requests_per(log.filter(F.col(key).isNotNull()), key)
    return counts.orderBy(F.desc("requests"), F.asc(key)).limit(n)


def status_counts(log: DataFrame) -> DataFrame:
    return requests_per(log, "status").orderBy(F.desc("requests"), F.asc("status"))


def bytes_by(log: DataFrame, key: str) -> DataFrame:
    return log.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes")
    )


def error_rates(log: DataFrame, key: str = "host") -> DataFrame:
    errors = F.count_if(F.col("status").between(400, 599))
    return log.groupBy(key).agg(F.count(F.lit(1)).alias("requests"), errors.alias("errors")).withColumn(
        "error_share", F.col("errors").cast("double") / F.col("requests")
    )


def hourly_counts(log: DataFrame) -> DataFrame:
    return log.groupBy(hour_start("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
    )


def hosts_on_both_days(log: DataFrame, day_a: str, day_b: str) -> DataFrame:
    """Distinct hosts with a request on both dates, in one aggregation (no join)."""
    d = F.to_date("event_time")
    a, b = F.to_date(F.lit(day_a)), F.to_date(F.lit(day_b))
    seen = log.filter(d.isin(a, b)).groupBy("host").agg(
        F.max((d == a).cast("int")).alias("_a"), F.max((d == b).cast("int")).alias("_b")
    )
    return seen.filter((F.col("_a") == 1) & (F.col("_b") == 1)).select("host")


def size_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of size per status."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (
        log.filter(F.col("size").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "status", "n",
            F.get("_q", 0).cast("long").alias("p50"),
            F.get("_q", 1).cast("long").alias("p90"),
            F.get("_q", 2).cast("long").alias("p99"),
        )
    )


def distinct_clients_per_day(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct hosts per UTC day from one HLL sketch per day (about 0.8 % error with
    ``lg_k = 14``; days with few hosts are counted exactly as coupon lists)."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("host", lg_k))
    return log.groupBy(F.to_date("event_time").alias("day")).agg(estimate.alias("clients"))


#: ``to_page`` of a request that no other one follows in time.
END_OF_VISIT = "end of visit"
_HOURS_AT_ONCE = 6


def page_transitions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``from_page, to_page, n, share``: which page a host opens after which, and where visits end.

    A page is an endpoint without its query string.  The next request of the same host
    counts if it comes within ``gap_minutes`` (less than six hours); otherwise the visit ends.

    A host's requests are followed in stretches of six hours, so that those of a crawler
    lie in many tasks.  Requests from the first minutes of a stretch are also shown to the
    stretch before, where they can be the next one.
    """
    checkpoint_root(log.sparkSession)
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def stretch(time: Column) -> Column:
        return F.unix_date(F.to_date(time)) * (24 // _HOURS_AT_ONCE) + F.floor(F.hour(time) / _HOURS_AT_ONCE)

    requests = log.filter(F.col("endpoint").isNotNull()).select(
        "host", "event_time", "file_name", "line_no", F.substring_index("endpoint", "?", 1).alias("from_page")
    )
    own, earlier = stretch(F.col("event_time")), stretch(F.col("event_time") - gap)
    shown = requests.withColumn("_own", own).withColumn("_stretch", F.explode(F.array_distinct(F.array(own, earlier))))
    order = Window.partitionBy("host", "_stretch").orderBy("event_time", "file_name", "line_no")
    following = F.lead(F.struct("event_time", "from_page")).over(order)
    steps = shown.withColumn("_next", following).filter(F.col("_own") == F.col("_stretch"))
    in_time = F.col("_next.event_time") - F.col("event_time") <= gap
    to_page = F.when(in_time, F.col("_next.from_page")).otherwise(END_OF_VISIT)
    counts = steps.groupBy("from_page", to_page.alias("to_page")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = counts.groupBy("from_page").agg(F.sum("n").alias("_all"))
    return counts.join(totals, "from_page").select("from_page", "to_page", "n", (F.col("n") / F.col("_all")).alias("share"))
