"""Access-log jobs over raw log lines: parsing with quarantine and request analytics.

Analytics read the parsed valid lines lazily, so Catalyst prunes the parsed
fields a job does not use.  The crawler that sends a large share of lines is
pre-combined by the partial aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import access_log as al
from tessera.operators import summaries
from tessera.runtime import new_run_dir
from tessera.sources import tables, writers


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.valid_requests(tables.access_lines(spark, data_dir))


@dataclass
class ParseResult:
    records: DataFrame
    quarantine: DataFrame
    input_rows: int
    valid_rows: int
    quarantined_rows: int

    @property
    def reconciles(self) -> bool:
        return self.valid_rows + self.quarantined_rows == self.input_rows


def parse_to_tables(lines: DataFrame, out_dir: str) -> ParseResult:
    """Parse every line and write it once, as a typed record or to quarantine; reconcile the counts."""
    valid, invalid = writers.write_by_validity(al.parse_access_log(lines), out_dir)
    records, quarantine = valid.select(*al.PARSED_COLUMNS), invalid.select(*al.QUARANTINE_COLUMNS)
    return ParseResult(records, quarantine, lines.count(), records.count(), quarantine.count())


def access_log_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed request records of the valid lines, written as a table beside a quarantine table."""
    result = parse_to_tables(tables.access_lines(spark, data_dir), out_dir or new_run_dir(spark, "access-parse"))
    if not result.reconciles:
        raise RuntimeError("parsed and quarantined lines do not add up to the input")
    return result.records


def access_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.status_counts(_log(spark, data_dir))


def access_top_clients(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return al.top_by_requests(_log(spark, data_dir), "host", n)


def access_top_endpoints(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return al.top_by_requests(_log(spark, data_dir), "endpoint", n)


def bytes_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.bytes_by(_log(spark, data_dir), "endpoint")


def client_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.error_rates(_log(spark, data_dir), "host")


def clients_on_both_days(spark: SparkSession, data_dir: str, day_a: str = "2024-03-04",
                         day_b: str = "2024-03-11") -> DataFrame:
    return al.hosts_on_both_days(_log(spark, data_dir), day_a, day_b)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which page visitors open after which, and where their visits end."""
    return al.page_transitions(_log(spark, data_dir))


def status_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """All status codes and their line counts as one map (at most 900 keys)."""
    counts = al.requests_per(_log(spark, data_dir), "status")
    return summaries.as_map(counts, "status", "requests", "counts")


def hourly_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.hourly_counts(_log(spark, data_dir))


def approx_response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.size_quantiles(_log(spark, data_dir))


def approx_distinct_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.distinct_clients_per_day(_log(spark, data_dir))


_RE = al.ACCESS_LINE.replace("'", "''")
_REQ = al.REQUEST_LINE.replace("'", "''")

# Valid lines parsed in SQL, for checking the Spark parser.
PARSED_CTE = f"""
m AS (SELECT file_name, line_no, value FROM access_lines WHERE regexp_matches(value, '{_RE}')),
x AS (
  SELECT file_name, line_no,
         regexp_extract(value, '{_RE}', [{", ".join(f"'g{i}'" for i in range(1, 19))}]) AS s
  FROM m
),
g AS (SELECT file_name, line_no, {", ".join(f"s.g{i} AS g{i}" for i in range(1, 19))} FROM x),
t AS (
  SELECT *, try(make_timestamp(CAST(g6 AS BIGINT), CAST((instr('JanFebMarAprMayJunJulAugSepOctNovDec', g5) + 2) // 3 AS BIGINT),
                               CAST(g4 AS BIGINT), CAST(g7 AS BIGINT), CAST(g8 AS BIGINT), CAST(g9 AS DOUBLE))) AS local_time,
         (CAST(g11 AS INTEGER) * 60 + CAST(g12 AS INTEGER)) * CASE WHEN g10 = '-' THEN -1 ELSE 1 END AS offset_min
  FROM g
),
parsed AS (
  SELECT file_name, line_no, g1 AS host, g2 AS ident, g3 AS "user",
         local_time - to_minutes(offset_min) AS event_time,
         g13 AS request,
         CASE WHEN regexp_matches(g13, '{_REQ}') THEN regexp_extract(g13, '{_REQ}', 1) END AS method,
         CASE WHEN regexp_matches(g13, '{_REQ}') THEN regexp_extract(g13, '{_REQ}', 2) END AS endpoint,
         CASE WHEN regexp_matches(g13, '{_REQ}') THEN NULLIF(regexp_extract(g13, '{_REQ}', 3), '') END AS protocol,
         CAST(g14 AS INTEGER) AS status,
         CASE WHEN g15 <> '-' THEN TRY_CAST(g15 AS BIGINT) END AS size,
         CASE WHEN g16 <> '' THEN g17 END AS referrer,
         CASE WHEN g16 <> '' THEN g18 END AS user_agent
  FROM t WHERE local_time IS NOT NULL
)"""

ACCESS_LOG_PARSE_SQL = f"WITH {PARSED_CTE} SELECT * FROM parsed"

ACCESS_STATUS_COUNTS_SQL = f"""
WITH {PARSED_CTE} SELECT status, COUNT(*) AS requests FROM parsed GROUP BY status ORDER BY requests DESC, status
"""

ACCESS_TOP_CLIENTS_SQL = f"""
WITH {PARSED_CTE} SELECT host, COUNT(*) AS requests FROM parsed GROUP BY host ORDER BY requests DESC, host LIMIT 10
"""

ACCESS_TOP_ENDPOINTS_SQL = f"""
WITH {PARSED_CTE} SELECT endpoint, COUNT(*) AS requests FROM parsed WHERE endpoint IS NOT NULL
GROUP BY endpoint ORDER BY requests DESC, endpoint LIMIT 10
"""

BYTES_BY_ENDPOINT_SQL = f"""
WITH {PARSED_CTE} SELECT endpoint, COUNT(*) AS requests, CAST(COALESCE(SUM(size), 0) AS BIGINT) AS bytes
FROM parsed WHERE endpoint IS NOT NULL GROUP BY endpoint
"""

CLIENT_ERROR_RATES_SQL = f"""
WITH {PARSED_CTE} SELECT host, COUNT(*) AS requests, COUNT(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors,
  CAST(COUNT(*) FILTER (WHERE status BETWEEN 400 AND 599) AS DOUBLE) / COUNT(*) AS error_share
FROM parsed GROUP BY host
"""

CLIENTS_ON_BOTH_DAYS_SQL = f"""
WITH {PARSED_CTE}
SELECT host FROM parsed WHERE CAST(event_time AS DATE) = DATE '2024-03-04'
INTERSECT
SELECT host FROM parsed WHERE CAST(event_time AS DATE) = DATE '2024-03-11'
"""

STATUS_CODE_MAP_SQL = f"""
WITH {PARSED_CTE}, c AS (SELECT status, COUNT(*) AS n FROM parsed GROUP BY status)
SELECT map_from_entries(list((status, n))) AS counts FROM c
"""

HOURLY_REQUEST_COUNTS_SQL = f"""
WITH {PARSED_CTE}
SELECT date_trunc('hour', event_time) AS hour, COUNT(*) AS requests, CAST(COALESCE(SUM(size), 0) AS BIGINT) AS bytes,
       COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
FROM parsed GROUP BY 1
"""

PAGE_TRANSITIONS_SQL = f"""
WITH {PARSED_CTE},
steps AS (SELECT split_part(endpoint, '?', 1) AS page, event_time,
                 LEAD(split_part(endpoint, '?', 1)) OVER w AS next_page, LEAD(event_time) OVER w AS next_time
          FROM parsed WHERE endpoint IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY event_time, file_name, line_no)),
pairs AS (SELECT page AS from_page, CASE WHEN next_time - event_time <= INTERVAL 30 MINUTE THEN next_page ELSE 'end of visit' END AS to_page FROM steps)
SELECT from_page, to_page, COUNT(*) AS n, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_page) AS share
FROM pairs GROUP BY from_page, to_page
"""
