"""Weather-station jobs: temperature extremes, measure grids, monthly means, precipitation.

A row is valid when its value is present and ``obs_date`` is a real
``yyyyMMdd`` calendar date; flags are ignored.  Values stay in tenths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import yyyymmdd_to_date
from tessera.operators import extensions, summaries
from tessera.runtime import new_run_dir
from tessera.sources import tables, weather

# Measures a station can report, in the order they are listed.
MEASURES = ("TMAX", "TMIN", "TAVG", "PRCP", "SNOW", "SNWD")


def valid_observations(obs: DataFrame) -> DataFrame:
    """``(station_id, measure, value, obs_day)`` for rows with a value and a real date."""
    return obs.select(
        "station_id", "measure", "value", yyyymmdd_to_date("obs_date").alias("obs_day")
    ).filter(F.col("value").isNotNull() & F.col("obs_day").isNotNull())


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "station_obs", "station_id", "obs_date", "measure", "value")


def station_min_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest TMIN per station with its date (earliest on ties)."""
    v = valid_observations(_obs(spark, data_dir)).filter(F.col("measure") == "TMIN")
    return summaries.extremes(v, "station_id", "value", "obs_day", "measure", "TMIN", None)


def station_max_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest TMAX per station with its date (latest on ties)."""
    v = valid_observations(_obs(spark, data_dir)).filter(F.col("measure") == "TMAX")
    return summaries.extremes(v, "station_id", "value", "obs_day", "measure", None, "TMAX")


def station_temp_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest TMIN and highest TMAX per station with their dates, in one pass."""
    v = valid_observations(_obs(spark, data_dir)).filter(F.col("measure").isin("TMIN", "TMAX"))
    return summaries.extremes(v, "station_id", "value", "obs_day", "measure", "TMIN", "TMAX")


def extremes_in_file_order(lines: DataFrame) -> DataFrame:
    """Lowest TMIN and highest TMAX per station from comma-separated lines.

    Among equal values, the last line by file name and line number gives the date.
    """
    parts = F.split("value", ",")
    text = F.btrim(F.get(parts, 3))
    obs = lines.select(
        F.get(parts, 0).alias("station_id"), F.get(parts, 2).alias("measure"), "file_name", "line_no", F.size(parts).alias("n"),
        F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int")).alias("reading"),
        F.when(F.get(parts, 1).rlike("^[0-9]{8}$"), yyyymmdd_to_date(F.get(parts, 1).try_cast("int"))).alias("day"),
    ).filter((F.col("n") >= 4) & F.col("measure").isin("TMIN", "TMAX") & F.col("reading").isNotNull() & F.col("day").isNotNull())

    def best(measure: str, sign: int) -> Column:
        rank = F.struct((F.col("reading").cast("long") * sign).alias("by"), "file_name", "line_no", "reading", "day")
        return F.max(F.when(F.col("measure") == measure, rank))

    found = obs.groupBy("station_id").agg(best("TMIN", -1).alias("low"), best("TMAX", 1).alias("high"))
    return found.select(
        "station_id", F.col("low.reading").alias("min_value"), F.col("low.day").alias("min_date"),
        F.col("high.reading").alias("max_value"), F.col("high.day").alias("max_date"),
    )


def station_extremes_rdd_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature extremes per station from raw lines; the last line in file order settles ties."""
    return extremes_in_file_order(tables.read_table(spark, data_dir, "station_lines", "value", "file_name", "line_no"))


def station_measure_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for every station and every listed measure, zeros included.

    One conditional aggregate per station gives all six counts, and ``stack``
    turns them into rows: no join and no cross product.
    """
    obs = _obs(spark, data_dir)
    has_value = F.col("value").isNotNull()
    wide = obs.groupBy("station_id").agg(
        *[F.count_if(has_value & (F.col("measure") == m)).alias(m) for m in MEASURES]
    )
    stacked = ", ".join(f"'{m}', `{m}`" for m in MEASURES)
    return wide.selectExpr("station_id", f"stack({len(MEASURES)}, {stacked}) AS (measure, n_obs)")


def station_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value and row count per station, month and measure."""
    v = valid_observations(_obs(spark, data_dir))
    return v.groupBy("station_id", F.month("obs_day").alias("month"), "measure").agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n")
    )


def station_precip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly PRCP total and number of distinct wet days per station."""
    v = valid_observations(_obs(spark, data_dir)).filter(F.col("measure") == "PRCP")
    return v.groupBy("station_id").agg(
        F.sum("value").cast("long").alias("total_prcp"),
        F.count_distinct(F.when(F.col("value") > 0, F.col("obs_day"))).alias("wet_days"),
    )


def _day_bits(days: np.ndarray, first: int) -> int:
    """A whole number whose bit ``k`` is set if day ``first + k`` is among ``days``."""
    seen = np.zeros(int(days.max(initial=first)) - first + 1, dtype=bool)
    seen[days - first] = True
    return int.from_bytes(np.packbits(seen, bitorder="little").tobytes(), "little")


class DrySpell:
    """Mergeable state of one station: its first day, and which days from then on had rain or none."""

    @staticmethod
    def step(state: tuple[int, int, int] | None, rows: pd.DataFrame) -> tuple[int, int, int]:
        days, wet = rows["day"].to_numpy(), rows["value"].to_numpy() > 0
        first = int(days.min())
        found = (first, _day_bits(days[~wet], first), _day_bits(days[wet], first) if wet.any() else 0)
        return DrySpell.merge(state, found) if state else found

    @staticmethod
    def merge(a: tuple[int, int, int], b: tuple[int, int, int]) -> tuple[int, int, int]:
        first = min(a[0], b[0])
        return first, a[1] << a[0] - first | b[1] << b[0] - first, a[2] << a[0] - first | b[2] << b[0] - first

    @staticmethod
    def finish(state: tuple[int, int, int]) -> Iterator[tuple[int, date, date]]:
        """Length, first and last day of the longest spell, the earliest on ties; nothing without a dry day."""
        first, dry, wet = state
        spells = re.finditer("1+", bin(dry & ~wet)[:1:-1])
        best = max(spells, key=lambda spell: len(spell[0]), default=None)
        if best:
            begin = date(1970, 1, 1) + timedelta(days=first + best.start())
            yield len(best[0]), begin, begin + timedelta(days=len(best[0]) - 1)


def station_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive days without precipitation per station.

    Each task sums up a station's days as bits, so only one small row per station
    and task is shuffled.
    """
    v = valid_observations(_obs(spark, data_dir)).filter(F.col("measure") == "PRCP")
    days = v.select("station_id", F.unix_date("obs_day").alias("day"), "value")
    return extensions.fold_by_key(days, "station_id", DrySpell.step, DrySpell.merge, DrySpell.finish, "days int, first_day date, last_day date")


def daily_weather_table(spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 3) -> DataFrame:
    """One clean row per station and day, from raw report files that are merged in several deliveries.

    Files are dealt to deliveries by name, so their reports overlap in time.
    """
    root = out_dir or new_run_dir(spark, "daily-weather")
    lines = tables.read_table(spark, data_dir, "station_lines", "file_name", "line_no", "value")
    weather.create_weather_table(spark, root)
    for number in range(deliveries):
        weather.merge_delivery(lines.filter(F.pmod(F.xxhash64("file_name"), F.lit(deliveries)) == number), root)
    return weather.read_weather_table(spark, root)


_VALID_CTE = """
v AS (
  SELECT station_id, measure, value,
         CAST(TRY_STRPTIME(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM station_obs
  WHERE value IS NOT NULL AND obs_date BETWEEN 10000101 AND 99991231
)"""


def _extreme_sql(measure: str, fn: str, date_fn: str, prefix: str) -> str:
    return f"""
WITH {_VALID_CTE},
w AS (SELECT * FROM v WHERE d IS NOT NULL AND measure = '{measure}'),
m AS (SELECT station_id, {fn}(value) AS mv FROM w GROUP BY station_id)
SELECT m.station_id, CAST(m.mv AS INTEGER) AS {prefix}_value, {date_fn}(w.d) AS {prefix}_date
FROM m JOIN w ON w.station_id = m.station_id AND w.value = m.mv
GROUP BY m.station_id, m.mv
"""


STATION_MIN_TEMPS_SQL = _extreme_sql("TMIN", "MIN", "MIN", "min")
STATION_MAX_TEMPS_SQL = _extreme_sql("TMAX", "MAX", "MAX", "max")

STATION_TEMP_EXTREMES_SQL = f"""
WITH lo AS ({_extreme_sql("TMIN", "MIN", "MIN", "min")}),
hi AS ({_extreme_sql("TMAX", "MAX", "MAX", "max")})
SELECT COALESCE(lo.station_id, hi.station_id) AS station_id, lo.min_value, lo.min_date, hi.max_value, hi.max_date
FROM lo FULL OUTER JOIN hi ON lo.station_id = hi.station_id
"""

STATION_MEASURE_GRID_SQL = """
WITH s AS (SELECT DISTINCT station_id FROM station_obs),
m AS (SELECT * FROM (VALUES ('TMAX'), ('TMIN'), ('TAVG'), ('PRCP'), ('SNOW'), ('SNWD')) t(measure)),
c AS (SELECT station_id, measure, COUNT(*) AS n FROM station_obs WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT s.station_id, m.measure, COALESCE(c.n, 0) AS n_obs
FROM s CROSS JOIN m LEFT JOIN c ON c.station_id = s.station_id AND c.measure = m.measure
"""

STATION_MONTHLY_MEANS_SQL = f"""
WITH {_VALID_CTE}
SELECT station_id, CAST(month(d) AS INTEGER) AS month, measure, AVG(value) AS mean_value, COUNT(*) AS n
FROM v WHERE d IS NOT NULL GROUP BY 1, 2, 3
"""

STATION_PRECIP_TOTALS_SQL = f"""
WITH {_VALID_CTE}
SELECT station_id, CAST(SUM(value) AS BIGINT) AS total_prcp,
       COUNT(DISTINCT CASE WHEN value > 0 THEN d END) AS wet_days
FROM v WHERE d IS NOT NULL AND measure = 'PRCP' GROUP BY 1
"""

STATION_DRY_SPELLS_SQL = f"""
WITH {_VALID_CTE},
days AS (SELECT station_id, d FROM v WHERE d IS NOT NULL AND measure = 'PRCP' GROUP BY 1, 2 HAVING MAX(value) <= 0),
runs AS (SELECT station_id, d, d - CAST(ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY d) AS INTEGER) AS run FROM days),
spells AS (SELECT station_id, COUNT(*) AS n, MIN(d) AS first_day, MAX(d) AS last_day FROM runs GROUP BY station_id, run),
best AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY n DESC, first_day) AS place FROM spells)
SELECT station_id, CAST(n AS INTEGER) AS days, first_day, last_day FROM best WHERE place = 1
"""

DAILY_WEATHER_TABLE_SQL = r"""
WITH f AS (SELECT file_name, line_no, string_split(value, ',') AS f FROM station_lines),
v AS (SELECT file_name, line_no, f[1] AS station_id, f[3] AS measure, TRY_CAST(trim(f[4], ' ') AS INTEGER) AS v,
             CASE WHEN regexp_full_match(f[2], '[0-9]{8}') THEN CAST(TRY_STRPTIME(f[2], '%Y%m%d') AS DATE) END AS d
      FROM f WHERE regexp_full_match(f[4], ' *[+-]?[0-9]+ *') AND f[3] IN ('TMAX', 'TMIN', 'PRCP'))
SELECT station_id, d AS obs_date,
       arg_max(v, (file_name, line_no)) FILTER (WHERE measure = 'TMAX') AS tmax,
       arg_max(v, (file_name, line_no)) FILTER (WHERE measure = 'TMIN') AS tmin,
       arg_max(v, (file_name, line_no)) FILTER (WHERE measure = 'PRCP') AS prcp
FROM v WHERE d IS NOT NULL AND v IS NOT NULL GROUP BY station_id, d
"""
