"""A weather table that is kept up to date while files of raw reports arrive in any order.

Each delivery is merged into the months that it reports on, and these are written anew in a
folder of their own.  A small record of the current folder of every month is written
last; only then readers see the delivery.  A load that was cut short leaves unread files and
can be repeated.  Older folders are kept, and the table must have one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEASURES = ("TMAX", "TMIN", "PRCP")
_REPORT = "struct<file_name: string, line_no: bigint, value: int>"
_DAYS = "station_id string, obs_date date, " + ", ".join(f"{m.lower()} {_REPORT}" for m in MEASURES) + ", load string, month int"
_LOADS = "number long, load string, month int"


def parse_reports(lines: DataFrame) -> DataFrame:
    """Reports of raw lines ``station,date,measure,value,...``, with ``is_valid`` and the line itself.

    A valid line has a real date written ``yyyyMMdd``, one of the three measures and a
    whole number, which may have spaces around it.
    """
    fields = F.split("value", ",")
    day, number = F.get(fields, 1), F.btrim(F.get(fields, 3), F.lit(" "))
    parsed = lines.select(
        "file_name", "line_no", "value", F.get(fields, 0).alias("station_id"), F.get(fields, 2).alias("measure"),
        F.when(day.rlike(r"\A[0-9]{8}\z"), F.try_to_date(day, "yyyyMMdd")).alias("obs_date"),
        F.when(number.rlike(r"\A[+-]?[0-9]+\z"), number.try_cast("int")).alias("reported"),
    )
    valid = F.col("measure").isin(*MEASURES) & F.col("obs_date").isNotNull() & F.col("reported").isNotNull()
    return parsed.withColumn("is_valid", F.coalesce(valid, F.lit(False)))


def create_weather_table(spark: SparkSession, root: str) -> None:
    """Start an empty table in the new folder ``root``."""
    spark.createDataFrame([], _DAYS).drop("load", "month").write.parquet(f"{root}/days/load=none/month=0")
    spark.createDataFrame([(0, "none", 0)], _LOADS).write.parquet(f"{root}/loads/0")


def _loads(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_LOADS).parquet(f"{root}/loads/*")


def _current(spark: SparkSession, root: str) -> DataFrame:
    """Days as last written for each month, every value with the place of its line."""
    latest = _loads(spark, root).groupBy("month").agg(F.max_by("load", "number").alias("load"))  # one row per month
    return spark.read.schema(_DAYS).parquet(f"{root}/days").join(F.broadcast(latest), ["load", "month"], "left_semi").drop("load")


def merge_delivery(lines: DataFrame, root: str) -> None:
    """Merge the lines of some files into the table; files may come in any order and repeatedly.

    Of several reports of the same station, day and measure, the last one by file name and
    line number counts, whenever it arrived.
    """
    spark = lines.sparkSession
    load = f"load-{uuid.uuid4().hex}"
    parsed = parse_reports(lines)
    parsed.filter(~F.col("is_valid")).select("file_name", "line_no", "value").write.parquet(f"{root}/quarantine/load={load}")

    report = F.struct("file_name", "line_no", F.col("reported").alias("value"))
    names = [m.lower() for m in MEASURES]
    month = (F.year("obs_date") * 100 + F.month("obs_date")).alias("month")
    arrived = parsed.filter("is_valid").select("station_id", "obs_date", month, *[F.when(F.col("measure") == m, report).alias(n) for m, n in zip(MEASURES, names, strict=True)])
    months = [r[0] for r in arrived.select("month").distinct().collect()]  # bounded by the calendar
    before = _current(spark, root).filter(F.col("month").isin(months))
    merged = before.unionByName(arrived).groupBy("month", "station_id", "obs_date").agg(*[F.max(n).alias(n) for n in names])
    merged.write.partitionBy("month").parquet(f"{root}/days/load={load}")
    number = _loads(spark, root).agg(F.max("number")).first()[0] + 1
    spark.createDataFrame([(number, load, m) for m in months], _LOADS).coalesce(1).write.parquet(f"{root}/loads/{number}")


def read_weather_table(spark: SparkSession, root: str) -> DataFrame:
    """``station_id, obs_date, tmax, tmin, prcp``: one row per station and day, NULL where nothing was reported."""
    return _current(spark, root).select("station_id", "obs_date", *[F.col(m.lower())["value"].alias(m.lower()) for m in MEASURES])


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """``file_name, line_no, value`` of every invalid line, once however often it was loaded."""
    return spark.read.parquet(f"{root}/quarantine").select("file_name", "line_no", "value").distinct()
