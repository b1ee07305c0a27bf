"""Typed imports of text files; all file contents are made up for the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from tessera.plans.stations import extremes_in_file_order


def _files(spark, **files: bytes):
    rows = [(name.replace("__", "/"), bytearray(content)) for name, content in files.items()]
    return spark.createDataFrame(rows, "file_name string, content binary")


def test_extremes_take_the_last_line_in_file_order(spark):
    rows = [
        ("S,20230105,TMIN,-5,,", "b", 1), ("S,20230109,TMIN,-5", "a", 9), ("S,20230101,TMAX, 7 ,E", "a", 1), ("S,20230102,TMAX,6", "a", 2),
        ("S,20230230,TMIN,-9", "c", 1), ("S,20230103,TMIN,", "c", 2), ("S,20230103,PRCP,-50", "c", 3), ("T,20230103,TMAX,1", "c", 4), ("U", "c", 5),
    ]
    lines = spark.createDataFrame(rows, "value string, file_name string, line_no long")
    found = [tuple(r) for r in extremes_in_file_order(lines).orderBy(F.col("station_id")).collect()]
    assert found == [
        ("S", -5, datetime.date(2023, 1, 5), 7, datetime.date(2023, 1, 1)), ("T", None, None, 1, datetime.date(2023, 1, 3)),
    ]
