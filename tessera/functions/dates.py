"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yyyymmdd_to_date(c: Column | str) -> Column:
    """An integer ``yyyyMMdd`` as a DATE; NULL unless it is a real 8-digit calendar date."""
    v = _col(c)
    text = v.cast("string")
    return F.when(
        v.between(10000101, 99991231),
        F.try_to_date(text, "yyyyMMdd"),
    )


def month_number(name: Column | str) -> Column:
    """1 to 12 for an English three-letter month name; NULL for anything else."""
    months = F.array(*map(F.lit, "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()))
    return F.nullif(F.array_position(months, _col(name)), F.lit(0)).cast("int")


def epoch_seconds_to_utc_date(c: Column | str) -> Column:
    """UTC calendar date of Unix seconds, computed without the session zone."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86400)).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """A ``TIMESTAMP_NTZ`` truncated to the hour, staying zone-free."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
