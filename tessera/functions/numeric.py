"""Exact rounding and number formatting.

Money is carried as ``DECIMAL`` so sums are exact.  Means of integers are
rounded with integer arithmetic, which gives the exact half-up result no matter
how the engine rounds binary doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A two-decimal amount as ``DECIMAL(20,2)`` (doubles are rounded to the cent)."""
    return _col(c).cast(MONEY)


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact ``total / count`` for non-negative integer sums, rounded half up.

    Computed as ``(2 * 10^scale * total + count) div (2 * count) / 10^scale``.
    """
    factor = 10**scale
    q = F.lit(2 * factor) * total.cast("long") + count.cast("long")
    whole = F.call_function("div", q, F.lit(2) * count.cast("long"))
    return (whole / F.lit(float(factor))).cast("double")


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Half-up rounding of a double on its decimal representation."""
    return F.round(_col(c), scale)


def percent_label(score: Column) -> Column:
    """``score * 100`` rounded half up to two decimals, shown as e.g. ``97.5%`` or ``100.0%``.

    Trailing zeros are removed but one fractional digit is always kept.
    """
    text = F.round(score * 100, 2).cast("decimal(12,2)").cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.concat(F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed), F.lit("%"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, or 0 where the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))
