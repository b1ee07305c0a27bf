"""Text patterns and column expressions for tokens and hashtags.

The patterns use only constructs that behave the same in Java regex (Spark)
and RE2, so the same text can be checked against SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word in Unicode mode: a maximal run of Unicode letters, Unicode digits and underscore.
UNICODE_WORD = r"[\p{L}\p{N}_]+"
# A token in ASCII mode: a maximal run of a-z, 0-9 and underscore (after lower-casing).
ASCII_WORD = r"[a-z0-9_]+"
# A hashtag: '#' followed by a maximal run of Unicode letters, digits or underscores.
HASHTAG = r"#[\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str, *, unicode: bool = True) -> Column:
    """Array of lower-cased word tokens of ``text``; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(UNICODE_WORD if unicode else ASCII_WORD), 0)


def hashtags(text: Column | str) -> Column:
    """Array of hashtag occurrences as written, in order; NULL text gives NULL."""
    return F.regexp_extract_all(_col(text), F.lit(HASHTAG), 0)


def hashtag_count(text: Column | str) -> Column:
    """Number of hashtag occurrences; 0 for NULL or empty text."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(HASHTAG)), F.lit(0)).cast("int")


def tokens_on_whitespace(text: Column | str) -> Column:
    """Split on runs of white space and drop empty tokens."""
    return F.filter(F.split(_col(text), r"\s+"), lambda t: t != "")
