"""Book text jobs: word frequencies in two tokeniser modes, line numbering, key-value export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import ASCII_WORD, UNICODE_WORD
from tessera.operators import indexing, text
from tessera.runtime import new_run_dir
from tessera.sources import tables, writers


def book_top_words(spark: SparkSession, data_dir: str, n: int = 10, min_length: int = 3) -> DataFrame:
    """The ``n`` most frequent Unicode words of at least ``min_length`` characters."""
    return text.word_counts(tables.book_lines(spark, data_dir), unicode=True, min_length=min_length, n=n)


def book_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ASCII token with its frequency, most frequent first."""
    return text.word_counts(tables.book_lines(spark, data_dir), unicode=False)


def book_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A consecutive 0-based position for every line, ordered by book then line number."""
    lines = tables.book_lines(spark, data_dir).select("file_name", "line_no")
    return indexing.with_index(lines, ["file_name", "line_no"], "line_index")


def chapter_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` words that set each book chapter apart from all others."""
    chapters = text.with_chapters(tables.book_lines(spark, data_dir))
    return text.keywords(chapters, ["file_name", "chapter_line"], k=k)


def export_word_counts(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ASCII word counts as a SequenceFile of (word, n) and return the pairs read back."""
    counts = text.word_counts(lines, unicode=False, ordered=False)
    writers.write_key_values(counts, out_dir, "word", "n")
    return writers.read_key_values(lines.sparkSession, out_dir, "word string, n long")


def word_counts_key_value_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return export_word_counts(tables.book_lines(spark, data_dir), out_dir or new_run_dir(spark, "word-counts-kv"))


def _words_sql(pattern: str, min_length: int) -> str:
    return f"""
SELECT w AS word, COUNT(*) AS n
FROM (SELECT UNNEST(regexp_extract_all(lower(value), '{pattern}')) AS w FROM book_lines) t
WHERE length(w) >= {min_length}
GROUP BY w"""


BOOK_TOP_WORDS_SQL = _words_sql(UNICODE_WORD, 3) + " ORDER BY n DESC, word LIMIT 10"
BOOK_WORD_FREQUENCIES_SQL = _words_sql(ASCII_WORD, 1) + " ORDER BY n DESC, word"
WORD_COUNTS_KEY_VALUE_EXPORT_SQL = _words_sql(ASCII_WORD, 1)

BOOK_LINE_INDEX_SQL = """
SELECT file_name, line_no, ROW_NUMBER() OVER (ORDER BY file_name, line_no) - 1 AS line_index FROM book_lines
"""

CHAPTER_KEYWORDS_SQL = rf"""
WITH l AS (SELECT *, regexp_matches(value, '^\s*CHAPTER [0-9]+\s*$') AS heading FROM book_lines),
c AS (SELECT *, COALESCE(MAX(CASE WHEN heading THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no), 0) AS chapter_line FROM l),
w AS (SELECT file_name, chapter_line, UNNEST(regexp_extract_all(lower(value), '{UNICODE_WORD}')) AS word FROM c WHERE NOT heading),
n AS (SELECT file_name, chapter_line, word, COUNT(*) AS n FROM w WHERE length(word) >= 3 GROUP BY 1, 2, 3),
u AS (SELECT COUNT(*) AS units FROM (SELECT DISTINCT file_name, chapter_line FROM n)),
d AS (SELECT word, COUNT(*) AS d FROM n GROUP BY word),
s AS (SELECT n.*, ROUND(n.n * LN(u.units / d.d), 6) AS score FROM n JOIN d ON d.word = n.word, u)
SELECT file_name, chapter_line, word, n, score FROM s WHERE score > 0
QUALIFY ROW_NUMBER() OVER (PARTITION BY file_name, chapter_line ORDER BY score DESC, word) <= 5
"""
