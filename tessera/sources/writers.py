"""Sinks: delimited text, typed snapshots, Hadoop key-value files and custom writers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def write_delimited(
    df: DataFrame,
    path: str,
    *,
    sep: str = "\t",
    sort_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Headerless delimited text.

    With ``sort_by`` the rows are range-partitioned and sorted on those keys,
    so every written file is sorted and the part files follow each other in
    key order.  No single task ever holds the whole output.
    """
    out = df
    if sort_by:
        keys = [*partition_by, *sort_by]
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = out.write.mode(mode).option("sep", sep).option("header", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_lines(df: DataFrame, path: str, col: str = "value", mode: str = "errorifexists") -> None:
    """One text line per row of a single string column."""
    df.select(F.col(col).cast("string").alias("value")).write.mode(mode).text(path)


def write_table(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = (), mode: str = "errorifexists"
) -> None:
    """Reloadable typed snapshot (Parquet), optionally partitioned by columns.

    Rows of a partition are brought together first, so that it gets few files;
    adaptive execution splits a large one over several tasks.
    """
    if partition_by:
        df.hint("rebalance", *map(F.col, partition_by)).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def write_by_validity(parsed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows once, apart by their boolean ``is_valid``; return the valid and the other rows as written."""
    parsed.write.mode("errorifexists").partitionBy("is_valid").parquet(path)
    back = parsed.sparkSession.read.schema(parsed.schema).parquet(path)
    return back.filter("is_valid"), back.filter(~F.col("is_valid"))


def write_key_values(df: DataFrame, path: str, key: str, value: str) -> None:
    """Hadoop SequenceFile of (key, value) pairs, in the natural Hadoop types of text and 64-bit numbers.

    DataFrames have no SequenceFile writer, so the pairs go through the RDD
    API; the conversion is per partition and never passes through the driver.
    An empty table gives a folder of empty files.
    """
    pairs = df.select(key, value).rdd.map(tuple)
    if pairs.isEmpty():
        df.sparkSession.createDataFrame([], "value string").coalesce(1).write.text(path)
    else:
        pairs.saveAsSequenceFile(path)


def read_key_values(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a SequenceFile written by :func:`write_key_values` back as the two columns of ``schema``."""
    if spark.read.format("binaryFile").load(path).select("length").filter("length > 0").isEmpty():
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(spark.sparkContext.sequenceFile(path), schema)


def write_with(df: DataFrame, fn: Callable[[Iterable[Row]], None]) -> None:
    """Hand each partition's rows to ``fn`` on the executors (a custom sink)."""
    df.foreachPartition(fn)


def preview(df: DataFrame, n: int = 20) -> list[Row]:
    """At most ``n`` rows to the driver, for inspection only."""
    return df.limit(n).collect()
