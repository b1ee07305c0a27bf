"""Extension points for users' own Python code: UDFs, table functions and pandas.

The library's own jobs use built-in expressions; these helpers are for code
that cannot be written that way.  Scalar functions go through Arrow batches,
and per-partition code through ``mapInPandas``.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from tessera.functions.bands import AGE_EDGES, AGE_LABELS


def arrow_udf(fn: Callable, return_type: str) -> Callable[..., Column]:
    """A typed scalar Python function evaluated in Arrow batches."""
    return F.udf(fn, return_type, useArrow=True)


def register_udf(spark: SparkSession, name: str, fn: Callable, return_type: str | None = None):
    """Make a Python scalar function callable from SQL and ``selectExpr``."""
    if return_type is None:
        return spark.udf.register(name, fn)
    return spark.udf.register(name, fn, return_type)


def register_udtf(spark: SparkSession, name: str, table_function) -> None:
    """Make a table function callable in ``FROM`` and ``LATERAL``."""
    spark.udtf.register(name, table_function)


def each_value(find: Callable[[str], Iterable[str]], column: str):
    """A table function from ``find``: one row per string that it returns for a text, none for NULL."""

    class EachValue:
        def eval(self, text: str | None):
            for value in find(text) if text is not None else ():
                yield (value,)

    return udtf(EachValue, returnType=f"{column}: string")


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of every partition (``mapPartitions`` in pandas)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def to_pandas_on_spark(df: DataFrame, index_col: str | None = None):
    """A distributed indexed frame (pandas API on Spark)."""
    return df.pandas_api(index_col=index_col)


def from_pandas_on_spark(psdf, index_col: str | None = None) -> DataFrame:
    """Back to a Spark DataFrame, keeping the index as a column when named."""
    return psdf.to_spark(index_col=index_col)


def fold(
    df: DataFrame,
    zero: tuple,
    step: Callable[[tuple, pd.DataFrame], tuple],
    merge: Callable[[tuple, tuple], tuple],
    schema: str,
) -> DataFrame:
    """Whole-table reduction with user code: ``step`` folds each Arrow batch into a
    per-partition accumulator and ``merge`` combines accumulators.

    ``zero`` must be an identity for ``merge``.  Partials are one row per
    partition, so the final merge runs in one task over a bounded number of rows.
    """
    names = [f.strip().split()[0] for f in schema.split(",")]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = zero
        for batch in batches:
            acc = step(acc, batch)
        yield pd.DataFrame([acc], columns=names)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = zero
        for batch in batches:
            for row in batch.itertuples(index=False):
                acc = merge(acc, tuple(row))
        yield pd.DataFrame([acc], columns=names)

    return df.mapInPandas(partial, schema).coalesce(1).mapInPandas(combine, schema)


def fold_by_key(
    df: DataFrame,
    key: str,
    step: Callable[[Any, pd.DataFrame], Any],
    merge: Callable[[Any, Any], Any],
    finish: Callable[[Any], Iterable[tuple]],
    schema: str,
    *,
    keys_at_once: int = 100_000,
) -> DataFrame:
    """An aggregate of the user's own for each value of ``key``, combined before the shuffle.

    ``step`` adds the rows of one key in an Arrow batch to a state (``None`` at first),
    ``merge`` joins two states in any order, and ``finish`` turns the last one into result
    rows of ``schema``, which follow the key; none is possible.  A task keeps at most about
    ``keys_at_once`` states and sends each on as one row, so a key that holds most of the
    table costs no more to shuffle than any other.  Rows whose key is NULL form a group.
    """
    key_type = StructType([StructField(key, df.schema[key].dataType)])
    result = to_arrow_schema(StructType([*key_type.fields, *StructType.fromDDL(schema).fields]))
    arrow_key = result.field(0).type

    def states(held: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), arrow_key), pa.array(map(pickle.dumps, held.values()), pa.binary())], [key, "state"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in filter(len, batches):
            codes = batch.column(key).dictionary_encode(null_encoding="encode")
            order = np.argsort(codes.indices.to_numpy(), kind="stable")
            ends = np.cumsum(np.bincount(codes.indices.to_numpy(), minlength=len(codes.dictionary))).tolist()
            rows = batch.take(pa.array(order)).to_pandas()
            for name, start, end in zip(codes.dictionary.to_pylist(), [0, *ends], ends, strict=False):
                held[name] = step(held.get(name), rows.iloc[start:end])
            if len(held) > keys_at_once:
                yield states(held)
                held = {}
        yield states(held)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list = []  # key and state of the group that may go on in the next batch
        for batch in batches:
            done = []
            for name, state in zip(batch.column(key).to_pylist(), map(pickle.loads, batch.column("state").to_pylist()), strict=True):
                if last and last[0] == name:
                    last[1] = merge(last[1], state)
                else:
                    done += [(last[0], *row) for row in finish(last[1])] if last else []
                    last = [name, state]
            yield table(done)
        yield table([(last[0], *row) for row in finish(last[1])] if last else [])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(result)], schema=result)

    partials = df.mapInArrow(partial, StructType([*key_type.fields, StructField("state", BinaryType())]))
    return partials.repartition(key).sortWithinPartitions(key).mapInArrow(combine, StructType([*key_type.fields, *StructType.fromDDL(schema).fields]))


def member_profiles(batch: pd.DataFrame) -> pd.DataFrame:
    """Age in ten years, age group and description of a batch of members; NULL where the age is."""
    age = batch["age"].astype("Int64")
    group = pd.cut(batch["age"].astype("float64"), [-float("inf"), *AGE_EDGES, float("inf")], right=False, labels=list(AGE_LABELS))
    return batch.assign(
        age=age,
        age_in_10_years=age.transform(lambda a: a + 10),
        age_group=group.astype("string"),
        description=batch["name"].astype("string") + " is of age " + age.astype("string"),
    )


def profiles_with_pandas(members: DataFrame) -> DataFrame:
    """Member profiles computed in pandas, batch by batch, equal to those of the built-in expressions."""
    schema = "user_id long, name string, age int, age_in_10_years int, age_group string, description string"
    return map_batches(members.select("user_id", "name", "age"), member_profiles, schema)
