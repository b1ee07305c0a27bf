"""How tables of texts pass through functions on Arrow batches, and the schemas that result."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Most bytes of a batch that a Python worker is given at once.
BATCH_BYTES = 8 << 20
_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with batches of at most ``BATCH_BYTES``, because texts may be long.

    The limit is a setting of the session and stays; a lower one is left as it is.
    """
    conf = df.sparkSession.conf
    if int(conf.get(_BATCH_CONF).rstrip("bB")) > BATCH_BYTES:
        conf.set(_BATCH_CONF, f"{BATCH_BYTES}b")
    return df.mapInArrow(function, schema)


def with_columns(df: DataFrame, added: str) -> StructType:
    """Schema of ``df`` followed by the columns of a DDL string."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])
