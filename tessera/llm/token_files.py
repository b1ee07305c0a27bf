"""Token ids in ORC files: integer run-length encoding, row indexes and Bloom filters on document ids.

Files hold the documents in ascending ``doc_id`` order.  Spark reads them stripe by
stripe in parallel, and a filter on ``doc_id`` skips files, stripes and row groups by
their minimum, maximum and Bloom filter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.schemas import map_batches
from tessera.llm.tokens import text_encoder

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text and write one row per document to ORC files under ``path``.

    Columns: ``doc_id``, ``part`` (number of the file, ascending with doc_id), ``at``
    (ids in the file before this document), ``n_tokens`` and ``token_ids``.  Every
    document ends with ``end_id``; a NULL or empty text has that id alone.  Rows that
    share a ``doc_id`` are all kept, next to each other; NULL ids come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, ids, bounds in text_encoder(tokenizer).encode(batch.column("text"), end_id):
                n = len(bounds) - 1
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, n),
                    "part": pa.array(np.full(n, part, dtype=np.int32)),
                    "at": pa.array(at + bounds[:-1]),
                    "n_tokens": pa.array(np.diff(bounds)),
                    "token_ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids.view(np.int32)),
                })
                at += int(bounds[-1])

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "doc_id long, part int, at long, n_tokens long, token_ids array<int>"
    map_batches(rows, encode, schema).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files with ``start``, the number of ids of all documents before each.

    Only one number per file is gathered to find where each file begins.
    """
    rows = spark.read.orc(path)
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    begins, total = [], 0
    for part, n in sorted(map(tuple, files)):
        begins.append((part, total))
        total += n
    table = spark.createDataFrame(begins, "part int, begin long")
    return rows.join(F.broadcast(table), "part").select(
        "doc_id", (F.col("begin") + F.col("at")).alias("start"), "n_tokens", "token_ids"
    )


def with_checksum(rows: DataFrame, ids: str = "token_ids", name: str = "ids_crc32") -> DataFrame:
    """Replace a column of token ids by the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [c for c in rows.columns if c != ids]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids)
            values = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<i4").view(np.uint8)
            at = (lists.offsets.to_numpy() * 4).tolist()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at, at[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(sums, pa.int64())], [*kept, name])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes if c != ids)
    return map_batches(rows, check, f"{schema}, {name} long")
