"""A sink and source of order ledgers: text files that a bookkeeping system takes over.

A ledger file has one line ``customer_id;item_id;amount`` per order, nothing after the last
semicolon where the amount is missing, and ends with ``END;`` and the number of its orders.
An export is a folder ``export-<id>`` of such files.  Tasks write into a hidden folder, which
gets its final name when all are done, so readers see an export whole or not at all.

    spark.dataSource.register(LedgerSource)
    orders.write.format("ledger").mode("append").save(path)
    spark.read.format("ledger").load(path)
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs
from pyspark import TaskContext
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

#: A file is read by one task at once, so it is closed when it holds this many orders.
ORDERS_PER_FILE = 1_000_000
COLUMNS = {"customer_id": pa.int64(), "item_id": pa.int64(), "amount": pa.float64()}
SCHEMA = "customer_id long, item_id long, amount double"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address (local, HDFS or an object store) and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


@dataclass
class _LedgerFile(InputPartition):
    path: str


class LedgerWriter(DataSourceArrowWriter):
    """Writes one export.  Files of attempts that were lost on the way are not part of it."""

    def __init__(self, path: str) -> None:
        self._path, self._export = path, uuid.uuid4().hex

    def _folder(self, root: str) -> str:
        return f"{root}/_writing-{self._export}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, root = _store(self._path)
        store.create_dir(self._folder(root), recursive=True)
        attempt, files = f"{TaskContext.get().partitionId():05}-{uuid.uuid4().hex[:12]}", []
        out, held = None, 0
        try:
            for batch in iterator:
                while len(batch):
                    if out is None:
                        files.append(f"{attempt}-{len(files)}.txt")
                        out, held = store.open_output_stream(f"{self._folder(root)}/{files[-1]}"), 0
                    part = batch.slice(0, ORDERS_PER_FILE - held)
                    fields = [pc.fill_null(pc.cast(part.column(i), pa.string()), "") for i in range(len(COLUMNS))]
                    out.write(("\n".join(pc.binary_join_element_wise(*fields, ";").to_pylist()) + "\n").encode())
                    held, batch = held + len(part), batch.slice(len(part))
                    if held == ORDERS_PER_FILE:
                        out.write(b"END;%d\n" % held)
                        out.close()
                        out = None
            if out is not None:
                out.write(b"END;%d\n" % held)
        finally:
            if out is not None:
                out.close()
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        store, root = _store(self._path)
        folder = self._folder(root)
        store.create_dir(folder, recursive=True)
        complete = {name for message in messages if message for name in message.files}
        for found in store.get_file_info(fs.FileSelector(folder)):
            if found.base_name not in complete:  # left by an attempt of this export that was lost or repeated
                store.delete_file(found.path)
        store.move(folder, f"{root}/export-{self._export}")

    def abort(self, messages: list[_Written | None]) -> None:
        store, root = _store(self._path)
        if store.get_file_info(self._folder(root)).type == fs.FileType.Directory:
            store.delete_dir(self._folder(root))


class LedgerReader(DataSourceReader):
    """Reads the files of all complete exports and checks the count that ends each."""

    def __init__(self, path: str) -> None:
        self._path = path

    def partitions(self) -> list[InputPartition]:
        store, root = _store(self._path)
        exports = [d.path for d in store.get_file_info(fs.FileSelector(root, allow_not_found=True)) if d.base_name.startswith("export-")]
        return [_LedgerFile(f.path) for export in sorted(exports) for f in store.get_file_info(fs.FileSelector(export))] or [_LedgerFile("")]

    def read(self, partition: _LedgerFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        with _store(self._path)[0].open_input_stream(partition.path) as file:
            text = file.read()
        orders, _, last = text.removesuffix(b"\n").rpartition(b"\n")
        rows = csv.read_csv(
            pa.BufferReader(orders + b"\n"),
            csv.ReadOptions(column_names=list(COLUMNS)),
            csv.ParseOptions(delimiter=";", quote_char=False, ignore_empty_lines=False),
            csv.ConvertOptions(column_types=COLUMNS, null_values=[""]),
        )
        if last != b"END;%d" % rows.num_rows:
            raise ValueError(f"{partition.path} ends with {last!r}, but holds {rows.num_rows} orders")
        yield from rows.to_batches()


class LedgerSource(DataSource):
    """Spark data source ``ledger``; the columns are always those of an order."""

    @classmethod
    def name(cls) -> str:
        return "ledger"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> LedgerReader:
        return LedgerReader(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> LedgerWriter:
        if overwrite:
            raise ValueError("exports are never replaced: write with mode 'append'")
        return LedgerWriter(self.options["path"])
