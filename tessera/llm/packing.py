"""Pack token sequences into windows of fixed length with little padding.

Documents longer than a window are cut into full windows; only the rests are packed.
The number of rests of each length is all the packing needs to know: it fills one
window after another with the choice of lengths that leaves the least room (found by
subset sums on a bit set), repeats each choice as often as the counts allow, and so
ends after a few hundred choices at any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.schemas import map_batches
from tessera.llm.tokens import text_encoder
from tessera.runtime import new_run_dir

#: Counts per task and length that are sent to every executor at once (24 bytes each).
BROADCAST_ROWS = 2_000_000
PIECES = "doc_id long, start long, length long, doc_tokens long, part int, nth long, token_ids array<int>"


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, and how often each, whose sum comes closest to ``room`` without exceeding it.

    ``reach`` has a bit for every sum that the lengths so far can make.  A length that
    may be used c times enters in groups of 1, 2, 4, .. copies.  Walking the groups
    backwards tells which ones the best sum needs.
    """
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], room // length), 1
        while left > 0:
            group = min(group, left)
            steps.append((reach, length, group))
            reach |= reach << (length * group) & mask
            left -= group
            group *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for before, length, group in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + group
            total -= length * group
    return chosen


def minimum_slack_plan(counts: dict[int, int], room: int) -> list[tuple[int, int, dict[int, int]]]:
    """``(first window, windows, lengths)``: windows filled alike, until no rest is left.

    The longest rest left always goes in first, so that long ones aren't left over.
    """
    left, plan, window = {k: n for k, n in counts.items() if n > 0}, [], 0
    while left:
        longest = max(left)
        others = {k: n - (k == longest) for k, n in left.items() if k <= room - longest and n > (k == longest)}
        chosen = fullest(others, room - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[k] // c for k, c in chosen.items())
        plan.append((window, times, chosen))
        window += times
        left = {k: rest for k, n in left.items() if (rest := n - times * chosen.get(k, 0))}
    return plan


def _places(plan: list[tuple[int, int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first rest, first window, copies in a window, offset of the first copy)."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    seen: dict[int, int] = {}
    for window, times, chosen in plan:
        offset = 0
        for length in sorted(chosen, reverse=True):
            rows.setdefault(length, []).append((seen.get(length, 0), window, chosen[length], offset))
            seen[length] = seen.get(length, 0) + times * chosen[length]
            offset += length * chosen[length]
    return {k: np.array(v, dtype=np.int64) for k, v in rows.items()}


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, room: int) -> DataFrame:
    """Token ids of every whole text and ``end_id``, cut into pieces of ``room`` ids and a rest.

    ``nth`` numbers the pieces of equal length within ``part``, the task that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(room + 1, dtype=np.int64)
        for batch in batches:
            for first, ids, bounds in text_encoder(tokenizer).encode(batch.column("text"), end_id):
                total = np.diff(bounds)
                pieces = -(-total // room)
                doc = np.repeat(np.arange(len(total)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * room
                length = np.minimum(total[doc] - start, room)
                order = np.argsort(length, kind="stable")
                equal = np.searchsorted(length[order], length[order])
                nth = np.empty_like(length)
                nth[order] = np.arange(len(order)) - equal
                nth += seen[length]
                seen += np.bincount(length, minlength=room + 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, len(total)).take(pa.array(doc)),
                    "start": pa.array(start), "length": pa.array(length), "doc_tokens": pa.array(total[doc]),
                    "part": pa.array(np.full(len(doc), part, dtype=np.int32)), "nth": pa.array(nth),
                    "token_ids": pa.ListArray.from_arrays(np.append(bounds[doc] + start, bounds[-1]).astype(np.int32), ids.view(np.int32)),
                })

    return map_batches(docs.select("doc_id", "text"), cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, room: int = 1024) -> DataFrame:
    """One row per piece: its ids, its document, and its place (``sequence_id``, ``offset``).

    Sequences hold at most ``room`` ids and no gaps.  NULL and empty texts are packed as
    their end id alone; an empty table gives no rows; rows sharing a ``doc_id`` are
    packed one by one.  The pieces are written once to the session's shared checkpoint
    folder.  What reaches the driver is one count per task and length, summed in Spark
    to at most ``room`` counts, and one running number per task and length.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "pieces")
    cut_pieces(docs, tokenizer, end_id, room).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {int(k): int(n) for k, n in by_part.groupBy("length").agg(F.sum("n")).collect()}
    full = counts.pop(room, 0)
    places = _places(minimum_slack_plan(counts, room)) | {room: np.array([[0, 0, 1, 0]])}
    shared = spark.sparkContext.broadcast((places, full))
    earlier = by_part.select(
        "part", "length",
        (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("earlier"),
    )
    if by_part.count() <= BROADCAST_ROWS:  # beyond it Spark joins by a shuffle
        earlier = F.broadcast(earlier)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, full = shared.value
        for batch in batches:
            length = batch.column("length").to_numpy()
            nth = batch.column("nth").to_numpy() + batch.column("earlier").to_numpy()
            sequence, offset = np.zeros_like(nth), np.zeros_like(nth)
            for k in np.unique(length):
                own = np.flatnonzero(length == k)
                first, window, copies, at = places[int(k)][np.searchsorted(places[int(k)][:, 0], nth[own], side="right") - 1].T
                sequence[own] = window + (nth[own] - first) // copies + (full if k < room else 0)
                offset[own] = at + (nth[own] - first) % copies * k
            kept = ["doc_id", "start", "length", "doc_tokens", "token_ids"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"]
            )

    schema = "doc_id long, start long, length long, doc_tokens long, token_ids array<int>, sequence_id long, offset long"
    return map_batches(pieces.join(earlier, ["part", "length"]), place, schema)
