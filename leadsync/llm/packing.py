"""Packing of token pieces into training sequences: bounded-space best fit.

Each task keeps at most ``open_bins`` sequences open. A piece goes to the open
sequence whose free space it fills best; a bit set with one bit per amount of
free space finds it. When one sequence too many is open, the fullest closes.

Only lengths are needed to place a piece, and a task never sees the whole
table: pieces are dealt out by hash to so many tasks that the sequences still
open at the end of each are a small share of its sequences.

Defined cases: a null text is an empty one (a piece of the end id alone); a
text longer than a sequence is cut into full pieces and a rest; rows with equal
keys are placed separately; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsync.llm.encoding import encoder, text_runs
from leadsync.session import fresh_dir, write_step

_TASK_BITS = 40  # sequence ids: task number, then the sequence's number in its task


class OpenBins:
    """Online best fit into bins of one capacity, of which a fixed number is open."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self._capacity, self._limit, self._next = capacity, limit, first_id
        self._by_space: dict[int, deque[int]] = defaultdict(deque)
        self._spaces = 0  # bit s: a bin with s free places is open
        self._open = 0

    def _take(self, space: int) -> int:
        bins = self._by_space[space]
        found = bins.popleft()
        if not bins:
            self._spaces ^= 1 << space
        self._open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset for a piece of 1 to ``capacity`` tokens."""
        fitting = self._spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            found = self._take(space)
        else:
            space, found = self._capacity, self._next
            self._next += 1
        left = space - length
        if left:
            self._by_space[left].append(found)
            self._spaces |= 1 << left
            self._open += 1
            if self._open > self._limit:
                self._take((self._spaces & -self._spaces).bit_length() - 1)  # closed: the fullest
        return found, self._capacity - space


def token_pieces(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", end_id: int, max_tokens: int = 4096, with_ids: bool = True) -> DataFrame:
    """One row per piece of at most ``max_tokens`` ids: ``doc_key, piece, start, length, ids_crc32`` and the ids.

    ``ids`` are little-endian unsigned 32-bit integers. Without ``with_ids`` they
    are left out; placing needs lengths only.
    """
    schema = "doc_key long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    names = [column.split()[0] for column in schema.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: len(names)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch["doc_key"].to_pylist(), batch["doc_text"].to_pylist()
            for lo, hi in text_runs(texts):
                ids, counts = encoder(tokenizer).encode(texts[lo:hi])
                data = np.insert(ids, np.cumsum(counts), end_id).astype("<u4").tobytes()
                rows, at = [], 0
                for doc, count in zip(keys[lo:hi], (counts + 1).tolist(), strict=True):
                    for piece, start in enumerate(range(0, count, max_tokens)):
                        length = min(max_tokens, count - start)
                        own = data[4 * (at + start) : 4 * (at + start + length)]
                        rows.append((doc, piece, start, length, zlib.crc32(own), own)[: 5 + with_ids])
                    at += count
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    rows = docs.select(F.col(key).cast("long").alias("doc_key"), F.coalesce(F.col(text), F.lit("")).alias("doc_text"))
    return rows.mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, *, max_tokens: int = 4096, open_bins: int = 256, bins_per_task: int = 50) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have ``doc_key``, ``piece`` and ``length``.

    The pieces are written once to the shared folder: their total length sets
    the number of tasks (each fills about ``open_bins * bins_per_task``
    sequences), and a retried task reads the same rows in the same order.
    """
    written = write_step(pieces, fresh_dir(pieces.sparkSession, "packing"))
    total = written.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + int(total) // (max_tokens * open_bins * bins_per_task)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(max_tokens, open_bins, TaskContext.get().partitionId() << _TASK_BITS)
        for batch in batches:
            places = [bins.place(n) for n in batch["length"].to_pylist()]
            for i, name in enumerate(("sequence_id", "offset")):
                batch = batch.append_column(name, pa.array([place[i] for place in places], pa.int64()))
            yield batch.drop_columns(["_order"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    order = F.xxhash64("doc_key", "piece", "length")
    dealt = written.withColumn("_order", order).repartition(tasks, "_order").sortWithinPartitions("_order", "doc_key", "piece", "ids_crc32")
    return dealt.mapInArrow(placed, f"{schema}, sequence_id long, offset long")
