"""Token files: documents as Simple-8b coded token ids, in document order.

``write_token_files`` range-partitions the documents by key, tokenises them and
writes one file per partition, so files and rows follow ascending keys. The
files are Parquet with one row per document:

* the document's key, ``n_tokens`` and ``file_start`` (ids before it in its file),
* ``words``: its ids as 64-bit little-endian Simple-8b words,
* ``block_words``: number of words of each block of 256 ids, which lets a reader
  decode all blocks at once or start in the middle of a document,
* ``file_no``: the file's place in key order.

Spark's writer commits whole files only, so a lost executor costs a retry and
never leaves half a file.

Defined cases: a null text is an empty one (its only id is the end id); rows
with a null key come first; rows that share a key keep both, ordered by text;
an empty table gives an empty folder of files that reads back as no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadsync.llm import simple8b
from leadsync.llm.encoding import encoder, text_runs
from leadsync.session import shuffle_partitions

_FILE_SCHEMA = "doc_key long, n_tokens long, file_start long, words binary, block_words binary, file_no int"
_FILE_COLUMNS = [column.split()[0] for column in _FILE_SCHEMA.split(", ")]
_ROWS_AT_ONCE = 500


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, *, key: str = "doc_id", text: str = "text", end_id: int, partitions: int | None = None) -> None:
    """Writes the ids of every text, each ended by ``end_id``, to a new ``folder``."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_no, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            keys, texts = batch["doc_key"], batch["doc_text"].to_pylist()
            for lo, hi in text_runs(texts):
                ids, counts = encoder(tokenizer).encode(texts[lo:hi])
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                words, block_words, n_blocks = simple8b.encode(ids, counts)
                block_end = np.cumsum(n_blocks)
                word_end = np.concatenate([[0], np.cumsum(block_words)])
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        keys[lo:hi],
                        pa.array(counts),
                        pa.array(starts),
                        pa.array([words[word_end[e - n] : word_end[e]].astype("<u8").tobytes() for e, n in zip(block_end, n_blocks, strict=True)], pa.binary()),
                        pa.array([block_words[e - n : e].astype("<u2").tobytes() for e, n in zip(block_end, n_blocks, strict=True)], pa.binary()),
                        pa.array([file_no] * (hi - lo), pa.int32()),
                    ],
                    names=_FILE_COLUMNS,
                )

    rows = docs.select(F.col(key).cast("long").alias("doc_key"), F.coalesce(F.col(text), F.lit("")).alias("doc_text"))
    ranged = rows.repartitionByRange(partitions or shuffle_partitions(docs.sparkSession), "doc_key").sortWithinPartitions("doc_key", "doc_text")
    ranged.mapInArrow(coded, _FILE_SCHEMA).write.parquet(folder)


def decode_rows(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The ids of each row of token files, decoded together."""
    if not len(batch):
        return []
    block_words = [np.frombuffer(x, "<u2").astype(np.int64) for x in batch["block_words"].to_pylist()]
    counts = batch["n_tokens"].to_numpy()
    n_blocks = np.array([len(x) for x in block_words], np.int64)
    block_ids = np.full(int(n_blocks.sum()), simple8b.BLOCK, np.int64)
    block_ids[np.cumsum(n_blocks) - 1] = counts - (n_blocks - 1) * simple8b.BLOCK
    words = np.frombuffer(b"".join(batch["words"].to_pylist()), "<u8")
    return np.split(simple8b.decode(words, np.concatenate(block_words), block_ids), np.cumsum(counts)[:-1])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files' rows with ``start``, the number of ids in all documents before each one.

    Only one row per file (its number of ids) is summed up in one place.
    """
    files = spark.read.schema(_FILE_SCHEMA).parquet(folder)
    sizes = files.groupBy("file_no").agg(F.sum("n_tokens").alias("file_tokens"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_no", F.coalesce(F.sum("file_tokens").over(earlier), F.lit(0)).alias("before"))
    return files.join(F.broadcast(offsets), "file_no").withColumn("start", F.col("before") + F.col("file_start")).drop("before")


def map_token_ids(files: DataFrame, digest: Callable[[np.ndarray], object], column: str) -> DataFrame:
    """``doc_key``, ``start``, ``n_tokens`` and what ``digest`` makes of each document's decoded ids.

    ``column`` names and types the digest, e.g. ``"ids array<long>"``.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                made = pa.array([digest(ids) for ids in decode_rows(part)])
                yield pa.RecordBatch.from_arrays([part["doc_key"], part["start"], part["n_tokens"], made], names=["doc_key", "start", "n_tokens", column.split()[0]])

    return files.select("doc_key", "start", "n_tokens", "words", "block_words").mapInArrow(decoded, f"doc_key long, start long, n_tokens long, {column}")


def token_ids(files: DataFrame) -> DataFrame:
    """The decoded documents: ``doc_key, start, n_tokens, ids``."""
    return map_token_ids(files, lambda ids: ids.astype(np.int64), "ids array<long>")
