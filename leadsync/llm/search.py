"""Ranked lexical search: the best documents for each query, by exact integer scores.

Documents are indexed in segments of a few thousand, each a row of one table.
A segment holds, for every term that the queries ask for, its postings by blocks
of 256 documents, two bytes each. Beside a block stand the pairs of term count
and text length that no other posting of the block beats, from which the best
score in the block follows once the whole corpus has been counted.

A query reads the lists of its terms by their bounds (MaxScore): lists that even
together can't lift a document among the best so far are looked at only for
documents found in the others, and of those only in blocks whose bounds leave
them a chance (Block-Max). All other blocks stay packed. Each task keeps the
best documents of its segments, and these are merged.

Defined cases: a null or empty text, or a query without terms, matches nothing;
equal scores rank by ascending key, rows without a key first; repeated rows rank
each for itself; equal queries are answered once; empty tables give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadsync.session import fresh_dir

BLOCK = 256
SEGMENT_DOCS = 8_192
QUERIES_AT_ONCE = 4_096
_NO_KEY = -(2**63)
_MERGED_AT_ONCE = 64
_MORE = 255  # a count of this or more stands in the segment's list of large counts
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

_SEGMENT = "n_docs long, n_terms long, keys binary, lengths binary, terms array<string>, found array<long>, blocks binary, places binary, counts binary, large binary, peaks binary, peak_starts binary"


def terms_of(text: str | None) -> list[bytes]:
    """The runs of ASCII letters, digits and all other characters from U+0080 on, A-Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _segment(keys: list[int], lengths: list[int], docs: np.ndarray, slots: np.ndarray, terms: list[str]) -> dict:
    """One row of the index from the ``docs`` and term ``slots`` of all occurrences."""
    pairs, counts = np.unique(slots.astype(np.int64) * len(keys) + docs, return_counts=True)
    slot, doc = np.divmod(pairs, max(1, len(keys)))
    used, row = np.unique(slot, return_inverse=True)
    n_blocks = -(-len(keys) // BLOCK)
    block = row * n_blocks + doc // BLOCK
    starts = np.searchsorted(block, np.arange(len(used) * n_blocks + 1))
    # a posting counts for its block's bound unless a shorter text there has the term as often
    n = np.asarray(lengths, np.int64)[doc]
    order = np.lexsort((-counts, n, block))
    best = np.maximum.accumulate((block[order] << 32) + counts[order])
    peaks = order[np.flatnonzero(np.diff(best, prepend=-1))]
    large = np.flatnonzero(counts >= _MORE)
    return {
        "n_docs": int(np.count_nonzero(lengths)),
        "n_terms": int(np.sum(lengths, dtype=np.int64)),
        "keys": np.asarray(keys, np.int64).tobytes(),
        "lengths": np.asarray(lengths, np.int64).tobytes(),
        "terms": [terms[i] for i in used],
        "found": np.bincount(row, minlength=len(used)).tolist(),
        "blocks": starts.astype(np.int32).tobytes(),
        "places": (doc % BLOCK).astype(np.uint8).tobytes(),
        "counts": np.minimum(counts, _MORE).astype(np.uint8).tobytes(),
        "large": np.stack([large, counts[large]]).astype(np.int64).tobytes(),
        "peaks": np.stack([counts[peaks], n[peaks]]).astype(np.int64).tobytes(),
        "peak_starts": np.searchsorted(block[peaks], np.arange(len(used) * n_blocks + 1)).astype(np.int32).tobytes(),
    }


def index_documents(docs: DataFrame, terms: list[str], *, key: str = "doc_id", text: str = "text", segment_docs: int = SEGMENT_DOCS) -> DataFrame:
    """One row per segment of documents with the postings of ``terms``."""
    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary(), "array<string>": pa.list_(pa.string()), "array<long>": pa.list_(pa.int64())}[kind]) for name, kind in (c.split() for c in _SEGMENT.split(", "))])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_of = {term.encode(): i for i, term in enumerate(terms)}
        keys, lengths, docs_found, slots_found = [], [], [], []

        def made() -> pa.RecordBatch:
            row = _segment(keys, lengths, np.concatenate(docs_found), np.concatenate(slots_found), terms)
            for part in (keys, lengths, docs_found, slots_found):
                part.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_key, doc_text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = terms_of(doc_text.as_py())
                slots = np.fromiter(map(slot_of.get, words, repeat(-1)), np.int32, len(words))
                slots = slots[slots >= 0]
                slots_found.append(slots)
                docs_found.append(np.full(len(slots), len(keys), np.int32))
                keys.append(_NO_KEY if doc_key is None else doc_key)
                lengths.append(len(words))
                if len(keys) == segment_docs:
                    yield made()
        if keys:
            yield made()

    return docs.select(F.col(key).cast("long"), text).mapInArrow(segments, _SEGMENT)


@dataclass(frozen=True)
class Corpus:
    """What scores need to know of all documents: how many have terms, and all their terms."""

    n_docs: int
    n_terms: int

    def weight(self, found: int) -> int:
        """Weight of a term that ``found`` documents hold."""
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * found + 1)))

    def impact(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How well a text of so many terms matches a term that it has ``counts`` times, before the weight."""
        size = 100 - 50 + 50 * lengths * self.n_docs // self.n_terms
        return 1_000_000_000 * counts // (1000 * counts + 20 * size)


class _Segment:
    """A row of the index with its blocks' bounds for a corpus."""

    def __init__(self, row: dict, corpus: Corpus):
        self.corpus = corpus
        self.keys, self.lengths = (np.frombuffer(row[c], np.int64) for c in ("keys", "lengths"))
        self.row_of = {term: i for i, term in enumerate(row["terms"])}
        self.n_blocks = -(-len(self.keys) // BLOCK)
        self._blocks = np.frombuffer(row["blocks"], np.int32)
        self._places, self._counts = (np.frombuffer(row[c], np.uint8) for c in ("places", "counts"))
        self._large = np.frombuffer(row["large"], np.int64).reshape(2, -1)
        peaks, starts = np.frombuffer(row["peaks"], np.int64).reshape(2, -1), np.frombuffer(row["peak_starts"], np.int32)
        filled = np.flatnonzero(np.diff(starts))
        self.bounds = np.zeros(len(self.row_of) * self.n_blocks, np.int64)
        if len(filled):
            self.bounds[filled] = np.maximum.reduceat(corpus.impact(*peaks), starts[filled])
        self.bounds = self.bounds.reshape(-1, self.n_blocks)

    def postings(self, row: int, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Unpacks documents and impacts of a term's list, or of some of its blocks."""
        starts = self._blocks[row * self.n_blocks : (row + 1) * self.n_blocks + 1]
        if blocks is None:
            blocks, at = np.arange(self.n_blocks), np.arange(starts[0], starts[-1])
            sizes = np.diff(starts)
        else:
            sizes = starts[blocks + 1] - starts[blocks]
            at = np.arange(sizes.sum()) + np.repeat(starts[blocks] - np.cumsum(sizes) + sizes, sizes)
        docs = self._places[at] + np.repeat(blocks * BLOCK, sizes)
        counts = self._counts[at].astype(np.int64)
        large = np.flatnonzero(counts == _MORE)
        counts[large] = self._large[1][np.searchsorted(self._large[0], at[large])]
        return docs, self.corpus.impact(counts, self.lengths[docs])


def _search(segment: _Segment, weights: dict[str, int], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that score ``least`` or more, and above 0, with their scores."""
    rows = np.array([segment.row_of[t] for t in weights if t in segment.row_of], np.int64)
    if not len(rows):
        return rows, rows
    weight = np.array([w for t, w in weights.items() if t in segment.row_of], np.int64)
    bounds = segment.bounds[rows] * weight[:, None]
    order = np.argsort(bounds.max(axis=1), kind="stable")
    rows, weight, bounds = rows[order], weight[order], bounds[order]
    # the first lists are not essential: together they stay below ``least``
    others = int(np.searchsorted(np.cumsum(bounds.max(axis=1)), least, "left"))
    scores = np.zeros(len(segment.keys), np.int64)
    for i in range(others, len(rows)):
        docs, impacts = segment.postings(rows[i])
        scores[docs] += weight[i] * impacts
    reach = np.cumsum(bounds[:others], axis=0)
    docs = np.flatnonzero(scores)
    for i in reversed(range(others)):
        docs = docs[scores[docs] + reach[i][docs // BLOCK] >= least]
        blocks = np.unique(docs // BLOCK)
        found, impacts = segment.postings(rows[i], blocks[bounds[i][blocks] > 0])
        scores[found] += weight[i] * impacts
    docs = docs[scores[docs] >= max(1, least)]
    return docs, scores[docs]


def _best(found: DataFrame, count: int, *by: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc_key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _answered(docs: DataFrame, queries: list[tuple[int, set[str]]], count: int, key: str, text: str, segment_docs: int) -> DataFrame:
    """``query, rank, doc_key, score`` for one block of queries: number and terms."""
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "search")
    made = index_documents(docs, sorted(set().union(*(terms for _, terms in queries))), key=key, text=text, segment_docs=segment_docs)
    made.write.parquet(folder)
    index = spark.read.schema(made.schema).parquet(folder)
    corpus = Corpus(*(int(n or 0) for n in index.agg(F.sum("n_docs"), F.sum("n_terms")).first()))
    # as many rows as the queries have terms
    found = index.select(F.explode(F.arrays_zip("terms", "found")).alias("of")).groupBy("of.terms").agg(F.sum("of.found")).collect()
    weight = {term: corpus.weight(n) for term, n in found}
    weighted = [(query, {t: weight[t] for t in sorted(terms) if t in weight}) for query, terms in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for query, _ in weighted}
        for batch in batches:
            for row in batch.to_pylist():
                segment = _Segment(row, corpus)
                for query, terms in weighted:
                    keys, scores = best[query]
                    new, new_scores = _search(segment, terms, int(scores[-1]) if len(scores) == count else 0)
                    if len(new):
                        keys, scores = np.concatenate([keys, segment.keys[new]]), np.concatenate([scores, new_scores])
                        order = np.lexsort((keys, -scores))[:count]
                        best[query] = keys[order], scores[order]
        for query, (keys, scores) in best.items():
            if len(keys):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), query)), pa.array(keys), pa.array(scores)], names=["query", "doc_key", "score"])

    heaps = index.mapInArrow(search, "query long, doc_key long, score long").withColumn("group", F.spark_partition_id() % _MERGED_AT_ONCE)
    merged = _best(_best(heaps, count, "query", "group"), count, "query")
    return merged.select("query", "rank", F.when(F.col("doc_key") != _NO_KEY, F.col("doc_key")).alias("doc_key"), "score")


def top_documents(docs: DataFrame, queries: DataFrame, *, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text", count: int = 50, segment_docs: int = SEGMENT_DOCS) -> DataFrame:
    """``query_key, rank, doc_key, score`` of the ``count`` best documents for each query.

    Queries are answered in blocks of ``QUERIES_AT_ONCE``, each against all
    documents, so the driver never holds more of them.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_key).alias("query_key"), F.col(query_text).alias("query_text")).distinct()
    answers = asked.select("query_key", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_key"), F.lit(0).cast("long").alias("score")).where("false")
    for block in batched(asked.toLocalIterator(), QUERIES_AT_ONCE):
        numbered = list(enumerate(block))
        terms = [(i, {t.decode() for t in terms_of(row.query_text)}) for i, row in numbered]
        names = spark.createDataFrame([(i, row.query_key) for i, row in numbered], asked.select(F.lit(0).cast("long").alias("query"), "query_key").schema)
        found = _answered(docs, terms, count, key, text, segment_docs)
        answers = answers.union(found.join(names, "query").select("query_key", "rank", "doc_key", "score"))
    return answers
