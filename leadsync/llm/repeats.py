"""Repeated passages: maximal repeats of all texts, and their removal.

Texts are UTF-8 bytes. A string of ``length`` bytes is repeated if it starts at
two places, in one text or two. No task can hold a suffix array of all texts, so
the suffixes are dealt out by content first:

1. The least of the 50-byte hashes in a ``length``-byte string is its anchor.
   Equal strings have equal anchors, and neighbouring strings mostly share one,
   so a text has an anchor about every 75 bytes. Anchors are counted over all
   texts; those that occur once end no repeat and go.
2. The strings around each remaining anchor go to the anchor's task. There the
   suffixes that start at it are sorted, and a stack scan of their common prefix
   lengths walks the tree of common-prefix intervals. In each interval, the
   text to the left is sorted and scanned the same way. An interval of both scans
   whose members differ on the next byte to the left and to the right is a maximal
   repeat, and its members are all its occurrences.
3. An anchor with more than ``max_group`` occurrences is more than one task should
   hold. Its strings are hashed one by one and counted over the cluster instead.

Repeats longer than the text kept around an anchor come out as several that
overlap, one per anchor, which cover the same bytes.

Defined cases: a null text is an empty one; texts shorter than ``length`` have no
repeats; every row counts as a text of its own, so a row that stands twice is
repeated; rows that share a key are told apart by text; an empty table gives no
rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsync.session import fresh_dir

LENGTH, ANCHOR = 200, 50
MAX_GROUP = 50_000
_PLACE_BITS = np.uint64(31)
_BASE = 0x9E3779B97F4A7C15
_POWERS = {base: np.ones(1, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64))}

Span = tuple[int, int]


def _powers(base: int, count: int) -> np.ndarray:
    if len(_POWERS[base]) < count:
        factors = np.full(1 << count.bit_length(), base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.cumprod(factors)
    return _POWERS[base][:count]


def find_anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of each anchor, and the first and last start of the strings it stands for."""
    n = len(data) - ANCHOR + 1
    if len(data) < length:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    # rolling hashes of all strings of ANCHOR bytes, from sums of bytes times powers
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * _powers(pow(_BASE, -1, 2**64), n)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    # the least hash in each string of LENGTH bytes, the leftmost of equal ones
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
    have, want = 1, length - ANCHOR + 1
    while have < want:
        step = min(have, want - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    places = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    last = np.append(first[1:], len(places)) - 1
    return hashes[places[first]], places[first], first, last


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Stack scan: every (depth, first, last) of sorted strings that share ``depth`` >= ``least`` bytes and no more.

    ``common[i]`` is the common prefix length of strings i and i + 1.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][0] > depth:
            top, first = stack.pop()
            if top >= least:
                yield top, first, i
        if not stack or stack[-1][0] < depth:
            stack.append((depth, first))


def maximal_repeats(around: list[tuple[bytes, bytes]], length: int) -> Iterator[tuple[int, int, list[int]]]:
    """All maximal repeats of ``length`` bytes or more among different strings around one anchor.

    Each string is given as what stands left of the anchor, reversed, and from the
    anchor on. Yields the bytes a repeat takes to the left and to the right, and the
    numbers of the strings that have it.
    """
    order = sorted(range(len(around)), key=lambda i: around[i][1])
    right = [common_prefix(around[a][1], around[b][1]) for a, b in zip(order, order[1:], strict=False)]
    for depth, first, last in intervals(right, 1):
        members = sorted(order[first : last + 1], key=lambda i: around[i][0])
        left = [common_prefix(around[a][0], around[b][0]) for a, b in zip(members, members[1:], strict=False)]
        for before, lo, hi in intervals(left, max(0, length - depth)):
            group = members[lo : hi + 1]
            # if all go on alike to the right, a deeper interval has the group
            if len({around[i][1][depth : depth + 1] for i in group}) > 1 or any(len(around[i][1]) == depth for i in group):
                yield before, depth, group


def _joined(spans: list[Span]) -> list[Span]:
    """The union of spans, as few as possible, in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each anchor, from batches sorted by anchor."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row["anchor"] != rows[0]["anchor"]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def _spans_of(rows: list[dict], length: int) -> Iterator[tuple[int, int, int]]:
    """Repeated spans of the texts around one anchor: ``doc_row, start, end``."""
    same: dict[tuple[bytes, bytes], list[dict]] = defaultdict(list)
    for row in rows:
        same[row["before"], row["after"]].append(row)
    around = list(same)
    spans: list[list[Span]] = [[(-len(before), len(after))] if len(same[before, after]) > 1 else [] for before, after in around]
    if len(around) > 1:
        for before, after, group in maximal_repeats(around, length):
            for i in group:
                spans[i].append((-before, after))
    for key, found in zip(around, spans, strict=True):
        for start, end in _joined(found):
            for row in same[key]:
                yield row["doc_row"], row["place"] + start, row["place"] + end


def _row_id(key: Column, text: Column) -> Column:
    """Tells rows apart by key and text; a null key is one like any other."""
    return F.xxhash64(key.cast("long"), F.coalesce(text, F.lit("")))


def _groups_of(rows: list[dict], length: int) -> Iterator[tuple[bytes, int, int, int, int]]:
    """Every occurrence of the maximal repeats around one anchor: ``string, n_places, doc_row, start, end``."""
    same: dict[tuple[bytes, bytes], list[dict]] = defaultdict(list)
    for row in rows:
        same[row["before"], row["after"]].append(row)
    around = list(same)
    groups = list(maximal_repeats(around, length)) if len(around) > 1 else []
    # surroundings that stand several times are a repeat too, unless longer ones hold them
    whole = {i for before, after, group in groups for i in group if (before, after) == (len(around[i][0]), len(around[i][1]))}
    groups += [(len(b), len(a), [i]) for i, (b, a) in enumerate(around) if len(same[b, a]) > 1 and i not in whole]
    for before, after, group in groups:
        left, right = around[group[0]]
        string = xxhash.xxh3_128_digest(left[:before][::-1] + right[:after])
        places = [row for i in group for row in same[around[i]]]
        for row in places:
            yield string, len(places), row["doc_row"], row["place"] - before, row["place"] + after


def _surroundings(docs: DataFrame, key: str, text: str, length: int, max_group: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The texts (``doc_row, doc_key, doc_text``), the bytes around each shared anchor, and the hashed strings of anchors with over ``max_group`` occurrences.

    Every join takes the texts with the same columns and key, so they are
    shuffled once.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "repeats")
    texts = docs.select(_row_id(F.col(key), F.col(text)).alias("doc_row"), F.col(key).cast("long").alias("doc_key"), F.coalesce(F.col(text), F.lit("")).alias("doc_text"))

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [find_anchors(x.as_py().encode(), length)[0].view(np.int64) for x in batch["doc_text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_row"], pa.array(hashes, pa.list_(pa.int64()))], names=["doc_row", "anchors"])

    texts.select("doc_row", "doc_text").mapInArrow(anchored, "doc_row long, anchors array<long>").write.parquet(f"{folder}/anchors")
    anchors = spark.read.schema("doc_row long, anchors array<long>").parquet(f"{folder}/anchors").select("doc_row", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", (F.col("n") > max_group).alias("hot"))
    marks = anchors.join(shared, "anchor").groupBy("doc_row").agg(F.collect_set(F.when(~F.col("hot"), F.col("anchor"))).alias("cold"), F.collect_set(F.when(F.col("hot"), F.col("anchor"))).alias("hot"))
    marked = texts.join(marks, "doc_row")

    around_schema = "anchor long, doc_row long, place long, before binary, after binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in around_schema.split(", ")]
        types = [pa.int64()] * 3 + [pa.binary()] * 2
        for batch in batches:
            rows: list[tuple] = []
            for row, text, cold in zip(*(batch[c].to_pylist() for c in ("doc_row", "doc_text", "cold")), strict=True):
                data, wanted = text.encode(), set(cold)
                hashes, *where = find_anchors(data, length)
                for anchor, place, first, last in zip(hashes.view(np.int64).tolist(), *(x.tolist() for x in where), strict=True):
                    if anchor in wanted:
                        rows.append((anchor, row, place, data[first:place][::-1], data[place : last + length]))
                if len(rows) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, hot in zip(*(batch[c].to_pylist() for c in ("doc_row", "doc_text", "hot")), strict=True):
                data, wanted = text.encode(), np.array(hot, np.int64)
                hashes, _, first, last = find_anchors(data, length)
                own = np.isin(hashes.view(np.int64), wanted)
                starts = [s for a, b in zip(first[own].tolist(), last[own].tolist(), strict=True) for s in range(a, b + 1)]
                strings = [xxhash.xxh3_128_digest(data[s : s + length]) for s in starts]
                yield pa.RecordBatch.from_arrays([pa.array([row] * len(starts), pa.int64()), pa.array(starts, pa.int64()), pa.array(strings, pa.binary())], names=["doc_row", "start", "string"])

    strings = marked.where(F.size("hot") > 0).select("doc_row", "doc_key", "doc_text", "hot").mapInArrow(hashed, "doc_row long, start long, string binary")
    around = marked.select("doc_row", "doc_key", "doc_text", "cold").mapInArrow(cut, around_schema)
    return texts, around, strings


def repeated_spans(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = LENGTH, max_group: int = MAX_GROUP) -> tuple[DataFrame, DataFrame]:
    """The texts (``doc_row, doc_key, doc_text``) and the spans of bytes in them that are repeated.

    Spans are one row per text: ``doc_row`` and an array of ``start``, ``end``.
    """
    texts, around, strings = _surroundings(docs, key, text, length, max_group)
    span_schema = "doc_row long, start long, end long"

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for group in _grouped(batches):
            rows += _spans_of(group, length)
            if len(rows) > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names=["doc_row", "start", "end"])
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names=["doc_row", "start", "end"])

    spans = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(scanned, span_schema)
    repeated = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    hot_spans = strings.join(repeated, "string").select("doc_row", "start", (F.col("start") + length).alias("end"))

    found = spans.union(hot_spans).groupBy("doc_row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return texts, found


def repeat_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = LENGTH, max_group: int = MAX_GROUP) -> DataFrame:
    """All maximal repeats with every place where they stand: ``repeat_id, n_places, doc_row, doc_key, start, end``.

    One row per repeat and place; ``start`` and ``end`` count bytes, and
    ``repeat_id`` is a hash of the repeated string. Repeats lie within each other
    where some places share more than others do. Each string of ``length`` bytes
    that stands at n places lies in a repeat with just these n places. Around
    anchors with over ``max_group`` occurrences each such string is a repeat of
    its own. ``doc_row`` tells apart rows that share a key.
    """
    texts, around, strings = _surroundings(docs, key, text, length, max_group)
    schema = pa.schema([("repeat_id", pa.binary()), *((c, pa.int64()) for c in ("n_places", "doc_row", "start", "end"))])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for group in _grouped(batches) for row in _groups_of(group, length))
        while rows := list(islice(found, 20_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    groups = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(scanned, "repeat_id binary, n_places long, doc_row long, start long, end long")
    counted = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n_places")).where("n_places > 1")
    hot = strings.join(counted, "string").select(F.col("string").alias("repeat_id"), "n_places", "doc_row", "start", (F.col("start") + length).alias("end"))
    keys = texts.select("doc_row", "doc_key").distinct()
    return groups.union(hot).join(keys, "doc_row").select("repeat_id", "n_places", "doc_row", "doc_key", "start", "end")


def without_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Each text's bytes that are left: ``doc_key, n_bytes, n_removed, n_spans, kept``."""
    texts, spans = repeated_spans(docs, key=key, text=text, **options)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for doc, found in zip(batch["doc_text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                data, kept, at = doc.encode(), [], 0
                joined = _joined([(s["start"], s["end"]) for s in found or []])
                for start, end in joined:
                    kept.append(data[at:start])
                    at = end
                left = b"".join([*kept, data[at:]])
                for column, value in zip(columns, (len(data), len(data) - len(left), len(joined), left), strict=True):
                    column.append(value)
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_key"], *arrays], names=["doc_key", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(spans, "doc_row", "left")
    return joined.select("doc_key", "doc_text", "spans").mapInArrow(removed, "doc_key long, n_bytes long, n_removed long, n_spans long, kept binary")


def drop_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with repeated passages taken out of their texts, all other columns as they are.

    A character of which only some bytes are repeated goes too.
    """
    _, spans = repeated_spans(docs, key=key, text=text, **options)

    @F.pandas_udf("string")
    def left(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for doc, start, end in zip(texts, starts, ends, strict=True):
            data, kept, at = doc.encode(), [], 0
            for a, b in _joined(list(zip(start.tolist(), end.tolist(), strict=True))):
                kept.append(data[at:a])
                at = b
            out.append("".join(x.decode(errors="ignore") for x in [*kept, data[at:]]))
        return pd.Series(out)

    cut = spans.select(F.col("doc_row").alias("_of"), F.col("spans.start").alias("_starts"), F.col("spans.end").alias("_ends"))
    joined = docs.select(F.struct("*").alias("_row"), _row_id(F.col(key), F.col(text)).alias("_own")).join(cut, F.col("_own") == F.col("_of"), "left")
    old, none = F.col("_row")[text], F.array().cast("array<long>")
    new = left(F.coalesce(old, F.lit("")), F.coalesce("_starts", none), F.coalesce("_ends", none))
    return joined.select(*(F.when(old.isNotNull(), new).alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns))
