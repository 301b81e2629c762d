"""Near-duplicate documents: an n-gram Jaccard join through a MinHash LSH forest.

Texts are sets of runs of five words. Each gets a MinHash signature per tree of
the forest; a tree is the trie of all signatures, and texts that share a prefix
stand below one node of it. Matched prefixes start at full depth and are
shortened until texts at the wanted similarity meet in some tree with the target
recall. Texts that meet are compared exactly, on their whole sets.

Every pair of different texts that meet is compared, and once only: in the first
tree where they meet. Large groups of near copies don't land in one task. A
node's texts are dealt into blocks, and each two blocks are compared in a task of
their own. What comes back is not the pairs but one row per text and task, with
the number of its links and a text that these join it to. So links are counted in
full, and the rows don't grow with the pairs.

Defined cases: null texts are empty; texts without words are similar only to
each other; a text of fewer than five words is one run; equal texts are one text
in the join and share its class; rows without a key take part and keep a null
key; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsync.llm.columns import possible_values
from leadsync.llm.components import components
from leadsync.session import fresh_dir, write_step

WORDS = 5
TREES, MAX_DEPTH = 16, 8
BLOCK_TEXTS, BLOCK_BYTES = 512, 8_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_depth(similarity: float, recall: float, trees: int = TREES, depth: int = MAX_DEPTH) -> int:
    """The longest prefix at which texts of this similarity meet in one of the trees with the target recall."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five words."""
    words = text.encode().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    made = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(words))):
        made = (made ^ (made >> np.uint64(29))) * _MIX + hashes[i : i + n]
    return np.unique(made)


@lru_cache(2)
def _functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20_240_607)
    return rng.integers(1, 2**63, (count, 1), np.uint64) * np.uint64(2) + np.uint64(1), rng.integers(0, 2**63, (count, 1), np.uint64)


def signature(found: np.ndarray, count: int) -> np.ndarray:
    """The least value of the shingles under each of ``count`` hash functions."""
    times, plus = _functions(count)
    least = np.full(count, np.iinfo(np.uint64).max)
    for at in range(0, len(found), 4096):
        least = np.minimum(least, ((found[at : at + 4096] ^ (found[at : at + 4096] >> np.uint64(31))) * times + plus).min(axis=1))
    return least


def _tree_nodes(texts: DataFrame, depth: int) -> DataFrame:
    """``doc_key``, ``text_id``, size and the trie node of every tree at ``depth``, for every row."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = []
            for text in batch["doc_text"]:
                found = shingles(text.as_py())
                prefixes = signature(found, TREES * depth).reshape(TREES, depth)
                nodes.append([xxhash.xxh3_64_intdigest(p.tobytes(), seed=i) - 2**63 for i, p in enumerate(prefixes)] if len(found) else [])
            sizes = pc.binary_length(batch["doc_text"]).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_key"], batch["text_id"], sizes, pa.array(nodes, pa.list_(pa.int64()))], names=["doc_key", "text_id", "n_bytes", "nodes"])

    signed_schema = "doc_key long, text_id binary, n_bytes long, nodes array<long>"
    return texts.select("doc_key", "text_id", "doc_text").mapInArrow(signed, signed_schema)


def _links_in_cell(texts: list[str], nodes: np.ndarray, tree: int, second: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of links, and the first text that links join it to, among texts below one node.

    Texts from place ``second`` on are compared with those before it only; if it is
    0, all are compared with each other. Pairs that meet in an earlier tree are left
    to that one.
    """
    sets = [shingles(t) for t in texts]
    sizes = np.array([len(x) for x in sets])
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(numbers, np.cumsum(sizes)[:-1])
    has = np.zeros(len(values), np.uint8)
    counts, joined = np.zeros(len(texts), np.int64), np.arange(len(texts))
    for i in range(second or len(texts)):
        later = np.arange(second or i + 1, len(texts))
        later = later[~(nodes[later, :tree] == nodes[i, :tree]).any(axis=1)]
        later = later[np.minimum(sizes[later], sizes[i]) >= similarity * np.maximum(sizes[later], sizes[i]) - 1e-6]
        if not len(later):
            continue
        has[own[i]] = 1
        starts = np.cumsum(sizes[later]) - sizes[later]
        common = np.add.reduceat(has[np.concatenate([own[j] for j in later])], starts, dtype=np.int64)
        has[own[i]] = 0
        linked = later[common / (sizes[later] + sizes[i] - common) >= similarity]
        counts[i] += len(linked)
        counts[linked] += 1
        groups = np.unique(joined[np.append(linked, i)])
        if len(groups) > 1:
            joined[np.isin(joined, groups)] = groups[0]
    return counts, joined


def similar_texts(docs: DataFrame, *, key: str = "doc_id", text: str = "text", similarity: float = 0.8, recall: float = 0.999, block_texts: int = BLOCK_TEXTS) -> tuple[DataFrame, DataFrame]:
    """The rows' keys with their ``text_id``, and the links between different texts.

    Links are rows ``text_id``, ``joined``, ``n_links``: the sum of ``n_links`` is the
    number of texts similar to a text, and the pairs ``text_id``, ``joined`` connect
    the same texts as all links do.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near-duplicates")

    def kept(df: DataFrame, name: str) -> DataFrame:
        return write_step(df, f"{folder}/{name}")

    texts = docs.select(F.col(key).cast("long").alias("doc_key"), F.coalesce(F.col(text), F.lit("")).alias("doc_text")).withColumn("text_id", F.unhex(F.md5("doc_text")))
    rows = kept(_tree_nodes(texts, prefix_depth(similarity, recall)), "nodes")

    distinct = rows.groupBy("text_id").agg(F.first("nodes").alias("nodes"), F.first("n_bytes").alias("n_bytes"))
    placed = distinct.select("text_id", "n_bytes", F.posexplode("nodes").alias("tree", "node"))
    sized = placed.groupBy("tree", "node").agg(F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("n_bytes"), F.bit_xor(F.xxhash64("text_id")).alias("members")).where("n > 1")
    # the same texts often meet in several trees: all their pairs belong to the first
    first = sized.groupBy("members", "n", "n_bytes").agg(F.min(F.struct("tree", "node")).alias("at"))
    blocks = F.ceil(F.greatest(F.col("n") / block_texts, F.col("n_bytes") / BLOCK_BYTES)).cast("int")
    shared = first.select("at.tree", "at.node", blocks.alias("blocks"))
    members = kept(placed.drop("n_bytes").join(shared, ["tree", "node"]), "members")

    met = members.groupBy("text_id").agg(F.collect_list(F.struct("tree", "node", "blocks")).alias("places")).join(distinct.select("text_id", "nodes"), "text_id")
    meeting = kept(members.select("text_id").distinct(), "meeting")
    # most texts that meet no other stay out of the shuffle
    likely = texts.select("text_id", "doc_text").where(possible_values(meeting, "text_id")(F.col("text_id")))
    candidates = likely.join(meeting, "text_id", "left_semi").dropDuplicates(["text_id"])
    dealt = candidates.join(met, "text_id").select("text_id", "doc_text", "nodes", F.explode("places").alias("at"))
    block = F.pmod(F.xxhash64("text_id"), F.col("at.blocks")).cast("int")
    paired = dealt.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1)).alias("other"))
    cell = F.xxhash64("at.tree", "at.node", F.least("block", "other"), F.greatest("block", "other"))
    cells = paired.select(cell.alias("cell"), F.col("at.tree").alias("tree"), (F.col("block") > F.col("other")).alias("second"), (F.col("block") == F.col("other")).alias("alone"), "text_id", "nodes", "doc_text")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in batch.to_pylist())
        for _, found in groupby(every, lambda row: row["cell"]):
            group = sorted(found, key=lambda row: row["second"])
            second = 0 if group[0]["alone"] else sum(not row["second"] for row in group)
            if len(group) < 2 or not group[0]["alone"] and second in (0, len(group)):
                continue
            counts, joined = _links_in_cell([row["doc_text"] for row in group], np.array([row["nodes"] for row in group]), group[0]["tree"], second, similarity)
            has = np.flatnonzero(counts).tolist()
            ids = [pa.array([group[i]["text_id"] for i in at], pa.binary()) for at in (has, joined[has].tolist())]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(counts[has])], names=["text_id", "joined", "n_links"])

    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compared, "text_id binary, joined binary, n_links long")
    return rows.select("doc_key", "text_id"), kept(links, "links")


def duplicate_classes(docs: DataFrame, **options) -> DataFrame:
    """One row per document: ``doc_key``, ``text_id``, ``root``, ``class_id`` and ``n_links``.

    ``root`` tells classes apart, also those of documents without keys.
    ``class_id`` is the least key among the documents of the class, ``n_links``
    the number of different texts that the document's text is similar to.
    """
    rows, links = similar_texts(docs, **options)
    roots = components(links.select(F.col("text_id").alias("a"), F.col("joined").alias("b")))
    ends = links.groupBy(F.col("text_id").alias("node")).agg(F.sum("n_links").alias("n_links"))
    # one row per text, with the least key of its copies; then one per class
    per_text = rows.groupBy("text_id").agg(F.min("doc_key").alias("least_key"))
    found = per_text.join(roots.join(ends, "node"), F.col("text_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "text_id"))
    classes = found.groupBy("root").agg(F.min("least_key").alias("class_id"))
    texts = found.join(classes, "root").select("text_id", "root", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return rows.join(texts, "text_id").select("doc_key", "text_id", "root", "class_id", "n_links")


def one_per_class(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The row with the least key of each class, as it is; rows without a key stay only if no other does."""
    classes = duplicate_classes(docs, key=key, text=text, **options)
    least = F.min(F.struct(F.col("doc_key").isNull().alias("no_key"), "doc_key", "text_id")).alias("least")
    stays = classes.groupBy("root").agg(least).select(F.struct("least.doc_key", "least.text_id").alias("_stays"))
    own = F.struct(F.col(key).cast("long").alias("doc_key"), F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("text_id"))
    packed = docs.select(F.struct("*").alias("_row"), own.alias("_own"))
    return packed.join(stays, F.expr("_own <=> _stays"), "left_semi").dropDuplicates(["_own"]).select("_row.*")
