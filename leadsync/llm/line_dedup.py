"""Near-duplicate line removal: an exact set-similarity join of all lines.

A line is the set of its words. It goes if an earlier line (by document key,
then place) has a Jaccard index of ``similarity`` or more with it. All sets are
ordered alike, rare words first. Two sets that similar differ in few words, and
each of these parts at most one pair of neighbours among the words that both
have. So some two neighbours among the first words are neighbours in both sets
(prefix filter on word pairs), and few other lines share such a pair. Lines that
meet are compared by size (length filter) and by a sketch of 64 bits, of which
each word flips one: no more bits differ than words do. So few texts of lines that
meet by chance are fetched. What passes is compared word by word.

Boilerplate with small changes makes large groups of similar lines. They don't
become pairs of all with all: each line is first compared with one line only, of
the earliest lines of its word pairs the one that it meets most often. Only lines
that this doesn't remove are compared with all others that they meet.

Defined cases: a null text has no lines; lines without a word are no duplicates
and stay; rows equal in key and text are one document; rows that share a key but
not their text are told apart by text; rows without a key count as earliest; an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsync.llm.columns import frequency_classes, once, possible_values, words_of
from leadsync.session import fresh_dir, write_step

_SPACES = " \t\n\x0b\f\r"


def _first_pairs(lines: DataFrame, frequency: Callable[[Column], Column], similarity: float) -> DataFrame:
    """``at``, ``size`` and ``sketch`` of each line with the hashes ``pairs`` of its first neighbouring words.

    A word is 56 bits of its hash behind its frequency class, so that plain
    order is rare words first. A line of one word has that word for a pair.
    """
    hashes = F.array_distinct(F.transform(F.split("line", r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w)))

    def ranked(h: Column) -> Column:
        return F.shiftleft(frequency(h).cast("long"), 56).bitwiseOR(F.shiftrightunsigned(h, 8))

    size = F.size("words")
    # at most `own` words are missing in a similar line; then at most `differing` stand in one line only
    own = F.floor(size * (1 - similarity) + 1e-9)
    differing = F.floor((size - own) * (1 - similarity) / similarity + 1e-9)
    n = (own + differing + 1).cast("int")
    pairs = F.zip_with(F.slice("words", F.lit(1), n), F.slice("words", F.lit(2), n), lambda a, b: F.xxhash64(a, b))
    one = F.lit(1).cast("long")
    sketch = F.aggregate("words", F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", one, w.bitwiseAND(63).cast("int"))))
    return lines.select("at", F.sort_array(F.transform(hashes, ranked)).alias("words")).select("at", size.alias("size"), sketch.alias("sketch"), pairs.alias("pairs"))


def _can_match(similarity: float) -> Column:
    """Length and sketch filter for two lines that share a pair of words."""
    alike = F.least("x_size", "size") >= similarity * F.greatest("x_size", "size") - 1e-9
    differing = (1 - similarity) / (1 + similarity) * (F.col("x_size") + F.col("size")) + 1e-9
    return alike & (F.bit_count(F.col("x_sketch").bitwiseXOR(F.col("sketch"))) <= differing)


def repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``doc_key``, ``doc_hash`` (of the text) and ``line_no`` of every line to remove.

    ``similarity`` must be over 2/3: below that, similar lines needn't share neighbours.
    """
    if similarity <= 2 / 3:
        raise ValueError("similarity must be over 2/3")
    spark = docs.sparkSession
    folder = fresh_dir(spark, "line-dedup")

    def kept(df: DataFrame, name: str) -> DataFrame:
        return write_step(df, f"{folder}/{name}")

    own = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("doc_key"), F.xxhash64(text).alias("doc_hash"), F.col(text).alias("doc_text"))
    own = own.withColumn("doc_key", F.coalesce("doc_key", F.lit(-(2**63))))
    # lines carry their text's hash only where texts share a key: hashes don't compress, and each line makes many rows
    hashes = kept(own.select("doc_key", "doc_hash").distinct(), "hashes")
    shared = kept(hashes.groupBy("doc_key").count().where("count > 1").select("doc_key"), "shared-keys")
    told_apart = F.lit(False) if shared.isEmpty() else possible_values(shared, "doc_key")(F.col("doc_key"))
    tie = F.when(told_apart, F.col("doc_hash")).otherwise(F.lit(0).cast("long"))
    split = own.select("doc_key", tie.alias("tie"), F.posexplode(F.split("doc_text", "\n")).alias("line_no", "line"))
    at = F.struct(F.col("doc_key").alias("key"), F.col("tie").alias("hash"), F.col("line_no").alias("no"))
    lines = split.select(at.alias("at"), F.trim("line", F.lit(_SPACES)).alias("line")).where("line <> ''")

    # equal lines, by hash: all but the earliest go, and only that one is compared with others
    hashed = lines.select("at", F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).alias("same"))
    firsts = hashed.groupBy("same").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("same", "first")
    copies = kept(hashed.join(firsts, "same").where("at <> first").select("at"), "copies")

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        """``at`` of those pairs ``x``, ``at`` whose whole sets reach the similarity."""
        pairs = kept(pairs.select("x", "at"), f"{name}-pairs")
        compared = kept(pairs.select("at").union(pairs.select("x")).distinct(), f"{name}-compared")
        # a few others come along, which the joins leave out
        texts = kept(lines.where(possible_values(compared, "at")(F.col("at"))).dropDuplicates(["at"]), f"{name}-texts")
        both = pairs.join(texts, "at").join(texts.select(F.col("at").alias("x"), F.col("line").alias("x_line")), "x")

        def alike(words: Column) -> Column:
            common = F.size(F.array_intersect(words["a"], words["b"]))
            return common >= similarity * (F.size(words["a"]) + F.size(words["b"]) - common) - 1e-9

        words = F.struct(*(F.array_distinct(words_of(F.col(c))).alias(side) for c, side in (("line", "a"), ("x_line", "b"))))
        return kept(both.where(once(words, alike)).select("at").distinct(), name)

    frequency, copied = frequency_classes(lines, "line"), possible_values(copies, "at")(F.col("at"))
    # an outer join, as Spark would move an anti-join before the cut to first words and shuffle whole lines
    unsure = _first_pairs(lines.where(copied), frequency, similarity).join(copies.select("at", F.lit(True).alias("copy")), "at", "left")
    firsts = _first_pairs(lines.where(~copied), frequency, similarity).union(unsure.where("copy IS NULL").drop("copy"))
    # the outer form, as Spark would put a filter before the plain one that cuts each line into words many times
    paired = firsts.select("at", "size", "sketch", F.explode_outer("pairs").alias("pair"))
    dealt = paired.select("pair", F.struct("at.key", "at.hash", "at.no", "size", "sketch").alias("line"))
    # one pass over the sorted pairs finds those of several lines, and the earliest line of each
    same_pair = Window.partitionBy("pair").orderBy("line")
    ranked = dealt.select("pair", "line", F.first("line").over(same_pair).alias("earliest"), F.lead("pair").over(same_pair).alias("next"))

    def parts(line: str, prefix: str = "") -> list[Column]:
        at = F.struct(*(F.col(f"{line}.{c}").alias(c) for c in ("key", "hash", "no")))
        return [at.alias("x" if prefix else "at"), *(F.col(f"{line}.{c}").alias(prefix + c) for c in ("size", "sketch"))]

    met = kept(ranked.where("earliest < line OR next IS NOT NULL").drop("next"), "met")
    lines_met, as_x = met.select("pair", *parts("line")), met.select("pair", *parts("line", "x_"))
    first = met.select(*parts("line"), *parts("earliest", "x_"))
    first = first.where("x < at").where(_can_match(similarity)).groupBy("at", "x").agg(F.count(F.lit(1)).alias("n"))
    near = similar(first.groupBy("at").agg(F.max_by("x", "n").alias("x")), "near")
    rest = lines_met.join(near, "at", "left_anti").join(as_x, "pair").where("x < at").where(_can_match(similarity)).select("x", "at").distinct()
    removed = copies.union(near).union(similar(rest, "rest")).distinct()
    of = hashes.select(F.struct(F.col("doc_key").alias("key"), tie.alias("hash")).alias("of"), "doc_hash")
    found = removed.select(F.struct("at.key", "at.hash").alias("of"), F.col("at.no").alias("line_no")).join(of, "of")
    return found.select(F.when(F.col("of.key") != -(2**63), F.col("of.key")).alias("doc_key"), "doc_hash", "line_no")


def lines_by_document(removed: DataFrame) -> DataFrame:
    """``doc_key``, ``doc_hash`` and the array ``removed_lines`` of each document that loses lines."""
    return removed.groupBy("doc_key", "doc_hash").agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))


def without_repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``row``, all columns of ``docs``, with ``kept``, its text without the repeated lines, and ``removed_lines`` (null: none)."""
    removed = lines_by_document(repeated_lines(docs, key=key, text=text, similarity=similarity))
    losing = removed.select(F.struct("doc_key", "doc_hash").alias("of"), "removed_lines")
    packed = docs.select(F.struct("*").alias("row"), F.struct(F.col(key).cast("long").alias("doc_key"), F.xxhash64(text).alias("doc_hash")).alias("own"))
    own = F.col("row")[text]
    # documents that lose no line mostly stay out of the shuffle
    loses = possible_values(losing, "of")(F.col("own"))
    whole = packed.where(~loses).select("row", own.alias("kept"), F.lit(None).cast("array<int>").alias("removed_lines"))
    joined = packed.where(loses).join(losing, F.expr("own <=> of"), "left")
    stays = F.filter(F.split(own, "\n"), lambda line, i: ~F.array_contains(F.col("removed_lines"), i))
    cut = F.when(F.col("removed_lines").isNull(), own).otherwise(F.array_join(stays, "\n"))
    return whole.union(joined.select("row", cut.alias("kept"), "removed_lines"))


def drop_repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` with the repeated lines taken out of their texts, all other columns as they are."""
    left = without_repeated_lines(docs, key=key, text=text, similarity=similarity)
    return left.select(*(F.col("kept").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
