"""Groups of spelling variants: words one letter apart, led by the most frequent.

The vocabulary is an automaton that accepts its words. Composed with a
transducer that makes one edit, and with itself again, it accepts the pairs of
words that one inserted, deleted or replaced letter tells apart. The composition
is cut up by the state in which a pair starts to be read: the state after the
first half of the shorter word, which both words share when the edit lies behind
it, or in the automaton of the reversed words the state after the other half.
Every such part is minimised and searched by itself, so a task holds the words
of one half at a time and no two words are compared letter by letter.

Defined cases: null texts have no words; a word without a near one has no form
and is its own root; repeated rows count as often as they stand there; an empty
table gives no rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsync.session import fresh_dir

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAIRS_AT_ONCE = 50_000


def word_runs(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_key`` and ``word`` of every run of Latin letters, A-Z in lower case."""
    runs = F.split(F.translate(F.col(text), _CAPITALS, _CAPITALS.lower()), "[^a-zÀ-ÿ]+")
    return docs.select(F.col(key).alias("doc_key"), F.explode(runs).alias("word")).where("word <> ''")


def vocabulary(words: DataFrame, *, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its number of rows ``n``, for words long and frequent enough to judge."""
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def one_edit_pairs(words: list[str]) -> list[tuple[str, str]]:
    """The pairs of different ``words`` that one edit tells apart, the shorter word first, each once or more.

    ``words`` are sorted and distinct.
    """
    states: dict[tuple, int] = {}
    arcs: list[dict[str, int]] = []
    final: list[bool] = []
    # a step of the recursions is a letter, and some texts hold very long runs of letters
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 1_000 + 2 * max(map(len, words), default=0)))

    def state(first: int, last: int, depth: int) -> int:
        """The minimal automaton's state that accepts the rest of words[first:last] from ``depth`` on."""
        ends = len(words[first]) == depth
        out, here = {}, first + ends
        while here < last:
            letter, start = words[here][depth], here
            while here < last and words[here][depth] == letter:
                here += 1
            out[letter] = state(start, here, depth + 1)
        known = (ends, *out.items())
        if known not in states:
            states[known] = len(arcs)
            arcs.append(out)
            final.append(ends)
        return states[known]

    agreed: dict[tuple[int, int], list[str]] = {}

    def common(p: int, q: int) -> list[str]:
        """What both states accept: the edit is made, the rest must agree."""
        if (p, q) not in agreed:
            rest = [""] if final[p] and final[q] else []
            for letter in arcs[p].keys() & arcs[q].keys():
                for word in common(arcs[p][letter], arcs[q][letter]):
                    rest.append(letter + word)
            agreed[p, q] = rest
        return agreed[p, q]

    start = state(0, len(words), 0) if words else -1
    pairs: list[list[tuple[str, str]]] = []
    for p, out in enumerate(arcs):  # a state comes after all that it leads to
        found = []
        for letter, after in out.items():
            found += [(letter + a, letter + b) for a, b in pairs[after]]
            found += [(word, letter + word) for word in common(p, after)]
            found += [(letter + word, other + word) for other, beside in out.items() if letter < other for word in common(after, beside)]
        pairs.append(found)
    return pairs[start] if words else []


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair, from rows ``part, size, word, n`` in order of their part."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("part", "size", "word", "n")), strict=True)

    found: list[tuple[str, str, int]] = []

    def batch() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))], names=["word", "near", "near_n"])
        found.clear()
        return made

    for (part, size), own in groupby(rows(), lambda row: row[:2]):
        counts = {word: n for _, _, word, n in own}
        if len(counts) == 1:
            continue
        half, backward = size // 2, part.startswith("-")
        rests = sorted(word[: len(word) - (size - half)][::-1] if backward else word[half:] for word in counts)
        shared = part[1:]
        for a, b in set(one_edit_pairs(rests)):
            a, b = (a[::-1] + shared, b[::-1] + shared) if backward else (shared + a, shared + b)
            # pairs of two longer words belong to the next size, those that also share their first half to that part
            if len(a) == size and not (backward and a[:half] == b[:half]):
                found += [(a, b, counts[b]), (b, a, counts[a])]
        if len(found) >= _PAIRS_AT_ONCE:
            yield batch()
    yield batch()


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of words one edit apart, in both directions, from a table ``word, n``."""
    size = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    start, end = F.substring("word", F.lit(1), half), F.right("word", F.col("size") - half)
    parts = sized.select("word", "n", "size", F.explode(F.array(F.concat(F.lit("+"), start), F.concat(F.lit("-"), end))).alias("part"))
    dealt = parts.repartition("part", "size").sortWithinPartitions("part", "size")
    return dealt.mapInArrow(_near_words, "word string, near string, near_n long")


def variant_groups(words: DataFrame, *, factor: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of a table ``word, n`` of distinct words.

    ``form`` is the most frequent word one edit away, if it is at least
    ``factor`` times as frequent; ``root`` is where following forms ends.
    """
    spark, folder = words.sparkSession, fresh_dir(words.sparkSession, "spelling")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    words = written(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    led = words.join(best, "word", "left").withColumn("leads", F.coalesce(-F.col("best.less") >= factor * F.col("n"), F.lit(False)))
    form = F.when(F.col("leads"), F.col("best.form"))
    forms = led.select("word", form.alias("form"), F.coalesce(form, "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(F.col("leads"), -F.col("best.less")).alias("form_n"))
    forms = written(forms, "forms")
    # each form is ``factor`` times as frequent as its word, which bounds the steps; every round doubles those taken
    most = forms.agg(F.max("form_n")).first()[0] or 1
    for i in range(math.ceil(math.log2(max(1, math.log(most, factor))))):
        onward = forms.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = written(forms.join(onward, "root", "left").withColumn("root", F.coalesce("next", "root")).select("word", "form", "root", "n", "n_near", "form_n"), f"roots-{i}")
    return forms
