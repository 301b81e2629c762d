"""Small helpers for column expressions over texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RARITY_BUCKETS = 65_536
WORD_BUCKETS = 2**18
FILTER_BITS = 3 * 2**19


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The runs of anything but ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def rare_first_ranks(texts: DataFrame, column: str) -> Column:
    """Array column with the rank of each of 65,536 hash buckets of words, the rarest first, from -32,768 on.

    Only the buckets' counts over all of ``texts``, a fixed number, come to the driver.
    """
    hashed = texts.select(F.explode(F.split(F.col(column), r"[\x20\x09-\x0D]+")).alias("word")).select(F.xxhash64("word").bitwiseAND(RARITY_BUCKETS - 1).alias("bucket"))
    counts = dict(hashed.groupBy("bucket").count().collect())
    ranks = {bucket: rank for rank, bucket in enumerate(sorted(range(RARITY_BUCKETS), key=lambda b: (counts.get(b, 0), b)))}
    return F.split(F.lit(",".join(str(ranks[b] - RARITY_BUCKETS // 2) for b in range(RARITY_BUCKETS))), ",").cast("array<long>")


def frequency_classes(texts: DataFrame, column: str) -> Callable[[Column], Column]:
    """Gives the class, 0 to 90, of a word by its 64-bit hash: how frequent its hash bucket is in all of ``texts``.

    Classes follow the logarithm of the count. One character for each of
    ``WORD_BUCKETS`` buckets, a fixed number, comes to the driver.
    """
    words = texts.select(F.explode(F.split(F.col(column), r"[\x20\x09-\x0D]+")).alias("word"))
    counted = words.select(F.xxhash64("word").bitwiseAND(WORD_BUCKETS - 1).alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    every = counted.union(texts.sparkSession.range(WORD_BUCKETS).select("id", F.lit(0).cast("long"))).groupBy("bucket").agg(F.sum("n").alias("n"))
    letter = F.char(33 + F.least(F.lit(90), F.floor(2.2 * F.log2(F.greatest("n", F.lit(1))))))
    rows = every.groupBy(F.shiftright("bucket", 10).alias("part")).agg(F.array_sort(F.collect_list(F.struct("bucket", letter.alias("letter")))).alias("found"))
    table = "".join(row.letters for row in rows.select("part", F.array_join("found.letter", "").alias("letters")).orderBy("part").collect())
    return lambda hashed: F.ascii(F.substring(F.lit(table.encode()), hashed.bitwiseAND(WORD_BUCKETS - 1).cast("int") + 1, 1).cast("string")) - 33


def possible_values(rows: DataFrame, column: str) -> Callable[[Column], Column]:
    """Tells whether a value may be one of ``column`` of ``rows``: true for all that are, false for most others.

    Put before a join with ``rows``, it keeps most rows without a partner out of
    the shuffle. One bit for each of ``FILTER_BITS`` hashes, a fixed number, comes
    to the driver; over many millions of values it lets more others through.
    """
    def place(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(FILTER_BITS))

    # six bits a character, as only plain text is read from a literal without a copy per row
    bits = rows.select(place(F.col(column)).alias("bit"))
    shifted = F.call_function("shiftleft", F.lit(1), (F.col("bit") % 6).cast("int"))
    letters = bits.groupBy(F.floor(F.col("bit") / 6).alias("at")).agg(F.bit_or(shifted).alias("set"))
    parts = letters.groupBy(F.floor(F.col("at") / 4096).alias("part")).agg(F.collect_list(F.struct("at", "set")).alias("found"))
    table = bytearray(b"0" * (FILTER_BITS // 6))
    for row in parts.select("found.at", "found.set").toLocalIterator():
        for at, value in zip(row["at"], row["set"], strict=True):
            table[at] = 48 + value
    found = F.lit(bytes(table))

    def may_be(value: Column) -> Column:
        letter = F.substring(found, F.floor(place(value) / 6).cast("int") + 1, F.lit(1)).cast("string")
        return F.getbit(F.ascii(letter) - 48, (place(value) % 6).cast("int")) == 1

    return may_be
