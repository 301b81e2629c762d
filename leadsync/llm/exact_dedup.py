"""Exact de-duplication of texts, for groups of copies of any size.

Copies are combined in three steps, each of which compares whole texts and not
only their digests: within a task before anything is shuffled, then in one of
``SALTS`` parts of a digest's rows, then over the parts. So a text that makes up
a third of all rows reaches the last step as at most ``SALTS`` rows.

The way back, from groups to documents, needs digests only. Groups of a
thousandth or more of all copies, of which there are a thousand at most, are
broadcast, so no task gets all rows of a large group.

Defined cases: a null text counts as empty; of equal texts the row with the
largest key stays, rows without a key come last; rows equal in key and text are
one document and share the decision, but each counts in ``group_size``; an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsync.session import fresh_dir

SALTS = 64
_LARGE = 1_000


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _combined(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(F.max("keep_key").alias("keep_key"), F.sum("group_size").alias("group_size"))


def copy_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``doc_key, digest, keep_key, group_size, kept`` of every row: which row of its group of equal texts stays.

    ``digest`` may be any function of the text to a string of more than 20
    characters. Different texts with one digest are still told apart.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "exact-dedup")
    own = docs.select(F.col(key).cast("long").alias("doc_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = own.select("doc_key", digest(F.col("text")).alias("digest"), "text")

    single = rows.select("digest", "text", F.pmod(F.xxhash64("doc_key"), F.lit(SALTS)).alias("salt"), F.col("doc_key").alias("keep_key"), F.lit(1).cast("long").alias("group_size"))
    texts = _combined(_combined(single, "digest", "salt", "text"), "digest", "text")
    found = texts.groupBy("digest").agg(F.max("keep_key").alias("keep_key"), F.sum("group_size").alias("group_size"), F.count(F.lit(1)).alias("n_texts")).where("group_size > 1")
    found.write.parquet(folder)
    groups = spark.read.schema(found.schema).parquet(folder)

    copies, clashes = groups.agg(F.sum("group_size"), F.count_if(F.col("n_texts") > 1)).first()
    large = groups.where(F.col("group_size") * _LARGE >= (copies or 0)).select("digest", F.struct("keep_key", "group_size", "n_texts").alias("large"))
    marked = rows.drop("text").join(F.broadcast(large), "digest", "left")
    # rows of large groups are done; a key of their own spreads them over the tasks of the next join
    dealt = marked.withColumn("at", F.when(F.col("large").isNull(), F.col("digest")).otherwise(F.coalesce(F.col("doc_key").cast("string"), F.lit(""))))
    small = groups.select(F.col("digest").alias("at"), F.struct("keep_key", "group_size", "n_texts").alias("small"))
    joined = dealt.join(small, "at", "left").select("doc_key", "digest", F.coalesce("large", "small", F.struct(F.col("doc_key").alias("keep_key"), F.lit(1).cast("long").alias("group_size"), F.lit(1).cast("long").alias("n_texts"))).alias("group"))
    result = joined.where("group.n_texts = 1").select("doc_key", "digest", "group.keep_key", "group.group_size")
    if clashes:
        # different texts share a digest: their groups are looked up by whole text
        clashing = rows.join(groups.where("n_texts > 1"), "digest", "left_semi")
        by_text = _combined(clashing.select("text", F.col("doc_key").alias("keep_key"), F.lit(1).cast("long").alias("group_size")), "text")
        result = result.union(clashing.join(by_text, "text").select(*result.columns))
    return result.withColumn("kept", F.expr("doc_key <=> keep_key"))
