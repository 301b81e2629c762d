"""Collapse of logged conversation snapshots, and chat formatting.

A chat log that saves the whole conversation after every turn holds each
conversation many times, every copy a prefix of the next. The hash of each turn
prefix is rolled along a conversation; a conversation whose full hash is a
proper prefix hash of another one is a snapshot of it and goes. What is left,
the maximal conversations, is rendered for training.

Defined cases: turns follow ``turn``, rows with a null turn come first, and ties
are ordered by role and text; a row that repeats another (same turn, role and
text) is one turn; a null role or text counts and renders as an empty one; of
conversations with the same turns the one with the lowest id stays; rows without
a conversation id belong to none and are left out; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsync.session import fresh_dir

# the markup of one turn: {role} and {text} are put in
CHAT_TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _turn_prefixes(whole: DataFrame) -> DataFrame:
    """One row per conversation and turn prefix: ``conv_key, prefix, is_whole``.

    ``prefix`` is 128 bits, rolled from turn to turn: the hashes of each turn
    with its place, combined by exclusive or.
    """
    turns = whole.select("conv_key", F.size("turns").alias("n"), F.posexplode("turns").alias("at", "t"))
    hashed = turns.select("conv_key", "at", (F.col("at") == F.col("n") - 1).alias("is_whole"), F.xxhash64("at", "t.role", "t.text").alias("a"), F.xxhash64("t.text", "t.role", "at").alias("b"))
    so_far = Window.partitionBy("conv_key").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return hashed.select("conv_key", F.struct(F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b"), "at").alias("prefix"), "is_whole")


def render_turns(turns: Column, template: str = CHAT_TURN) -> Column:
    """One text of all turns, each put in the template."""
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(before), t["role"], F.lit(between), t["text"], F.lit(after))), "")


def maximal_conversations(turns: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_key`` and ``turns`` (array of turn, role, text) of conversations that prefix no other.

    ``n_snapshots`` counts the other conversations with the same turns. A
    conversation is one row of the result, so its turns are gathered; prefix
    hashes are made distinct before they are joined, so a first turn that many
    conversations share is one row of that join.
    """
    spark = turns.sparkSession
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("conv_key"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")).alias("row"),
    )
    whole = rows.groupBy("conv_key").agg(F.sort_array(F.collect_set("row")).alias("turns"))
    folder = fresh_dir(spark, "conversations")
    whole.write.parquet(folder)
    written = spark.read.schema(whole.schema).parquet(folder)

    prefixes = _turn_prefixes(written)
    ends = prefixes.where("is_whole").groupBy("prefix").agg(F.min("conv_key").alias("conv_key"), (F.count(F.lit(1)) - 1).alias("n_snapshots"))
    proper = prefixes.where("NOT is_whole").select("prefix").distinct()
    maximal = ends.join(proper, "prefix", "left_anti")
    return written.join(maximal.select("conv_key", "n_snapshots"), "conv_key")


def format_chats(turns: DataFrame, template: str = CHAT_TURN, **columns: str) -> DataFrame:
    """The maximal conversations as training texts: ``conv_key, n_turns, n_snapshots, chat``."""
    kept = maximal_conversations(turns, **columns)
    return kept.select("conv_key", F.size("turns").alias("n_turns"), "n_snapshots", render_turns(F.col("turns"), template).alias("chat"))
