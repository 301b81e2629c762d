"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and returns a table
with the same columns; the last returns the packed pieces. ``run`` writes every
stage's result to the shared folder before the next one reads it, so a lost
executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsync.llm import host_rules, line_dedup, near_duplicates, packing, repeats
from leadsync.llm.queries import END_OF_PACKED_DOCUMENT, documents, tokenizer_file
from leadsync.session import fresh_dir, write_step


def _counted(docs: DataFrame) -> DataFrame:
    """Brings ``n_chars`` up to date with the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the base rules, and those of hosts that mostly fail."""
    return host_rules.accepted_documents(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out lines that nearly equal an earlier line of any document."""
    return _counted(line_dedup.drop_repeated_lines(docs))


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.one_per_class(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out passages of 200 bytes or more that stand elsewhere too."""
    return _counted(repeats.drop_repeats(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The texts' token ids in pieces, placed in sequences of 4,096 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=END_OF_PACKED_DOCUMENT)
    return packing.pack_pieces(pieces).withColumnRenamed("doc_key", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicate_documents),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    result, folder = documents(spark, tables_dir), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        made = stage(spark, result, tables_dir)
        result = write_step(made, f"{folder}/{name.replace(' ', '-')}")
    return result
