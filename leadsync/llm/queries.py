"""The operators applied to a table folder: functions of ``(spark, tables_dir)``.

Each reads one whole table. Tokenizer files come from the folder named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsync.llm import conversations, exact_dedup, host_rules, licenses, line_dedup, near_duplicates, packing, repeats, search, segmentation, syncmers, token_files
from leadsync.llm.neighbours import with_next
from leadsync.session import fresh_dir

END_OF_DOCUMENT = 2
END_OF_PACKED_DOCUMENT = 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back and gives each one's place, length and checksum."""
    folder = fresh_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), folder, tokenizer_file("byte_bpe_50k.json"), end_id=END_OF_DOCUMENT)
    files = token_files.read_token_files(spark, folder)
    read = token_files.map_token_ids(files, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "ids_crc32 long")
    return read.select(F.col("doc_key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chat texts of all conversations that are no snapshot of a longer one."""
    turns = spark.read.parquet(f"{tables_dir}/conversations.parquet")
    return conversations.format_chats(turns).withColumnRenamed("conv_key", "conv_id")


def host_judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text measures and whether it and its host pass the quality rules."""
    judged = host_rules.judge_documents(documents(spark, tables_dir))
    return judged.select(F.col("doc_key").alias("doc_id"), *host_rules.MEASURES, "base_failed", "kept", "rule_failed", "host_rate")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4,096 tokens."""
    pieces = packing.token_pieces(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), end_id=END_OF_PACKED_DOCUMENT, with_ids=False)
    return packing.pack_pieces(pieces).withColumnRenamed("doc_key", "doc_id")


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited text and of the next document.

    The edited text has its second half replaced by the start of the next document.
    """
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # fingerprints are made after the texts are dealt out, as they are about as large
    paired = with_next(docs, "doc_id", "text", ["text"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    start = F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int"))
    edited = paired.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", F.concat(start, F.substring("next_text", F.lit(1), half)))
    compared = edited.select("*", *(syncmers.fingerprint(F.col(c)).alias(p) for c, p in (("text", "prints"), ("edited", "edited_prints"), ("next_text", "next_prints"))))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.fingerprint_text(F.col("prints")).alias("fingerprint"),
        syncmers.fingerprint_text(F.col("edited_prints")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        syncmers.likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
    )


def scanned_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    found = licenses.scan_licenses(documents(spark, tables_dir))
    places = F.col("places.place")
    return found.select(
        F.col("doc_key").alias("doc_id"),
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates and the number of its links."""
    return near_duplicates.duplicate_classes(documents(spark, tables_dir)).withColumnRenamed("doc_key", "doc_id")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without lines that an earlier line nearly equals, and the numbers of those lines."""
    left = line_dedup.without_repeated_lines(documents(spark, tables_dir))
    lines = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return left.select("row.doc_id", F.size(lines).alias("n_removed"), F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"), lines.alias("removed_lines"))


def segmented_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two different sampled segmentations of every document."""
    drawn = segmentation.sampled_segmentations(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
    return drawn.withColumnRenamed("doc_key", "doc_id")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without passages of 200 bytes that stand elsewhere too."""
    left = repeats.without_repeats(documents(spark, tables_dir))
    return left.select(F.col("doc_key").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts: which one stays and how many there are."""
    return exact_dedup.copy_groups(documents(spark, tables_dir)).withColumnsRenamed({"doc_key": "doc_id", "digest": "text_sha256"})


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return search.top_documents(documents(spark, tables_dir), items).withColumnsRenamed({"query_key": "item_id", "doc_key": "doc_id"})
