"""Merging the report rows of one lead.

A lead that left the look-back window and came back was appended again, so its
key stands on several rows. The row appended last has its newest cells and
stays; what people noted on the others moves to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsync.operators.sizing import written

LEAD_KEY = r"^[0-9]+\z"
NOTE_SEPARATOR = " | "


@dataclass(frozen=True)
class MergedReport:
    """A report with one row per lead key, and where each removed row went."""

    snapshot: DataFrame
    removed: DataFrame
    removed_rows: int


def merged_notes(copies: DataFrame) -> DataFrame:
    """(kept_row, merged_note): a key's different notes in row order, each at its first place.

    Equal notes are combined before anything is shuffled, so a key on very many
    rows costs no more than its different notes, which the result has to hold.
    """
    firsts = copies.where("note <> ''").groupBy("kept_row", "note").agg(F.min("sheet_row").alias("at"))
    notes = firsts.groupBy("kept_row").agg(F.array_sort(F.collect_list(F.struct("at", "note"))).alias("notes"))
    return notes.select("kept_row", F.array_join("notes.note", NOTE_SEPARATOR).alias("merged_note"))


def merge_copies(report: DataFrame) -> MergedReport:
    """``report`` with all rows of a key merged into its last one.

    Keys are digits only and compare as exact text. Rows without such a key
    stay as they are, even when equal. Merging the result again changes nothing.
    """
    keyed = report.where(F.col("result_id").rlike(LEAD_KEY))
    repeated = keyed.groupBy("result_id").agg(F.max("sheet_row").alias("kept_row"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = written(keyed.select("sheet_row", "result_id", "note").join(repeated.drop("n"), "result_id"), "report-copies")
    removed = copies.where("sheet_row <> kept_row").select("sheet_row", F.col("kept_row").alias("merged_into"), "result_id")
    left = report.join(removed.select("sheet_row"), "sheet_row", "left_anti")
    notes = merged_notes(copies).withColumnRenamed("kept_row", "sheet_row")
    snapshot = left.join(notes, "sheet_row", "left").withColumn("note", F.coalesce("merged_note", "note")).select(*report.columns)
    return MergedReport(snapshot, removed, removed.count())
