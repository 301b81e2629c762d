"""The report read back from its export files.

Each export file holds some hundred report rows as CSV lines under a header of
its own: columns come in any order, some are missing, and people added others.
The headers become a small table of column places, one row per file, which is
joined to the lines; so files with different headers are read in one pass.

A line that can't be read as report cells is set aside with the reason.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsync.functions.csv import csv_fields, unique_headers
from leadsync.schemas import REPORT

CELLS = [f.name for f in REPORT.fields if f.name != "sheet_row"]


def display_name(column: str) -> str:
    """The header of a report column in an export: ``result_id`` is ``Result id``."""
    return column.replace("_", " ").capitalize()


def header_names(lines: DataFrame) -> DataFrame:
    """``line_pk, file_no, header_position, header, unique_header`` of every readable header line."""
    read = lines.where("line_no = 1").select("line_pk", "file_no", csv_fields(F.col("line")).alias("headers")).where("headers IS NOT NULL")
    names = F.explode(F.arrays_zip("headers", unique_headers(F.col("headers")).alias("unique"), F.sequence(F.lit(1), F.size("headers")).alias("place")))
    zipped = read.select("line_pk", "file_no", names.alias("name"))
    return zipped.select("line_pk", "file_no", F.col("name")["place"].alias("header_position"), F.col("name")["headers"].alias("header"), F.col("name")["unique"].alias("unique_header"))


def placed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its fields, its file's column places and, if it can't be read, the ``problem`` and the stored text.

    Lines are joined to the places as stored and split into fields afterwards, so
    that each text is shuffled once.
    """
    places = F.array(*(F.array_position("fields", display_name(c)).cast("int") for c in CELLS))
    headers = lines.where("line_no = 1").select("file_no", csv_fields(F.col("line")).alias("fields")).groupBy("file_no").agg(F.count(F.lit(1)).alias("headers"), F.min(F.when(F.col("fields").isNotNull(), places)).alias("places"))
    problem = (
        F.when(F.col("headers").isNull(), "file without a header")
        .when(F.col("headers") > 1, "file with several headers")
        .when(F.col("places").isNull(), "file with a malformed header")
        .when(F.col("fields").isNull(), "malformed line")
    )
    read = lines.select("line_pk", "file_no", "line_no", "sheet_row", "line").join(headers, "file_no", "left")
    read = read.withColumn("fields", csv_fields(F.col("line"))).withColumn("problem", problem)
    return read.withColumn("line", F.when(F.col("problem").isNotNull(), F.col("line")))


def report_cells(placed: DataFrame) -> DataFrame:
    """``line_pk, sheet_row`` and the report's text cells of every readable line that is no header.

    Of equal headers the leftmost counts. A column that the file or the line
    lacks gives ''.
    """
    cells = (F.coalesce(F.get("fields", (F.get("places", F.lit(i)) - 1).cast("int")), F.lit("")).alias(c) for i, c in enumerate(CELLS))
    return placed.where("problem IS NULL AND line_no <> 1").select("line_pk", "sheet_row", *cells)


def left_out_lines(placed: DataFrame) -> DataFrame:
    """The lines set aside, as stored, with the reason."""
    return placed.where("problem IS NOT NULL").select("line_pk", "file_no", "line_no", "sheet_row", "line", "problem")


def compared_with_report(cells: DataFrame, report: DataFrame) -> DataFrame:
    """Adds ``differing_cells``: how many cells differ from the report row of that address; NULL if there is none."""
    stored = report.select("sheet_row", F.struct(*(F.coalesce(c, F.lit("")).alias(c) for c in CELLS)).alias("_stored"))
    differing = reduce(add, ((F.col(c) != F.col("_stored")[c]).cast("int") for c in CELLS))
    return cells.join(stored, "sheet_row", "left").select(*cells.columns, differing.alias("differing_cells"))


def uncovered_rows(cells: DataFrame, report: DataFrame) -> DataFrame:
    """``sheet_row, result_id`` of the report rows that no line was saved from."""
    return report.select("sheet_row", "result_id").join(cells.select("sheet_row"), "sheet_row", "left_anti")
