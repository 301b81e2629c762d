"""Reading a report exported as a text grid (CSV with a header row).

An exported sheet may repeat a header. ``unique_headers`` renames repeats
left to right: the first occurrence keeps its name, the k-th repeat becomes
``name.k``, and when that text is already used anywhere in the header (before
or after) the next free k is taken. Comparison is exact.

``read_report_export`` reads such a grid with Spark's CSV reader, applies the
unique names, maps the sheet headers to the report's column names and reads
empty cells as ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsync.schemas import REPORT_HEADERS


def unique_headers(headers: list[str]) -> list[str]:
    """Header names made unique by numbered suffixes (see module docstring)."""
    taken = set(headers)
    seen: set[str] = set()
    next_k: dict[str, int] = {}
    out = []
    for name in headers:
        if name not in seen:
            seen.add(name)
            out.append(name)
            continue
        k = next_k.get(name, 1)
        while f"{name}.{k}" in taken:
            k += 1
        candidate = f"{name}.{k}"
        taken.add(candidate)
        next_k[name] = k + 1
        out.append(candidate)
    return out


def read_report_export(spark: SparkSession, path: str, sheet_headers: bool = True) -> DataFrame:
    """A report grid exported as CSV (first line the header), as text columns.

    Repeated headers are made unique; with ``sheet_headers`` the sheet's
    display headers are renamed to the report's column names. Every column is
    read as text, an empty cell as ''. The row address is not part of the grid.
    """
    raw = spark.read.option("header", "false").option("inferSchema", "false").option("multiLine", "true").csv(path)
    first_row = raw.limit(1).first()
    names = unique_headers([v if v is not None else "" for v in first_row] if first_row else [])
    if sheet_headers:
        by_header = {h: c for c, h in REPORT_HEADERS}
        names = [by_header.get(h, h) for h in names]
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    data = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("multiLine", "true")
        .csv(path)
    )
    return data.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in names])


def write_report_export(report: DataFrame, path: str, sheet_headers: bool = True) -> None:
    """Write report rows as a CSV grid in sheet order, with the sheet's display headers.

    Rows are written in ascending ``sheet_row`` order (range-partitioned, so
    no single task sorts the whole report); the address itself is not a
    column of the grid. NULL cells are written empty; spaces around a cell
    and line breaks inside it are kept.
    """
    by_name = dict(REPORT_HEADERS) if sheet_headers else {}
    cells = [c for c in report.columns if c != "sheet_row"]
    ordered = report.repartitionByRange("sheet_row").sortWithinPartitions("sheet_row")
    grid = ordered.select(*[F.coalesce(F.col(c), F.lit("")).alias(by_name.get(c, c)) for c in cells])
    (
        grid.write.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
