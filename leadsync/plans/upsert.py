"""Keyed upsert of the lead report into the report table.

Report rows whose key is a lead key and that lie in the match scope (by
default the look-back window, by signup date) get the lead's twenty managed
cells, rendered as text; their address and unmanaged cells stay. Lead keys
on no scope row are appended after the last address in key order. Nothing is
deleted, and every other row is left exactly as stored.

The report is the large side and the lead report the small one (one window of
leads), so each step joins the report once against a small side, and Spark
picks the join by its size in bytes. New addresses are numbered by ranges
(``operators.addressing``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsync.config import ReportRules
from leadsync.functions.render import rendered_columns
from leadsync.operators.addressing import number_rows
from leadsync.operators.filters import filter_valid_address, in_report_window, usable_address
from leadsync.operators.sizing import written
from leadsync.plans import sql_text as sql
from leadsync.schemas import MANAGED_COLUMNS, REPORT
from leadsync.sources.report_store import max_sheet_row

REPORT_COLUMNS = [f.name for f in REPORT.fields]


def in_scope(rules: ReportRules):
    """Predicate on report rows: may this row be matched to a lead key?"""
    if rules.match_scope == "all":
        return F.lit(True)
    if rules.match_scope == "window":
        return in_report_window(rules)
    raise ValueError(f"unknown match scope {rules.match_scope!r}")


def render_report(lead_report: DataFrame) -> DataFrame:
    """The lead report's twenty columns as report text (NULL -> '')."""
    return lead_report.select(*rendered_columns(lead_report, list(MANAGED_COLUMNS)))


def scope_rows(report: DataFrame, rules: ReportRules) -> DataFrame:
    """(sheet_row, result_id) of the report rows a lead key may match."""
    return report.where(in_scope(rules)).select("sheet_row", "result_id")


def distinct_scope_keys(report: DataFrame, rules: ReportRules) -> DataFrame:
    return scope_rows(report, rules).select("result_id").distinct()


def join_row_address(report: DataFrame, lead_report: DataFrame, rules: ReportRules) -> DataFrame:
    """(sheet_row, result_id) of every scope row whose key is a lead key, each copy included."""
    return scope_rows(report, rules).join(lead_report.select("result_id"), "result_id", "inner").select("sheet_row", "result_id")


def semi_existing(report: DataFrame, lead_report: DataFrame, rules: ReportRules) -> DataFrame:
    """Lead keys found on a scope row: the leads that update rows."""
    return lead_report.select("result_id").join(distinct_scope_keys(report, rules), "result_id", "left_semi")


def anti_new(report: DataFrame, lead_report: DataFrame, rules: ReportRules) -> DataFrame:
    """Lead keys on no scope row: the leads to append."""
    return lead_report.select("result_id").join(distinct_scope_keys(report, rules), "result_id", "left_anti")


def sort_updates(addressed: DataFrame) -> DataFrame:
    """Write order of update rows: key as text (code point order), then address."""
    numbered = number_rows(addressed, ["result_id", "sheet_row"], 1, "write_order")
    return numbered.select("write_order", "result_id", "sheet_row")


def cell_changes(addressed: DataFrame, rendered: DataFrame) -> DataFrame:
    """One (sheet_row, col_index, cell_value) per managed cell of each updated row."""
    cells = F.posexplode(F.array(*[F.col(c) for c in MANAGED_COLUMNS]))
    joined = addressed.select("sheet_row", "result_id").join(rendered, "result_id", "inner")
    exploded = joined.select("sheet_row", cells.alias("pos", "cell_value"))
    return exploded.select("sheet_row", (F.col("pos") + 1).cast("int").alias("col_index"), "cell_value")


def apply_updates(report: DataFrame, addressed: DataFrame, rendered: DataFrame) -> DataFrame:
    """Every report row once; addressed rows carry their lead's rendered cells."""
    updates = addressed.select("sheet_row", "result_id").join(rendered, "result_id", "inner")
    updates = updates.select("sheet_row", *[F.col(c).alias(f"_new_{c}") for c in MANAGED_COLUMNS])
    updates = updates.withColumn("_hit", F.lit(True))
    joined = report.join(updates, "sheet_row", "left")
    hit = F.col("_hit").isNotNull()
    cols = []
    for c in REPORT_COLUMNS:
        if c in MANAGED_COLUMNS:
            cols.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def align_to_header(rendered_new: DataFrame, header: list[str]) -> DataFrame:
    """New lead rows laid out by the report header (without ``sheet_row``).

    Columns the leads have are taken by exact name; columns they lack get '';
    lead columns the header lacks are dropped.
    """
    have = set(rendered_new.columns)
    return rendered_new.select(*[F.col(c) if c in have else F.lit("").alias(c) for c in header if c != "sheet_row"])


def append_rows(report: DataFrame, aligned: DataFrame, first_row: int | None = None) -> DataFrame:
    """The report plus the aligned rows, numbered from the last address + 1 in key order."""
    start = (max_sheet_row(report) + 1) if first_row is None else first_row
    numbered = number_rows(aligned, ["result_id"], start, "sheet_row")
    return report.unionByName(numbered.select(*report.columns))


def run_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """(sheet_row, column_name, old_value, new_value) of every cell that changed or was added.

    Rows are matched by address; values compare as exact text with NULL
    distinct from ''. A row new in ``after`` lists every cell with a NULL
    old value.
    """
    cols = [c for c in after.columns if c != "sheet_row"]
    old = before.select("sheet_row", *[F.col(c).alias(f"_old_{c}") for c in cols]).withColumn("_present", F.lit(True))
    joined = after.join(old, "sheet_row", "left")
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"), F.col(f"_old_{c}").alias("old_value"), F.col(c).alias("new_value")
                )
                for c in cols
            ]
        )
    )
    exploded = joined.select("sheet_row", "_present", cells.alias("cell"))
    changed = F.col("_present").isNull() | ~F.col("cell.old_value").eqNullSafe(F.col("cell.new_value"))
    return exploded.where(changed).select("sheet_row", "cell.column_name", "cell.old_value", "cell.new_value")


@dataclass
class UpsertPlan:
    """The pieces of one upsert, lazily planned, plus their sizes."""

    snapshot: DataFrame
    addressed: DataFrame
    new_keys: DataFrame
    updated_rows: int
    appended_rows: int
    rejected: DataFrame
    max_row: int


def plan_upsert(
    report: DataFrame,
    lead_report: DataFrame,
    rules: ReportRules,
    lead_rows: int | None = None,
    max_row: int | None = None,
) -> UpsertPlan:
    """Build the new snapshot of ``report`` for a non-empty ``lead_report``.

    ``lead_rows`` is the lead report's row count when the caller has it
    (the lead report is then expected to be a written table); ``max_row`` the
    report's largest row address when known. The matched rows are written once:
    their counts are the run's figures.
    """
    if lead_rows is None:
        lead_rows = lead_report.count()
    rendered = render_report(lead_report)
    # one pass over the report: every scope row whose key is a lead key. The
    # lead keys are unique, so the new ones number the lead rows minus the
    # distinct matched keys, and both counts come from one aggregate.
    addressed_all = written(join_row_address(report, lead_report, rules), "matched-rows")
    addressed, rejected = filter_valid_address(addressed_all)
    counts = addressed_all.agg(
        F.count(F.when(usable_address(), F.lit(1))).alias("updated"),
        F.count_distinct("result_id").alias("matched_keys"),
    ).first()
    updated_rows, appended_rows = counts.updated, lead_rows - counts.matched_keys
    new_keys = lead_report.select("result_id").join(addressed_all.select("result_id"), "result_id", "left_anti")
    updated = apply_updates(report, addressed, rendered)
    last_row = max_sheet_row(report) if max_row is None else max_row
    if appended_rows:
        new_rendered = rendered.join(new_keys, "result_id", "left_semi")
        snapshot = append_rows(updated, align_to_header(new_rendered, REPORT_COLUMNS), last_row + 1)
    else:
        snapshot = updated
    return UpsertPlan(
        snapshot, addressed, new_keys, updated_rows, appended_rows, rejected, last_row + appended_rows
    )


# Reference SQL of the upsert family; ``lead_report`` is the lead report's result.
def _render_sql(alias: str = "lr") -> str:
    cols = []
    for c in MANAGED_COLUMNS:
        ref = f"{alias}.{c}"
        if c == "signup_date":
            cols.append(f"{sql.render_date(ref)} AS {c}")
        elif c == "last_called_at":
            cols.append(f"{sql.render_minute(ref)} AS {c}")
        elif c in ("donation_amount", "call_count", "iso_week", "signup_month", "iso_year", "iso_quarter"):
            cols.append(f"{sql.render_int(ref)} AS {c}")
        else:
            cols.append(f"{sql.render_text(ref)} AS {c}")
    return ",\n  ".join(cols)


RENDER_CELLS_SQL = f"""
SELECT
  {_render_sql()}
FROM lead_report lr
"""

_MANAGED = ", ".join(MANAGED_COLUMNS)


def _upsert_ctes(scope_all: bool) -> str:
    scope = "TRUE" if scope_all else sql.in_signup_window("signup_date")
    return f"""
rendered AS (SELECT {_render_sql()} FROM lead_report lr),
scope AS (SELECT * FROM report WHERE {scope}),
addressed AS (SELECT s.sheet_row, s.result_id FROM scope s JOIN rendered r ON s.result_id = r.result_id),
newkeys AS (
  SELECT r.* FROM rendered r
  WHERE NOT EXISTS (SELECT 1 FROM scope s WHERE s.result_id = r.result_id)
),
top AS (SELECT coalesce(max(sheet_row), 1) AS m FROM report),
updated AS (
  SELECT rep.sheet_row,
         {", ".join(f"CASE WHEN a.sheet_row IS NOT NULL THEN r.{c} ELSE rep.{c} END AS {c}" for c in MANAGED_COLUMNS)},
         rep.note
  FROM report rep
  LEFT JOIN addressed a ON rep.sheet_row = a.sheet_row
  LEFT JOIN rendered r ON a.result_id = r.result_id
),
appended AS (
  SELECT top.m + row_number() OVER (ORDER BY n.result_id) AS sheet_row, {", ".join("n." + c for c in MANAGED_COLUMNS)},
         '' AS note
  FROM newkeys n, top
)"""


def _upsert_sql(scope_all: bool) -> str:
    return f"""
WITH {_upsert_ctes(scope_all)}
SELECT * FROM updated
UNION ALL
SELECT * FROM appended
"""


REPORT_UPSERT_SQL = _upsert_sql(scope_all=False)
REPORT_UPSERT_ALL_SCOPE_SQL = _upsert_sql(scope_all=True)

JOIN_ROW_ADDRESS_SQL = f"WITH {_upsert_ctes(False)} SELECT sheet_row, result_id FROM addressed"
# One target, the report: skipped when the lead report is empty, else the counts.
SYNC_REPORTS_SQL = f"""
WITH {_upsert_ctes(False)}
SELECT 'report' AS target,
       (SELECT COUNT(*) FROM lead_report) = 0 AS skipped,
       CASE WHEN (SELECT COUNT(*) FROM lead_report) = 0 THEN 0 ELSE (SELECT COUNT(*) FROM addressed WHERE sheet_row >= 2) END
         AS updated_rows,
       CASE WHEN (SELECT COUNT(*) FROM lead_report) = 0 THEN 0 ELSE (SELECT COUNT(*) FROM newkeys) END AS appended_rows
"""
SEMI_EXISTING_SQL = f"WITH {_upsert_ctes(False)} SELECT DISTINCT result_id FROM addressed"
ANTI_NEW_SQL = f"WITH {_upsert_ctes(False)} SELECT result_id FROM newkeys"
SINK_UPDATE_ROWS_SQL = f"WITH {_upsert_ctes(False)} SELECT * FROM updated"
SINK_APPEND_ROWS_SQL = f"""
WITH {_upsert_ctes(False)}
SELECT sheet_row, {_MANAGED}, note FROM report
UNION ALL
SELECT * FROM appended
"""
ALIGN_TO_HEADER_SQL = f"WITH {_upsert_ctes(False)} SELECT {_MANAGED}, '' AS note FROM newkeys"
CELL_CHANGES_SQL = f"""
WITH {_upsert_ctes(False)},
cells AS (
  SELECT a.sheet_row, [{", ".join("r." + c for c in MANAGED_COLUMNS)}] AS vals
  FROM addressed a JOIN rendered r ON a.result_id = r.result_id
)
SELECT sheet_row, CAST(i AS INTEGER) AS col_index, vals[i] AS cell_value
FROM cells, range(1, {len(MANAGED_COLUMNS) + 1}) t(i)
"""
SORT_UPDATES_SQL = f"""
WITH {_upsert_ctes(False)}
SELECT row_number() OVER (ORDER BY result_id, sheet_row) AS write_order, result_id, sheet_row FROM addressed
"""
FILTER_VALID_ADDRESS_SQL = f"""
WITH {_upsert_ctes(False)}
SELECT sheet_row, result_id FROM addressed WHERE sheet_row >= 2
"""
DISTINCT_REPORT_KEYS_SQL = f"""
SELECT DISTINCT result_id FROM report WHERE {sql.in_signup_window("signup_date")}
"""
FILTER_REPORT_WINDOW_SQL = f"""
SELECT * REPLACE (strftime({sql.strict_date("signup_date")}, '%d-%m-%Y') AS signup_date)
FROM report WHERE {sql.in_signup_window("signup_date")}
"""
_DIFF_COLUMNS = [c for c in REPORT_COLUMNS if c != "sheet_row"]
REPORT_RUN_DIFF_SQL = f"""
WITH {_upsert_ctes(False)},
after AS (SELECT * FROM updated UNION ALL SELECT * FROM appended),
before_cells AS (
  UNPIVOT (SELECT * FROM report) ON {", ".join(_DIFF_COLUMNS)} INTO NAME column_name VALUE old_value
),
after_cells AS (
  UNPIVOT (SELECT * FROM after) ON {", ".join(_DIFF_COLUMNS)} INTO NAME column_name VALUE new_value
),
cols AS (SELECT unnest([{", ".join(repr(c) for c in _DIFF_COLUMNS)}]) AS column_name),
before_full AS (
  SELECT r.sheet_row, c.column_name, b.old_value
  FROM report r CROSS JOIN cols c
  LEFT JOIN before_cells b ON b.sheet_row = r.sheet_row AND b.column_name = c.column_name
),
after_full AS (
  SELECT r.sheet_row, c.column_name, a.new_value
  FROM after r CROSS JOIN cols c
  LEFT JOIN after_cells a ON a.sheet_row = r.sheet_row AND a.column_name = c.column_name
)
SELECT af.sheet_row, af.column_name, bf.old_value, af.new_value
FROM after_full af
LEFT JOIN (SELECT DISTINCT sheet_row FROM report) present ON present.sheet_row = af.sheet_row
LEFT JOIN before_full bf ON bf.sheet_row = af.sheet_row AND bf.column_name = af.column_name
WHERE present.sheet_row IS NULL OR bf.old_value IS DISTINCT FROM af.new_value
"""
