"""Declared schemas of the input tables and the report layout.

Sources are read with these schemas and checked against them: a missing column
or a column of another type is an error, never a silent NULL column.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEADS = _struct(
    ("lead_pk", L),
    ("result_id", S),
    ("recruiter", S),
    ("signup_date_raw", S),
    ("amount_raw", S),
    ("amount_override_raw", S),
    ("remark", S),
    ("required_marker", S),
    ("sys_status", I),
    ("last_attempt_pk", L),
    ("last_result_code", S),
    ("imported_at", TS),
)

CALL_ATTEMPTS = _struct(
    ("attempt_pk", L),
    ("lead_pk", L),
    ("agent_pk", L),
    ("project_pk", I),
    ("finished_at", TS),
)

AGENTS = _struct(
    ("agent_pk", L),
    ("first_name", S),
    ("infix", S),
    ("last_name", S),
)

RESULT_CODES = _struct(
    ("campaign_pk", I),
    ("result_code", S),
    ("export_code", S),
    ("caption", S),
)

RECORDINGS = _struct(
    ("attempt_pk", L),
    ("project_pk", I),
    ("ended_at", TS),
    ("file_name", S),
)

BO_ORDERS = _struct(
    ("id", L),
    ("external_id", S),
    ("branch_id", L),
    ("client_project_id", L),
    ("order_status_id", L),
    ("ordered_at", TS),
)

BO_BRANCHES = _struct(("id", L), ("name", S))
BO_PROJECTS = _struct(("id", L), ("client_id", L), ("name", S))
BO_CHARITIES = _struct(("id", L), ("name", S))
BO_ORDER_STATUSES = _struct(("id", L), ("name", S))

DIALER_TABLES = {
    "leads": LEADS,
    "call_attempts": CALL_ATTEMPTS,
    "agents": AGENTS,
    "result_codes": RESULT_CODES,
    "recordings": RECORDINGS,
}

BACKOFFICE_TABLES = {
    "bo_orders": BO_ORDERS,
    "bo_branches": BO_BRANCHES,
    "bo_projects": BO_PROJECTS,
    "bo_charities": BO_CHARITIES,
    "bo_order_statuses": BO_ORDER_STATUSES,
}

# The twenty report columns the jobs manage, in sheet order (column 1 first).
MANAGED_COLUMNS = (
    "result_id",
    "recruiter",
    "agent_name",
    "signup_date",
    "last_called_at",
    "branch",
    "status",
    "status_caption",
    "donation_amount",
    "call_count",
    "remark",
    "attrition_reason",
    "reached",
    "attrition",
    "recording_url",
    "order_status",
    "iso_week",
    "signup_month",
    "iso_year",
    "iso_quarter",
)

# Sheet headers of the managed columns, for exporting a grid people read.
REPORT_HEADERS = (
    ("result_id", "Result ID"),
    ("recruiter", "Werver"),
    ("agent_name", "FCC Agent"),
    ("signup_date", "Werfdatum"),
    ("last_called_at", "Laatst gebeld"),
    ("branch", "Vestiging"),
    ("status", "Status"),
    ("status_caption", "Status betekenis"),
    ("donation_amount", "Donatiebedrag"),
    ("call_count", "Aantal keer gebeld"),
    ("remark", "Bijzonderheid"),
    ("attrition_reason", "Afval/Omzetting reden"),
    ("reached", "Bereikt"),
    ("attrition", "Afval"),
    ("recording_url", "Voicelog"),
    ("order_status", "Status MF"),
    ("iso_week", "Week geworven"),
    ("signup_month", "Maand geworven"),
    ("iso_year", "ISO Jaar"),
    ("iso_quarter", "ISO Kwartaal"),
)

# The report as stored: row address, the managed text cells, then unmanaged
# columns kept by hand (here one, ``note``).
REPORT = T.StructType(
    [T.StructField("sheet_row", L, True)]
    + [T.StructField(c, S, True) for c in MANAGED_COLUMNS]
    + [T.StructField("note", S, True)]
)

# The report saved as CSV files: one row per CSV record, line 1 of a file is its header.
REPORT_EXPORT = _struct(("line_pk", L), ("file_no", L), ("line_no", L), ("sheet_row", L), ("line", S))

REPORT_TABLES = {"report": REPORT, "report_export": REPORT_EXPORT}

ALL_TABLES = {**DIALER_TABLES, **BACKOFFICE_TABLES, **REPORT_TABLES}

# Typed output of the lead report, before rendering to text.
LEAD_REPORT = _struct(
    ("result_id", S),
    ("recruiter", S),
    ("agent_name", S),
    ("signup_date", T.DateType()),
    ("last_called_at", TS),
    ("branch", S),
    ("status", S),
    ("status_caption", S),
    ("donation_amount", I),
    ("call_count", L),
    ("remark", S),
    ("attrition_reason", S),
    ("reached", S),
    ("attrition", S),
    ("recording_url", S),
    ("order_status", S),
    ("iso_week", I),
    ("signup_month", I),
    ("iso_year", I),
    ("iso_quarter", I),
)
