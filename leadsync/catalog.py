"""Named jobs over a folder of tables: one function per job, ``(spark, tables_dir)``.

Each function reads the tables it needs from ``tables_dir`` (one parquet file
or folder per table) with the declared schemas and the default
``ReportRules`` (run time 2025-06-30 12:00, 28-day window, campaign 18,
client 11), and returns a DataFrame. Jobs that publish a report snapshot or a
quarantine table write it under the session's shared work folder and return
what they wrote, read back.

``*_SQL`` constants restate what a job returns as DuckDB SQL over the same
tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsync.config import ReportRules
from leadsync.functions.amounts import cents, donation_amount as donation_amount_expr
from leadsync.functions.dates import calendar_columns, iso_quarter as iso_quarter_expr, lenient_date, strict_date, strict_minute
from leadsync.functions.render import rendered_columns
from leadsync.functions.rules import attrition_flag as attrition_expr
from leadsync.functions.rules import escalate_status as escalate_expr
from leadsync.functions.rules import order_status_label as order_status_label_expr
from leadsync.functions.rules import override_caption as override_caption_expr
from leadsync.functions.rules import reached_flag as reached_expr
from leadsync.functions.rules import reason_split as reason_split_expr
from leadsync.functions.text import agent_full_name as agent_full_name_expr
from leadsync.functions.text import recording_url as recording_url_expr
from leadsync.functions.text import trim_spaces, trim_white_space
from leadsync.operators import aggregates as agg
from leadsync.operators import filters as flt
from leadsync.operators import joins as jn
from leadsync.operators.addressing import number_rows
from leadsync.operators.sizing import written
from leadsync.plans import export_grid as grid
from leadsync.plans import extract as ext
from leadsync.plans import quality as qa
from leadsync.plans import report as rep
from leadsync.plans import summaries as summ
from leadsync.plans import sync as syn
from leadsync.plans import upsert as ups
from leadsync.plans import sql_text as sql
from leadsync.plans.merge_copies import merge_copies
from leadsync.schemas import BACKOFFICE_TABLES, DIALER_TABLES, MANAGED_COLUMNS, REPORT
from leadsync.session import fresh_dir, run_dir
from leadsync.sources.report_store import ReportStore
from leadsync.sources.tables import ParquetTables

RULES = ReportRules()
LOG = logging.getLogger(__name__)
REPORT_COLUMNS = [f.name for f in REPORT.fields]


def tables_at(spark: SparkSession, tables_dir: str) -> ParquetTables:
    return ParquetTables(spark, tables_dir)


def _write_table(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _set_aside(spark: SparkSession, df: DataFrame, what: str, purpose: str) -> None:
    """Writes rows that aren't the job's result to a table of their own, and logs their number and folder."""
    folder = fresh_dir(spark, purpose)
    df.write.parquet(folder)
    LOG.info("%d %s: %s", spark.read.schema(df.schema).parquet(folder).count(), what, folder)


def _store(spark: SparkSession, tables: ParquetTables, purpose: str) -> ReportStore:
    return ReportStore(spark, fresh_dir(spark, purpose), seed=tables.path("report"))


# ---------------------------------------------------------------- sources


def scan_dialer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads as stored, after checking all five dialer tables against their schemas."""
    t = tables_at(spark, tables_dir)
    frames = {name: t[name] for name in DIALER_TABLES}
    return frames["leads"]


def scan_backoffice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders as stored, after checking all five back-office tables against their schemas."""
    t = tables_at(spark, tables_dir)
    frames = {name: t[name] for name in BACKOFFICE_TABLES}
    return frames["bo_orders"]


def scan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest published report as text cells with addresses; a NULL cell reads as ''."""
    report = _store(spark, tables_at(spark, tables_dir), "scan_report").read()
    return report.select("sheet_row", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in REPORT_COLUMNS[1:]])


def report_row_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free sheet addresses from 2 in stored (ascending sheet_row) order."""
    report = tables_at(spark, tables_dir)["report"].select("sheet_row")
    return number_rows(report, ["sheet_row"], 2, "address").select("sheet_row", "address")


# ---------------------------------------------------------------- filters


def filter_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_at(spark, tables_dir)
    return flt.filter_tenant(t["bo_orders"], t["bo_projects"], t["bo_charities"], RULES)


def filter_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flt.filter_required(tables_at(spark, tables_dir)["leads"]).select("lead_pk", "result_id")


def filter_imported(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flt.filter_imported(tables_at(spark, tables_dir)["leads"], RULES).select("lead_pk", "imported_at")


def filter_order_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = tables_at(spark, tables_dir)["bo_orders"]
    return flt.filter_order_window(orders, RULES).select("id", "external_id", "ordered_at")


def filter_signup_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = tables_at(spark, tables_dir)["leads"]
    return flt.filter_signup_window(leads, RULES).select("lead_pk", "signup_date")


def filter_report_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flt.filter_report_window(tables_at(spark, tables_dir)["report"], RULES)


FILTER_TENANT_SQL = f"""
SELECT o.* FROM bo_orders o
WHERE o.client_project_id IN (SELECT id FROM bo_projects WHERE client_id = {sql.CLIENT})
  AND EXISTS (SELECT 1 FROM bo_charities WHERE id = {sql.CLIENT})
"""
FILTER_REQUIRED_SQL = "SELECT lead_pk, result_id FROM leads WHERE result_id IS NOT NULL AND required_marker IS NOT NULL"
FILTER_IMPORTED_SQL = f"SELECT lead_pk, imported_at FROM leads WHERE CAST(imported_at AS DATE) <= CAST({sql.AS_OF} AS DATE)"
FILTER_ORDER_WINDOW_SQL = f"""
SELECT id, external_id, ordered_at FROM bo_orders
WHERE CAST(ordered_at AS DATE) >= CAST({sql.AS_OF} AS DATE) - INTERVAL {sql.DAYS_BACK} DAY
"""
FILTER_SIGNUP_WINDOW_SQL = f"""
SELECT lead_pk, {sql.strict_date('signup_date_raw')} AS signup_date FROM leads
WHERE {sql.in_signup_window('signup_date_raw')}
"""
SCAN_REPORT_SQL = "SELECT sheet_row, " + ", ".join(f"coalesce({c}, '') AS {c}" for c in REPORT_COLUMNS[1:]) + " FROM report"
REPORT_ROW_ADDRESS_SQL = "SELECT sheet_row, 1 + row_number() OVER (ORDER BY sheet_row) AS address FROM report"

# ---------------------------------------------------------------- rules and columns


def order_status_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = tables_at(spark, tables_dir)["bo_orders"]
    return orders.select("id", order_status_label_expr(F.col("order_status_id"), RULES).alias("order_status"))


def donation_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = tables_at(spark, tables_dir)["leads"]
    return leads.select(
        "lead_pk", donation_amount_expr(F.col("amount_override_raw"), F.col("amount_raw")).alias("donation_amount")
    )


def amount_to_cents(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = tables_at(spark, tables_dir)["leads"]
    return leads.select(
        "lead_pk", cents(F.col("amount_override_raw")).alias("override_cents"), cents(F.col("amount_raw")).alias("base_cents")
    )


def reason_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = tables_at(spark, tables_dir)["leads"]
    remark, reason = reason_split_expr(F.col("last_result_code"), F.col("remark"), RULES)
    return leads.select("lead_pk", remark.alias("remark"), reason.alias("attrition_reason"))


def reached_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = tables_at(spark, tables_dir)["leads"]
    return leads.select("lead_pk", reached_expr(F.col("last_result_code"), F.col("sys_status"), RULES).alias("reached"))


def attrition_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = tables_at(spark, tables_dir)["leads"]
    flag = attrition_expr(
        F.col("last_result_code"), F.col("sys_status"), F.col("amount_override_raw"), F.col("amount_raw"), RULES
    )
    return leads.select("lead_pk", flag.alias("attrition"))


def _coded_leads_with_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_at(spark, tables_dir)
    coded = jn.join_result_code(t["leads"].select("lead_pk", "last_result_code"), t["result_codes"], RULES)
    counted = jn.join_call_counts(coded, t["call_attempts"], prune=False)
    return counted.select(
        "lead_pk",
        trim_spaces(F.col("export_code")).alias("status"),
        trim_spaces(F.col("caption")).alias("caption"),
        F.coalesce(F.col("repeat_calls"), F.lit(1)).cast("long").alias("calls"),
    )


def escalate_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _coded_leads_with_calls(spark, tables_dir)
    return rows.select("lead_pk", escalate_expr(F.col("status"), F.col("calls"), RULES).alias("status"), "calls")


def override_caption(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _coded_leads_with_calls(spark, tables_dir)
    status = escalate_expr(F.col("status"), F.col("calls"), RULES)
    return rows.select(
        "lead_pk", status.alias("status"), override_caption_expr(status, F.col("caption"), RULES).alias("status_caption")
    )


def agent_full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    agents = tables_at(spark, tables_dir)["agents"]
    return agents.select(
        "agent_pk", agent_full_name_expr(F.col("first_name"), F.col("infix"), F.col("last_name")).alias("agent_name")
    )


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    branches = tables_at(spark, tables_dir)["bo_branches"]
    return branches.select("id", trim_white_space(F.col("name")).alias("branch"))


def recording_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = tables_at(spark, tables_dir)["recordings"]
    return recs.select(
        "attempt_pk", "project_pk", "file_name", recording_url_expr(F.col("file_name"), RULES.recording_base_url).alias("recording_url")
    )


def parse_dates_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = tables_at(spark, tables_dir)["report"]
    return report.select(
        "sheet_row",
        strict_date(F.col("signup_date")).alias("signup_date"),
        strict_minute(F.col("last_called_at")).alias("last_called_at"),
    )


def parse_dates_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = tables_at(spark, tables_dir)["report"]
    return report.select("sheet_row", lenient_date(F.col("signup_date")).alias("signup_date"))


def iso_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = tables_at(spark, tables_dir)["leads"]
    cal = calendar_columns(strict_date(F.col("signup_date_raw")))
    return leads.select("lead_pk", *[cal[c].alias(c) for c in ("iso_week", "signup_month", "iso_year")])


def iso_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = tables_at(spark, tables_dir)["leads"]
    return leads.select("lead_pk", iso_quarter_expr(strict_date(F.col("signup_date_raw"))).alias("iso_quarter"))


def render_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    lr = rep.lead_report(tables_at(spark, tables_dir), RULES)
    return lr.select(*rendered_columns(lr, list(MANAGED_COLUMNS)))


ORDER_STATUS_LABEL_SQL = f"SELECT id, {sql.status_label('order_status_id')} AS order_status FROM bo_orders"
DONATION_AMOUNT_SQL = f"""
SELECT lead_pk, CASE WHEN amount_override_raw IS NOT NULL THEN {sql.cents('amount_override_raw')}
                     ELSE {sql.whole_number('amount_raw')} END AS donation_amount
FROM leads
"""
AMOUNT_TO_CENTS_SQL = f"SELECT lead_pk, {sql.cents('amount_override_raw')} AS override_cents, {sql.cents('amount_raw')} AS base_cents FROM leads"
REASON_SPLIT_SQL = f"""
SELECT lead_pk,
  CASE WHEN rtrim(last_result_code) IN ({sql.REASON}) THEN NULL ELSE remark END AS remark,
  CASE WHEN rtrim(last_result_code) IN ({sql.REASON}) THEN remark END AS attrition_reason
FROM leads
"""
REACHED_FLAG_SQL = f"""
SELECT lead_pk, CASE WHEN rtrim(last_result_code) IN ({sql.REACHED}) THEN 'Ja'
                     WHEN sys_status = 1 THEN 'Loopt nog' ELSE 'Nee' END AS reached
FROM leads
"""
ATTRITION_FLAG_SQL = f"""
SELECT lead_pk,
  CASE WHEN sys_status IS NOT NULL AND sys_status <> 1 AND (
            rtrim(last_result_code) IN ({sql.LOST})
            OR (rtrim(last_result_code) = '200' AND (
                 (amount_override_raw IS NOT NULL AND coalesce({sql.cents('amount_override_raw')} < 500, FALSE))
                 OR (amount_raw IS NOT NULL AND coalesce({sql.cents('amount_raw')} < 500, FALSE)))))
       THEN 'Ja'
       WHEN sys_status = 1 THEN 'Loopt nog' ELSE 'Nee' END AS attrition
FROM leads
"""
_CODED_CALLS_SQL = f"""
WITH rc AS (SELECT * FROM result_codes WHERE campaign_pk = {sql.CAMPAIGN}),
cnt AS (SELECT lead_pk, COUNT(*) AS n FROM call_attempts GROUP BY lead_pk),
x AS (
  SELECT l.lead_pk, trim(rc.export_code) AS status, trim(rc.caption) AS caption,
         CAST(CASE WHEN cnt.n > 1 THEN cnt.n ELSE 1 END AS BIGINT) AS calls
  FROM leads l JOIN rc ON rtrim(l.last_result_code) = rtrim(rc.result_code)
  LEFT JOIN cnt ON cnt.lead_pk = l.lead_pk
),
e AS (SELECT lead_pk, CASE WHEN status IN ('GG', 'IG') AND calls >= 6 THEN '999' ELSE status END AS status, caption, calls FROM x)
"""
ESCALATE_STATUS_SQL = _CODED_CALLS_SQL + "SELECT lead_pk, status, calls FROM e"
OVERRIDE_CAPTION_SQL = _CODED_CALLS_SQL + f"SELECT lead_pk, status, {sql.caption('status', 'caption')} AS status_caption FROM e"
AGENT_FULL_NAME_SQL = f"SELECT agent_pk, {sql.agent_name('first_name', 'infix', 'last_name')} AS agent_name FROM agents"
TRIM_TEXT_SQL = f"SELECT id, {sql.unicode_trim('name')} AS branch FROM bo_branches"
RECORDING_URL_SQL = f"SELECT attempt_pk, project_pk, file_name, {sql.recording_url('file_name')} AS recording_url FROM recordings"
_STRICT_MINUTE = "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{2}"
PARSE_DATES_STRICT_SQL = f"""
SELECT sheet_row, {sql.strict_date('signup_date')} AS signup_date,
  CASE WHEN regexp_full_match(last_called_at, '{_STRICT_MINUTE}')
       THEN try_strptime(last_called_at, '%d-%m-%Y %H:%M') END AS last_called_at
FROM report
"""
PARSE_DATES_MIXED_SQL = r"""
WITH t AS (
  SELECT sheet_row, regexp_replace(signup_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS s
  FROM report
),
p AS (
  SELECT sheet_row,
    CASE
      WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN CAST(try_strptime(split_part(s, ' ', 1), '%d-%m-%Y') AS DATE)
      WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN CAST(try_strptime(split_part(s, ' ', 1), '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(s, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN CAST(try_strptime(split_part(s, ' ', 1), '%d.%m.%Y') AS DATE)
      WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
        THEN CAST(try_strptime(split_part(s, ' ', 1), '%Y-%m-%d') AS DATE)
    END AS signup_date
  FROM t
)
SELECT sheet_row, signup_date FROM p
"""
ISO_CALENDAR_SQL = f"""
WITH d AS (SELECT lead_pk, {sql.strict_date('signup_date_raw')} AS d FROM leads)
SELECT lead_pk, CAST(week(d) AS INTEGER) AS iso_week, CAST(month(d) AS INTEGER) AS signup_month,
       CAST(isoyear(d) AS INTEGER) AS iso_year
FROM d
"""
ISO_QUARTER_SQL = f"""
WITH d AS (SELECT lead_pk, {sql.strict_date('signup_date_raw')} AS d FROM leads)
SELECT lead_pk, CAST({sql.iso_quarter('d')} AS INTEGER) AS iso_quarter FROM d
"""

# ---------------------------------------------------------------- joins and aggregates


def order_branch_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.branch_lookup(tables_at(spark, tables_dir), RULES)


def order_status_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.status_lookup(tables_at(spark, tables_dir), RULES)


def join_last_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_at(spark, tables_dir)
    joined = jn.join_last_attempt(t["leads"].select("lead_pk", "last_attempt_pk"), t["call_attempts"], prune=False)
    return joined.select("lead_pk", "attempt_pk", "agent_pk", "project_pk", "finished_at")


def join_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_at(spark, tables_dir)
    joined = jn.join_last_attempt(t["leads"].select("lead_pk", "last_attempt_pk"), t["call_attempts"], prune=False)
    return jn.join_agent(joined, t["agents"]).select("lead_pk", "agent_pk", "agent_name")


def join_result_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_at(spark, tables_dir)
    joined = jn.join_result_code(t["leads"].select("lead_pk", "last_result_code"), t["result_codes"], RULES)
    return joined.select(
        "lead_pk",
        "result_code",
        trim_spaces(F.col("export_code")).alias("status"),
        trim_spaces(F.col("caption")).alias("status_caption"),
    )


def join_call_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_at(spark, tables_dir)
    return jn.join_call_counts(t["leads"].select("lead_pk"), t["call_attempts"], prune=False)


def join_latest_recording(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_at(spark, tables_dir)
    rows = jn.join_last_attempt(t["leads"].select("lead_pk", "last_attempt_pk"), t["call_attempts"], prune=False)
    joined = jn.join_latest_recording(rows, t["recordings"], prune=False)
    return joined.select("lead_pk", "attempt_pk", "ended_at", "file_name")


def enrich_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_at(spark, tables_dir)
    joined = jn.enrich_by_key(t["leads"].select("lead_pk", "result_id"), rep.status_lookup(t, RULES), "order_status")
    return joined.select("lead_pk", "result_id", "order_status")


def enrich_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables_at(spark, tables_dir)
    joined = jn.enrich_by_key(t["leads"].select("lead_pk", "result_id"), rep.branch_lookup(t, RULES), "branch")
    return joined.select("lead_pk", "result_id", "branch")


def count_repeat_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.count_repeat_calls(tables_at(spark, tables_dir)["call_attempts"])


def max_recording_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.max_recording_time(tables_at(spark, tables_dir)["recordings"])


_RECENT_CLIENT_ORDERS_SQL = f"""
WITH proj AS (SELECT p.id FROM bo_projects p JOIN bo_charities c ON c.id = p.client_id WHERE p.client_id = {sql.CLIENT}),
recent AS (
  SELECT o.* FROM bo_orders o JOIN proj ON o.client_project_id = proj.id
  WHERE CAST(o.ordered_at AS DATE) >= CAST({sql.AS_OF} AS DATE) - INTERVAL {sql.DAYS_BACK} DAY
)
"""
ORDER_BRANCH_LOOKUP_SQL = _RECENT_CLIENT_ORDERS_SQL + """
SELECT r.id, r.external_id, b.name AS branch FROM recent r JOIN bo_branches b ON r.branch_id = b.id
"""
ORDER_STATUS_LOOKUP_SQL = _RECENT_CLIENT_ORDERS_SQL + f"""
SELECT r.id, r.external_id, {sql.status_label('r.order_status_id')} AS order_status
FROM recent r WHERE r.order_status_id IN (SELECT id FROM bo_order_statuses)
"""
JOIN_LAST_ATTEMPT_SQL = """
SELECT l.lead_pk, ca.attempt_pk, ca.agent_pk, ca.project_pk, ca.finished_at
FROM leads l LEFT JOIN call_attempts ca ON ca.attempt_pk = l.last_attempt_pk
"""
JOIN_AGENT_SQL = f"""
SELECT l.lead_pk, ca.agent_pk, {sql.agent_name('a.first_name', 'a.infix', 'a.last_name')} AS agent_name
FROM leads l LEFT JOIN call_attempts ca ON ca.attempt_pk = l.last_attempt_pk
LEFT JOIN agents a ON a.agent_pk = ca.agent_pk
"""
JOIN_RESULT_CODE_SQL = f"""
SELECT l.lead_pk, rc.result_code, trim(rc.export_code) AS status, trim(rc.caption) AS status_caption
FROM leads l JOIN result_codes rc ON rc.campaign_pk = {sql.CAMPAIGN} AND rtrim(l.last_result_code) = rtrim(rc.result_code)
"""
JOIN_CALL_COUNTS_SQL = """
WITH cnt AS (SELECT lead_pk, COUNT(*) AS n FROM call_attempts GROUP BY lead_pk HAVING COUNT(*) > 1)
SELECT l.lead_pk, cnt.n AS repeat_calls FROM leads l LEFT JOIN cnt ON cnt.lead_pk = l.lead_pk
"""
JOIN_LATEST_RECORDING_SQL = """
WITH mx AS (SELECT attempt_pk, project_pk, MAX(ended_at) AS m FROM recordings GROUP BY attempt_pk, project_pk)
SELECT l.lead_pk, ca.attempt_pk, r.ended_at, r.file_name
FROM leads l LEFT JOIN call_attempts ca ON ca.attempt_pk = l.last_attempt_pk
LEFT JOIN mx ON mx.attempt_pk = ca.attempt_pk AND mx.project_pk = ca.project_pk
LEFT JOIN recordings r ON r.attempt_pk = mx.attempt_pk AND r.project_pk = mx.project_pk AND r.ended_at = mx.m
"""
ENRICH_ORDER_STATUS_SQL = ORDER_STATUS_LOOKUP_SQL.replace(
    "SELECT r.id, r.external_id,", ", st AS (SELECT r.id, r.external_id,", 1
) + """)
SELECT l.lead_pk, l.result_id, st.order_status FROM leads l LEFT JOIN st ON st.external_id = l.result_id
WHERE l.result_id IS NOT NULL
"""
ENRICH_BRANCH_SQL = ORDER_BRANCH_LOOKUP_SQL.replace(
    "SELECT r.id, r.external_id,", ", br AS (SELECT r.id, r.external_id,", 1
) + """)
SELECT l.lead_pk, l.result_id, br.branch FROM leads l LEFT JOIN br ON br.external_id = l.result_id
WHERE l.result_id IS NOT NULL
"""
COUNT_REPEAT_CALLS_SQL = "SELECT lead_pk, COUNT(*) AS n FROM call_attempts GROUP BY lead_pk HAVING COUNT(*) > 1"
MAX_RECORDING_TIME_SQL = "SELECT attempt_pk, project_pk, MAX(ended_at) AS max_ended_at FROM recordings GROUP BY attempt_pk, project_pk"

# ---------------------------------------------------------------- report jobs


def lead_status_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ext.lead_status_calls(tables_at(spark, tables_dir), RULES)


def lead_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ext.lead_extract(tables_at(spark, tables_dir), RULES)


def lead_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.lead_report(tables_at(spark, tables_dir), RULES)


def _report_and_leads(spark: SparkSession, tables_dir: str):
    t = tables_at(spark, tables_dir)
    return t, t["report"], rep.lead_report(t, RULES)


def distinct_report_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ups.distinct_scope_keys(tables_at(spark, tables_dir)["report"], RULES)


def semi_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report, lr = _report_and_leads(spark, tables_dir)
    return ups.semi_existing(report, lr, RULES)


def anti_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report, lr = _report_and_leads(spark, tables_dir)
    return ups.anti_new(report, lr, RULES)


def join_row_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report, lr = _report_and_leads(spark, tables_dir)
    return ups.join_row_address(report, lr, RULES)


def filter_valid_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update rows with a usable address; the others are written aside, and their count and folder logged."""
    _, report, lr = _report_and_leads(spark, tables_dir)
    ok, rejected = flt.filter_valid_address(ups.join_row_address(report, lr, RULES))
    _set_aside(spark, rejected.select("sheet_row", "result_id"), "update rows without a usable address", "address_rejects")
    return ok.select("sheet_row", "result_id")


def sort_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report, lr = _report_and_leads(spark, tables_dir)
    return ups.sort_updates(ups.join_row_address(report, lr, RULES))


def cell_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report, lr = _report_and_leads(spark, tables_dir)
    addressed = ups.join_row_address(report, lr, RULES)
    return ups.cell_changes(addressed, ups.render_report(lr))


def align_to_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report, lr = _report_and_leads(spark, tables_dir)
    new = ups.render_report(lr).join(ups.anti_new(report, lr, RULES), "result_id", "left_semi")
    return ups.align_to_header(new, report.columns)


def sink_update_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The update half of the upsert alone, published as a new snapshot."""
    t, report, lr = _report_and_leads(spark, tables_dir)
    store = _store(spark, t, "sink_update_rows")
    addressed, _ = flt.filter_valid_address(ups.join_row_address(report, lr, RULES))
    snapshot = ups.apply_updates(report, addressed, ups.render_report(lr))
    return store.read(store.publish(snapshot, "update").path)


def sink_append_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The append half of the upsert alone; nothing is written when nothing is new."""
    t, report, lr = _report_and_leads(spark, tables_dir)
    store = _store(spark, t, "sink_append_rows")
    new = ups.render_report(lr).join(ups.anti_new(report, lr, RULES), "result_id", "left_semi")
    if new.isEmpty():
        return store.read()
    snapshot = ups.append_rows(report, ups.align_to_header(new, report.columns))
    return store.read(store.publish(snapshot, "append").path)


def report_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the lead report into the report and return the published snapshot."""
    t = tables_at(spark, tables_dir)
    store = _store(spark, t, "report_upsert")
    syn.run_upsert(store, t, RULES)
    return store.read()


def report_upsert_all_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As report_upsert, but lead keys match report rows of any date."""
    t = tables_at(spark, tables_dir)
    store = _store(spark, t, "report_upsert_all_scope")
    syn.run_upsert(store, t, RULES.with_(match_scope="all"))
    return store.read()


def report_run_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell the upsert changed or added: (sheet_row, column_name, old_value, new_value)."""
    t = tables_at(spark, tables_dir)
    before = t["report"]
    store = _store(spark, t, "report_run_diff")
    syn.run_upsert(store, t, RULES)
    after = store.read()
    return ups.run_diff(before, after)


def sync_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One target, the report, with the default parameters; one row of counts."""
    t = tables_at(spark, tables_dir)
    target = syn.Target("report", _store(spark, t, "sync_reports"), RULES)
    return syn.sync_reports(spark, t, [target])


def _replayed_june(spark: SparkSession, tables_dir: str, job: str) -> ReportStore:
    """The report after the daily syncs of June 2025; goes on from the days that ``job`` already published."""
    t = tables_at(spark, tables_dir)
    store = ReportStore(spark, run_dir(spark, job, tables_dir), seed=t.path("report"))
    syn.replay_days(store, t, dt.date(2025, 6, 1), dt.date(2025, 6, 30), RULES)
    return store


def report_backfill_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the daily sync for every day of June 2025; the final snapshot."""
    return _replayed_june(spark, tables_dir, "report_backfill_replay").read()


def report_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshots that the replay of June 2025 published, with their counts of updated, appended and all rows."""
    return _replayed_june(spark, tables_dir, "report_snapshot_history").published_runs()


def report_targets_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three charities' reports, each synced with its own campaign and client; their published snapshots.

    The first starts from the stored report, the others from a header only.
    What happened to each target is written aside and logged.
    """
    t = tables_at(spark, tables_dir)
    root = fresh_dir(spark, "report_targets_sync")
    targets = [
        syn.Target("charity_11", ReportStore(spark, f"{root}/charity_11", seed=t.path("report")), RULES),
        syn.Target("charity_13", ReportStore(spark, f"{root}/charity_13"), RULES.with_(campaign=20, client=13)),
        syn.Target("charity_12", ReportStore(spark, f"{root}/charity_12"), RULES.with_(campaign=19, client=12)),
    ]
    _set_aside(spark, syn.sync_reports(spark, t, targets), "targets synced", "report_targets_counts")
    published = [target.store.read().select(F.lit(target.name).alias("target"), "*") for target in targets if target.store.latest()]
    nothing = ReportStore(spark, f"{root}/none").read().select(F.lit("").alias("target"), "*")
    return reduce(DataFrame.unionByName, published, nothing)


def report_merge_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with the rows of each lead merged into one, published as a new snapshot.

    The removed rows are written aside with the row that each went into.
    """
    store = _store(spark, tables_at(spark, tables_dir), "report_merge_copies")
    total_rows, max_row = store.size()
    merged = merge_copies(store.read())
    _set_aside(spark, merged.removed, "report rows merged into another", "report_merged_rows")
    store.publish(merged.snapshot, "merge copies", max_row=max_row, total_rows=total_rows - merged.removed_rows)
    return store.read()


def report_export_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report rows read back from the export files, each with the number of cells that differ from the report.

    Lines that can't be read and report rows that no line was saved from are written aside.
    """
    t = tables_at(spark, tables_dir)
    placed = written(grid.placed_lines(t["report_export"]), "report_export_lines")
    cells = written(grid.compared_with_report(grid.report_cells(placed), t["report"]), "report_export_grid")
    _set_aside(spark, grid.left_out_lines(placed), "export lines that can't be read", "report_export_left_out")
    _set_aside(spark, grid.uncovered_rows(cells, t["report"]), "report rows missing from the export", "report_export_uncovered")
    return cells


def unique_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headers of every export file, with repeated ones made unique."""
    return grid.header_names(tables_at(spark, tables_dir)["report_export"])


def report_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signup month and column, how many report rows no longer show what the sources say."""
    t = tables_at(spark, tables_dir)
    return qa.report_staleness(t["report"], rep.lead_report(t, RULES.with_(days_back=400)))


def first_call_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signup week, the number of leads by days from signup to first call."""
    t = tables_at(spark, tables_dir)
    return summ.first_call_delay(t["leads"], t["call_attempts"])


JOIN_ROW_ADDRESS_SQL = ups.JOIN_ROW_ADDRESS_SQL
SEMI_EXISTING_SQL = ups.SEMI_EXISTING_SQL
ANTI_NEW_SQL = ups.ANTI_NEW_SQL

# ---------------------------------------------------------------- quality and summaries


def lead_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table of dropped leads with the first failing check."""
    return _write_table(spark, qa.lead_rejects(tables_at(spark, tables_dir), RULES), "lead_rejects")


def report_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table of report rows with their problems."""
    return _write_table(spark, qa.report_validation(tables_at(spark, tables_dir)["report"]), "report_validation")


def shared_result_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.shared_result_ids(tables_at(spark, tables_dir)["leads"])


def lead_order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qa.lead_order_reconciliation(tables_at(spark, tables_dir), RULES)


def weekly_recruitment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.weekly_recruitment_summary(rep.lead_report(tables_at(spark, tables_dir), RULES))


def branch_order_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.branch_order_status_summary(rep.lead_report(tables_at(spark, tables_dir), RULES))


def agent_call_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.agent_call_activity(tables_at(spark, tables_dir)["call_attempts"])


def lead_call_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.lead_call_history(tables_at(spark, tables_dir)["call_attempts"])


def approx_leads_per_recruiter_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.approx_leads_per_recruiter_week(tables_at(spark, tables_dir)["leads"])


def approx_calls_per_lead_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.approx_calls_per_lead_quantiles(tables_at(spark, tables_dir)["call_attempts"])


def approx_distinct_leads_per_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summ.approx_distinct_leads_per_agent(tables_at(spark, tables_dir)["call_attempts"])


# ---------------------------------------------------------------- streaming


def call_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per lead, counted as call attempts stream in."""
    from leadsync.streaming import jobs

    return jobs.call_counts(spark, tables_dir, run_dir(spark, "call_counts_stream", tables_dir))


def agent_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per agent per clock hour, counted as call attempts stream in."""
    from leadsync.streaming import jobs

    return jobs.agent_hourly(spark, tables_dir, run_dir(spark, "agent_hourly_stream", tables_dir))


def latest_recording_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest recordings per call and project, kept current as recordings stream in."""
    from leadsync.streaming import jobs

    return jobs.latest_recording(spark, tables_dir, run_dir(spark, "latest_recording_stream", tables_dir))


def report_sync_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report upserted after each streamed batch of leads, attempts and recordings."""
    from leadsync.streaming import jobs

    t = tables_at(spark, tables_dir)
    return jobs.report_sync(spark, tables_dir, run_dir(spark, "report_sync_stream", tables_dir), t.path("report"), RULES)


CALL_COUNTS_STREAM_SQL = "SELECT lead_pk, COUNT(*) AS calls FROM call_attempts GROUP BY lead_pk"
AGENT_HOURLY_STREAM_SQL = """
SELECT agent_pk, date_trunc('hour', finished_at) AS window_start, COUNT(DISTINCT attempt_pk) AS calls
FROM call_attempts WHERE finished_at IS NOT NULL GROUP BY 1, 2
"""
LATEST_RECORDING_STREAM_SQL = """
WITH mx AS (SELECT attempt_pk, project_pk, MAX(ended_at) AS m FROM recordings GROUP BY attempt_pk, project_pk)
SELECT r.attempt_pk, r.project_pk, r.ended_at, r.file_name
FROM recordings r JOIN mx ON r.attempt_pk = mx.attempt_pk AND r.project_pk = mx.project_pk AND r.ended_at = mx.m
"""


def report_initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First fill of a header-only report from a 400-day window of leads."""
    store = ReportStore(spark, fresh_dir(spark, "report_initial_load"))
    syn.run_upsert(store, tables_at(spark, tables_dir), RULES.with_(days_back=400), label="initial")
    return store.read()


def dangling_attempt_pointers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads whose last-attempt pointer names a missing attempt or another lead's attempt."""
    t = tables_at(spark, tables_dir)
    return qa.dangling_attempt_pointers(t["leads"], t["call_attempts"])


def recording_name_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings whose file name cannot give a working link."""
    return qa.recording_name_problems(tables_at(spark, tables_dir)["recordings"])


def agent_outcome_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent and ISO week of the last call: report leads by exported status, with attrition."""
    return summ.agent_outcome_mix(rep.lead_report(tables_at(spark, tables_dir), RULES))
