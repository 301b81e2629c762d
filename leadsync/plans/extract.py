"""Dialer extract: qualifying leads with their last call, agent, outcome and recording.

Plan shape (one lazy plan):

1. leads -> required fields, imported by the run day, signup in window,
   matched outcome code of the campaign (broadcast code table);
2. the window's leads and the attempts they point to are written once (both
   are small next to the call history); every later step reads those copies;
3. call attempts and recordings are reduced to the rows those leads reach
   before any shuffle; repeat-call counts cover the whole history of those
   leads (never date-filtered);
4. outer joins between small sides, then one grouping over the sixteen raw
   columns that define a report line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsync.config import ReportRules
from leadsync.functions.amounts import donation_amount
from leadsync.functions.rules import attrition_flag, reached_flag, reason_split
from leadsync.functions.text import agent_full_name, trim_spaces
from leadsync.operators.filters import qualify_leads
from leadsync.operators.joins import (
    join_agent,
    join_call_counts,
    join_last_attempt,
    join_latest_recording,
    ATTEMPT_COLUMNS,
    join_result_code,
    pointed_attempts,
)
from leadsync.operators.sizing import written
from leadsync.plans import sql_text as sql
from leadsync.sources.tables import Tables

LEAD_COLUMNS = (
    "lead_pk",
    "result_id",
    "recruiter",
    "signup_date_raw",
    "amount_raw",
    "amount_override_raw",
    "remark",
    "required_marker",
    "sys_status",
    "last_attempt_pk",
    "last_result_code",
)

# The raw columns whose equal values make one report line: distinct leads
# equal in all of them merge into one row and their call counts add up.
LINE_COLUMNS = (
    "result_id",
    "recruiter",
    "first_name",
    "infix",
    "last_name",
    "signup_date_raw",
    "finished_at",
    "amount_override_raw",
    "amount_raw",
    "export_code",
    "caption",
    "result_code",
    "required_marker",
    "remark",
    "sys_status",
    "file_name",
)

def window_leads(tables: Tables, rules: ReportRules) -> DataFrame:
    """Leads passing all extract filters, with the matched outcome code row."""
    leads = tables["leads"].select(*LEAD_COLUMNS, "imported_at")
    return join_result_code(qualify_leads(leads, rules), tables["result_codes"], rules).drop("imported_at")


def joined_lead_rows(tables: Tables, rules: ReportRules, leads: DataFrame | None = None) -> DataFrame:
    """Window leads joined to last attempt, agent, repeat-call count and newest recordings.

    ``leads``: the leads to join, when not the window's.

    Stored copies of an attempt are identical rows, and tied newest
    recordings with the same file name give identical report lines, so
    instead of one joined row per (copy, tied recording) pair each row
    carries ``weight`` = copies x ties. A lead whose attempt was stored many
    times and whose call has many tied recordings is one row per distinct
    file name, not their product.
    """
    leads = written(window_leads(tables, rules) if leads is None else leads, "window-leads")
    pointed = pointed_attempts(leads, tables["call_attempts"])
    attempts = written(pointed.groupBy(*ATTEMPT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")), "last-attempts")
    rows = join_last_attempt(leads, attempts, pointed=attempts)
    rows = join_agent(rows, tables["agents"])
    rows = join_call_counts(rows, tables["call_attempts"], keys=leads)
    rows = join_latest_recording(rows, tables["recordings"], calls=attempts, by_name=True)
    weight = F.coalesce(F.col("_copies"), F.lit(1)) * F.coalesce(F.col("_ties"), F.lit(1))
    return rows.withColumn("weight", weight).drop("_copies", "_ties")


def lead_extract(tables: Tables, rules: ReportRules = ReportRules()) -> DataFrame:
    """One row per report line of the window: the fourteen extract columns."""
    return extract_lines(joined_lead_rows(tables, rules), rules)


def extract_lines(rows: DataFrame, rules: ReportRules, by: tuple[str, ...] = ()) -> DataFrame:
    """Group joined lead rows into report lines and apply the extract's rules.

    ``by`` are extra grouping columns kept in front (e.g. the run day when
    several runs are computed at once).
    """
    calls = F.col("repeat_calls") * (F.col("weight") if "weight" in rows.columns else F.lit(1))
    lines = rows.groupBy(*by, *LINE_COLUMNS).agg(F.sum(calls).alias("_calls"))
    remark, reason = reason_split(F.col("result_code"), F.col("remark"), rules)
    return lines.select(
        *by,
        "result_id",
        "recruiter",
        agent_full_name(F.col("first_name"), F.col("infix"), F.col("last_name")).alias("agent_name"),
        "signup_date_raw",
        F.col("finished_at").alias("last_called_at"),
        trim_spaces(F.col("export_code")).alias("status"),
        trim_spaces(F.col("caption")).alias("status_caption"),
        donation_amount(F.col("amount_override_raw"), F.col("amount_raw")).alias("donation_amount"),
        F.coalesce(F.col("_calls"), F.lit(1)).cast("long").alias("call_count"),
        remark.alias("remark"),
        reason.alias("attrition_reason"),
        reached_flag(F.col("result_code"), F.col("sys_status"), rules).alias("reached"),
        attrition_flag(
            F.col("result_code"), F.col("sys_status"), F.col("amount_override_raw"), F.col("amount_raw"), rules
        ).alias("attrition"),
        trim_spaces(F.col("file_name")).alias("file_name"),
    )


def lead_status_calls(tables: Tables, rules: ReportRules = ReportRules()) -> DataFrame:
    """Minimum slice: each window lead's exported status and how often it was called."""
    counted = join_call_counts(written(window_leads(tables, rules), "window-leads"), tables["call_attempts"])
    return counted.select(
        "lead_pk",
        "result_id",
        trim_spaces(F.col("export_code")).alias("status"),
        F.coalesce(F.col("repeat_calls"), F.lit(1)).cast("long").alias("call_count"),
    )


# Reference SQL of the minimum slice.
LEAD_STATUS_CALLS_SQL = f"""
WITH rc AS (SELECT * FROM result_codes WHERE campaign_pk = {sql.CAMPAIGN}),
cnt AS (SELECT lead_pk, COUNT(*) AS n FROM call_attempts GROUP BY lead_pk HAVING COUNT(*) > 1)
SELECT l.lead_pk, l.result_id, trim(rc.export_code) AS status, CAST(coalesce(cnt.n, 1) AS BIGINT) AS call_count
FROM leads l
JOIN rc ON rtrim(l.last_result_code) = rtrim(rc.result_code)
LEFT JOIN cnt ON l.lead_pk = cnt.lead_pk
WHERE CAST(l.imported_at AS DATE) <= CAST({sql.AS_OF} AS DATE)
  AND {sql.in_signup_window('l.signup_date_raw')}
  AND l.result_id IS NOT NULL
  AND l.required_marker IS NOT NULL
"""
