"""Data-quality jobs: rejected leads, report problems, shared keys, reconciliation.

Each job writes or returns a quarantine-style table so a data team can look
at the rows the report leaves out or gets wrong, instead of them vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsync.config import ReportRules
from leadsync.functions.dates import strict_date
from leadsync.functions.render import rendered_columns
from leadsync.operators.filters import filter_required, qualify_leads
from leadsync.operators.joins import campaign_codes
from leadsync.plans import sql_text as sql
from leadsync.schemas import MANAGED_COLUMNS
from leadsync.sources.tables import Tables


def lead_rejects(tables: Tables, rules: ReportRules = ReportRules()) -> DataFrame:
    """(lead_pk, reason) for every lead an extract check drops; the first failing check wins.

    The signup window is not a check: a lead outside it is simply not due.
    """
    leads = tables["leads"].select(
        "lead_pk", "result_id", "required_marker", "imported_at", "signup_date_raw", "last_result_code"
    )
    codes = campaign_codes(tables["result_codes"], rules).select("_code").distinct()
    flagged = leads.join(
        codes.withColumn("_known", F.lit(True)), F.rtrim(leads["last_result_code"]) == codes["_code"], "left"
    )
    next_day = F.date_add(F.lit(rules.as_of_date), 1).cast("timestamp_ntz")
    reason = (
        F.when(F.col("result_id").isNull(), F.lit("no_key"))
        .when(F.col("required_marker").isNull(), F.lit("no_marker"))
        .when(F.col("imported_at").isNull() | (F.col("imported_at") >= next_day), F.lit("imported_late"))
        .when(strict_date(F.col("signup_date_raw")).isNull(), F.lit("bad_signup_date"))
        .when(F.col("_known").isNull(), F.lit("unknown_code"))
    )
    return flagged.select("lead_pk", reason.alias("reason")).where(F.col("reason").isNotNull())


def report_validation(report: DataFrame) -> DataFrame:
    """(sheet_row, problem) per report row and problem: duplicate_key, bad_key, bad_date.

    Duplicate keys are found with a per-key count joined back, so a key on
    many rows is counted map-side and not gathered in one task.
    """
    counts = report.groupBy("result_id").agg(F.count(F.lit(1)).alias("_copies"))
    dup_keys = counts.where((F.col("_copies") > 1) & F.col("result_id").isNotNull()).select(
        F.col("result_id").alias("_dup")
    )
    flagged = report.join(dup_keys, report["result_id"] == dup_keys["_dup"], "left")
    problems = F.array(
        F.when(F.col("_dup").isNotNull(), F.lit("duplicate_key")),
        F.when(
            F.col("result_id").isNull() | ~F.col("result_id").rlike(r"^[0-9]+\z"),
            F.lit("bad_key"),
        ),
        F.when(strict_date(F.col("signup_date")).isNull(), F.lit("bad_date")),
    )
    exploded = flagged.select("sheet_row", F.explode(problems).alias("problem"))
    return exploded.where(F.col("problem").isNotNull())


def shared_result_ids(leads: DataFrame) -> DataFrame:
    """Keys carried by two or more leads, with how many and which (ascending lead_pk)."""
    grouped = leads.where(F.col("result_id").isNotNull()).groupBy("result_id").agg(
        F.count(F.lit(1)).alias("leads"), F.sort_array(F.collect_list("lead_pk")).alias("lead_pks")
    )
    return grouped.where(F.col("leads") > 1)


def lead_order_reconciliation(tables: Tables, rules: ReportRules = ReportRules()) -> DataFrame:
    """Window lead keys against recent client order keys: which side has each key."""
    from leadsync.plans.report import status_lookup

    lead_keys = (
        qualify_leads(filter_required(tables["leads"].select("result_id", "required_marker", "imported_at", "signup_date_raw")), rules)
        .select("result_id")
        .distinct()
        .withColumn("in_leads", F.lit(True))
    )
    order_keys = (
        status_lookup(tables, rules)
        .where(F.col("external_id").isNotNull())
        .groupBy(F.col("external_id").alias("result_id"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    both = lead_keys.join(order_keys, "result_id", "full_outer")
    return both.select(
        "result_id",
        F.coalesce(F.col("in_leads"), F.lit(False)).alias("in_leads"),
        F.col("orders").isNotNull().alias("in_orders"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
    )


def report_staleness(report: DataFrame, lead_report: DataFrame) -> DataFrame:
    """(month, column_name, compared_rows, stale_rows): report cells that differ from the current lead report.

    Report rows are compared with the lead of the same key, every copy of a key
    included, and count for the month of the lead's current signup date. Each
    month has a row for every managed column but the key, stale or not.
    """
    columns = [c for c in MANAGED_COLUMNS if c != "result_id"]
    current = lead_report.select("result_id", F.trunc("signup_date", "month").alias("month"), F.struct(*rendered_columns(lead_report, columns)).alias("_now"))
    compared = report.select("result_id", *columns).join(current, "result_id")
    stale = (F.count_if(F.coalesce(F.col(c), F.lit("")) != F.col("_now")[c]).alias(c) for c in columns)
    months = compared.groupBy("month").agg(F.count(F.lit(1)).alias("compared_rows"), *stale)
    return months.unpivot(["month", "compared_rows"], columns, "column_name", "stale_rows").select("month", "column_name", "compared_rows", "stale_rows")



LEAD_REJECTS_SQL = f"""
WITH codes AS (SELECT DISTINCT rtrim(result_code) AS c FROM result_codes WHERE campaign_pk = {sql.CAMPAIGN}),
r AS (
  SELECT l.lead_pk,
    CASE WHEN l.result_id IS NULL THEN 'no_key'
         WHEN l.required_marker IS NULL THEN 'no_marker'
         WHEN l.imported_at IS NULL OR CAST(l.imported_at AS DATE) > CAST({sql.AS_OF} AS DATE) THEN 'imported_late'
         WHEN {sql.strict_date('l.signup_date_raw')} IS NULL THEN 'bad_signup_date'
         WHEN l.last_result_code IS NULL OR rtrim(l.last_result_code) NOT IN (SELECT c FROM codes) THEN 'unknown_code'
    END AS reason
  FROM leads l
)
SELECT lead_pk, reason FROM r WHERE reason IS NOT NULL
"""

REPORT_VALIDATION_SQL = f"""
WITH dup AS (SELECT result_id FROM report WHERE result_id IS NOT NULL GROUP BY result_id HAVING COUNT(*) > 1)
SELECT sheet_row, 'duplicate_key' AS problem FROM report WHERE result_id IN (SELECT result_id FROM dup)
UNION ALL
SELECT sheet_row, 'bad_key' FROM report WHERE result_id IS NULL OR NOT regexp_full_match(result_id, '[0-9]+')
UNION ALL
SELECT sheet_row, 'bad_date' FROM report WHERE {sql.strict_date('signup_date')} IS NULL
"""

SHARED_RESULT_IDS_SQL = """
SELECT result_id, COUNT(*) AS leads, list_sort(list(lead_pk)) AS lead_pks
FROM leads WHERE result_id IS NOT NULL GROUP BY result_id HAVING COUNT(*) > 1
"""

LEAD_ORDER_RECONCILIATION_SQL = f"""
WITH lk AS (
  SELECT DISTINCT result_id FROM leads
  WHERE result_id IS NOT NULL AND required_marker IS NOT NULL
    AND CAST(imported_at AS DATE) <= CAST({sql.AS_OF} AS DATE)
    AND {sql.in_signup_window('signup_date_raw')}
),
proj AS (SELECT p.id FROM bo_projects p JOIN bo_charities c ON c.id = p.client_id WHERE p.client_id = {sql.CLIENT}),
ok AS (
  SELECT o.external_id AS result_id, COUNT(*) AS orders
  FROM bo_orders o JOIN proj ON o.client_project_id = proj.id
  WHERE CAST(o.ordered_at AS DATE) >= CAST({sql.AS_OF} AS DATE) - INTERVAL {sql.DAYS_BACK} DAY
    AND o.order_status_id IN (SELECT id FROM bo_order_statuses)
    AND o.external_id IS NOT NULL
  GROUP BY o.external_id
)
SELECT coalesce(lk.result_id, ok.result_id) AS result_id,
       lk.result_id IS NOT NULL AS in_leads,
       ok.result_id IS NOT NULL AS in_orders,
       CAST(coalesce(ok.orders, 0) AS BIGINT) AS orders
FROM lk FULL OUTER JOIN ok ON lk.result_id = ok.result_id
"""


def dangling_attempt_pointers(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Leads whose last-attempt pointer names no attempt, or an attempt of another lead.

    Such leads get no call time, agent or recording in the report, or those of
    someone else; listing them lets the dialer team repair the pointers.
    One row per lead: lead_pk, last_attempt_pk, problem (missing_attempt or
    other_lead), owner_lead_pk (the attempt's lead, NULL when missing).
    """
    owners = attempts.select(F.col("attempt_pk").alias("_attempt"), F.col("lead_pk").alias("owner_lead_pk")).distinct()
    pointed = leads.where(F.col("last_attempt_pk").isNotNull()).select("lead_pk", "last_attempt_pk")
    joined = pointed.join(owners, pointed["last_attempt_pk"] == owners["_attempt"], "left")
    problem = F.when(F.col("_attempt").isNull(), F.lit("missing_attempt")).when(
        F.col("owner_lead_pk") != F.col("lead_pk"), F.lit("other_lead")
    )
    return joined.select("lead_pk", "last_attempt_pk", problem.alias("problem"), "owner_lead_pk").where(
        F.col("problem").isNotNull()
    )


def recording_name_problems(recordings: DataFrame) -> DataFrame:
    """Recordings whose link would be broken: the name is missing or does not start with a real yyyyMMdd day.

    One row per such recordings row: attempt_pk, project_pk, file_name,
    problem (no_name or bad_day).
    """
    f = F.trim(F.col("file_name"))
    day = F.substring_index(f, "-", 1)
    valid_day = day.rlike("^[0-9]{8}$") & F.try_to_date(day, "yyyyMMdd").isNotNull()
    problem = F.when(f.isNull() | (f == ""), F.lit("no_name")).when(~valid_day, F.lit("bad_day"))
    return recordings.select("attempt_pk", "project_pk", "file_name", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


DANGLING_ATTEMPT_POINTERS_SQL = """
WITH owners AS (SELECT DISTINCT attempt_pk, lead_pk FROM call_attempts)
SELECT l.lead_pk, l.last_attempt_pk,
       CASE WHEN o.attempt_pk IS NULL THEN 'missing_attempt' ELSE 'other_lead' END AS problem,
       o.lead_pk AS owner_lead_pk
FROM leads l LEFT JOIN owners o ON o.attempt_pk = l.last_attempt_pk
WHERE l.last_attempt_pk IS NOT NULL AND (o.attempt_pk IS NULL OR o.lead_pk <> l.lead_pk)
"""

RECORDING_NAME_PROBLEMS_SQL = """
WITH r AS (SELECT attempt_pk, project_pk, file_name, trim(file_name) AS f FROM recordings)
SELECT attempt_pk, project_pk, file_name,
       CASE WHEN f IS NULL OR f = '' THEN 'no_name' ELSE 'bad_day' END AS problem
FROM r
WHERE f IS NULL OR f = ''
   OR NOT regexp_full_match(split_part(f, '-', 1), '[0-9]{8}')
   OR try_strptime(split_part(f, '-', 1), '%Y%m%d') IS NULL
"""
