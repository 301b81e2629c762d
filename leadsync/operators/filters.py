"""Row filters of the dialer, back-office and report tables.

Predicates on stored typed columns (``imported_at``, ``ordered_at``, ids) are
written as plain comparisons so they reach the parquet scan as pushed filters;
the signup date is text and is parsed after the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsync.config import ReportRules
from leadsync.functions.dates import render_date, strict_date


def _ts(value: dt.date | dt.datetime):
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value).cast("timestamp_ntz")


def filter_required(leads: DataFrame) -> DataFrame:
    """Leads with a business key and the required marker ('' passes both)."""
    return leads.where(F.col("result_id").isNotNull() & F.col("required_marker").isNotNull())


def filter_imported(leads: DataFrame, rules: ReportRules) -> DataFrame:
    """Leads imported on or before the run day (dates compared, so later that day passes)."""
    next_day = rules.as_of_date + dt.timedelta(days=1)
    return leads.where(F.col("imported_at") < _ts(next_day))


def signup_window_predicate(date_col, rules: ReportRules):
    """The parsed signup date at midnight is at or after as_of minus days_back."""
    return date_col >= F.lit(rules.first_signup_date)


def with_signup_date(leads: DataFrame) -> DataFrame:
    return leads.withColumn("signup_date", strict_date(F.col("signup_date_raw")))


def filter_signup_window(leads: DataFrame, rules: ReportRules) -> DataFrame:
    """Leads whose strict d-M-yyyy signup date is in the look-back window.

    The boundary day is excluded unless the run is at midnight: the date at
    midnight must be at or after ``as_of - days_back``. Adds ``signup_date``.
    """
    parsed = with_signup_date(leads)
    return parsed.where(signup_window_predicate(F.col("signup_date"), rules))


def qualify_leads(leads: DataFrame, rules: ReportRules) -> DataFrame:
    """All three lead filters: required fields, imported by the run day, signup in window."""
    return filter_signup_window(filter_imported(filter_required(leads), rules), rules)


def filter_order_window(orders: DataFrame, rules: ReportRules) -> DataFrame:
    """Orders dated on or after the as-of date minus days_back (boundary day kept)."""
    return orders.where(F.col("ordered_at") >= _ts(rules.first_order_date))


def client_projects(projects: DataFrame, charities: DataFrame, *rules: ReportRules) -> DataFrame:
    """(client_project_id, client_id) of the projects of the served charities (none if a charity is unknown)."""
    clients = sorted({r.client for r in rules})
    charity = charities.where(F.col("id").isin(clients)).select(F.col("id").alias("client_id"))
    return (
        projects.where(F.col("client_id").isin(clients))
        .join(charity, "client_id", "left_semi")
        .select(F.col("id").alias("client_project_id"), "client_id")
    )


def filter_tenant(orders: DataFrame, projects: DataFrame, charities: DataFrame, rules: ReportRules) -> DataFrame:
    """Orders of the served charity's projects, each kept once as stored."""
    return orders.join(client_projects(projects, charities, rules), "client_project_id", "left_semi").select(
        *orders.columns
    )


def in_report_window(rules: ReportRules):
    """Predicate: the report row's signup date is a strict date inside the window."""
    return signup_window_predicate(strict_date(F.col("signup_date")), rules)


def filter_report_window(report: DataFrame, rules: ReportRules) -> DataFrame:
    """Report rows in the look-back window, signup date re-rendered as dd-MM-yyyy."""
    parsed = strict_date(F.col("signup_date"))
    kept = report.where(signup_window_predicate(parsed, rules))
    return kept.withColumn("signup_date", render_date(strict_date(F.col("signup_date"))))


def usable_address():
    """A sheet address is usable when it is a whole number of at least 2 (row 1 is the header)."""
    return F.col("sheet_row").isNotNull() & (F.col("sheet_row") >= 2)


def filter_valid_address(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a usable sheet address, rejected rows)."""
    ok = usable_address()
    return rows.where(ok), rows.where(~ok | F.col("sheet_row").isNull())
