"""Lead report: one row per lead key, enriched from the back office.

From the extract lines: recording link, escalated status and caption, signup
date and ISO calendar columns; order status and branch from the back office
by business key; then one row per key.

Picking the row per key follows a fixed order (newest call first, then the
report columns ascending, NULLs last). Branch and order status come from
lookups that depend only on the key, so the winning line never depends on
them: the smallest trimmed branch and the smallest status label of the key
are the values the full cross product of lines, statuses and branches would
pick. Computing them as per-key aggregates keeps a key with many orders from
multiplying lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsync.config import ReportRules
from leadsync.functions.dates import calendar_columns, strict_date
from leadsync.functions.rules import escalate_status, order_status_label, override_caption
from leadsync.functions.text import recording_url, trim_white_space
from leadsync.operators.aggregates import asc_nulls_last, desc_nulls_last, first_per_key
from leadsync.operators.joins import order_branch_lookup, order_status_lookup, recent_client_orders
from leadsync.plans.extract import extract_lines, lead_extract
from leadsync.schemas import MANAGED_COLUMNS
from leadsync.sources.tables import Tables

# Columns compared, in this order, to pick one line per key; last_called_at
# is compared newest first.
LINE_ORDER = (
    "recruiter",
    "agent_name",
    "signup_date",
    "status",
    "status_caption",
    "donation_amount",
    "call_count",
    "remark",
    "attrition_reason",
    "reached",
    "attrition",
    "recording_url",
)


def status_lookup(tables: Tables, rules: ReportRules) -> DataFrame:
    return order_status_lookup(
        tables["bo_orders"], tables["bo_order_statuses"], tables["bo_projects"], tables["bo_charities"], rules
    )


def branch_lookup(tables: Tables, rules: ReportRules) -> DataFrame:
    return order_branch_lookup(
        tables["bo_orders"], tables["bo_branches"], tables["bo_projects"], tables["bo_charities"], rules
    )


def orders_by_key(tables: Tables, recent: DataFrame, rules: ReportRules, by: tuple[str, ...] = ()) -> DataFrame:
    """(result_id, order_status, branch) per key, from one pass over the recent client orders.

    The first status label among the key's orders with a known status, and
    the first trimmed name among those with a known branch (NULLs last); one
    scan of the orders and one shuffle serve both lookups.
    """
    recent = recent.where(F.col("external_id").isNotNull())
    statuses = tables["bo_order_statuses"].select(F.col("id").alias("order_status_id"), F.lit(True).alias("_known"))
    branches = tables["bo_branches"].select(F.col("id").alias("branch_id"), F.col("name").alias("_branch"), F.lit(True).alias("_has_branch"))
    rows = recent.join(statuses, "order_status_id", "left").join(branches, "branch_id", "left")
    label = order_status_label(F.col("order_status_id"), rules)
    return rows.groupBy(*by, F.col("external_id").alias("result_id")).agg(
        F.min(F.when(F.col("_known"), label)).alias("order_status"),
        F.min(F.when(F.col("_has_branch"), trim_white_space(F.col("_branch")))).alias("branch"),
    )


def recode_lines(extract: DataFrame, rules: ReportRules, by: tuple[str, ...] = ()) -> DataFrame:
    """Extract lines with link, parsed signup date and the escalated status and caption."""
    status = escalate_status(F.col("status"), F.col("call_count"), rules)
    return extract.select(
        *by,
        "result_id",
        "recruiter",
        "agent_name",
        strict_date(F.col("signup_date_raw")).alias("signup_date"),
        "last_called_at",
        status.alias("status"),
        override_caption(status, F.col("status_caption"), rules).alias("status_caption"),
        "donation_amount",
        "call_count",
        "remark",
        "attrition_reason",
        "reached",
        "attrition",
        recording_url(F.col("file_name"), rules.recording_base_url).alias("recording_url"),
    )


def first_line_per_key(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    order = desc_nulls_last(F.col("last_called_at"))
    for c in LINE_ORDER:
        order += asc_nulls_last(F.col(c))
    return first_per_key(lines, [*by, "result_id"], order)


def lead_report(
    tables: Tables,
    rules: ReportRules = ReportRules(),
    extract: DataFrame | None = None,
) -> DataFrame:
    """The twenty typed report columns, one row per result_id.

    ``extract``: the extract's lines, when the caller already has them.
    """
    extract = lead_extract(tables, rules) if extract is None else extract
    lines = first_line_per_key(recode_lines(extract, rules))
    recent = recent_client_orders(tables["bo_orders"], tables["bo_projects"], tables["bo_charities"], rules)
    return _enriched(lines, orders_by_key(tables, recent, rules))


def _enriched(lines: DataFrame, orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The report columns from one line per key and the orders of each key."""
    cal = calendar_columns(F.col("signup_date"))
    joined = lines.join(orders, [*by, "result_id"], "left")
    return joined.select(*by, *[cal[c].alias(c) if c in cal else F.col(c) for c in MANAGED_COLUMNS])


def lead_reports_for_runs(tables: Tables, rows: DataFrame, runs: dict[str, ReportRules]) -> DataFrame:
    """The lead reports of several runs at once, with the run's name in front as ``run``.

    ``rows`` are the joined lead rows of all runs, which still carry
    ``imported_at``, ``signup_date`` and ``campaign_pk`` (see
    ``plans.sync.span_rows``). Runs may differ in run time, window, campaign and
    client. Each row is repeated once per run its lead qualifies on, and each
    order once per run that it counts for: at most one copy per run, so the work
    grows with the number of runs and never with pairs of rows. Grouping by run
    and key then gives each run's report exactly as ``lead_report`` would.
    """
    rules = next(iter(runs.values()))
    by = ("run",)
    parameters = F.array(
        *(
            F.struct(
                F.lit(name).alias("run"),
                F.lit(r.campaign).alias("campaign"),
                F.lit(r.client).cast("long").alias("client"),
                F.lit(r.first_signup_date).alias("first_signup"),
                F.lit(r.first_order_date).alias("first_order"),
                F.lit(r.as_of_date).alias("as_of_date"),
            )
            for name, r in sorted(runs.items())
        )
    )

    def per_run(df: DataFrame, counts_for) -> DataFrame:
        return df.withColumn("_run", F.explode(F.filter(parameters, counts_for))).withColumn("run", F.col("_run.run")).drop("_run")

    leads = per_run(
        rows,
        lambda r: (F.col("campaign_pk") == r["campaign"]) & (F.to_date("imported_at") <= r["as_of_date"]) & (F.col("signup_date") >= r["first_signup"]),
    )
    lines = first_line_per_key(recode_lines(extract_lines(leads, rules, by), rules, by), by)
    recent = recent_client_orders(tables["bo_orders"], tables["bo_projects"], tables["bo_charities"], *runs.values())
    orders = per_run(recent, lambda r: (F.col("client_id") == r["client"]) & (F.to_date("ordered_at") >= r["first_order"]))
    return _enriched(lines, orders_by_key(tables, orders, rules, by), by)
