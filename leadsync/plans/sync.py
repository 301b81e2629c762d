"""Report synchronisation runs: one upsert, several targets, day-by-day replay.

A run builds the lead report for its parameters, and if it has rows, plans the
upsert against the newest published snapshot and publishes the result as the
next snapshot. Errors raise; an empty lead report skips only its own target.

Runs over the same tables share their work: the parameters of all runs are one
small table, and the leads, calls and recordings are read once for all of them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsync.config import ReportRules
from leadsync.operators.filters import filter_imported, filter_required, signup_window_predicate, with_signup_date
from leadsync.operators.joins import join_result_code
from leadsync.operators.sizing import written
from leadsync.plans.extract import LEAD_COLUMNS, joined_lead_rows
from leadsync.plans.report import lead_report, lead_reports_for_runs
from leadsync.plans.upsert import in_scope, plan_upsert
from leadsync.session import fresh_dir
from leadsync.sources.report_store import Published, ReportStore
from leadsync.sources.tables import Tables


@dataclass(frozen=True)
class SyncResult:
    target: str
    skipped: bool
    updated_rows: int
    appended_rows: int
    published: Published | None


def upsert_into(
    store: ReportStore,
    leads_report: DataFrame,
    rules: ReportRules,
    label: str | None = None,
    target: str = "report",
    lead_rows: int | None = None,
    report: DataFrame | None = None,
    shared_path: str | None = None,
) -> SyncResult:
    """Upsert ``leads_report`` into the store's newest snapshot and publish the result.

    ``lead_rows``: the lead report's row count, when the caller already has
    it for a written lead report; otherwise the lead report is written and
    counted here. ``report`` and ``shared_path``: the newest snapshot's rows that
    can be matched and the folder that holds all others, if they are kept apart.
    """
    if lead_rows is None:
        leads_report = written(leads_report, "lead-report")
        lead_rows = leads_report.count()
    if lead_rows == 0:
        return SyncResult(target, True, 0, 0, None)
    total_rows, max_row = store.size()
    plan = plan_upsert(store.read() if report is None else report, leads_report, rules, lead_rows, max_row)
    published = store.publish(plan.snapshot, label, plan.updated_rows, plan.appended_rows, plan.max_row, total_rows + plan.appended_rows, shared_path)
    return SyncResult(target, False, plan.updated_rows, plan.appended_rows, published)


def run_upsert(store: ReportStore, tables: Tables, rules: ReportRules, label: str | None = None, target: str = "report") -> SyncResult:
    """Build the lead report from ``tables`` and upsert it into ``store``."""
    return upsert_into(store, lead_report(tables, rules), rules, label, target)


def span_rows(tables: Tables, runs: list[ReportRules]) -> DataFrame:
    """Joined lead rows of every lead that qualifies on some of the runs.

    That is a lead with the required fields and a code that one of the campaigns
    knows, imported by the last run day and signed up since the first window
    began. The rows keep ``imported_at``, ``signup_date`` and ``campaign_pk`` so
    that each run can pick its own leads.
    """
    leads = tables["leads"].select(*LEAD_COLUMNS, "imported_at")
    leads = filter_imported(filter_required(leads), max(runs, key=lambda r: r.as_of))
    leads = with_signup_date(leads).where(signup_window_predicate(F.col("signup_date"), min(runs, key=lambda r: r.first_signup_date)))
    leads = join_result_code(leads, tables["result_codes"], *runs)
    return joined_lead_rows(tables, runs[0], leads)


def lead_reports(spark: SparkSession, tables: Tables, runs: dict[str, ReportRules]) -> dict[str, tuple[DataFrame, int]]:
    """The lead report of each named run and its number of rows, written and read back.

    Runs that differ only in run time, window, campaign, client and match scope
    come from one plan; a run's rows don't depend on which others there are.
    """
    alike: dict[ReportRules, dict[str, ReportRules]] = {}
    own = ReportRules()
    for name, rules in runs.items():
        common = rules.with_(as_of=own.as_of, days_back=own.days_back, campaign=own.campaign, client=own.client, match_scope=own.match_scope)
        alike.setdefault(common, {})[name] = rules
    found = {}
    for group in alike.values():
        if len(group) == 1:
            # a run by itself has nothing to share
            name, rules = next(iter(group.items()))
            report = written(lead_report(tables, rules), "lead-report")
            found[name] = report, report.count()
            continue
        reports, folder = lead_reports_for_runs(tables, span_rows(tables, list(group.values())), group), fresh_dir(spark, "lead-reports")
        # one folder per run: each reads its own rows only
        reports.write.partitionBy("run").parquet(folder)
        reports = spark.read.schema(reports.schema).parquet(folder)
        sizes = dict(reports.groupBy("run").count().collect())
        for name in group:
            found[name] = reports.where(F.col("run") == name).drop("run"), sizes.get(name, 0)
    return found


@dataclass(frozen=True)
class Target:
    """One report to keep up to date: its store and its own parameters."""

    name: str
    store: ReportStore
    rules: ReportRules = ReportRules()


SYNC_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("skipped", T.BooleanType()),
        T.StructField("updated_rows", T.LongType()),
        T.StructField("appended_rows", T.LongType()),
    ]
)


def sync_reports(spark: SparkSession, tables: Tables, targets: list[Target]) -> DataFrame:
    """Run every target in turn; one row of counts per target.

    A target whose lead report is empty is skipped without writing; any error
    stops the whole run (nothing is reported as a success).
    """
    if len({t.name for t in targets}) < len(targets):
        raise ValueError("two targets have the same name")
    reports = lead_reports(spark, tables, {t.name: t.rules for t in targets})
    rows = []
    for target in targets:
        report, lead_rows = reports[target.name]
        result = upsert_into(target.store, report, target.rules, target=target.name, lead_rows=lead_rows)
        rows.append((target.name, result.skipped, result.updated_rows, result.appended_rows))
    return spark.createDataFrame(rows, SYNC_SCHEMA)


def days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def replay_days(
    store: ReportStore,
    tables: Tables,
    first: dt.date,
    last: dt.date,
    rules: ReportRules = ReportRules(),
    run_time: dt.time = dt.time(12, 0, 0),
) -> Published | None:
    """Replay the daily sync for each day from ``first`` to ``last`` in order.

    Each day runs with ``as_of`` = that day at ``run_time`` and upserts into
    the previous day's snapshot. Each day's result is published with the day
    as its label, so a replay stopped part-way resumes after the last
    published day. A day with an empty lead report publishes nothing.

    The lead reports of all days are computed together; only the upserts, which
    build on each other, run day by day. Report rows from before the first day's
    window are written once and shared by all snapshots, as no day can match them.
    """
    done = max(store.labels(), default="")
    runs = {day.isoformat(): rules.with_(as_of=dt.datetime.combine(day, run_time)) for day in days(first, last) if day.isoformat() > done}
    if runs:
        reports = lead_reports(store.spark, tables, runs)
        runs = {label: day_rules for label, day_rules in runs.items() if reports[label][1]}
    if runs:
        open_rows, shared_path = store.read(), None
        if rules.match_scope == "window":
            matchable = F.coalesce(in_scope(min(runs.values(), key=lambda r: r.first_signup_date)), F.lit(False))
            shared_path = store.set_apart(open_rows.where(~matchable))
            open_rows = open_rows.where(matchable)
        for label, day_rules in runs.items():
            leads_report, lead_rows = reports[label]
            result = upsert_into(store, leads_report, day_rules, label=label, lead_rows=lead_rows, report=open_rows, shared_path=shared_path)
            open_rows = store.read_folders(result.published.path)
    return store.latest()
