"""Table readers (parquet, JDBC, CSV export), header de-duplication, approximate summaries."""

from __future__ import annotations

import csv
import math
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadsync import catalog
from leadsync.plans import summaries
from leadsync.schemas import LEADS, REPORT_HEADERS
from leadsync.sources.headers import read_report_export, unique_headers, write_report_export
from leadsync.__main__ import main
from leadsync.config import ReportRules
from leadsync.plans.report import lead_report
from leadsync.sync_file import tables_of
from leadsync.sources.tables import JdbcSlice, JdbcTables, ParquetTables, SchemaMismatch
from tests.conftest import rows_of_duck, rows_of_spark, with_lead_report


def test_missing_or_mistyped_column_is_an_error(spark, sf001):
    base = tempfile.mkdtemp(prefix="bad-tables-")
    table = pq.read_table(os.path.join(sf001, "leads.parquet"))
    pq.write_table(table.drop(["remark"]), os.path.join(base, "leads.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column remark"):
        ParquetTables(spark, base)["leads"]
    retyped = table.set_column(table.schema.get_field_index("sys_status"), "sys_status", table["sys_status"].cast(pa.string()))
    pq.write_table(retyped, os.path.join(base, "leads.parquet"))
    with pytest.raises(SchemaMismatch, match="sys_status is string"):
        ParquetTables(spark, base)["leads"]


def test_jdbc_tables_read_in_slices(spark, sf001):
    url = f"jdbc:derby:memory:leads{os.getpid()};create=true"
    leads = ParquetTables(spark, sf001)["leads"]
    leads.write.format("jdbc").option("url", url).option("dbtable", "LEADS").mode("overwrite").save()
    src = JdbcTables(spark, url, slices={"leads": JdbcSlice("lead_pk", 0, 50_000_000, 4)})
    got = src["leads"]
    assert got.schema.simpleString() == LEADS.simpleString()
    assert got.rdd.getNumPartitions() == 4
    assert rows_of_spark(got) == rows_of_spark(leads)


def test_sync_file_reads_databases_and_files(spark, sf001, tmp_path, capsys, monkeypatch):
    url = f"jdbc:derby:memory:sync{os.getpid()}"
    files = ParquetTables(spark, sf001)
    for name in ("leads", "agents"):
        files[name].write.format("jdbc").option("url", f"{url};create=true").option("dbtable", name).mode("overwrite").save()
    monkeypatch.setenv("DIALER_USER", "app")
    dialer = {"url": url, "properties": {"user": "env:DIALER_USER"}, "tables": {"leads": {"slice": {"column": "lead_pk", "lower": 0, "upper": 50_000_000, "partitions": 2}}, "agents": {"name": "agents"}}}
    targets = [{"name": "main", "store": f"{tmp_path}/main", "seed": files.path("report")}, {"name": "new", "store": f"{tmp_path}/new", "campaign": 19, "client": 12}, {"name": "none", "store": f"{tmp_path}/none", "campaign": 99}]
    config = tmp_path / "sync.json"
    config.write_text(json.dumps({"tables": sf001, "databases": [dialer], "targets": targets}))
    assert main(["sync", "--config", str(config), "--as-of", "2025-06-30T12:00"]) == 0
    shown = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert [(r["target"], r["skipped"]) for r in shown] == [("main", False), ("new", False), ("none", True)]
    for row, rules in zip(shown, (ReportRules(), ReportRules(campaign=19, client=12)), strict=False):
        assert row["updated_rows"] + row["appended_rows"] >= lead_report(files, rules).count() > 0
    with pytest.raises(ValueError, match="two databases"):
        tables_of(spark, {"databases": [dialer, dialer]})


@pytest.mark.parametrize(
    "headers, expected",
    [
        (["a", "a", "a"], ["a", "a.1", "a.2"]),
        (["a", "a", "a.1"], ["a", "a.2", "a.1"]),
        (["a", "a.1", "a", "a"], ["a", "a.1", "a.2", "a.3"]),
        (["A", "a", "a "], ["A", "a", "a "]),
        (["a.1", "a", "a", "a.1"], ["a.1", "a", "a.2", "a.1.1"]),
        ([], []),
    ],
)
def test_unique_headers(headers, expected):
    got = unique_headers(headers)
    assert got == expected
    assert len(set(got)) == len(got)


def test_read_report_export_with_repeated_headers(spark, sf001):
    report = pq.read_table(os.path.join(sf001, "report.parquet")).to_pylist()
    display = [h for _, h in REPORT_HEADERS] + ["Notitie", "Notitie"]
    path = tempfile.mkdtemp(prefix="export-") + "/grid.csv"
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f)
        out.writerow(display)
        for row in report:
            out.writerow([row[c] or "" for c, _ in REPORT_HEADERS] + [row["note"] or "", row["note"] or ""])
    got = read_report_export(spark, path)
    assert got.columns[:20] == [c for c, _ in REPORT_HEADERS] and got.columns[20:] == ["Notitie", "Notitie.1"]
    assert got.count() == len(report)
    want = sorted(tuple(r[c] or "" for c, _ in REPORT_HEADERS) for r in report)
    assert sorted(tuple(r)[:20] for r in got.collect()) == want


def test_report_export_round_trip(spark, sf001):
    report = ParquetTables(spark, sf001)["report"]
    path = tempfile.mkdtemp(prefix="export-") + "/grid"
    write_report_export(report, path)
    back = read_report_export(spark, path)
    cells = [c for c in report.columns if c != "sheet_row"]
    assert back.columns == cells
    want = report.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cells])
    assert rows_of_spark(back) == rows_of_spark(want)


def _within(approx: int, exact: int, tol: float) -> bool:
    return abs(approx - exact) <= tol * exact


def test_approx_distinct_error_bounds(spark, sf001, duck001):
    got = {(r.recruiter, r.iso_year, r.iso_week): r.approx_keys for r in catalog.approx_leads_per_recruiter_week(spark, sf001).collect()}
    exact = {(r[0], r[1], r[2]): r[3] for r in duck001.sql(summaries.EXACT_LEADS_PER_RECRUITER_WEEK_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        assert got[k] == e if e < 100 else _within(got[k], e, 0.10), (k, got[k], e)
    per_agent = {r.agent_pk: (r.calls, r.approx_leads) for r in catalog.approx_distinct_leads_per_agent(spark, sf001).collect()}
    exact_agent = {r[0]: (r[1], r[2]) for r in duck001.sql(summaries.EXACT_DISTINCT_LEADS_PER_AGENT_SQL).fetchall()}
    assert per_agent.keys() == exact_agent.keys()
    for k, (calls, e) in exact_agent.items():
        assert per_agent[k][0] == calls
        assert per_agent[k][1] == e if e < 100 else _within(per_agent[k][1], e, 0.10)


def test_approx_distinct_on_a_large_group(spark):
    df = spark.range(0, 200_000).select(F.lit("hot").alias("g"), (F.col("id") % 150_000).alias("v"))
    small = spark.range(0, 50).select(F.lit("cold").alias("g"), F.col("id").alias("v"))
    got = {r.g: r.n for r in summaries.approx_distinct(df.unionByName(small), ["g"], "v", "n").collect()}
    assert got["cold"] == 50
    assert _within(got["hot"], 150_000, 0.05)


def test_quantiles_rank_error(spark, sf001, duck001):
    rows = catalog.approx_calls_per_lead_quantiles(spark, sf001).collect()
    per_lead = duck001.sql(summaries.CALLS_PER_LEAD_SQL).fetchall()
    by_project: dict[int, list[int]] = {}
    for project, _, c in per_lead:
        by_project.setdefault(project, []).append(c)
    assert {r.project_pk for r in rows} == set(by_project)
    for r in rows:
        counts = sorted(by_project[r.project_pk])
        n = len(counts)
        assert r.leads == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = counts.index(value) + 1
            hi = n - counts[::-1].index(value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.project_pk, q, value)


def test_report_counts_from_other_summaries(spark, sf001, duck001):
    got = catalog.weekly_recruitment_summary(spark, sf001)
    assert rows_of_spark(got) == rows_of_duck(with_lead_report(duck001, catalog.lead_report(spark, sf001)), summaries.WEEKLY_RECRUITMENT_SUMMARY_SQL)


def test_call_history_holds_each_call_once(spark):
    rows = [(1, 5, 7, "2025-06-01 10:00:00"), (1, 5, 7, "2025-06-01 10:00:00"), (2, 5, 7, None), (3, 5, 8, "2025-06-02 10:00:00"), (4, 6, None, None), (5, None, 7, None)]
    calls = spark.createDataFrame(rows, "attempt_pk long, lead_pk long, agent_pk long, finished_at string").withColumn("finished_at", F.col("finished_at").cast("timestamp_ntz"))
    history = summaries.lead_call_history(calls)
    assert {(r.lead_pk, r.attempts, str(r.first_call_at), str(r.last_call_at), r.agents) for r in history.collect()} == {
        (5, 3, "2025-06-01 10:00:00", "2025-06-02 10:00:00", 2),
        (6, 1, "None", "None", 0),
        (None, 1, "None", "None", 1),
    }
    # an Expand copies every row once per distinct count
    assert "Expand" not in history._jdf.queryExecution().executedPlan().toString()
