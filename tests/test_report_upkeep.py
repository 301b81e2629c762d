"""Merged copies, stale cells, several targets, and jobs that go on where they stopped."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from leadsync import catalog, schemas
from leadsync.config import ReportRules
from leadsync.functions.render import render_cells
from leadsync.plans.merge_copies import merge_copies
from leadsync.plans.quality import report_staleness
from leadsync.plans.report import lead_report
from leadsync.plans.sync import Target, replay_days, run_upsert, sync_reports
from leadsync.session import RUNS_CONF
from leadsync.sources.report_store import ReportStore
from tests.conftest import rows_of_spark, sf_dir

RULES = ReportRules()


def _plain_merge(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["sheet_row"]):
        key = row["result_id"]
        groups[key if key and key.isascii() and key.isdigit() else ("row", row["sheet_row"])].append(row)
    out = []
    for own in groups.values():
        notes = list(dict.fromkeys(r["note"] for r in own if r["note"]))
        out.append(own[-1] | ({"note": " | ".join(notes)} if notes else {}))
    return sorted(tuple(r.values()) for r in out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merging_keeps_every_key_and_note(spark, folder):
    rows = pq.read_table(os.path.join(sf_dir(folder), "report.parquet")).to_pylist()
    want = _plain_merge(rows)
    merged = catalog.report_merge_copies(spark, sf_dir(folder))
    assert sorted(map(tuple, merged.collect())) == want
    again = merge_copies(merged)
    assert again.removed_rows == 0 and rows_of_spark(again.snapshot) == rows_of_spark(merged)


def test_notes_of_a_very_common_key(spark):
    # made-up report: one key on 3,000 rows, with few different notes
    notes = ["b", "", None, "a", "b", "007"]
    rows = [(i + 2, "7" if i < 3_000 else ["007", "7 ", "", None][i % 4], *[str(i)] * 19, notes[i % 6]) for i in range(3_008)]
    report = spark.createDataFrame(rows, schemas.REPORT)
    merged = merge_copies(report)
    assert sorted(map(tuple, merged.snapshot.collect()), key=repr) == sorted(_plain_merge([dict(zip(report.columns, r, strict=True)) for r in rows]), key=repr)
    assert merged.removed_rows == 3_000 - 1 + 1 and {r.merged_into for r in merged.removed.collect()} == {3_001, 3_006}


def test_stale_cells(spark, sf001, tables001):
    report, now = tables001["report"], lead_report(tables001, RULES.with_(days_back=400))
    months = {r.result_id: r.signup_date.replace(day=1) for r in now.collect()}
    current = {r.result_id: r.asDict() for r in render_cells(now).collect()}
    compared, stale = defaultdict(int), defaultdict(int)
    for row in report.collect():
        if row.result_id in current:
            compared[months[row.result_id]] += 1
            for column in schemas.MANAGED_COLUMNS[1:]:
                stale[months[row.result_id], column] += (row[column] or "") != current[row.result_id][column]
    want = sorted((month, column, compared[month], n) for (month, column), n in stale.items())
    assert sorted(map(tuple, catalog.report_staleness(spark, sf001).collect())) == want
    # a month without stale cells still has all its rows
    fresh = render_cells(now).withColumns({})
    assert {(r.column_name, r.stale_rows) for r in report_staleness(fresh, now).collect()} == {(c, 0) for c in schemas.MANAGED_COLUMNS[1:]}


def test_a_target_is_the_same_alone_and_with_others(spark, tables001):
    rules = {"a": RULES, "b": RULES.with_(campaign=19, client=12), "c": RULES.with_(campaign=20), "d": RULES.with_(low_amount_cents=900, days_back=60)}

    def synced(names):
        root = tempfile.mkdtemp(prefix="targets-")
        targets = [Target(n, ReportStore(spark, f"{root}/{n}", seed=tables001.path("report") if n == "a" else None), rules[n]) for n in names]
        counts = {r.target: tuple(r)[1:] for r in sync_reports(spark, tables001, targets).collect()}
        return {t.name: (counts[t.name], rows_of_spark(t.store.read())) for t in targets}

    together = synced(["c", "d", "b", "a"])
    assert together["c"] == ((True, 0, 0), {})
    assert together["b"][0][2] > 0 and together["d"][0][2] > 0
    for name in rules:
        alone = ReportStore(spark, tempfile.mkdtemp(prefix="alone-") + "/s", seed=tables001.path("report") if name == "a" else None)
        result = run_upsert(alone, tables001, rules[name])
        assert together[name] == ((result.skipped, result.updated_rows, result.appended_rows), rows_of_spark(alone.read()))
    with pytest.raises(ValueError, match="same name"):
        synced(["a", "a"])


def test_snapshot_history_adds_up_after_a_stop(spark):
    tables = catalog.tables_at(spark, sf_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="history-") + "/s"
    for last in (3, 6):
        store = ReportStore(spark, root, seed=tables.path("report"))
        replay_days(store, tables, dt.date(2025, 6, 1), dt.date(2025, 6, last), RULES)
    runs = store.published_runs().orderBy("run_label").collect()
    assert [r.run_label for r in runs] == [f"2025-06-0{d}" for d in range(1, 7)]
    total = tables["report"].count()
    for run in runs:
        total += run.appended_rows
        assert run.total_rows == total
    assert total == store.read().count()


@pytest.mark.parametrize("job", ["call_counts_stream", "latest_recording_stream", "agent_hourly_stream", "report_sync_stream"])
def test_a_second_call_goes_on_from_published_work(spark, job):
    folder, runs = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="runs-")
    spark.conf.set(RUNS_CONF, runs)
    try:
        first = rows_of_spark(getattr(catalog, job)(spark, folder))
        published = sorted(path for path, _, _ in os.walk(runs) if "/v0" in path)
        assert published and rows_of_spark(getattr(catalog, job)(spark, folder)) == first
        assert sorted(path for path, _, _ in os.walk(runs) if "/v0" in path) == published
    finally:
        spark.conf.unset(RUNS_CONF)
