"""Upsert properties, the snapshot store, the day-by-day replay and the first fill."""

from __future__ import annotations

import datetime as dt
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from leadsync.config import ReportRules
from leadsync.plans import upsert as ups
from leadsync.plans.report import lead_report
from leadsync.plans.sync import Target, replay_days, run_upsert, sync_reports, upsert_into
from leadsync.sources.report_store import ReportStore
from leadsync.sources.tables import ParquetTables
from tests.conftest import rows_of_duck, rows_of_spark, sf_dir, with_lead_report

RULES = ReportRules()


def new_store(spark, tables, seed=None):
    return ReportStore(spark, tempfile.mkdtemp(prefix="store-") + "/s", seed=seed or tables.path("report"))


def test_upsert_is_idempotent_and_keeps_every_row(spark, tables001):
    store = new_store(spark, tables001)
    before = store.read()
    first = run_upsert(store, tables001, RULES)
    after_one = store.read()
    second = run_upsert(store, tables001, RULES)
    after_two = store.read()
    assert first.appended_rows > 0 and first.updated_rows > 0
    assert second.appended_rows == 0
    assert rows_of_spark(after_one) == rows_of_spark(after_two)
    # nothing lost, unmanaged cells kept
    assert after_one.join(before, "sheet_row", "left_anti").count() == first.appended_rows
    assert before.join(after_one, "sheet_row", "left_anti").count() == 0
    kept_notes = before.select("sheet_row", F.col("note").alias("old")).join(after_one, "sheet_row")
    assert kept_notes.where(~F.col("old").eqNullSafe(F.col("note"))).count() == 0


def test_empty_lead_report_writes_nothing(spark, tables001):
    store = new_store(spark, tables001)
    empty = spark.createDataFrame([], lead_report(tables001, RULES).schema)
    result = upsert_into(store, empty, RULES)
    assert result.skipped and result.published is None
    assert store.latest() is None


def test_sync_reports_counts_and_skips(spark, tables001):
    far_future = RULES.with_(as_of=dt.datetime(2031, 1, 1, 12))
    targets = [
        Target("report", new_store(spark, tables001), RULES),
        Target("empty_window", new_store(spark, tables001), far_future),
    ]
    rows = {r.target: r for r in sync_reports(spark, tables001, targets).collect()}
    assert not rows["report"].skipped and rows["report"].updated_rows > 0
    assert rows["empty_window"].skipped and rows["empty_window"].updated_rows == 0
    assert targets[1].store.latest() is None


def test_header_only_report_appends_from_row_two(spark, tables001):
    store = ReportStore(spark, tempfile.mkdtemp(prefix="first-") + "/s")
    result = run_upsert(store, tables001, RULES.with_(days_back=400))
    snap = store.read()
    n = snap.count()
    assert n == result.appended_rows and result.updated_rows == 0
    rows = snap.orderBy("result_id").select("sheet_row").collect()
    assert [r.sheet_row for r in rows] == list(range(2, n + 2))
    assert snap.where(F.col("note") != "").count() == 0


def test_store_resumes_and_ignores_unpublished_folders(spark, tables001):
    store = new_store(spark, tables001)
    run_upsert(store, tables001, RULES, label="a")
    # a write that stopped before publishing leaves a folder nobody reads
    ReportStore(spark, store.root).spark.range(3).write.parquet(f"{store.root}/v999999-stopped")
    fresh = ReportStore(spark, store.root, seed=store.seed)
    assert [p.label for p in fresh.history()] == ["a"]
    assert fresh.read().count() == store.read().count()


def test_row_numbering_matches_a_global_row_number(spark):
    df = spark.range(0, 5000).select(F.sha2(F.col("id").cast("string"), 256).alias("k")).repartition(7)
    from leadsync.operators.addressing import number_rows

    got = {r.k: r.n for r in number_rows(df, ["k"], 10, "n", partitions=5).collect()}
    expected = {k: i + 10 for i, k in enumerate(sorted(got))}
    assert got == expected


def _duck_upsert_day(con, tables, day: dt.date):
    as_of = f"{day.isoformat()} 12:00:00"
    from leadsync.plans import sql_text as sql

    with_lead_report(con, lead_report(tables, RULES.with_(as_of=dt.datetime.combine(day, dt.time(12)))))
    text = sql.with_parameters(ups.REPORT_UPSERT_SQL, as_of=as_of)
    con.execute(f"CREATE OR REPLACE TABLE next_report AS {text}")
    con.execute("CREATE OR REPLACE TABLE report_state AS SELECT * FROM next_report")


def test_replay_matches_daily_sql_and_resumes(spark):
    folder = sf_dir("sf0.001")
    tables = ParquetTables(spark, folder)
    first, last = dt.date(2025, 6, 1), dt.date(2025, 6, 12)

    # reference: the daily upsert SQL, each day over the previous day's result
    con = duckdb.connect()
    con.execute(f"CREATE TABLE report_state AS SELECT * FROM read_parquet('{folder}/report.parquet')")
    con.execute("CREATE VIEW report AS SELECT * FROM report_state")
    day = first
    while day <= last:
        _duck_upsert_day(con, tables, day)
        day += dt.timedelta(days=1)
    want = rows_of_duck(con, "SELECT * FROM report_state")

    # a replay stopped after a few days, then resumed on the same store
    store = ReportStore(spark, tempfile.mkdtemp(prefix="replay-") + "/s", seed=tables.path("report"))
    replay_days(store, tables, first, dt.date(2025, 6, 4), RULES)
    resumed = ReportStore(spark, store.root, seed=store.seed)
    replay_days(resumed, tables, first, last, RULES)
    labels = [p.label for p in resumed.history()]
    assert labels == [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]
    assert rows_of_spark(resumed.read()) == want


def test_replayed_days_share_the_rows_that_no_day_can_match(spark, tables001):
    store = ReportStore(spark, tempfile.mkdtemp(prefix="replay-") + "/s", seed=tables001.path("report"))
    replay_days(store, tables001, dt.date(2025, 6, 10), dt.date(2025, 6, 11), RULES)
    first, last = ReportStore(spark, store.root, seed=store.seed).history()
    assert first.shared_path == last.shared_path
    for run in (first, last):
        own = store.read_folders(run.path)
        assert own.count() < run.total_rows / 2 and own.where("signup_date LIKE '%2024'").count() == 0
        assert store.read(run.path).count() == run.total_rows


def test_shared_rows_belong_to_every_snapshot_that_names_them(spark):
    root = tempfile.mkdtemp(prefix="shared-") + "/s"
    schema = "sheet_row long, note string"
    store = ReportStore(spark, root, schema=spark.createDataFrame([], schema).schema)
    shared = store.set_apart(spark.createDataFrame([(2, "old")], schema))
    store.publish(spark.createDataFrame([(3, "a")], schema), "1", 0, 1, 3, 2, shared)
    store.publish_again("2")
    store.publish(spark.createDataFrame([(9, "alone")], schema), "3", 0, 0, 9, 1)
    fresh = ReportStore(spark, root, schema=store.schema)
    rows = [sorted(tuple(r) for r in fresh.read(p.path).collect()) for p in fresh.history()]
    assert rows == [[(2, "old"), (3, "a")], [(2, "old"), (3, "a")], [(9, "alone")]]
    assert [r.total_rows for r in fresh.published_runs().orderBy("run_label").collect()] == [2, 2, 1]


@pytest.mark.parametrize("scope", ["window", "all"])
def test_update_and_append_partition_the_keys(spark, tables001, scope):
    rules = RULES.with_(match_scope=scope)
    lr = lead_report(tables001, rules)
    report = tables001["report"]
    upd = ups.semi_existing(report, lr, rules)
    new = ups.anti_new(report, lr, rules)
    assert upd.join(new, "result_id").count() == 0
    assert upd.count() + new.count() == lr.count()


def test_rows_without_a_usable_address_are_set_aside(spark):
    # made-up update rows: row 1 is the sheet's header, NULL has no address
    rows = spark.createDataFrame([(2, "a"), (1, "b"), (None, "c"), (7, "d")], "sheet_row bigint, result_id string")
    from leadsync.operators.filters import filter_valid_address

    ok, rejected = filter_valid_address(rows)
    assert sorted(r.result_id for r in ok.collect()) == ["a", "d"]
    assert sorted(r.result_id for r in rejected.collect()) == ["b", "c"]


def test_command_line_upsert_then_export(spark, tables001, capsys):
    from leadsync.__main__ import main
    from leadsync.sources.headers import read_report_export

    root = tempfile.mkdtemp(prefix="cli-")
    assert main(["upsert", "--tables", tables001.base, "--store", f"{root}/store"]) == 0
    printed = capsys.readouterr().out.strip().splitlines()[-1]
    assert '"skipped": false' in printed
    assert main(["export", "--store", f"{root}/store", "--out", f"{root}/grid"]) == 0
    snapshot = ReportStore(spark, f"{root}/store").read()
    assert read_report_export(spark, f"{root}/grid").count() == snapshot.count()
