"""Streaming jobs: several micro-batches, a stop and a resume, same results as the batch SQL."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from leadsync import catalog
from leadsync.sources.report_store import ReportStore
from leadsync.streaming import jobs
from tests.conftest import duck_for, rows_of_duck, rows_of_spark, sf_dir

STREAMED = ("call_attempts", "recordings", "leads")
OTHER = ("agents", "result_codes", "bo_orders", "bo_branches", "bo_projects", "bo_charities", "bo_order_statuses", "report")


def split_tables(source: str, parts: int) -> tuple[str, list[tuple[str, str]]]:
    """A table folder whose streamed tables are folders of ``parts`` files; files held back to add later."""
    target = tempfile.mkdtemp(prefix="stream-tables-")
    held = []
    for name in STREAMED:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        folder = os.path.join(target, f"{name}.parquet")
        os.makedirs(folder)
        step = (table.num_rows + parts - 1) // parts
        for i in range(parts):
            piece = table.slice(i * step, step)
            path = os.path.join(target, f"held-{name}-{i}.parquet")
            pq.write_table(piece, path)
            held.append((path, os.path.join(folder, f"part-{i}.parquet")))
    for name in OTHER:
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    return target, held


def release(held, count_per_table: int, parts: int):
    """Move the first ``count_per_table`` held files of each table into place."""
    for t in range(len(STREAMED)):
        for i in range(count_per_table):
            src, dst = held[t * parts + i]
            if os.path.exists(src):
                os.replace(src, dst)


def test_streams_resume_without_double_counting(spark):
    source = sf_dir("sf0.01")
    parts = 4
    folder, held = split_tables(source, parts)
    release(held, 2, parts)
    work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.call_counts(spark, folder, f"{work}/counts", files_per_batch=1)
    jobs.agent_hourly(spark, folder, f"{work}/hourly", files_per_batch=1)
    jobs.latest_recording(spark, folder, f"{work}/latest", files_per_batch=1)
    release(held, parts, parts)
    con = duck_for(source)
    counts = jobs.call_counts(spark, folder, f"{work}/counts", files_per_batch=1)
    assert rows_of_spark(counts) == rows_of_duck(con, catalog.CALL_COUNTS_STREAM_SQL)
    hourly = jobs.agent_hourly(spark, folder, f"{work}/hourly", files_per_batch=1)
    assert rows_of_spark(hourly) == rows_of_duck(con, catalog.AGENT_HOURLY_STREAM_SQL)
    latest = jobs.latest_recording(spark, folder, f"{work}/latest", files_per_batch=1)
    assert rows_of_spark(latest) == rows_of_duck(con, catalog.LATEST_RECORDING_STREAM_SQL)


def test_a_batch_touches_the_leads_that_it_can_change(spark):
    # made-up leads: key k1 has two, lead 3 points to a call that is stored for lead 1
    leads = spark.createDataFrame([(1, "k1", 10), (2, "k1", 20), (3, "k3", 11), (4, "k4", None), (5, None, 50)], "lead_pk long, result_id string, last_attempt_pk long")

    def touched(name, rows, schema):
        return sorted(r.lead_pk for r in jobs.touched_leads(leads, name, spark.createDataFrame(rows, schema)).collect())

    calls = "attempt_pk long, lead_pk long"
    assert touched("call_attempts", [(11, 1), (11, 1)], calls) == [1, 2, 3]
    assert touched("call_attempts", [(99, 4), (50, 5), (None, None)], calls) == [4]
    assert touched("recordings", [(20,), (None,)], "attempt_pk long") == [1, 2]
    assert touched("recordings", [], "attempt_pk long") == []
    assert touched("leads", [("k4",), (None,)], "result_id string") == [4]


def test_an_unchanged_snapshot_is_published_without_a_copy(spark):
    source = os.path.join(sf_dir("sf0.001"), "report.parquet")
    store = ReportStore(spark, tempfile.mkdtemp(prefix="report-store-"), seed=source)
    store.publish_again("first")
    store.publish_again("second")
    again = ReportStore(spark, store.root, seed=source)
    assert [(p.version, p.path, p.label) for p in again.history()] == [(1, source, "first"), (2, source, "second")]
    assert again.read().count() == again.size()[0] == spark.read.parquet(source).count()
    empty = ReportStore(spark, tempfile.mkdtemp(prefix="report-store-"))
    empty.publish_again("nothing yet")
    assert empty.read().count() == 0 and empty.labels() == {"nothing yet"}


def _without_address(rows):
    return sorted((r[1:] for r in rows.elements()), key=repr)


def test_report_sync_stream_equals_one_upsert(spark):
    source = sf_dir("sf0.001")
    parts = 2
    folder, held = split_tables(source, parts)
    release(held, parts, parts)
    work = tempfile.mkdtemp(prefix="stream-report-")
    got = jobs.report_sync(spark, folder, work, os.path.join(folder, "report.parquet"), files_per_batch=1)
    con = duck_for(source)
    want = rows_of_spark(catalog.report_upsert(spark, source))
    assert _without_address(rows_of_spark(got)) == _without_address(want)
    old_max = max(r[0] for r in rows_of_duck(con, "SELECT sheet_row FROM report").elements())
    # two batches for each of the three streams, each with its snapshot
    assert len(ReportStore(spark, f"{work}/report").labels()) == len(STREAMED) * parts
    original = {r[0] for r in rows_of_duck(con, "SELECT sheet_row FROM report").elements()}
    added = [r[0] for r in rows_of_spark(got).elements() if r[0] not in original]
    assert len(added) == len(set(added)) and all(a > old_max for a in added)
