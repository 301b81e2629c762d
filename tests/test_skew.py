"""Hot keys: one lead, one call and one report key each holding a third of their table.

The tables are copies of sf0.001 with made-up extra rows: a third of all call
attempts become stored copies of one window lead's last attempt, a third of
all recordings become tied newest recordings of that call, and a third of the
report rows carry one key. The jobs must give the same rows as their SQL.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from leadsync import catalog
from leadsync.plans import quality, upsert
from tests.conftest import assert_same_rows, duck_for, sf_dir, with_lead_report
from tests.plain_extract import plain_lines


def _repeat(table: pa.Table, row: int, times: int) -> pa.Table:
    return pa.concat_tables([table] + [table.slice(row, 1)] * times)


@pytest.fixture(scope="module")
def skewed_folder(spark):
    source = sf_dir("sf0.001")
    target = tempfile.mkdtemp(prefix="skewed-")
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(source, name), os.path.join(target, name))
    # a window lead whose last attempt has a newest recording
    window = catalog.lead_status_calls(spark, source).select("lead_pk", "result_id")
    recorded = catalog.join_latest_recording(spark, source).where("ended_at IS NOT NULL")
    pick = window.join(recorded, "lead_pk").orderBy("lead_pk").first()
    hot_key, pointer = pick.result_id, pick.attempt_pk

    attempts = pq.read_table(os.path.join(source, "call_attempts.parquet"))
    idx = pc.index(attempts["attempt_pk"], pointer).as_py()
    attempts = _repeat(attempts, idx, attempts.num_rows // 2)
    pq.write_table(attempts, os.path.join(target, "call_attempts.parquet"))

    recordings = pq.read_table(os.path.join(source, "recordings.parquet"))
    project = attempts["project_pk"][idx].as_py()
    newest = pick.ended_at
    hit = pc.and_(
        pc.and_(pc.equal(recordings["attempt_pk"], pointer), pc.equal(recordings["project_pk"], project)),
        pc.equal(recordings["ended_at"], pa.scalar(newest, recordings.schema.field("ended_at").type)),
    )
    top = pc.index(pc.cast(hit, pa.int8()), 1).as_py()
    recordings = _repeat(recordings, top, recordings.num_rows // 2)
    pq.write_table(recordings, os.path.join(target, "recordings.parquet"))

    rep = pq.read_table(os.path.join(source, "report.parquet"))
    extra = rep.slice(0, rep.num_rows // 2)
    start = pc.max(rep["sheet_row"]).as_py() + 1
    extra = extra.set_column(0, "sheet_row", pa.array(range(start, start + extra.num_rows), pa.int64()))
    extra = extra.set_column(1, "result_id", pa.array([hot_key] * extra.num_rows, pa.string()))
    pq.write_table(pa.concat_tables([rep, extra]), os.path.join(target, "report.parquet"))
    return target


@pytest.mark.parametrize(
    "name, sql_text",
    [
        ("report_upsert", upsert.REPORT_UPSERT_SQL),
        ("report_validation", quality.REPORT_VALIDATION_SQL),
        ("join_latest_recording", catalog.JOIN_LATEST_RECORDING_SQL),
        ("count_repeat_calls", catalog.COUNT_REPEAT_CALLS_SQL),
    ],
)
def test_hot_keys_give_the_same_rows(spark, skewed_folder, name, sql_text):
    df = getattr(catalog, name)(spark, skewed_folder)
    assert_same_rows(df, with_lead_report(duck_for(skewed_folder), catalog.lead_report(spark, skewed_folder)), sql_text)


def test_extract_with_hot_keys_equals_plain_python(spark, skewed_folder):
    lines = catalog.lead_extract(spark, skewed_folder).select("result_id", "last_called_at", "file_name", "call_count")
    assert sorted(map(tuple, lines.collect()), key=repr) == sorted(plain_lines(skewed_folder), key=repr)
