"""The extract and the lead report against plain Python, and their plans."""

from __future__ import annotations

import pytest

from leadsync import catalog
from leadsync.plans.extract import LEAD_STATUS_CALLS_SQL, lead_status_calls
from leadsync.plans.report import lead_report
from tests.conftest import assert_same_rows, sf_dir
from tests.plain_extract import plain_lines


def test_lead_status_calls(tables001, duck001):
    assert_same_rows(lead_status_calls(tables001), duck001, LEAD_STATUS_CALLS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_and_report_equal_plain_python(spark, folder):
    lines = plain_lines(sf_dir(folder))
    got = catalog.lead_extract(spark, sf_dir(folder)).select("result_id", "last_called_at", "file_name", "call_count")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(lines, key=repr)
    # a key's row in the report is its newest call
    newest = {}
    for key, called, _, _ in lines:
        newest[key] = max(newest.get(key) or called, called or newest.get(key)) if called or newest.get(key) else None
    report = catalog.lead_report(spark, sf_dir(folder)).select("result_id", "last_called_at").collect()
    assert dict(map(tuple, report)) == newest and len(report) == len(newest)


def test_lead_report_unique_and_stable_under_repartitioning(spark, tables001):
    df = lead_report(tables001)
    assert df.count() == df.select("result_id").distinct().count()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = lead_report(tables001)
        assert sorted(map(tuple, df.collect()), key=repr) == sorted(map(tuple, other.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_lead_report_plan_has_no_python_or_cartesian(tables001, capsys):
    lead_report(tables001).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters" in plan
