"""Extract, report and upsert on small tables made up for the tests, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from leadsync import schemas
from leadsync.config import ReportRules
from leadsync.plans.extract import lead_extract
from leadsync.plans.report import lead_report
from leadsync.plans.sync import run_upsert
from leadsync.sources.report_store import ReportStore
from leadsync.sources.tables import FrameTables

CALLED = dt.datetime(2025, 6, 20, 14, 5, 30)
IMPORTED = dt.datetime(2025, 6, 10, 8)

# made-up rows: one lead that was called twice, its last call recorded, and its order
LEAD = {
    "lead_pk": 1, "result_id": "500", "recruiter": "WR0001", "signup_date_raw": "9-06-2025", "amount_raw": "750", "amount_override_raw": None,
    "remark": "belt later", "required_marker": "x", "sys_status": 2, "last_attempt_pk": 11, "last_result_code": "100 ", "imported_at": IMPORTED,
}
ATTEMPTS = [
    {"attempt_pk": 10, "lead_pk": 1, "agent_pk": 7, "project_pk": 18, "finished_at": dt.datetime(2025, 6, 29, 9)},
    {"attempt_pk": 11, "lead_pk": 1, "agent_pk": 7, "project_pk": 18, "finished_at": CALLED},
]
RECORDING = {"attempt_pk": 11, "project_pk": 18, "ended_at": CALLED, "file_name": "20250620-140530-11-1 "}
ORDER = {"id": 1, "external_id": "500", "branch_id": 3, "client_project_id": 30, "order_status_id": 4, "ordered_at": IMPORTED}
TABLES = {
    "leads": [LEAD],
    "call_attempts": ATTEMPTS,
    "agents": [{"agent_pk": 7, "first_name": " Ada", "infix": "van", "last_name": "Dam "}],
    "result_codes": [
        {"campaign_pk": 18, "result_code": code, "export_code": export, "caption": caption}
        for code, export, caption in (("100", "OK ", "Akkoord"), ("200", "OM", "Omzetting"), ("204", "AF", "Afgezegd"), ("300", "GG", "Geen gehoor"), ("301", "VM", "Ingesproken"))
    ]
    + [{"campaign_pk": 19, "result_code": "100", "export_code": "ANDERS", "caption": "Andere campagne"}],
    "recordings": [RECORDING, RECORDING | {"ended_at": CALLED - dt.timedelta(hours=1), "file_name": "older"}, RECORDING | {"project_pk": 19, "ended_at": dt.datetime(2025, 6, 21), "file_name": "other project"}],
    "bo_orders": [ORDER],
    "bo_branches": [{"id": 3, "name": "\tNoord "}, {"id": 4, "name": "Zuid"}],
    "bo_projects": [{"id": 30, "client_id": 11, "name": "a"}, {"id": 31, "client_id": 12, "name": "b"}],
    "bo_charities": [{"id": 11, "name": "a"}, {"id": 12, "name": "b"}],
    "bo_order_statuses": [{"id": i, "name": str(i)} for i in range(1, 6)],
}


@pytest.fixture
def tables(spark):
    def made(**changed):
        frames = {}
        for name, rows in (TABLES | changed).items():
            schema = schemas.ALL_TABLES[name]
            frames[name] = spark.createDataFrame([tuple(row[f] for f in schema.fieldNames()) for row in rows], schema)
        return FrameTables(frames)

    return made


LINE = {
    "result_id": "500", "recruiter": "WR0001", "agent_name": "Ada van Dam", "signup_date_raw": "9-06-2025", "last_called_at": CALLED, "status": "OK",
    "status_caption": "Akkoord", "donation_amount": 750, "call_count": 2, "remark": "belt later", "attrition_reason": None, "reached": "Ja", "attrition": "Nee",
    "file_name": "20250620-140530-11-1",
}


def _lines(tables):
    return sorted((r.asDict() for r in lead_extract(tables).collect()), key=repr)


def test_a_lead_and_its_last_call_make_one_line(tables):
    assert _lines(tables()) == [LINE]


@pytest.mark.parametrize(
    "lead",
    [
        {"result_id": None},
        {"required_marker": None},
        {"last_result_code": "101"},
        {"last_result_code": None},
        {"signup_date_raw": "02-06-2025"},  # 28 days before the run, but at midnight
        {"signup_date_raw": "2025-06-09"},
        {"imported_at": dt.datetime(2025, 7, 1)},
    ],
)
def test_leads_that_are_not_due_have_no_line(tables, lead):
    assert _lines(tables(leads=[LEAD | lead])) == []


@pytest.mark.parametrize(
    "lead, line",
    [
        ({"signup_date_raw": "03-06-2025", "imported_at": dt.datetime(2025, 6, 30, 23, 59)}, {"signup_date_raw": "03-06-2025"}),
        ({"amount_override_raw": "1.250,00"}, {"donation_amount": 125_000}),
        ({"last_result_code": "204"}, {"status": "AF", "status_caption": "Afgezegd", "remark": None, "attrition_reason": "belt later", "attrition": "Ja"}),
        ({"last_result_code": "204", "sys_status": 1}, {"status": "AF", "status_caption": "Afgezegd", "remark": None, "attrition_reason": "belt later", "attrition": "Loopt nog"}),
        ({"last_result_code": "200", "amount_override_raw": "4,99"}, {"status": "OM", "status_caption": "Omzetting", "donation_amount": 499, "remark": None, "attrition_reason": "belt later", "attrition": "Ja"}),
        ({"last_result_code": "200", "amount_override_raw": "5,00"}, {"status": "OM", "status_caption": "Omzetting", "donation_amount": 500, "remark": None, "attrition_reason": "belt later"}),
        ({"last_result_code": "301", "sys_status": 1}, {"status": "VM", "status_caption": "Ingesproken", "reached": "Loopt nog", "attrition": "Loopt nog"}),
        ({"last_result_code": "301"}, {"status": "VM", "status_caption": "Ingesproken", "reached": "Nee"}),
        ({"last_attempt_pk": 99}, {"agent_name": "  ", "last_called_at": None, "file_name": None}),
    ],
)
def test_each_rule_shows_in_the_line(tables, lead, line):
    assert _lines(tables(leads=[LEAD | lead])) == [LINE | line]


def test_leads_equal_in_all_shown_columns_merge_and_add_up(tables):
    copies = [ATTEMPTS[0] | {"lead_pk": 2, "attempt_pk": pk} for pk in (20, 21, 22)]
    assert _lines(tables(leads=[LEAD, LEAD | {"lead_pk": 2}], call_attempts=ATTEMPTS + copies)) == [LINE | {"call_count": 5}]
    two = _lines(tables(leads=[LEAD, LEAD | {"lead_pk": 2, "recruiter": "WR0002"}], call_attempts=ATTEMPTS + copies))
    assert [(r["recruiter"], r["call_count"]) for r in two] == [("WR0001", 2), ("WR0002", 3)]


def test_copies_and_ties_of_the_last_call_count_each_time(tables):
    # the history has three rows, each joined to both copies of the last attempt
    assert _lines(tables(call_attempts=[*ATTEMPTS, ATTEMPTS[1]])) == [LINE | {"call_count": 6}]
    # recordings that end together: one line for each name, and equal names count twice
    tied = [RECORDING, RECORDING, RECORDING | {"file_name": "20250620-140530-11-2"}]
    assert {r["file_name"]: r["call_count"] for r in _lines(tables(recordings=tied))} == {"20250620-140530-11-1": 4, "20250620-140530-11-2": 2}
    # a single call is no repeat
    assert _lines(tables(call_attempts=ATTEMPTS[1:])) == [LINE | {"call_count": 1}]


ROW = {
    "result_id": "500", "recruiter": "WR0001", "agent_name": "Ada van Dam", "signup_date": dt.date(2025, 6, 9), "last_called_at": CALLED, "branch": "Noord", "status": "OK",
    "status_caption": "Akkoord", "donation_amount": 750, "call_count": 2, "remark": "belt later", "attrition_reason": None, "reached": "Ja", "attrition": "Nee",
    "recording_url": "https://recordings.example/2025-06-20/20250620-140530-11-1.mp3", "order_status": "Goedgekeurd", "iso_week": 24, "signup_month": 6, "iso_year": 2025, "iso_quarter": 2,
}


def _report(tables):
    return [r.asDict() for r in lead_report(tables).collect()]


def test_report_row(tables):
    assert _report(tables()) == [ROW]


def test_a_key_with_several_orders_has_one_row(tables):
    orders = [ORDER, ORDER | {"id": 2, "branch_id": 4, "order_status_id": 2}, ORDER | {"id": 3, "client_project_id": 31, "order_status_id": 1}, ORDER | {"id": 4, "order_status_id": 1, "ordered_at": dt.datetime(2025, 6, 1, 23)}]
    assert _report(tables(bo_orders=orders)) == [ROW | {"order_status": "Afval"}]
    assert _report(tables(bo_orders=orders[2:])) == [ROW | {"order_status": None, "branch": None}]


def test_statuses_escalate_after_six_calls(tables):
    lead = LEAD | {"last_result_code": "300"}
    more = [ATTEMPTS[0] | {"attempt_pk": pk} for pk in range(20, 24)]
    shown = [(r["status"], r["status_caption"]) for n in (3, 4) for r in _report(tables(leads=[lead], call_attempts=ATTEMPTS + more[:n]))]
    assert shown == [("GG", "Geen gehoor"), ("999", "Max belpogingen 8")]
    assert _report(tables(leads=[LEAD | {"last_result_code": "301"}]))[0]["status_caption"] == "Voicemail"


def test_the_newest_call_of_a_key_is_shown(tables):
    later = ATTEMPTS[1] | {"attempt_pk": 12, "lead_pk": 2, "finished_at": CALLED + dt.timedelta(days=1)}
    other = LEAD | {"lead_pk": 2, "recruiter": "WR0009", "last_attempt_pk": 12}
    never = LEAD | {"lead_pk": 3, "recruiter": "WR0000", "last_attempt_pk": None}
    (row,) = _report(tables(leads=[never, LEAD, other], call_attempts=[*ATTEMPTS, later]))
    assert (row["recruiter"], row["last_called_at"], row["call_count"]) == ("WR0009", later["finished_at"], 1)


def test_upsert_writes_into_rows_of_the_window_only(spark, tables):
    shown = ["500", "WR0001", "Ada van Dam", "09-06-2025", "20-06-2025 14:05", "Noord", "OK", "Akkoord", "750", "2", "belt later", "", "Ja", "Nee", ROW["recording_url"], "Goedgekeurd", "24", "6", "2025", "2"]
    old = ["500", None, None, "10-06-2025", *[None] * 16]
    rows = [(2, *old, "kept"), (5, *old[:3], "01-05-2025", *old[4:], "too old"), (6, "501", *old[1:], None), (9, *old, None)]
    seed = tempfile.mkdtemp(prefix="seed-") + "/report"
    spark.createDataFrame(rows, schemas.REPORT).write.parquet(seed)
    store = ReportStore(spark, tempfile.mkdtemp(prefix="store-") + "/s", seed=seed)
    result = run_upsert(store, tables(leads=[LEAD, LEAD | {"result_id": "502"}]), ReportRules())
    assert (result.updated_rows, result.appended_rows) == (2, 1)
    want = [(2, *shown, "kept"), rows[1], rows[2], (9, *shown, None), (10, "502", *shown[1:5], "", *shown[6:15], "", *shown[16:], "")]
    assert [tuple(r) for r in store.read().orderBy("sheet_row").collect()] == want
