"""Every job with reference SQL, run on sf0.01 and compared row for row with DuckDB."""

from __future__ import annotations

import pytest

from leadsync import catalog
from leadsync.plans import extract, quality, summaries, upsert
from tests.conftest import assert_same_rows, duck_for, sf_dir, with_lead_report

ORACLES = {
    "scan_report": catalog.SCAN_REPORT_SQL,
    "report_row_address": catalog.REPORT_ROW_ADDRESS_SQL,
    "filter_tenant": catalog.FILTER_TENANT_SQL,
    "filter_required": catalog.FILTER_REQUIRED_SQL,
    "filter_imported": catalog.FILTER_IMPORTED_SQL,
    "filter_order_window": catalog.FILTER_ORDER_WINDOW_SQL,
    "filter_signup_window": catalog.FILTER_SIGNUP_WINDOW_SQL,
    "filter_report_window": upsert.FILTER_REPORT_WINDOW_SQL,
    "order_status_label": catalog.ORDER_STATUS_LABEL_SQL,
    "donation_amount": catalog.DONATION_AMOUNT_SQL,
    "amount_to_cents": catalog.AMOUNT_TO_CENTS_SQL,
    "reason_split": catalog.REASON_SPLIT_SQL,
    "reached_flag": catalog.REACHED_FLAG_SQL,
    "attrition_flag": catalog.ATTRITION_FLAG_SQL,
    "escalate_status": catalog.ESCALATE_STATUS_SQL,
    "override_caption": catalog.OVERRIDE_CAPTION_SQL,
    "agent_full_name": catalog.AGENT_FULL_NAME_SQL,
    "trim_text": catalog.TRIM_TEXT_SQL,
    "recording_url": catalog.RECORDING_URL_SQL,
    "parse_dates_strict": catalog.PARSE_DATES_STRICT_SQL,
    "parse_dates_mixed": catalog.PARSE_DATES_MIXED_SQL,
    "iso_calendar": catalog.ISO_CALENDAR_SQL,
    "iso_quarter": catalog.ISO_QUARTER_SQL,
    "order_branch_lookup": catalog.ORDER_BRANCH_LOOKUP_SQL,
    "order_status_lookup": catalog.ORDER_STATUS_LOOKUP_SQL,
    "join_last_attempt": catalog.JOIN_LAST_ATTEMPT_SQL,
    "join_agent": catalog.JOIN_AGENT_SQL,
    "join_result_code": catalog.JOIN_RESULT_CODE_SQL,
    "join_call_counts": catalog.JOIN_CALL_COUNTS_SQL,
    "join_latest_recording": catalog.JOIN_LATEST_RECORDING_SQL,
    "enrich_order_status": catalog.ENRICH_ORDER_STATUS_SQL,
    "enrich_branch": catalog.ENRICH_BRANCH_SQL,
    "count_repeat_calls": catalog.COUNT_REPEAT_CALLS_SQL,
    "max_recording_time": catalog.MAX_RECORDING_TIME_SQL,
    "lead_status_calls": extract.LEAD_STATUS_CALLS_SQL,
    "first_call_delay": summaries.FIRST_CALL_DELAY_SQL,
    "render_cells": upsert.RENDER_CELLS_SQL,
    "distinct_report_keys": upsert.DISTINCT_REPORT_KEYS_SQL,
    "semi_existing": upsert.SEMI_EXISTING_SQL,
    "anti_new": upsert.ANTI_NEW_SQL,
    "join_row_address": upsert.JOIN_ROW_ADDRESS_SQL,
    "filter_valid_address": upsert.FILTER_VALID_ADDRESS_SQL,
    "sort_updates": upsert.SORT_UPDATES_SQL,
    "cell_changes": upsert.CELL_CHANGES_SQL,
    "align_to_header": upsert.ALIGN_TO_HEADER_SQL,
    "sink_update_rows": upsert.SINK_UPDATE_ROWS_SQL,
    "sink_append_rows": upsert.SINK_APPEND_ROWS_SQL,
    "report_upsert": upsert.REPORT_UPSERT_SQL,
    "report_upsert_all_scope": upsert.REPORT_UPSERT_ALL_SCOPE_SQL,
    "sync_reports": upsert.SYNC_REPORTS_SQL,
    "report_run_diff": upsert.REPORT_RUN_DIFF_SQL,
    "lead_rejects": quality.LEAD_REJECTS_SQL,
    "report_validation": quality.REPORT_VALIDATION_SQL,
    "shared_result_ids": quality.SHARED_RESULT_IDS_SQL,
    "lead_order_reconciliation": quality.LEAD_ORDER_RECONCILIATION_SQL,
    "weekly_recruitment_summary": summaries.WEEKLY_RECRUITMENT_SUMMARY_SQL,
    "branch_order_status_summary": summaries.BRANCH_ORDER_STATUS_SUMMARY_SQL,
    "agent_call_activity": summaries.AGENT_CALL_ACTIVITY_SQL,
    "lead_call_history": summaries.LEAD_CALL_HISTORY_SQL,
    "dangling_attempt_pointers": quality.DANGLING_ATTEMPT_POINTERS_SQL,
    "recording_name_problems": quality.RECORDING_NAME_PROBLEMS_SQL,
    "call_counts_stream": catalog.CALL_COUNTS_STREAM_SQL,
    "agent_hourly_stream": catalog.AGENT_HOURLY_STREAM_SQL,
    "latest_recording_stream": catalog.LATEST_RECORDING_STREAM_SQL,
    "scan_dialer": "SELECT * FROM leads",
    "scan_backoffice": "SELECT * FROM bo_orders",
    "agent_outcome_mix": summaries.AGENT_OUTCOME_MIX_SQL,
}


# Plan nodes that must not appear: row-at-a-time Python, and pair-emitting joins.
FORBIDDEN_PLAN_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def duck(spark, sf001):
    return with_lead_report(duck_for(sf001), catalog.lead_report(spark, sf001))


@pytest.fixture(scope="module")
def odd_duck(spark):
    return with_lead_report(duck_for(sf_dir("odd")), catalog.lead_report(spark, sf_dir("odd")))


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(name, spark, sf001, duck, capsys):
    df = getattr(catalog, name)(spark, sf001)
    assert_same_rows(df, duck, ORACLES[name])
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan], plan[:2000]


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_on_odd_tables(name, spark, odd_duck):
    """The same comparison on the small tables with NULLs, repeated rows and repeated keys."""
    assert_same_rows(getattr(catalog, name)(spark, sf_dir("odd")), odd_duck, ORACLES[name])
