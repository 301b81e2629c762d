"""The dialer extract's joins and grouping in plain Python loops, for small table folders."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from leadsync.config import ReportRules


def _signed_up(text: str | None) -> dt.datetime | None:
    parts = re.fullmatch("([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", text or "")
    try:
        return dt.datetime(*(int(p) for p in reversed(parts.groups()))) if parts else None
    except ValueError:
        return None


def plain_lines(folder: str, rules: ReportRules = ReportRules()) -> list[tuple]:
    """(result_id, last_called_at, file_name, call_count) of every line of the extract."""

    def rows(name: str) -> list[dict]:
        return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()

    codes, attempts, recorded = defaultdict(list), defaultdict(list), defaultdict(list)
    for code in rows("result_codes"):
        if code["campaign_pk"] == rules.campaign:
            codes[code["result_code"].rstrip(" ")].append((code["export_code"], code["caption"], code["result_code"]))
    history = Counter()
    for attempt in rows("call_attempts"):
        attempts[attempt["attempt_pk"]].append(attempt)
        history[attempt["lead_pk"]] += 1
    for recording in rows("recordings"):
        if recording["ended_at"] is not None:
            recorded[recording["attempt_pk"], recording["project_pk"]].append((recording["ended_at"], recording["file_name"]))
    agents = {a["agent_pk"]: (a["first_name"], a["infix"], a["last_name"]) for a in rows("agents")}

    calls = defaultdict(list)
    for lead in rows("leads"):
        signed_up = _signed_up(lead["signup_date_raw"])
        due = signed_up is not None and signed_up >= rules.signup_cutoff
        if not due or lead["result_id"] is None or lead["required_marker"] is None or lead["last_result_code"] is None:
            continue
        if lead["imported_at"] is None or lead["imported_at"].date() > rules.as_of_date:
            continue
        own = tuple(lead[c] for c in ("recruiter", "signup_date_raw", "amount_override_raw", "amount_raw", "required_marker", "remark", "sys_status"))
        for code in codes.get(lead["last_result_code"].rstrip(" "), ()):
            for attempt in attempts.get(lead["last_attempt_pk"]) or [{"attempt_pk": None, "project_pk": None, "agent_pk": None, "finished_at": None}]:
                ended = recorded.get((attempt["attempt_pk"], attempt["project_pk"]), [])
                last = max((end for end, _ in ended), default=None)
                for file_name in [name for end, name in ended if end == last] or [None]:
                    line = (lead["result_id"], attempt["finished_at"], file_name, own, code, agents.get(attempt["agent_pk"], (None,) * 3))
                    calls[line].append(history[lead["lead_pk"]] if history[lead["lead_pk"]] > 1 else None)
    counted = []
    for (key, called, file_name, *_), counts in calls.items():
        known = [n for n in counts if n is not None]
        counted.append((key, called, None if file_name is None else file_name.strip(" "), sum(known) if known else 1))
    return counted
