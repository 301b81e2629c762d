"""SQL text helpers for the reference SQL the tests run on DuckDB.

The reference SQL of each job restates, in plain relational form, what the
job returns; tests run it on DuckDB over the same tables and compare. These
helpers build the few expressions every statement repeats, so the parameters
(run time, window, campaign, client) appear once.
"""

from __future__ import annotations

from leadsync.config import CAPTION_OVERRIDES, LOST_CODES, ORDER_STATUS_LABELS, REACHED_CODES, REASON_CODES

AS_OF = "TIMESTAMP '2025-06-30 12:00:00'"
DAYS_BACK = 28
CAMPAIGN = 18
CLIENT = 11
BASE_URL = "https://recordings.example/"


def in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


LOST = in_list(LOST_CODES)
REASON = in_list(REASON_CODES)
REACHED = in_list(REACHED_CODES)


def strict_date(col: str) -> str:
    """Date of strict d-M-yyyy text, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%d-%m-%Y') AS DATE) END)"
    )


def in_signup_window(col: str, as_of: str = AS_OF, days_back: int = DAYS_BACK) -> str:
    return f"(CAST({strict_date(col)} AS TIMESTAMP) >= {as_of} - INTERVAL {days_back} DAY)"


def cents(col: str) -> str:
    stripped = f"replace(replace({col}, ',', ''), '.', '')"
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN regexp_full_match({stripped}, '\\s*') THEN 0 "
        f"ELSE TRY_CAST(regexp_extract({stripped}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) END)"
    )


def whole_number(col: str) -> str:
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN regexp_full_match({col}, '\\s*') THEN 0 "
        f"ELSE TRY_CAST(regexp_extract({col}, '^\\s*(-?[0-9]+)\\s*$', 1) AS INTEGER) END)"
    )


def agent_name(first: str, infix: str, last: str) -> str:
    f = f"coalesce(trim({first}), '')"
    i = f"coalesce(trim({infix}), '')"
    l_ = f"coalesce(trim({last}), '')"
    return (
        f"(CASE WHEN {infix} IS NOT NULL AND trim({infix}) = '' THEN {f} || ' ' || {l_} "
        f"ELSE {f} || ' ' || {i} || ' ' || {l_} END)"
    )


def status_label(col: str) -> str:
    whens = " ".join(f"WHEN {col} = {k} THEN '{v}'" for k, v in ORDER_STATUS_LABELS)
    return f"(CASE {whens} END)"


def caption(status: str, caption_col: str) -> str:
    whens = " ".join(f"WHEN {status} = '{k}' THEN '{v}'" for k, v in CAPTION_OVERRIDES)
    return f"(CASE {whens} ELSE {caption_col} END)"


def unicode_trim(col: str) -> str:
    edge = "[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]"
    return f"regexp_replace({col}, '^{edge}+|{edge}+$', '', 'g')"


def recording_url(col: str, base: str = BASE_URL) -> str:
    f = f"trim({col})"
    p = f"split_part({f}, '-', 1)"
    return (
        f"(CASE WHEN {f} IS NULL OR {f} = '' THEN '' ELSE "
        f"'{base}' || substr({p}, 1, 4) || '-' || substr({p}, 5, 2) || '-' || substr({p}, 7, 2) "
        f"|| '/' || {f} || '.mp3' END)"
    )


def iso_quarter(d: str) -> str:
    return f"quarter({d} + CAST(4 - isodow({d}) AS INTEGER))"


def render_date(d: str) -> str:
    return f"coalesce(strftime({d}, '%d-%m-%Y'), '')"


def render_minute(ts: str) -> str:
    return f"coalesce(strftime({ts}, '%d-%m-%Y %H:%M'), '')"


def render_int(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), '')"


def render_text(c: str) -> str:
    return f"coalesce({c}, '')"


def with_parameters(text: str, as_of: str) -> str:
    """The same statement for another run time (``'2025-06-01 12:00:00'``)."""
    return text.replace(AS_OF, f"TIMESTAMP '{as_of}'")
