"""Business rules of the report as column expressions.

The first matching branch wins and a NULL condition does not match, exactly
as ``when`` chains behave. Codes are compared after removing trailing spaces,
as the dialer database does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadsync.config import IN_PROGRESS, NO, YES, ReportRules
from leadsync.functions.amounts import cents


def code_of(raw_code: Column) -> Column:
    return F.rtrim(raw_code)


def order_status_label(status_id: Column, rules: ReportRules) -> Column:
    """Report label of a back-office order status id; NULL for other ids."""
    expr = None
    for sid, label in rules.order_status_labels:
        expr = (F.when if expr is None else expr.when)(status_id == F.lit(sid), F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def reason_split(code: Column, text: Column, rules: ReportRules) -> tuple[Column, Column]:
    """(remark, attrition_reason): the text goes to one of them by outcome code."""
    is_reason = code_of(code).isin(*rules.reason_codes)
    remark = F.when(is_reason, F.lit(None).cast("string")).otherwise(text)
    reason = F.when(is_reason, text).otherwise(F.lit(None).cast("string"))
    return remark, reason


def reached_flag(code: Column, sys_status: Column, rules: ReportRules) -> Column:
    """'Ja' for a reaching outcome, else 'Loopt nog' while being called, else 'Nee'."""
    return (
        F.when(code_of(code).isin(*rules.reached_codes), F.lit(YES))
        .when(sys_status == rules.in_progress_status, F.lit(IN_PROGRESS))
        .otherwise(F.lit(NO))
    )


def attrition_flag(code: Column, sys_status: Column, override: Column, base: Column, rules: ReportRules) -> Column:
    """'Ja' for a finished lead that is lost or whose amount dropped below the threshold.

    The base amount counts even when the override is at or above the
    threshold; a NULL amount never counts as low.
    """
    c = code_of(code)
    finished = sys_status.isNotNull() & (sys_status != rules.in_progress_status)
    low = (override.isNotNull() & (cents(override) < rules.low_amount_cents)) | (
        base.isNotNull() & (cents(base) < rules.low_amount_cents)
    )
    lost = c.isin(*rules.lost_codes) | ((c == "200") & F.coalesce(low, F.lit(False)))
    return (
        F.when(finished & lost, F.lit(YES))
        .when(sys_status == rules.in_progress_status, F.lit(IN_PROGRESS))
        .otherwise(F.lit(NO))
    )


def escalate_status(status: Column, calls: Column, rules: ReportRules) -> Column:
    """No-answer and busy statuses become the escalated code after enough calls."""
    hit = status.isin(*rules.escalate_statuses) & (calls >= rules.escalate_min_calls)
    return F.when(hit, F.lit(rules.escalated_status)).otherwise(status)


def override_caption(status: Column, caption: Column, rules: ReportRules) -> Column:
    """Fixed captions for voicemail, maximum attempts and call-back statuses."""
    expr = None
    for code, text in rules.caption_overrides:
        expr = (F.when if expr is None else expr.when)(status == F.lit(code), F.lit(text))
    return expr.otherwise(caption)
