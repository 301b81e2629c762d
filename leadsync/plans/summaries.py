"""Summaries for the call-centre team: recruitment, branches, agents, call history.

All are grouped aggregates with map-side combining. The approximate ones use
Spark's HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches, which merge per task and never gather a
group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsync.config import IN_PROGRESS, YES
from leadsync.functions.dates import iso_week, iso_year, strict_date
from leadsync.plans import sql_text as sql

# Relative standard deviation asked of the distinct-count sketch: well inside
# a 5% error for nearly all groups and 10% for all.
DISTINCT_RSD = 0.01
# Below this many distinct values the count is computed exactly.
EXACT_BELOW = 100
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def weekly_recruitment_summary(lead_report: DataFrame) -> DataFrame:
    """Per ISO week and recruiter: leads, reached, attrition, in progress, donation total."""
    return lead_report.groupBy("iso_year", "iso_week", "recruiter").agg(
        F.count(F.lit(1)).alias("leads"),
        _count_if(F.col("reached") == YES).alias("reached"),
        _count_if(F.col("attrition") == YES).alias("attrition"),
        _count_if(F.col("attrition") == IN_PROGRESS).alias("in_progress"),
        F.sum(F.col("donation_amount").cast("long")).alias("donation_cents"),
    )


def branch_order_status_summary(lead_report: DataFrame) -> DataFrame:
    """Per branch and order status: leads and attrition count."""
    return lead_report.groupBy("branch", "order_status").agg(
        F.count(F.lit(1)).alias("leads"),
        _count_if(F.col("attrition") == YES).alias("attrition"),
    )


def agent_call_activity(attempts: DataFrame) -> DataFrame:
    """Per agent and call day: distinct attempts and distinct leads, over all history."""
    calls = attempts.where(F.col("finished_at").isNotNull()).select(
        "agent_pk", F.to_date("finished_at").alias("call_date"), "attempt_pk", "lead_pk"
    )
    return calls.groupBy("agent_pk", "call_date").agg(
        F.count_distinct("attempt_pk").alias("calls"), F.count_distinct("lead_pk").alias("leads")
    )


def lead_call_history(attempts: DataFrame) -> DataFrame:
    """Per lead: distinct attempts, first and last call time, distinct agents.

    Both distinct counts in one aggregate would hold each call several times in a
    task's memory, so each has an aggregate of its own.
    """
    calls = attempts.groupBy("lead_pk").agg(
        F.count_distinct("attempt_pk").alias("attempts"),
        F.min("finished_at").alias("first_call_at"),
        F.max("finished_at").alias("last_call_at"),
    )
    agents = attempts.groupBy("lead_pk").agg(F.count_distinct("agent_pk").alias("agents"))
    return _null_safe_join(calls, agents, ["lead_pk"], "inner")


def first_call_delay(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """(iso_year, iso_week, days_to_first_call, leads): how long after signup new donors are first called.

    Counts leads with a readable signup day. Days are negative for leads called
    before that day, and NULL for leads without a call.
    """
    signed_up = leads.select("lead_pk", strict_date(F.col("signup_date_raw")).alias("_day")).where("_day IS NOT NULL")
    firsts = attempts.groupBy("lead_pk").agg(F.min("finished_at").alias("_first"))
    delayed = signed_up.join(firsts, "lead_pk", "left").withColumn("days_to_first_call", F.date_diff(F.to_date("_first"), "_day"))
    return delayed.groupBy(iso_year(F.col("_day")).alias("iso_year"), iso_week(F.col("_day")).alias("iso_week"), "days_to_first_call").agg(F.count(F.lit(1)).alias("leads"))


def agent_outcome_mix(lead_report: DataFrame) -> DataFrame:
    """Per agent, ISO year and week of the last call, and exported status: how many report leads.

    Shows agents whose calls end unusually often in voicemail, call-backs or
    attrition. Leads never called have no call week and are grouped under
    NULL year and week; NULL agent names and statuses form their own groups.
    """
    called = F.to_date("last_called_at")
    return lead_report.groupBy(
        "agent_name",
        iso_year(called).alias("call_iso_year"),
        iso_week(called).alias("call_iso_week"),
        "status",
    ).agg(
        F.count(F.lit(1)).alias("leads"),
        _count_if(F.col("attrition") == YES).alias("attrition"),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def approx_distinct(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Distinct non-NULL ``value`` per group of ``keys`` (NULL keys form their own group).

    Large groups get the sketch's estimate. Groups the sketch puts below
    twice ``EXACT_BELOW`` are recounted exactly from their distinct pairs,
    so small counts are exact; only those groups' rows take part in that
    second, shuffled pass.
    """
    est = df.groupBy(*keys).agg(F.approx_count_distinct(value, DISTINCT_RSD).alias("_est"))
    small = est.where(F.col("_est") < 2 * EXACT_BELOW).select(*keys)
    pairs = _null_safe_join(df.where(F.col(value).isNotNull()).select(*keys, value), small, keys, "left_semi")
    exact = pairs.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_exact"))
    both = _null_safe_join(est, exact, keys, "left")
    chosen = F.when(F.col("_exact") < EXACT_BELOW, F.col("_exact")).otherwise(F.col("_est"))
    return both.select(*keys, chosen.cast("long").alias(name))


def approx_leads_per_recruiter_week(leads: DataFrame) -> DataFrame:
    """Approximate distinct lead keys per recruiter and ISO signup week, all leads."""
    dated = leads.select("recruiter", "result_id", strict_date(F.col("signup_date_raw")).alias("d")).where(
        F.col("d").isNotNull()
    )
    grouped = dated.select(
        "recruiter", iso_year(F.col("d")).alias("iso_year"), iso_week(F.col("d")).alias("iso_week"), "result_id"
    )
    return approx_distinct(grouped, ["recruiter", "iso_year", "iso_week"], "result_id", "approx_keys")


def approx_distinct_leads_per_agent(attempts: DataFrame) -> DataFrame:
    """Per agent: exact distinct attempts and approximate distinct leads called."""
    calls = attempts.groupBy("agent_pk").agg(F.count_distinct("attempt_pk").alias("calls"))
    approx = approx_distinct(attempts.select("agent_pk", "lead_pk"), ["agent_pk"], "lead_pk", "approx_leads")
    return _null_safe_join(calls, approx, ["agent_pk"], "inner").select("agent_pk", "calls", "approx_leads")


def approx_calls_per_lead_quantiles(attempts: DataFrame) -> DataFrame:
    """Per project: leads and approximate 50th, 90th and 99th percentile of calls per lead."""
    per_lead = attempts.groupBy("project_pk", "lead_pk").agg(F.count(F.lit(1)).alias("c"))
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = per_lead.groupBy("project_pk").agg(F.count(F.lit(1)).alias("leads"), q.alias("_q"))
    return agg.select(
        "project_pk",
        "leads",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


FIRST_CALL_DELAY_SQL = f"""
WITH firsts AS (SELECT lead_pk, MIN(finished_at) AS first_call FROM call_attempts GROUP BY lead_pk),
signed AS (SELECT lead_pk, {sql.strict_date('signup_date_raw')} AS day FROM leads)
SELECT CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(week(day) AS INTEGER) AS iso_week,
       CAST(date_diff('day', day, CAST(first_call AS DATE)) AS INTEGER) AS days_to_first_call, COUNT(*) AS leads
FROM signed LEFT JOIN firsts USING (lead_pk) WHERE day IS NOT NULL GROUP BY ALL
"""

# Reference SQL; ``lead_report`` is the lead report's result.
WEEKLY_RECRUITMENT_SUMMARY_SQL = """
SELECT iso_year, iso_week, recruiter, COUNT(*) AS leads,
       COUNT(*) FILTER (WHERE reached = 'Ja') AS reached,
       COUNT(*) FILTER (WHERE attrition = 'Ja') AS attrition,
       COUNT(*) FILTER (WHERE attrition = 'Loopt nog') AS in_progress,
       CAST(SUM(donation_amount) AS BIGINT) AS donation_cents
FROM lead_report GROUP BY iso_year, iso_week, recruiter
"""

BRANCH_ORDER_STATUS_SUMMARY_SQL = """
SELECT branch, order_status, COUNT(*) AS leads, COUNT(*) FILTER (WHERE attrition = 'Ja') AS attrition
FROM lead_report GROUP BY branch, order_status
"""

AGENT_CALL_ACTIVITY_SQL = """
SELECT agent_pk, CAST(finished_at AS DATE) AS call_date, COUNT(DISTINCT attempt_pk) AS calls,
       COUNT(DISTINCT lead_pk) AS leads
FROM call_attempts WHERE finished_at IS NOT NULL
GROUP BY agent_pk, CAST(finished_at AS DATE)
"""

LEAD_CALL_HISTORY_SQL = """
SELECT lead_pk, COUNT(DISTINCT attempt_pk) AS attempts, MIN(finished_at) AS first_call_at,
       MAX(finished_at) AS last_call_at, COUNT(DISTINCT agent_pk) AS agents
FROM call_attempts GROUP BY lead_pk
"""

# Exact counterparts of the approximate summaries; tests check the error bounds against them.
EXACT_LEADS_PER_RECRUITER_WEEK_SQL = f"""
WITH d AS (SELECT recruiter, result_id, {sql.strict_date('signup_date_raw')} AS d FROM leads)
SELECT recruiter, CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS iso_week,
       COUNT(DISTINCT result_id) AS exact_keys
FROM d WHERE d IS NOT NULL GROUP BY 1, 2, 3
"""

EXACT_DISTINCT_LEADS_PER_AGENT_SQL = """
SELECT agent_pk, COUNT(DISTINCT attempt_pk) AS calls, COUNT(DISTINCT lead_pk) AS exact_leads
FROM call_attempts GROUP BY agent_pk
"""

CALLS_PER_LEAD_SQL = """
SELECT project_pk, lead_pk, COUNT(*) AS c FROM call_attempts GROUP BY project_pk, lead_pk
"""

AGENT_OUTCOME_MIX_SQL = """
SELECT agent_name,
       CAST(isoyear(CAST(last_called_at AS DATE)) AS INTEGER) AS call_iso_year,
       CAST(week(CAST(last_called_at AS DATE)) AS INTEGER) AS call_iso_week,
       status, COUNT(*) AS leads, COUNT(*) FILTER (WHERE attrition = 'Ja') AS attrition
FROM lead_report GROUP BY 1, 2, 3, 4
"""
