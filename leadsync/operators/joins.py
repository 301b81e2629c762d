"""Joins of leads to their calls, agents, outcome codes, recordings and orders.

Every join is an equi-join. Large tables (call attempts, recordings) are first
reduced to the rows the leads can reach, by a semi-join with the leads' key
set; the outer joins that keep every lead then run between two small sides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsync.config import ReportRules
from leadsync.functions.rules import order_status_label
from leadsync.functions.text import agent_full_name
from leadsync.operators.aggregates import count_repeat_calls, latest_recordings, newest_file_names
from leadsync.operators.filters import client_projects, filter_order_window

ATTEMPT_COLUMNS = ("attempt_pk", "agent_pk", "project_pk", "finished_at")


def restrict(big: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``big`` whose ``on`` values occur in ``keys``.

    Spark broadcasts the key set if its size in bytes allows, so that ``big`` is
    filtered where it is read; otherwise both sides are shuffled on the key.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on])
    keyset = keys.select(*on).where(present).distinct()
    return big.join(keyset, on, "left_semi")


def left_join_skipping_null_keys(left: DataFrame, right: DataFrame, cond, key: str) -> DataFrame:
    """``left`` left-joined to ``right``, with rows whose ``key`` is NULL kept out of the shuffle.

    A NULL key never matches, yet a shuffle join sends every NULL-key row to
    the same task; when many rows lack the key (leads never called, calls
    without a recording) that task would hold them all. Those rows bypass
    the join and get NULL right-hand columns. Used for joins of whole
    tables; ``left`` is read twice, so it should be a scan, not a long plan.
    """
    right_fields = [f for f in right.schema.fields]
    matched = left.where(F.col(key).isNotNull()).join(right, cond, "left")
    unmatched = left.where(F.col(key).isNull()).select(
        *left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right_fields]
    )
    return matched.unionByName(unmatched)


def pointed_attempts(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """The call attempts the leads' last-attempt pointers name (copies included)."""
    pointers = leads.select(F.col("last_attempt_pk").alias("attempt_pk"))
    return restrict(attempts.select(*ATTEMPT_COLUMNS), pointers, ["attempt_pk"])


def join_last_attempt(
    leads: DataFrame,
    attempts: DataFrame,
    prune: bool = True,
    pointed: DataFrame | None = None,
) -> DataFrame:
    """Each lead with the attempt its last-attempt pointer names (not the latest by time).

    A stored copy of that attempt gives a second, identical row; a NULL or
    dangling pointer gives NULL attempt columns. ``pointed`` is the result of
    ``pointed_attempts`` when the caller already built it.
    """
    if pointed is not None:
        att = pointed
    elif prune:
        att = pointed_attempts(leads, attempts)
    else:
        att = attempts.select(*ATTEMPT_COLUMNS)
    att = att.withColumnRenamed("attempt_pk", "_attempt")
    cond = F.col("last_attempt_pk") == F.col("_attempt")
    if prune or pointed is not None:
        joined = leads.join(att, cond, "left")
    else:
        joined = left_join_skipping_null_keys(leads, att, cond, "last_attempt_pk")
    return joined.withColumnRenamed("_attempt", "attempt_pk")


def join_agent(rows: DataFrame, agents: DataFrame) -> DataFrame:
    """Adds the agent's name parts and display name for ``agent_pk``; no agent gives '  '."""
    dims = agents.select("agent_pk", "first_name", "infix", "last_name")
    joined = rows.join(dims, "agent_pk", "left")
    return joined.withColumn("agent_name", agent_full_name(F.col("first_name"), F.col("infix"), F.col("last_name")))


def campaign_codes(result_codes: DataFrame, *rules: ReportRules) -> DataFrame:
    return result_codes.where(F.col("campaign_pk").isin(sorted({r.campaign for r in rules}))).select(
        "campaign_pk", "result_code", "export_code", "caption", F.rtrim("result_code").alias("_code")
    )


def join_result_code(leads: DataFrame, result_codes: DataFrame, *rules: ReportRules) -> DataFrame:
    """Leads with the campaign's code row matching their last outcome code.

    Codes match when trailing spaces are ignored (case and leading spaces
    count). Leads with a NULL or unknown code drop out. With the rules of
    several campaigns, a lead gets a row for each that knows its code.
    """
    codes = campaign_codes(result_codes, *rules)
    keyed = leads.withColumn("_code", F.rtrim("last_result_code"))
    return keyed.join(codes, "_code", "inner").drop("_code")


def join_call_counts(
    leads: DataFrame,
    attempts: DataFrame,
    prune: bool = True,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Adds ``repeat_calls``: attempts over all history, NULL for leads called at most once.

    ``keys`` (with lead_pk) names the leads whose calls are counted, when it
    is cheaper to get than ``leads`` itself.
    """
    att = attempts.select("lead_pk")
    if prune:
        att = restrict(att, (leads if keys is None else keys).select("lead_pk"), ["lead_pk"])
    counts = count_repeat_calls(att).withColumnRenamed("n", "repeat_calls")
    return leads.join(counts, "lead_pk", "left")


def join_latest_recording(
    rows: DataFrame,
    recordings: DataFrame,
    prune: bool = True,
    calls: DataFrame | None = None,
    by_name: bool = False,
) -> DataFrame:
    """Pairs each row with every newest recording of its (attempt_pk, project_pk).

    Rows without one (no attempt, no recordings, all end times NULL) are kept
    once with NULL recording columns. ``calls`` (with attempt_pk and
    project_pk) names the calls whose recordings are needed, when it is
    cheaper to get than ``rows`` itself. With ``by_name`` each row gets one
    match per distinct file name among the newest recordings, with ``_ties``
    = how many newest recordings carry that name (and no ``ended_at``).
    """
    recs = recordings.select("attempt_pk", "project_pk", "ended_at", "file_name")
    if prune:
        wanted = (rows if calls is None else calls).select("attempt_pk", "project_pk")
        recs = restrict(recs, wanted, ["attempt_pk", "project_pk"])
    if by_name:
        newest = newest_file_names(recs)
        carried = ["file_name", "_ties"]
    else:
        newest = latest_recordings(recs)
        carried = ["ended_at", "file_name"]
    newest = newest.select(F.col("attempt_pk").alias("_r_attempt"), F.col("project_pk").alias("_r_project"), *carried)
    cond = (F.col("attempt_pk") == F.col("_r_attempt")) & (F.col("project_pk") == F.col("_r_project"))
    if prune:
        joined = rows.join(newest, cond, "left")
    else:
        joined = left_join_skipping_null_keys(rows, newest, cond, "attempt_pk")
    return joined.drop("_r_attempt", "_r_project")


def recent_client_orders(orders: DataFrame, projects: DataFrame, charities: DataFrame, *rules: ReportRules) -> DataFrame:
    """Orders in the order window (the longest of all ``rules``) that belong to a served charity, with its ``client_id``."""
    recent = filter_order_window(orders, min(rules, key=lambda r: r.first_order_date))
    return recent.join(client_projects(projects, charities, *rules), "client_project_id", "inner")


def order_branch_lookup(
    orders: DataFrame, branches: DataFrame, projects: DataFrame, charities: DataFrame, rules: ReportRules
) -> DataFrame:
    """(id, external_id, branch) of recent orders of the served charity with a known branch."""
    recent = recent_client_orders(orders, projects, charities, rules)
    dims = branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch"))
    return recent.join(dims, "branch_id", "inner").select("id", "external_id", "branch")


def order_status_lookup(
    orders: DataFrame, statuses: DataFrame, projects: DataFrame, charities: DataFrame, rules: ReportRules
) -> DataFrame:
    """(id, external_id, order_status) of recent orders of the served charity with a known status id."""
    recent = recent_client_orders(orders, projects, charities, rules)
    known = statuses.select(F.col("id").alias("order_status_id"))
    return recent.join(known, "order_status_id", "left_semi").select(
        "id", "external_id", order_status_label(F.col("order_status_id"), rules).alias("order_status")
    )


def enrich_by_key(leads: DataFrame, lookup: DataFrame, value: str) -> DataFrame:
    """Leads with a key, paired with every lookup row of the same key (exact text).

    No match gives one row with a NULL ``value``.
    """
    right = lookup.where(F.col("external_id").isNotNull()).select(F.col("external_id").alias("_ext"), value)
    keyed = leads.where(F.col("result_id").isNotNull())
    return keyed.join(right, keyed["result_id"] == right["_ext"], "left").drop("_ext")
