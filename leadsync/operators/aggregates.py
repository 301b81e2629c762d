"""Aggregations: call counts, newest recordings, one row per key.

All of them aggregate with partial (map-side) aggregation before the shuffle,
so a key holding a large share of the rows costs one partial row per task,
not a hot task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_calls(attempts: DataFrame) -> DataFrame:
    """(lead_pk, n): call attempt rows per lead over the whole history, copies counted."""
    return attempts.groupBy("lead_pk").agg(F.count(F.lit(1)).alias("n"))


def count_repeat_calls(attempts: DataFrame) -> DataFrame:
    """(lead_pk, n) for leads with more than one call attempt row."""
    return count_calls(attempts).where(F.col("n") > 1)


def max_recording_time(recordings: DataFrame) -> DataFrame:
    """(attempt_pk, project_pk, max_ended_at): newest non-NULL end time per call and project."""
    return recordings.groupBy("attempt_pk", "project_pk").agg(F.max("ended_at").alias("max_ended_at"))


def latest_recordings(recordings: DataFrame) -> DataFrame:
    """Recordings whose end time is the newest of their (attempt, project); ties and copies kept.

    Written as an aggregate joined back on the group key and the newest time,
    not as a ranking window: the aggregate is combined map-side, and the
    join can split a skewed group across tasks, where a window would sort a
    hot group in one task. NULL end times never match.
    """
    newest = (
        max_recording_time(recordings)
        .where(F.col("max_ended_at").isNotNull())
        .select(
            F.col("attempt_pk").alias("_n_attempt"),
            F.col("project_pk").alias("_n_project"),
            F.col("max_ended_at").alias("_n_ended"),
        )
    )
    cond = (
        (F.col("attempt_pk") == F.col("_n_attempt"))
        & (F.col("project_pk") == F.col("_n_project"))
        & (F.col("ended_at") == F.col("_n_ended"))
    )
    return recordings.join(newest, cond, "inner").select(*recordings.columns)


def newest_file_names(recordings: DataFrame) -> DataFrame:
    """(attempt_pk, project_pk, file_name, _ties): the file names of each call's newest recordings.

    ``_ties`` counts the newest recordings of that name. Both steps are
    aggregates over one read of the recordings: first the newest time and its
    count per name, then the names whose time is the newest of the call.
    """
    call = ["attempt_pk", "project_pk"]
    times = recordings.where(F.col("ended_at").isNotNull()).groupBy(*call, "ended_at", "file_name").agg(F.count(F.lit(1)).alias("_ties"))
    place = F.rank().over(Window.partitionBy(*call).orderBy(F.col("ended_at").desc()))
    return times.withColumn("_place", place).where("_place = 1").select(*call, "file_name", "_ties")


_EPOCH = dt.datetime(1970, 1, 1)


def desc_nulls_last(c: Column, kind: str = "timestamp") -> list[Column]:
    """Sort fields that order ``c`` descending with NULLs last inside an ascending struct."""
    if kind == "timestamp":
        value = F.lit(0) - F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)
    else:
        value = F.lit(0) - c
    return [c.isNull(), value]


def asc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def first_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One row per ``key`` (a column or list of columns): the smallest by the struct of ``order`` fields.

    ``order`` is a list of sort fields compared left to right (ascending);
    build them with ``asc_nulls_last`` / ``desc_nulls_last``. The pick is an
    aggregate (``min_by``), so it is combined map-side and never gathers a
    whole group in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    sort_key = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), sort_key).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


