"""The next row in key order, for tables of any size.

A window over the whole table would run in one task. Here keys are cut into
ranges of about equal size, each range is a window of its own, and the first row
of each range is copied to the end of the range before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsync.session import shuffle_partitions


def _range_of(key: Column, starts: Sequence[int], low: int = 0) -> Column:
    """Number of the range that a key lies in, by halving: a few comparisons even for many ranges."""
    if len(starts) <= 1:
        return F.lit(low)
    middle = len(starts) // 2
    return F.when(key < starts[middle], _range_of(key, starts[:middle], low)).otherwise(_range_of(key, starts[middle:], low + middle))


def with_next(rows: DataFrame, key: str, ties: str, columns: Sequence[str]) -> DataFrame:
    """Adds ``next_<column>`` from the row after each one by ``key``, then ``ties``; after the last comes the first.

    ``key`` is a whole number. Rows without a key come last.
    """
    ranges = 4 * shuffle_partitions(rows.sparkSession)
    found = rows.agg(F.percentile_approx(key, [i / ranges for i in range(ranges)], 20 * ranges), F.min(key)).first()
    starts = sorted({*(found[0] or []), found[1]} - {None})
    own = _range_of(F.col(key), starts)
    before = F.when(F.col(key).isin(starts), F.struct(((own + (len(starts) - 1)) % max(1, len(starts))).alias("range"), F.lit(True).alias("copied")))
    places = F.filter(F.array(F.struct(own.alias("range"), F.lit(False).alias("copied")), before), lambda p: p.isNotNull())
    dealt = rows.withColumn("_place", F.explode(places))
    order = Window.partitionBy("_place.range").orderBy("_place.copied", F.col(key).asc_nulls_last(), ties)
    return dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where("NOT _place.copied").drop("_place")
