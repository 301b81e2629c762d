"""Gap-free row numbering in a global order, without a single-partition window.

A ``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order key (so partition i holds
only keys below those of partition i+1), sorted inside each partition, and
numbered locally; each partition's offset is the number of rows in the
partitions before it, computed from a table of one row per partition.

The range bounds come from sampling, seeded per shuffle, so two evaluations
of the same plan may cut the ranges differently. The locally numbered rows
are therefore written once to the checkpoint folder, and both the offsets
and the final numbers are computed from that one copy (which also survives
the loss of an executor without being recomputed differently).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsync.operators.sizing import pin
from leadsync.session import shared_dir, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id: partition index << 33 | row index


def number_rows(df: DataFrame, order: list[str], start: Column | int, name: str, partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = ``start``, ``start + 1``, ... following ``order`` ascending.

    ``order`` must be a total order over the rows (unique), so the numbering
    is the same on every run and after any task retry.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(n, *[F.col(c).asc() for c in order]).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    shared_dir(spark)
    tagged = pin(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # one row per partition: a tiny table, so the running sum is a cheap window
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_part", "inner")
    numbered = numbered.withColumn(name, (start_col + F.col("_before") + F.col("_local")).cast("long"))
    return numbered.drop("_mid", "_part", "_local", "_before")
