"""Reuse of intermediate sets that several steps read.

Such a set is written to a new folder of the shared work folder and read back.
It survives the loss of an executor, is computed once, and its path is new in
every run, so no run sees the rows of an earlier one. Its files have a known
size in bytes, from which Spark chooses broadcast or shuffle joins by itself;
no join carries a hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadsync.session import fresh_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table of its own, written now."""
    folder = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def pin(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    For results that a long chain of later steps builds on; the data then
    survives executor loss without recomputing the chain.
    """
    return df.checkpoint(eager=True)
