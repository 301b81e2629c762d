"""Connected components of a table of links, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsync.session import fresh_dir, write_step


def _written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back: later rounds don't repeat earlier ones."""
    return write_step(df, fresh_dir(df.sparkSession, "components"))


def _to_least(links: DataFrame) -> DataFrame:
    """Links every node and its neighbours to the least of them all."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = both.join(least, "a")
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for all nodes of links ``a``, ``b``.

    Each round links nodes to the least node they know of. No task gathers the
    neighbours of a node, and nothing but the number of links that still changed
    comes to the driver.
    """
    links = _written(links.select("a", "b").where("a <> b").distinct())
    while True:
        stars = _written(_to_least(links))
        # done when every node has one link, to a root that itself has none
        open_ends = stars.groupBy("a").count().where("count > 1").count() or stars.join(stars.select(F.col("a").alias("b")), "b", "left_semi").count()
        if not open_ends:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
        links = stars
