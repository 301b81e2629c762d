"""Streaming readers and batch-labelled sinks.

Tables are streamed with the file source and their declared schema. The path
is turned into a glob that names exactly the table (``leads.parque[t]``), so
a table stored as a single file streams as well as a folder that keeps
receiving files.

Sinks publish through a ``ReportStore``-style log labelled with the batch id.
A batch replayed after a restart finds its label already published and is
skipped, so nothing is counted twice and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsync import schemas
from leadsync.sources.report_store import ReportStore


def exact_glob(path: str) -> str:
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """``name`` from ``tables_dir`` as a stream with its declared schema."""
    reader = spark.readStream.schema(schemas.ALL_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(exact_glob(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def already_published(store: ReportStore, batch_id: int) -> bool:
    return str(batch_id) in store.labels()


def run_available(query) -> None:
    """Block until a query started with ``trigger(availableNow=True)`` has consumed its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class ChangeLog:
    """The result of an update-mode stream, kept as one file set of changed rows per batch.

    Each micro-batch appends only the groups whose value changed (published
    once per batch id, so a replayed batch is skipped); the current result is
    the newest row per key over all batches, an aggregate combined map-side.
    Writes grow with the changes, not with the size of the result.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str]):
        self.spark = spark
        self.schema = schema
        self.keys = keys
        logged = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
        self.store = ReportStore(spark, root, schema=logged, name="changes")

    def sink(self):
        def write(batch: DataFrame, batch_id: int) -> None:
            if not already_published(self.store, batch_id):
                self.store.publish(batch.withColumn("_batch", F.lit(batch_id).cast("long")), label=str(batch_id))

        return write

    def current(self) -> DataFrame:
        paths = [p.path for p in self.store.history()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        changes = self.spark.read.schema(self.store.schema).parquet(*paths)
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
