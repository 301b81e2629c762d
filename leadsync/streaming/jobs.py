"""Incremental jobs on Structured Streaming.

* ``call_counts``        running call count per lead (stateful aggregation);
* ``agent_hourly``       calls per agent per clock hour, event time, late rows
                         included (de-duplication by attempt, then hourly
                         windows; no watermark, so no late row is dropped);
* ``latest_recording``   newest recordings per call and project, ties kept
                         (each batch publishes the new newest-row sets of the
                         groups it touched);
* ``report_sync``        the report kept current while dialer tables stream in.

Every job runs with ``trigger(availableNow=True)``: it consumes what is there
and stops, so it serves scheduled runs as well as tests. Progress lives in a
checkpoint folder under ``work_root``; a rerun with the same ``work_root``
resumes from it, and the batch-labelled sinks skip a batch they have already
published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsync import schemas
from leadsync.config import ReportRules
from leadsync.operators.aggregates import latest_recordings
from leadsync.operators.sizing import written
from leadsync.plans.sync import run_upsert
from leadsync.sources.report_store import ReportStore
from leadsync.sources.tables import FrameTables, ParquetTables
from leadsync.streaming.sources import ChangeLog, already_published, read_stream, run_available

CALL_COUNTS = T.StructType([T.StructField("lead_pk", T.LongType()), T.StructField("calls", T.LongType())])
AGENT_HOURS = T.StructType(
    [
        T.StructField("agent_pk", T.LongType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("calls", T.LongType()),
    ]
)
LATEST_RECORDINGS = schemas.RECORDINGS


def _start(df: DataFrame, mode: str, sink, checkpoint: str):
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def call_counts(spark: SparkSession, tables_dir: str, work_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Calls per lead, copies counted, maintained by a streaming aggregation.

    Update mode: each batch emits only the leads whose count changed.
    """
    log = ChangeLog(spark, f"{work_root}/out", CALL_COUNTS, ["lead_pk"])
    attempts = read_stream(spark, tables_dir, "call_attempts", files_per_batch)
    counts = attempts.groupBy("lead_pk").agg(F.count(F.lit(1)).alias("calls"))
    run_available(_start(counts, "update", log.sink(), f"{work_root}/checkpoint"))
    return log.current()


def agent_hourly(spark: SparkSession, tables_dir: str, work_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct attempts per agent and hour of ``finished_at``; late rows still count.

    Update mode: each batch emits only the (agent, hour) groups that changed.
    """
    log = ChangeLog(spark, f"{work_root}/out", AGENT_HOURS, ["agent_pk", "window_start"])
    attempts = read_stream(spark, tables_dir, "call_attempts", files_per_batch)
    calls = attempts.where(F.col("finished_at").isNotNull()).dropDuplicates(["attempt_pk"])
    hourly = calls.groupBy("agent_pk", F.window("finished_at", "1 hour")).agg(F.count(F.lit(1)).alias("calls"))
    shaped = hourly.select("agent_pk", F.col("window.start").alias("window_start"), "calls")
    run_available(_start(shaped, "update", log.sink(), f"{work_root}/checkpoint"))
    return log.current()


GROUP = ["attempt_pk", "project_pk"]
LOGGED_RECORDINGS = T.StructType(list(LATEST_RECORDINGS.fields) + [T.StructField("_batch", T.LongType())])


def newest_sets(store: ReportStore, before: int | None = None) -> DataFrame:
    """Current newest recordings: per call and project, the rows of the latest batch that touched it.

    Each published batch holds the complete newest-row set of every group it
    touched, so the latest such set per group is the group's state. Found
    with a per-group maximum joined back (combined map-side; a group with
    many tied rows is never gathered in one task).
    """
    paths = [
        p.path for p in store.history() if p.label is not None and (before is None or int(p.label) < before)
    ]
    if not paths:
        return store.spark.createDataFrame([], LOGGED_RECORDINGS)
    logged = store.spark.read.schema(LOGGED_RECORDINGS).parquet(*paths)
    last = logged.groupBy(*GROUP).agg(F.max("_batch").alias("_last")).select(
        F.col("attempt_pk").alias("_g_attempt"), F.col("project_pk").alias("_g_project"), "_last"
    )
    cond = (
        (F.col("attempt_pk") == F.col("_g_attempt"))
        & (F.col("project_pk") == F.col("_g_project"))
        & (F.col("_batch") == F.col("_last"))
    )
    return logged.join(last, cond, "inner").select(*LOGGED_RECORDINGS.fieldNames())


def latest_recordings_fold(store: ReportStore):
    """foreachBatch sink: publish the new newest-row sets of the groups this batch touches.

    Only the touched groups' previous state (as of the batch before, so a
    replayed batch gives the same answer) is merged with the batch, and only
    their new sets are written: writes grow with the batch, not with the
    whole state.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        if already_published(store, batch_id):
            return
        rows = batch.select(*LATEST_RECORDINGS.fieldNames())
        touched = rows.select(*GROUP).distinct()
        previous = newest_sets(store, before=batch_id).join(touched, GROUP, "left_semi").drop("_batch")
        newest = latest_recordings(previous.unionByName(rows))
        store.publish(newest.withColumn("_batch", F.lit(batch_id).cast("long")), label=str(batch_id))

    return sink


def latest_recording(spark: SparkSession, tables_dir: str, work_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Every recording whose end time is the newest of its (attempt, project), as recordings stream in."""
    store = ReportStore(spark, f"{work_root}/out", schema=LOGGED_RECORDINGS, name="recordings")
    recs = read_stream(spark, tables_dir, "recordings", files_per_batch)
    run_available(_start(recs, "append", latest_recordings_fold(store), f"{work_root}/checkpoint"))
    return newest_sets(store).drop("_batch")


class LandingZone:
    """Rows of one streamed table, landed batch by batch and read back as a table."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.name = name
        self.schema = schemas.ALL_TABLES[name]
        self.log = ReportStore(spark, root, schema=self.schema, name=name)
        self.spark = spark

    def land(self, batch: DataFrame, batch_id: int) -> bool:
        """Store the batch once; False when it was landed before (a replay)."""
        if already_published(self.log, batch_id):
            return False
        self.log.publish(batch, label=str(batch_id))
        return True

    def read(self) -> DataFrame:
        paths = [p.path for p in self.log.history()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


# calls and recordings change the report only once their leads are there
STREAMED_TABLES = ("leads", "call_attempts", "recordings")


def touched_leads(leads: DataFrame, name: str, batch: DataFrame) -> DataFrame:
    """All leads whose report rows a batch of table ``name`` can change.

    A call changes the call count of its lead, and what is shown of the last call
    where a lead points to it; a recording changes the leads that point to its
    call. A report row is drawn from all leads with its key, so those come along.
    """
    if name == "leads":
        keys = batch.select("result_id")
    else:
        keys = leads.join(batch.select(F.col("attempt_pk").alias("last_attempt_pk")), "last_attempt_pk", "left_semi").select("result_id")
        if name == "call_attempts":
            keys = keys.union(leads.join(batch.select("lead_pk"), "lead_pk", "left_semi").select("result_id"))
    return leads.join(written(keys.distinct(), "touched-keys"), "result_id", "left_semi").select(*leads.columns)


def report_sync(
    spark: SparkSession,
    tables_dir: str,
    work_root: str,
    report_seed: str,
    rules: ReportRules = ReportRules(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the report current while leads, call attempts and recordings stream in.

    Each micro-batch of any of the three streams is landed. The leads that it
    touches are then joined with everything landed so far (the other tables are
    read as they are), and only their rows are upserted; all other rows are as an
    earlier batch left them. Every batch publishes a complete snapshot, or the
    last one again if it changes no row. The final snapshot equals one upsert over
    the complete tables, apart from the addresses given to new rows.
    """
    fixed = ParquetTables(spark, tables_dir)
    store = ReportStore(spark, f"{work_root}/report", seed=report_seed)
    zones = {name: LandingZone(spark, f"{work_root}/land/{name}", name) for name in STREAMED_TABLES}

    def upsert_touched(name: str, batch: DataFrame, label: str) -> None:
        if label in store.labels():
            return
        seen = {other: zone.read() for other, zone in zones.items()}
        seen["leads"] = touched_leads(seen["leads"], name, batch)
        if run_upsert(store, FrameTables(seen, fallback=fixed), rules, label).skipped:
            store.publish_again(label)

    for name in STREAMED_TABLES:
        zone = zones[name]

        def sink(batch: DataFrame, batch_id: int, zone: LandingZone = zone) -> None:
            zone.land(batch, batch_id)
            upsert_touched(zone.name, batch, f"{zone.name}-{batch_id}")

        stream = read_stream(spark, tables_dir, name, files_per_batch)
        run_available(_start(stream, "append", sink, f"{work_root}/checkpoint/{name}"))
    return store.read()
