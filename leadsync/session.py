"""Spark session settings and the shared work folder.

Jobs that publish snapshots or stream with saved progress need a folder every
executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; the jobs read it from the session. Only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Names the folder in which repeatable jobs keep their progress between calls.
RUNS_CONF = "spark.leadsync.runs.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings the jobs are written for: AQE re-plans joins and coalesces small
# shuffles at run time, skewed join partitions are split, and times are
# rendered without a zone shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


# The part of RECOMMENDED_CONF that can be set on a running session.
RUNTIME_CONF = {k: v for k, v in RECOMMENDED_CONF.items() if k != "spark.ui.enabled"}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "leadsync") -> SparkSession:
    """A local session with the recommended settings (tests and small runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("LEADSYNC_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder (``spark.checkpoint.dir``).

    A local session without the setting gets a fresh folder, which is then
    registered as its checkpoint directory. A cluster session without it is an
    error: a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadsync-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused sub-folder of the shared work folder for one run."""
    return f"{shared_dir(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def write_step(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back, for jobs of several steps.

    What this step shuffled leaves the executors' disks as soon as it is written,
    as nothing reads it again; else it would stay there until the job's end.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_CONF, "false")
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder of a job's progress on ``tables_dir``.

    With ``spark.leadsync.runs.dir`` set it is the same on each call, so a job
    that was stopped goes on from what it published; otherwise it is a new one.
    """
    runs = spark.conf.get(RUNS_CONF, None)
    if not runs:
        return fresh_dir(spark, job)
    return f"{runs.rstrip('/')}/{job}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
