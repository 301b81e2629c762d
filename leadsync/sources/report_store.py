"""Versioned snapshots of a report table.

Plain parquet has no atomic overwrite and a job cannot overwrite the folder it
is reading. Each upsert therefore writes a complete new snapshot into a new
folder and only then publishes it by appending one entry to the store's
publish log. Readers take the newest published snapshot (or the seed table
when nothing is published yet), so they never see a half-written one; a run
stopped before publishing leaves an unpublished folder that nobody reads, and
the rerun writes a fresh folder. One writer per store is assumed.

A series of upserts may set apart the rows that none of them can touch. These
are written once, and each snapshot of the series consists of that folder and
one of its own.

Everything goes through Spark's readers and writers, so the store works on
any file system the cluster uses.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsync import schemas
from leadsync.sources.tables import conform

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("updated_rows", T.LongType()),
        T.StructField("appended_rows", T.LongType()),
        T.StructField("max_row", T.LongType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("shared_path", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Published:
    version: int
    path: str
    label: str | None
    updated_rows: int = 0
    appended_rows: int = 0
    max_row: int | None = None
    total_rows: int | None = None
    # folder with the snapshot's other rows, which it shares with further snapshots
    shared_path: str | None = None


class ReportStore:
    """Snapshots of one table (by default the report) under ``root``, seeded by an existing table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: str | None = None,
        schema: T.StructType = schemas.REPORT,
        name: str = "report",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.schema = schema
        self.name = name
        self._history: list[Published] | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_published"

    def history(self) -> list[Published]:
        """Published snapshots, oldest first (a small log: one row per publish).

        Read once per store object; this object's own publishes extend it.
        """
        if self._history is None:
            try:
                log = self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
                rows = log.orderBy("version").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":  # only a missing log means that nothing was published
                    raise
                rows = []
            self._history = [
                Published(r.version, r.path, r.label, r.updated_rows or 0, r.appended_rows or 0, r.max_row, r.total_rows, r.shared_path)
                for r in rows
            ]
        return list(self._history)

    def latest(self) -> Published | None:
        hist = self.history()
        return hist[-1] if hist else None

    def current_path(self) -> str | None:
        last = self.latest()
        return self.seed if last is None else last.path

    def read(self, path: str | None = None) -> DataFrame:
        """A snapshot (the newest by default). The seed is checked against the
        declared schema; snapshots this store wrote are read with it directly.
        A store without either holds a header only."""
        path = path or self.current_path()
        if path is None:
            return empty_report(self.spark, self.schema)
        if path == self.seed:
            return conform(self.name, self.spark.read.parquet(path), self.schema)
        shared = {p.shared_path for p in self.history() if p.path == path and p.shared_path}
        return self.read_folders(path, *shared)

    def read_folders(self, *paths: str) -> DataFrame:
        """The rows of these folders, without any that their snapshots share."""
        return self.spark.read.schema(self.schema).parquet(*paths)

    def set_apart(self, rows: DataFrame) -> str:
        """Write rows that several snapshots are to share; the folder, to be named when those are published."""
        path = f"{self.root}/shared-{uuid.uuid4().hex[:12]}"
        rows.select(*[f.name for f in self.schema.fields]).write.parquet(path)
        return path

    def size(self) -> tuple[int, int]:
        """Number of rows and largest row address (1 when empty) of the newest snapshot.

        Recorded in the log at each publish, so only the seed is scanned.
        """
        last = self.latest()
        if last is not None and last.max_row is not None and last.total_rows is not None:
            return last.total_rows, last.max_row
        rows, max_row = self.read().agg(F.count(F.lit(1)), F.max("sheet_row")).first()
        return rows, 1 if max_row is None else int(max_row)

    def published_runs(self) -> DataFrame:
        """``run_label, updated_rows, appended_rows, total_rows`` of every published snapshot."""
        runs = [(p.label, p.updated_rows, p.appended_rows, p.total_rows) for p in self.history()]
        return self.spark.createDataFrame(runs, "run_label string, updated_rows long, appended_rows long, total_rows long")

    def publish(
        self,
        snapshot: DataFrame,
        label: str | None = None,
        updated_rows: int = 0,
        appended_rows: int = 0,
        max_row: int | None = None,
        total_rows: int | None = None,
        shared_path: str | None = None,
    ) -> Published:
        """Write ``snapshot`` to a new folder, then append its entry to the log.

        With ``shared_path`` (see ``set_apart``), the rows there belong to the snapshot too.

        ``max_row`` and ``total_rows`` are the snapshot's largest row address and
        number of rows when the caller knows them; they are kept in the log.
        """
        path = f"{self.root}/v{self._next_version():06d}-{uuid.uuid4().hex[:8]}"
        snapshot.select(*[f.name for f in self.schema.fields]).write.parquet(path)
        return self._log(path, label, updated_rows, appended_rows, max_row, total_rows, shared_path)

    def publish_again(self, label: str) -> Published:
        """Publish the newest snapshot under one more label, for a run that changes no row. Nothing is copied."""
        if self.current_path() is None:
            return self.publish(self.read(), label, max_row=1, total_rows=0)
        total_rows, max_row = self.size()
        last = self.latest()
        return self._log(self.current_path(), label, 0, 0, max_row, total_rows, last.shared_path if last else None)

    def _next_version(self) -> int:
        last = self.latest()
        return 1 if last is None else last.version + 1

    def _log(self, path: str, label: str | None, updated_rows: int, appended_rows: int, max_row: int | None, total_rows: int | None, shared_path: str | None = None) -> Published:
        version = self._next_version()
        entry = self.spark.createDataFrame(
            [(version, path, label, int(updated_rows), int(appended_rows), max_row, total_rows, shared_path)], LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").json(self.log_path)
        published = Published(version, path, label, updated_rows, appended_rows, max_row, total_rows, shared_path)
        self._history = self.history() + [published]
        return published

    def labels(self) -> set[str]:
        return {p.label for p in self.history() if p.label is not None}


def empty_report(spark: SparkSession, schema: T.StructType = schemas.REPORT) -> DataFrame:
    """A report with the given columns and no rows: a header-only sheet."""
    return spark.createDataFrame([], schema)


def max_sheet_row(report: DataFrame) -> int:
    """Largest row address in use; 1 (the header row) for an empty report."""
    value = report.agg(F.max("sheet_row")).first()[0]
    return 1 if value is None else int(value)
