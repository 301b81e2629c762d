"""The sync file: where the tables come from and which reports to keep up to date.

A JSON object with these entries:

* ``tables``     folder with one parquet file or folder per table, for all tables
                 that no database has;
* ``databases``  list of databases, each with a JDBC ``url``, ``properties`` for the
                 driver, and ``tables``: for each of our table names an object that
                 may have ``name`` (the database's table or a sub-query), ``columns``
                 (our column names to the database's) and ``slice`` (``column``,
                 ``lower``, ``upper``, ``partitions``) to read it in parallel;
* ``targets``    list of reports, each with a ``name``, a ``store`` folder, optionally a
                 ``seed`` table to start from, and any parameter of ``ReportRules``.

A property given as ``env:NAME`` is taken from the environment, so passwords
needn't stand in the file.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from leadsync.config import ReportRules
from leadsync.plans.sync import Target
from leadsync.sources.report_store import ReportStore
from leadsync.sources.tables import JdbcSlice, JdbcTables, ParquetTables, SplitTables, Tables


def _property(value: str) -> str:
    return os.environ[value.removeprefix("env:")] if value.startswith("env:") else value


def tables_of(spark: SparkSession, config: dict) -> Tables:
    """The tables of all sources; a table that two databases name is an error."""
    owners: dict[str, Tables] = {}
    for database in config.get("databases", []):
        entries = database["tables"]
        source = JdbcTables(
            spark,
            database["url"],
            {key: _property(value) for key, value in database.get("properties", {}).items()},
            names={table: entry["name"] for table, entry in entries.items() if "name" in entry},
            columns={table: entry["columns"] for table, entry in entries.items() if "columns" in entry},
            slices={table: JdbcSlice(**entry["slice"]) for table, entry in entries.items() if "slice" in entry},
        )
        if repeated := owners.keys() & entries.keys():
            raise ValueError(f"two databases have the tables {sorted(repeated)}")
        owners |= dict.fromkeys(entries, source)
    return SplitTables(owners, ParquetTables(spark, config["tables"]) if "tables" in config else None)


def targets_of(spark: SparkSession, config: dict, as_of: dt.datetime | None = None) -> list[Target]:
    """The targets with their stores; ``as_of`` is the run time of those that name none."""
    targets = []
    for entry in config["targets"]:
        parameters = {key: value for key, value in entry.items() if key not in ("name", "store", "seed")}
        if "as_of" in parameters:
            parameters["as_of"] = dt.datetime.fromisoformat(parameters["as_of"])
        elif as_of:
            parameters["as_of"] = as_of
        targets.append(Target(entry["name"], ReportStore(spark, entry["store"], seed=entry.get("seed")), ReportRules(**parameters)))
    return targets
