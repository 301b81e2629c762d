"""Command line: run the report jobs on a folder of tables.

    python -m leadsync report  --tables DIR --out DIR [--as-of T] [--days-back N]
    python -m leadsync upsert  --tables DIR --store DIR [--seed PATH] [--as-of T] [--scope window|all]
    python -m leadsync replay  --tables DIR --store DIR --first DAY --last DAY [--seed PATH]
    python -m leadsync sync    --config FILE [--as-of T]
    python -m leadsync export  --store DIR --out DIR

``--tables`` holds one ``{name}.parquet`` per table; ``--store`` is the
report's snapshot folder (shared by all executors on a cluster); ``--seed`` is
the report table the store starts from (default: the tables' report). ``sync``
keeps several reports up to date, from databases or files, as a JSON file says
(see ``leadsync.sync_file``). The
session is the one ``spark-submit`` provides, or a local one.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from leadsync.config import ReportRules
from leadsync.plans.report import lead_report
from leadsync.plans.sync import replay_days, run_upsert, sync_reports
from leadsync.session import RUNTIME_CONF
from leadsync.sources.headers import write_report_export
from leadsync.sources.report_store import ReportStore
from leadsync.sources.tables import ParquetTables
from leadsync.sync_file import tables_of, targets_of


def _session() -> SparkSession:
    """The session ``spark-submit`` configured (plain ``python`` gets a local one)."""
    spark = SparkSession.builder.appName("leadsync").getOrCreate()
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def _rules(args) -> ReportRules:
    rules = ReportRules()
    if getattr(args, "as_of", None):
        rules = rules.with_(as_of=dt.datetime.fromisoformat(args.as_of))
    if getattr(args, "days_back", None):
        rules = rules.with_(days_back=args.days_back)
    if getattr(args, "scope", None):
        rules = rules.with_(match_scope=args.scope)
    return rules


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="leadsync", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("report", "upsert", "replay"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--as-of", dest="as_of")
        p.add_argument("--days-back", dest="days_back", type=int)
    sub.choices["report"].add_argument("--out", required=True)
    for name in ("upsert", "replay"):
        sub.choices[name].add_argument("--store", required=True)
        sub.choices[name].add_argument("--seed")
    sub.choices["upsert"].add_argument("--scope", choices=["window", "all"])
    sub.choices["replay"].add_argument("--first", required=True, type=dt.date.fromisoformat)
    sub.choices["replay"].add_argument("--last", required=True, type=dt.date.fromisoformat)
    sync = sub.add_parser("sync")
    sync.add_argument("--config", required=True, type=Path)
    sync.add_argument("--as-of", dest="as_of", type=dt.datetime.fromisoformat)
    export = sub.add_parser("export")
    export.add_argument("--store", required=True)
    export.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "export":
        write_report_export(ReportStore(spark, args.store).read(), args.out)
        return 0
    if args.command == "sync":
        config = json.loads(args.config.read_text())
        for row in sync_reports(spark, tables_of(spark, config), targets_of(spark, config, args.as_of)).collect():
            print(json.dumps(row.asDict()))
        return 0
    tables = ParquetTables(spark, args.tables)
    rules = _rules(args)
    if args.command == "report":
        lead_report(tables, rules).write.parquet(args.out)
        return 0
    store = ReportStore(spark, args.store, seed=args.seed or tables.path("report"))
    if args.command == "upsert":
        result = run_upsert(store, tables, rules)
        print(json.dumps({"skipped": result.skipped, "updated_rows": result.updated_rows, "appended_rows": result.appended_rows}))
        return 0
    published = replay_days(store, tables, args.first, args.last, rules)
    print(json.dumps({"last_published": None if published is None else published.label}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
