"""leadsync: lead reporting and report synchronisation on Apache Spark.

A call centre phones newly recruited donors ("leads"). This package turns the
call-centre (dialer) and back-office tables into one report row per lead and
keeps a shared report table up to date with a keyed upsert. Every step is a
DataFrame transformation built from native Spark expressions, so Catalyst can
push filters into the scans, prune columns and plan the joins.

Layout:

* ``config``      rule values and run parameters (``ReportRules``)
* ``schemas``     declared input schemas and the report layout
* ``sources``     table readers (parquet, JDBC), the report snapshot store
* ``functions``   Column -> Column expressions (amounts, dates, text, rules)
* ``operators``   DataFrame -> DataFrame building blocks (filters, joins, aggregates)
* ``plans``       composed jobs: extract, report, upsert, sync, quality, summaries
* ``streaming``   Structured Streaming versions of the incremental jobs
* ``catalog``     one function per named query, taking ``(spark, tables_dir)``
"""

from leadsync.config import ReportRules

__all__ = ["ReportRules"]
