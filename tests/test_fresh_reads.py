"""Jobs read the tables as they are now, each large one few times."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadsync import catalog
from leadsync.functions.dates import strict_date, strict_minute
from leadsync.plans.quality import report_validation

from .conftest import sf_dir


@pytest.fixture
def copied_tables():
    target = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(sf_dir("sf0.001")):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(sf_dir("sf0.001"), name), os.path.join(target, name))
    return target


def test_replaced_leads_are_seen_in_the_same_session(spark, copied_tables):
    before = catalog.lead_report(spark, copied_tables).count()
    path = os.path.join(copied_tables, "leads.parquet")
    leads = pq.read_table(path)
    pq.write_table(leads.slice(0, 0), path)
    assert before > 0 and catalog.lead_report(spark, copied_tables).count() == 0
    # a first fill without any lead is an empty report
    assert catalog.report_initial_load(spark, copied_tables).count() == 0


def test_a_final_newline_is_no_part_of_a_date_or_key(spark):
    rows = spark.createDataFrame([("1-6-2025", "1-6-2025 10:00"), ("1-6-2025\n", "1-6-2025 10:00\n")], "day string, minute string")
    got = rows.select(strict_date(F.col("day")).isNotNull(), strict_minute(F.col("minute")).isNotNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]
    report = spark.createDataFrame([(2, "12\n"), (3, "12")], "sheet_row long, result_id string").withColumn("signup_date", F.lit("01-06-2025"))
    assert [tuple(r) for r in report_validation(report).collect()] == [(2, "bad_key")]
