"""The table-to-table forms of the operators: what goes, what stays, and which columns come back."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from leadsync.llm import host_rules, line_dedup, near_duplicates, repeats
from leadsync.session import SHUFFLE_CLEANUP_CONF, write_step

STAGES = [host_rules.accepted_documents, line_dedup.drop_repeated_lines, near_duplicates.one_per_class, repeats.drop_repeats]


@pytest.mark.parametrize("stage", STAGES)
def test_stages_keep_columns_and_clean_rows(docs_of, stage):
    rng = random.Random(8)
    clean = [(i, " ".join(f"é{rng.randrange(10**7)}" for _ in range(120))) for i in range(12)]
    docs = docs_of([*clean, (20, None), (21, ""), (None, clean[0][1] + " end")])
    got = stage(docs)
    assert got.dtypes == docs.dtypes
    texts = {r.doc_id: r.text for r in got.collect()}
    assert all(texts[i] == text for i, text in clean[1:])
    assert stage(docs.limit(0)).count() == 0
    # all columns null
    assert stage(docs.selectExpr(*(f"if(doc_id < 0, {c}, null) {c}" for c in docs.columns))).count() >= 0


def test_written_steps_leave_no_shuffle_files(spark, tmp_path):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "/shuffle_" in f}

    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP_CONF)
    step = write_step(spark.range(1000).repartition(5, "id").groupBy((F.col("id") % 7).alias("k")).count(), str(tmp_path / "step"))
    assert sorted(r["count"] for r in step.collect()) == [142, 143, 143, 143, 143, 143, 143]
    deadline = time.time() + 20
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == setting


def test_one_document_of_each_class_stays(docs_of):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(5, text), (3, text + " more"), (3, text + " more"), (9, "own text"), (None, text), (None, "alone"), (7, None), (8, "")]
    got = sorted(((r.doc_id or 0), r.text) for r in near_duplicates.one_per_class(docs_of(rows)).collect())
    assert got == [(0, "alone"), (3, text + " more"), (7, None), (9, "own text")]


def test_passages_go_without_broken_characters(docs_of):
    passage = "é" * 3 + "".join(random.Random(2).choices("abcdefgh", k=300))
    rows = [(1, "anfang ü" + passage + "ß ende"), (2, "début à" + passage + "ß fin"), (3, "è" + passage[3:]), (4, "other")]
    got = {r.doc_id: r.text for r in repeats.drop_repeats(docs_of(rows)).collect()}
    assert all("�" not in t and passage[10:] not in t for t in got.values())
    assert got[1].startswith("anfang ü") and got[1].endswith("ende") and got[2].startswith("début ") and got[2].endswith("fin")
