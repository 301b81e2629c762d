"""Export files read back into report rows, against reading them character by character."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadsync import catalog
from leadsync.functions.csv import csv_fields, unique_headers
from leadsync.plans import export_grid
from leadsync.sources.headers import unique_headers as unique_names
from tests.conftest import sf_dir


def plain_fields(line: str) -> list[str] | None:
    fields, at = [], 0
    while True:
        if line[at : at + 1] == '"':
            end = at + 1
            while line[end : end + 1] != '"' or line[end : end + 2] == '""':
                end += 2 if line[end : end + 1] == '"' else 1
                if end > len(line):
                    return None
            fields.append(line[at + 1 : end].replace('""', '"'))
            at = end + 1
        else:
            end = next((i for i in range(at, len(line)) if line[i] in ',"\r\n'), len(line))
            fields.append(line[at:end])
            at = end
        if at == len(line):
            return fields
        if line[at] != ",":
            return None
        at += 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text('ab",\n ', max_size=12), min_size=40, max_size=80))
def test_fields_of_any_line(spark, lines):
    lines += ["", '"' + "x" * 200_000 + '"', '"a""b",' * 20_000, ","]
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select("line", csv_fields(F.col("line")).alias("fields"))
    assert all(r.fields == plain_fields(r.line) for r in rows.collect())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "a.1", "a.2", "a.1.1", "a.01", "a.", "", ".1", "A", "a.99999999999"]), max_size=12), min_size=30, max_size=40))
def test_unique_headers_of_any_line(spark, lines):
    rows = spark.createDataFrame([(line,) for line in lines], "headers array<string>").select("headers", unique_headers(F.col("headers")).alias("names"))
    for r in rows.collect():
        assert r.names == unique_names(r.headers) and len(set(r.names)) == len(r.names)


def test_repeats_take_the_next_free_suffix(spark):
    row = spark.sql("SELECT array('a', 'a', 'a.1', 'a') AS headers").select(unique_headers(F.col("headers"))).first()
    assert row[0] == ["a", "a.2", "a.1", "a.3"]


def _plain_grid(folder):
    def rows(name):
        return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()

    stored = {r["sheet_row"]: [r[c] or "" for c in export_grid.CELLS] for r in rows("report")}
    files = defaultdict(list)
    for line in rows("report_export"):
        files[line["file_no"]].append(line)
    found, left_out = {}, Counter()
    for lines in files.values():
        headers = [plain_fields(r["line"]) for r in lines if r["line_no"] == 1]
        for r in lines:
            fields = plain_fields(r["line"])
            if len(headers) != 1 or headers[0] is None or fields is None:
                left_out[r["line_pk"]] += 1
            elif r["line_no"] != 1:
                places = [headers[0].index(h) if h in headers[0] else None for h in map(export_grid.display_name, export_grid.CELLS)]
                cells = [fields[p] if p is not None and p < len(fields) else "" for p in places]
                own = stored.get(r["sheet_row"])
                found[r["line_pk"]] = (r["line_pk"], r["sheet_row"], *cells, own and sum(a != b for a, b in zip(cells, own, strict=True)))
    return found, left_out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_grid_equals_plain_reading(spark, folder):
    found, left_out = _plain_grid(sf_dir(folder))
    got = catalog.report_export_grid(spark, sf_dir(folder)).collect()
    assert {r.line_pk: tuple(r) for r in got} == found and len(got) == len(found)
    placed = export_grid.placed_lines(catalog.tables_at(spark, sf_dir(folder))["report_export"])
    assert Counter(r.line_pk for r in export_grid.left_out_lines(placed).collect()) == left_out


def test_unreadable_files_are_set_aside_with_the_reason(spark):
    # made-up export files: 1 is fine, 2 has two headers, 3 a broken one, 4 none
    lines = [(1, 1, 1, None, "Status,Result id,Status"), (2, 1, 2, 7, "A,5,B"), (3, 1, 3, 8, 'A,"5'), (4, 1, 4, 9, "A"), (5, 2, 1, None, "Status"), (6, 2, 1, None, "Status"), (7, 2, 2, 2, "A"), (8, 3, 1, None, '"Status'), (9, 3, 2, 3, "A"), (10, 4, 2, 4, "A")]
    placed = export_grid.placed_lines(spark.createDataFrame(lines, "line_pk long, file_no long, line_no long, sheet_row long, line string"))
    assert {r.line_pk: (r.result_id, r.status, r.note) for r in export_grid.report_cells(placed).collect()} == {2: ("5", "A", ""), 4: ("", "A", "")}
    problems = {r.line_pk: r.problem for r in export_grid.left_out_lines(placed).collect()}
    several, broken = "file with several headers", "file with a malformed header"
    assert problems == {3: "malformed line", 5: several, 6: several, 7: several, 8: broken, 9: broken, 10: "file without a header"}
    report = spark.createDataFrame([(7, "5"), (8, "6"), (11, None)], "sheet_row long, result_id string")
    assert {r.sheet_row for r in export_grid.uncovered_rows(export_grid.report_cells(placed), report).collect()} == {8, 11}


def test_lines_are_split_into_fields_after_the_shuffle(spark):
    lines = spark.createDataFrame([(1, 1, 1, None, "Status")], "line_pk long, file_no long, line_no long, sheet_row long, line string")
    plan = export_grid.placed_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("regexp_extract_all") < plan.index("Join")
