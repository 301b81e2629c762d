"""Column functions against plain-Python statements of the same rules, on generated text.

The inputs are generated strings (digits, separators, signs, spaces, letters),
not real data; each batch runs as one DataFrame.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsync.config import ReportRules
from leadsync.functions.amounts import cents, whole_number
from leadsync.functions.dates import mixed_date
from leadsync.functions.text import agent_full_name, recording_url

BASE = "https://recordings.example/"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def py_whole(text, signs="+-"):
    if text is None:
        return None
    if text.strip(" \t\n\r\f\v") == "":
        return 0
    m = re.fullmatch(r"[ \t\n\r\f\v]*([" + re.escape(signs) + r"]?[0-9]+)[ \t\n\r\f\v]*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if INT_MIN <= value <= INT_MAX else None


def py_cents(text):
    return None if text is None else py_whole(text.replace(",", "").replace(".", ""))


def py_agent(first, infix, last):
    f, i, l_ = ((x or "").strip(" ") for x in (first, infix, last))
    if infix is not None and i == "":
        return f"{f} {l_}"
    return f"{f} {i} {l_}"


def py_url(name):
    f = None if name is None else name.strip(" ")
    if not f:
        return ""
    p = f.split("-", 1)[0]
    return f"{BASE}{p[:4]}-{p[4:6]}-{p[6:8]}/{f}.mp3"


amount_text = st.one_of(st.none(), st.text(alphabet="0123456789,.+- \tx", max_size=14))
name_part = st.one_of(st.none(), st.text(alphabet="ab éZ-", max_size=6))


@settings(max_examples=5, deadline=None)
@given(st.lists(amount_text, min_size=50, max_size=200))
def test_amounts_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(cents(F.col("v")).alias("c"), whole_number(F.col("v")).alias("w")).collect()
    for v, row in zip(values, got):
        assert row.c == py_cents(v), v
        assert row.w == py_whole(v, signs="-"), v


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(name_part, name_part, name_part, name_part), min_size=50, max_size=200))
def test_names_and_links_match_python(spark, rows):
    df = spark.createDataFrame(rows, "f string, i string, l string, n string")
    got = df.select(
        agent_full_name(F.col("f"), F.col("i"), F.col("l")).alias("a"), recording_url(F.col("n"), BASE).alias("u")
    ).collect()
    for (f, i, l_, n), row in zip(rows, got):
        assert row.a == py_agent(f, i, l_)
        assert row.u == py_url(n)


def test_mixed_date_by_cell_type(spark):
    # made-up cells: a spreadsheet serial with a fraction, NaN, a typed date and text
    df = spark.createDataFrame(
        [(45748.9, dt.date(2025, 4, 1), "01/04/2025"), (float("nan"), None, "45748"), (None, None, None)],
        T.StructType(
            [T.StructField("n", T.DoubleType()), T.StructField("d", T.DateType()), T.StructField("s", T.StringType())]
        ),
    )
    types = {f.name: f.dataType for f in df.schema.fields}
    got = df.select(*[mixed_date(F.col(c), types[c]).alias(c) for c in ("n", "d", "s")]).collect()
    assert tuple(got[0]) == (dt.date(2025, 4, 1), dt.date(2025, 4, 1), dt.date(2025, 4, 1))
    assert tuple(got[1]) == (None, None, None)
    assert tuple(got[2]) == (None, None, None)


def test_window_boundaries_follow_the_run_time():
    noon = ReportRules(as_of=dt.datetime(2025, 4, 29, 12, 0))
    midnight = ReportRules(as_of=dt.datetime(2025, 4, 29, 0, 0))
    assert noon.first_signup_date == dt.date(2025, 4, 2)
    assert midnight.first_signup_date == dt.date(2025, 4, 1)
    assert noon.first_order_date == midnight.first_order_date == dt.date(2025, 4, 1)
