"""Business rules, amounts, dates, calendar and text on small hand-built rows.

The rows are made up for the tests; each case states the expected value.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsync.config import ReportRules
from leadsync.functions.amounts import cents, donation_amount, whole_number
from leadsync.functions.dates import calendar_columns, lenient_date, strict_date, strict_minute
from leadsync.functions.render import render_cells
from leadsync.functions.rules import attrition_flag, escalate_status, override_caption, reached_flag, reason_split
from leadsync.functions.text import agent_full_name, recording_url, trim_white_space

RULES = ReportRules()
BASE = "https://recordings.example/"


def one_column(spark, values, type_=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", type_)]))


RULE_CASES = [
    # code, sys_status, override, base, amount, reached, attrition, text to reason?
    ("100", 2, None, "750", 750, "Ja", "Nee", False),
    ("202", 2, None, "750", 750, "Ja", "Ja", True),
    ("202", 1, None, "750", 750, "Ja", "Loopt nog", True),
    ("202", None, None, "750", 750, "Ja", "Nee", True),
    ("200", 2, "4,99", "750", 499, "Ja", "Ja", True),
    ("200", 2, "5,00", "750", 500, "Ja", "Nee", True),
    ("200", 2, "7,50", "400", 750, "Ja", "Ja", True),
    ("200", 2, "", "750", 0, "Ja", "Ja", True),
    ("200", 2, "abc", "750", None, "Ja", "Nee", True),
    ("200", 2, None, "4,00", None, "Ja", "Ja", True),
    ("200", 2, None, None, None, "Ja", "Nee", True),
    ("203", 2, None, "750", 750, "Nee", "Nee", False),
    ("401", 1, None, "750", 750, "Loopt nog", "Loopt nog", False),
    ("200 ", 2, None, "750", 750, "Ja", "Nee", True),
    (None, 1, None, "750", 750, "Loopt nog", "Loopt nog", False),
]


def test_rule_table(spark):
    schema = "code string, sys_status int, override string, base string"
    df = spark.createDataFrame([c[:4] for c in RULE_CASES], schema)
    remark, reason = reason_split(F.col("code"), F.lit("text"), RULES)
    out = df.select(
        donation_amount(F.col("override"), F.col("base")).alias("amount"),
        reached_flag(F.col("code"), F.col("sys_status"), RULES).alias("reached"),
        attrition_flag(F.col("code"), F.col("sys_status"), F.col("override"), F.col("base"), RULES).alias("attrition"),
        reason.isNotNull().alias("to_reason"),
        remark.isNull().alias("remark_empty"),
    ).collect()
    for case, row in zip(RULE_CASES, out):
        assert (row.amount, row.reached, row.attrition, row.to_reason) == case[4:], case
        assert row.remark_empty == row.to_reason


@pytest.mark.parametrize(
    "status, calls, status_out, caption_out",
    [
        ("GG", 5, "GG", "orig"),
        ("GG", 6, "999", "Max belpogingen 8"),
        ("IG", 6, "999", "Max belpogingen 8"),
        ("999", 1, "999", "Max belpogingen 8"),
        ("VM", 9, "VM", "Voicemail"),
        ("TB", 1, "TB", "Toekomstige terugbelafspraak"),
        ("gg", 9, "gg", "orig"),
        ("vm", 1, "vm", "orig"),
    ],
)
def test_escalation_then_caption(spark, status, calls, status_out, caption_out):
    df = spark.createDataFrame([(status, calls, "orig")], "status string, calls long, caption string")
    s = escalate_status(F.col("status"), F.col("calls"), RULES)
    row = df.select(s.alias("s"), override_caption(s, F.col("caption"), RULES).alias("c")).first()
    assert (row.s, row.c) == (status_out, caption_out)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("7,50", 750),
        ("7.5", 75),
        ("10", 10),
        ("1.250,00", 125000),
        ("-5,00", -500),
        ("99999999999", None),
        ("abc", None),
        ("", 0),
        ("  ", 0),
        (" 12,50 ", 1250),
        ("+3", 3),
        (None, None),
    ],
)
def test_cents(spark, text, expected):
    assert one_column(spark, [text]).select(cents(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("750", 750), (" 750 ", 750), ("-5", -5), ("", 0), ("7,50", None), ("3000000000", None), (None, None), ("+5", None)],
)
def test_whole_number(spark, text, expected):
    assert one_column(spark, [text]).select(whole_number(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize(
    "d, week, month, iso_year, quarter",
    [
        (dt.date(2024, 12, 30), 1, 12, 2025, 1),
        (dt.date(2021, 1, 3), 53, 1, 2020, 4),
        (dt.date(2025, 3, 31), 14, 3, 2025, 2),
        (dt.date(2025, 9, 30), 40, 9, 2025, 4),
        (dt.date(2023, 10, 1), 39, 10, 2023, 3),
        (None, None, None, None, None),
    ],
)
def test_calendar(spark, d, week, month, iso_year, quarter):
    cal = calendar_columns(F.col("v"))
    row = one_column(spark, [d], T.DateType()).select(*[cal[c].alias(c) for c in cal]).first()
    assert tuple(row) == (week, month, iso_year, quarter)


def test_calendar_matches_python_over_400_years(spark):
    start = dt.date(1800, 1, 1)
    days = spark.range(0, 146_097).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("v"))
    cal = calendar_columns(F.col("v"))
    got = days.select("v", *[cal[c].alias(c) for c in cal]).collect()
    for row in got:
        iso = row.v.isocalendar()
        thursday = row.v + dt.timedelta(days=4 - iso.weekday)
        assert (row.iso_week, row.signup_month, row.iso_year) == (iso.week, row.v.month, iso.year)
        assert row.iso_quarter == (thursday.month - 1) // 3 + 1


@pytest.mark.parametrize(
    "text, expected",
    [
        ("01-04-2025", dt.date(2025, 4, 1)),
        ("1-4-2025", dt.date(2025, 4, 1)),
        ("31-02-2025", None),
        ("", None),
        ("01-04-2025 10:00", None),
        (" 01-04-2025", None),
        ("2025-04-01", None),
        ("01/04/2025", None),
        ("001-04-2025", None),
        (None, None),
    ],
)
def test_strict_date(spark, text, expected):
    assert one_column(spark, [text]).select(strict_date(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("01-04-2025 09:05", dt.datetime(2025, 4, 1, 9, 5)),
        ("1-4-2025 9:05", dt.datetime(2025, 4, 1, 9, 5)),
        ("31-04-2025 09:05", None),
        ("01-04-2025 24:00", None),
        ("01-04-2025 09:5", None),
        ("01-04-2025", None),
        ("01-04-2025 09:05:00", None),
    ],
)
def test_strict_minute(spark, text, expected):
    assert one_column(spark, [text]).select(strict_minute(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("01/04/2025", dt.date(2025, 4, 1)),
        (" 1.4.2025 ", dt.date(2025, 4, 1)),
        ("2025-04-01", dt.date(2025, 4, 1)),
        ("2025-4-1 10:00", dt.date(2025, 4, 1)),
        ("01-04-2025 10:00:30", dt.date(2025, 4, 1)),
        ("01/04-2025", None),
        ("45748", None),
        ("n/a", None),
        ("31-02-2025", None),
        ("", None),
    ],
)
def test_lenient_date(spark, text, expected):
    assert one_column(spark, [text]).select(lenient_date(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize(
    "first, infix, last, expected",
    [
        ("Jo", "van", "Dam", "Jo van Dam"),
        (" Jo", " ", "Dam ", "Jo Dam"),
        ("Jo", "", "Dam", "Jo Dam"),
        ("Jo", None, "Dam", "Jo  Dam"),
        (None, None, None, "  "),
        ("Zoë", "van der", "Öz", "Zoë van der Öz"),
    ],
)
def test_agent_full_name(spark, first, infix, last, expected):
    df = spark.createDataFrame([(first, infix, last)], "f string, i string, l string")
    assert df.select(agent_full_name(F.col("f"), F.col("i"), F.col("l"))).first()[0] == expected


@pytest.mark.parametrize(
    "name, expected",
    [
        ("20250401-1-a", BASE + "2025-04-01/20250401-1-a.mp3"),
        ("abc", BASE + "abc--/abc.mp3"),
        (" 20250401-1 ", BASE + "2025-04-01/20250401-1.mp3"),
        ("", ""),
        ("   ", ""),
        (None, ""),
    ],
)
def test_recording_url(spark, name, expected):
    assert one_column(spark, [name]).select(recording_url(F.col("v"), BASE)).first()[0] == expected


@pytest.mark.parametrize(
    "name, expected",
    [("\tWestland ", "Westland"), (" Midden meer \n", "Midden meer"), ("  ", ""), (None, None), ("Noord", "Noord")],
)
def test_trim_white_space(spark, name, expected):
    assert one_column(spark, [name]).select(trim_white_space(F.col("v"))).first()[0] == expected


def test_render_cells(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 4, 1), dt.datetime(2025, 4, 1, 9, 5, 59), 750, -5, None, "tekst")],
        "signup_date date, last_called_at timestamp_ntz, donation_amount int, call_count bigint, remark string, status string",
    )
    row = render_cells(df).first()
    assert tuple(row) == ("01-04-2025", "01-04-2025 09:05", "750", "-5", "", "tekst")


def test_render_does_not_depend_on_the_session_time_zone(spark):
    # 02:30 on the night clocks jump forward in Amsterdam, rendered in that zone
    df = spark.createDataFrame([(dt.datetime(2025, 3, 30, 2, 30),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")
    try:
        assert render_cells(df).first()[0] == "30-03-2025 02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
