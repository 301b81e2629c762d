"""Date and time columns: strict and lenient parsing, ISO calendar, rendering.

All parsing uses the ``try_`` forms, so malformed text gives NULL instead of
failing the query (ANSI mode raises on a bad cast). Times are naive
(``timestamp_ntz``) throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# day-month-year with one- or two-digit day and month, four-digit year
STRICT_DATE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
# the same, one space, hour of one or two digits, colon, two minute digits
STRICT_MINUTE = r"^([0-9]{1,2}-[0-9]{1,2}-[0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
# hand-typed layouts: day first with -, / or . (the same twice), or ISO year
# first; an optional time of day after one space is ignored
_DAY_FIRST = r"^([0-9]{1,2})([-/.])([0-9]{1,2})\2([0-9]{4})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?\z"
_YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?\z"

SIGNUP_DATE_FORMAT = "dd-MM-yyyy"
TIMESTAMP_FORMAT = "dd-MM-yyyy HH:mm"


def strict_date(text: Column) -> Column:
    """The date named by strict ``d-M-yyyy`` text, else NULL (31-02-2025 too)."""
    return F.when(text.rlike(STRICT_DATE), F.try_to_date(text, "d-M-yyyy"))


def strict_minute(text: Column) -> Column:
    """The naive timestamp named by strict ``d-M-yyyy H:mm`` text, else NULL."""
    day = strict_date(F.regexp_extract(text, STRICT_MINUTE, 1))
    hour = F.regexp_extract(text, STRICT_MINUTE, 2).try_cast("int")
    minute = F.regexp_extract(text, STRICT_MINUTE, 3).try_cast("int")
    ok = text.rlike(STRICT_MINUTE) & day.isNotNull() & (hour <= 23) & (minute <= 59)
    return F.when(ok, day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute))


def _ymd(year: Column, month: Column, day: Column) -> Column:
    canonical = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(canonical, "yyyy-MM-dd")


def lenient_date(text: Column) -> Column:
    """Date of hand-typed text in a day-first or ISO layout, else NULL.

    The text is trimmed of surrounding white space of any kind; the first
    layout that fits and names a real date wins. Bare numbers are never read
    as day serials.
    """
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    day_first = _ymd(
        F.regexp_extract(t, _DAY_FIRST, 4), F.regexp_extract(t, _DAY_FIRST, 3), F.regexp_extract(t, _DAY_FIRST, 1)
    )
    year_first = _ymd(
        F.regexp_extract(t, _YEAR_FIRST, 1), F.regexp_extract(t, _YEAR_FIRST, 2), F.regexp_extract(t, _YEAR_FIRST, 3)
    )
    return F.when(t.rlike(_DAY_FIRST), day_first).when(t.rlike(_YEAR_FIRST), year_first)


def date_from_day_serial(serial: Column) -> Column:
    """Spreadsheet day serial (days since 1899-12-30, fraction cut off) to a date."""
    return F.date_add(F.lit("1899-12-30").cast("date"), F.floor(serial).cast("int"))


def mixed_date(c: Column, data_type) -> Column:
    """A date from a report cell of any stored type.

    Dates pass through, timestamps lose their time, numbers are spreadsheet
    day serials, and text is read by ``lenient_date``; NaN and unreadable
    values give NULL.
    """
    if isinstance(data_type, T.DateType):
        return c
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    if isinstance(data_type, T.NumericType):
        usable = c.isNotNull() & ~F.isnan(c.cast("double"))
        return F.when(usable, date_from_day_serial(c.cast("double")))
    return lenient_date(c.cast("string"))


def iso_week(d: Column) -> Column:
    """ISO 8601 week number: weeks start Monday, week 1 holds the first Thursday."""
    return F.weekofyear(d)


def iso_year(d: Column) -> Column:
    """ISO week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_quarter(d: Column) -> Column:
    """Calendar quarter of the Thursday in the date's Monday-to-Sunday week."""
    thursday = F.date_add(d, F.lit(3) - F.weekday(d))
    return F.quarter(thursday)


def calendar_columns(d: Column) -> dict[str, Column]:
    """ISO week, calendar month, ISO year and ISO quarter of a date."""
    return {
        "iso_week": iso_week(d),
        "signup_month": F.month(d),
        "iso_year": iso_year(d),
        "iso_quarter": iso_quarter(d),
    }


def render_date(d: Column) -> Column:
    return F.date_format(d, SIGNUP_DATE_FORMAT)


def render_minute(ts: Column) -> Column:
    """``dd-MM-yyyy HH:mm`` built from the naive timestamp's own fields.

    Formatting through ``date_format`` passes the session time zone, which
    moves times inside a daylight-saving gap; the fields of a naive timestamp
    do not depend on any zone.
    """
    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.when(
        ts.isNotNull(),
        F.concat(
            two(F.dayofmonth(ts)), F.lit("-"), two(F.month(ts)), F.lit("-"), F.lpad(F.year(ts).cast("string"), 4, "0"),
            F.lit(" "), two(F.hour(ts)), F.lit(":"), two(F.minute(ts)),
        ),
    )


