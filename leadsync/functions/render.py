"""Rendering typed values as report cell text.

NULL becomes ''; the signup date renders as ``dd-MM-yyyy``; any other date or
timestamp as ``dd-MM-yyyy HH:mm`` (seconds dropped, no zone shift); integers
as plain digits (``750``, never ``750.0``); text is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsync.functions.dates import SIGNUP_DATE_FORMAT, TIMESTAMP_FORMAT, render_minute


def render_value(c: Column, data_type: T.DataType, name: str) -> Column:
    if isinstance(data_type, T.DateType):
        text = F.date_format(c, SIGNUP_DATE_FORMAT) if name == "signup_date" else render_minute(c.cast("timestamp_ntz"))
    elif isinstance(data_type, T.TimestampNTZType):
        text = render_minute(c)
    elif isinstance(data_type, T.TimestampType):
        text = F.date_format(c, TIMESTAMP_FORMAT)
    elif isinstance(data_type, T.StringType):
        text = c
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def render_cells(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every column (or ``columns``) of ``df`` as report text, names unchanged."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = columns or df.columns
    return df.select(*[render_value(df[c], types[c], c).alias(c) for c in cols])


def rendered_columns(df: DataFrame, columns: list[str] | None = None) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = columns or df.columns
    return [render_value(df[c], types[c], c).alias(c) for c in cols]
