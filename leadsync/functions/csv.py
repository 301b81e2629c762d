"""Columns of CSV text: the fields of a line, and header names made unique.

Both are plain column expressions, so lines are read where they lie and headers
never come to Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# a comma, then a quoted field with inner quotes doubled, or a field without quotes, commas and line breaks
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
# digits of a suffix that a repeated header could get
_SUFFIX = "^[1-9][0-9]{0,8}$"


def csv_fields(line: Column) -> Column:
    """The texts of a line's comma-separated fields, or NULL if the line is malformed.

    A field is quoted, with its inner quotes doubled, or holds no quote, comma
    or line break. Spaces are kept.
    """

    def text(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.char_length(field) - 2)
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    def whole(found: Column) -> Column:
        # a malformed line has characters between its fields
        length = F.aggregate(found, F.lit(-1), lambda sum_, field: sum_ + 1 + F.char_length(field))
        return F.when(length == F.char_length(line), F.transform(found, text))

    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.get(F.transform(F.array(found), whole), F.lit(0))


def unique_headers(headers: Column) -> Column:
    """An array of header names with repeats made unique by numbered suffixes.

    From left to right, the first of equal names is kept and the k-th repeat
    becomes ``name.k``, or the next such name that no other header of the line
    has: ``a, a, a.1, a`` gives ``a, a.2, a.1, a.3``.
    """

    def named(name: Column, place: Column) -> Column:
        repeat = F.size(F.filter(F.slice(headers, F.lit(1), place), lambda h: h == name))
        start = F.concat(name, F.lit("."))
        # headers of the form name.k; each one below the suffix moves it up by one
        ends = F.transform(F.filter(F.array_distinct(headers), lambda h: h.startswith(start)), lambda h: F.substring(h, F.char_length(start) + 1, F.char_length(h)))
        taken = F.array_sort(F.transform(F.filter(ends, lambda e: e.rlike(_SUFFIX)), lambda e: e.cast("int")))
        suffix = repeat + F.size(F.filter(taken, lambda k, i: k - i - 1 < repeat))
        return F.when(repeat == 0, name).otherwise(F.concat(start, suffix.cast("string")))

    return F.transform(headers, named)
