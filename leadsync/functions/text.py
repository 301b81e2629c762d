"""Text columns: agent names, trimming, recording links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# leading or trailing run of Unicode white space: ASCII controls \t \n \v \f
# \r, next-line U+0085 and every space, line and paragraph separator (\p{Z})
UNICODE_EDGE_SPACE = r"^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$"


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing space characters only (not tabs or newlines)."""
    return F.trim(text)



def trim_white_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind, Unicode included.

    Covers tabs, newlines, no-break and the other Unicode space characters;
    inner white space is kept and NULL stays NULL.
    """
    return F.regexp_replace(text, UNICODE_EDGE_SPACE, "")


def agent_full_name(first: Column, infix: Column, last: Column) -> Column:
    """First name, optional infix and last name joined by single spaces.

    Each part is trimmed of spaces and a NULL part reads as ''. An infix that
    is present but empty or blank is left out; a NULL infix is not, so it
    leaves a double space, and an agent with no parts at all gives two spaces.
    """
    f = F.coalesce(trim_spaces(first), F.lit(""))
    i = F.coalesce(trim_spaces(infix), F.lit(""))
    l_ = F.coalesce(trim_spaces(last), F.lit(""))
    blank_infix = infix.isNotNull() & (i == "")
    return F.when(blank_infix, F.concat(f, F.lit(" "), l_)).otherwise(F.concat(f, F.lit(" "), i, F.lit(" "), l_))


def recording_url(file_name: Column, base_url: str) -> Column:
    """Web link of a recording file.

    The text before the first ``-`` of the (space-trimmed) file name holds the
    recording day as ``yyyyMMdd``; the link is
    ``{base}{yyyy}-{MM}-{dd}/{file name}.mp3``. The day is not validated and
    missing characters are simply absent. A NULL or empty name gives ''.
    """
    f = trim_spaces(file_name)
    day = F.substring_index(f, "-", 1)
    link = F.concat(
        F.lit(base_url),
        F.substring(day, 1, 4),
        F.lit("-"),
        F.substring(day, 5, 2),
        F.lit("-"),
        F.substring(day, 7, 2),
        F.lit("/"),
        f,
        F.lit(".mp3"),
    )
    return F.when(f.isNull() | (f == ""), F.lit("")).otherwise(link)
