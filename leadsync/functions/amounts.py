"""Money columns.

Amounts arrive as typed text. Two readings exist:

* ``cents``: delete every ``,`` and ``.`` and read the rest as a whole number.
  ``7,50`` gives 750 and ``1.250,00`` gives 125000; the rule is right only for
  amounts typed with two decimals, which is how the call centre types them.
* ``whole_number``: read the text as a whole number as is; separators make it
  unreadable.

Blank text reads as 0, unreadable text as NULL, numbers outside the 32-bit
range as NULL. Everything is a native expression (no UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# optional sign, digits, surrounding white space
_SIGNED = r"^\s*([+-]?[0-9]+)\s*$"
_MINUS = r"^\s*(-?[0-9]+)\s*$"
_BLANK = r"^\s*$"


def _read_int(text: Column, pattern: str) -> Column:
    digits = F.regexp_extract(text, pattern, 1)
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(text.rlike(_BLANK), F.lit(0))
        .when(digits != "", digits.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def cents(text: Column) -> Column:
    """Whole cents of a typed amount: every ``,`` and ``.`` deleted, then read."""
    return _read_int(F.translate(text, ",.", ""), _SIGNED)


def whole_number(text: Column) -> Column:
    """A whole number as typed: white space around it and a leading minus allowed."""
    return _read_int(text, _MINUS)


def donation_amount(override: Column, base: Column) -> Column:
    """The changed amount in cents when one was typed, else the base amount."""
    return F.when(override.isNotNull(), cents(override)).otherwise(whole_number(base))
