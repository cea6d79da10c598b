"""Tolerant parsing of the catalogue export's text columns.

Every parser returns NULL for text it cannot read instead of failing the job, so the
loaders work with ANSI mode on. All are built-in expressions and stay in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a calendar day: four digits, dash, two digits, dash, two digits.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A plain decimal number with optional sign and surrounding white space; group 1 is the number.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: str | Column) -> Column:
    """``yyyy-MM-dd`` text naming a real day as a date; anything else (bare year,
    unpadded parts, impossible day, empty) as NULL."""
    t = _col(text)
    return F.when(t.rlike(DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_decimal(text: str | Column) -> Column:
    """Trimmed decimal text as a double; NULL for empty, ``n/a``, exponents or words."""
    # No match extracts '', which try_cast turns into NULL like any other unreadable text.
    return F.regexp_extract(_col(text), DECIMAL_PATTERN, 1).try_cast("double")


def parse_flag(text: str | Column) -> Column:
    """0/1 flag text (``1``, ``1.0``, ``0``, ``0.0``) as an int: 1 when the number equals 1,
    0 for any other number, NULL when the text is not a number."""
    return (parse_decimal(text) == 1.0).cast("int")


def nan_to_null(value: str | Column) -> Column:
    """NaN becomes NULL so that null handling covers both."""
    return F.nanvl(_col(value).cast("double"), F.lit(None).cast("double"))


def decade_of(day: str | Column) -> Column:
    """Year of the day rounded to the nearest ten, halves up: 1964 -> 1960, 1965 -> 1970."""
    return F.round(F.year(_col(day)), -1).cast("int")


def fold_case(text: str) -> Column:
    """Lower case by single characters: a final capital sigma and a dotted capital I have one form
    wherever they stand, so titles compare equal in any case."""
    return F.lower(F.translate(text, "İΣ", "iσ"))
