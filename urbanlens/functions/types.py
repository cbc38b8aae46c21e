"""Base-type inference for raw text cells.

A cell's base type is the first of these that accepts its stripped text:

* ``INT``       optional sign and digits, leading zeros and any length allowed
* ``DECIMAL``   optional sign and a decimal number with optional exponent
                (``1e3``, ``.5``, ``5.``), or nan / inf / infinity in any case
* ``DATE``      month/day/4-digit year of a real date
* ``DATETIME``  such a date with a 12-hour time and AM/PM
* ``TEXT``      anything else, the empty string included

Detection uses anchored regular expressions, not casts: a cast would accept
``1d`` or hexadecimal floats and would reject integers too long for a
``bigint``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urbanlens.functions.dates import DATE_SHAPE, read_date, wallclock_seconds
from urbanlens.functions.text import col_of

INT = "INT"
DECIMAL = "DECIMAL"
DATE = "DATE"
DATETIME = "DATETIME"
TEXT = "TEXT"

INT_SHAPE = r"^[+-]?[0-9]+$"
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_FLOAT_SHAPE = r"(?i)^[+-]?(nan|inf|infinity)$"
# A plain decimal number without the nan / inf spellings.
NUMBER_SHAPE = DECIMAL_SHAPE


def is_int(c: str | Column) -> Column:
    return col_of(c).rlike(INT_SHAPE)


def is_decimal(c: str | Column) -> Column:
    text = col_of(c)
    return text.rlike(DECIMAL_SHAPE) | text.rlike(SPECIAL_FLOAT_SHAPE)


# First characters that any non-TEXT value can start with; other text skips the patterns.
_TYPED_STARTS = tuple("0123456789+-.nNiI")


def base_type(c: str | Column) -> Column:
    """The base type of already-stripped text."""
    text = col_of(c)
    return (
        F.when(~F.substring(text, 1, 1).isin(*_TYPED_STARTS), F.lit(TEXT))
        .when(is_int(text), F.lit(INT))
        .when(is_decimal(text), F.lit(DECIMAL))
        .when(~text.contains("/"), F.lit(TEXT))
        .when(text.rlike(DATE_SHAPE) & read_date(text).isNotNull(), F.lit(DATE))
        .when(wallclock_seconds(text).isNotNull(), F.lit(DATETIME))
        .otherwise(F.lit(TEXT))
    )


def read_number(c: str | Column) -> Column:
    """Text that is a plain decimal number, as a double; null otherwise."""
    text = col_of(c)
    return F.when(text.rlike(NUMBER_SHAPE), text.try_cast("double"))


def read_integer(c: str | Column) -> Column:
    """Text that is an optionally signed integer, as an int; null otherwise."""
    text = col_of(c)
    return F.when(text.rlike(INT_SHAPE), text.try_cast("int"))
