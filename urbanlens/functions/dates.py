"""Reading the request table's date and time text.

Request times are wall-clock text without a zone, such as
``01/04/2016 09:30:00 AM``.  A time "reads" when it is month/day/4-digit
year, white space, hour 1-12, minutes and seconds of one or two digits, white
space and AM or PM in any case, and the date exists.  Times are turned into
*wall-clock seconds*: seconds since 1970-01-01 00:00 as if the text were UTC.
Differences of wall-clock seconds never see daylight saving or the session
time zone, which is what an elapsed-days figure over zone-less text needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urbanlens.functions.text import WHITESPACE_CLASS, col_of, collapse_whitespace

# Year 0000 is refused: Spark's year field accepts it, but there is no year zero.
YEAR = r"(?!0000)[0-9]{4}"
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/" + YEAR + r"$"
DATETIME_SHAPE = (
    r"^[0-9]{1,2}/[0-9]{1,2}/" + YEAR + WHITESPACE_CLASS + r"+"
    r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}" + WHITESPACE_CLASS + r"+[AaPp][Mm]$"
)
SECONDS_PER_DAY = 86400


def read_date(c: str | Column) -> Column:
    """Month/day/4-digit year text as a date; null when it does not read."""
    text = col_of(c)
    return F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, "M/d/yyyy"))


def read_compact_date(c: str | Column) -> Column:
    """``yyyyMMdd`` text as a date; null when it does not read."""
    text = col_of(c)
    return F.when(text.rlike(r"^" + YEAR + r"[0-9]{4}$"), F.try_to_date(text, "yyyyMMdd"))


def wallclock_seconds(c: str | Column) -> Column:
    """12-hour date-time text as wall-clock seconds; null when it does not read.

    The text must match the whole shape: nothing before or after it.  Runs of
    white space between the parts are accepted.  Appending an explicit UTC
    offset makes the parse independent of the session time zone.
    """
    text = col_of(c)
    normal = F.concat(collapse_whitespace(text), F.lit(" Z"))
    parsed = F.try_to_timestamp(normal, F.lit("M/d/yyyy h:m:s a X"))
    return F.when(text.rlike(DATETIME_SHAPE), F.unix_seconds(parsed))


def seconds_to_date(seconds: Column) -> Column:
    """The calendar day of wall-clock seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def seconds_to_hour(seconds: Column) -> Column:
    """The 24-hour hour (0-23) of wall-clock seconds."""
    return F.pmod(F.floor(seconds / F.lit(3600)), F.lit(24)).cast("int")


def whole_days_between(start_seconds: Column, end_seconds: Column) -> Column:
    """Floor of the elapsed days: one hour early is -1, 23:00 to 01:00 is 0."""
    return F.floor((end_seconds - start_seconds) / F.lit(SECONDS_PER_DAY)).cast("bigint")
