"""Time buckets and closing durations derived from request dates.

Two readings of ``created_date`` coexist, as the published distributions use
both:

* *text slices* of the stripped value, valid only when it has exactly 22
  characters (``MM/dd/yyyy hh:mm:ss AM``): the year (characters 7-10) and the
  hour label (characters 12-13 and 21-22, e.g. ``12AM``), taken as they are;
* a *parsed* wall-clock time of the value as stored, which gives the day,
  the 24-hour hour and the weekday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urbanlens.functions.dates import (
    read_date, seconds_to_date, seconds_to_hour, wallclock_seconds, whole_days_between,
)
from urbanlens.functions.text import blank_if_null, col_of, strip

FIRST_YEAR = 2009
LAST_YEAR = 2017


def _is_22(text: Column) -> Column:
    return F.length(text) == 22


def year_text(created: str | Column) -> Column:
    """Characters 7-10 of the stripped text when it has 22 characters."""
    t = strip(created)
    return F.when(_is_22(t), F.substring(t, 7, 4))


def hour_label(created: str | Column) -> Column:
    """Characters 12-13 then 21-22 of the stripped text (``03PM``), else null."""
    t = strip(created)
    return F.when(_is_22(t), F.concat(F.substring(t, 12, 2), F.substring(t, 21, 2)))


def hour_from_label(label: str | Column) -> Column:
    """The 24-hour hour of a label ``01AM``-``12PM`` in any case; null otherwise."""
    lab = col_of(label)
    ok = lab.rlike(r"^(0[1-9]|1[0-2])[AaPp][Mm]$")
    h = F.substring(lab, 1, 2).cast("int")
    pm = F.upper(F.substring(lab, 3, 2)) == "PM"
    return F.when(ok, F.pmod(h, F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0)))


def request_day(created: str | Column) -> Column:
    """The first 10 characters of the text, stripped, read as a date."""
    return read_date(strip(F.substring(blank_if_null(created), 1, 10)))


def day_text(created: str | Column) -> Column:
    """The first 10 characters of the text, stripped, kept as text."""
    return strip(F.substring(blank_if_null(created), 1, 10))


def created_seconds(created: str | Column) -> Column:
    """Wall-clock seconds of the value as stored (no stripping)."""
    return wallclock_seconds(col_of(created))


def valid_seconds(text: str | Column, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> Column:
    """Wall-clock seconds of the stripped text when it is a 12-hour time of a year in range, else null."""
    seconds = wallclock_seconds(strip(text))
    return F.when(F.year(seconds_to_date(seconds)).between(first_year, last_year), seconds)


def closed_seconds(closed: str | Column) -> Column:
    """When a request was closed, in wall-clock seconds; null while it is open.

    Only full 22-character times of a year in range count as closed.
    """
    return F.when(_is_22(strip(closed)), valid_seconds(closed))


def weekday_index(seconds: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(seconds_to_date(seconds)) + F.lit(1)).cast("int")


def weekday_name(seconds: Column) -> Column:
    return F.date_format(seconds_to_date(seconds), "EEEE")


def weekday_short(seconds: Column) -> Column:
    return F.substring(weekday_name(seconds), 1, 2)


def closing_days(created: str | Column, closed: str | Column,
                 first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                 missing: int | None = 0) -> Column:
    """Whole days from creation to closing.

    Counted when the stripped closed text has 22 characters with a year in
    ``first_year..last_year`` and both stripped texts read as 12-hour times;
    otherwise ``missing`` (0 by default, so unclosed requests count as zero
    days; pass None to leave them out of means).  Negative values are kept.
    """
    c = strip(closed)
    k = strip(created)
    closed_year = F.substring(c, 7, 4).try_cast("int")
    in_range = _is_22(c) & closed_year.between(first_year, last_year)
    days = whole_days_between(wallclock_seconds(k), wallclock_seconds(c))
    fallback = F.lit(missing).cast("bigint")
    return F.when(in_range & days.isNotNull(), days).otherwise(fallback)


def time_bucket_columns(created: str | Column) -> dict[str, Column]:
    """All buckets of a created time, keyed by output column name."""
    secs = created_seconds(created)
    return {
        "day": seconds_to_date(secs),
        "year": year_text(created),
        "hour_label": hour_label(created),
        "hour": seconds_to_hour(secs),
        "weekday": weekday_name(secs),
        "weekday_index": weekday_index(secs),
        "weekday_short": weekday_short(secs),
    }
