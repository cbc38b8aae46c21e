"""Date and time reading checked against an independent reading in Python.

The strings are generated (made up for the test): month, day, year, hour,
minute and second in and out of range, padded or not, AM/PM in any case,
runs of white space between the parts.  Each batch becomes one DataFrame,
so a test runs a handful of Spark jobs.
"""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from urbanlens.functions.dates import wallclock_seconds
from urbanlens.functions.types import base_type

WS = " \t"
EPOCH = datetime.datetime(1970, 1, 1)
SHAPE = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})[ \t\n\r\x0b\x0c]+(\d{1,2}):(\d{1,2}):(\d{1,2})[ \t\n\r\x0b\x0c]+([AaPp][Mm])$")
DATE_SHAPE = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})$")


def expected_seconds(text):
    m = SHAPE.match(text)
    if not m:
        return None
    month, day, year, hour, minute, second = (int(g) for g in m.groups()[:6])
    if not 1 <= hour <= 12:
        return None
    hour = hour % 12 + (12 if m.group(7).upper() == "PM" else 0)
    try:
        moment = datetime.datetime(year, month, day, hour, minute, second)
    except ValueError:
        return None
    return int((moment - EPOCH).total_seconds())


def expected_is_date(text):
    m = DATE_SHAPE.match(text)
    if not m:
        return False
    try:
        datetime.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        return True
    except ValueError:
        return False


def number(lo, hi):
    return st.builds(lambda n, pad: f"{n:02d}" if pad else str(n), st.integers(lo, hi), st.booleans())


space = st.text(alphabet=WS, min_size=0, max_size=3)
stamp = st.builds(
    lambda mo, d, y, s1, h, mi, se, s2, ap: f"{mo}/{d}/{y}{s1}{h}:{mi}:{se}{s2}{ap}",
    number(0, 13), number(0, 32), st.sampled_from(["0000", "1900", "2009", "2012", "2016", "2017", "2018", "2100"]),
    space, number(0, 13), number(0, 61), number(0, 61), space,
    st.sampled_from(["AM", "PM", "am", "pM", "A M", "XM"]))
date_only = st.builds(lambda mo, d, y: f"{mo}/{d}/{y}", number(0, 13), number(0, 32),
                      st.sampled_from(["1999", "2000", "2015", "2016", "20161"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(stamp, min_size=1, max_size=150))
def test_wallclock_seconds_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", wallclock_seconds(F.col("t")).alias("s"), base_type(F.col("t")).alias("b")).collect()
    for row in got:
        want = expected_seconds(row["t"])
        assert row["s"] == want, row["t"]
        if want is not None:
            assert row["b"] == "DATETIME", row["t"]


@settings(max_examples=10, deadline=None)
@given(st.lists(date_only, min_size=1, max_size=150))
def test_dates_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", base_type(F.col("t")).alias("b")).collect():
        assert (row["b"] == "DATE") == expected_is_date(row["t"]), row["t"]
