"""Shared helpers: finding a job by name, building request rows, comparing rows."""

from __future__ import annotations

import math
from collections import Counter

from urbanlens.plans import (cleaning, distributions, forecast, history, ingest, places, profiles, repairs, side_data,
                             studies, trends)
from urbanlens.schema import REQUEST_COLUMNS

PLAN_MODULES = (distributions, studies, profiles, side_data, ingest, repairs, places, history, trends, forecast, cleaning)
TABLES = ("service_requests", "request_extract_lines", "collisions", "value_lists", "zip_codes",
          "weather_daily", "borough_rent")


def job(name):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)


def request_rows(spark, rows):
    """A request table from dicts; absent fields are blank."""
    data = [tuple(r.get(c, "") for c in REQUEST_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in REQUEST_COLUMNS))


def norm(value, digits=6):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    return value


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)
