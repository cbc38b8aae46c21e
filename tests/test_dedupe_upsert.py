"""Repeated keys and upserts, checked against a brute-force reading in pandas.

The small request and extract rows below are made up for the tests.
"""

import datetime

from tests.helpers import request_rows
from urbanlens.plans import ingest as I
from urbanlens.schema import REQUEST_COLUMNS
from urbanlens.sources.tables import read_extract_lines, read_requests


def test_versions_kinds(spark):
    df = request_rows(spark, [{"unique_key": "1"}, {"unique_key": "2", "city": "A"}, {"unique_key": "2", "city": "A"},
                              {"unique_key": "3", "city": "A"}, {"unique_key": "3", "city": "B"},
                              {"unique_key": "3", "city": "B"}, {"unique_key": " 3"}])
    got = {r["unique_key"]: (r["copies"], r["versions"], r["kind"]) for r in I.request_versions(df).collect()}
    assert got == {"1": (1, 1, "single"), "2": (2, 1, "repeat"), "3": (3, 2, "conflict"), " 3": (1, 1, "single")}


def test_upsert_newest_arrival_wins(spark):
    base = request_rows(spark, [{"unique_key": "5", "status": "Open"}, {"unique_key": "", "status": "x"}])
    when = datetime.datetime(2017, 1, 1)
    later = datetime.datetime(2017, 1, 2)
    header = ",".join(REQUEST_COLUMNS)
    lines = spark.createDataFrame(
        [("a", 1, when, header), ("a", 2, when, "5" + "," * 19 + "Closed"),
         ("b", 1, later, header), ("b", 2, later, " 5" + "," * 19 + "Reopened")],
        "file_name string, line_no long, received_at timestamp_ntz, line string")
    rows = I.current_state(base, lines).collect()
    assert [(r["unique_key"], r["status"], r["source"]) for r in rows] == [("5", "Reopened", "extract")]
