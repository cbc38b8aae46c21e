"""Parsing raw extract lines, and reading back what the writers wrote.

All extract lines and requests below are made up for the tests.
"""

import datetime
import tempfile
from urbanlens.schema import REQUEST_COLUMNS
from urbanlens.sources.writers import format_summary, read_details, write_details

HEADER = ",".join(REQUEST_COLUMNS)


def lines(spark, rows):
    when = datetime.datetime(2017, 1, 1)
    return spark.createDataFrame([(f, i, when, text) for f, i, text in rows],
                                 "file_name string, line_no long, received_at timestamp_ntz, line string")


def test_details_round_trip(spark):
    out = tempfile.mkdtemp(prefix="details-")
    labels = spark.createDataFrame(
        [("city", "NEW\tYORK", "TEXT", "city", "VALID"), ("city", "", "TEXT", "city", "NULL")],
        "column_name string, value string, base_type string, semantic_type string, validity string")
    write_details(labels, out + "/d")
    back = read_details(spark, out + "/d").select(*labels.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, labels.collect()))


def test_summary_lines(spark):
    df = spark.createDataFrame([("min_num_complaints", 0.0), ("correlation", None)], "statistic string, value double")
    assert [r[0] for r in format_summary(df).collect()] == ["min_num_complaints: 0.00", "correlation: null"]
