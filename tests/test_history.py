"""The change history of requests against a plain comparison of versions."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import request_rows
from urbanlens.operators import key_filter
from urbanlens.operators.neighbour_rows import with_previous
from urbanlens.plans import history


def test_each_row_meets_the_one_before_it(spark):
    # One key has most of the rows, so they are spread over tasks; null is a key too.  Made up for the test.
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), i, f"v{i}") for i in range(5000)]
    table = spark.createDataFrame(rows, "k string, i int, v string").repartition(7)
    last, want = {}, set()
    for k, i, v in rows:
        want.add((k, i, last.get(k)))
        last[k] = v
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_previous(spark, table, ["k"], ["i"], ["v"]).select("k", "i", "previous.v").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(got) == 5000 and set(map(tuple, got)) == want


def test_history_is_written_by_field(spark, tmp_path):
    requests = request_rows(spark, [{"unique_key": "1", "status": "Open"}, {"unique_key": "2", "status": "a"},
                                    {"unique_key": "2", "status": "b"}])
    lines = ["header"] + [",".join([key] + [""] * 18 + [status] + [""] * 32) for key, status in (("1", "Closed"), ("2", "c"), ("2", "d"), ("", "e"))]
    table = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    arrived = table.withColumn("received_at", F.lit("2017-01-01").cast("timestamp_ntz"))
    history.write_field_changes(history.field_changes(spark, requests, arrived), f"{tmp_path}/history")
    got = spark.read.parquet(f"{tmp_path}/history/column_name=status").select("unique_key", "line_no", "old_value", "new_value")
    assert sorted(map(tuple, got.collect())) == [("1", 2, "Open", "Closed"), ("2", 4, "c", "d")]


def shuffled_rows(plan):
    """Rows that the exchanges of an executed plan wrote."""
    children = plan.children()
    below = sum(shuffled_rows(children.apply(i)) for i in range(children.size()))
    written = plan.metrics().get("shuffleRecordsWritten")
    return below + (written.get().value() if written.isDefined() else 0)


def test_requests_without_a_later_version_are_not_shuffled(spark, monkeypatch):
    requests = request_rows(spark, [{"unique_key": str(i), "status": "Open"} for i in range(3000)])
    lines = ["header"] + [",".join([f" {i}"] + [""] * 18 + ["Closed"] + [""] * 32) for i in range(0, 3000, 300)]
    arrived = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    arrived = arrived.withColumn("received_at", F.lit("2017-01-01").cast("timestamp_ntz"))
    versions = []
    monkeypatch.setattr(history, "with_previous", lambda spark, rows, *rest: versions.append(rows) or with_previous(spark, rows, *rest))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}  # as for large tables
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        changes = history.field_changes(spark, requests, arrived).select("unique_key", "old_value", "new_value").collect()
        versions[0].collect()
        moved = shuffled_rows(versions[0]._jdf.queryExecution().executedPlan())
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, changes)) == sorted((str(i), "Open", "Closed") for i in range(0, 3000, 300))
    assert 0 < moved < 300


def test_no_row_with_a_partner_is_left_out(spark, monkeypatch):
    rows = spark.range(2000).selectExpr("cast(id as string) k")
    partners = {str(i) for i in range(0, 2000, 40)}

    def kept():
        return {r[0] for r in key_filter.with_likely_partner(rows, rows.where("k % 40 = 0"), "k").collect()}

    assert partners <= kept() and len(kept()) < 60
    monkeypatch.setattr(key_filter, "WORDS", 1)  # all keys share 64 bits
    assert partners < kept()
