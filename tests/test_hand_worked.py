"""Small cases worked out by hand from what each job promises."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import request_rows
from urbanlens.operators.dedupe import key_versions
from urbanlens.operators.stats import linear_fit, pearson
from urbanlens.plans import distributions as D
from urbanlens.plans import profiles as P
from urbanlens.sources.side_tables import read_value_list_texts, read_zip_csv


@pytest.mark.parametrize("rows", [2, 49, 98, 103, 107, 206, 525])
def test_constant_sides_have_no_correlation_or_slope(spark, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(rows).select(F.lit(0.1).alias("one"), (F.col("id") % 7 * 0.3).alias("x")).repartition(16)
        assert pearson(df, "one", "x").first()[0] is None
        assert pearson(df, "x", "one").first()[0] is None
        assert tuple(linear_fit(df, "one", "x").first()) == (None, None, rows)
        assert pearson(df, "x", "x").first()[0] == pytest.approx(1)
        assert linear_fit(df, "x", "one").first()[0] == pytest.approx(0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def lines_of(spark, *rows):
    return spark.createDataFrame([(f, n, dt.datetime(2017, 1, 1), text) for f, n, text in rows],
                                 "file_name string, line_no long, received_at timestamp_ntz, line string")


def test_repeated_rows_are_told_apart_by_field(spark):
    rows = spark.createDataFrame([("1", "a", "bc"), ("1", "ab", "c"), ("2", None, "x"), ("2", "", "x"), ("3", "1:", "")],
                                 "k string, p string, q string")
    got = {r["k"]: (r["copies"], r["versions"], r["kind"]) for r in key_versions(rows, "k", ["k", "p", "q"]).collect()}
    assert got == {"1": (2, 2, "conflict"), "2": (2, 1, "repeat"), "3": (1, 1, "single")}


def test_state_plane_is_stripped_after_commas_go(spark):
    rows = request_rows(spark, [{"state_plane_x": ", 7"}, {"state_plane_x": "1,002,003"}, {"state_plane_x": " , "}])
    got = {r["value"]: (r["base_type"], r["validity"]) for r in P.profile_state_plane_of(rows).collect()
           if r["column_name"] == "state_plane_x"}
    assert got == {", 7": ("INT", "VALID"), "1,002,003": ("INT", "VALID"), ",": ("TEXT", "NULL")}


def test_resolution_date_between_created_and_closed(spark):
    day = "01/{:02d}/2016 09:00:00 AM".format
    none = "01/01/1900 12:00:00 AM"
    rows = request_rows(spark, [
        {"created_date": day(2), "resolution_action_date": day(3), "due_date": none, "closed_date": day(4)},
        {"created_date": day(2), "resolution_action_date": day(5), "due_date": day(9), "closed_date": day(4)},
        {"created_date": day(2), "resolution_action_date": day(1)},
        {"created_date": day(2), "resolution_action_date": none}])
    got = {r["value"]: (r["semantic_type"], r["validity"]) for r in P.profile_resolution_before_closing(rows).collect()}
    assert got == {day(3): ("RES_DATE", "VALID"), day(5): ("TEXT", "INVALID"), day(1): ("TEXT", "INVALID"), none: ("TEXT", "NULL")}


def test_mean_days_of_closed_requests_only(spark):
    rows = request_rows(spark, [
        {"agency": "A ", "created_date": "01/02/2016 09:00:00 AM", "closed_date": "01/04/2016 09:00:00 AM"},
        {"agency": "A", "created_date": "01/02/2016 09:00:00 AM", "closed_date": "01/02/2016 08:00:00 AM"},
        {"agency": "A", "created_date": "01/02/2016 09:00:00 AM"}, {"agency": "B", "created_date": "01/02/2016 09:00:00 AM"}])
    means = D.mean_closing_days(rows, "agency", missing=None).where("mean_days is not null")
    assert [tuple(r) for r in means.collect()] == [("A", 0.5)]


def test_named_value_counts_are_part_of_all(spark):
    rows = request_rows(spark, [{"status": "Open "}, {"status": "Open"}, {"status": "Closed"}, {}])
    named = [tuple(r) for r in D.value_counts_by_name(rows, "status").collect()]
    assert named == [("status", "", 1), ("status", "Closed", 1), ("status", "Open", 2)]
    everything = D.value_counts_by_name(rows)
    assert [tuple(r) for r in everything.where("column_name = 'status'").collect()] == named
    assert {r[0] for r in everything.groupBy("column_name").sum("n").select("sum(n)").collect()} == {4}
    with pytest.raises(ValueError):
        D.value_counts_by_name(rows, "no_such_column")


def test_lookup_files(spark, tmp_path):
    (tmp_path / "city.txt").write_text("BRONX\n\nNEW YORK \n")
    (tmp_path / "zips.csv").write_text('10001,Manhattan\n11201,"Brooklyn, Heights"\n')
    lists = read_value_list_texts(spark, f"{tmp_path}/city.txt").collect()
    assert sorted(map(tuple, lists)) == [("city", ""), ("city", "BRONX"), ("city", "NEW YORK ")]
    assert sorted(map(tuple, read_zip_csv(spark, f"{tmp_path}/zips.csv").collect())) == [
        ("10001", "Manhattan"), ("11201", "Brooklyn, Heights")]
