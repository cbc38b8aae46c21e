"""Time buckets, days to close, hot spots and statistics on rows the tests build.

All request, weather and collision rows below are made up for the tests.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import request_rows
from urbanlens.functions.time_buckets import closing_days
from urbanlens.operators.stats import five_number_summary, flag_outliers, linear_fit, pearson
from urbanlens.plans import distributions as D
from urbanlens.plans import studies as S


def test_time_buckets_of_midnight(spark):
    df = request_rows(spark, [{"unique_key": "1", "created_date": "01/04/2016 12:10:00 AM"},
                              {"unique_key": "2", "created_date": " 01/04/2016 12:10:00 AM"},
                              {"unique_key": "3", "created_date": "01/02/2016 01:02:03 pm"}])
    rows = {r["unique_key"]: r for r in D.time_buckets(df).collect()}
    r = rows["1"]
    assert (r["hour_label"], r["hour"], r["weekday"], r["weekday_index"], r["weekday_short"]) == ("12AM", 0, "Monday", 1, "Mo")
    assert r["day"] == datetime.date(2016, 1, 4) and r["year"] == "2016"
    # Stored text with a leading space does not read as a time, but its stripped slices still count.
    assert rows["2"]["weekday"] is None and rows["2"]["hour_label"] == "12AM"
    assert rows["3"]["hour_label"] == "01pm" and rows["3"]["hour"] == 13


@pytest.mark.parametrize("created,closed,days", [
    ("01/01/2016 11:00:00 PM", "01/02/2016 01:00:00 AM", 0),
    ("01/02/2016 01:00:00 AM", "01/02/2016 12:00:00 AM", -1),
    ("01/01/2016 09:00:00 AM", "01/11/2016 09:00:00 AM", 10),
    ("01/01/2016 09:00:00 AM", "", 0),
    ("01/01/2016 09:00:00 AM", "01/01/1900 12:00:00 AM", 0),
    ("01/01/2016 09:00:00 AM", "01/01/2018 09:00:00 AM", 0),
    ("garbage", "01/11/2016 09:00:00 AM", 0),
    ("03/12/2016 09:00:00 AM", "03/14/2016 08:59:59 AM", 1),
])
def test_closing_days(spark, created, closed, days):
    df = spark.createDataFrame([(created, closed)], "created_date string, closed_date string")
    assert df.select(closing_days("created_date", "closed_date")).first()[0] == days


def test_mean_counts_unclosed_as_zero(spark):
    df = request_rows(spark, [
        {"agency": "DPR", "created_date": "01/01/2016 09:00:00 AM", "closed_date": "01/11/2016 09:00:00 AM"},
        {"agency": " DPR", "created_date": "01/01/2016 09:00:00 AM"}])
    assert [tuple(r) for r in D.mean_closing_days(df, "agency").collect()] == [("DPR", 5.0)]
    assert [tuple(r) for r in D.mean_closing_days(df, "agency", missing=None).collect()] == [("DPR", 10.0)]


def test_hotspots_filter_heat_case_sensitively(spark):
    df = request_rows(spark, [
        {"created_date": "01/01/2016 09:00:00 AM", "incident_zip": "10001", "complaint_type": "HEATING"},
        {"created_date": "01/01/2016 09:00:00 AM", "incident_zip": "10001", "complaint_type": "Non-Residential Heat"},
        {"created_date": "01/01/2016 09:00:00 AM", "incident_zip": "", "complaint_type": "Noise"},
        {"created_date": "01/01/2016 09:00:00 AM", "incident_zip": " ", "complaint_type": "Noise"}])
    rows = [tuple(r) for r in D.zip_hotspots(df).collect()]
    assert rows == [("01/01/2016", " ", "Noise", 1), ("01/01/2016", "10001", "Non-Residential Heat", 1)]


def test_counts_sum_to_rows(spark, small_dir):
    total = D.read_requests(spark, small_dir).count()
    for name in ("requests_by_type", "requests_by_year", "requests_by_hour", "requests_by_weekday",
                 "requests_by_status", "requests_by_location_type", "requests_by_borough",
                 "closing_days_histogram", "requests_by_type_city", "requests_by_weekday_hour"):
        df = getattr(D, name)(spark, small_dir)
        assert df.agg(F.sum("n")).first()[0] == total, name


def test_shares_sum_to_one_hundred(spark, small_dir):
    for name in ("status_share", "borough_share"):
        assert abs(getattr(D, name)(spark, small_dir).agg(F.sum("percent")).first()[0] - 100.0) < 1e-9
    shares = S.noise_collision_shares_by_borough(spark, small_dir)
    for c in ("street_share", "collision_share"):
        assert abs(shares.agg(F.sum(c)).first()[0] - 1.0) < 1e-9


def test_quartiles_and_fences(spark):
    series = spark.createDataFrame([(1,), (2,), (4,), (10,)], "n long")
    s = five_number_summary(series, "n").first()
    assert (s["quartile_1_num_complaints"], s["median_num_complaints"], s["quartile_3_num_complaints"]) == (1.75, 3.0, 5.5)
    flagged = flag_outliers(series, "n", series).collect()
    assert all(r["status"] == "expected" for r in flagged)
    zeros = spark.createDataFrame([(0,), (0,), (0,), (0,), (1,)], "n long")
    flagged = {r["n"]: r["status"] for r in flag_outliers(zeros, "n", zeros).collect()}
    assert flagged == {0: "expected", 1: "unexpected"}


def test_constant_series_gives_null_correlation_and_fit(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    assert pearson(df, "x", "y").first()[0] is None
    fit = linear_fit(df, "x", "y").first()
    assert fit["slope"] is None and fit["rows"] == 3
    line = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "x double, y double")
    fit = linear_fit(line, "x", "y").first()
    assert abs(fit["slope"] - 2.0) < 1e-12 and abs(fit["intercept"] - 1.0) < 1e-12


def test_heating_template(spark):
    requests = request_rows(spark, [
        {"created_date": "01/01/2016 09:00:00 AM", "complaint_type": "heating "},
        {"created_date": "01/01/2016 10:00:00 AM", "complaint_type": "HEAT/HOT WATER"},
        {"created_date": "01/02/2016 09:00:00 AM", "complaint_type": "Noise"},
        {"created_date": "01/03/2016 09:00:00 AM", "complaint_type": "HEATING"},
        {"created_date": "01/03/2016 09:00:00 AM", "complaint_type": "HEATING"},
        {"created_date": "01/03/2016 09:00:00 AM", "complaint_type": "HEATING"},
        {"created_date": "bad", "complaint_type": "HEATING"}])
    weather = spark.createDataFrame([
        ("S", "N", "20160101", "30.5", "0"), ("S", "N", "20160101", "30.5", "0"),
        ("S", "N", "20160102", "M", "0"), ("S", "N", "20160104", "10", "0")],
        "station string, station_name string, reading_date string, mean_temp string, precipitation string")
    series = {r["day"].day: r["n"] for r in S.heating_series(requests).collect()}
    assert series == {1: 2, 2: 0, 3: 3}
    rows = [tuple(r) for r in S.heating_rows(requests, weather).collect()]
    assert rows == [(datetime.date(2016, 1, 1), 2, 30.5, "expected")] * 2
    report = {r["statistic"]: r["value"] for r in S.heating_report(requests, weather).collect()}
    # The busiest day has no weather row: it sets the max but not the correlation.
    assert report["max_num_complaints"] == 3.0 and report["min_num_complaints"] == 0.0
    assert report["correlation_score_num_complaints_temp"] is None
