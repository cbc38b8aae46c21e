"""Laws of the backlog, surges and forecast, and the split into a clean table and a quarantine."""

import datetime

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import bag, request_rows
from urbanlens.functions.text import strip_upper
from urbanlens.operators.stats import quantile_with_zeros
from urbanlens.plans import cleaning, forecast, trends
from urbanlens.schema import REQUEST_COLUMNS
from urbanlens.sources import tables


def created(day, hour="01:00:00 PM"):
    return f"{day:%m/%d/%Y} {hour}"


def test_quantiles_with_unwritten_zeros(spark):
    lists = [[], [5], [1, 1, 2], list(range(1, 29)), [3] * 20]
    rows = spark.createDataFrame(list(enumerate(lists)), "i int, n array<long>")
    got = rows.select("i", *[quantile_with_zeros(F.col("n"), 28, q).alias(str(q)) for q in (0.0, 0.25, 0.75, 1.0)]).collect()
    for i, *found in got:
        assert np.allclose(found, np.quantile([0] * (28 - len(lists[i])) + lists[i], (0, 0.25, 0.75, 1)))


def test_backlog_balances_every_day(spark, mid_dir):
    rows = trends.open_requests_by_day(spark, mid_dir).toPandas().sort_values(["agency", "day"])
    days = rows["day"].nunique()
    for _, own in rows.groupby("agency"):
        assert len(own) == days == (own["day"].max() - own["day"].min()).days + 1
        assert (own["still_open"] == (own["opened"] - own["closed"]).cumsum()).all() and (own["still_open"] >= 0).all()


def test_later_days_change_no_earlier_surge(spark, mid_dir):
    requests = tables.read_requests(spark, mid_dir)
    cut = F.lit(datetime.date(2014, 6, 30))
    day = trends.created_day()
    before = trends.surges(requests.where(day <= cut))
    assert bag(before.collect()) == bag(trends.surges(requests).where(F.col("day") <= cut).collect()) != {}


def test_surge_needs_four_weeks(spark):
    start = datetime.date(2015, 1, 1)
    rows = [{"complaint_type": "a", "created_date": created(start + datetime.timedelta(i))} for i in (0, 27, 28, 28, 40)]
    got = trends.surges(request_rows(spark, rows)).collect()
    assert [(r["complaint_type"], r["day"].isoformat(), r["n"]) for r in got] == [("A", "2015-01-29", 2), ("A", "2015-02-10", 1)]


def test_forecast_beats_last_year_and_sees_no_later_request(spark, data_root):
    data = f"{data_root}/sf0.1"
    got = forecast.heating_request_forecast(spark, data).toPandas().sort_values("day")
    wanted = strip_upper("complaint_type").isin("HEATING", "HEAT/HOT WATER")
    counts = forecast.daily_counts(tables.read_requests(spark, data), wanted).toPandas().sort_values("day")["n"].to_numpy()
    actual, last_year = counts[-365:], counts[-730:-365]

    def error(values):
        return np.sqrt(np.mean((values - actual) ** 2))

    assert len(got) == 365 and got["forecast"].between(0, 1e9).all()
    assert error(got["forecast"].to_numpy()) < 0.8 * error(last_year)
    # Dropping all held-out heating requests leaves the forecast as it is.
    cut = F.lit(got["day"].min())
    requests = tables.read_requests(spark, data).where(~F.coalesce((trends.created_day() >= cut) & (trends.created_day() < F.date_add(
        cut, 364)) & wanted, F.lit(False)))
    blind = forecast.forecast_last_year(requests, tables.read_weather_raw(spark, data), wanted).toPandas().sort_values("day")
    assert np.allclose(blind["forecast"], got["forecast"])


def test_forecast_without_earlier_years(spark, odd_dir):
    weather = tables.read_weather_raw(spark, odd_dir)
    start = datetime.date(2015, 1, 1)
    for rows in ([], [{"created_date": created(start)}],
                 [{"complaint_type": "Heating", "created_date": created(start + datetime.timedelta(i))} for i in (0, 3, 400)]):
        got = forecast.forecast_last_year(request_rows(spark, rows), weather, F.col("complaint_type") == "Heating").collect()
        assert len(got) == (len(rows) and min(365, 401 if len(rows) > 1 else 1)) and all(r["forecast"] >= 0 for r in got)


def test_clean_and_quarantined_rows_are_all_distinct_rows(spark, odd_dir, tmp_path):
    requests = tables.read_requests(spark, odd_dir)
    cleaning.write_clean_table(spark, requests, tables.read_zip_codes_raw(spark, odd_dir), f"{tmp_path}/clean", f"{tmp_path}/rest")
    clean, rest = spark.read.parquet(f"{tmp_path}/clean"), spark.read.parquet(f"{tmp_path}/rest")
    every = requests.na.fill("").distinct()
    assert clean.count() + rest.count() == every.count()
    assert rest.select(*REQUEST_COLUMNS).exceptAll(every).isEmpty() and rest.where("reason IS NULL").isEmpty()
    assert bag(clean.collect()) == bag(cleaning.clean_request_table(spark, odd_dir).collect())
    assert clean.select("unique_key").distinct().count() == clean.count()


def test_rows_are_told_apart_by_fields_that_are_not_kept(spark):
    time = "01/02/2016 01:00:00 PM"
    rows = [{"unique_key": key, "created_date": time, "descriptor": text} for key, text in [
        ("1", ""), ("1", None), (" 1", ""), ("2", "a"), ("2", "b"), ("3", "a"), ("3", "a"), (None, "a"), ("", "b"), ("", "b"),
        ("4", None), ("4", "")]]
    got = cleaning.judged_rows(request_rows(spark, rows), cleaning.TYPED_COLUMNS)
    assert got.columns == [*cleaning.TYPED_COLUMNS, "reason"]
    assert bag(got.select("unique_key", "reason").collect()) == bag([
        ("1", cleaning.SHARED_KEY), (" 1", cleaning.SHARED_KEY), ("2", cleaning.SHARED_KEY), ("2", cleaning.SHARED_KEY),
        ("3", None), ("4", None), ("", cleaning.NO_KEY), ("", cleaning.NO_KEY)])
    assert bag(got.collect()) == bag(cleaning.judged_rows(request_rows(spark, rows)).select(*got.columns).collect())
