"""A forecast of daily heating requests from the calendar, the temperature and earlier years.

Requests are first counted per day, so the model is fitted on one row a day
however many requests there are.  Counts follow a Poisson regression: season
(month), weekday, long-term trend and the cold of the day each multiply the
expected number.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlens.functions.text import strip_upper
from urbanlens.operators.aggregate import count_matching
from urbanlens.plans.studies import HEATING_TYPES
from urbanlens.plans.trends import created_day, daily_temperature, span_of
from urbanlens.sources import tables

HELD_OUT_DAYS = 365
# Above this many degrees Fahrenheit nobody heats.
HEATING_BELOW = 65.0
# Keeps the fit stable where the earlier years lack a month or have few requests.
SHRINKAGE = 0.001


def daily_counts(requests: DataFrame, wanted: Column) -> DataFrame:
    """(day, n) for every day from the first to the last creation: requests that are ``wanted``, 0 if none."""
    rows = requests.select(created_day().alias("day"), wanted.alias("_hit")).where(F.col("day").isNotNull())
    counts = count_matching(rows, ["day"], {"n": F.col("_hit")})
    span = counts.select(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(counts, "day", "left").select("day", F.coalesce("n", F.lit(0)).alias("n"))


def with_features(series: DataFrame, temperature: DataFrame) -> tuple[DataFrame, list[str]]:
    """The series with the numbers that the model takes, and their names.

    A missing temperature is replaced by the usual one of its month.
    """
    usual = F.avg("temperature").over(Window.partitionBy(F.month("day")))
    cold = F.greatest(F.lit(HEATING_BELOW) - F.coalesce("temperature", usual, F.lit(HEATING_BELOW)), F.lit(0.0))
    features = {"cold": cold / HEATING_BELOW, "years": F.unix_date("day") / 365.25 - 45}
    features |= {f"month_{m}": (F.month("day") == m).cast("double") for m in range(2, 13)}
    features |= {f"weekday_{w}": (F.weekday("day") == w).cast("double") for w in range(1, 7)}
    rows = series.join(temperature, "day", "left").select("day", "n", *[c.alias(name) for name, c in features.items()])
    return rows, list(features)


def forecast_last_year(requests: DataFrame, weather: DataFrame, wanted: Column, held_out: int = HELD_OUT_DAYS) -> DataFrame:
    """Forecast the last ``held_out`` days of a daily series from the days before: day, n, forecast.

    The fit sees no request of the held-out days.  Without earlier requests
    the forecast is 0; it never exceeds the highest count of an earlier day.
    """
    rows, names = with_features(daily_counts(requests, wanted), daily_temperature(weather))
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("day", "n", "features")
    start = F.date_sub(span_of(rows)["last"], held_out - 1)
    earlier, later = rows.where(F.col("day") < start), rows.where(F.col("day") >= start)
    highest = earlier.agg(F.max("n")).first()[0]
    if not highest:
        return later.select("day", "n", F.lit(0.0).alias("forecast"))
    model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="n", regParam=SHRINKAGE).fit(earlier)
    expected = F.least(F.nanvl("prediction", F.lit(float(highest))), F.lit(float(highest)))
    return model.transform(later).select("day", "n", expected.alias("forecast"))


# ---------------------------------------------------------------- jobs ---

def heating_request_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily heating requests of the last year, forecast from earlier years and temperature, beside the actual counts."""
    return forecast_last_year(tables.read_requests(spark, data_dir), tables.read_weather_raw(spark, data_dir),
                              strip_upper("complaint_type").isin(*HEATING_TYPES))
