"""How request numbers develop: backlogs, surges, correlations of all types, and a heating forecast.

All studies first count requests per day and group, so what follows works on
days, not on requests: a type or agency with most of the rows is one row a day
like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlens.functions.dates import read_compact_date, seconds_to_date
from urbanlens.functions.text import strip, strip_upper
from urbanlens.functions.time_buckets import closed_seconds, request_day, valid_seconds
from urbanlens.functions.types import read_number
from urbanlens.operators.aggregate import count_by
from urbanlens.operators.stats import quantile_with_zeros
from urbanlens.plans.studies import daily_collisions
from urbanlens.sources import tables

# Days before a surge that it is compared with.
SURGE_DAYS = 28
# Numbers that stand for a missing temperature.
NO_TEMPERATURE = (-9999.0, 9999.9)


def created_day() -> Column:
    """The day of a valid creation time, else null."""
    return seconds_to_date(valid_seconds("created_date"))


def span_of(rows: DataFrame, day: str = "day") -> Column:
    """Struct of the first and last day of ``rows``, usable in any expression."""
    return rows.select(F.struct(F.min(day).alias("first"), F.max(day).alias("last"))).scalar()


# ------------------------------------------------------------- backlog ---

def backlog(requests: DataFrame) -> DataFrame:
    """Per (day, agency): requests opened, closed and still open at the end of the day.

    Every agency has a row for every day from the first to the last creation.
    A request closed before its creation counts as closed on the day of its
    creation.
    """
    rows = requests.select(strip("agency").alias("agency"), created_day().alias("day"),
                           seconds_to_date(closed_seconds("closed_date")).alias("_closed")).where(F.col("day").isNotNull())
    span = span_of(rows)
    first, last = span["first"], span["last"]

    def event(day: Column, opened: int, closed: int) -> Column:
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))

    # An empty event on the first day lets every agency's days start there.
    events = rows.select("agency", F.inline(F.array(
        event(first, 0, 0), event(F.col("day"), 1, 0), event(F.greatest("_closed", F.when(F.col("_closed").isNotNull(), F.col("day"))), 0, 1))))
    daily = events.where(F.col("day") <= last).groupBy("agency", "day").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    by_day = Window.partitionBy("agency").orderBy("day")
    balance = daily.select("*", F.sum(F.col("opened") - F.col("closed")).over(by_day).alias("still_open"),
                           F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last).alias("_until"))
    # Days without events follow the last one before them.
    every_day = balance.withColumn("_event", F.col("day")).withColumn("day", F.explode(F.sequence("_event", "_until")))

    def on_event(count: str) -> Column:
        return F.when(F.col("day") == F.col("_event"), F.col(count)).otherwise(0).cast("bigint").alias(count)

    return every_day.select("day", "agency", on_event("opened"), on_event("closed"), "still_open")


# -------------------------------------------------------------- surges ---

def surges(requests: DataFrame, days: int = SURGE_DAYS, k: float = 1.5) -> DataFrame:
    """Days on which a type had more requests than the upper fence of the ``days`` before: complaint_type, day, n, upper_fence.

    Days without requests count as zero.  They are not written out: a day
    without requests is no surge, and the fence adds the zeros by number.
    """
    rows = requests.select(strip_upper("complaint_type").alias("complaint_type"), created_day().alias("day"))
    counts = count_by(rows.where(F.col("day").isNotNull()), ["complaint_type", "day"])
    first = span_of(counts)["first"]
    before = Window.partitionBy("complaint_type").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    earlier = F.sort_array(F.collect_list("n").over(before))
    compared = counts.withColumn("_earlier", earlier).where(F.date_sub("day", days) >= first)
    low, high = (quantile_with_zeros(F.col("_earlier"), days, q) for q in (0.25, 0.75))
    fenced = compared.select("complaint_type", "day", "n", (high + k * (high - low)).alias("upper_fence"))
    return fenced.where(F.col("n") > F.col("upper_fence"))


# -------------------------------------------------------- correlations ---

def daily_temperature(weather: DataFrame) -> DataFrame:
    """(day, temperature): the mean over stations; placeholders are left out and repeated readings counted once."""
    readings = weather.select("station", read_compact_date(strip("reading_date")).alias("day"),
                              read_number(strip("mean_temp")).alias("temperature")).distinct()
    usable = F.col("day").isNotNull() & F.col("temperature").isNotNull() & ~F.col("temperature").isin(*NO_TEMPERATURE)
    return readings.where(usable).groupBy("day").agg(F.avg("temperature").alias("temperature"))


def type_correlations(requests: DataFrame, measures: dict[str, DataFrame]) -> DataFrame:
    """Per complaint type and measure: days compared, and the correlation of the type's daily count with the measure.

    ``measures`` gives a table of day and value for each name.  A type counts
    zero on days without its requests; such days enter the sums by their
    number, without a row each.
    """
    rows = requests.select(strip_upper("complaint_type").alias("complaint_type"), request_day("created_date").alias("day"))
    counts = count_by(rows.where(F.col("day").isNotNull()), ["complaint_type", "day"])
    any_request = counts.select("day").distinct()
    values = None
    for name, table in measures.items():
        named = table.toDF("day", "value").select("day", F.lit(name).alias("measure"), F.col("value").cast("double").alias("value"))
        values = named if values is None else values.unionByName(named)
    values = values.join(any_request, "day", "left_semi")
    totals = values.groupBy("measure").agg(
        F.count(F.lit(1)).alias("days"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"),
        (F.min("value") < F.max("value")).alias("varies"))

    # Every type meets every measure, also where they share no day.
    pairs = counts.select("complaint_type").distinct().select(
        "complaint_type", F.explode(F.array(*[F.lit(name) for name in measures])).alias("measure"))
    centred = values.join(totals.select("measure", "mean"), "measure").select(
        "day", "measure", (F.col("value") - F.col("mean")).alias("off"))
    sums = counts.join(centred, "day").groupBy("complaint_type", "measure").agg(
        F.count(F.lit(1)).alias("present"), F.sum("n").alias("total"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * F.col("off")).alias("product"), F.min("n").alias("least"), F.max("n").alias("most"))
    joined = pairs.join(sums, ["complaint_type", "measure"], "left").join(totals, "measure", "left")
    days = F.coalesce("days", F.lit(0))
    n_varies = (F.col("present") < F.col("days")) | (F.col("least") < F.col("most"))
    n_variance = F.col("squares") / F.col("days") - F.pow(F.col("total") / F.col("days"), 2)
    correlation = F.col("product") / F.col("days") / F.sqrt(n_variance * F.col("variance"))
    return joined.select("complaint_type", "measure", days.alias("days"),
                         F.when(n_varies & F.col("varies"), correlation).alias("correlation"))


# ---------------------------------------------------------------- jobs ---

def open_requests_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog per agency: requests opened, closed and still open at the end of every day."""
    return backlog(tables.read_requests(spark, data_dir))


def complaint_surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a complaint type was reported unusually often compared with the four weeks before."""
    return surges(tables.read_requests(spark, data_dir))


def complaint_type_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each complaint type's daily count correlates with temperature and with collisions."""
    return type_correlations(tables.read_requests(spark, data_dir), {
        "temperature": daily_temperature(tables.read_weather_raw(spark, data_dir)),
        "collisions": daily_collisions(tables.read_collisions_raw(spark, data_dir))})
