"""Distributions of requests by category, place, time and days to close.

Each analysis has a DataFrame function over the request table (easy to test
on rows a test builds) and a job of ``(spark, data_dir)`` that reads the
stored table.  Every job is one scan: Spark prunes the scan to the few
columns a distribution reads, and the grouping aggregates partially before
its single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.text import blank_if_null, strip
from urbanlens.functions import time_buckets as TB
from urbanlens.operators.aggregate import count_by, mean_by, order_by_key, order_by_measure, top_k
from urbanlens.operators.reshape import dense_counts, pivot_counts, share_of_total
from urbanlens.schema import REQUEST_COLUMNS
from urbanlens.sources.tables import read_requests


# ---------------------------------------------------------------- counts ---

def _stripped_counts(requests: DataFrame, cols: list[str]) -> DataFrame:
    keyed = requests.select(*[strip(c).alias(c) for c in cols])
    return order_by_measure(count_by(keyed, cols), "n", cols)


def _raw(col: str):
    return blank_if_null(col).alias(col)


def count_by_type(requests: DataFrame) -> DataFrame:
    """Requests per stripped complaint type (case kept, blank a group)."""
    return _stripped_counts(requests, ["complaint_type"])


def count_by_status(requests: DataFrame) -> DataFrame:
    return _stripped_counts(requests, ["status"])


def count_by_location_type(requests: DataFrame) -> DataFrame:
    return _stripped_counts(requests, ["location_type"])


def count_by_borough(requests: DataFrame) -> DataFrame:
    return _stripped_counts(requests, ["borough"])


def count_by_type_location(requests: DataFrame) -> DataFrame:
    return _stripped_counts(requests, ["complaint_type", "location_type"])


def count_by_type_city(requests: DataFrame) -> DataFrame:
    """Requests per raw complaint type and raw city, as stored."""
    keyed = requests.select(_raw("complaint_type"), _raw("city"))
    return order_by_measure(count_by(keyed, ["complaint_type", "city"]), "n", ["complaint_type", "city"])


def count_by_year(requests: DataFrame) -> DataFrame:
    """Requests per year text (characters 7-10 of a 22-character created time)."""
    keyed = requests.select(TB.year_text("created_date").alias("year"))
    return order_by_measure(count_by(keyed, ["year"]), "n", ["year"])


def count_by_year_type(requests: DataFrame) -> DataFrame:
    keyed = requests.select(TB.year_text("created_date").alias("year"), _raw("complaint_type"))
    return order_by_measure(count_by(keyed, ["year", "complaint_type"]), "n", ["year", "complaint_type"])


def count_by_hour(requests: DataFrame) -> DataFrame:
    """Requests per hour label such as ``12AM``, taken from the text."""
    keyed = requests.select(TB.hour_label("created_date").alias("hour"))
    return order_by_measure(count_by(keyed, ["hour"]), "n", ["hour"])


def count_by_hour_type(requests: DataFrame) -> DataFrame:
    keyed = requests.select(TB.hour_label("created_date").alias("hour"), _raw("complaint_type"))
    return order_by_measure(count_by(keyed, ["hour", "complaint_type"]), "n", ["hour", "complaint_type"])


def count_by_weekday(requests: DataFrame) -> DataFrame:
    """Requests per weekday name of the parsed created time (null if unreadable)."""
    secs = TB.created_seconds("created_date")
    keyed = requests.select(TB.weekday_name(secs).alias("weekday"))
    return order_by_measure(count_by(keyed, ["weekday"]), "n", ["weekday"])


def count_by_weekday_type(requests: DataFrame) -> DataFrame:
    secs = TB.created_seconds("created_date")
    keyed = requests.select(TB.weekday_name(secs).alias("weekday"), _raw("complaint_type"))
    return order_by_measure(count_by(keyed, ["weekday", "complaint_type"]), "n", ["weekday", "complaint_type"])


def _weekday_hour_keys(requests: DataFrame) -> DataFrame:
    secs = TB.created_seconds("created_date")
    return requests.select(
        TB.weekday_index(secs).alias("weekday_index"),
        TB.weekday_short(secs).alias("weekday"),
        F.lpad(TB.seconds_to_hour(secs).cast("string"), 2, "0").alias("hour"),
    )


def count_by_weekday_hour(requests: DataFrame) -> DataFrame:
    """Requests per (weekday index, two-letter name, 24-hour hour), calendar order."""
    counts = count_by(_weekday_hour_keys(requests), ["weekday_index", "weekday", "hour"])
    return order_by_key(counts, ["weekday_index", "hour"])


# ------------------------------------------------------- days to close ---

def closing_days_histogram_of(requests: DataFrame) -> DataFrame:
    """Requests per whole number of days to close (unclosed count as 0)."""
    keyed = requests.select(TB.closing_days("created_date", "closed_date").alias("days"))
    return order_by_measure(count_by(keyed, ["days"]), "n", ["days"])


def mean_closing_days(requests: DataFrame, key: str, missing: int | None = 0) -> DataFrame:
    """Mean days to close per stripped ``key``.

    Unclosed or out-of-range requests count as ``missing`` days: 0 by
    default, or left out of the mean with None.
    """
    keyed = requests.select(strip(key).alias(key),
                            TB.closing_days("created_date", "closed_date", missing=missing).alias("days"))
    return order_by_measure(mean_by(keyed, [key], "days"), "mean_days", [key])


def closing_days_per_request(requests: DataFrame) -> DataFrame:
    return requests.select(F.col("unique_key"),
                           TB.closing_days("created_date", "closed_date").alias("days"))


def closing_days_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to close per agency.

    ``percentile_approx`` keeps a bounded sketch per group, so a huge agency
    costs no more memory than a small one; the rank error is about
    ``rows / accuracy``.
    """
    keyed = requests.select(strip("agency").alias("agency"),
                            TB.closing_days("created_date", "closed_date").alias("days"))
    q = F.percentile_approx(F.col("days"), F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (keyed.groupBy("agency")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("agency", "rows",
                    F.col("q").getItem(0).cast("bigint").alias("p50"),
                    F.col("q").getItem(1).cast("bigint").alias("p90")))


# ---------------------------------------------------------- hot spots ---

def zip_hotspots(requests: DataFrame, k: int = 500, excluded: str = "HEAT") -> DataFrame:
    """The k busiest (day text, raw ZIP, raw type) groups.

    Requests without a ZIP and types containing ``excluded`` (case-sensitive)
    are left out.  Ties are broken by day, ZIP and type ascending.
    """
    zip_raw = blank_if_null("incident_zip")
    type_raw = blank_if_null("complaint_type")
    keyed = (requests
             .where((zip_raw != "") & ~type_raw.contains(excluded))
             .select(TB.day_text("created_date").alias("day"),
                     zip_raw.alias("zip"), type_raw.alias("complaint_type")))
    return top_k(count_by(keyed, ["day", "zip", "complaint_type"]), "n",
                 ["day", "zip", "complaint_type"], k)


def value_counts(requests: DataFrame, column: str) -> DataFrame:
    """Rows per stripped value of one request column, rarest first."""
    if column not in REQUEST_COLUMNS:
        raise ValueError(f"unknown request column: {column}")
    keyed = requests.select(strip(column).alias("value"))
    counts = count_by(keyed, ["value"]).select(F.lit(column).alias("column_name"), "value", "n")
    return order_by_measure(counts, "n", ["value"], ascending=True)


def value_counts_by_name(requests: DataFrame, *columns: str) -> DataFrame:
    """Rows per stripped value of each named request column, or of all of them; rarest first per column."""
    unknown = set(columns) - set(REQUEST_COLUMNS)
    if unknown:
        raise ValueError(f"unknown request columns: {', '.join(sorted(unknown))}")
    names = list(dict.fromkeys(columns)) or list(REQUEST_COLUMNS)
    cells = requests.select(*[strip(c).alias(c) for c in names]).unpivot([], names, "column_name", "value")
    return count_by(cells, ["column_name", "value"]).orderBy("column_name", "n", "value")


def distinct_counts_approx(requests: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct stripped values of every column, in one pass.

    The table goes to long form (column name, value) without a shuffle and
    each column keeps a DataSketches HLL sketch; only per-partition sketches
    cross the network.  The sketch counts small sets exactly (list and set
    modes) and has about 0.8% relative error at ``lg_config_k`` 14 beyond
    them.  It skips empty strings, so a column holding a blank adds one.
    """
    long_form = requests.select(*[strip(c).alias(c) for c in REQUEST_COLUMNS]).unpivot(
        [], list(REQUEST_COLUMNS), "column_name", "value")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_config_k))
    has_blank = F.max((F.col("value") == "").cast("int"))
    return long_form.groupBy("column_name").agg((estimate + has_blank).cast("double").alias("distinct_values"))


# ------------------------------------------------------- per-request ---

def time_buckets(requests: DataFrame) -> DataFrame:
    """Per request, every time bucket the distributions use."""
    cols = TB.time_bucket_columns("created_date")
    return requests.select(F.col("unique_key"), *[c.alias(name) for name, c in cols.items()])


# ------------------------------------------------------------ shares ---

def percent_by(requests: DataFrame, key: str) -> DataFrame:
    counts = count_by(requests.select(strip(key).alias(key)), [key])
    shares = share_of_total(counts, ["n"], scale=100.0)
    return order_by_measure(shares.withColumnRenamed("n_share", "percent"), "n", [key])


# ---------------------------------------------------------- chart data ---

def weekday_hour_matrix_of(requests: DataFrame) -> DataFrame:
    """Weekday (rows) by 24-hour hour (columns h00-h23) count matrix."""
    secs = TB.created_seconds("created_date")
    keyed = (requests
             .select(TB.weekday_index(secs).alias("weekday_index"),
                     TB.seconds_to_hour(secs).alias("hour"))
             .where(F.col("weekday_index").isNotNull()))
    matrix = pivot_counts(keyed, "weekday_index", "hour", list(range(24)),
                          name_of=lambda h: f"h{h:02d}")
    return order_by_key(matrix, ["weekday_index"])


def hourly_series(requests: DataFrame) -> DataFrame:
    """Per raw complaint type, counts on the full 0-23 hour axis, zero-filled."""
    keyed = (requests
             .select(_raw("complaint_type"), TB.hour_from_label(TB.hour_label("created_date")).alias("hour"))
             .where(F.col("hour").isNotNull()))
    return dense_counts(keyed, "complaint_type", F.col("hour"), range(24), "hour")


def yearly_series(requests: DataFrame, first_year: int = TB.FIRST_YEAR,
                  last_year: int = TB.LAST_YEAR) -> DataFrame:
    """Per raw complaint type, counts on the full year axis, zero-filled."""
    years = [str(y) for y in range(first_year, last_year + 1)]
    keyed = (requests
             .select(_raw("complaint_type"), TB.year_text("created_date").alias("year"))
             .where(F.col("year").isin(years)))
    return dense_counts(keyed, "complaint_type", F.col("year").cast("int"),
                        range(first_year, last_year + 1), "year")


def most_frequent_types(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent stripped complaint types with their rank."""
    top = top_k(count_by(requests.select(strip("complaint_type").alias("complaint_type")),
                         ["complaint_type"]), "n", ["complaint_type"], k)
    # The window runs over at most k rows, after the limit.
    from pyspark.sql import Window
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("complaint_type").asc()))
    return top.select(rank.cast("int").alias("rank"), "complaint_type", "n")


# ---------------------------------------------------------------- jobs ---

def requests_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_type(read_requests(spark, data_dir))


def requests_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_year(read_requests(spark, data_dir))


def requests_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_year_type(read_requests(spark, data_dir))


def requests_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_hour(read_requests(spark, data_dir))


def requests_by_hour_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_hour_type(read_requests(spark, data_dir))


def requests_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_weekday(read_requests(spark, data_dir))


def requests_by_weekday_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_weekday_type(read_requests(spark, data_dir))


def requests_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_weekday_hour(read_requests(spark, data_dir))


def requests_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_status(read_requests(spark, data_dir))


def requests_by_location_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_location_type(read_requests(spark, data_dir))


def requests_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_borough(read_requests(spark, data_dir))


def requests_by_type_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_type_location(read_requests(spark, data_dir))


def requests_by_type_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_type_city(read_requests(spark, data_dir))


def closing_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_days_histogram_of(read_requests(spark, data_dir))


def closing_days_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_closing_days(read_requests(spark, data_dir), "agency")


def closing_days_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_closing_days(read_requests(spark, data_dir), "complaint_type")


def closing_days_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_closing_days(read_requests(spark, data_dir), "city")


def closing_days_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_closing_days(read_requests(spark, data_dir), "borough")


def closing_days_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_days_quantiles(read_requests(spark, data_dir))


def daily_zip_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_hotspots(read_requests(spark, data_dir))


def column_value_counts(spark: SparkSession, data_dir: str, column: str = "complaint_type") -> DataFrame:
    return value_counts(read_requests(spark, data_dir), column)


def column_value_counts_by_name(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return value_counts_by_name(read_requests(spark, data_dir), *columns)


def closing_days_by_agency_closed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days to close per agency; requests without a closing time in range are left out."""
    means = mean_closing_days(read_requests(spark, data_dir), "agency", missing=None)
    return means.where(F.col("mean_days").isNotNull())


def column_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_counts_approx(read_requests(spark, data_dir))


def request_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_buckets(read_requests(spark, data_dir))


def request_closing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_days_per_request(read_requests(spark, data_dir))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return percent_by(read_requests(spark, data_dir), "status")


def borough_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return percent_by(read_requests(spark, data_dir), "borough")


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_matrix_of(read_requests(spark, data_dir))


def hourly_series_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_series(read_requests(spark, data_dir))


def yearly_series_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_series(read_requests(spark, data_dir))


def top_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_frequent_types(read_requests(spark, data_dir))
