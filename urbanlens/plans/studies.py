"""Correlation studies: request counts against weather, collisions and rents.

Every study follows one template:

1. a *series* of request counts per key (day, (day, ZIP) or (year,
   borough)), counting only the rows a predicate accepts while keeping every
   key that has any request, with 0 where none matches;
2. a side series per key (temperature readings, collision counts, rents);
3. an inner join of the two on the key;
4. for most studies, an outlier status per joined row against the Tukey
   fences of the request series before the join;
5. a report: the five-number summary of the series before the join and
   Pearson's r of the joined rows.

Both sides are aggregated before the join, so the join moves one row per key
and never a raw request.  The fences are a scalar subquery, not a collect.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.text import strip, strip_upper
from urbanlens.functions.time_buckets import request_day
from urbanlens.functions.types import read_number
from urbanlens.operators.aggregate import count_by, count_matching, order_by_key
from urbanlens.operators.reshape import share_of_total
from urbanlens.operators.stats import flag_outliers, linear_fit, series_report
from urbanlens.operators.zips import mark_known_zip, zip_part, zip_validity
from urbanlens.sources import tables
from urbanlens.sources.side_tables import parse_collisions, parse_weather

# Complaint types of the studies, compared after stripping and upper-casing.
HEATING_TYPES = ("HEATING", "HEAT/HOT WATER")
RESIDENTIAL_NOISE = "NOISE - RESIDENTIAL"
STREET_NOISE = "NOISE - STREET/SIDEWALK"
VEHICLE_NOISE = "NOISE - VEHICLE"
HOMELESS = "HOMELESS"
HOMELESS_ASSISTANCE = "HOMELESS PERSON ASSISTANCE"
HOMELESS_ENCAMPMENT = "HOMELESS ENCAMPMENT"
UNSPECIFIED_BOROUGH = "UNSPECIFIED"
STUDY_BOROUGH = "BROOKLYN"


def _type() -> Column:
    return strip_upper("complaint_type")


# -------------------------------------------------------------- series ---

def daily_series(requests: DataFrame, predicate: Column, borough: str | None = None) -> DataFrame:
    """(day, n): per readable request day, the rows ``predicate`` accepts."""
    rows = requests
    if borough is not None:
        rows = rows.where(strip_upper("borough") == F.lit(borough))
    keyed = (rows.select(request_day("created_date").alias("day"), predicate.alias("_hit"))
             .where(F.col("day").isNotNull()))
    return count_matching(keyed, ["day"], {"n": F.col("_hit")})


def daily_collisions(collisions: DataFrame, borough: str | None = None) -> DataFrame:
    """(day, collisions): collisions per readable crash day."""
    parsed = parse_collisions(collisions)
    if borough is not None:
        parsed = parsed.where(F.col("borough") == F.lit(borough))
    return count_by(parsed.where(F.col("day").isNotNull()), ["day"], "collisions")


def zip_validity_lookup(values: DataFrame, col: str, zip_codes: DataFrame) -> DataFrame:
    """Add ``zip_valid`` (true / false / null for missing) for a stripped ZIP column.

    A digit string is valid when it is a known ZIP.  Other text is missing
    when blank or ``Unspecified``, and valid when ZIP-shaped with its part
    before the first hyphen known.
    """
    v = F.col(col)
    marked = mark_known_zip(values, zip_part(v), zip_codes)
    return marked.withColumn("zip_valid", zip_validity(v, F.col("zip_found"))).drop("zip_found")


# --------------------------------------------------------- daily study ---

@dataclass(frozen=True)
class DailyCollisionStudy:
    """A daily noise-type study against collisions, optionally in one borough."""
    complaint_type: str
    borough: str | None = None

    def series(self, requests: DataFrame) -> DataFrame:
        return daily_series(requests, _type() == F.lit(self.complaint_type), self.borough)

    def rows(self, requests: DataFrame, collisions: DataFrame) -> DataFrame:
        series = self.series(requests)
        joined = series.join(daily_collisions(collisions, self.borough), "day", "inner")
        flagged = flag_outliers(joined, "n", series)
        return order_by_key(flagged.select("day", "n", "collisions", "status"), ["day"])

    def report(self, requests: DataFrame, collisions: DataFrame) -> DataFrame:
        series = self.series(requests)
        joined = series.join(daily_collisions(collisions, self.borough), "day", "inner")
        return series_report(series, "n", [("correlation_score_num_complaints_crash", joined, "n", "collisions")])


RESIDENTIAL = DailyCollisionStudy(RESIDENTIAL_NOISE)
STREET = DailyCollisionStudy(STREET_NOISE)
VEHICLE = DailyCollisionStudy(VEHICLE_NOISE)
BOROUGH_RESIDENTIAL = DailyCollisionStudy(RESIDENTIAL_NOISE, STUDY_BOROUGH)
BOROUGH_STREET = DailyCollisionStudy(STREET_NOISE, STUDY_BOROUGH)
BOROUGH_VEHICLE = DailyCollisionStudy(VEHICLE_NOISE, STUDY_BOROUGH)


# ------------------------------------------------------------- heating ---

def heating_series(requests: DataFrame) -> DataFrame:
    return daily_series(requests, _type().isin(*HEATING_TYPES))


def heating_joined(requests: DataFrame, weather: DataFrame) -> DataFrame:
    """Heating series joined to every readable weather row of the day."""
    return heating_series(requests).join(parse_weather(weather), "day", "inner")


def heating_rows(requests: DataFrame, weather: DataFrame) -> DataFrame:
    flagged = flag_outliers(heating_joined(requests, weather), "n", heating_series(requests))
    return order_by_key(flagged.select("day", "n", "temperature", "status"), ["day"])


def heating_report(requests: DataFrame, weather: DataFrame) -> DataFrame:
    return series_report(heating_series(requests), "n",
                         [("correlation_score_num_complaints_temp", heating_joined(requests, weather),
                           "n", "temperature")])


# ------------------------------------------------------ vehicle by ZIP ---

def vehicle_zip_series(requests: DataFrame, zips: DataFrame) -> DataFrame:
    """(day, zip, n): vehicle noise requests with a valid ZIP per (day, ZIP)."""
    keyed = (requests
             .select(request_day("created_date").alias("day"),
                     strip_upper("incident_zip").alias("zip"),
                     _type().contains(VEHICLE_NOISE).alias("_hit"))
             .where(F.col("day").isNotNull()))
    per_key = count_matching(keyed, ["day", "zip"], {"n": F.col("_hit")})
    checked = zip_validity_lookup(per_key, "zip", zips)
    return checked.select("day", "zip",
                          F.when(F.col("zip_valid"), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("n"))


def zip_collisions(collisions: DataFrame, zips: DataFrame) -> DataFrame:
    """(day, zip, collisions) over collisions with a readable day and valid ZIP."""
    parsed = parse_collisions(collisions).where(F.col("day").isNotNull())
    checked = zip_validity_lookup(parsed.select("day", "zip"), "zip", zips)
    return count_by(checked.where(F.col("zip_valid")), ["day", "zip"], "collisions")


def vehicle_zip_joined(requests: DataFrame, collisions: DataFrame, zips: DataFrame) -> DataFrame:
    series = vehicle_zip_series(requests, zips)
    joined = series.join(zip_collisions(collisions, zips), ["day", "zip"], "inner")
    return flag_outliers(joined, "n", series)


def vehicle_zip_rows(requests: DataFrame, collisions: DataFrame, zips: DataFrame) -> DataFrame:
    rows = vehicle_zip_joined(requests, collisions, zips).select("day", "zip", "n", "collisions", "status")
    return order_by_key(rows, ["day", "zip"])


def vehicle_zip_report(requests: DataFrame, collisions: DataFrame, zips: DataFrame) -> DataFrame:
    joined = vehicle_zip_joined(requests, collisions, zips)
    fringe = joined.where(F.col("status") == "unexpected")
    return series_report(vehicle_zip_series(requests, zips), "n", [
        ("correlation_score_num_noise_collisions", joined, "n", "collisions"),
        ("correlation_score_fringe_num_noise_collisions", fringe, "n", "collisions"),
    ])


# ------------------------------------------------------------ homeless ---

def homeless_series(requests: DataFrame, type_predicate: Column) -> DataFrame:
    """(year, borough, n) for every (year text, borough) present in requests."""
    borough = strip_upper("borough")
    keyed = requests.select(
        strip(F.substring(F.coalesce(F.col("created_date"), F.lit("")), 7, 4)).alias("year"),
        borough.alias("borough"),
        (type_predicate & (borough != F.lit(UNSPECIFIED_BOROUGH))).alias("_hit"),
    )
    return count_matching(keyed, ["year", "borough"], {"n": F.col("_hit")})


def rent_side(rent: DataFrame) -> DataFrame:
    """(year text, borough, measure) per rent row whose measure reads."""
    return (rent.select(strip("year").alias("year"), strip_upper("borough").alias("borough"),
                        read_number(strip("median_rent")).alias("measure"))
            .where(F.col("measure").isNotNull()))


@dataclass(frozen=True)
class IncomeStudy:
    """Homeless-related requests per (year, borough) against the rent measure."""
    exact_type: str | None = None

    def predicate(self) -> Column:
        if self.exact_type is None:
            return _type().contains(HOMELESS)
        return _type() == F.lit(self.exact_type)

    def series(self, requests: DataFrame) -> DataFrame:
        return homeless_series(requests, self.predicate())

    def joined(self, requests: DataFrame, rent: DataFrame) -> DataFrame:
        return self.series(requests).join(rent_side(rent), ["year", "borough"], "inner")

    def rows(self, requests: DataFrame, rent: DataFrame) -> DataFrame:
        return order_by_key(self.joined(requests, rent).select("year", "borough", "n", "measure"),
                            ["year", "borough"])

    def report(self, requests: DataFrame, rent: DataFrame) -> DataFrame:
        return series_report(self.series(requests), "n", [
            ("correlation_score_num_homeless_income", self.joined(requests, rent), "n", "measure")])


HOMELESS_ALL = IncomeStudy()
HOMELESS_ASSIST = IncomeStudy(HOMELESS_ASSISTANCE)
HOMELESS_CAMP = IncomeStudy(HOMELESS_ENCAMPMENT)


# ------------------------------------------------------------- borough ---

def noise_collisions_by_borough(requests: DataFrame, collisions: DataFrame) -> DataFrame:
    """Per borough: the three noise type counts beside the collision count."""
    keyed = requests.select(strip_upper("borough").alias("borough"), _type().alias("_t"))
    noise = count_matching(keyed, ["borough"], {
        "residential": F.col("_t") == RESIDENTIAL_NOISE,
        "street": F.col("_t") == STREET_NOISE,
        "vehicle": F.col("_t") == VEHICLE_NOISE,
    })
    crashes = count_by(collisions.select(strip_upper("borough").alias("borough")), ["borough"], "collisions")
    return order_by_key(noise.join(crashes, "borough", "inner")
                        .select("borough", "residential", "street", "vehicle", "collisions"), ["borough"])


def noise_collision_shares(requests: DataFrame, collisions: DataFrame) -> DataFrame:
    counts = noise_collisions_by_borough(requests, collisions)
    cols = ["residential", "street", "vehicle", "collisions"]
    shares = share_of_total(counts, cols)
    return shares.select("borough", F.col("residential_share"), F.col("street_share"),
                         F.col("vehicle_share"), F.col("collisions_share").alias("collision_share"))


# ---------------------------------------------------------------- jobs ---

def _req(spark, d):
    return tables.read_requests(spark, d)


def _col(spark, d):
    return tables.read_collisions_raw(spark, d)


def heating_vs_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return heating_rows(_req(spark, data_dir), tables.read_weather_raw(spark, data_dir))


def heating_vs_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return heating_report(_req(spark, data_dir), tables.read_weather_raw(spark, data_dir))


def heating_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_fit(heating_joined(_req(spark, data_dir), tables.read_weather_raw(spark, data_dir)),
                      "temperature", "n")


def vehicle_noise_vs_collisions_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_zip_rows(_req(spark, data_dir), _col(spark, data_dir),
                            tables.read_zip_codes_raw(spark, data_dir))


def vehicle_noise_vs_collisions_by_zip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_zip_report(_req(spark, data_dir), _col(spark, data_dir),
                              tables.read_zip_codes_raw(spark, data_dir))


def vehicle_noise_collision_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = vehicle_zip_joined(_req(spark, data_dir), _col(spark, data_dir),
                                tables.read_zip_codes_raw(spark, data_dir))
    return linear_fit(joined, "collisions", "n")


def homeless_vs_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return HOMELESS_ALL.rows(_req(spark, data_dir), tables.read_rent_raw(spark, data_dir))


def homeless_vs_income_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return HOMELESS_ALL.report(_req(spark, data_dir), tables.read_rent_raw(spark, data_dir))


def homeless_assistance_vs_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return HOMELESS_ASSIST.rows(_req(spark, data_dir), tables.read_rent_raw(spark, data_dir))


def homeless_assistance_vs_income_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return HOMELESS_ASSIST.report(_req(spark, data_dir), tables.read_rent_raw(spark, data_dir))


def homeless_encampment_vs_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return HOMELESS_CAMP.rows(_req(spark, data_dir), tables.read_rent_raw(spark, data_dir))


def homeless_encampment_vs_income_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return HOMELESS_CAMP.report(_req(spark, data_dir), tables.read_rent_raw(spark, data_dir))


def homeless_rent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = HOMELESS_ALL.joined(_req(spark, data_dir), tables.read_rent_raw(spark, data_dir))
    return linear_fit(joined, "measure", "n")


def residential_noise_vs_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RESIDENTIAL.rows(_req(spark, data_dir), _col(spark, data_dir))


def residential_noise_vs_collisions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RESIDENTIAL.report(_req(spark, data_dir), _col(spark, data_dir))


def residential_noise_collision_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _req(spark, data_dir)
    joined = RESIDENTIAL.series(requests).join(daily_collisions(_col(spark, data_dir)), "day", "inner")
    return linear_fit(joined, "collisions", "n")


def street_noise_vs_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return STREET.rows(_req(spark, data_dir), _col(spark, data_dir))


def street_noise_vs_collisions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return STREET.report(_req(spark, data_dir), _col(spark, data_dir))


def vehicle_noise_vs_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return VEHICLE.rows(_req(spark, data_dir), _col(spark, data_dir))


def vehicle_noise_vs_collisions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return VEHICLE.report(_req(spark, data_dir), _col(spark, data_dir))


def borough_residential_noise_vs_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return BOROUGH_RESIDENTIAL.rows(_req(spark, data_dir), _col(spark, data_dir))


def borough_residential_noise_vs_collisions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return BOROUGH_RESIDENTIAL.report(_req(spark, data_dir), _col(spark, data_dir))


def borough_street_noise_vs_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return BOROUGH_STREET.rows(_req(spark, data_dir), _col(spark, data_dir))


def borough_street_noise_vs_collisions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return BOROUGH_STREET.report(_req(spark, data_dir), _col(spark, data_dir))


def borough_vehicle_noise_vs_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return BOROUGH_VEHICLE.rows(_req(spark, data_dir), _col(spark, data_dir))


def borough_vehicle_noise_vs_collisions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return BOROUGH_VEHICLE.report(_req(spark, data_dir), _col(spark, data_dir))


def noise_and_collisions_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return noise_collisions_by_borough(_req(spark, data_dir), _col(spark, data_dir))


def noise_collision_shares_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return noise_collision_shares(_req(spark, data_dir), _col(spark, data_dir))
