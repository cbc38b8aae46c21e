"""Studies of where requests lie: their nearest collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.dates import read_date
from urbanlens.functions.text import strip, strip_upper
from urbanlens.functions.time_buckets import request_day
from urbanlens.functions.types import DECIMAL, base_type
from urbanlens.operators.nearest_point import CellPyramid, nearest_points
from urbanlens.plans.profiles import LATITUDE_RANGE, LONGITUDE_RANGE
from urbanlens.plans.studies import VEHICLE_NOISE
from urbanlens.sources import tables

CITY_CELLS = CellPyramid(LATITUDE_RANGE, LONGITUDE_RANGE)


def degrees_within(text: str, bounds: tuple[float, float]) -> Column:
    """Decimal text as degrees, when it is one within the bounds; null otherwise."""
    number = strip(text).try_cast("double")
    return F.when((base_type(strip(text)) == DECIMAL) & number.between(*bounds), number)


def nearest_collisions(requests: DataFrame, collisions: DataFrame, complaint_type: str = VEHICLE_NOISE) -> DataFrame:
    """Per request of a type, placed in the city on a day with collisions: the nearest of them and its distance.

    Repeated requests are returned each time.  Collisions without a place in
    the city are left out.
    """
    chosen = (requests.where(strip_upper("complaint_type").contains(complaint_type))
              .select("unique_key", request_day("created_date").alias("day"),
                      degrees_within("latitude", LATITUDE_RANGE).alias("latitude"),
                      degrees_within("longitude", LONGITUDE_RANGE).alias("longitude"))
              .dropna(subset=["day", "latitude", "longitude"]))
    crashes = (collisions.select(F.col("collision_id").alias("candidate_id"), read_date(strip("crash_date")).alias("day"),
                                 "latitude", "longitude")
               .where(F.col("latitude").between(*LATITUDE_RANGE) & F.col("longitude").between(*LONGITUDE_RANGE)))
    nearest = nearest_points(chosen, crashes.where(F.col("day").isNotNull()), "day", CITY_CELLS)
    return chosen.join(nearest, ["day", "latitude", "longitude"]).select(
        "unique_key", "day", F.col("candidate_id").alias("collision_id"), "distance_m")


# ---------------------------------------------------------------- jobs ---

def vehicle_noise_nearest_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest collision of the same day for every vehicle noise request, and how far away it was."""
    return nearest_collisions(tables.read_requests(spark, data_dir), tables.read_collisions_raw(spark, data_dir))
