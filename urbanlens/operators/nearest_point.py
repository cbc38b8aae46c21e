"""Exact nearest-neighbour search between points on the globe, by a pyramid of grids.

The candidates of a group (here: a day) are counted in square cells of
doubling width.  The narrowest cell that holds both the point and a candidate
shows how far the nearest one can be: no farther than the cell's diagonal.
All candidates within that distance lie in the same or an adjacent cell of the
next wider grid, so only these are compared.  Points far from every candidate
meet in a wide cell and still find their nearest one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
NARROWEST_M = 125.0


def great_circle_m(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance of two points in metres, by the haversine formula."""
    half_lat, half_lng = F.radians(lat_b - lat_a) / 2, F.radians(lng_b - lng_a) / 2
    a = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lng), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


class CellPyramid:
    """Square cells of doubling width over a box of latitudes and longitudes."""

    def __init__(self, latitudes: tuple[float, float], longitudes: tuple[float, float]):
        self.south, self.west = latitudes[0], longitudes[0]
        degree = math.pi * EARTH_RADIUS_M / 180
        # Metres per degree of longitude shrink towards the pole; the least of them keeps cells at least this wide.
        narrowest = min(math.cos(math.radians(latitude)) for latitude in latitudes)
        self.per_lat, self.per_lng = degree / NARROWEST_M, degree * narrowest / NARROWEST_M
        widest = max((latitudes[1] - self.south) * self.per_lat, (longitudes[1] - self.west) * self.per_lng)
        self.levels = max(1, math.ceil(math.log2(widest + 1)))

    def cell(self, latitude: Column, longitude: Column, level: Column) -> list[Column]:
        """Row and column of the cell that holds a point; level 0 is the narrowest."""
        width = F.pow(F.lit(2.0), level)
        return [F.floor((latitude - self.south) * self.per_lat / width).alias("_row"),
                F.floor((longitude - self.west) * self.per_lng / width).alias("_column")]


def nearest_points(points: DataFrame, candidates: DataFrame, group: str, pyramid: CellPyramid) -> DataFrame:
    """Per distinct point of a group with any candidate: candidate_id of the nearest, and distance_m.

    ``points`` has ``group``, latitude and longitude; ``candidates`` has
    candidate_id besides.  The smallest id wins a tie.  Both must lie in the
    pyramid's box.  Points and candidates at one spot are searched for once,
    so a spot shared by most rows costs no more than another.
    """
    place = [group, "latitude", "longitude"]
    every_level = F.explode(F.sequence(F.lit(0), F.lit(pyramid.levels))).alias("_level")

    def in_cells(rows: DataFrame) -> DataFrame:
        levelled = rows.select("*", every_level)
        return levelled.select("*", *pyramid.cell(F.col("latitude"), F.col("longitude"), F.col("_level")))

    cell = [group, "_level", "_row", "_column"]
    spots = candidates.groupBy(*place).agg(F.min("candidate_id").alias("candidate_id"))
    filled = in_cells(spots)
    wanted = points.select(*place).distinct()
    shared = in_cells(wanted).join(filled.select(*cell).distinct(), cell, "left_semi")
    # The next wider grid than the narrowest with a shared cell; the widest cell covers the whole box.
    searched = shared.groupBy(*place).agg(F.least(F.min("_level") + 1, F.lit(pyramid.levels)).alias("_level"))
    step = F.array(F.lit(-1), F.lit(0), F.lit(1))
    around = (searched.select("*", *pyramid.cell(F.col("latitude"), F.col("longitude"), F.col("_level")))
              .withColumn("_row", F.explode(F.transform(step, lambda by: F.col("_row") + by)))
              .withColumn("_column", F.explode(F.transform(step, lambda by: F.col("_column") + by))))
    near = filled.withColumnsRenamed({"latitude": "_latitude", "longitude": "_longitude"})
    distance = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    best = F.min(F.struct(distance.alias("distance_m"), "candidate_id")).alias("_best")
    return around.join(near, cell).groupBy(*place).agg(best).select(*place, "_best.candidate_id", "_best.distance_m")
