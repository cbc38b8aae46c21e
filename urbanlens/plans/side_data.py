"""Jobs exposing the typed side tables the studies and validators use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanlens.sources import side_tables as side
from urbanlens.sources import tables


def load_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw allowed-value entries per list, blank lines dropped."""
    return side.value_list_entries(tables.read_value_lists_raw(spark, data_dir))


def valid_zip_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known ZIP codes as stored."""
    return side.known_zips(tables.read_zip_codes_raw(spark, data_dir))


def parse_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable (day, temperature) weather rows; repeats stay."""
    return side.parse_weather(tables.read_weather_raw(spark, data_dir))


def parse_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(collision_id, day, borough, zip) per collision."""
    return side.parse_collisions(tables.read_collisions_raw(spark, data_dir))


def parse_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable (year, borough, measure) rows of the yearly housing table."""
    return side.parse_income(tables.read_rent_raw(spark, data_dir))
