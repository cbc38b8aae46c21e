"""Typed views of the raw side tables.

The side tables arrive as text with placeholders, repeats and stray header
rows.  Each parser keeps one row per readable input row (repeats stay
repeated, because the studies count them) and drops rows whose key or
measure does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.dates import read_compact_date, read_date
from urbanlens.functions.text import WHITESPACE, strip, strip_upper
from urbanlens.functions.types import read_integer, read_number
from urbanlens.sources.extracts import csv_fields

# Field order of the raw side-table exports, as read by position.
WEATHER_FIELDS = ("station", "station_name", "reading_date", "mean_temp", "precipitation")
COLLISION_FIELDS = ("crash_date", "crash_time", "borough", "zip_code")
RENT_FIELDS = ("year", "borough", "area_code", "median_rent", "households")


def value_list_entries(value_lists: DataFrame) -> DataFrame:
    """Distinct (list_name, entry) pairs, entries exactly as stored.

    Entries are not trimmed, case-folded or CSV-unquoted, so a trailing
    space or surrounding quotes make an entry that plain values never match.
    Blank entries are dropped: a blank entry would otherwise make every
    value "contain" a known street.
    """
    return (value_lists
            .where(F.col("entry") != "")
            .select("list_name", "entry")
            .distinct())


def read_value_list_texts(spark: SparkSession, path: str) -> DataFrame:
    """Value lists kept as text files, one raw entry per line: list_name, entry.

    A list is named by its file ``<list_name>.txt`` or its folder ``list_name=<list_name>``.
    """
    lines = spark.read.text(path)
    file_name = F.url_decode(F.regexp_extract(F.input_file_name(), r"([^/]+?)(\.[^./]*)?$", 1))
    name = F.col("list_name").cast("string") if "list_name" in lines.columns else file_name
    return lines.select(name.alias("list_name"), F.col("value").alias("entry"))


def read_zip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Known ZIP codes from CSV lines of ZIP and area, without a header: zip, area."""
    return csv_fields(spark.read.text(path), "value", ("zip", "area"))


def known_zips(zip_codes: DataFrame) -> DataFrame:
    """Distinct ZIP values as stored; the area column is ignored."""
    return zip_codes.select("zip").where(F.col("zip").isNotNull()).distinct()


def lookup_table(value_lists: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """All allowed values in one table: distinct (list_name, entry), with the known ZIP codes as list ``zip``.

    Entries stay as they are; empty ones are left out.
    """
    zips = zip_codes.select(F.lit("zip").alias("list_name"), F.col("zip").alias("entry"))
    return value_list_entries(value_lists.select("list_name", "entry").unionByName(zips))


def parse_weather(weather: DataFrame) -> DataFrame:
    """(day, temperature) per readable weather row.

    ``M`` and blanks are dropped; numeric placeholders such as ``-9999`` are
    numbers and stay.
    """
    return (weather
            .select(read_compact_date(strip("reading_date")).alias("day"),
                    read_number(strip("mean_temp")).alias("temperature"))
            .where(F.col("day").isNotNull() & F.col("temperature").isNotNull()))


def parse_collisions(collisions: DataFrame) -> DataFrame:
    """(collision_id, day, borough, zip) per collision; day null when unreadable.

    Raw exports without an id column give (day, borough, zip).
    """
    ids = ["collision_id"] if "collision_id" in collisions.columns else []
    return collisions.select(
        *ids,
        read_date(strip("crash_date")).alias("day"),
        strip_upper("borough").alias("borough"),
        strip("zip_code").alias("zip"),
    )


def parse_income(rent: DataFrame) -> DataFrame:
    """(year, borough, measure) per readable row of the yearly housing table."""
    return (rent
            .select(read_integer(strip("year")).alias("year"),
                    strip_upper("borough").alias("borough"),
                    read_number(strip("median_rent")).alias("measure"))
            .where(F.col("year").isNotNull() & F.col("measure").isNotNull()))


def read_csv_fields(spark: SparkSession, path: str, fields: tuple[str, ...], skip_containing: str | None = None) -> DataFrame:
    """Headerless CSV text read by position into named text fields.

    Quoted commas and doubled quotes are handled; an empty field is ``''``
    and a field missing from a short line is null; fields past the named
    ones are ignored.  Lines containing ``skip_containing`` (a header
    marker) and blank lines are dropped.
    """
    lines = spark.read.text(path)
    keep = F.btrim(F.col("value"), F.lit(WHITESPACE)) != ""
    if skip_containing:
        keep = keep & ~F.col("value").contains(skip_containing)
    return csv_fields(lines.where(keep), "value", fields)


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw weather export: field 2 the yyyyMMdd date, field 3 the mean temperature."""
    return read_csv_fields(spark, path, WEATHER_FIELDS)


def read_collisions_csv(spark: SparkSession, path: str, header_marker: str = "DATE") -> DataFrame:
    """Raw collision export: field 0 the date, 2 the borough, 3 the ZIP; header lines dropped."""
    return read_csv_fields(spark, path, COLLISION_FIELDS, skip_containing=header_marker)


def read_rent_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw yearly housing export: field 0 the year, 1 the borough, 3 the measure."""
    return read_csv_fields(spark, path, RENT_FIELDS)
