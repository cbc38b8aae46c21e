"""Reading the stored tables of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanlens import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table; column selection and filters push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.SERVICE_REQUESTS)


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.REQUEST_EXTRACT_LINES)


def read_collisions_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.COLLISIONS)


def read_value_lists_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.VALUE_LISTS)


def read_zip_codes_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.ZIP_CODES)


def read_weather_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.WEATHER_DAILY)


def read_rent_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.BOROUGH_RENT)
