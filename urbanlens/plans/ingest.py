"""Batch ingestion of raw extract files and repair of repeated requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.operators.dedupe import CONFLICT, distinct_rows, key_versions, latest_by_key
from urbanlens.schema import REQUEST_COLUMNS
from urbanlens.sources import tables
from urbanlens.sources.extracts import merge_extracts, parse_extract_lines

UPDATE_ORDER = ("received_at", "line_no", "file_name")


def current_state(requests: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """Per stripped unique_key, the newest extract version, else the base row."""
    updates = parse_extract_lines(extract_lines, keep=UPDATE_ORDER)
    return latest_by_key(requests, updates, "unique_key", REQUEST_COLUMNS, UPDATE_ORDER)


def request_versions(requests: DataFrame) -> DataFrame:
    """Per raw unique_key: copies, distinct versions and kind."""
    return key_versions(requests, "unique_key", REQUEST_COLUMNS)


def write_deduplicated(requests: DataFrame, table_path: str, review_path: str) -> None:
    """Write one row per distinct full row, and the conflicting keys for review."""
    distinct_rows(requests, REQUEST_COLUMNS).write.mode("overwrite").parquet(table_path)
    (request_versions(requests).where(F.col("kind") == CONFLICT)
     .write.mode("overwrite").parquet(review_path))


def write_merged(merged: DataFrame, table_path: str) -> None:
    merged.write.mode("overwrite").parquet(table_path)


# ---------------------------------------------------------------- jobs ---

def merge_request_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every extract file as a 52-field request row."""
    return merge_extracts(tables.read_extract_lines(spark, data_dir))


def upsert_request_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_state(tables.read_requests(spark, data_dir), tables.read_extract_lines(spark, data_dir))


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_versions(tables.read_requests(spark, data_dir))
