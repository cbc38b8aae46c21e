"""The change history of requests: what each newly delivered version changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.text import blank_if_null, strip
from urbanlens.operators.dedupe import row_digest
from urbanlens.operators.key_filter import with_likely_partner
from urbanlens.operators.neighbour_rows import with_previous
from urbanlens.plans.ingest import UPDATE_ORDER
from urbanlens.schema import REQUEST_COLUMNS
from urbanlens.sources import tables
from urbanlens.sources.extracts import parse_extract_lines, parse_lines

COMPARED = tuple(c for c in REQUEST_COLUMNS if c != "unique_key")


def field_changes(spark: SparkSession, requests: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """One row per delivered line and field that differs from the version before it.

    The first version of a request is its row in ``requests``, unless it has
    several that differ, and the lines follow as they arrived.  Requests match
    by stripped key; null counts as blank, and rows without a key are left out.
    """
    filled = [blank_if_null(c).alias(c) for c in COMPARED]
    lines = parse_extract_lines(extract_lines, keep=UPDATE_ORDER)
    versions = lines.select(*UPDATE_ORDER, strip("unique_key").alias("unique_key"), *filled).where(F.col("unique_key") != "")

    # Only requests with a later version have a history, and only those with one content have a first version.
    # Most others are left out before their rows move; the few that stay have no line after them and give no changes.
    delivered = parse_lines(extract_lines).select(strip("unique_key").alias("unique_key"))
    stored_rows = with_likely_partner(
        requests.select(strip("unique_key").alias("unique_key"), *COMPARED).where(F.col("unique_key") != ""), delivered, "unique_key"
    ).select("unique_key", F.struct(*filled).alias("_row"), row_digest(COMPARED).alias("_digest"))
    first = (stored_rows.groupBy("unique_key")
             .agg(F.min("_digest").alias("_least"), F.max("_digest").alias("_most"), F.any_value("_row").alias("_row"))
             .where(F.col("_least") == F.col("_most")).select("unique_key", "_row.*"))

    in_order = with_previous(spark, first.unionByName(versions, allowMissingColumns=True), ["unique_key"], UPDATE_ORDER, COMPARED)
    differing = F.array(*[
        F.when(F.col(c) != F.col(f"previous.{c}"), F.struct(F.lit(c).alias("column_name"), F.col(f"previous.{c}").alias("old_value"),
                                                            F.col(c).alias("new_value"))) for c in COMPARED])
    return in_order.where(F.col("previous").isNotNull()).select(
        "unique_key", "file_name", "line_no", "received_at", F.inline(F.array_compact(differing)))


def write_field_changes(changes: DataFrame, path: str) -> None:
    """Write the change history, one folder per field, so that the history of one field is read alone."""
    changes.write.mode("overwrite").partitionBy("column_name").parquet(path)


# ---------------------------------------------------------------- jobs ---

def request_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields each newly delivered version of a request changed, with old and new values."""
    return field_changes(spark, tables.read_requests(spark, data_dir), tables.read_extract_lines(spark, data_dir))
