"""From raw request text to a typed table, with unusable rows set aside."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.text import strip, strip_upper
from urbanlens.functions.time_buckets import valid_seconds
from urbanlens.functions.types import TEXT, base_type, is_int
from urbanlens.operators.dedupe import distinct_rows, row_digest
from urbanlens.operators.zips import mark_known_zip, zip_part, zip_validity
from urbanlens.plans.places import degrees_within
from urbanlens.plans.profiles import BOROUGHS, LATITUDE_RANGE, LONGITUDE_RANGE
from urbanlens.schema import REQUEST_COLUMNS
from urbanlens.session import stored
from urbanlens.sources import tables

# Upper-cased texts that stand for a missing complaint type.
NO_TYPE = ("", "UNSPECIFIED", "NA", "N/A", "N?A", "NA/")
# The columns that the typed table is made from.
TYPED_COLUMNS = ("unique_key", "created_date", "closed_date", "complaint_type", "borough", "incident_zip", "latitude",
                 "longitude")
NO_KEY = "key is not a number"
SHARED_KEY = "key has several contents"
NO_CREATION = "creation time is not valid"


def judged_rows(requests: DataFrame, columns: Sequence[str] = REQUEST_COLUMNS) -> DataFrame:
    """One row per distinct full row (null as blank), with the ``reason`` why it is unusable, or null.

    Keys with several contents are found from keys and digests alone.
    ``columns``, which must have the key and the creation date, says what is
    returned of each row; rows are told apart by all their fields.
    """
    contents = requests.select(strip("unique_key").alias("_key"), F.unhex(row_digest(REQUEST_COLUMNS)).alias("_digest"))
    shared = (contents.where(is_int("_key")).distinct().groupBy("_key").agg(F.count(F.lit(1)).alias("_contents"))
              .where("_contents > 1").select("_key", F.lit(True).alias("_shared")))
    rows = (distinct_rows(requests, REQUEST_COLUMNS, columns).withColumn("_key", strip("unique_key"))
            .join(shared, "_key", "left"))
    reason = (F.when(~is_int("_key"), F.lit(NO_KEY)).when(F.col("_shared"), F.lit(SHARED_KEY))
              .when(valid_seconds("created_date").isNull(), F.lit(NO_CREATION)))
    return rows.select(*columns, reason.alias("reason"))


def wall_clock(seconds: Column) -> Column:
    """Wall-clock seconds as a time without zone."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def typed_rows(rows: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """The main fields of requests as typed values; what is not valid is null."""
    borough, place = strip("borough"), strip("incident_zip")
    found = mark_known_zip(rows, zip_part(place), zip_codes)
    complaint = strip_upper("complaint_type")
    valid_borough = (base_type(borough) == TEXT) & F.upper(borough).isin(*BOROUGHS)
    return found.select(
        strip("unique_key").alias("unique_key"), wall_clock(valid_seconds("created_date")).alias("created_at"),
        wall_clock(valid_seconds("closed_date")).alias("closed_at"),
        F.when(~complaint.isin(*NO_TYPE), complaint).alias("complaint_type"),
        F.when(valid_borough, F.upper(borough)).alias("borough"),
        F.when(zip_validity(place, F.col("zip_found")), F.substring_index(place, "-", 1)).alias("zip"),
        degrees_within("latitude", LATITUDE_RANGE).alias("latitude"),
        degrees_within("longitude", LONGITUDE_RANGE).alias("longitude"))


def write_clean_table(spark: SparkSession, requests: DataFrame, zip_codes: DataFrame, table_path: str,
                      quarantine_path: str) -> None:
    """Write the typed table, and the unusable rows in full with their reason.

    The rows are judged once; both tables are then written from the result.
    """
    judged = stored(spark, judged_rows(requests), "judged-requests")
    typed_rows(judged.where(F.col("reason").isNull()), zip_codes).write.mode("overwrite").parquet(table_path)
    judged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


# ---------------------------------------------------------------- jobs ---

def clean_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per usable request."""
    usable = judged_rows(tables.read_requests(spark, data_dir), TYPED_COLUMNS).where(F.col("reason").isNull())
    return typed_rows(usable, tables.read_zip_codes_raw(spark, data_dir))
