"""ZIP code checks shared by the ZIP profiles and the ZIP-level study.

A value's *ZIP part* is the value itself when it is a signed or unsigned
digit string, and the text before its first hyphen when it is ZIP-shaped
(optional '-', five characters each a digit or '+', optionally '-' and four
more); other values have none.  The ZIP part is looked up in the known ZIP
table with a left join on that computed key, so the request side is never
multiplied and a small ZIP table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlens.functions.types import INT_SHAPE
from urbanlens.sources.side_tables import known_zips

# ZIP shape: optional '-', five digit-or-'+' characters, optional '-' and four more.
ZIP_SHAPE = r"^-?[0-9+]{5}(-[0-9+]{4})?$"


def zip_part(v: Column) -> Column:
    """The part of a stripped value that is looked up as a ZIP, or null."""
    return F.when(v.rlike(INT_SHAPE), v).when(v.rlike(ZIP_SHAPE), F.substring_index(v, "-", 1))


def mark_known_zip(df: DataFrame, probe: Column, zip_codes: DataFrame, name: str = "zip_found") -> DataFrame:
    """Add ``name``: true when ``probe`` is a known ZIP (false when null or unknown)."""
    known = known_zips(zip_codes).select(F.col("zip").alias("_zip_probe"), F.lit(True).alias("_zip_known"))
    return (df.withColumn("_zip_probe", probe).join(known, "_zip_probe", "left")
            .withColumn(name, F.coalesce(F.col("_zip_known"), F.lit(False)))
            .drop("_zip_probe", "_zip_known"))


def zip_validity(v: Column, found: Column) -> Column:
    """True / false, or null for a missing value (blank or ``Unspecified``)."""
    return F.when((v == "") | (v == "Unspecified"), F.lit(None).cast("boolean")).otherwise(found)
