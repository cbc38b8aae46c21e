"""Suggesting corrections for request values that their allowed-value lists lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.types import TEXT
from urbanlens.operators.nearest_text import nearest_entries
from urbanlens.operators.validate import INVALID, TextRule, per_column
from urbanlens.plans.profiles import DICTIONARY_RULES, profile_text_columns
from urbanlens.sources import tables


def suggest_corrections(requests: DataFrame, value_lists: DataFrame,
                        rules: tuple[TextRule, ...] = DICTIONARY_RULES) -> DataFrame:
    """Per invalid text value of the rules' columns: n (its rows), the most similar list entry and its distance.

    Values are compared in upper case, as the lists are written, so values
    that differ only in case get one suggestion.
    """
    invalid = (profile_text_columns(requests, rules, value_lists)
               .where((F.col("validity") == INVALID) & (F.col("base_type") == TEXT))
               .select("column_name", "value", "n", per_column(rules, lambda r: F.lit(r.value_list)).alias("list_name"),
                       F.upper("value").alias("text")))
    nearest = nearest_entries(invalid, value_lists)
    return invalid.join(nearest, ["list_name", "text"]).select("column_name", "value", "n", "suggestion", "distance")


# ---------------------------------------------------------------- jobs ---

def value_correction_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar list entry for every value missing from its allowed-value list."""
    return suggest_corrections(tables.read_requests(spark, data_dir), tables.read_value_lists_raw(spark, data_dir))
