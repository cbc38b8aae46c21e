"""Writing results as text reports and reading label files back.

Reports are small ordered results (distributions, study rows), so a single
output file is allowed for them; the label details grow with the data and
are written partitioned by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DETAIL_LABELS = ("base_type", "semantic_type", "validity")


def write_report(df: DataFrame, path: str, sep: str = "\t", single_file: bool = False,
                 header: bool = False) -> None:
    """Write rows as separated text, keeping the DataFrame's order.

    ``single_file`` gathers the output into one task and is meant for small,
    ordered reports only.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
     .option("sep", sep).option("header", str(header).lower())
     .option("quoteAll", "false").option("escape", '"')
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def format_summary(summary: DataFrame) -> DataFrame:
    """``name: value`` lines with two decimals from a (statistic, value) table."""
    return summary.select(
        F.concat(F.col("statistic"), F.lit(": "),
                 F.when(F.col("value").isNull(), F.lit("null"))
                 .otherwise(F.format_string("%.2f", F.col("value")))).alias("value"))


def write_summary(summary: DataFrame, path: str) -> None:
    format_summary(summary).coalesce(1).write.mode("overwrite").text(path)


def write_details(labels: DataFrame, path: str) -> None:
    """Cell labels as ``value<TAB>base semantic validity`` lines per column folder."""
    line = F.concat(F.col("value"), F.lit("\t"),
                    F.concat_ws(" ", *[F.col(c) for c in _DETAIL_LABELS]))
    (labels.select("column_name", line.alias("value"))
     .write.mode("overwrite").partitionBy("column_name").text(path))


def read_details(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_details` output back into the label columns.

    The labels are the last tab-separated field, so values holding tabs
    survive the round trip.
    """
    raw = spark.read.text(path)
    labels = F.substring_index(F.col("value"), "\t", -1)
    value = F.expr("substring(value, 1, length(value) - length(substring_index(value, '\t', -1)) - 1)")
    parts = F.split(labels, " ")
    return raw.select(
        F.col("column_name"),
        value.alias("value"),
        parts.getItem(0).alias("base_type"),
        parts.getItem(1).alias("semantic_type"),
        parts.getItem(2).alias("validity"),
    )
