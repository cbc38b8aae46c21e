"""Helpers shared by the corpus operators: text columns, stored intermediates, global numbering."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from urbanlens.session import new_run_folder

# Rows that one task numbers; the number of buckets follows from it and the row count.
ROWS_PER_BUCKET = 20_000
# Rows that a Python task works on at once; bounds what it holds of long texts.
ROWS_AT_ONCE = 1000

_worker_state: dict = {}


def identified_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns ``doc_id`` and ``text``; a null text is the empty text."""
    return documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_rows(rows: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], fields: str,
             id_col: str = "doc_id") -> DataFrame:
    """``rows.mapInPandas`` to the id and ``fields``.

    Whole-number ids travel as text: beside a null, pandas turns them into floats, which round large ones.
    """
    kind = rows.schema[id_col].dataType
    passed = StringType() if isinstance(kind, IntegralType) else kind
    found = rows.withColumn(id_col, F.col(id_col).cast(passed)).mapInPandas(run, f"{id_col} {passed.simpleString()}, {fields}")
    return found.withColumn(id_col, F.col(id_col).cast(kind))


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    It cuts lineage: a lost executor costs a re-read, not a recomputation, and
    several later steps can read the rows without computing them again.
    Python steps in it get small batches, which bounds what their workers hold.
    """
    folder = new_run_folder(spark, purpose)
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows)
    spark.conf.set(rows, str(ROWS_AT_ONCE))
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(rows, before)
    return spark.read.schema(df.schema).parquet(folder)


def identifies_rows(documents: DataFrame, id_col: str = "doc_id") -> bool:
    """Whether every row has an id of its own: none is null and none occurs twice."""
    return documents.groupBy(id_col).count().where((F.col("count") > 1) | F.col(id_col).isNull()).isEmpty()


def numbered_rows(spark: SparkSession, documents: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``documents`` with a number ``_row`` that differs in every row and grows with the id, null ids first.

    The rows are stored, so that all later steps see the same numbers.
    """
    spread = documents.withColumn("_row", F.monotonically_increasing_id()).orderBy(id_col, "_row")  # many rows may share an id
    return stored(spark, spread.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")


def with_row_key(spark: SparkSession, documents: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``documents`` with a column ``_row`` that is never null and differs in every row.

    It is the id where that identifies the rows, and else a number in the order of the ids.
    """
    if identifies_rows(documents, id_col):
        return documents.withColumn("_row", F.col(id_col))
    return numbered_rows(spark, documents, id_col)


def in_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Incoming batches in pieces of at most ``ROWS_AT_ONCE`` rows."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.iloc[at:at + ROWS_AT_ONCE]


def record_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incoming Arrow batches in pieces of at most ``ROWS_AT_ONCE`` rows; ids keep their exact values beside nulls."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def worker_state(key: tuple, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept in this Python worker for its next tasks.

    A worker serves the tasks of all operators in turn; it keeps one state
    only, so what an earlier operator had stored is freed.
    """
    if key not in _worker_state:
        _worker_state.clear()
        _worker_state[key] = make()
    return _worker_state[key]


def free_worker_state() -> None:
    """Drop what an earlier operator has kept in this Python worker, and give unused memory back."""
    _worker_state.clear()
    pa.default_memory_pool().release_unused()


def with_running_total(df: DataFrame, weight: Column, order_col: str, name: str,
                       groups: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the sum of ``weight`` over all earlier rows of its group.

    With weight 1 this numbers a group's rows gaplessly from 0.  A group may
    hold most rows of the table: rows are dealt into hash buckets of
    ``order_col`` (unique per row), each bucket sums its own rows, and only the
    bucket totals are summed in one place.  ``df`` is read twice; store it
    first if it is costly.  The order is fixed by the data, not by the run.
    """
    buckets = 1 + df.count() // ROWS_PER_BUCKET
    split = df.withColumn("_weight", weight.cast("long")).withColumn(
        "_bucket", F.pmod(F.xxhash64(order_col), F.lit(buckets)).cast("int"))
    keys = [*groups, "_bucket"]
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (split.groupBy(*keys).agg(F.sum("_weight").alias("_total"))
             .select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base")))
    before = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (split.withColumn("_inner", F.coalesce(F.sum("_weight").over(before), F.lit(0)))
            .join(bases, keys)
            .withColumn(name, F.col("_base") + F.col("_inner"))
            .drop("_weight", "_bucket", "_inner", "_base"))
