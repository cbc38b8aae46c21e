"""Each row beside the one before it of the same key, also where one key has most of the rows.

A window per key would sort all rows of a hot key in one task.  Here rows are
sorted by key and order over all tasks at once; each task looks back within
its own rows, and only the last row of each task is handed to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlens.session import stored


def with_previous(spark: SparkSession, rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                  fields: Sequence[str], name: str = "previous") -> DataFrame:
    """``rows`` with a struct ``name`` of the ``fields`` of the row before; null for the first row of a key.

    Keys may be null, which is a key like any other.  Rows equal in keys and
    order come in any order.
    """
    ranked = stored(spark, rows.orderBy(*keys, *order).withColumn("_at", F.monotonically_increasing_id()), "ordered-rows")
    ranked = ranked.withColumn("_task", F.shiftright("_at", 33)).withColumn("_handed", F.lit(False))
    tasks = ranked.groupBy("_task").agg(F.max("_at").alias("_at"))  # one row per task of the sort
    following = tasks.select("_at", F.lead("_task").over(Window.orderBy("_task")).alias("_next"))
    handed = (ranked.join(following.where(F.col("_next").isNotNull()), "_at")
              .withColumn("_task", F.col("_next")).withColumn("_handed", F.lit(True)).select(*ranked.columns))
    before = Window.partitionBy("_task").orderBy("_at")
    keyed = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])
    looked = ranked.unionByName(handed).withColumn(
        "_last", F.lag(F.struct(keyed.alias("keys"), F.struct(*fields).alias("fields"))).over(before))
    return (looked.where(~F.col("_handed"))
            .withColumn(name, F.when(F.col("_last.keys").eqNullSafe(keyed), F.col("_last.fields")))
            .drop("_at", "_task", "_handed", "_last"))
