"""Repeated requests: exact copies, conflicting versions and upserts by key.

Both operators are plain aggregations.  A window per key would put every row
of a hot key into one task; ``groupBy`` with ``max`` of a struct (or a count
of distinct rows) combines partially on the map side instead, so a key with
a third of the rows costs one partial row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlens.functions.text import blank_if_null, strip

SINGLE = "single"
REPEAT = "repeat"
CONFLICT = "conflict"


def row_digest(fields: Sequence[str]) -> Column:
    """A digest that is equal for rows with equal fields only; null counts as blank.

    Each field is preceded by its length, so that no two rows read alike.
    """
    filled = [blank_if_null(c) for c in fields]
    return F.sha2(F.concat(*[part for f in filled for part in (F.length(f).cast("string"), F.lit(":"), f)]), 256)


def key_versions(rows: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Per raw key: copies (rows), versions (distinct full rows) and their kind.

    Nulls count as blank.  The first aggregation groups identical rows (so
    exact copies of a hot row collapse map-side); the second counts them
    per key.  Rows are told apart by a digest of their fields, and only keys
    and digests are shuffled.
    """
    digests = rows.select(blank_if_null(key).alias(key), row_digest(fields).alias("_row"))
    distinct_rows = digests.groupBy(key, "_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"))
    kind = (F.when(F.col("versions") > 1, F.lit(CONFLICT))
            .when(F.col("copies") > 1, F.lit(REPEAT))
            .otherwise(F.lit(SINGLE)))
    return per_key.withColumn("kind", kind)


def distinct_rows(rows: DataFrame, fields: Sequence[str], kept: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct full row (nulls as blank), with all ``fields`` or only the ``kept`` ones.

    Fields that are not kept are not shuffled: a digest of the full row tells
    the rows apart.
    """
    if kept is None or set(kept) == set(fields):
        return rows.select(*[blank_if_null(c).alias(c) for c in kept or fields]).distinct()
    narrow = rows.select(*[blank_if_null(c).alias(c) for c in kept], F.unhex(row_digest(fields)).alias("_row"))
    return narrow.distinct().drop("_row")


def latest_by_key(base: DataFrame, updates: DataFrame, key: str, fields: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Upsert: per stripped key, the newest update, else a base row.

    ``updates`` carries the ``order`` columns (e.g. arrival time, line,
    file); the winner has the largest ``order`` tuple.  Base rows rank below
    every update.  Rows with a blank key are left out.  The output holds the
    stripped key, the other fields unchanged and ``source`` ('extract' or
    'base').
    """
    others = [c for c in fields if c != key]

    def shaped(df: DataFrame, from_update: bool) -> DataFrame:
        stripped = strip(key)
        rank = [(stripped != "").alias("_keyed"), F.lit(from_update).alias("_from_update")]
        rank += [F.col(o) if from_update else F.lit(None).cast(updates.schema[o].dataType).alias(o)
                 for o in order]
        payload = [F.col(c) for c in others]
        return df.select(stripped.alias("_key"), F.struct(*rank, *payload).alias("_row"))

    # Blank keys are dropped after the aggregation, through a field of the
    # aggregated row: a test on the key itself would be pushed below the
    # aggregation and repeat the parsing of every extract line.
    candidates = shaped(base, False).unionByName(shaped(updates, True))
    winners = (candidates.groupBy("_key").agg(F.max("_row").alias("_row"))
               .where(F.col("_row._keyed")))
    source = F.when(F.col("_row._from_update"), F.lit("extract")).otherwise(F.lit("base"))
    return winners.select(F.col("_key").alias(key), *[F.col(f"_row.{c}").alias(c) for c in others],
                          source.alias("source")).select(key, *others, "source")
