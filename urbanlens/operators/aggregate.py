"""Counting, means, ordering and top-k.

All grouping goes through ``groupBy`` so Spark aggregates partially on the
map side before the shuffle: a key holding a third of the rows costs one
partial row per input partition, not one hot task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Row count per key combination; nulls form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_matching(df: DataFrame, keys: Sequence[str], predicates: Mapping[str, Column]) -> DataFrame:
    """Per key, the number of rows meeting each predicate.

    Every group of ``df`` stays, with 0 where no row matches; filtering
    first would lose those groups.
    """
    aggs = [F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()]
    return df.groupBy(*keys).agg(*aggs)


def mean_by(df: DataFrame, keys: Sequence[str], value: str, name: str = "mean_days") -> DataFrame:
    """Group mean of ``value``: its sum over the rows that have it, divided by their count.

    When every row has a value (unclosed requests counted as 0 days) this is
    the group sum divided by the group's row count; rows with a null value
    are left out of both.
    """
    return df.groupBy(*keys).agg(F.avg(F.col(value)).cast("double").alias(name))


def order_by_measure(df: DataFrame, measure: str, keys: Sequence[str],
                     ascending: bool = False) -> DataFrame:
    """Measure first (descending by default), then the keys ascending."""
    first = F.col(measure).asc() if ascending else F.col(measure).desc()
    return df.orderBy(first, *[F.col(k).asc() for k in keys])


def order_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.orderBy(*[F.col(k).asc() for k in keys])


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The k rows with the largest measure, ties broken by keys ascending.

    ``orderBy`` followed by ``limit`` plans as a per-partition top-k merged
    in one small final step, never a full sort.
    """
    return order_by_measure(df, measure, keys).limit(k)
