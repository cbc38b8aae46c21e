"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every table projects the vectors onto a few Gaussian directions and cuts each
projection into slots of equal width; a bucket is a combination of slots.
Near vectors fall into the same or nearby buckets.  A query visits its own
bucket and then perturbed ones in order of their estimated chance to hold a
neighbour, which falls with the squared distance from the query's projections
to the bucket.  Inside a bucket exact distances decide, and the best of all
visited buckets are merged.

A bucket may hold a third of all vectors: large buckets are split into slices
that are searched apart, each giving its own nearest.  Most queries may visit
such a bucket, so they are split into blocks in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlens.llm.common import stored

# Vectors of one bucket that a task compares with the bucket's queries.
SLICE = 20_000
# Queries that a task compares with a slice, on average at most.
QUERIES = 20_000
# Distances computed at once; bounds a task's memory.
CELLS = 2_000_000
# A bucket's neighbours in a table, considered for probing: slots this far away per projection.
REACH = 4


@dataclass(frozen=True)
class HashTables:
    """Random projections of ``tables`` hash tables for vectors of ``size`` components."""

    size: int
    tables: int
    projections: int
    width: float
    seed: int = 11

    def slots(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Projections in units of the slot width; their floor is the bucket."""
        random = np.random.default_rng((self.seed, table))
        directions = random.normal(size=(self.size, self.projections))
        return (vectors @ directions) / self.width + random.uniform(size=self.projections)

    def bucket(self, slots: np.ndarray) -> np.ndarray:
        """One number per combination of slots."""
        code = np.zeros(slots.shape[:-1], np.int64)
        for k in range(self.projections):
            code = code * 1024 + (slots[..., k].astype(np.int64) + 512) % 1024
        return code

    def probes(self, slots: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` buckets likeliest to hold neighbours of each query, its own first."""
        steps = np.stack(np.meshgrid(*[np.arange(-REACH, REACH + 1)] * self.projections, indexing="ij"), -1).reshape(-1, self.projections)
        steps = steps[np.argsort((np.maximum(np.abs(steps) - 0.5, 0) ** 2).sum(axis=1), kind="stable")[:8 * count]]
        own = np.floor(slots)
        inside = slots - own
        gap = np.maximum(0, np.maximum(steps[None] - inside[:, None], inside[:, None] - steps[None] - 1))
        best = np.argsort((gap ** 2).sum(axis=2), axis=1, kind="stable")[:, :count]
        return self.bucket(own[:, None] + steps[best])


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and vector (doubles) of rows with a finite, non-zero vector without nulls."""
    v = F.col("vector")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)))


def nearest_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest vectors but itself, by exact distance, ties to the smaller id."""
    found = []
    norms = (vectors ** 2).sum(axis=1)
    step = max(1, CELLS // max(1, len(ids)))
    for at in range(0, len(query_ids), step):
        block = queries[at:at + step]
        rough = norms - 2 * block @ vectors.T + (block ** 2).sum(axis=1)[:, None]
        rough[query_ids[at:at + step, None] == ids] = np.inf
        last = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        slack = 1e-9 * (1 + norms.max() + (block ** 2).sum(axis=1))  # beyond the rounding of the rough distances
        for row, limit in enumerate(last + slack):
            near = np.flatnonzero((rough[row] <= limit) & np.isfinite(rough[row]))
            exact = np.sqrt(((vectors[near] - block[row]) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], exact))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[at + row], "vec_id": ids[near[best]], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _search(vectors: DataFrame, queries: DataFrame, keys: list[str], k: int, n_queries: int) -> DataFrame:
    """The nearest of each query among the vectors that share its ``keys``.

    ``n_queries`` is the number of different queries.  They are dealt into
    blocks, each of which meets all vectors, so no task holds most of them.
    """
    blocks = 1 + n_queries // QUERIES
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    vectors = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = [*keys, "block"]

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_of(queries["query_id"].to_numpy(), np.stack(queries["vector"]).astype(float),
                          vectors["vec_id"].to_numpy(), np.stack(vectors["vector"]).astype(float), k)

    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInPandas(
        compare, "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query, k: int = 10, tables: int = 4, projections: int = 4,
                    width: float = 1.0, probes: int = 240, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest other vectors: query_id, rank, vec_id, score (Euclidean distance).

    ``is_query`` is a condition on ``vec_id``.  Widths are in units of the
    vectors' mean length.  A query whose probes find fewer than ``k`` vectors
    is compared with all of them.  Null, zero and non-finite vectors and those
    of another size than most take no part.  Repeated rows count once.
    """
    rows = stored(spark, usable(vectors, id_col, vector_col).dropDuplicates(["vec_id"]), "vectors")
    shape = (rows.groupBy(F.size("vector").alias("size"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).alias("length"))
             .orderBy(F.desc("n"), "size").first())
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == shape["size"])
    index = HashTables(shape["size"], tables, projections, width * shape["length"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                data = np.stack(batch["vector"])
                for table in range(tables):
                    yield batch.assign(table=table, bucket=index.bucket(np.floor(index.slots(data, table))))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                data = np.stack(part["vector"])
                for table in range(tables):
                    buckets = index.probes(index.slots(data, table), probes)
                    owner = np.repeat(np.arange(len(part)), buckets.shape[1])
                    yield pd.DataFrame({"query_id": part["vec_id"].to_numpy()[owner], "table": table, "bucket": buckets.ravel()})

    kept = "vec_id long, vector array<double>, table int, bucket long"
    placed = rows.mapInPandas(place, kept)
    held = stored(spark, placed.groupBy("table", "bucket").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices")), "buckets")
    queries = rows.where(is_query)
    asked = (queries.mapInPandas(probe, "query_id long, table int, bucket long").join(held, ["table", "bucket"])
             .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
             .join(queries.withColumnRenamed("vec_id", "query_id"), "query_id"))
    sliced = placed.join(held, ["table", "bucket"]).withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices").cast("int"))
    found = stored(spark, _best(_search(sliced, asked, ["table", "bucket", "slice"], k, queries.count()), k), "neighbours")

    total = rows.count()
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1))
    short = stored(spark, queries.withColumnRenamed("vec_id", "query_id").join(enough, "query_id", "left_anti"), "open-queries")
    n_short = short.count()
    if n_short:
        slices = 1 + total // SLICE
        everywhere = short.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        whole = rows.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int"))
        found = found.join(short, "query_id", "left_anti").unionByName(_best(
            _search(whole, everywhere, ["slice"], k, n_short), k))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
