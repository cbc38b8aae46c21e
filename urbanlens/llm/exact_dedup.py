"""Exact de-duplication by a stateful stream.

Every text passes once through a streaming aggregation keyed by its SHA-256.
The keyed state lives in RocksDB on disk and never expires.  For each digest
it retains the largest document id, the locator of that document's content
(its file) and the number of copies.  Digests seen more than once are hits,
and the full bytes of all their documents are then compared.

Only DataFrame and streaming operators are used.  A text that fills a third
of the table is no hot spot: every task reduces its own rows to one row per
digest before anything is shuffled, and the comparison of full texts does so
as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.llm.common import identified_texts, stored
from urbanlens.session import new_run_folder

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def digest_of(text):
    """The state key of a text: lowercase hex SHA-256 of its UTF-8 bytes."""
    return F.sha2(text, 256)


def fold_into_state(spark: SparkSession, landing: str, schema, state: str, files_per_batch: int | None) -> None:
    """Run all files of ``landing`` not yet seen through the keyed state kept at ``state``.

    A later call with the same ``state`` takes up where the last one ended, so
    new files are compared with everything ever seen.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Many small stores need no disk space set aside in advance.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # Stores of an ended stream are closed at the next maintenance; until then each holds some megabytes.
    session.conf.set("spark.sql.streaming.stateStore.maintenanceInterval", "3s")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "100")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    reader = session.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    seen = reader.parquet(landing).groupBy("digest").agg(
        F.max(F.struct("doc_id", "file")).alias("newest"), F.count(F.lit(1)).alias("n"))
    query = (seen.writeStream.format("noop").outputMode("update")
             .option("checkpointLocation", state).trigger(availableNow=True).start())
    query.awaitTermination()


def read_state(spark: SparkSession, state: str) -> DataFrame:
    """The keyed state as a table: digest, keep_id, file (where the kept content lies), group_size."""
    raw = spark.read.format("statestore").load(state)
    newest, n = (F.col("value").getField(f) for f in raw.schema["value"].dataType.names)
    return raw.select(F.col("key.digest").alias("digest"), newest["doc_id"].alias("keep_id"),
                      newest["file"].alias("file"), n.alias("group_size"))


def differing_digests(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """Digests shared by texts whose bytes differ, found by comparing the full texts of all hits."""
    variants = texts.join(hits, "doc_id").select("digest", "text").distinct()
    return variants.groupBy("digest").count().where("count > 1").select("digest")


def find_copies(spark: SparkSession, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                files_per_batch: int | None = None, digest=digest_of) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when all their bytes are; null counts as empty, and empty
    texts are copies of each other.  The document with the largest id of each
    group stays.  Rows that repeat an id are counted and returned like any
    others.  An empty table gives an empty result, and columns besides id and
    text are not read.
    """
    texts = identified_texts(documents, id_col, text_col)
    landed = texts.select("doc_id", digest(F.col("text")).alias("digest"), F.input_file_name().alias("file"))
    landing, state = new_run_folder(spark, "digests"), new_run_folder(spark, "digest-state")
    landed.write.parquet(landing)
    fold_into_state(spark, landing, landed.schema, state, files_per_batch)

    members = spark.read.schema(landed.schema).parquet(landing).select("doc_id", "digest")
    groups = members.join(read_state(spark, state).drop("file"), "digest")
    hits = groups.where("group_size > 1").select("doc_id", "digest").distinct()
    differing = stored(spark, differing_digests(texts, hits), "digest-collisions")
    result = groups.withColumn("text_sha256", F.col("digest"))
    if not differing.isEmpty():
        # A digest of differing texts says nothing; its documents are grouped by their full bytes.
        unsure = texts.join(members.join(differing, "digest", "left_semi").select("doc_id").distinct(), "doc_id")
        exact = unsure.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        regrouped = unsure.join(exact, "text").withColumn("text_sha256", digest(F.col("text")))
        columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
        result = result.join(differing, "digest", "left_anti").select(columns).union(regrouped.select(columns))
    return result.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                         "text_sha256")
