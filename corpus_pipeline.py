"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` with the documents that the stage
before kept, and returns the documents that it keeps, with the same columns;
the last returns pieces of packed sequences.  ``run`` applies all stages,
storing each result so that a lost executor never costs earlier stages.

Stages decide on rows, not on ids: a row with a null id is judged like any
other, and rows that share an id are judged apart.  Where the order of ids
decides, null is the smallest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.llm import exact_dedup, packing, quality, repeats, simhash
from urbanlens.llm.common import stored, with_row_key
from urbanlens.llm.jobs import END_ID, PACKING_TOKENIZER, WINDOW, tokenizer_file
from urbanlens.sources.tables import read_table

# Documents less likely than this to be good are rejected; low, so that clean documents stay.
LEAST_QUALITY = 0.3


def _only(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents among ``rows`` whose key is a ``doc_id`` of ``chosen``."""
    return rows.join(chosen.select(F.col("doc_id").alias("_row")), "_row", "left_semi").drop("_row")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rows = with_row_key(spark, docs)
    labels = read_table(spark, data_dir, "labels").join(rows.select("doc_id", "_row"), "doc_id").select(
        F.col("_row").alias("doc_id"), "quality")
    scores = quality.score_quality(spark, rows.withColumn("doc_id", F.col("_row")), labels)
    return _only(rows, scores.where(F.col("quality") >= LEAST_QUALITY)).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, that with the largest id; repeated rows are copies too."""
    rows = with_row_key(spark, docs)
    return _only(rows, exact_dedup.find_copies(spark, rows, id_col="_row").where("kept")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    rows = with_row_key(spark, docs)
    groups = simhash.near_duplicates(spark, rows, id_col="_row")
    return _only(rows, groups.where(F.col("doc_id") == F.col("component_id"))).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that also occur elsewhere out of the texts; all documents stay, with their new length."""
    rows = with_row_key(spark, docs)
    cut = repeats.remove_repeats(spark, rows, id_col="_row").select(
        F.col("doc_id").alias("_row"), (F.col("n_removed") > 0).alias("_cut"), repeats.whole_characters("kept").alias("_text"))
    rest = rows.withColumn("_missing", F.col("text").isNull()).drop("text").join(cut, "_row")
    length = F.when(F.col("_cut"), F.length("_text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return (rest.withColumn("n_chars", length).withColumn("text", F.when(~F.col("_missing"), F.col("_text")))
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.pack(spark, docs, tokenizer_file(PACKING_TOKENIZER), END_ID, WINDOW)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of all documents under ``data_dir`` that pass the stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
