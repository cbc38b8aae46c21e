"""Corpus jobs over the stored tables, each ``(spark, data_dir) -> DataFrame`` with production settings.

Tokenizer files are looked up in the folder named by the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.llm import (byte_pairs, exact_dedup, fill_middle, manifest, neighbours, packing, quality, repeats, sharding,
                           simhash, token_counts, toxicity, url_rules)
from urbanlens.sources.tables import read_table

BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTED_TOKENIZER = "piece_bpe_32k.model"
# Documents with more tokens do not fit a model's context.
CONTEXT = 4096
# The token after each document, and the tokens of a training sequence.
END_ID = 1
WINDOW = 2048
SHARDS = 16
# Documents scoring at least this count as toxic.
TOXIC_FROM = 0.7

# Pages of these hosts and paths are taken or refused; the longest fitting rule decides.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good: doc_id, quality."""
    return quality.score_quality(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic: doc_id, held_out, score, predicted.

    A third of the ids is held out: their labels are never learned from, so
    their scores show how well the model does on new documents.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.learn(spark, documents, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.find_copies(spark, read_table(spark, data_dir, "documents"))


def byte_pair_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return byte_pairs.digest_codes(spark, read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_PAIR_RANKS))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_vectors(spark, read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(spark, read_table(spark, data_dir, "documents"), tokenizer_file(PACKING_TOKENIZER), END_ID, WINDOW)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that lie sharded by source, moved as little as possible into shards of nearly equal bytes.

    Shards that gain or lose documents are written anew, and their rows describe what the new files hold.
    """
    by_source = F.pmod(F.crc32(F.col("source").cast("binary")), F.lit(SHARDS))
    placed = sharding.move_documents(spark, read_table(spark, data_dir, "documents"), by_source, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash over three-word shingles differs in at most two bits."""
    return simhash.near_duplicates(spark, read_table(spark, data_dir, "documents"), shingle=3, budget=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without the 200-byte strings that occur more than once."""
    cut = repeats.remove_repeats(spark, read_table(spark, data_dir, "documents"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether it is too long for a model's context."""
    counts = token_counts.prefix_counts(spark, read_table(spark, data_dir, "documents"), tokenizer_file(COUNTED_TOKENIZER))
    total = token_counts.tokens_of("counts")
    return counts.select("doc_id", "n_bytes", total.alias("n_tokens"), (total > CONTEXT).alias("over_limit"))


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document checked against the manifest of all of them.

    To show that changes are noticed, the copy that is checked has a fifth of
    the texts in lower case.
    """
    documents = read_table(spark, data_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.when(altered, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    fields = ("doc_id", "source", "lang", "n_chars")
    return manifest.verify(spark, documents.select("source", "doc_id", manifest.record_digest(*fields, "text").alias("leaf"),
                                                   manifest.record_digest(*fields, text).alias("current")))


def fill_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document becomes a fill-in-the-middle example, with digests of the example and of the text restored from it."""
    examples = fill_middle.fill_middle(read_table(spark, data_dir, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(fill_middle.restored("output", "form"), 256).alias("restored_sha256"))
