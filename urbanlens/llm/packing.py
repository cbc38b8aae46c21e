"""Packing documents into fixed windows by non-negative least squares.

A document's tokens first fill whole windows; what is left over is its tail.
Tails are packed by patterns: short combinations of tail lengths that fill a
window exactly.  Non-negative least squares finds how often to repeat each
pattern so that together they use up the histogram of tail lengths.  The
repeats are rounded to what the histogram holds, and the tails that no
pattern takes are packed greedily one after another, cut at window ends.

The histogram and the patterns depend on the window alone, so solving costs
the same for any corpus.  Everything per document happens in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from urbanlens.llm.common import (identified_texts, identifies_rows, in_slices, numbered_rows, stored, with_running_total,
                                  worker_state)

# Encoded words kept by a worker for reuse, in two generations: words not met again during one of them are forgotten.
CACHED_WORDS = 500_000
LONGEST_CACHED = 40
ITERATIONS = 400


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordCodes(dict):
    """Token ids per word, little-endian unsigned 32-bit; a new word is encoded when first looked up.

    The tokenizer must treat spaces and line feeds as breaks that leave no
    token of their own, and a letter and a full stop or comma as parted.
    Words of Latin letters go straight to the vocabulary's merges where that
    gives what the whole tokenizer gives; all others take the whole way.
    """

    letters = _byte_letters()
    probes = ("word", "Word", "Straße", "Élève", "ñandú", "Øre", "x")

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.merges = self.tokenizer.model.tokenize
        self.direct = all(self._merged(w) == self._whole(w) for w in self.probes)

    def _merged(self, word: str) -> bytes:
        seen = word.lower().encode().decode("latin-1").translate(self.letters)
        return b"".join([token.id.to_bytes(4, "little") for token in self.merges(seen)])

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        # Some capitals have a small form of letter and accent; those take the whole way.
        if word in self.older:
            code = self.older[word]
        elif word[-1] in ".," and word[:-1].lower().isalpha():
            code = self[word[:-1]] + self[word[-1]]
        elif self.direct and max(word) < "\u0250" and word.lower().isalpha():
            code = self._merged(word)
        else:
            code = self._whole(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS // 2:
                self.older = dict(self)
                self.clear()
                self[""] = b""
            self[word] = code
        return code

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def tokenized(spark: SparkSession, documents: DataFrame, tokenizer_file: str, end_id: int,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit token ids, ``end_id`` last) and n_tokens."""
    spark.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rsplit("/", 1)[-1]
    texts = identified_texts(documents, id_col, text_col)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = SparkFiles.get(name)
        codes, end = worker_state((WordCodes, path), lambda: WordCodes(path)), np.uint32(end_id).tobytes()
        for batch in in_slices(batches):
            ids = [codes.encode(text) + end for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "n_tokens": [len(i) // 4 for i in ids]})

    return texts.mapInPandas(encode, f"doc_id {dict(texts.dtypes)['doc_id']}, ids binary, n_tokens long")


def window_patterns(window: int) -> np.ndarray:
    """Shallow combinations that fill a window: rows (a, times a, b, times b) with a * times + b * times = window.

    Each holds one length up to three times beside at most one other length.
    """
    rows = {(a, 1, window - a, 1) for a in range(1, window // 2 + window % 2)}
    for times in (2, 3):
        rows |= {(a, times, window - a * times, 1) for a in range(1, -(-window // times)) if window - a * times != a}
    rows |= {(window // n, n, 0, 0) for n in (2, 3, 4) if window % n == 0}
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def solve_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Whole repeat counts of the patterns that the histogram can supply.

    Minimises the squared distance between what the patterns use and the
    histogram over non-negative repeats, by multiplicative updates, then
    rounds each count in turn to what is left.
    """
    a, times_a, b, times_b = patterns.T
    size = len(histogram)

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(a, x * times_a, size) + np.bincount(b, x * times_b, size)

    def worth(h: np.ndarray) -> np.ndarray:
        return h[a] * times_a + h[b] * times_b

    target = histogram.astype(float)
    target[0] = 0
    x = np.minimum(target[a] / times_a, np.where(times_b > 0, target[b], np.inf) / np.maximum(times_b, 1)) / 2
    gain = worth(target)
    for _ in range(ITERATIONS):
        x *= gain / np.maximum(worth(used(x)), 1e-12)
    left, repeats = histogram.copy(), np.zeros(len(x), np.int64)
    for p in np.argsort(-x, kind="stable"):
        most = left[a[p]] // times_a[p]
        if times_b[p]:
            most = min(most, left[b[p]] // times_b[p])
        repeats[p] = min(round(x[p]), most)
        left[a[p]] -= repeats[p] * times_a[p]
        left[b[p]] -= repeats[p] * times_b[p]
    return repeats


def pattern_slots(patterns: np.ndarray, repeats: np.ndarray, window: int) -> list[tuple[int, ...]]:
    """For each tail length, which of its tails go where: (tail, first, past, times, sequence, offset).

    Tails of one length are numbered; those from ``first`` to before ``past``
    fill sequences from ``sequence`` on, ``times`` in each, from ``offset``.
    """
    taken = np.zeros(window, np.int64)
    slots, sequence = [], 0
    for (a, times_a, b, times_b), n in zip(patterns.tolist(), repeats.tolist()):
        if not n:
            continue
        for length, times, offset in ((a, times_a, 0), (b, times_b, a * times_a)):
            if times:
                slots.append((length, int(taken[length]), int(taken[length]) + n * times, times, sequence, offset))
                taken[length] += n * times
        sequence += n
    return slots


def lay_out(spark: SparkSession, lengths: DataFrame, window: int) -> DataFrame:
    """Pieces (doc_id, start, length, sequence_id, offset) for rows (doc_id, n_tokens).

    Whole windows come first, then pattern windows, then the greedy rest, of
    which only the last window can have room left.
    """
    lengths = lengths.withColumn("full", F.floor(F.col("n_tokens") / window)).withColumn("tail", F.col("n_tokens") % window)
    wholes = with_running_total(lengths.where("full > 0"), F.col("full"), "doc_id", "first_sequence")
    whole = wholes.select("doc_id", "first_sequence", F.explode(F.sequence(F.lit(0).cast("long"), F.col("full") - 1)).alias("k")).select(
        "doc_id", (F.col("k") * window).alias("start"), F.lit(window).cast("long").alias("length"),
        (F.col("first_sequence") + F.col("k")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    tails = lengths.where("tail > 0").select("doc_id", "tail", (F.col("full") * window).alias("start"))
    histogram = np.zeros(window, np.int64)
    for tail, n in tails.groupBy("tail").count().collect():  # fewer rows than the window has tokens
        histogram[tail] = n
    patterns = window_patterns(window)
    repeats = solve_repeats(patterns, histogram)
    n_whole = lengths.agg(F.coalesce(F.sum("full"), F.lit(0))).scalar()
    slots = spark.createDataFrame(pattern_slots(patterns, repeats, window),
                                  "tail long, first long, past long, times long, sequence long, at long")
    ranked = with_running_total(tails, F.lit(1), "doc_id", "rank", ("tail",))
    within = (ranked["tail"] == slots["tail"]) & (ranked["rank"] >= slots["first"]) & (ranked["rank"] < slots["past"])
    placed = stored(spark, ranked.join(F.broadcast(slots), within, "left").select(  # at most two slots per pattern
        "doc_id", "start", ranked["tail"].alias("length"),
        (F.col("sequence") + F.expr("(rank - first) div times") + F.lit(n_whole)).alias("sequence_id"),
        (F.col("at") + (F.col("rank") - F.col("first")) % F.col("times") * ranked["tail"]).alias("offset")), "placed-tails")

    first_rest = n_whole + int(repeats.sum())
    rest = with_running_total(placed.where("sequence_id is null").drop("sequence_id", "offset"), F.col("length"), "doc_id", "at")
    room = F.least(F.col("length"), window - F.col("at") % window)  # a tail is shorter than a window: two pieces at most
    cut = F.array(F.struct(F.lit(0).cast("long").alias("skip"), room.alias("n")), F.struct(room.alias("skip"), (F.col("length") - room).alias("n")))
    greedy = rest.select("doc_id", "start", "at", F.explode(cut).alias("piece")).where("piece.n > 0").select(
        "doc_id", (F.col("start") + F.col("piece.skip")).alias("start"), F.col("piece.n").alias("length"),
        (F.floor((F.col("at") + F.col("piece.skip")) / window) + first_rest).alias("sequence_id"),
        ((F.col("at") + F.col("piece.skip")) % window).alias("offset"))
    return whole.union(placed.where("sequence_id is not null")).union(greedy)


def pack(spark: SparkSession, documents: DataFrame, tokenizer_file: str, end_id: int, window: int = 2048,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of tokenized documents and the sequences of at most ``window`` tokens that they fill.

    Columns: doc_id, start (tokens of the document before the piece), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.
    Every token lies in exactly one piece.  Null and empty texts consist of
    ``end_id`` alone.  Rows with a null id or one that occurs twice are packed
    like all others; their pieces carry that id.  Columns besides id and text
    are not read.
    """
    texts = identified_texts(documents, id_col, text_col)
    if not identifies_rows(texts):
        rows = numbered_rows(spark, texts)
        pieces = pack(spark, rows.drop("doc_id"), tokenizer_file, end_id, window, "_row")
        return pieces.withColumnRenamed("doc_id", "_row").join(rows.select("_row", "doc_id"), "_row").select(*pieces.columns)
    coded = stored(spark, tokenized(spark, texts, tokenizer_file, end_id), "token-ids")
    pieces = lay_out(spark, coded.select("doc_id", "n_tokens"), window)
    return pieces.join(coded, "doc_id").select(
        "doc_id", "start", "length",
        F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        F.col("n_tokens").alias("doc_tokens"), "sequence_id", "offset")
