"""Byte-level BPE encoding and decoding with a rank queue under a hierarchical bitmap.

Merging a pre-token keeps its parts in a doubly linked list.  Every adjacent
pair that the vocabulary can merge waits in the bucket of its merge rank, and
a two-level bitmap over the ranks tells by find-first-set which bucket is next.  An entry whose parts have changed since it was queued is stale and is
skipped when its turn comes.  So a merge costs a few bit operations and one
bucket operation, also in pre-tokens of millions of bytes, where rescanning
all pairs after each merge would take quadratic time.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from urbanlens.llm.common import identified_texts, in_slices, map_rows, worker_state

# How the rank files' vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces kept by a worker for reuse, about 230 bytes each, in two generations: those not met again during one
# of them are forgotten, which costs time only.
CACHED_PIECES = 1_000_000
LONGEST_CACHED = 40
# Ranks under one bit of the upper bitmap, as a power of two.
WORD_BITS = 8


class BytePairCodec:
    """Encodes texts to token ids and ids back to bytes by a table of merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.crowded = regex.compile(r" \s|\s | \Z").search
        self.cache: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.low = [0] * ((max(self.bytes_of) >> WORD_BITS) + 1)  # the lower bitmap; all zero between merges

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one pre-token: the lowest rank merges first, then the leftmost pair."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        size = len(piece)
        rank_of, low, in_word = ranks.get, self.low, (1 << WORD_BITS) - 1
        after = list(range(1, size + 1))  # where the part that starts here ends
        before = list(range(-1, size))  # where the part before this one starts
        waits: list[int | None] = [None] * size  # merge rank of the part that starts here with the next
        buckets: dict[int, list[int]] = {}
        top = 0
        changed: Iterable[int] = range(size - 1)
        while True:
            for at in changed:
                middle = after[at]
                waits[at] = rank = rank_of(piece[at:after[middle]]) if middle < size else None
                if rank is None:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], at)
                else:
                    buckets[rank] = [at]
                    word = rank >> WORD_BITS
                    low[word] |= 1 << (rank & in_word)
                    top |= 1 << word
            if not top:
                break
            word = (top & -top).bit_length() - 1
            bits = low[word]
            rank = word << WORD_BITS | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            at = heappop(bucket)
            if not bucket:
                del buckets[rank]
                low[word] = bits = bits & (bits - 1)
                if not bits:
                    top &= top - 1
            if waits[at] != rank:
                changed = ()  # stale: a part was merged away or has grown
                continue
            middle = after[at]
            after[at] = end = after[middle]
            before[end] = at
            waits[middle] = None
            changed = (at, before[at]) if at else (at,)
        ids, at = [], 0
        while at < size:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return tuple(ids)

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        ids = self.older.get(piece) or self.merge(piece.encode())
        if len(piece) <= LONGEST_CACHED:
            if len(self.cache) >= CACHED_PIECES // 2:
                self.older, self.cache = self.cache, {}
            self.cache[piece] = ids
        return ids

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids: list[int] = []
        for piece in self.split(chunk):
            ids += self.cache.get(piece) or self._encode_piece(piece)
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, every match of the split pattern merged by itself.

        Where single spaces part the words, no match crosses from before a
        space to behind it, so each space with its word is looked up at once.
        """
        if not text:
            return []
        if self.crowded(text):
            chunks = self.split(text)
        else:
            first, *others = text.split(" ")
            chunks = [first, *(" " + word for word in others)] if first else [" " + word for word in others]
        ids: list[int] = []
        encode = self._encode_chunk
        for chunk in chunks:
            ids += self.cache.get(chunk) or encode(chunk)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def encode_documents(spark: SparkSession, documents: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, ids (array of int), decoded (the bytes that the ids stand for).

    Null and empty texts have no ids.  ``rank_file`` is read on the driver's
    machine and sent to the executors once.
    """
    texts = identified_texts(documents, id_col, text_col)
    return map_rows(texts, _coder(spark, rank_file, pattern, lambda codec, ids: (ids, codec.decode(ids))),
                    "ids array<int>, decoded binary")


def digest_codes(spark: SparkSession, documents: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are lowercase hex SHA-256 of the decimal ids joined by a space
    and of the decoded bytes, for comparing corpora without moving their ids.
    """
    def digests(codec: BytePairCodec, ids: list[int]) -> tuple[int, str, str]:
        return (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(codec.decode(ids)).hexdigest())

    texts = identified_texts(documents, id_col, text_col)
    return map_rows(texts, _coder(spark, rank_file, pattern, digests),
                    "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _coder(spark: SparkSession, rank_file: str, pattern: str, result):
    """A ``mapInPandas`` function that gives ``result(codec, ids)`` for every text."""
    spark.sparkContext.addFile(rank_file)
    name = rank_file.rsplit("/", 1)[-1]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = SparkFiles.get(name)
        codec = worker_state((BytePairCodec, path, pattern), lambda: BytePairCodec.from_file(path, pattern))
        for batch in in_slices(batches):
            rows = [(doc_id, *result(codec, codec.encode(text))) for doc_id, text in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame(rows)

    return encode
