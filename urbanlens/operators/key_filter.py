"""Leaving out most rows without a partner before a join or a grouping moves them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20  # of 64 bits each; no more rows than this are broadcast, however many keys there are


def _place(key: str) -> tuple[Column, Column]:
    """The word that stands for a key, and the key's four bits in it."""
    digest = F.xxhash64(key)
    mask = F.lit(0).cast("bigint")
    for start in (40, 46, 52, 58):
        bit = F.shiftrightunsigned(digest, start).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    return digest.bitwiseAND(F.lit(WORDS - 1)), mask


def with_likely_partner(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``others``; no row with a partner is lost.

    Each key of ``others`` sets four bits of a bitmap of fixed size, which
    every task gets, so rows are tested where they are read.  A row without a
    partner stays if its bits are all set by other keys: a later step has to
    cope with such rows.
    """
    word, mask = _place(key)
    bits = others.select(word.alias("_word"), mask.alias("_mask")).groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))
    return rows.join(F.broadcast(bits), (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask), "left_semi")
