"""Exact search for the list entry with the smallest edit distance, without comparing every pair.

An edit changes at most two of a text's overlapping character pairs.  So if
an entry lies within distance d of a text, then of any 2d + 1 pairs of the
text at least one occurs in the entry as well, and looking up the rarest ones
finds every such entry.  Two look-ups follow each other:

1. a few of the rarest pairs give some near entry, whose distance d is an
   upper bound;
2. the 2d + 1 rarest pairs give all entries that may be nearer.  Where text
   and entry are too short for this to hold, entries are looked up by length.

A misspelt value meets a handful of entries; a value unlike all entries meets
more of them, and still gets its nearest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rare pairs looked up to find a first near entry.
FIRST_LOOKUPS = 2


def character_pairs(text: Column) -> Column:
    """All overlapping pairs of characters, the ends marked, so that n characters give n + 1 pairs."""
    marked = F.concat(F.lit("\x02"), text, F.lit("\x03"))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda at: F.substring(marked, at, F.lit(2)))


def _length_key(length: Column) -> Column:
    return F.concat(F.lit("length "), length.cast("string"))


def nearest_entries(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Per distinct (list_name, text): suggestion (its nearest entry) and distance.

    ``entries`` has list_name and entry.  The distance is the least number of
    characters to insert, delete or replace; of equally near entries the first
    by character code is taken.  Both are null for a list without entries.
    """
    listed = entries.where(F.col("entry") != "").select("list_name", "entry").distinct()
    keys = F.array_append(F.array_distinct(character_pairs(F.col("entry"))), _length_key(F.length("entry")))
    index = listed.select("list_name", "entry", F.explode(keys).alias("_key"))
    shares = index.groupBy("list_name", "_key").agg(F.count(F.lit(1)).alias("_entries"))
    lengths = listed.groupBy("list_name").agg(F.min(F.length("entry")).alias("_shortest"),
                                              F.max(F.length("entry")).alias("_longest"))

    # Each text with its pairs, the rarest among the entries first.
    pairs = texts.select("list_name", "text").distinct().withColumn("_key", F.explode(character_pairs(F.col("text"))))
    rarity = F.sort_array(F.collect_list(F.struct(F.coalesce("_entries", F.lit(0)).alias("entries"), F.col("_key").alias("key"))))
    ranked = pairs.join(shares, ["list_name", "_key"], "left").groupBy("list_name", "text").agg(rarity.alias("_pairs"))

    def occurring(pairs: Column) -> Column:
        return F.array_distinct(F.transform(F.filter(pairs, lambda pair: pair["entries"] > 0), lambda pair: pair["key"]))

    def looked_up(rows: DataFrame, wanted: Column) -> DataFrame:
        return rows.withColumn("_key", F.explode_outer(wanted)).join(index, ["list_name", "_key"], "left")

    distance = F.levenshtein("text", "entry")
    first = looked_up(ranked, F.slice(occurring(F.col("_pairs")), 1, FIRST_LOOKUPS))
    bounded = (first.groupBy("list_name", "text").agg(F.min(distance).alias("_found"), F.any_value("_pairs").alias("_pairs"))
               .join(lengths, "list_name", "left"))
    # No distance exceeds the longer of the two lengths.
    bound, size = F.col("_bound"), F.length("text")
    bounded = bounded.withColumn("_bound", F.least("_found", F.greatest(size, F.col("_shortest"))))
    low, high = F.greatest(size - bound, F.col("_shortest")), F.least(size + bound, 2 * bound - 1, F.col("_longest"))
    by_length = F.when((size < 2 * bound) & (low <= high), F.transform(F.sequence(low, high), _length_key))
    by_pair = occurring(F.slice("_pairs", F.lit(1), 2 * F.coalesce(bound, F.lit(0)) + 1))
    candidates = looked_up(bounded, F.concat(by_pair, F.coalesce(by_length, F.array().cast("array<string>"))))
    near = F.when(F.abs(F.length("entry") - size) <= bound, F.struct(distance.alias("distance"), "entry"))
    return candidates.groupBy("list_name", "text").agg(F.min(near).alias("_best")).select(
        "list_name", "text", F.col("_best.entry").alias("suggestion"), F.col("_best.distance").alias("distance"))
