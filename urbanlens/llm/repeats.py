"""Removing long repeated passages by prefix-free parsing.

A byte goes when some string of ``length`` bytes that covers it also starts
anywhere else in the corpus.  Finding those strings takes an order of all
suffixes of the corpus; parsing makes that affordable for repetitive text:

1. A rolling hash runs over each text.  In every window of ``length`` bytes
   the place with the smallest hash is a trigger.  Equal windows have their
   trigger at the same place, so equal passages are cut into equal phrases: a
   phrase is the stretch of all windows that share one trigger.
2. The dictionary holds each distinct phrase once, with its number of
   occurrences in the parse.  All windows of a phrase that occurs twice are
   repeated, and its copies need no further look.
3. What is left are phrases alike in their trigger but not in full: the ends
   of repeated passages.  The suffixes of these dictionary entries are sorted
   by their bytes, and neighbours that agree in their first ``length`` bytes
   are repeated.

Phrases overlap by ``length`` - 1 bytes, so every string of ``length`` bytes
lies in one phrase whole.  Suffixes that agree up to the end of their phrase
are therefore repeated already, and the parse never has to decide their order.

Triggers only deal out the work: a collision of their hashes brings unlike
phrases together and changes no result.  Phrases count as the same when their
128-bit digests agree.  Everything shuffled is a count, a phrase's place or one
phrase per dictionary entry.  A trigger whose entries would not fit one task
has digests of its suffixes spread over the cluster instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from urbanlens.llm.common import identified_texts, identifies_rows, in_slices, numbered_rows, stored, worker_state

# Bytes hashed at once; the low bits of a trigger's rank hold its place among them.
BLOCK = 1 << 20
# Bytes that decide on a trigger.
GRAM = 32
# Dictionary entries whose suffixes one task orders.
ENTRIES = 10_000
DIGEST_BYTES = 16

WRAP = 1 << 64
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class RollingHash:
    """64-bit hashes of all stretches of one size in a block, after one pass over it."""

    letters = np.random.default_rng(7).integers(0, WRAP - 1, 256, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        self.up, self.down = worker_state((RollingHash, BLOCK), lambda: (
            _powers(BASE, BLOCK + 1), _powers(pow(BASE, -1, WRAP), BLOCK + 1)))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.down[:len(data)], out=self.sums[1:])

    def all_of(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each place on."""
        count = max(0, len(self.sums) - size)
        return _mix((self.sums[size:] - self.sums[:count]) * self.up[:count])


def _sliding_least(values: np.ndarray, span: int) -> np.ndarray:
    size = 1
    while 2 * size <= span:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = span - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def digests(data: bytes, first: np.ndarray, past: np.ndarray) -> np.ndarray:
    """Digests of stretches of ``data``, each as two integers."""
    found = b"".join([blake2b(data[a:b], digest_size=DIGEST_BYTES).digest() for a, b in zip(first.tolist(), past.tolist())])
    return np.frombuffer(found, np.int64).reshape(-1, 2)


def parse_block(block: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of the texts that begin at ``starts``: text, place in it, number of windows, trigger, digest."""
    data = np.frombuffer(block, np.uint8)
    if len(data) < length:
        return *(np.zeros(0, np.int64) for _ in range(4)), np.zeros((0, 2), np.int64)
    grams = RollingHash(data).all_of(min(GRAM, length))
    low = np.uint64(BLOCK - 1)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    trigger = (_sliding_least(ranked, length - min(GRAM, length) + 1) & low).astype(np.int64)
    ends = np.append(starts[1:], len(data))
    text = np.repeat(np.arange(len(starts)), ends - starts)[:len(trigger)]
    whole = np.arange(len(trigger)) + length <= ends[text]  # windows must not run into the next text
    breaks = np.ones(len(trigger), bool)
    breaks[1:] = (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(breaks)
    windows = np.diff(np.append(first, len(trigger)))
    first, windows = first[whole[first]], windows[whole[first]]
    return (text[first], first - starts[text[first]], windows, grams[trigger[first]].view(np.int64),
            digests(block, first, first + windows - 1 + length))


def _blocks(ids: list, texts: list[bytes], length: int) -> Iterator[tuple[list, list[int], list[bytes]]]:
    """Texts gathered into blocks; those over half a block come in parts that overlap by ``length`` - 1 bytes."""
    step = BLOCK // 2
    owners, offsets, parts, size = [], [], [], 0
    for doc_id, text in zip(ids, texts):
        for offset in range(0, max(1, len(text) - length + 1), step):
            part = text[offset:offset + step + length - 1]
            if size + len(part) > BLOCK:
                yield owners, offsets, parts
                owners, offsets, parts, size = [], [], [], 0
            owners.append(doc_id)
            offsets.append(offset)
            parts.append(part)
            size += len(part)
    yield owners, offsets, parts


def parse(texts: DataFrame, length: int) -> DataFrame:
    """The parse: doc_id, at (byte offset), windows, trigger, and the phrase's digest as ``phrase`` and ``check``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            for owners, offsets, parts in _blocks(list(batch["doc_id"]), [t.encode() for t in batch["text"]], length):
                sizes = np.array([len(p) for p in parts])
                text, at, windows, trigger, phrase = parse_block(
                    b"".join(parts), np.cumsum(sizes) - sizes, length)
                yield pd.DataFrame({"doc_id": pd.Series(owners)[text].array, "at": at + np.array(offsets)[text],
                                    "windows": windows, "trigger": trigger, "phrase": phrase[:, 0], "check": phrase[:, 1]})

    return texts.mapInPandas(run, f"doc_id {dict(texts.dtypes)['doc_id']}, at int, windows int, trigger long, "
                                  "phrase long, check long")


def entry_texts(texts: DataFrame, entries: DataFrame, length: int) -> DataFrame:
    """``entries`` (trigger, copies, doc_id, at, windows) with their bytes in ``data``."""
    wanted = entries.groupBy("doc_id").agg(F.collect_list(F.struct("at", "windows", "trigger", "copies")).alias("entries"))
    held = texts.select("doc_id", F.encode("text", "UTF-8").alias("bytes")).join(wanted, "doc_id")
    each = held.select("doc_id", "bytes", F.explode("entries").alias("e"))
    return each.select("doc_id", "e.*", F.expr(f"substring(bytes, e.at + 1, e.windows + {length - 1})").alias("data"))


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """A key for every place that sorts as the ``length`` bytes from there on do, with equal keys for equal bytes only.

    Keys of a few bytes are replaced by their ranks, and the ranks of several
    places in a row make the key of a longer stretch.  Places less than
    ``length`` bytes from the end get keys without meaning.
    """
    known = min(8, length)
    keys, padded = np.zeros(len(data), np.uint64), np.append(data, np.zeros(length, np.uint8))
    for k in range(known):
        keys = keys << np.uint64(8) | padded[k:k + len(data)]
    while known < length:
        ranks = np.unique(keys, return_inverse=True)[1].astype(np.uint64)
        bits = max(1, int(ranks.max()).bit_length())
        padded = np.append(ranks, np.zeros(length, np.uint64))
        keys, reach = ranks, known
        for _ in range(64 // bits - 1):
            step = min(reach, length - known)
            keys = keys << np.uint64(bits) | padded[step:step + len(data)]
            reach = step + known
            if reach == length:
                break
        known = reach
    return keys


def _places(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry number and place in it of every window of entries that have so many."""
    own = np.repeat(np.arange(len(windows)), windows)
    return own, np.arange(len(own)) - np.repeat(np.cumsum(windows) - windows, windows)


def repeated_windows(entries: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Entry number and place of all strings of ``length`` bytes that start more than once in ``entries``."""
    sizes = np.array([len(e) for e in entries], np.int64)
    entry, place = _places(np.maximum(sizes - length + 1, 0))
    if not len(entry):
        return entry, place
    keys = suffix_order(np.frombuffer(b"".join(entries), np.uint8), length)[(np.cumsum(sizes) - sizes)[entry] + place]
    order = np.argsort(keys)
    alike = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    repeated = np.zeros(len(keys), bool)
    repeated[order[alike]] = repeated[order[alike + 1]] = True
    return entry[repeated], place[repeated]


def _runs(doc_id: pd.Series, start: np.ndarray, entry: np.ndarray, length: int) -> pd.DataFrame:
    """Spans of removed bytes for repeated windows, given in order of entry and place."""
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1] + 1) | (entry[1:] != entry[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1 if len(first) else first
    return pd.DataFrame({"doc_id": doc_id.iloc[entry[first]].array, "first": start[first], "past": start[last] + length})


def repeated_spans(spark: SparkSession, texts: DataFrame, length: int, entries_per_task: int = ENTRIES) -> DataFrame:
    """Byte spans (doc_id, first, past) covered by repeated strings; spans may overlap."""
    kind = dict(texts.dtypes)["doc_id"]
    parsed, phrase = parse(texts, length), ["phrase", "check"]
    # Stored, so that the join below deals out rows anew and a trigger found everywhere can be split over tasks.
    known = stored(spark, parsed.groupBy("trigger").count().where("count > 1").select("trigger"), "triggers")
    core = stored(spark, parsed.join(known, "trigger", "left_semi"), "parse")
    dictionary = stored(spark, core.groupBy("trigger", *phrase).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "at", "windows")).alias("place")), "dictionary")
    whole = core.join(dictionary.where("copies > 1").select(*phrase), phrase, "left_semi").select(
        "doc_id", F.col("at").alias("first"), (F.col("at") + F.col("windows") + (length - 1)).alias("past"))

    variants = dictionary.groupBy("trigger").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1")
    unlike = dictionary.join(variants, "trigger").select("trigger", "copies", "entries", "place.*")
    tasks = 1 + unlike.count() // entries_per_task
    crowded = F.col("entries") > entries_per_task
    few = entry_texts(texts, unlike.where(~crowded), length)

    def order(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("trigger", ignore_index=True)
        last = np.flatnonzero(np.append(np.diff(group["trigger"]) != 0, True)) + 1  # where a trigger's entries end
        sizes, found, at = np.cumsum(group["data"].map(len)).to_numpy(), [], 0
        while at < len(group):
            # Whole triggers, as many as fit a block, but one at least.
            fitting = last[(last > at) & (sizes[last - 1] - (sizes[at - 1] if at else 0) <= BLOCK)]
            past = fitting[-1] if len(fitting) else last[last > at][0]
            entry, place = repeated_windows(list(group["data"].iloc[at:past]), length)
            found.append((entry + at, place))
            at = past
        entry, place = (np.concatenate(x) for x in zip(*found))
        news = group["copies"].to_numpy()[entry] == 1  # the windows of copied phrases are known to be repeated
        entry, place = entry[news], place[news]
        return _runs(group["doc_id"], group["at"].to_numpy()[entry] + place, entry, length)

    ends = few.groupBy(F.pmod("trigger", F.lit(tasks)).alias("task")).applyInPandas(
        order, f"doc_id {kind}, first int, past int")
    spans = whole.union(ends)
    many = stored(spark, unlike.where(crowded), "crowded-entries")
    if many.isEmpty():
        return spans

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            sizes = batch["data"].map(len).to_numpy()
            entry, place = _places(batch["windows"].to_numpy(np.int64))
            first = (np.cumsum(sizes) - sizes)[entry] + place
            suffix = digests(b"".join(batch["data"]), first, first + length)
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[entry].array, "first": batch["at"].to_numpy()[entry] + place,
                                "suffix": suffix[:, 0], "check": suffix[:, 1]})

    suffixes = stored(spark, entry_texts(texts, many, length).mapInPandas(
        spread, f"doc_id {kind}, first int, suffix long, check long"), "suffixes")
    alike = suffixes.groupBy("suffix", "check").count().where("count > 1").select("suffix", "check")
    return spans.union(suffixes.join(alike, ["suffix", "check"], "left_semi").select(
        "doc_id", "first", (F.col("first") + length).alias("past")))


def remove_repeats(spark: SparkSession, documents: DataFrame, length: int = 200, id_col: str = "doc_id",
                   text_col: str = "text", entries_per_task: int = ENTRIES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept (the remaining bytes).

    Every byte covered by a ``length``-byte string that also starts anywhere
    else goes, all occurrences alike; matches never cross documents, and are
    judged on the texts as given.  Null counts as empty, and texts shorter
    than ``length`` stay whole.  Rows with a null id, or an id that others have
    too, are documents of their own.  Columns besides id and text are not read.
    """
    if not identifies_rows(documents, id_col):
        rows = numbered_rows(spark, documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
        cut = remove_repeats(spark, rows, length, "_row", "text", entries_per_task).withColumnRenamed("doc_id", "_row")
        return rows.select("_row", "doc_id").join(cut, "_row").drop("_row")
    texts = identified_texts(documents, id_col, text_col)
    spans = repeated_spans(spark, texts, length, entries_per_task)
    per_text = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "past")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data, kept, at, removed, runs = text.encode(), [], 0, 0, 0
                for first, past in sorted((s["first"], s["past"]) for s in found) if found is not None else ():
                    if first > at or not runs:
                        kept.append(data[at:first])
                        runs += 1
                        at = first
                    removed += max(0, past - at)
                    at = max(at, past)
                kept.append(data[at:])
                rows.append((doc_id, len(data), removed, runs, b"".join(kept)))
            yield pd.DataFrame(rows)

    return texts.join(per_text, "doc_id", "left").mapInPandas(
        cut, f"doc_id {dict(texts.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary")


@F.pandas_udf(StringType())
def whole_characters(data: pd.Series) -> pd.Series:
    """The text of UTF-8 bytes, without characters of which a cut left only a part."""
    return data.map(lambda b: b.decode("utf-8", "ignore"))
