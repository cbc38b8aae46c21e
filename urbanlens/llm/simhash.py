"""SimHash near-duplicate groups by a binary trie self-join.

Distinct fingerprints form a binary trie.  Two nodes of equal depth are
walked down together, adding up the bits in which their paths differ, and a
pair of nodes is given up as soon as that exceeds the error budget, so no
fingerprint is compared outside its neighbourhood.

To deal the walk out to tasks, the bits are cut into one block more than the
budget: two fingerprints within the budget agree in at least one whole block.
One trie is built per block, with that block's bits first, and each of its
nodes below the block is joined with itself only.  Every fingerprint thus
travels a fixed number of times, however many there are.  A node that holds
very many fingerprints is cut by further blocks in the same way.  The links
are thinned to a spanning forest, and connected components are then found by
rounds of star contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.llm.common import free_worker_state, identified_texts, in_slices, map_rows, stored

SEED = 42
# Fingerprints given to a task, on average.
TASK_ROWS = 5_000
# A node with more fingerprints than this is cut further.
CROWDED = 2_000
# Free bits below which a node is never cut: they bound what it can hold.
FEW_BITS = 20
# Node pairs walked at once in a task; bounds its memory.
FRONTIER = 200_000
# Shingles whose bits are counted at once.
BLOCK = 65_536


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text over its word shingles, repeats included; 0 without words."""
    words = text.encode().lower().split()  # bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    runs = [words[k:] for k in range(shingle)]
    shingles = map(b" ".join, zip(*runs)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at:at + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def with_fingerprints(documents: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint; the fingerprint is a long with the unsigned value's bits."""
    texts = identified_texts(documents, id_col, text_col)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker_state()
        for batch in in_slices(batches):
            marks = np.array([fingerprint(text, shingle) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": marks.view(np.int64)})

    return map_rows(texts, mark, "fingerprint long")


def node_links(marks: np.ndarray, depth: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct sorted fingerprints that share their first ``depth`` bits and differ in at most ``budget``."""
    nodes = marks >> np.uint64(64 - depth) if depth else np.zeros(len(marks), np.uint64)
    first = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]])) if len(marks) else np.zeros(0, int)
    last = np.append(first[1:], len(marks))
    start = np.stack([first, last, first, last, np.zeros(len(first), int)], axis=1)[last - first > 1]
    stack = [(depth, start)]
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > FRONTIER:
            stack += [(depth, pairs[at:at + FRONTIER]) for at in range(0, len(pairs), FRONTIER)]
            continue
        small = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2]) <= 16
        if depth == 64:
            small[:] = True
        leaves = pairs[small]
        if len(leaves):
            wide, high = leaves[:, 3] - leaves[:, 2], leaves[:, 1] - leaves[:, 0]
            sizes = wide * high
            owner = np.repeat(np.arange(len(leaves)), sizes)
            k = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            a, b = leaves[owner, 0] + k // wide[owner], leaves[owner, 2] + k % wide[owner]
            near = (np.bitwise_count(marks[a] ^ marks[b]) <= budget) & (a < b)
            if near.any():
                yield a[near], b[near]
        pairs = pairs[~small]
        if not len(pairs):
            continue
        bit = np.uint64(63 - depth)
        cuts = []
        for lo, hi in ((pairs[:, 0], pairs[:, 1]), (pairs[:, 2], pairs[:, 3])):
            # The first member of the node whose next bit is set.
            prefix = (marks[lo] >> bit >> np.uint64(1) << np.uint64(1) | np.uint64(1)) << bit
            cuts.append(np.clip(np.searchsorted(marks, prefix), lo, hi))
        (a0, a2, b0, b2, differing), (a1, b1) = pairs.T, cuts
        # A node joined with itself meets its two halves once.
        children = [np.stack(x, axis=1) for x in (
            (a0, a1, b0, b1, differing), (a1, a2, b1, b2, differing), (a0, a1, b1, b2, differing + 1),
            np.where(a0 == b0, 0, (a1, a2, b0, b1, differing + 1)))]
        children = np.concatenate(children)
        keep = (children[:, 4] <= budget) & (children[:, 1] > children[:, 0]) & (children[:, 3] > children[:, 2])
        stack.append((depth + 1, children[keep]))


def spanning_links(size: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """Enough of the links between ``size`` members to keep them connected as they are."""
    parent = list(range(size))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for a, b in links:
        for x, y in zip(a.tolist(), b.tolist()):
            i, j = root(x), root(y)
            if i != j:
                parent[max(i, j)] = min(i, j)
                kept.append((x, y))
    return kept


def turned_bits(mark: Column, fixed: int, by: int) -> Column:
    """``mark`` with the bits after its first ``fixed`` ones rotated left by ``by``."""
    free = 64 - fixed
    low = F.lit((1 << free) - 1 if fixed else -1)
    tail = mark.bitwiseAND(low)
    return (mark.bitwiseAND(F.bitwise_not(low)).bitwiseOR(F.shiftleft(tail, by).bitwiseAND(low))
            .bitwiseOR(F.shiftrightunsigned(tail, free - by) if by else F.lit(0).cast("long")))


def near_links(spark: SparkSession, marks: DataFrame, budget: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within ``budget`` bits of each other.

    ``marks`` has one row per distinct ``fingerprint``.
    """
    tasks = 1 + marks.count() // TASK_ROWS
    rows = marks.select("fingerprint", F.col("fingerprint").alias("turned"), F.lit(0).alias("trie"))
    fixed, dealt = 0, []
    while True:
        width = (64 - fixed) // (budget + 1)
        ways = [F.struct((F.col("trie") * (budget + 1) + k).alias("trie"), turned_bits(F.col("turned"), fixed, k * width).alias("turned"))
                for k in range(budget + 1)]
        fixed += width
        rows = (rows.select("fingerprint", F.explode(F.array(*ways)).alias("way")).select("fingerprint", "way.*")
                .withColumn("node", F.shiftrightunsigned("turned", 64 - fixed) if fixed else F.lit(0).cast("long")))
        crowded = None
        if width and 64 - fixed > FEW_BITS:
            crowded = stored(spark, rows.groupBy("trie", "node").count().where(F.col("count") > CROWDED).select("trie", "node"),
                             "crowded-nodes")
        done = crowded is None or crowded.isEmpty()
        calm = rows if done else rows.join(crowded, ["trie", "node"], "left_anti")
        dealt.append(calm.select(F.lit(fixed).alias("depth"), "trie", F.pmod(F.xxhash64("node"), F.lit(tasks)).alias("task"),
                                 "fingerprint", "turned"))
        if done:
            break
        rows = stored(spark, rows.join(crowded, ["trie", "node"], "left_semi").select("fingerprint", "turned", "trie"), "crowded")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        turned = group["turned"].to_numpy().view(np.uint64)
        order = np.argsort(turned)
        found = node_links(turned[order], int(group["depth"].iloc[0]), budget)
        pairs = np.array(spanning_links(len(order), found), np.int64).reshape(-1, 2)
        ends = group["fingerprint"].to_numpy()[order][pairs]
        return pd.DataFrame({"a": ends[:, 0], "b": ends[:, 1]})

    return reduce(DataFrame.union, dealt).groupBy("depth", "trie", "task").applyInPandas(link, "a long, b long")


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Members of linked groups: node, root (the smallest node of its group).

    Star contraction: each round ties every node's larger neighbours, then its
    smaller ones, to the smallest node around it, until nothing changes.
    Nodes are compared as they are, so ``root`` is the group's smallest value.
    """
    links = stored(spark, links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   "links")
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        large = stored(spark, large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        small = stored(spark, small, "links")
        # Done when every node has one link and no node is both an end and a root.
        many = small.groupBy("u").count().where("count > 1").select("u")
        chained = small.select("u").join(small.select(F.col("v").alias("u")), "u", "left_semi")
        if many.union(chained).isEmpty():
            return small.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                small.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        links = small


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle: int = 3, budget: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most ``budget`` bits are linked,
    and ``component_id`` is the smallest id reachable over links.  Texts
    without words, null ones included, have fingerprint zero and are linked
    like any other.  Columns besides id and text are not read.
    """
    marked = stored(spark, with_fingerprints(documents, shingle, id_col, text_col), "fingerprints")
    marks = stored(spark, marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected(spark, near_links(spark, marks, budget))
    placed = marks.join(groups, marks["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
