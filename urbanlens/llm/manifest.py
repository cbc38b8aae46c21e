"""A Merkle manifest of a dataset, stored in blocks in van Emde Boas order.

Every document is a leaf digest.  The leaves of one group (a source) form a
tree in the order of their ids, and the groups' roots form a tree again, whose
root stands for the whole dataset.  Each node is the hash of up to ``FANOUT``
nodes below it.

A tree is cut into aligned subtrees of ``LEVELS`` levels of hashes.  One task
builds one such block and stores its digests in van Emde Boas order: the
upper half of the levels first, then each subtree below it, every part again
in that order.  Siblings so lie close together at every size of page or
cache, and plain arithmetic (:func:`address`) finds any node.  The roots of
the blocks are the leaves of the next tier of blocks, until one block holds
all.  A group with most of the documents is thus spread over as many tasks as
any others, and what is passed from tier to tier shrinks 4,096-fold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlens.llm.common import stored

FANOUT = 16
LEVELS = 3
BLOCK = FANOUT ** LEVELS
DIGEST = 32

# Above a node: level by level, the hex digests of its siblings before and after it.
PATH = "array<struct<before string, after string>>"
PATH_KIND = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def nodes_in(levels: int) -> int:
    """Nodes of a full tree with so many levels of nodes."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


@cache
def address(levels: int, depth: int, index: int) -> int:
    """Where node ``index`` of a depth (the root has depth 0) lies in a tree with so many levels of nodes."""
    if levels == 1:
        return 0
    upper = (levels + 1) // 2
    if depth < upper:
        return address(upper, depth, index)
    subtree, inner = divmod(index, FANOUT ** (depth - upper))
    return nodes_in(upper) + subtree * nodes_in(levels - upper) + address(levels - upper, depth - upper, inner)


class Block:
    """An aligned subtree over up to ``BLOCK`` consecutive leaves, as stored bytes."""

    def __init__(self, nodes: bytes | bytearray, leaves: int, height: int):
        self.nodes, self.leaves, self.height = nodes, leaves, height

    @classmethod
    def build(cls, leaves: list[str], height: int) -> Block:
        """Hash the leaves up to one root, over ``height`` levels however few they are."""
        block = cls(bytearray(), len(leaves), height)
        ends = [address(height + 1, depth, block.count(depth) - 1) + 1 for depth in range(height + 1)]
        block.nodes = bytearray(max(ends) * DIGEST)
        level = leaves
        for depth in range(height, -1, -1):
            for index, digest in enumerate(level):
                at = address(height + 1, depth, index) * DIGEST
                block.nodes[at:at + DIGEST] = bytes.fromhex(digest)
            level = [sha256_hex("".join(level[at:at + FANOUT])) for at in range(0, len(level), FANOUT)]
        return block

    def count(self, depth: int) -> int:
        """Nodes at a depth; the root has depth 0 and the leaves have ``height``."""
        return (self.leaves - 1) // FANOUT ** (self.height - depth) + 1

    def digest(self, depth: int, index: int) -> str:
        at = address(self.height + 1, depth, index) * DIGEST
        return self.nodes[at:at + DIGEST].hex()

    def paths(self) -> Iterator[list[dict]]:
        """Per leaf, its siblings on every level up to the block's root."""
        runs: dict[tuple[int, int], list[str]] = {}
        for leaf in range(self.leaves):
            path = []
            for depth in range(self.height, 0, -1):
                run, own = divmod(leaf // FANOUT ** (self.height - depth), FANOUT)
                if (depth, run) not in runs:
                    end = min(self.count(depth), (run + 1) * FANOUT)
                    runs[depth, run] = [self.digest(depth, i) for i in range(run * FANOUT, end)]
                nodes = runs[depth, run]
                path.append({"before": "".join(nodes[:own]), "after": "".join(nodes[own + 1:])})
            yield path


def fold(leaf: str, path: list[dict]) -> str:
    """The root that a leaf and its siblings give."""
    for level in path:
        leaf = sha256_hex(level["before"] + leaf + level["after"])
    return leaf


def numbered_leaves(spark: SparkSession, leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``position`` (from 0, in ``order``) and ``size`` of their ``group``.

    Rows are sorted over all tasks at once; only the number of rows that a
    task has of a group is summed in one place.
    """
    ranked = leaves.orderBy("group", *order).withColumn("_at", F.monotonically_increasing_id())
    ranked = stored(spark, ranked, "manifest-leaves").withColumn("_part", F.shiftright("_at", 33))
    counts = ranked.groupBy("group", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("_n").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select(F.col("group").alias("_group"), F.col("_part").alias("_in"),
                           (before - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("size"))
    same = F.col("group").eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in"))
    return (ranked.join(starts, same).withColumn("position", F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_group", "_in", "_shift"))


def height_of(size: int) -> int:
    """Levels of hashes of a block that belongs to a tree of so many leaves."""
    return next((h for h in range(LEVELS) if FANOUT ** h >= size), LEVELS)


def build_blocks(leaves: DataFrame) -> DataFrame:
    """Blocks over ``leaves`` (group, size, position, digest, item): group, size, block, nodes, root, items.

    ``items`` are what belongs to the leaves, in their order.
    """
    members = F.sort_array(F.collect_list(F.struct("position", "digest", "item")))
    grouped = (leaves.withColumn("block", F.floor(F.col("position") / BLOCK)).groupBy("group", "size", "block")
               .agg(members.alias("members"))
               .select("group", "size", "block", F.col("members.digest").alias("digests"), F.col("members.item").alias("items")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [Block.build(digests.as_py(), height_of(size.as_py()))
                      for digests, size in zip(batch["digests"], batch["size"])]
            yield pa.record_batch([batch["group"], batch["size"], batch["block"],
                                   pa.array([bytes(block.nodes) for block in blocks], pa.binary()),
                                   pa.array([block.digest(0, 0) for block in blocks], pa.string()), batch["items"]],
                                  ["group", "size", "block", "nodes", "root", "items"])

    kinds = dict(grouped.dtypes)
    return grouped.mapInArrow(build, f"group {kinds['group']}, size long, block long, nodes binary, root string, "
                                     f"items {kinds['items']}")


def build_tiers(spark: SparkSession, leaves: DataFrame, order: list[str]) -> list[DataFrame]:
    """The stored blocks of all groups' trees, from the leaves (group, digest, item) to where each group has one block."""
    tiers = [stored(spark, build_blocks(numbered_leaves(spark, leaves, order)), "manifest-blocks")]
    while not (parts := tiers[-1].where(F.col("size") > BLOCK)).isEmpty():
        roots = parts.select("group", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("position"),
                             F.col("root").alias("digest"), F.lit(None).cast("int").alias("item"))
        tiers.append(stored(spark, build_blocks(roots), "manifest-blocks"))
    return tiers


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """The root of every group's tree: group, root."""
    return reduce(DataFrame.unionByName, [tier.where(F.col("size") <= BLOCK).select("group", "root") for tier in tiers])


def matched(rows: DataFrame, key: str, others: DataFrame, other_key: str) -> DataFrame:
    """Rows joined to ``others`` by group (null is a group) and number."""
    others = others.withColumnsRenamed({"group": "_group", other_key: "_number"})
    same = F.col("group").eqNullSafe(F.col("_group")) & (F.col(key) == F.col("_number"))
    return rows.join(others, same).drop("_group", "_number")


def leaf_paths(blocks: DataFrame) -> DataFrame:
    """Per leaf of blocks that know the path ``above`` them: group, position, item, above, subroot."""
    kinds = dict(blocks.dtypes)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block, above in rows_and_blocks(batches):
            first = row["block"][0].as_py() * BLOCK
            yield pa.record_batch(
                [pa.array(row["group"].to_pylist() * block.leaves, row["group"].type),
                 pa.array(range(first, first + block.leaves), pa.int64()), row["items"].flatten(),
                 pa.array([path + above for path in block.paths()], PATH_KIND),
                 pa.array(row["subroot"].to_pylist() * block.leaves, pa.string())],
                ["group", "position", "item", "above", "subroot"])

    return blocks.mapInArrow(spread, f"group {kinds['group']}, position long, item {kinds['items'][6:-1]}, "
                                     f"above {PATH}, subroot string")


def rows_and_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Block, list[dict]]]:
    """Each row of block tables, with its block and the path above it."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1)
            leaves, height = len(row["items"][0]), height_of(row["size"][0].as_py())
            yield row, Block(row["nodes"][0].as_py(), leaves, height), row["above"][0].as_py()


def lowest_blocks(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest tier's blocks with the path ``above`` each, from that above every group's tree.

    ``tops`` has group, above and subroot.
    """
    below = None
    for tier in reversed(tiers):
        blocks = matched(tier.where(F.col("size") <= BLOCK), "block", tops.withColumn("_top", F.lit(0)), "_top")
        if below is not None:
            blocks = blocks.unionByName(matched(tier.where(F.col("size") > BLOCK), "block", below.drop("item"), "position"))
        below = leaf_paths(blocks)
    return blocks


def verify(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """Check documents against the manifest of their dataset.

    ``leaves`` has one row per document: source, doc_id, leaf (its recorded
    digest) and current (that of the copy to check).  Returns per document
    doc_id, leaf, subroot (the root of its source), root (of the dataset),
    proof_sha256 (the hash of all siblings on its way up), folded_root (the
    root that the current digest gives with these siblings) and verified.

    Sources are ordered as UTF-8 bytes, a missing one first, and documents by
    id, those without one first; rows that share an id are ordered by digest.
    An empty table has no root and gives no rows.
    """
    kind = dict(leaves.dtypes)["doc_id"]
    documents = leaves.select(F.col("source").alias("group"), F.col("leaf").alias("digest"),
                              F.struct("doc_id", "current").alias("item"))
    tiers = build_tiers(spark, documents, ["item.doc_id", "digest", "item.current"])
    subroots = tree_roots(tiers).select(F.lit(0).alias("group"), F.col("root").alias("digest"),
                                        F.struct(F.col("group").alias("source"), F.col("root").alias("subroot")).alias("item"))
    upper = build_tiers(spark, subroots, ["item.source"])
    whole = upper[0].select("group").distinct().select("group", F.array().cast(PATH).alias("above"),
                                                       F.lit(None).cast("string").alias("subroot"))
    tops = leaf_paths(lowest_blocks(upper, whole)).select(F.col("item.source").alias("group"), "above",
                                                          F.col("item.subroot").alias("subroot"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block, above in rows_and_blocks(batches):
            items, subroot = row["items"].flatten(), row["subroot"][0].as_py()
            root = fold(block.digest(0, 0), above)
            beyond = "".join(level["before"] + level["after"] for level in above)
            recorded, proofs, folded = [], [], []
            for leaf, (path, current) in enumerate(zip(block.paths(), items.field("current").to_pylist())):
                recorded.append(block.digest(block.height, leaf))
                proofs.append(sha256_hex("".join(level["before"] + level["after"] for level in path) + beyond))
                folded.append(fold(current, path + above))
            yield pa.record_batch([items.field("doc_id"), *(pa.array(column, pa.string()) for column in (
                recorded, [subroot] * len(items), [root] * len(items), proofs, folded))],
                ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    checked = lowest_blocks(tiers, tops).mapInArrow(
        check, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def record_digest(*fields: str | Column) -> Column:
    """The hash of a row's fields, each as its length in bytes and its text, or ``-`` for null."""
    texts = [(F.col(field) if isinstance(field, str) else field).cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)
