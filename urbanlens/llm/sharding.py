"""Re-sharding by minimum-cost flow.

Given how many bytes each old shard holds and how many each new one may hold,
a minimum-cost flow says how many bytes go from which shard to which, so that
as few as possible move.  The blocks of documents that make up these
transfers are then picked, and only shards that gain or lose are rewritten.
The flow has one node per shard; documents never leave Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.llm.common import stored, with_row_key, with_running_total
from urbanlens.session import new_run_folder

# Rounds of bulk transfers: later ones move ever smaller documents to even out what is left.
ROUNDS = 2
# Shards count as even when none is off by more than this part of a shard.
TOLERANCE = 0.001


def least_moves(held: Sequence[int], capacity: Sequence[int], cost=lambda old, new: 0 if old == new else 1) -> list[tuple[int, int, int]]:
    """Transfers (old shard, new shard, bytes) of least total cost that fill every capacity.

    Successive shortest paths from shards with bytes to place to shards with
    room, over flows that may also be taken back.  Sums must agree.
    """
    supply, room = list(held), list(capacity)
    flow = [[0] * len(room) for _ in supply]
    while any(supply):
        # Bellman-Ford over old shards (o, i) and new shards (n, j).
        far = {("o", i): (0, None) for i, left in enumerate(supply) if left}
        changed = True
        while changed:
            changed = False
            for i in range(len(supply)):
                for j in range(len(room)):
                    steps = [(("o", i), ("n", j), cost(i, j))]
                    if flow[i][j]:
                        steps.append((("n", j), ("o", i), -cost(i, j)))
                    for a, b, c in steps:
                        if a in far and (b not in far or far[a][0] + c < far[b][0]):
                            far[b], changed = (far[a][0] + c, a), True
        node = min((("n", j) for j, free in enumerate(room) if free and ("n", j) in far), key=lambda x: far[x][0])
        path = [node]
        while far[path[-1]][1]:
            path.append(far[path[-1]][1])
        path.reverse()
        back = [flow[b[1]][a[1]] for a, b in zip(path, path[1:]) if a[0] == "n"]
        amount = min(supply[path[0][1]], room[node[1]], *back)
        supply[path[0][1]] -= amount
        room[node[1]] -= amount
        for a, b in zip(path, path[1:]):
            if a[0] == "o":
                flow[a[1]][b[1]] += amount
            else:
                flow[b[1]][a[1]] -= amount
    return [(i, j, n) for i, row in enumerate(flow) for j, n in enumerate(row) if n]


def balanced_moves(spark: SparkSession, sizes: DataFrame, shards: int) -> DataFrame:
    """``sizes`` (doc_id, size, old_shard) with column ``shard``, shard sizes nearly equal.

    Each round solves the flow for the present sizes and moves documents whose
    place in their shard's running size falls into a transfer.  A document at
    the edge of a transfer leaves an error of up to half its size, so the next
    round evens that out with documents that are small against it.  What is
    then left is closed by single documents of fitting size, until shards are
    even or no move brings them closer.
    """
    placed = stored(spark, sizes.withColumn("shard", F.col("old_shard")), "shards")
    limit = None
    for _ in range(ROUNDS):
        transfers, share = missing_moves(placed, shards)
        if not transfers:
            return placed
        movable = placed if limit is None else placed.where(F.col("size") <= limit)
        running = with_running_total(movable, F.col("size"), "doc_id", "_before", ("shard",))
        middle = F.col("_before") + F.col("size") / 2
        moved: Column = F.col("shard")
        reached = dict.fromkeys(range(shards), 0)
        for old, new, amount in transfers:
            here = (F.col("shard") == old) & (middle >= reached[old]) & (middle < reached[old] + amount)
            moved = F.when(here, new).otherwise(moved)
            reached[old] += amount
        after = running.withColumn("shard", moved).select(*placed.columns)
        placed = stored(spark, after if limit is None else after.union(placed.where(F.col("size") > limit)), "shards")
        limit = min(max(amount for _, _, amount in transfers) // 8, max(1, share // 50))
    moved_to: dict = {}
    while fitting := fitting_documents(placed, moved_to, shards):
        moved_to |= fitting
    return with_moves(placed, moved_to) if moved_to else placed


def missing_moves(placed: DataFrame, shards: int) -> tuple[list[tuple[int, int, int]], int]:
    """The least transfers between different shards that even them out, and a shard's fair share of bytes."""
    held = [0] * shards
    for shard, total in placed.groupBy("shard").agg(F.sum("size")).collect():  # one row per shard
        held[shard] = total
    share, extra = divmod(sum(held), shards)
    return [t for t in least_moves(held, [share + (k < extra) for k in range(shards)]) if t[0] != t[1]], share


def with_moves(placed: DataFrame, moved_to: dict) -> DataFrame:
    """``placed`` with single documents in other shards; there are some of them per shard at most."""
    if not moved_to:
        return placed
    moves = placed.sparkSession.createDataFrame(list(moved_to.items()), f"doc_id {dict(placed.dtypes)['doc_id']}, _to int")
    return placed.join(F.broadcast(moves), "doc_id", "left").withColumn("shard", F.coalesce("_to", "shard")).drop("_to")


def fitting_documents(placed: DataFrame, moved_to: dict, shards: int) -> dict:
    """For each transfer still missing, the document whose size fits it best, if moving it helps: its new shard by id."""
    now = with_moves(placed, moved_to)
    transfers, share = missing_moves(now, shards)
    if not transfers or max(amount for _, _, amount in transfers) <= TOLERANCE * share:
        return {}
    wanted = F.broadcast(placed.sparkSession.createDataFrame(transfers, "shard int, _new int, _amount long"))
    error = F.abs(F.col("size") - F.col("_amount"))
    best = (now.join(wanted, "shard").where(error < F.col("_amount")).groupBy("shard", "_new")
            .agg(F.min(F.struct(error.alias("error"), "doc_id")).alias("best")).select("_new", "best.*"))
    found: dict = {}
    for new, _, doc_id in sorted(best.collect(), key=lambda r: r["error"]):  # at most one row per transfer
        found.setdefault(doc_id, new)
    return found


def reshard(spark: SparkSession, documents: DataFrame, old_shard: Column, shards: int = 16,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, old_shard, shard, slot.

    ``old_shard`` gives the present shard, 0 to ``shards`` - 1; null counts as
    0.  Size is the text's bytes in UTF-8 plus 1, a null text being empty.
    ``slot`` numbers a shard's documents gaplessly from 0.  Ids must be unique.
    """
    ids = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"),
                           F.coalesce(old_shard, F.lit(0)).cast("int").alias("old_shard"))
    sizes = ids.select("doc_id", (F.octet_length("data") + 1).cast("long").alias("size"),
                       F.crc32("data").alias("text_crc32"), "old_shard")
    return with_running_total(balanced_moves(spark, sizes, shards), F.lit(1), "doc_id", "slot", ("shard",))


def rewrite_shards(documents: DataFrame, assigned: DataFrame, folder: str, id_col: str = "doc_id") -> list[int]:
    """Write the shards that gain or lose documents under ``folder``, with each document's slot; returns their numbers.

    All other shards keep the files that they have.
    """
    changed = [r[0] for r in assigned.where("shard <> old_shard").select(
        F.explode(F.array("shard", "old_shard"))).distinct().collect()]  # at most one row per shard
    target = assigned.where(F.col("shard").isin(changed)).select(F.col("doc_id").alias(id_col), "slot", "shard")
    documents.join(target, id_col).write.partitionBy("shard").parquet(folder)
    return sorted(changed)


def move_documents(spark: SparkSession, documents: DataFrame, old_shard: Column, shards: int = 16,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Re-shard ``documents`` and rewrite the affected shards; returns all documents as they then lie.

    Columns are those of ``reshard``.  Documents of rewritten shards are read
    from their new files, under the shared folder, and all others from their
    old place.  Rows with a null id or one that occurs twice are moved like
    all others.
    """
    rows = with_row_key(spark, documents, id_col)
    assigned = stored(spark, reshard(spark, rows, old_shard, shards, "_row", text_col), "assigned-shards")
    folder = new_run_folder(spark, "rewritten-shards")
    changed = rewrite_shards(rows, assigned, folder, "_row")
    places = assigned.select(F.col("doc_id").alias("_row"), "slot", "shard")
    untouched = places.where(~F.col("shard").isin(changed))
    lying = rows.join(untouched, "_row")
    if changed:
        rewritten = spark.read.schema(lying.schema).parquet(folder)
        lying = rewritten if untouched.isEmpty() else rewritten.unionByName(lying)
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return lying.select(F.col(id_col).alias("doc_id"), (F.octet_length(data) + 1).cast("long").alias("size"),
                        F.crc32(data).alias("text_crc32"), F.coalesce(old_shard, F.lit(0)).cast("int").alias("old_shard"),
                        "shard", "slot")
