"""The Merkle manifest against plain trees of lists.  All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from urbanlens.llm import manifest


def hashed(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([hashed(*levels[-1][at:at + 16]) for at in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, at):
    for level in levels[:-1]:
        first = at // 16 * 16
        yield level[first:at], level[at + 1:first + 16]
        at //= 16


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_addresses_fill_the_block_subtree_by_subtree(levels):
    places = [manifest.address(levels, depth, i) for depth in range(levels) for i in range(16 ** depth)]
    assert sorted(places) == list(range(manifest.nodes_in(levels)))
    if levels == 4:  # the upper half comes first, and a node of the lower half lies beside its leaves
        assert manifest.address(4, 1, 15) == 16 and manifest.address(4, 3, 16) == manifest.address(4, 2, 1) + 1


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 257, 4096])
def test_block_proves_every_leaf(leaves):
    digests = [hashed(str(i)) for i in range(leaves)]
    levels = tree(digests)
    block = manifest.Block.build(digests, manifest.height_of(leaves))
    for i, path in enumerate(block.paths()):
        assert [(level["before"], level["after"]) for level in path] == [
            ("".join(a), "".join(b)) for a, b in siblings(levels, i)]
        assert manifest.fold(digests[i], path) == levels[-1][0] == block.digest(0, 0)


def test_groups_of_many_blocks_and_of_one(spark):
    # One source has over a block of rows, some ids are missing or repeated, and one copy was changed.
    rows = [(None if i % 2 else "a", i) for i in range(13_000)] + [("é", 5), ("z", None), ("z", None), ("z", 7), ("z", 7)]
    table = spark.createDataFrame([(s, d, hashed(f"{s}{d}")) for s, d in rows], "source string, doc_id long, leaf string")
    current = F.when(F.col("doc_id") == 4000, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    got = manifest.verify(spark, table.withColumn("current", current)).toPandas()

    groups = {}
    for source, doc_id in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0)):
        groups.setdefault(source, []).append(hashed(f"{source}{doc_id}"))
    trees = [tree(leaves) for leaves in groups.values()]
    top = tree([levels[-1][0] for levels in trees])
    want = []
    for number, levels in enumerate(trees):
        for at, leaf in enumerate(levels[0]):
            path = [*siblings(levels, at), *siblings(top, number)]
            want.append((leaf, levels[-1][0], hashed(*(digest for a, b in path for digest in a + b))))
    assert sorted(zip(got["leaf"], got["subroot"], got["proof_sha256"])) == sorted(want)
    assert set(got["root"]) == {top[-1][0]} and got.loc[~got["verified"], "doc_id"].tolist() == [4000]
    assert ((got["folded_root"] == got["root"]) == got["verified"]).all()


def test_empty_table_and_missing_fields(spark):
    empty = spark.createDataFrame([], "source string, doc_id long, leaf string, current string")
    assert manifest.verify(spark, empty).count() == 0
    row = spark.createDataFrame([(None, "é", "")], "a int, b string, c string")
    assert row.select(manifest.record_digest("a", "b", "c")).first()[0] == hashed("-2:é0:")
