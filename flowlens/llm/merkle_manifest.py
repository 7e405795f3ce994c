"""A Merkle tree over a dataset's rows that shows which row of a later copy was tampered with.

Rows are leaves, two neighbouring nodes become their parent, each group of rows has its own subtree,
and the tops of the subtrees are the leaves of one more tree. The tree is built in aligned blocks of
``2 ** BLOCK_LEVELS`` neighbouring nodes, each in one task; the tops of the blocks are the nodes of the
next, much smaller table.

The tree is persistent: a changed leaf makes a new version of it, which copies only the leaf's ancestors
and shares all other nodes. The copies within a leaf's own block need nothing from outside. Those above
need the siblings of the blocks' tops, which are handed down once per block, so that any number of
versions goes on from there without meeting in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.sequence import group_positions

BLOCK_LEVELS = 6
_NODE = "tree string, at long, n long, digest string"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, each as its UTF-8 length, a colon and its text; a null is a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _block(nodes: pa.Table) -> list[list[str]]:
    """The levels of a block from its sorted nodes to its top; a last node without a neighbour has a parent of its own."""
    levels = [nodes["digest"].to_pylist()]
    for _ in range(min(BLOCK_LEVELS, (nodes["n"][0].as_py() - 1).bit_length())):
        levels.append([_parent(levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _ascend(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes, the tops of their blocks, and so on up to one top per tree."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        above = [block["tree"][0].as_py(), block["at"][0].as_py() >> BLOCK_LEVELS, -(-block["n"][0].as_py() >> BLOCK_LEVELS), _block(block)[-1][0]]
        return pa.table([pa.array([x], kind) for x, kind in zip(above, block.select(["tree", "at", "n", "digest"]).schema.types)], names=["tree", "at", "n", "digest"])

    tables = [nodes]
    while len(tables) == 1 or not tables[-1].where("n > 1").isEmpty():
        blocks = tables[-1].select("tree", "at", "n", "digest").groupBy("tree", F.shiftright("at", BLOCK_LEVELS))
        tables.append(blocks.applyInArrow(top, _NODE).checkpoint())
    return tables


def _descend(tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand the siblings on the way to the root down to every node of the first table.

    ``tops`` has them for the top of each tree. Adds ``left`` and ``right``, the sibling on either side
    or an empty text for each level from the node up, and ``roots``, the tops of the trees passed.
    """

    def hand_down(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        levels, last = _block(block), above.select(["left", "right", "roots"]).to_pylist()[0]
        left, right = [], []
        for i in range(block.num_rows):
            before, after = [], []
            for level in levels[:-1]:
                before.append(level[i - 1] if i & 1 else "")
                after.append("" if i & 1 or i + 1 == len(level) else level[i + 1])
                i >>= 1
            left.append(before + last["left"])
            right.append(after + last["right"])
        kind = pa.list_(pa.string())
        block = block.append_column("left", pa.array(left, kind)).append_column("right", pa.array(right, kind))
        return block.append_column("roots", pa.array([last["roots"]] * block.num_rows, kind))

    above = tops
    for nodes in reversed(tables[:-1]):
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
        blocks = nodes.groupBy("tree", F.shiftright("at", BLOCK_LEVELS))
        above = blocks.cogroup(above.groupBy("tree", "at")).applyInArrow(hand_down, f"{schema}, left array<string>, right array<string>, roots array<string>")
    return above


def manifest_versions(rows: DataFrame, id_col: str, group_col: str, leaf_col: str, current_col: str) -> DataFrame:
    """Build the tree over the digests in ``leaf_col``, and for every row the version that its current digest makes.

    Leaves are ordered by id within each group (null first) and groups by name in UTF-8. Returns a row
    per input row: ``id_col``, ``group_col``, ``leaf``; ``subroot`` and ``root``, the tops of the group's
    tree and of all; ``siblings``, the proof that the leaf belongs to the root, level by level from below;
    ``version``, the leaf's current digest and the copies of its ancestors up to the version's root; and
    ``verified``, whether that is the root. Ids may be null or repeated. A lone leaf is its own root.
    Digests must not be null. An empty table gives an empty result; other columns are not read.
    """
    leaves = rows.select(
        F.col(group_col).cast("string").alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), F.col(current_col).alias("current")
    ).checkpoint()
    trees = _ascend(group_positions(leaves, "tree", ["id", "digest", "current"], "at", "n"))
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _ascend(group_positions(subroots, "tree", ["name"], "at", "n"))
    none = F.array().cast("array<string>")
    top = upper[-1].select("*", none.alias("left"), none.alias("right"), F.array("digest").alias("roots"))
    tops = _descend(upper, top).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "left", "right", F.concat(F.array("digest"), "roots").alias("roots"))
    found = _descend(trees, tops)
    copied = F.aggregate(
        F.arrays_zip("left", "right"),
        F.array("current"),
        lambda nodes, by: F.array_append(nodes, F.sha2(F.concat(by["left"], F.element_at(nodes, -1), by["right"]), 256)),
    )
    return found.select(
        F.col("id").alias(id_col),
        F.col("tree").alias(group_col),
        F.col("digest").alias("leaf"),
        F.col("roots")[0].alias("subroot"),
        F.element_at("roots", -1).alias("root"),
        F.filter(F.zip_with("left", "right", lambda a, b: F.concat(a, b)), lambda node: node != "").alias("siblings"),
        copied.alias("version"),
    ).withColumn("verified", F.element_at("version", -1) == F.col("root"))
