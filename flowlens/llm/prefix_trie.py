"""The trie of conversation openings: how many conversations share each sequence of first turns.

A node is a distinct sequence of first turns, named by 128 bits that change with every turn. Totals over
whole subtrees are found by time-forward processing: the nodes of a shard are sorted from the deepest
level up, and each sends its totals to its parent through a priority queue, from which they come out just
when the parent's turn comes. A shard holds stretches of ``STRETCH_TURNS`` turns of some conversations,
so neither a much repeated opening nor an endless conversation fills one; what passes the top of a
stretch, and nodes that lie in several shards, are added up across shards.
"""

from __future__ import annotations

import hashlib
import heapq
import tempfile
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.sequence import group_positions

STRETCH_TURNS = 4096
QUEUE_ITEMS = 1 << 18
_KEY = ["k1", "k2"]


class SpillingQueue:
    """A priority queue of equally long tuples of 64-bit integers that keeps at most ``limit`` of them in memory.

    Beyond that it writes them, sorted, to a nameless scratch file, which only this task sees and which
    goes with it, as Spark's own sorts do.
    """

    def __init__(self, limit: int) -> None:
        self._limit, self._items, self._runs, self._numbers = limit, [], [], count()

    def push(self, item: tuple[int, ...]) -> None:
        heapq.heappush(self._items, item)
        if len(self._items) > self._limit:
            run = self._stored(np.array(sorted(self._items), dtype=np.int64))
            self._items = []
            heapq.heappush(self._runs, (next(run), next(self._numbers), run))

    def _stored(self, items: np.ndarray) -> Iterator[tuple[int, ...]]:
        width, step = items.shape[1], max(1, self._limit // 64)
        with tempfile.TemporaryFile() as file:
            items.tofile(file)
            del items
            file.seek(0)
            while len(block := np.frombuffer(file.read(8 * width * step), dtype=np.int64)):
                yield from map(tuple, block.reshape(-1, width).tolist())

    def pop(self, key: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        """Take out all items that begin with ``key``, which no item left may precede."""
        while True:
            own = bool(self._items) and (not self._runs or self._items[0] <= self._runs[0][0])
            least = self._items[0] if own else self._runs[0][0] if self._runs else None
            if least is None or least[: len(key)] != key:
                return
            if own:
                yield heapq.heappop(self._items)
                continue
            item, number, run = self._runs[0]
            following = next(run, None)
            if following is None:
                heapq.heappop(self._runs)
            else:
                heapq.heapreplace(self._runs, (following, number, run))
            yield item


def _pass_up(batches: Iterable[pa.RecordBatch], stretch_turns: int, queue_items: int) -> Iterator[pa.RecordBatch]:
    """Subtree totals within a shard, whose rows (depth, node, parent, leaves, saved) come deepest first."""
    queue, out = SpillingQueue(queue_items), []
    node, parent, leaves, saved = None, None, 0, 0  # node: level (the negative depth) and key

    def close() -> None:
        messages = list(queue.pop(node))
        totals = leaves + sum(m[3] for m in messages), saved + sum(m[4] for m in messages)
        out.append((*node[1:], *totals))
        if node[0] % stretch_turns:
            queue.push((node[0] + 1, *parent, *totals))

    def result() -> pa.RecordBatch:
        columns = np.array(out, dtype=np.int64).reshape(-1, 4).T
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*_KEY, "leaves", "saved"])

    for batch in batches:
        for depth, k1, k2, p1, p2, own_leaves, own_saved in zip(*(c.to_pylist() for c in batch.columns)):
            if node != (-depth, k1, k2):
                if node:
                    close()
                node, parent, leaves, saved = (-depth, k1, k2), (p1, p2), 0, 0
            leaves += own_leaves
            saved += own_saved
        yield result()
    if node:
        close()
        yield result()


def _member_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of its ``conv`` ids in ascending order, joined by commas.

    The ids of a node with very many are joined piece by piece in many tasks; one task then runs
    through the pieces, as the digest needs their order, but never holds more than one.
    """
    kind = ends.schema["conv"].dataType.simpleString()

    def join(batches):
        for batch in batches:
            k1, k2 = (batch.column(i).to_numpy() for i in (0, 1))
            new = np.flatnonzero(np.append(True, (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1]))) if len(k1) else []
            ids = batch.column(2).cast(pa.string()).to_pylist()
            pieces = [",".join(ids[a:b]) for a, b in zip(new, [*new[1:], len(ids)])]
            at = pa.array(new, pa.int64())
            yield pa.RecordBatch.from_arrays([*(c.take(at) for c in batch.columns), pa.array(pieces, pa.string())], names=[*_KEY, "first", "ids"])

    def digest(batches):
        node, state = None, None
        for batch in batches:
            out = []
            for k1, k2, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == (k1, k2):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = (k1, k2), hashlib.sha256(ids.encode())
            yield _digests(out)
        if node:
            yield _digests([(*node, state.hexdigest())])

    pieces = ends.repartitionByRange(*_KEY, "conv").sortWithinPartitions(*_KEY, "conv").mapInArrow(join, f"k1 long, k2 long, first {kind}, ids string")
    return pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "first").mapInArrow(digest, "k1 long, k2 long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=[*_KEY, "ends_sha256"])


def _prefixes(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str, stretch_turns: int) -> DataFrame:
    """Every conversation at every depth, 0 included: its node there, the node's parent, and the last text's words."""
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    said = rows.where("turn is not null").select(
        "*",
        F.xxhash64("role", "text").alias("a"),
        F.xxhash64(F.lit(1), "text", "role").alias("b"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    placed = group_positions(said, "conv", ["turn", "role", "text"], "depth", "turns", only_for_order=["role", "text"])
    placed = placed.select("conv", (F.col("depth") + 1).alias("depth"), "a", "b", "words", (F.col("depth") + 1 == F.col("turns")).alias("last"))
    # A conversation ends in the root if it has no turn.
    starts = rows.groupBy("conv").agg(F.count("turn").alias("turns")).select("conv", F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "words")], (F.col("turns") == 0).alias("last"))
    steps = placed.select("conv", "depth", F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b"), "words", "last").unionByName(starts)
    # As depth is part of every turn's hash, the exclusive or of the turns so far names their sequence.
    steps = steps.withColumn("stretch", F.floor(F.col("depth") / stretch_turns))
    before = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.groupBy("conv", "stretch").agg(F.bit_xor("a").alias("a0"), F.bit_xor("b").alias("b0"))
    carried = carried.select("conv", "stretch", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in ("a0", "b0")])
    so_far = Window.partitionBy("conv", "stretch").orderBy("depth")
    keyed = steps.withColumns({"k1": F.bit_xor("a").over(so_far), "k2": F.bit_xor("b").over(so_far)}).join(carried, ["conv", "stretch"])
    key = [F.col("k1").bitwiseXOR(F.col("a0")), F.col("k2").bitwiseXOR(F.col("b0"))]
    parent = [key[0].bitwiseXOR(F.col("a")).alias("p1"), key[1].bitwiseXOR(F.col("b")).alias("p2")]
    return keyed.select("conv", "stretch", "depth", key[0].alias("k1"), key[1].alias("k2"), *parent, "words", "last").checkpoint()


def prefix_trie(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    stretch_turns: int = STRETCH_TURNS,
    queue_items: int = QUEUE_ITEMS,
) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    Turns are ordered by ``turn_col``, those of equal number by role and text; null roles and texts count
    as empty. A row without turn number only names its conversation, so that one without turns has a
    place too. Conversation ids are integers; rows with a null id are left out. Columns:

    * ``conv_id``, the smallest conversation that begins so, and ``depth``, the number of turns: together
      they name the node; ``parent_conv_id``, null for the root
    * ``n_convs``, conversations that begin so; ``n_children``, different next turns; ``n_leaves``, nodes
      without children in the subtree, its top included
    * ``saved_tokens``: words that need not be processed again when each node of the subtree is kept once
    * ``ends_sha256``: digest of the conversations that end here, ascending, comma-joined

    ``stretch_turns`` and ``queue_items`` bound what a task holds and change no result.
    """
    steps = _prefixes(turns.where(F.col(conv_col).isNotNull()), conv_col, turn_col, role_col, text_col, stretch_turns)
    nodes = steps.groupBy(*_KEY).agg(F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.min(c).alias(c) for c in ("depth", "words", "p1", "p2")])
    nodes = nodes.checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, _KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()

    # Each node's own share is counted where its smallest conversation passes it.
    own = nodes.select(F.col("conv_id").alias("conv"), "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    shares = steps.join(own, ["conv", "depth"], "left").fillna(0, ["leaves", "saved"])
    deeper = Window.partitionBy("conv").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    below = shares.groupBy("conv", "stretch").agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
    below = below.select("conv", "stretch", *[F.coalesce(F.sum(c).over(deeper), F.lit(0)).alias(f"{c}_below") for c in ("l", "s")])
    bottom = (F.col("depth") % stretch_turns == stretch_turns - 1).cast("long")
    seeded = shares.join(below, ["conv", "stretch"]).select(
        "conv", "stretch", "depth", *_KEY, "p1", "p2", (F.col("leaves") + bottom * F.col("l_below")).alias("leaves"), (F.col("saved") + bottom * F.col("s_below")).alias("saved")
    )
    shards = seeded.repartition("conv", "stretch").select("depth", *_KEY, "p1", "p2", "leaves", "saved").sortWithinPartitions(F.desc("depth"), *_KEY)
    totals = shards.mapInArrow(partial(_pass_up, stretch_turns=stretch_turns, queue_items=queue_items), "k1 long, k2 long, leaves long, saved long").groupBy(*_KEY).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"))
    found = nodes.join(parents, ["p1", "p2", "depth"], "left").join(totals, _KEY).join(_member_digests(steps.where("last").select(*_KEY, "conv")), _KEY, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
