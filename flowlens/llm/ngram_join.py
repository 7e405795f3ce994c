"""Near duplicates: a Jaccard self-join of documents on their sets of word shingles.

The join is the product of the sparse matrix of documents by shingles with its transpose: every
shingle adds one to the overlap of each pair of documents that has it. Four things keep it small
without losing a link:

* Equal sets are one row of the matrix, so exact copies cost nothing.
* Of each row only the entries that a similar row must meet are kept: the first quarter in an order
  shared by all documents, in which shingles that many documents have come last.
* Large groups of similar documents are first joined to a few leading documents. Pairs within a
  joined group need no product, so a group costs its size and not the square of it.
* Pairs whose overlap is too small for their sizes are discarded, the others are confirmed on their
  whole sets.

Spark multiplies block by block, a block being the shingles of one shuffle partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.arrow_text import NOT_SPACE, shingles, slices, utf8, words
from flowlens.llm.components import connected_components
from flowlens.llm.key_filter import flagged, hash_flags, maybe_wanted
from flowlens.session import ensure_checkpoint_dir
from flowlens.sources import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
COMMON_DOCS = 32  # a shingle of this many documents comes last in the order
COUNTED_TOGETHER = 1 << 22
LEADERS = 4  # of each column


def _sets(batches, size: int):
    """Per slice: the slice, and for every row its sorted distinct shingle hashes and a key of that set."""
    for piece in slices(batches, 1):
        hashes, bounds = words(*utf8(piece.column(1)), NOT_SPACE)
        sets = [np.unique(shingles(hashes[a:b], min(size, b - a))) if b > a else hashes[:0] for a, b in zip(bounds[:-1], bounds[1:])]
        keys = [int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True) for own in sets]
        yield piece, sets, keys


def _least_overlap(size: Column, other: Column) -> Column:
    """The fewest common shingles of two similar sets of these sizes."""
    return F.ceil((size + other) * SIMILAR_PERCENT / F.lit(100 + SIMILAR_PERCENT))


def _required(size: int) -> int:
    """The fewest shingles of a set of ``size`` that any similar set has."""
    return -(-size * SIMILAR_PERCENT // 100)


def _text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Per row: ``id``, ``n_shingles`` and the ``key`` of its set, null for an empty one."""

    def describe(batches):
        for piece, sets, keys in _sets(batches, size):
            counts = [len(own) for own in sets]
            named = [key if n else None for key, n in zip(keys, counts)]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(counts, pa.int64()), pa.array(named, pa.int64())], names=["id", "n_shingles", "key"])

    rows = _text(docs, id_col, text_col)
    return rows.mapInArrow(describe, f"id {rows.schema['id'].dataType.simpleString()}, n_shingles long, key long")


def common_shingles(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Shingles of at least ``COMMON_DOCS`` different sets, as far as they also repeat within a block of a task.

    This only steers the order of shingles. Any order that all documents share gives the same links.
    """

    def count(batches):
        held, total, seen = [], 0, set()

        def repeated():
            values, counts = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            often = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

        for _, sets, keys in _sets(batches, size):
            for own, key in zip(sets, keys):
                if key not in seen:
                    seen.add(key)
                    held.append(own)
                    total += len(own)
            if total > COUNTED_TOGETHER:
                yield repeated()
                held, total = [], 0
        yield repeated()

    counts = _text(docs, id_col, text_col).mapInArrow(count, "shingle long, n long")
    return counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_DOCS)


def necessary_entries(docs: DataFrame, id_col: str, text_col: str, size: int, common: np.ndarray) -> DataFrame:
    """The matrix entries that any similar document must meet: ``shingle``, ``key``, ``common``, ``size``, ``later`` and ``rest``.

    ``later`` is the number of shingles of the set that are not rare entries of this table. ``rest`` is
    the number from this common shingle on, in the order shared by all documents, and 0 for a rare one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def cut(batches):
        seen = set()
        for _, sets, keys in _sets(batches, size):
            first, owner, sizes, later, rest, often = [], [], [], [], [], []
            for own, key in zip(sets, keys):
                if not len(own) or key in seen:
                    continue
                seen.add(key)
                last = flagged(shared.value, own)
                ordered = np.concatenate([own[~last], own[last]])
                count = len(own) - _required(len(own)) + 1
                first.append(ordered[:count])
                rare = min(count, len(own) - int(last.sum()))
                place = np.arange(count, dtype=np.int32)
                often.append(place >= rare)
                later.append(np.full(count, len(own) - rare, dtype=np.int32))
                rest.append(np.where(place >= rare, len(own) - place, 0).astype(np.int32))
                owner.append(np.full(count, key, dtype=np.int64))
                sizes.append(np.full(count, len(own), dtype=np.int32))
            if first:
                columns = [np.concatenate(first).view(np.int64), *map(np.concatenate, (owner, often, sizes, later, rest))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["shingle", "key", "common", "size", "later", "rest"])

    return _text(docs, id_col, text_col).mapInArrow(cut, "shingle long, key long, common boolean, size int, later int, rest int")


def whole_sets(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``key`` and ``members``, the whole set of shingles of each document."""

    def collect(batches):
        for _, sets, keys in _sets(batches, size):
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["key", "members"])

    return _text(docs, id_col, text_col).mapInArrow(collect, "key long, members array<long>")


def confirmed(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The pairs ``a``, ``b`` that are similar on their whole sets; ``sets_of`` gets the keys whose sets are needed."""
    pairs = pairs.select("a", "b").checkpoint()
    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()).checkpoint()
    one = sets.select(F.col("key").alias("a"), F.col("members").alias("of_a"))
    other = sets.select(F.col("key").alias("b"), F.col("members").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    links = pairs.join(one, "a").join(other, "b").where(common * 100 >= union * SIMILAR_PERCENT)
    return links.select("a", "b").distinct().checkpoint()


def _beyond() -> Column:
    """The most shingles that a pair can share outside its necessary entries."""
    return F.ceil(F.greatest("size_a", "size_b") * SIMILAR_PERCENT / F.lit(100)) - 1


def _possible(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose ``overlap`` within the necessary entries is too small for ``size_a`` and ``size_b``."""
    needed = _least_overlap(F.col("size_a"), F.col("size_b"))
    return pairs.where((F.least("size_a", "size_b") >= needed) & (F.col("overlap") + _beyond() >= needed))


def _relabelled(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Entries of the shingles that still meet in more than one group, after ``links`` have joined groups."""
    groups = connected_components(links).select(F.col("node").alias("group"), F.col("component").alias("_joined"))
    entries = entries.join(groups, "group", "left").withColumn("group", F.coalesce("_joined", "group")).drop("_joined").checkpoint()
    open_columns = entries.groupBy("shingle").agg(F.min("group").alias("_low"), F.max("group").alias("_high")).where(F.col("_low") < F.col("_high"))
    return entries.join(open_columns.select("shingle"), "shingle").checkpoint()


def similar_sets(entries: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar sets, found from their necessary ``entries``."""
    entries = entries.withColumn("group", F.col("key"))
    # A document is central when many others have its shingles. It leads those columns, and the
    # most central ones of several random parts of a column lead it together.
    wide = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    central = entries.join(wide, "shingle").groupBy("key").agg((F.sum("n") / F.max("size")).alias("central"))
    part = F.pmod(F.xxhash64("key"), F.lit(LEADERS))
    order = F.struct("central", "key", "size", "group")
    leaders = entries.join(central, "key").groupBy("shingle", part.alias("part")).agg(F.max(order).alias("lead"))
    led = (
        entries.join(leaders, "shingle")
        .where(F.col("group") != F.col("lead.group"))
        .groupBy(F.col("key").alias("a"), F.col("lead.key").alias("b"), F.col("size").alias("size_a"), F.col("lead.size").alias("size_b"))
        .agg(F.count(F.lit(1)).alias("overlap"))
    )
    best = Window.partitionBy("a").orderBy(F.desc("overlap"), "b")
    nearest = _possible(led).withColumn("place", F.row_number().over(best)).where(F.col("place") <= LEADERS)
    links = confirmed(nearest, sets_of)
    group_of = entries.select("key", "group").distinct()
    between = links.join(group_of.select(F.col("key").alias("a"), F.col("group").alias("group_a")), "a").join(
        group_of.select(F.col("key").alias("b"), F.col("group").alias("group_b")), "b"
    )
    entries = _relabelled(entries, between.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    sides = ("key", "size", "later", "rest", "group")
    one = entries.select("shingle", "common", *[F.col(c).alias(f"{c}_a") for c in sides])
    other = entries.select("shingle", "common", *[F.col(c).alias(f"{c}_b") for c in sides])
    needed = _least_overlap(F.col("size_a"), F.col("size_b"))
    # Pairs with a common rare entry are found by their rare columns. The others have their whole
    # overlap among the common shingles, from the first one that they share. The rows up to ``until``
    # are enough to tell: what comes after it can't make up for fewer of them.
    until = needed - F.floor((needed - _beyond() - 1) / 4)
    by_common = (F.least("later_a", "later_b") >= needed) & (F.least("rest_a", "rest_b") >= until)
    later = F.greatest("later_a", "later_b")
    product = (
        one.join(other, ["shingle", "common"])
        .where((F.col("group_a") < F.col("group_b")) & (F.least("size_a", "size_b") >= needed) & (~F.col("common") | by_common))
        .groupBy(F.col("key_a").alias("a"), F.col("key_b").alias("b"), "size_a", "size_b", later.alias("later"), "common")
        .agg(F.count(F.lit(1)).alias("overlap"))
    )
    left = F.when(F.col("common"), until - 1).otherwise(F.col("later"))
    candidates = product.where(F.col("overlap") + left >= needed).select("a", "b").distinct()
    return links.unionByName(confirmed(candidates, sets_of))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents that are linked by similar texts, directly or through others.

    A text's set holds its distinct runs of ``size`` words, words being split at ASCII white space
    and A-Z read as a-z; a shorter text is one run. Two texts are linked when their sets have a
    Jaccard similarity of at least 0.75. Returns a row per input row: ``id_col``, ``n_shingles`` and
    ``component_id``, the smallest id in the group. Null, empty and blank texts are linked with
    nothing. Rows with equal ids are told apart by their texts; a null id is never the smallest
    unless the group has no other. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = shingle_sets(docs, id_col, text_col, size).checkpoint()
    common = hash_flags(common_shingles(docs, id_col, text_col, size), "shingle")
    # Only shingles that several sets have can link any. A common one is spread over several tasks.
    spread = F.when(F.col("common"), F.pmod("key", F.lit(64))).otherwise(0)
    column = Window.partitionBy("shingle", spread)
    entries = (
        necessary_entries(docs, id_col, text_col, size, common)
        .withColumn("several", F.col("common") | (F.min("key").over(column) < F.max("key").over(column)))
        .where("several")
        .select("shingle", "key", "common", "size", "later", "rest")
        .distinct()
        .checkpoint()
    )
    smallest = rows.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("id").alias("id")).checkpoint()

    def sets_of(keys: DataFrame) -> DataFrame:
        # One document stands for all with the same set; one without an id can't be found by it.
        wanted = smallest.join(keys, "key", "left_semi")
        some = maybe_wanted(docs, id_col, wanted, "id")
        if not wanted.where(F.col("id").isNull()).isEmpty():
            some = some.unionByName(docs.where(F.col(id_col).isNull()))
        return whole_sets(some, id_col, text_col, size)

    components = connected_components(similar_sets(entries, sets_of))
    grouped = smallest.join(components, smallest["key"] == components["node"], "left").select("key", "id", F.coalesce("component", "key").alias("group"))
    first = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    named = grouped.join(first, "group").select("key", "component_id").checkpoint()
    return rows.join(named, "key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
