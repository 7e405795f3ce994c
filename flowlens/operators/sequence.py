"""Ordered sequences without hot partitions: a dense global index and neighbour lookups.

A per-client window (``Window.partitionBy(client).orderBy(time)``) puts each
client's whole history into one task. When one client holds a large share of
all rows (a test rig, a crawler), that task holds the same share of the job.

The operators here avoid that:

* :func:`dense_index` numbers rows 0..n-1 in a total order. Rows are range
  partitioned on the order (the sampler splits a heavy key across many
  partitions), sorted inside each partition and numbered there; a tiny table of
  per-partition counts, one row per partition, gives every partition its
  offset through a broadcast join. No step gathers the rows in one place.
* :func:`neighbours` looks up the rows ``k`` positions before or after each row
  within the same key. Rows that :func:`in_order` has sorted once stay where
  they are: neighbours are found within each sorted partition, and only the few
  rows at its borders are passed to the partitions next to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.session import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_index(
    df: DataFrame,
    order: Sequence[Column | str],
    index_col: str = "row_index",
    num_partitions: int | None = None,
    only_for_order: Sequence[str] = (),
) -> DataFrame:
    """Add ``index_col``, the 0-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column); ties would
    be numbered arbitrarily. Columns in ``only_for_order``, such as long texts that
    break ties, are sorted by but not kept.

    The range sampler is seeded per execution, so two executions of the same
    range shuffle can cut different boundaries. The numbered rows are therefore
    checkpointed once (to the shared checkpoint folder) and both the partition
    counts and the final rows read that one copy. The checkpoint also cuts the
    lineage, so a lost executor does not send the job back to the scan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [_as_col(c) for c in order]
    n = _partitions(df, num_partitions)
    mask = (1 << _POS_BITS) - 1
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .drop(*only_for_order)
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright(F.col("_mid"), _POS_BITS))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: the table is as small as the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(index_col, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(mask)))
        .drop("_mid", "_part", "_offset")
    )


def group_positions(
    df: DataFrame,
    by: str,
    order: Sequence[Column | str],
    position_col: str = "position",
    size_col: str = "group_rows",
    only_for_order: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 0-based position within its ``by`` group (null being one), and the group's size.

    Same result as a row number and a count over a window per group, but a group of any size is
    spread over many tasks: positions come from :func:`dense_index`, less the group's first index.
    The stored table of groups meets the rows in a plain join, in which Spark splits a hot group.
    """
    placed = dense_index(df, [by, *order], "_index", only_for_order=only_for_order)
    groups = placed.groupBy(F.col(by).alias("_group")).agg(F.min("_index").alias("_first"), F.count(F.lit(1)).alias(size_col)).checkpoint()
    return (
        placed.join(groups, F.col(by).eqNullSafe(F.col("_group")))
        .withColumn(position_col, F.col("_index") - F.col("_first"))
        .drop("_index", "_group", "_first")
    )


def in_order(
    df: DataFrame, order: Sequence[Column | str], num_partitions: int | None = None, once: bool = False
) -> DataFrame:
    """The rows sorted over all partitions, which a key of any size can span, and stored.

    With ``once``, rows that are equal in the columns named by ``order`` are copies, of which one is
    kept. Copies meet in one partition anyway, so dropping them takes no shuffle of its own.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [_as_col(c) for c in order]
    dealt = df.repartitionByRange(_partitions(df, num_partitions), *keys)
    rows = dealt.dropDuplicates([*order]) if once else dealt
    return rows.sortWithinPartitions(*keys).checkpoint()


def _borders(rows: DataFrame, back: int, ahead: int) -> dict[int, tuple[pa.Table, pa.Table, pa.Table]]:
    """For each partition its first row, the ``back`` rows before it and the ``ahead`` rows after it."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = tail = None
        for batch in filter(len, batches):
            table = pa.Table.from_batches([batch])
            head = table[: ahead + 1] if head is None else pa.concat_tables([head, table])[: ahead + 1]
            tail = table if tail is None else pa.concat_tables([tail, table])
            tail = tail[max(0, tail.num_rows - back) :]
        for last, table in ((False, head), (True, tail)):
            if table is not None:
                part = pa.array([TaskContext.get().partitionId()] * table.num_rows, pa.int32())
                yield from table.append_column("_part", part).append_column("_last", pa.array([last] * table.num_rows, pa.bool_())).to_batches()

    found = rows.mapInArrow(ends, T.StructType([*rows.schema, T.StructField("_part", T.IntegerType()), T.StructField("_last", T.BooleanType())])).toArrow()
    part, last = (found[c].to_numpy() for c in ("_part", "_last"))
    parts, found = sorted(set(part.tolist())), found.drop(["_part", "_last"])
    heads, tails = ({p: found.take(np.flatnonzero((part == p) & (last == side))) for p in parts} for side in (False, True))
    result, before = {}, found[:0]
    for p in parts:
        result[p] = heads[p][:1], before
        before = pa.concat_tables([before, tails[p]])
        before = before[max(0, before.num_rows - back) :]
    after = found[:0]
    for p in reversed(parts):
        result[p] = (*result[p], after)
        after = pa.concat_tables([heads[p], after])[:ahead]
    return result


def _groups(rows: pa.Table, by: Sequence[str]) -> np.ndarray:
    """A number for each row that changes where one of the columns ``by`` does."""
    new = np.zeros(rows.num_rows, dtype=bool)
    for name in by:
        here, former = rows[name][1:], rows[name][:-1]
        same = pc.or_(pc.fill_null(pc.equal(here, former), False), pc.and_(pc.is_null(here), pc.is_null(former)))
        new[1:] |= ~same.to_numpy()
    return np.cumsum(new)


def neighbours(
    ordered: DataFrame, by: Sequence[str], fields: Sequence[str], offsets: Iterable[int], names: dict[int, str] | None = None
) -> DataFrame:
    """Attach the rows ``k`` positions away (negative: before) within the same ``by`` key.

    ``ordered`` must be stored rows in the partitions and order of :func:`in_order`, sorted by ``by``
    first; rows may have been dropped since. They keep their order. For each offset ``k`` a struct column
    with ``fields`` of that row is added, named ``names[k]`` (default ``prev1``, ``next2`` ...); it is
    null when no such row of the same key exists.
    """
    offs = sorted(set(int(k) for k in offsets if k != 0))
    if not offs:
        return ordered
    back, ahead = max(0, -offs[0]), max(0, offs[-1])
    names = {k: f"prev{-k}" if k < 0 else f"next{k}" for k in offs} | dict(names or {})
    needed = list(dict.fromkeys([*by, *fields]))
    # A few rows for each partition, whatever the size of the table.
    borders = ordered.sparkSession.sparkContext.broadcast(_borders(ordered.select(*needed), back, ahead))

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        before = after = None

        def look_up(following: pa.Table) -> pa.RecordBatch:
            nonlocal before
            batch = waiting.pop(0)
            near = pa.concat_tables([before, batch.select(needed), following[:ahead]]).combine_chunks()
            group, at = _groups(near, by), before.num_rows + np.arange(batch.num_rows)
            for k in offs:
                other = np.clip(at + k, 0, near.num_rows - 1)
                missing = (other != at + k) | (group[other] != group[at])
                columns = [near[f].take(pa.array(other)).combine_chunks() for f in fields]
                batch = batch.append_column(names[k], pa.StructArray.from_arrays(columns, names=list(fields), mask=pa.array(missing)))
            before = near[: at[-1] + 1][max(0, int(at[-1]) + 1 - back) :]
            return batch.combine_chunks().to_batches()[0]

        for batch in filter(len, batches):
            table = pa.Table.from_batches([batch])
            if before is None:
                first, before, after = (t.cast(table.select(needed).schema) for t in borders.value[TaskContext.get().partitionId()])
                if not first.equals(table.select(needed)[:1]):
                    raise RuntimeError("the rows have moved to other partitions since they were put in order")
            waiting.append(table)
            while sum(t.num_rows for t in waiting[1:]) >= max(1, ahead):
                yield look_up(pa.concat_tables([t.select(needed) for t in waiting[1:]]))
        while waiting:
            yield look_up(pa.concat_tables([*(t.select(needed) for t in waiting[1:]), after]))

    kind = T.StructType([ordered.schema[f] for f in fields])
    return ordered.mapInArrow(attach, T.StructType([*ordered.schema, *(T.StructField(names[k], kind) for k in offs)]))
