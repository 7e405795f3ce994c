"""Positional work without a single partition: indexes, slices, sorts, top-k and samples.

Spark has no row index, so every positional operator takes an explicit order
or key. Global positions come from :func:`flowlens.operators.sequence.dense_index`.
Samples are exact in size and repeatable: rows are ranked by a seeded hash of
their key, which does not depend on how the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.sequence import dense_index

TOP_ROWS = 100_000  # slices that end before this position come from a top-k
HASH_BUCKET_BITS = 20  # 2^20 ordered hash buckets; their count table stays small


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_row_index(df: DataFrame, order_by: Sequence[Column | str], index_col: str = "row_index") -> DataFrame:
    """Number rows densely from 0 in ``order_by`` (which must be a total order)."""
    return dense_index(df, _cols(order_by), index_col)


def slice_rows(df: DataFrame, order_by: Sequence[Column | str], start: int, end: int, index_col: str = "row_index") -> DataFrame:
    """Rows whose 0-based position lies in ``[start, end]``, both ends inclusive.

    Near the top a distributed top-k finds them; only deeper slices number the whole table.
    """
    if end < TOP_ROWS:
        top = head(df, order_by, end + 1, index_col).withColumn(index_col, F.col(index_col).cast("long"))
        return top.where(F.col(index_col).between(start, end))
    return with_row_index(df, order_by, index_col).where(F.col(index_col).between(start, end))


def drop_rows(indexed: DataFrame, index_col: str, labels: Sequence[int]) -> DataFrame:
    """Remove rows by index label; the other rows keep their labels."""
    return indexed.where(~F.col(index_col).isin(list(labels)) | F.col(index_col).isNull())


def head(df: DataFrame, order_by: Sequence[Column | str], n: int = 5, pos_col: str = "pos", first: int = 0) -> DataFrame:
    """The first ``n`` rows in ``order_by`` with their position (from ``first``).

    Planned as a distributed top-k (each task keeps its best ``n``), so only
    ``n`` rows per task travel.
    """
    order = _cols(order_by)
    top = df.orderBy(*order).limit(n)
    return top.withColumn(pos_col, (F.row_number().over(Window.orderBy(*order)) - 1 + first).cast("int"))


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int = 5, pos_col: str = "rank_pos") -> DataFrame:
    """The ``k`` first rows of ``order_by`` numbered from 1."""
    return head(df, order_by, k, pos_col, first=1)


def sort_rows(df: DataFrame, order_by: Sequence[Column | str], pos_col: str = "pos") -> DataFrame:
    """Every row with its 0-based position in a total order; no single-partition sort."""
    return with_row_index(df, order_by, pos_col)


def hash_ranked_pick(
    df: DataFrame,
    key: Sequence[str],
    size: Callable[[Column], Column],
    seed: int = 42,
    flag_col: str = "_picked",
) -> DataFrame:
    """Flag exactly ``size(n)`` rows, the ones with the smallest seeded hash of ``key``.

    The hash orders rows as a random permutation that repeats for a seed and
    ignores partitioning; ``key`` must identify a row, and breaks hash ties.
    The top bits of the hash cut the rows into ordered buckets. One small
    table of bucket counts gives ``n``, the buckets wholly inside the pick and
    the single bucket that straddles its edge; only that bucket's rows are
    ranked, to find the last picked row. The flag is then a comparison with
    that row, so the table is read three times whatever its size and never
    sorted or shuffled whole.
    """
    keys = [F.col(c) for c in key]
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *keys)).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - HASH_BUCKET_BITS)
    )
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.select(
        "_b", "_cnt",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_total"),
    ).withColumn("_k", size(F.col("_total")).cast("long"))
    plan = cum.agg(
        F.max(F.when(F.col("_before") + F.col("_cnt") <= F.col("_k"), F.col("_b"))).alias("last_inside"),
        F.max(F.when((F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_cnt") > F.col("_k")),
                     F.struct(F.col("_b"), (F.col("_k") - F.col("_before")).alias("rank")))).alias("edge"),
    ).first()
    flag = F.lit(False)
    if plan is not None and plan["last_inside"] is not None:
        flag = F.col("_b") <= F.lit(plan["last_inside"])
    if plan is not None and plan["edge"] is not None:
        edge_b, rank = plan["edge"]["_b"], plan["edge"]["rank"]
        last = (
            hashed.where(F.col("_b") == F.lit(edge_b))
            .select("_h", *keys)
            .orderBy("_h", *keys)
            .offset(rank - 1)
            .limit(1)
            .first()
        )
        types = {f.name: f.dataType for f in df.schema.fields}
        bound = F.struct(F.lit(last["_h"]).alias("_h"), *[F.lit(last[c]).cast(types[c]).alias(c) for c in key])
        flag = flag | ((F.col("_b") == F.lit(edge_b)) & (F.struct("_h", *keys) <= bound))
    return hashed.withColumn(flag_col, flag).drop("_h", "_b")


def sample_fraction(df: DataFrame, key: Sequence[str], fraction: float, seed: int = 42) -> DataFrame:
    """Exactly ``round(fraction * n)`` rows (half to even), uniformly without replacement."""
    picked = hash_ranked_pick(df, key, lambda n: F.bround(F.lit(fraction) * n, 0), seed)
    return picked.where("_picked").drop("_picked")


def sample_n(df: DataFrame, key: Sequence[str], n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, row count)`` rows, uniformly without replacement."""
    picked = hash_ranked_pick(df, key, lambda total: F.least(total, F.lit(n)), seed)
    return picked.where("_picked").drop("_picked")


def train_test_split(
    df: DataFrame, key: Sequence[str], test_size: float = 0.9, seed: int = 42, side_col: str = "side",
    test_label: str = "predict", train_label: str = "label",
) -> DataFrame:
    """Label every row ``test_label`` (exactly ``ceil(test_size * n)`` rows) or ``train_label``."""
    picked = hash_ranked_pick(df, key, lambda n: n - F.ceil(F.lit(test_size) * n), seed)
    return picked.withColumn(side_col, F.when(F.col("_picked"), F.lit(train_label)).otherwise(F.lit(test_label))).drop(
        "_picked"
    )
