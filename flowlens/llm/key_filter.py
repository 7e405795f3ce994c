"""A filter of wanted keys of bounded size, to drop most rows before an exact join shuffles them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 23  # one megabyte of flags, whatever the number of keys
MOST_BITS = 1 << 26
MOST_TASK_BITS = 1 << 28  # 32 megabytes in every Python worker


def _slot(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits))


def _flag(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))


def maybe_wanted(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str, keys: int = 0) -> DataFrame:
    """Rows whose ``key`` may occur in ``wanted``: all that do, and a few that do not.

    The filter has ``FILTER_BITS`` flags, or eight for each of the ``keys`` expected, up to
    ``MOST_BITS``; it is a table with a row for each 64 of them and is broadcast. With more keys than
    flags it lets more rows through, so follow it with an exact join. Null keys are dropped.
    """
    bits = min(MOST_BITS, max(FILTER_BITS, 1 << (8 * keys).bit_length()))
    slot = _slot(F.col(wanted_key), bits)
    flags = (
        wanted.where(F.col(wanted_key).isNotNull())
        .groupBy(F.shiftright(slot, 6).alias("_word"))
        .agg(F.bit_or(_flag(slot)).alias("_flags"))
    )
    mine = _slot(F.col(key), bits)
    return (
        rows.withColumn("_word", F.shiftright(mine, 6))
        .join(F.broadcast(flags), "_word")
        .where(F.col("_flags").bitwiseAND(_flag(mine)) != 0)
        .select(*rows.columns)
    )


def hash_flags(hashes: DataFrame, column: str, keys: int = 0) -> np.ndarray:
    """Flags of the 64-bit hashes in ``column``, for use inside tasks with :func:`flagged`.

    There are ``FILTER_BITS`` flags, or sixteen for each of the ``keys`` expected, up to ``MOST_TASK_BITS``.
    """
    bits = min(MOST_TASK_BITS, max(FILTER_BITS, 1 << (16 * keys).bit_length()))
    slot = F.col(column).bitwiseAND(F.lit(bits - 1))
    found = hashes.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(_flag(slot)).alias("flags")).toArrow()
    table = np.zeros(bits // 64, dtype=np.uint64)
    table[found["word"].to_numpy()] = found["flags"].to_numpy().view(np.uint64)
    return table


def flagged(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for the hashes that :func:`hash_flags` has seen, and for a few others."""
    slot = hashes & np.uint64(64 * len(table) - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0
