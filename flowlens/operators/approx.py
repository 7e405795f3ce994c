"""Approximate and sketch-based aggregates for dashboards over very large event tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import all_present


def approx_distinct(
    df: DataFrame, by: Sequence[str], col: str, out: str, rsd: float = 0.01, exact_below: int = 20
) -> DataFrame:
    """Distinct count of ``col`` per group, by HyperLogLog, exact for small groups.

    Groups whose sketch estimate is under ``2 * exact_below`` are recounted
    exactly. Only the rows of those small groups take part in the exact count
    and they are combined map-side, so a small group with a heavy client costs
    one row per task.
    """
    sketch = df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).alias("_approx"))
    small = sketch.where(F.col("_approx") < 2 * exact_below).select(*by)
    exact = (
        df.join(small, list(by), "left_semi")
        .groupBy(*by)
        .agg(F.count_distinct(col).alias("_exact"))
    )
    return sketch.join(exact, list(by), "left").select(
        *by, F.coalesce(F.col("_exact"), F.col("_approx")).cast("long").alias(out)
    )


def heavy_hitters(df: DataFrame, key: str, share: float, count_col: str = "est_events") -> DataFrame:
    """Keys holding more than ``share`` of all rows, with their row counts. Null keys are never heavy.

    Counts are combined before the shuffle, so a key with very many rows costs no more than others.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counted = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counted.where(F.col(count_col) > F.lit(share) * total)


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Exact count and approximate quantiles per group over non-missing values.

    ``percentile_approx`` returns values that occur in the group; with the
    default accuracy the rank error is at most ``n / accuracy``.
    """
    v = F.col(value)
    valid = df.where(v.isNotNull() & ~F.isnan(v) & all_present(list(by)))
    q = F.percentile_approx(v, list(probs), accuracy)
    out = valid.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
