"""Exploration of an event table: grouped statistics, frequencies, bins and series.

Missing keys are dropped from groupings and shares are taken over rows with a
key. Floating values treat NaN as missing. Every aggregate here is combined
map-side before its shuffle, so a key holding a third of the rows costs one
partial row per task, not a third of the rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import all_present, nan_to_null, truncate_ntz
from flowlens.operators.sequence import dense_index


def group_stats(df: DataFrame, by: Sequence[str], value: str, prefix: str = "") -> DataFrame:
    """Per group: count, mean, min, max and sum of the non-missing values.

    Rows with a null key are ignored. A group without values has count 0, sum 0
    and null mean, min and max.
    """
    keyed = df.where(all_present(list(by)))
    v = nan_to_null(value)
    return keyed.groupBy(*by).agg(
        F.count(v).alias("value_count"),
        F.avg(v).alias(f"mean_{prefix}" if prefix else "mean"),
        F.min(v).alias(f"min_{prefix}" if prefix else "min"),
        F.max(v).alias(f"max_{prefix}" if prefix else "max"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias(f"sum_{prefix}" if prefix else "sum"),
    )


def value_counts(df: DataFrame, col: str, count_name: str = "row_count") -> DataFrame:
    """Frequency of each non-null value with its share and percent and a rank.

    ``rank_pos`` orders by count descending, then value ascending, from 1. The
    total comes from the grouped counts through a one-row broadcast; the rank
    uses the distributed index, so a high-cardinality column never sorts in one
    task.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name)).scalar()
    shared = counts.select(
        col,
        count_name,
        (F.col(count_name) / total).alias("share"),
        (F.lit(100.0) * F.col(count_name) / total).alias("percent"),
    )
    ranked = dense_index(shared, [F.col(count_name).desc(), F.col(col).asc()], "_rank")
    return ranked.withColumn("rank_pos", (F.col("_rank") + 1).cast("int")).drop("_rank")


def crosstab(df: DataFrame, row: str, col: str, values: Sequence[str]) -> DataFrame:
    """Contingency counts of ``row`` against the listed ``values`` of ``col``, zero-filled.

    Rows with either key null are ignored. Listing the values fixes the output
    columns and saves the job that would discover them.
    """
    keyed = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    table = keyed.groupBy(row).pivot(col, list(values)).agg(F.count(F.lit(1)))
    return table.select(row, *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in values])


def group_count(df: DataFrame, by: Sequence[str], value: Column, name: str) -> DataFrame:
    """Non-null count of ``value`` per multi-column key; rows with a null key are ignored."""
    keyed = df.where(all_present(list(by)))
    return keyed.groupBy(*by).agg(F.count(value).alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a column, null included once when present."""
    return df.select(col).distinct()


def text_length_stats(df: DataFrame, text: str) -> DataFrame:
    """Count, total and longest length in code points of the non-null texts."""
    n = F.length(F.col(text))
    return df.agg(
        F.count(F.col(text)).alias("comment_count"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total_chars"),
        F.max(n).cast("long").alias("max_chars"),
    )


def concat_text(df: DataFrame, by: str, text: str, order_by: str, sep: str = " ") -> DataFrame:
    """Join each group's non-null texts with ``sep`` in ``order_by`` order.

    The result row holds the whole group's text by definition, so this suits
    bounded groups such as projects, not per-event streams.
    """
    rows = df.where(F.col(by).isNotNull() & F.col(text).isNotNull())
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("o"), F.col(text).alias("t"))))
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("comment_count"),
        F.array_join(F.transform(ordered, lambda x: x.getField("t")), sep).alias("all_text"),
    )


def time_series(df: DataFrame, ts: str, value: str, unit: str = "hour") -> DataFrame:
    """Row count and value statistics per time bucket (``hour`` or ``day``)."""
    v = nan_to_null(value)
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(truncate_ntz(F.col(ts), unit).alias(f"{unit}_start"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count(v).alias("duration_count"),
            F.avg(v).alias("mean_duration"),
            F.coalesce(F.sum(v), F.lit(0.0)).alias("sum_duration"),
        )
    )


def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between the smallest and largest value, empty bins included.

    Bin ``b`` covers ``[lo + (b-1) w, lo + b w)`` and the last bin also holds the
    maximum. When all values are equal every value lands in bin 1.
    """
    v = nan_to_null(value)
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    # One aggregate gives both bounds; every task then reads them as constants.
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo = F.lit(bounds["lo"]).cast("double")
    hi = F.lit(bounds["hi"]).cast("double")
    w = (hi - lo) / F.lit(bins)

    def edge(b: Column) -> Column:
        return lo + (b - F.lit(1)) * w

    guess = F.when(w == 0, F.lit(1)).otherwise(F.floor((F.col("v") - lo) / w) + 1)
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    # Division can land a value one bin off at an edge; compare with the edges themselves.
    exact = (
        F.when((guess > 1) & (F.col("v") < edge(guess)), guess - 1)
        .when((guess < bins) & (F.col("v") >= edge(guess + 1)) & (w > 0), guess + 1)
        .otherwise(guess)
    )
    counted = values.select(exact.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("value_count"))
    all_bins = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counted, "bin", "left")
        .where(lo.isNotNull())
        .select(
            "bin",
            edge(F.col("bin")).alias("lower_edge"),
            (lo + F.col("bin") * w).alias("upper_edge"),
            F.coalesce(F.col("value_count"), F.lit(0)).cast("long").alias("value_count"),
        )
    )


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping repeats and filling absent columns with nulls."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
