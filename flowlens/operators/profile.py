"""Table profiling: column types, non-missing and missing counts, and shape.

Each profile is one aggregation pass over the table, however many columns it
has; the per-column results are unpivoted from that single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import missing


def _unpivot_counts(df: DataFrame, counts: dict[str, F.Column], value_name: str) -> DataFrame:
    one_row = df.agg(*[expr.alias(f"c{i}") for i, expr in enumerate(counts.values())])
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(i).cast("int").alias("position"),
            F.lit(df.schema[name].dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").cast("long").alias(value_name),
        )
        for i, name in enumerate(counts)
    ]
    return one_row.select(F.inline(F.array(*entries)))


def profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 0-based position, simple type name and non-missing count."""
    counts = {c: F.count_if(~missing(df, c)) for c in df.columns}
    return _unpivot_counts(df, counts, "non_missing")


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: name and the number of missing values (null, or NaN for floats)."""
    counts = {c: F.count_if(missing(df, c)) for c in df.columns}
    return _unpivot_counts(df, counts, "missing").select("column_name", "missing")


def shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and number of columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )
