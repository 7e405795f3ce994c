"""Shared steps of the ready-made jobs: loading product tables and saving results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.session import fresh_output_path
from flowlens.sources import decode_binary, read_table
from flowlens.sources.schemas import BY_TABLE


def load(spark: SparkSession, base_dir: str, name: str, declared: bool = False) -> DataFrame:
    """A product table from ``base_dir``; with ``declared`` the known schema is enforced."""
    return read_table(spark, base_dir, name, BY_TABLE.get(name) if declared else None)


def tracker_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tracker export with its byte columns decoded as UTF-8 text."""
    return decode_binary(load(spark, base_dir, "tracker_export"), ["clid", "event_name"])


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and return the stored table.

    Each call writes a new folder, so nothing earlier is overwritten, and the
    returned frame reads the stored files rather than recomputing the plan.
    """
    spark = df.sparkSession
    path = fresh_output_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
