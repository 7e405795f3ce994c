"""Readers and writers: Parquet tables, CSV hand-off files, JDBC databases and SQL over views."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"
NULL_TOKEN = "\u0000"  # stands for an unquoted empty CSV field while parsing


def table_path(base_dir: str, name: str) -> str:
    """Location of one table in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table from a folder of tables, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def decode_binary(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Return ``df`` with binary columns decoded as UTF-8 text.

    Readers ignore ``binaryAsString`` for files whose footer says BINARY, so the
    decode is an explicit cast. Without ``columns`` every binary column is decoded.
    """
    wanted = set(columns) if columns is not None else None
    exprs: list[Column] = []
    for field in df.schema.fields:
        decode = isinstance(field.dataType, T.BinaryType) and (wanted is None or field.name in wanted)
        exprs.append(F.col(field.name).cast("string").alias(field.name) if decode else F.col(field.name))
    return df.select(*exprs)


def read_parquet(spark: SparkSession, path: str, binary_as_string: bool = True, schema: T.StructType | None = None) -> DataFrame:
    """Scan Parquet at ``path``; binary columns come back as text unless asked otherwise."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return decode_binary(df) if binary_as_string else df


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword frame as a temporary view of that name and run ``query``."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


def write_csv(df: DataFrame, path: str, bom: bool = True) -> str:
    """Write ``df`` as spreadsheet-ready UTF-8 CSV with a header.

    The byte-order mark is written by prefixing the first header name with
    U+FEFF, since Spark has no ``utf-8-sig`` encoding. Fields with commas, quotes
    or line breaks are quoted; null is written as an empty field and empty text
    as ``""`` so the two stay apart on the way back.
    """
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", None)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` (or a spreadsheet) with a declared schema.

    Column names come from ``schema``, so a byte-order mark on the first header
    name never reaches the result. An unquoted empty field reads as null and a
    quoted one (``""``) as empty text: the parser hands unquoted empty fields
    over as ``NULL_TOKEN``, which is then read as null.
    """
    return (
        spark.read.schema(schema)
        .option("nullValue", NULL_TOKEN)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Iterable[str] | None = None,
    where: str | None = None,
    limit: int | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a projected, filtered table from a JDBC database.

    Projection and filter are pushed into the database by the JDBC source. A
    limit goes into a subquery so that the database, not Spark, cuts the rows.
    With ``partition_column`` and bounds the read is split into parallel ranges.
    """
    cols = ", ".join(columns) if columns else "*"
    if limit is not None:
        clause = f" WHERE {where}" if where else ""
        source = f"(SELECT {cols} FROM {table}{clause} FETCH FIRST {int(limit)} ROWS ONLY) limited"
    else:
        source = table
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    df = reader.load()
    if limit is None:
        if where:
            df = df.where(where)
        if columns:
            df = df.select(*columns)
    return df
