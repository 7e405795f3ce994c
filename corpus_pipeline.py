"""From raw documents to packed training sequences, one stored stage after the other.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that stay, with the columns of
``documents``; the last returns the packed pieces. A stage sees only what the one before it kept.
Its ``docs`` are read from stored Parquet files, whose rows are told apart by their place there: every
row stays or goes by itself, also where a ``doc_id`` is repeated or missing. An empty table passes
through every stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.decontamination import contaminated_documents
from flowlens.llm.exact_dedup import exact_duplicates
from flowlens.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from flowlens.llm.ngram_join import near_duplicates
from flowlens.llm.packing import pack_documents
from flowlens.session import fresh_output_path
from flowlens.sources import read_table


def _keep(docs: DataFrame, decide: Callable[[DataFrame], DataFrame], stays: str) -> DataFrame:
    """Drop the rows that do not stay by what ``decide`` says of each ``row_key``.

    Row keys sort by ``doc_id``, rows without one last, and then by file and place in it.
    """
    file, at = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")
    rows = docs.select("*", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", file, at).alias("row_key"))
    dropped = decide(rows).where(f"not ({stays})").select("row_key.file", "row_key.at")
    placed = rows.select(*docs.columns, F.col("row_key.file").alias("_file"), F.col("row_key.at").alias("_at"))
    return placed.join(dropped, (F.col("_file") == F.col("file")) & (F.col("_at") == F.col("at")), "left_anti").select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without any language (null, empty or no letter) and name the language where it was missing.

    Without a single labelled text there is nothing to learn from; then languages stay unnamed.
    """
    if docs.where(F.col("lang").isNotNull()).isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    model = train_language_model(docs, "text", "lang", F.col("doc_id"))
    named = identify_languages(docs, model, "text").where(F.col("lang_pred") != UNDETERMINED)
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return _keep(docs, lambda rows: exact_duplicates(rows, "row_key"), "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of nearly equal texts."""
    first = "row_key.file = component_id.file and row_key.at = component_id.at"
    return _keep(docs, lambda rows: near_duplicates(rows, "row_key"), first)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages in a twentieth of their words or more."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _keep(docs, lambda rows: contaminated_documents(rows, benchmark, "row_key"), "not contaminated")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of the remaining documents into sequences of 1,024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_output_path(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
