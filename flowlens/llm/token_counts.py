"""Token counts with a cache: a text is encoded once per tokenizer, however often it occurs.

Counts are stored under the digest of the text and that of the tokenizer file. A run looks up all
texts, encodes each distinct missing one, and appends the new counts to the stored table.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import ensure_checkpoint_dir
from flowlens.sources import read_table

CONTEXT_TOKENS = 4096
ENCODED_TOGETHER = 64
CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


@lru_cache(maxsize=1)
def _tokenizer(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def open_cache(spark: SparkSession, path: str) -> str:
    """Create an empty cache folder at ``path`` unless there is one, and return the path."""
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(path)
    return path


def count_tokens(docs: DataFrame, model_file: str, cache: str, id_col: str = "doc_id", text_col: str = "text", limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Count the tokens of every text without added special tokens; null counts as empty.

    ``cache`` is a folder made by :func:`open_cache`; two jobs should not append to it at the same
    time, though a count stored twice does no harm. Returns a row per input row: ``id_col``,
    ``n_bytes``, ``n_tokens`` and ``over_limit``. Other columns are not read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    with open(model_file, "rb") as model:
        tokenizer = hashlib.sha256(model.read()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest"))
    texts = docs.select(digest.alias("digest"), text.alias("text"))

    def encode(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, ENCODED_TOGETHER):
                some = batch.slice(first, ENCODED_TOGETHER)
                counts = [len(ids) for ids in _tokenizer(model_file).encode(some.column(1).to_pylist(), num_threads=1)]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    def stored() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == tokenizer).select("digest", "n_tokens")

    misses = texts.dropDuplicates(["digest"]).join(stored(), "digest", "left_anti")
    new = misses.mapInArrow(encode, "digest binary, n_tokens long")
    new.select("digest", F.lit(tokenizer).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    # Written once more, the counts meet the rows in a plain join, in which Spark splits a text with very many rows.
    counts = stored().dropDuplicates(["digest"]).checkpoint()
    return rows.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; a cache in the work folder keeps them for later runs."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, base_dir, "documents"), model, open_cache(spark, f"{ensure_checkpoint_dir(spark)}/token_count_cache"))
