"""Exact duplicates by chunk recipes.

Each text is cut into content-defined chunks and described by its recipe: the ordered list of
128-bit chunk identifiers. Two texts are equal when their recipes are equal, so grouping moves
recipes, not texts. Only the chunks of texts whose recipe occurs more than once are moved, once, to
verify byte by byte that an identifier stands for one content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.arrow_text import code_points, content_cuts, slices, utf8, without_spaces
from flowlens.llm.key_filter import maybe_wanted
from flowlens.session import ensure_checkpoint_dir
from flowlens.sources import read_table

MEAN_CHUNK_BYTES = 2048
_ID_BYTES = 16


def _chunks(batches: Iterator[pa.RecordBatch], mean_bytes: int):
    """Per slice of rows: the slice, its characters per row, and each row's text and list of chunks."""
    for piece in slices(batches, 1):
        data, offsets = utf8(piece.column(1))
        lengths = code_points(data, offsets)
        data, offsets = without_spaces(data, offsets)
        cuts = content_cuts(data, offsets, mean_bytes).tolist()
        text, rows, at = data.tobytes(), [], 0
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            chunks, begin = [], start
            while at < len(cuts) and cuts[at] <= end:
                chunks.append(text[begin : cuts[at]])
                begin, at = cuts[at], at + 1
            rows.append((text[start:end], chunks))
        yield piece, lengths, rows


def _identify(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=_ID_BYTES).digest()


def text_recipes(docs: DataFrame, id_col: str, text_col: str, mean_bytes: int = MEAN_CHUNK_BYTES) -> DataFrame:
    """Per row: ``id``, ``n_chars`` of the text, ``text_sha256`` without white space, and its ``recipe``."""

    def describe(batches):
        for piece, lengths, rows in _chunks(batches, mean_bytes):
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column(0),
                    pa.array(lengths, pa.int64()),
                    pa.array([hashlib.sha256(text).hexdigest() for text, _ in rows]),
                    pa.array([b"".join(map(_identify, chunks)) for _, chunks in rows], pa.binary()),
                ],
                names=["id", "n_chars", "text_sha256", "recipe"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"id {kind}, n_chars long, text_sha256 string, recipe binary")


def verify_chunks(docs: DataFrame, id_col: str, text_col: str, shared: DataFrame, mean_bytes: int = MEAN_CHUNK_BYTES) -> None:
    """Raise ``ValueError`` if two different chunks of the documents in ``shared`` (column ``id``) have one identifier."""

    def contents(batches):
        for _, _, rows in _chunks(batches, mean_bytes):
            chunks = list({chunk for _, own in rows for chunk in own})
            yield pa.RecordBatch.from_arrays(
                [pa.array([_identify(c) for c in chunks], pa.binary()), pa.array(chunks, pa.binary())], names=["chunk", "content"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    contested = (
        maybe_wanted(rows, "id", shared, "id")
        .mapInArrow(contents, "chunk binary, content binary")
        .groupBy("chunk")
        .agg(F.min("content").alias("least"), F.max("content").alias("most"))
        .where(F.col("least") != F.col("most"))
    )
    if not contested.isEmpty():
        raise ValueError("two different chunks share an identifier")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts and choose the row of each group that stays.

    Texts are equal when they match after deleting ASCII white space; null counts as empty, and all
    empty texts are one group. The row with the most characters stays, then the smallest id (null
    last), then the first such row, so of fully repeated rows one stays. Returns a row per input
    row: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    recipes = (
        text_recipes(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    )
    best = F.min(F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id"), F.col("row")))
    groups = recipes.groupBy("recipe").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    # Stored, the groups meet the rows in a plain join, in which Spark splits a recipe with very many rows.
    groups = groups.checkpoint()
    grouped = recipes.join(groups, "recipe")
    verify_chunks(docs, id_col, text_col, grouped.where(F.col("group_size") > 1))
    return grouped.select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))


#: What :func:`document_duplicates` returns, stated directly over the texts.
DOCUMENT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), ranked AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM ranked
"""
