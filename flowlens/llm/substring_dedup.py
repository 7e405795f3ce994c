"""Passages of over 50 words that occur in more than one document.

Texts are cut into chunks of varying length where a gear rolling hash is smallest, so that a passage is
cut at the same places whatever was inserted before it. Of every window of ``MIN_WORDS`` words the chunk
in its middle runs from the smallest hash of the window's first half to that of its second; neighbouring
windows mostly have the same chunk, and equal windows always do. Chunks are deduplicated by digest. Then
only windows around a repeated chunk are compared, by the 64-bit digest of their bytes, to find where the
passage begins and ends. Overlapping repeated windows together are the whole passage, to the word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.arrow_text import NOT_SPACE, gear_hashes, least_nearby, mix, powers, slices, utf8
from flowlens.llm.key_filter import flagged, hash_flags
from flowlens.session import ensure_checkpoint_dir
from flowlens.sources import read_table

MIN_WORDS = 51
# The hash at a byte looks back 15 bytes; eight words with a space or a letter of three bytes each cover them.
_CUTS = ((8, 30), (30, MIN_WORDS))
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; Han characters, kana and Thai letters, written without spaces, are a word each."""
    member = NOT_SPACE[data]
    alone = (data >= 0xE3) & (data <= 0xE9)
    alone[:-1] |= (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xBB)
    first = alone.copy()
    first[1:] |= ~member[:-1]
    first[3:] |= alone[:-3]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    first &= member
    last = member.copy()
    last[:-1] &= ~member[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _windows(column: pa.Array) -> tuple[Callable[[np.ndarray, np.ndarray], np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every window of a slice of texts.

    Returns a function from starts and ends to digests, the digest of every chunk, whether a window has
    another chunk than the window before, and the row, start and end (bytes within the slice) of the windows.
    """
    data, offsets = utf8(column)
    start, end = _words(data, offsets) if len(data) else (offsets[:0], offsets[:0])
    # One running sum over the slice gives the digest of any stretch of it.
    forward, back = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * forward[: len(data)], out=total[1:])

    def digests(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((total[b] - total[a]) * back[a] + (b - a).astype(np.uint64))

    if len(start) < MIN_WORDS:
        none = np.zeros(0, dtype=np.int64)
        return digests, none.astype(np.uint64), none.astype(bool), none, none, none
    # Per word, its smallest hash and, in the lower half of the number, where that is.
    hashes = (gear_hashes(data).astype(np.uint64) << np.uint64(32)) | np.arange(len(data), dtype=np.uint64)
    hashes = np.append(hashes, np.uint64(0))
    least = np.minimum.reduceat(hashes, np.stack([start, end], axis=1).ravel())[::2]
    count = len(start) - MIN_WORDS + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    whole = row[:count] == row[MIN_WORDS - 1 :]
    cuts = [(least_nearby(least, stop - begin)[begin : begin + count][whole] & np.uint64(0xFFFFFFFF)).astype(np.int64) for begin, stop in _CUTS]
    row = row[:count][whole]
    changed = np.ones(len(row), dtype=bool)
    changed[1:] = row[1:] != row[:-1]
    for cut in cuts:
        changed[1:] |= cut[1:] != cut[:-1]
    return digests, digests(*[cut[changed] for cut in cuts]), changed, row, start[:count][whole], end[MIN_WORDS - 1 :][whole]


def _first_in_row(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether each value is the first of its kind in its row."""
    order = np.lexsort((value, row))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (row[order][1:] != row[order][:-1]) | (value[order][1:] != value[order][:-1])
    out = np.zeros(len(order), dtype=bool)
    out[order] = new
    return out


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every passage of at least ``MIN_WORDS`` words that a document shares with another one.

    Passages are equal byte for byte, white space included; what repeats only within one document does
    not count. Returns a row per passage: ``id_col``, ``start_byte`` and ``end_byte`` in the UTF-8 text,
    and ``is_copy``, false where the document of the smallest id (null last) holds it. Documents without
    shared passages, null and short texts give no row. Every row is a document, also with a null or
    repeated id; rows are told apart by their place in ``docs``, which should be a stored table. Other
    columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ids = docs.select(F.col(id_col).alias("id"))
    unique = ids.groupBy("id").count().where("id IS NULL OR count > 1").isEmpty()
    # Rows are told apart by their id if it can do that, which keeps what is shuffled below small.
    row_key = F.col(id_col) if unique else F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("place"))
    rows = docs.select(row_key.alias("doc"), F.col(text_col).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()

    def count(batches):
        for piece in slices(batches, 1):
            _, chunk, changed, row, _, _ = _windows(piece.column(1))
            yield pa.RecordBatch.from_arrays([pa.array(chunk[_first_in_row(row[changed], chunk)].view(np.int64))], names=["chunk"])

    repeated = rows.mapInArrow(count, "chunk long").groupBy("chunk").count().where("count > 1").select("chunk").checkpoint()
    flags = docs.sparkSession.sparkContext.broadcast(hash_flags(repeated, "chunk", repeated.count()))

    def find(batches):
        for piece in slices(batches, 1):
            digests, chunk, changed, row, start, end = _windows(piece.column(1))
            some = flagged(flags.value, chunk)[np.cumsum(changed) - 1]
            row, start, end = row[some], start[some], end[some]
            digest, at = digests(start, end), pa.array(row)
            begin = utf8(piece.column(1))[1][row]
            start, end = start - begin, end - begin
            columns = [piece.column(0).take(at), *map(pa.array, (digest.view(np.int64), start.astype(np.int32), end.astype(np.int32)))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "digest", "start", "end"])

    windows = rows.mapInArrow(find, f"doc {kind}, digest long, start int, end int")
    owners = windows.groupBy("digest").agg(F.min("doc").alias("owner"), F.max("doc").alias("other")).where("owner <> other").select("digest", "owner").checkpoint()
    marked = windows.join(owners, "digest").select("doc", "start", "end", (F.col("doc") != F.col("owner")).alias("is_copy"))
    # Overlapping windows of one document are joined to whole passages.
    order = Window.partitionBy("doc", "is_copy").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = marked.withColumn("begins", F.when(F.col("start") <= reached, 0).otherwise(1))
    passages = begins.withColumn("passage", F.sum("begins").over(order)).groupBy("doc", "is_copy", "passage")
    found = passages.agg(F.min("start").cast("long").alias("start_byte"), F.max("end").cast("long").alias("end_byte"))
    return found.select(F.col("doc" if unique else "doc.id").alias(id_col), "start_byte", "end_byte", "is_copy")


def document_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All passages that documents share with each other."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
