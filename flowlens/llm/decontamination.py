"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is a list of windows of 13 words (a shorter item is one window), and a window is a
set of word shingles. For exact containment one token of each window has to match, so only its
rarest shingle over the corpus is joined. The match gives the place where the window would have to
start; a length and position bound drops windows that cannot fit there, and the remaining shingles
confirm the whole window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.arrow_text import ALPHANUMERIC, shingles, slices, utf8, words
from flowlens.llm.key_filter import flagged, hash_flags
from flowlens.session import ensure_checkpoint_dir
from flowlens.sources import read_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 5


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows of every item: ``item_id``, ``n_words`` and the hashes of its ``shingles`` in order."""

    def cut(batches):
        for piece in slices(batches, 1):
            hashes, bounds = words(*utf8(piece.column(1)), ALPHANUMERIC)
            items, lengths, lists = [], [], []
            for item, start, end in zip(piece.column(0).to_pylist(), bounds[:-1], bounds[1:]):
                size = min(WINDOW_WORDS, end - start)
                tokens = shingles(hashes[start:end], min(SHINGLE_WORDS, size)).view(np.int64)
                width = size - min(SHINGLE_WORDS, size) + 1
                for first in range(end - start - size + 1 if size else 0):
                    items.append(item)
                    lengths.append(size)
                    lists.append(tokens[first : first + width])
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(lengths, pa.int32()), pa.array(lists, pa.list_(pa.int64()))],
                names=["item_id", "n_words", "shingles"],
            )

    rows = benchmark.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, "item_id string, n_words int, shingles array<long>").distinct()


def benchmark_shingles(docs: DataFrame, id_col: str, text_col: str, windows: DataFrame) -> DataFrame:
    """Per document: ``id``, ``n_words``, and the ``hits``, its shingles that a window may hold, in text order."""
    known = windows.select(F.explode("shingles").alias("shingle"), F.least("n_words", F.lit(SHINGLE_WORDS)).alias("size"))
    sizes = sorted(row["size"] for row in known.select("size").distinct().collect())  # at most SHINGLE_WORDS rows
    flags = hash_flags(known, "shingle")

    def find(batches):
        for piece in slices(batches, 1):
            hashes, bounds = words(*utf8(piece.column(1)), ALPHANUMERIC)
            row, at, token = [], [], []
            for size in sizes:
                all_tokens = shingles(hashes, size)
                place = np.flatnonzero(flagged(flags, all_tokens))
                owner = np.searchsorted(bounds, place, side="right") - 1
                inside = place + size <= bounds[owner + 1]
                row.append(owner[inside])
                at.append((place - bounds[owner])[inside])
                token.append(all_tokens[place][inside])
            row, at, token = (np.concatenate(x or [np.zeros(0, np.int64)]) for x in (row, at, token))
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(row[order], np.arange(piece.num_rows + 1)).astype(np.int32)
            hits = pa.StructArray.from_arrays(
                [pa.array(at[order], pa.int32()), pa.array(token[order].astype(np.uint64).view(np.int64))], names=["at", "shingle"]
            )
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(np.diff(bounds), pa.int64()), pa.ListArray.from_arrays(pa.array(ends), hits)],
                names=["id", "n_words", "hits"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(find, f"id {kind}, n_words long, hits array<struct<at:int,shingle:long>>")


def contained_windows(found: DataFrame, windows: DataFrame) -> DataFrame:
    """Occurrences of whole windows: ``row``, ``start`` and ``n_words`` in the document, and ``item_id``.

    ``found`` has the hits of :func:`benchmark_shingles` and a unique ``row``.
    """
    reach = WINDOW_WORDS  # a window spans fewer shingles than this on either side of its rarest one
    hits = found.where(F.size("hits") > 0).select(
        "row", F.col("n_words").alias("doc_words"), "hits", F.posexplode("hits").alias("i", "hit")
    )
    hits = hits.select(
        "row",
        "doc_words",
        F.col("hit.at").alias("at"),
        F.col("hit.shingle").alias("shingle"),
        F.slice("hits", F.greatest(F.col("i") - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("near"),
    )
    rarity = hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    tokens = windows.select(
        F.xxhash64("item_id", "n_words", "shingles").alias("window"), "item_id", "n_words", "shingles", F.posexplode("shingles").alias("offset", "shingle")
    )
    # A shingle that no document has is the rarest of all: its windows occur nowhere.
    rarest = (
        tokens.join(rarity, "shingle", "left")
        .groupBy("window", "item_id", "n_words", "shingles")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"))
        .where(F.col("rarest.n") > 0)
        .select("item_id", "n_words", "shingles", "rarest.shingle", "rarest.offset")
    )
    start = F.col("at") - F.col("offset")
    expected = F.transform("shingles", lambda s, i: F.struct((start + i).cast("int").alias("at"), s.alias("shingle")))
    return (
        hits.join(rarest, "shingle")
        .where((start >= 0) & (start + F.col("n_words") <= F.col("doc_words")))
        .where(F.size(F.array_except(expected, "near")) == 0)
        .select("row", start.alias("start"), "n_words", "item_id")
    )


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """How much of each document repeats benchmark items.

    Words are runs of ASCII letters and digits and of any other non-ASCII characters, A-Z read as
    a-z. A word is hit when it lies in an occurrence of a benchmark window. Returns a row per input
    row: ``id_col``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the sorted item ids,
    joined by commas) and ``contaminated``, true when at least a twentieth of the words is hit.
    Null texts have no words; items without words are ignored; an item without id hits words but is
    not listed; repeated items count once. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark, item_col, item_text).checkpoint()
    found = (
        benchmark_shingles(docs, id_col, text_col, windows).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    )
    matches = contained_windows(found, windows).checkpoint()
    covered = F.explode(F.sequence("start", F.col("start") + F.col("n_words") - 1)).alias("word")
    hit = matches.select("row", covered).distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    items = matches.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    items = items.select("row", F.size("items").cast("long").alias("n_items"), F.array_join("items", ",").alias("listed"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        found.drop("hits")
        .join(hit.join(items, "row"), "row", "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce("listed", F.lit("")), 256).alias("items_sha256"),
            ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"),
        )
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how much of each."""
    return contaminated_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
