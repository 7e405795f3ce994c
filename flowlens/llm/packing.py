"""Pack tokenised documents into sequences of fixed length by patterns.

What has to be packed is only a histogram: how many pieces there are of each length. Patterns of up
to three lengths that fill a sequence exactly are enumerated, non-negative least squares fits how
often each is repeated, the counts are rounded down, and what is left over is packed best-fit
decreasing. All of that works on the histogram, whose size is the sequence length, so its cost does
not grow with the documents. Spark then gives every piece its place in parallel, from its rank among
the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.session import ensure_checkpoint_dir
from flowlens.sources import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
FIT_STEPS = 300
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def byte_encoding(rank_file: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a rank file, loaded once per Python worker."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_pieces(docs: DataFrame, rank_file: str, id_col: str, text_col: str, size: int, keep_ids: bool) -> DataFrame:
    """Every document's pieces of at most ``size`` tokens, numbered by length within each partition."""

    def cut(batches):
        encoding, part = byte_encoding(rank_file), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, dtype=np.int64).tolist()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                out = defaultdict(list)
                for row, text in enumerate(some.column(1).to_pylist()):
                    text = text or ""
                    special = any(token in text for token in SPECIAL_TOKENS)
                    ids = array("I", encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text))
                    ids.append(END_ID)
                    edges = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                    for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                        own = ids[start:end]
                        for name, value in (("row", row), ("piece", piece), ("start", start), ("length", end - start), ("crc", zlib.crc32(own)), ("rank", seen[end - start])):
                            out[name].append(value)
                        if keep_ids:
                            out["ids"].append(own)
                        seen[end - start] += 1
                columns = [some.column(0).take(pa.array(out["row"])), pa.array(out["piece"], pa.int32())]
                columns += [pa.array(out[name], pa.int64()) for name in ("start", "length", "crc", "rank")]
                columns.append(pa.array([part] * len(out["row"]), pa.int32()))
                if keep_ids:
                    columns.append(pa.array(out["ids"], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["id", "piece", "start", "length", "ids_crc32", "rank", "part", *["ids"] * keep_ids]
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long, rank long, part int"
    return rows.mapInArrow(cut, schema + ", ids array<int>" * keep_ids)


def fit_patterns(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of up to three lengths that fill a sequence exactly, and how often to use each.

    ``histogram[n]`` is the number of pieces of ``n`` tokens; its last index is the sequence length.
    Repeats are fitted by non-negative least squares (multiplicative steps) and rounded down, so
    they never use more pieces than there are.
    """
    size = len(histogram) - 1
    a, b = np.meshgrid(np.arange(size + 1), np.arange(size + 1), indexing="ij")
    c = size - a - b
    whole = (a >= b) & (b >= c) & (c >= 0)
    parts = np.stack([a[whole], b[whole], c[whole]])
    target = histogram.astype(float)
    target[0] = 0
    parts = parts[:, ((target[parts] > 0) | (parts == 0)).all(axis=0)]
    used = (parts > 0).astype(float)
    wanted = (target[parts] * used).sum(axis=0)
    repeats = np.full(parts.shape[1], target.sum() / max(1, 3 * parts.shape[1]))
    for _ in range(FIT_STEPS):
        made = sum(np.bincount(lengths, repeats, size + 1) for lengths in parts)
        repeats *= wanted / np.maximum((made[parts] * used).sum(axis=0), 1e-9)
    left, patterns = histogram.copy(), []
    for k in np.argsort(-repeats, kind="stable"):
        lengths = tuple(int(n) for n in parts[:, k] if n)
        times = min([int(repeats[k] + 1e-6), *(int(left[n]) // lengths.count(n) for n in lengths)])
        if times > 0:
            patterns.append((lengths, times))
            for n in lengths:
                left[n] -= times
    return patterns


def best_fit(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over a histogram: equal sequences are filled together, not one by one."""
    size = len(histogram) - 1
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    open_bins[size].append(((), int(histogram.sum())))
    for n in range(size, 0, -1):
        count = int(histogram[n])
        for room in range(n, size + 1):
            while count and open_bins[room]:
                lengths, times = open_bins[room].pop()
                each = min(room // n, count)
                filled = min(times, count // each)
                open_bins[room - n * each].append((lengths + (n,) * each, filled))
                count -= filled * each
                if times > filled:
                    open_bins[room].append((lengths, times - filled))
    return [(lengths, times) for bins in open_bins.values() for lengths, times in bins if lengths]


def plan_sequences(histogram: np.ndarray) -> dict[str, np.ndarray]:
    """Slots for all pieces: those of length ``length`` and rank ``first`` or more go to ``sequence`` onwards, at ``offset``."""
    patterns = fit_patterns(histogram)
    left = histogram.copy()
    for lengths, times in patterns:
        for n in lengths:
            left[n] -= times
    rank, sequence, slots = np.zeros(len(histogram), dtype=np.int64), 0, []
    for lengths, times in patterns + best_fit(left):
        offset = 0
        for n in lengths:
            slots.append((n, rank[n], sequence, offset))
            rank[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    return dict(zip(("length", "first", "sequence", "offset"), table.T))


def pack_documents(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS, keep_ids: bool = False
) -> DataFrame:
    """Place every document's tokens, each document ended by ``END_ID``, in sequences of at most ``size`` tokens.

    Only longer documents are cut; the first piece is then the shorter one. Returns a row per piece:
    ``id_col``, ``piece``, ``start`` (the document's tokens before it), ``length``, ``ids_crc32`` (of
    the ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``, where it begins in the
    sequence; with ``keep_ids`` also the ``ids``. Null and empty texts are one token. Repeated rows
    are packed each. Other columns are not read; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, rank_file, id_col, text_col, size, keep_ids).checkpoint()
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    histogram = np.zeros(size + 1, dtype=np.int64)
    for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``size`` rows
        histogram[row["length"]] = row["n"]
    slots = docs.sparkSession.sparkContext.broadcast(plan_sequences(histogram))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches):
        table = slots.value
        key = (table["length"] << 48) + table["first"]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(key, (length << 48) + rank, side="right") - 1
            sequence = table["sequence"][at] + rank - table["first"][at]
            columns = [batch.column(name) for name in kept] + [pa.array(sequence), pa.array(table["offset"][at])]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "sequence_id", "offset"])

    kept = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")).select(*kept, "rank")
    schema = ranked.select(*kept).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"))
