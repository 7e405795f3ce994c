"""Remove every passage of ``MATCH_BYTES`` bytes that also occurs elsewhere, by suffix arrays.

Two windows of that length can only be equal if the rarest-looking short string in them is equal. Each
stretch of neighbouring windows with the same such string is cut out with its bytes, and stretches are
sent to the shard that their string names, so that equal windows meet whatever documents they are in.
Strings that occur only once are dropped first, and of equal stretches one goes, with their number.

A shard sorts all suffixes of its stretches, by refining the order of ever longer beginnings
(Larsson and Sadakane), and measures how much neighbours in that order share (Kasai): equal windows
stand next to each other. A string with more stretches than a shard takes fills several, and their
windows are then also looked up, by binary search, among those of the other shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.arrow_text import least_nearby, mix, powers, slices, utf8
from flowlens.llm.key_filter import maybe_wanted
from flowlens.session import ensure_checkpoint_dir
from flowlens.sources import read_table

MATCH_BYTES = 400
_STRING_BYTES = 64
SHARD_STRETCHES = 2048
_STRETCH_WINDOWS = 4096
_SHARD_BYTES = 1 << 20
_LANES = 4096


def _digests(data: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` bytes."""
    forward, back = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * forward[: len(data)], out=total[1:])
    return mix((total[size:] - total[:-size]) * back[: len(data) - size + 1])


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Name, row, first and last window start (within the row) of every stretch of windows with one name.

    In texts that repeat themselves one name can go on for ever, so stretches also end at fixed places.
    The last result tells whether a stretch has its string more than once, and so maybe equal windows.
    """
    if len(data) < MATCH_BYTES:
        return np.zeros(0, dtype=np.uint64), *(np.zeros(0, dtype=np.int64),) * 4
    reach = MATCH_BYTES - _STRING_BYTES
    strings = _digests(data, _STRING_BYTES)
    names = least_nearby(strings, reach + 1)
    chosen = np.flatnonzero(strings == ~least_nearby(np.pad(~names, reach, constant_values=~np.uint64(0)), reach + 1))
    again = strings[chosen[1:]] == strings[chosen[:-1]]
    windows = np.maximum(np.diff(offsets) - MATCH_BYTES + 1, 0)
    row = np.repeat(np.arange(len(windows)), windows)
    first = np.cumsum(windows) - windows
    at = np.arange(len(row)) - first[row]
    names = names[at + offsets[row]]
    new = at % _STRETCH_WINDOWS == 0
    new[1:] |= names[1:] != names[:-1]
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(row))[: len(start)] - 1
    first_string, last_string = offsets[row[start]] + at[start], offsets[row[start]] + at[end] + reach
    twice = np.searchsorted(chosen[1:][again], last_string, side="right") > np.searchsorted(chosen[:-1][again], first_string)
    return names[start], row[start], at[start], at[end], twice


def _occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every stretch of the texts (document key, text), with the digest of its bytes."""
    for piece in slices(batches, 2):
        data, offsets = utf8(piece.column(2))
        name, row, lo, hi, twice = _stretches(data, offsets)
        text, start = data.tobytes(), offsets[row]
        digests = [hashlib.blake2b(text[a:b], digest_size=16).digest() for a, b in zip((start + lo).tolist(), (start + hi + MATCH_BYTES).tolist())]
        at = pa.array(row)
        columns = [piece.column(0).take(at), piece.column(1).take(at), pa.array(name.view(np.int64)), pa.array(digests, pa.binary()), pa.array(lo.astype(np.int32)), pa.array(hi.astype(np.int32)), pa.array(twice.astype(bool))]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "name", "digest", "lo", "hi", "twice"])


def _cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that are wanted of each text (text, list of stretches)."""
    for piece in slices(batches, 0):
        wanted = piece.column(1)
        texts, of = piece.column(0).cast(pa.binary()).to_pylist(), pc.list_parent_indices(wanted).to_pylist()
        fields = dict(zip((f.name for f in wanted.type.value_type), wanted.flatten().flatten()))
        bounds = zip(of, fields["lo"].to_pylist(), fields["hi"].to_pylist())
        content = pa.array([texts[i][lo : hi + MATCH_BYTES] for i, lo, hi in bounds], pa.binary())
        kept = ["name", "shard", "shards", "digest", "copies"]
        yield pa.RecordBatch.from_arrays([*(fields[k] for k in kept), content], names=[*kept, "content"])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in the order of their bytes.

    Larsson and Sadakane's refinement: once suffixes are ordered by their first h bytes, the order of
    those that begin h bytes later orders them by 2 h, and only groups that still tie are sorted again.
    """
    # To begin with, seven bytes in one number; its last byte puts a suffix that ends within them first.
    padded = np.append(data, np.zeros(7, dtype=np.uint8)).astype(np.uint64)
    key = np.zeros(len(data), dtype=np.uint64)
    for i in range(7):
        key = (key << np.uint64(8)) | padded[i : i + len(data)]
    key = (key << np.uint64(8)) | np.minimum(np.arange(len(data), 0, -1), 7).astype(np.uint64)
    order = np.argsort(key)
    rank = np.zeros(len(data) + 1, dtype=np.int64)
    slots, suffixes, key, reach = np.arange(len(data)), order, key[order], 7
    while True:
        new = np.append(True, key[1:] != key[:-1])
        first = np.flatnonzero(new)
        rank[suffixes] = slots[first][np.cumsum(new) - 1] + 1
        tied = np.repeat(np.diff(np.append(first, len(new))) > 1, np.diff(np.append(first, len(new))))
        slots, suffixes = slots[tied], suffixes[tied]
        if not len(slots):
            return order
        later = np.minimum(suffixes + reach, len(data))
        key = rank[suffixes] * (len(data) + 1) + rank[later]
        by = np.argsort(key)
        suffixes, key, reach = suffixes[by], key[by], 2 * reach
        order[slots] = suffixes


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, at most ``depth``.

    Kasai's rule, that a suffix shares at most one byte less than the one that begins a byte earlier, is
    followed in text order, in many stretches of the text at the same time.
    """
    n = len(data)
    padded = np.append(data.astype(np.int16), np.full(depth + 1, -1, dtype=np.int16))
    before = np.full(n + 1, n)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n + 1, dtype=np.int64)
    step = -(-n // _LANES)
    at = np.arange(0, n, step)
    end, length = np.minimum(at + step, n), np.zeros(len(at), dtype=np.int64)
    other = before[at]
    while True:
        more = (padded[at + length] == padded[other + length]) & (length < depth)
        length += more
        moving = np.flatnonzero(~more)
        if not len(moving):
            continue
        here = at[moving]
        shared[here] = length[moving]
        here = here + 1
        at[moving], length[moving] = here, np.maximum(length[moving] - 1, 0)
        other[moving] = before[here]
        if (here >= end[moving]).any():
            active = at < end
            at, end, length, other = at[active], end[active], length[active], other[active]
            if not len(at):
                break
    shared[order[0]] = 0
    return shared[order]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values."""
    edges = np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


_FOUND = "digest binary, first int, last int, name long, part int, windows array<long>"


def _compare(stretches: list[tuple]) -> pa.RecordBatch:
    """Equal windows among the stretches of some shards.

    A row with ``windows`` null holds a run of repeated windows of a stretch. Of a string that fills
    several shards there are also rows with the hashes of all windows, one row for each stretch and part
    of the hash range, ascending, each hash followed by its place.
    """
    stretches = list({s[3]: s for s in stretches}.values())
    data = np.frombuffer(b"".join(s[5] for s in stretches), dtype=np.uint8)
    ends = np.cumsum([len(s[5]) for s in stretches])
    starts = np.append(0, ends[:-1])
    window = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(window, starts, 1)
    np.add.at(window, ends - MATCH_BYTES + 1, -1)
    window = np.cumsum(window[:-1]) > 0
    order = suffix_array(data)
    group = np.cumsum(common_prefixes(data, order, MATCH_BYTES) < MATCH_BYTES)
    owner = np.searchsorted(ends, order, side="right")
    copies = np.array([s[4] for s in stretches])[owner] * window[order]
    repeated = np.zeros(len(data), dtype=bool)
    repeated[order] = (np.bincount(group, copies)[group] > 1) & window[order]
    out = []
    first, last = _runs(repeated & window)
    # A run may go on from one stretch to the next only across bytes that begin no window.
    of = np.searchsorted(ends, first, side="right")
    out += [(stretches[s][3], a - starts[s], b - 1 - starts[s], None, None, None) for s, a, b in zip(of.tolist(), first.tolist(), last.tolist())]
    if any(s[2] > 1 for s in stretches):
        hashes = _digests(data, MATCH_BYTES)
        for s, (name, _, shards, digest, _, _) in enumerate(stretches):
            if shards > 1:
                own = hashes[starts[s] : ends[s] - MATCH_BYTES + 1]
                by = np.argsort(own)
                borders = np.searchsorted(own[by], np.array([(i << 64) // shards for i in range(1, shards)], dtype=np.uint64))
                for part, some in enumerate(np.split(by, borders)):
                    if len(some):
                        out.append((digest, None, None, name, part, np.stack([own[some].view(np.int64), some], axis=1).ravel()))
    kinds = [pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
    columns = list(zip(*out)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["digest", "first", "last", "name", "part", "windows"])


def _search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take whole shards, whose rows are neighbours, until they hold ``_SHARD_BYTES``, and compare their stretches."""
    held, size, last = [], 0, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:2] != last and size >= _SHARD_BYTES:
                yield _compare(held)
                held, size = [], 0
            last = row[:2]
            held.append(row)
            size += len(row[5])
    if held:
        yield _compare(held)


def _merge(part: pa.Table) -> pa.Table:
    """Look up each stretch's windows among those of all shards, by binary search."""
    windows = [np.array(w, dtype=np.int64).reshape(-1, 2) for w in part["windows"].to_pylist()]
    everywhere = np.sort(np.concatenate([w[:, 0] for w in windows]))
    digest, at = [], []
    for name, own in zip(part["digest"].to_pylist(), windows):
        found = np.searchsorted(everywhere, own[:, 0], side="right") - np.searchsorted(everywhere, own[:, 0]) > 1
        digest += [name] * int(found.sum())
        at += own[found, 1].tolist()
    place = pa.array(at, pa.int32())
    return pa.table([pa.array(digest, pa.binary()), place, place], names=["digest", "first", "last"])


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the repeated bytes out of each text (id, text, first and last starts of repeated windows)."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
            text, kept, removed, end, runs = text or b"", hashlib.sha256(), 0, 0, 0
            for span in sorted((s["first"], s["last"]) for s in spans or []):
                if span[0] > end or not runs:
                    kept.update(text[end : span[0]])
                    runs, end = runs + 1, span[0]
                if span[1] + MATCH_BYTES > end:
                    removed += span[1] + MATCH_BYTES - end
                    end = span[1] + MATCH_BYTES
            kept.update(text[end:])
            rows.append((len(text), removed, runs, kept.hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """Take out of every text the bytes that a repeated string of ``MATCH_BYTES`` bytes covers.

    Texts are compared as UTF-8. A string is repeated when it also starts elsewhere, in another or the
    same text, also where both overlap; no occurrence stays. Returns a row per input row: ``id_col``,
    ``n_bytes`` before, ``n_removed``, ``n_spans`` (longest removed runs) and ``kept_sha256`` of what is
    left. Null and empty texts have no bytes; ids may be null or repeated; other columns are not read.
    ``shard_stretches`` bounds the work of one task and changes no result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    row = [F.col(id_col).alias("id"), F.col(text_col).alias("text")]
    # Rows are told apart by 128 bits of their id and text: rows equal in both have equal results.
    texts = docs.select(*row).select("*", F.xxhash64("id", "text").alias("a"), F.xxhash64(F.lit(1), "text", "id").alias("b"))
    seen = texts.select("a", "b", "text").where(F.octet_length("text") >= MATCH_BYTES)
    seen = seen.mapInArrow(_occurrences, "a long, b long, name long, digest binary, lo int, hi int, twice boolean").checkpoint()

    repeated = seen.groupBy("name").agg(F.count(F.lit(1)).alias("stretches"), F.max("twice").alias("twice")).where("stretches > 1 or twice").select("name").checkpoint()
    seen = maybe_wanted(seen, "name", repeated, "name", repeated.count())
    stretches = seen.join(repeated, "name").groupBy("name", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("a", "b", "lo", "hi")).alias("of")).checkpoint()
    shards = stretches.groupBy("name").agg(F.ceil(F.count(F.lit(1)) / shard_stretches).cast("int").alias("shards")).checkpoint()
    wanted = stretches.join(shards, "name").withColumn("shard", F.pmod(F.xxhash64("digest"), F.col("shards")).cast("int"))
    wanted = wanted.groupBy("of.a", "of.b").agg(F.collect_list(F.struct("name", "shard", "shards", "digest", "copies", "of.lo", "of.hi")).alias("wanted"))
    sources = maybe_wanted(texts, "a", stretches.select("of.a"), "a", stretches.count())
    content = sources.join(wanted, ["a", "b"]).select("text", "wanted").mapInArrow(_cut_out, "name long, shard int, shards int, digest binary, copies long, content binary")
    found = content.repartition("name", "shard").sortWithinPartitions("name", "shard").mapInArrow(_search_shards, _FOUND).checkpoint()

    across = found.where("windows is not null").groupBy("name", "part").applyInArrow(_merge, "digest binary, first int, last int")
    runs = found.where("windows is null").select("digest", "first", "last").unionByName(across)
    spans = seen.join(runs, "digest").select("a", "b", F.struct((F.col("lo") + F.col("first")).alias("first"), (F.col("lo") + F.col("last")).alias("last")).alias("span"))
    marked = texts.join(spans.groupBy("a", "b").agg(F.collect_set("span").alias("spans")), ["a", "b"], "left").select("id", "text", "spans")
    kind = marked.schema["id"].dataType.simpleString()
    kept = marked.mapInArrow(_remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return kept.withColumnRenamed("id", id_col)


def document_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    return remove_repeated_bytes(read_table(spark, base_dir, "documents"))
