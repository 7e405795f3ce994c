"""Language identification by multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log probabilities, a row per hash bucket and a column per language. It is
broadcast, and each task scores many texts at once: the n-grams of a text pick rows of the matrix,
and the sum of these rows is the score of each language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.arrow_text import code_points, mix, slices, utf8
from flowlens.sources import read_table

BUCKETS = 1 << 15
NGRAM_SIZES = (2, 3)
MAX_TRAINING_DOCS = 20_000
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob`` has ``BUCKETS`` rows and a column per entry of ``languages``; ``log_prior`` one value each."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each letter's lower-case code point, and 0 for every other character."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def _ngrams(piece: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a slice of texts, the row of each, and which rows have a letter.

    Runs of other characters count as one space, so every n-gram has a letter.
    """
    data, offsets = utf8(piece)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    row = np.repeat(np.arange(len(piece), dtype=np.int32), code_points(data, offsets))
    codes = _letters()[codes]
    keep = codes != 0
    has_letter = np.bincount(row[keep], minlength=len(piece)) > 0
    keep[1:] |= keep[:-1] & (row[1:] == row[:-1])
    codes, row = codes[keep].astype(np.uint64), row[keep]
    buckets, rows = [], []
    for size in NGRAM_SIZES:
        count = max(0, len(codes) - size + 1)
        packed = np.full(count, size, dtype=np.uint64)
        for k in range(size):
            packed = (packed << np.uint64(20)) ^ codes[k : k + count]
        whole = row[:count] == row[size - 1 :]
        buckets.append((mix(packed[whole]) & np.uint64(BUCKETS - 1)).astype(np.int32))
        rows.append(row[:count][whole])
    return np.concatenate(buckets), np.concatenate(rows), has_letter


def train_language_model(docs: DataFrame, text_col: str, lang_col: str, sample_key: Column, max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Fit the model on about ``max_docs`` labelled rows, chosen by the hash of ``sample_key`` and text.

    Every language has an equal share of them; what rare ones leave goes to the others. Rows without a
    language are ignored. If no row has one, the model knows no language.
    """
    labelled = docs.where(F.col(lang_col).isNotNull())
    per_language = {r["lang"]: r["n"] for r in labelled.groupBy(F.col(lang_col).alias("lang")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not per_language:
        return LanguageModel([], np.zeros((BUCKETS, 0), dtype=np.float32), np.zeros(0))
    languages = sorted(per_language)
    limits, left = [], max_docs
    for k, name in enumerate(sorted(languages, key=per_language.get)):
        taken = min(per_language[name], left / (len(languages) - k))
        left -= taken
        limits += [F.lit(name), F.lit(int(taken / per_language[name] * 1_000_000) + 1)]
    limit = F.element_at(F.create_map(*limits), F.col(lang_col))
    chosen = labelled.where(F.pmod(F.xxhash64(sample_key, F.col(text_col)), F.lit(1_000_000)) < limit)
    index = {name: i for i, name in enumerate(languages)}

    def count(batches):
        total = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        for piece in slices(batches, 0):
            buckets, rows, _ = _ngrams(piece.column(0))
            label = np.array([index[x] for x in piece.column(1).to_pylist()])
            total += np.bincount(label[rows] * BUCKETS + buckets, minlength=total.size).reshape(total.shape)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["at", "n"])

    # The sample is bounded, so a few tasks count it and send few partial tables.
    counts = (
        chosen.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
        .repartition(8)
        .mapInArrow(count, "at long, n long")
        .groupBy("at")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    table = np.ones((len(languages), BUCKETS))
    table.ravel()[counts["at"].to_numpy()] += counts["n"].to_numpy()
    log_prob = np.log(table / table.sum(axis=1, keepdims=True)).T
    prior = np.array([per_language[x] for x in languages], dtype=float)
    return LanguageModel(languages, np.ascontiguousarray(log_prob, dtype=np.float32), np.log(prior / prior.sum()))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, to the columns ``keep`` (default: all).

    A text that is null, empty or without any letter gets ``und`` and score 0, as do all texts if the
    model knows no language. An empty table gives an empty result. Of equally likely
    languages the first in alphabetical order is taken. Existing columns of these two names are
    replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    if not model.languages:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        languages, log_prob, log_prior = shared.value.languages, shared.value.log_prob, shared.value.log_prior
        for piece in slices(batches, 0):
            buckets, rows, has_letter = _ngrams(piece.column(0))
            total = np.stack([np.bincount(rows, log_prob[buckets, k], piece.num_rows) for k in range(len(languages))], axis=1)
            total += log_prior
            best = total.argmax(axis=1)
            sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            names = [languages[k] if known else UNDETERMINED for k, known in zip(best, has_letter)]
            columns = [*piece.columns[1:], pa.array(names, pa.string()), pa.array(np.where(has_letter, sure, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "lang_pred", "score"])

    rows = docs.select(F.col(text_col).alias("_text"), *kept)
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(score, schema)


def _held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a quarter of them (``held_out``)."""
    docs = read_table(spark, base_dir, "documents")
    model = train_language_model(docs.where(~_held_out()), "text", "lang", F.col("doc_id"))
    named = identify_languages(docs, model, "text", keep=["doc_id"])
    return named.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
