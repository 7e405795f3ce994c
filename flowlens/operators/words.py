"""Whole words of texts written without spaces, from a vocabulary learned from the texts themselves.

A string of characters is a word when its parts meet far more often than by chance, and when many
different characters can stand on either side of it: 性价 is no word if it is always followed by 比. A run
of characters is then divided into the words that are together most probable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import HAN_RUN, TOKEN_PATTERN, char_ngrams

MAX_WORD_LENGTH = 4
MAX_WORDS = 200_000  # with their probabilities about 20 MB, sent to every task
LEAST_COUNT = 5
LEAST_COHESION = 8.0
LEAST_FREEDOM = 0.6


def _runs(texts: DataFrame, text: str) -> DataFrame:
    """Lower-cased runs of Han or of other letters in each text, with their position."""
    return texts.where(F.col(text).isNotNull()).select(
        "*", F.posexplode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(TOKEN_PATTERN), 0)).alias("_run_pos", "_run")
    )


def learn_words(texts: DataFrame, text: str) -> DataFrame:
    """Words of two to ``MAX_WORD_LENGTH`` Han characters and all single ones, with their ``chance`` at a place.

    ``cohesion`` is how many times more often the two least attached parts of a word meet than by chance;
    freedom is the entropy of the characters next to it, where the end of a run is different each time.
    """
    runs = _runs(texts, text).where(F.col("_run").rlike(HAN_RUN)).groupBy("_run").agg(F.count(F.lit(1)).alias("n"))
    lengths = range(1, MAX_WORD_LENGTH + 2)
    grams = runs.select("n", F.explode(F.flatten(F.array(*[char_ngrams("_run", k) for k in lengths]))).alias("gram"))
    grams = grams.groupBy("gram").agg(F.sum("n").alias("n")).withColumn("size", F.length("gram")).checkpoint()
    places = grams.where("size = 1").agg(F.sum("n")).first()[0] or 1

    def freedom(part: str, out: str) -> DataFrame:
        # The entropy of a word's neighbours is log(n) - spread / n, with one more for each run that ends there.
        spread = F.sum(F.col("n") * F.log("n"))
        return grams.where("size > 2").groupBy(F.expr(part).alias("gram")).agg(spread.alias(out))

    words = grams.where(f"size BETWEEN 2 AND {MAX_WORD_LENGTH} AND n >= {LEAST_COUNT}")
    words = words.join(freedom("left(gram, size - 1)", "after"), "gram", "left").join(freedom("right(gram, size - 1)", "before"), "gram", "left")
    spread = F.greatest(F.coalesce("after", F.lit(0.0)), F.coalesce("before", F.lit(0.0)))
    free = words.where(F.log("n") - spread / F.col("n") >= LEAST_FREEDOM).select("gram", "size", "n")
    split = free.select("gram", "n", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size")
    counts = grams.select(F.col("gram").alias("part"), F.col("n").alias("of"))
    for side, part in (("a", "left(gram, k)"), ("b", "right(gram, size - k)")):
        split = split.withColumn("part", F.expr(part)).join(counts.withColumnRenamed("of", side), "part").drop("part")
    cohesion = F.min(F.col("n") * float(places) / F.col("a") / F.col("b")).alias("cohesion")
    whole = split.groupBy("gram", "n").agg(cohesion).where(F.col("cohesion") >= LEAST_COHESION)
    single = grams.where("size = 1").select("gram", "n", F.lit(None).cast("double").alias("cohesion"))
    return whole.unionByName(single).select(F.col("gram").alias("word"), (F.col("n") / places).alias("chance"), "cohesion")


def divide(words: dict[str, float], run: str) -> list[str]:
    """The words that make up ``run`` and are together most probable; unknown characters are words of their own."""
    unknown = min(words.values(), default=0.0) - 1.0
    best, begins = [0.0], [0]
    for end in range(1, len(run) + 1):
        options = []
        for start in range(max(0, end - MAX_WORD_LENGTH), end):
            chance = words.get(run[start:end], unknown if end - start == 1 else None)
            if chance is not None:
                options.append((best[start] + chance, start))
        score, start = max(options)
        best.append(score)
        begins.append(start)
    found, end = [], len(run)
    while end:
        found.append(run[begins[end] : end])
        end = begins[end]
    return found[::-1]


def word_divider(words: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """A function of (texts, text column) that gives a row per word, with ``token`` and the other columns.

    The ``MAX_WORDS`` most frequent words are sent to the tasks; rarer ones are divided into others.
    """
    known = words.orderBy(F.desc("chance"), "word").limit(MAX_WORDS).toPandas()
    shared = words.sparkSession.sparkContext.broadcast(dict(zip(known["word"], np.log(known["chance"]))))

    @F.pandas_udf("array<string>")
    def split(runs: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in runs:
            yield batch.map(lambda run: None if run is None else divide(shared.value, run))

    def words_of(texts: DataFrame, text: str) -> DataFrame:
        runs = _runs(texts, text)
        pieces = split(F.when(F.col("_run").rlike(HAN_RUN), F.col("_run")))
        return runs.select(*texts.columns, F.explode(F.coalesce(pieces, F.array("_run"))).alias("token"))

    return words_of
