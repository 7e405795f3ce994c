"""Comment mining on tables: clean, split into clauses, tokenize, filter terms and weigh them.

Clauses are keyed by ``(comment_id, clause_pos)``; that key travels through the
hand-labelling file and ties the labelling and training steps together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.text import ZH_KEEP, clean_text, split_clauses, word_tokens

BROADCAST_STOP_ROWS = 200_000  # a stop list up to this size is broadcast; larger ones are joined


def clause_table(
    comments: DataFrame, key: str = "comment_id", text: str = "comment", keep: Sequence[str] = ("city", "project"),
    charset: str = ZH_KEEP,
) -> DataFrame:
    """One row per clause of each cleaned comment, with its 0-based position.

    A comment that is null or leaves no clause gives one row with null position
    and clause, so it still counts in per-project shares.
    """
    pieces = split_clauses(clean_text(F.col(text), charset))
    return comments.select(key, *keep, F.posexplode_outer(pieces).alias("clause_pos", "clause")).select(
        key, F.col("clause_pos").cast("int").alias("clause_pos"), *keep, "clause"
    )


def clause_tokens(clauses: DataFrame, key: Sequence[str], text: str = "clause") -> DataFrame:
    """One row per word token of each clause with its 0-based ``token_pos``."""
    return clauses.where(F.col(text).isNotNull()).select(
        *key, F.posexplode(word_tokens(F.col(text))).alias("token_pos", "token")
    ).withColumn("token_pos", F.col("token_pos").cast("int"))


def segment_with(
    clauses: DataFrame, key: Sequence[str], segmenter: Callable[[], Callable[[str], list[str]]],
    text: str = "clause",
) -> DataFrame:
    """Tokens of each clause from a caller's word segmenter, one row per token with ``token_pos``.

    ``segmenter`` runs once per task and returns the function that splits one
    text, so a dictionary segmenter loads its dictionary once per task, not
    once per row. Texts travel to Python in Arrow batches.
    """

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def segment(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        split = segmenter()
        for texts in batches:
            yield texts.map(lambda t: None if t is None else [w for w in split(t) if w and not w.isspace()])

    present = clauses.where(F.col(text).isNotNull())
    return present.select(*key, F.posexplode(segment(F.col(text))).alias("token_pos", "token")).withColumn(
        "token_pos", F.col("token_pos").cast("int")
    )


def _stop_join(tokens: DataFrame, stop_terms: DataFrame, term: str) -> DataFrame:
    stops = stop_terms.select(F.lower(F.col("term")).alias("_stop")).distinct()
    if stops.count() <= BROADCAST_STOP_ROWS:
        stops = F.broadcast(stops)
    return tokens.join(stops, F.col(term) == F.col("_stop"), "left_anti")


def filter_terms(tokens: DataFrame, stop_terms: DataFrame, token: str = "token", term: str = "term") -> DataFrame:
    """Turn tokens into terms: strip a final ``'s``, drop stop words, pure numbers and empty terms.

    Repeated terms within a clause are all kept (unlike ``array_except``). The
    stop list is broadcast when its size is within ``BROADCAST_STOP_ROWS``.
    """
    stripped = tokens.withColumn(term, F.regexp_replace(F.lower(F.col(token)), "'s$", ""))
    kept = stripped.where((F.length(term) > 0) & ~F.col(term).rlike("^[0-9]+$"))
    return _stop_join(kept, stop_terms, term).drop(token)


def fold_plurals(counts: DataFrame, by: Sequence[str], term: str = "term", count: str = "term_count") -> DataFrame:
    """Count a term ending in ``s`` as its singular when the singular also occurs in the group.

    Each term speaks for itself and, when it ends in ``s``, offers its count to
    the form without the ``s``. Grouping by that form shows whether the
    singular exists; if so it takes the plural's count and the plural gets an
    equal negative entry, which a second sum cancels. The counts are read once,
    so the lineage behind them is computed once.
    """
    cnt = F.col(count).cast("long")
    offers = F.array(
        F.struct(F.col(term).alias("_k"), F.lit(True).alias("_self"), cnt.alias("_n")),
        F.when(
            F.col(term).endswith("s") & (F.length(term) > 1),
            F.struct(
                F.expr(f"substring({term}, 1, length({term}) - 1)").alias("_k"), F.lit(False).alias("_self"),
                cnt.alias("_n"),
            ),
        ),
    )
    roles = counts.select(*by, F.explode(F.filter(offers, lambda o: o.isNotNull())).alias("_o")).select(
        *by, "_o.*"
    )
    per_form = roles.groupBy(*by, "_k").agg(
        F.sum(F.when(F.col("_self"), F.col("_n"))).alias("_own"),
        F.sum(F.when(~F.col("_self"), F.col("_n"))).alias("_plural"),
    )
    has_both = F.col("_own").isNotNull() & F.col("_plural").isNotNull()
    entries = F.array(
        F.when(F.col("_own").isNotNull(), F.struct(
            F.col("_k").alias(term), (F.col("_own") + F.coalesce(F.col("_plural"), F.lit(0))).alias(count)
        )),
        F.when(has_both, F.struct(F.concat(F.col("_k"), F.lit("s")).alias(term), (-F.col("_plural")).alias(count))),
    )
    settled = per_form.select(*by, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_e")).select(
        *by, "_e.*"
    )
    totals = settled.groupBy(*by, term).agg(F.sum(count).alias(count))
    return totals.where(F.col(count) > 0)


def term_weights(terms: DataFrame, by: Sequence[str], term: str = "term", max_words: int = 200) -> DataFrame:
    """Per group, the ``max_words`` most frequent terms weighted by count / largest count.

    Ties are broken by term in code-point order. Counting happens before the
    per-group window, which then sees one row per distinct term; Spark limits
    each group to its top rows before that window's shuffle.
    """
    counts = terms.groupBy(*by, term).agg(F.count(F.lit(1)).alias("term_count"))
    counts = fold_plurals(counts, by, term)
    w = Window.partitionBy(*by).orderBy(F.col("term_count").desc(), F.col(term).asc())
    top = counts.withColumn("term_rank", F.row_number().over(w).cast("int")).where(F.col("term_rank") <= max_words)
    biggest = Window.partitionBy(*by)
    return top.withColumn("weight", F.col("term_count") / F.max("term_count").over(biggest)).select(
        *by, term, "term_count", "weight", "term_rank"
    )


def collocations(pairs: DataFrame, stop_terms: DataFrame, by: Sequence[str], threshold: float = 30.0) -> DataFrame:
    """Pairs of neighbouring words that a group uses as phrases, by Dunning's log-likelihood ratio.

    ``pairs`` has the neighbours ``first`` and ``second`` of the unfiltered text. Pairs with a stop
    word or a number go, so no phrase reaches across a removed word. For each pair the 2x2 table of
    "first word is w1" by "second word is w2" over all the group's pairs gives the G statistic;
    pairs above ``threshold`` are kept.
    """
    pairs = filter_terms(filter_terms(pairs, stop_terms, "first", "w1"), stop_terms, "second", "w2")
    # The pair counts feed three marginal sums and the join back; storing them
    # once (in the shared checkpoint folder) keeps the token lineage from running four times.
    pair_counts = pairs.groupBy(*by, "w1", "w2").agg(F.count(F.lit(1)).alias("pair_count")).checkpoint()
    firsts = pair_counts.groupBy(*by, "w1").agg(F.sum("pair_count").alias("c1"))
    seconds = pair_counts.groupBy(*by, "w2").agg(F.sum("pair_count").alias("c2"))
    totals = pair_counts.groupBy(*by).agg(F.sum("pair_count").alias("n"))
    t = pair_counts.join(firsts, [*by, "w1"]).join(seconds, [*by, "w2"]).join(totals, list(by))
    k11 = F.col("pair_count").cast("double")
    k12 = F.col("c1") - F.col("pair_count")
    k21 = F.col("c2") - F.col("pair_count")
    k22 = F.col("n") - F.col("c1") - F.col("c2") + F.col("pair_count")
    n = F.col("n").cast("double")

    def cell(k: Column, row: Column, col: Column) -> Column:
        return F.when(k > 0, k * F.log(k * n / (row * col))).otherwise(F.lit(0.0))

    g = F.lit(2.0) * (
        cell(k11, k11 + k12, k11 + k21)
        + cell(k12, k11 + k12, k12 + k22)
        + cell(k21, k21 + k22, k11 + k21)
        + cell(k22, k21 + k22, k12 + k22)
    )
    return t.select(*by, "w1", "w2", "pair_count", g.alias("llr")).where(F.col("llr") > threshold)


def map_column(df: DataFrame, col: str, fn: Callable[[object], object], return_type: T.DataType, out: str) -> DataFrame:
    """Apply any Python function to each value of a column, in Arrow batches.

    The function sees plain Python values (``None`` for null). This is the
    escape hatch for logic without a native form; native expressions are faster.
    """

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else fn(v))

    return df.withColumn(out, apply(F.col(col)))
