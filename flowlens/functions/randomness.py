"""Randomness scores of a text: character entropy and n-gram repetition.

Both are computed inside each row from a sorted array of characters or grams:
equal elements sit next to each other after sorting, so their run lengths are
the counts. No shuffle and no row key are needed, and the work is
``O(L log L)`` per text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.text import char_ngrams, code_points, let

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_lengths(sorted_values: Column) -> Column:
    """Lengths of the runs of equal neighbours in an already sorted array.

    The array is bound once, so the neighbour tests read a computed array
    instead of sorting it again for every position.
    """

    def from_ends(ends: Column) -> Column:
        return F.transform(
            ends,
            lambda e, j: e - F.when(j == F.lit(0), F.lit(0)).otherwise(F.try_element_at(ends, j)),
        )

    def ends_of(s: Column) -> Column:
        n = F.size(s)
        last_of_run = F.filter(
            F.sequence(F.lit(1), n),
            lambda i: (i == n) | (F.element_at(s, i) != F.try_element_at(s, i + F.lit(1))),
        )
        return F.when(n == F.lit(0), F.array().cast("array<int>")).otherwise(last_of_run)

    return let(sorted_values, lambda s: let(ends_of(s), from_ends))


def entropy(c: ColumnOrName) -> Column:
    """Shannon entropy in bits over the code points of the text; empty gives 0, null null."""

    def from_chars(chars: Column) -> Column:
        n = F.size(chars).cast("double")
        counts = run_lengths(F.array_sort(chars))
        total = F.aggregate(
            counts,
            F.lit(0.0),
            lambda acc, k: acc - (k / n) * F.log2(k / n),
        )
        return F.when(n == F.lit(0.0), F.lit(0.0)).otherwise(total + F.lit(0.0))

    return F.when(_col(c).isNotNull(), let(code_points(c), from_chars))


def ngram_repetition(c: ColumnOrName, n: int = 3) -> Column:
    """Share of n-gram occurrences whose gram occurs more than once, first one included.

    Texts shorter than ``n`` have no grams and score 0; null stays null.
    """

    def from_grams(grams: Column) -> Column:
        total = F.size(grams)
        counts = run_lengths(F.array_sort(grams))
        repeated = F.aggregate(
            counts,
            F.lit(0),
            lambda acc, k: acc + F.when(k > F.lit(1), k).otherwise(F.lit(0)),
        )
        return F.when(total == F.lit(0), F.lit(0.0)).otherwise(repeated / total)

    return F.when(_col(c).isNotNull(), let(char_ngrams(c, n), from_grams))


def random_by_entropy(c: ColumnOrName, threshold: float = 4.0) -> Column:
    """True when the entropy is strictly above ``threshold``."""
    return entropy(c) > F.lit(threshold)


def random_by_ngrams(c: ColumnOrName, n: int = 3, threshold: float = 0.2) -> Column:
    """True when the n-gram repetition rate is strictly below ``threshold``."""
    return ngram_repetition(c, n) < F.lit(threshold)
