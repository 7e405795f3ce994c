"""Text expressions: whitelist cleaning, clause splitting, code points and word tokens.

All of these run as native Spark expressions on each row, so a text column of
any size is processed where it is stored, with no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters a Chinese comment keeps when cleaned: ASCII letters and digits,
# the CJK range U+4E00..U+9FA5 and these full-width and typographic marks.
ZH_KEEP_MARKS = "，。！：；“”‘’（）《》、·【】—-"
ZH_KEEP = "a-zA-Z0-9一-龥" + ZH_KEEP_MARKS.replace("-", "\\-")

# A preset for other languages: any letter or digit, spaces and . , ! ?
LATIN_KEEP = "\\p{L}\\p{N} .,!?"

# The full-width marks that end a clause in a Chinese comment.
ZH_CLAUSE_MARKS = "，。！、"

# Word tokens: runs of Han characters, or runs of other letters, digits,
# underscore and apostrophe.
TOKEN_PATTERN = "\\p{IsHan}+|[[\\p{L}\\p{N}_']&&[^\\p{IsHan}]]+"
HAN_RUN = "^\\p{IsHan}+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (an array-lambda binding)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def clean_text(c: ColumnOrName, keep: str = ZH_KEEP) -> Column:
    """Delete every character outside the character class ``keep``; null stays null."""
    return F.regexp_replace(_col(c), f"[^{keep}]", "")


def split_clauses(c: ColumnOrName, marks: str = ZH_CLAUSE_MARKS) -> Column:
    """The pieces of the text between clause marks, empty pieces dropped; null stays null."""
    pattern = "[" + "".join("\\" + m if m in "\\^-[]" else m for m in marks) + "]"
    return F.array_remove(F.split(_col(c), pattern), "")


def code_points(c: ColumnOrName) -> Column:
    """The characters of a text as an array, one element per Unicode code point."""
    return F.regexp_extract_all(_col(c), F.lit("(?s)."), 0)


def char_ngrams(c: ColumnOrName, n: int) -> Column:
    """All overlapping ``n``-character substrings in order; empty when the text is shorter.

    The text is split into code points once and the grams are read by index,
    which keeps the work linear in the text length.
    """
    if n < 1:
        raise ValueError("n must be at least 1")

    def grams(chars: Column) -> Column:
        size = F.size(chars)
        starts = F.sequence(F.lit(0), size - F.lit(n))
        return F.when(size < F.lit(n), F.array().cast("array<string>")).otherwise(
            F.transform(starts, lambda i: F.concat(*[chars[i + F.lit(k)] for k in range(n)]))
        )

    return F.when(_col(c).isNotNull(), let(code_points(c), grams))


def _words_by_run(c: ColumnOrName) -> Column:
    """Lower-cased words of each run of letters in text order; a Han run becomes its overlapping pairs."""
    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)

    def expand(token: Column) -> Column:
        is_han_pairable = token.rlike(HAN_RUN) & (F.length(token) >= F.lit(2))
        return F.when(is_han_pairable, char_ngrams(token, 2)).otherwise(F.array(token))

    return F.transform(runs, expand)


def word_tokens(c: ColumnOrName) -> Column:
    """Lower-cased word tokens in text order; a Han run becomes its overlapping pairs.

    A single Han character stays one token. This approximates Chinese word
    segmentation without a dictionary.
    """
    return F.flatten(_words_by_run(c))


def word_pairs(c: ColumnOrName) -> Column:
    """Neighbouring words as structs of ``first`` and ``second``.

    Within a Han run a pair of characters is followed by the next pair that
    shares no character with it, so 环境不错 gives 环境 and 不错.
    """

    def pair(first: Column, second: Column) -> Column:
        return F.struct(first.alias("first"), second.alias("second"))

    def neighbours(runs: Column) -> Column:
        within = F.flatten(F.transform(runs, lambda run: F.transform(run, lambda word, i: pair(word, F.get(run, i + 2)))))
        across = F.transform(runs, lambda run, i: pair(F.element_at(run, -1), F.get(F.get(runs, i + 1), F.lit(0))))
        return F.filter(F.concat(within, across), lambda p: p["second"].isNotNull())

    return let(_words_by_run(c), neighbours)
