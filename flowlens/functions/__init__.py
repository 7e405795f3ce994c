"""Column expressions: exploration helpers, text cleaning and randomness scores."""

from flowlens.functions.columns import (
    add_suffix,
    case_when,
    cut,
    missing,
    month_key,
    nan_to_null,
    normalized_status,
    replace_text,
    threshold_flag,
)
from flowlens.functions.randomness import entropy, ngram_repetition, random_by_entropy, random_by_ngrams
from flowlens.functions.text import char_ngrams, clean_text, code_points, split_clauses, word_tokens

__all__ = [
    "add_suffix",
    "case_when",
    "char_ngrams",
    "clean_text",
    "code_points",
    "cut",
    "entropy",
    "missing",
    "month_key",
    "nan_to_null",
    "ngram_repetition",
    "normalized_status",
    "random_by_entropy",
    "random_by_ngrams",
    "replace_text",
    "split_clauses",
    "threshold_flag",
    "word_tokens",
]
