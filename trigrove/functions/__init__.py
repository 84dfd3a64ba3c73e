"""Column expressions: text, numbers and the held-out split."""

from trigrove.functions.folds import DEFAULT_SEED, fold_of
from trigrove.functions.numbers import (
    java_double_repr,
    java_double_text,
    java_whole_double_text,
    strict_int,
    strict_long,
)
from trigrove.functions.text import (
    context_prefix,
    context_words,
    counted_values,
    document_tokens,
    is_trigram,
    last_two_words,
    sliding_trigrams,
    third_word,
    trigram_text,
)

__all__ = [
    "DEFAULT_SEED",
    "context_prefix",
    "context_words",
    "counted_values",
    "document_tokens",
    "fold_of",
    "is_trigram",
    "java_double_repr",
    "java_double_text",
    "java_whole_double_text",
    "last_two_words",
    "sliding_trigrams",
    "strict_int",
    "strict_long",
    "third_word",
    "trigram_text",
]
