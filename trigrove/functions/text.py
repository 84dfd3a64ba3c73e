"""Column expressions over n-gram text.

All of them are Spark built-ins, so they stay inside whole-stage codegen.
Only U+0020 separates the words of an n-gram; no case, Unicode or white-space
normalisation is ever applied to the text that is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate the tokens of a free-text document: space, tab,
# line feed, carriage return and form feed.
DOCUMENT_SEPARATOR_PATTERN = r"[ \t\n\r\f]+"

# Characters that separate the words of a typed context: space, tab, line feed
# and carriage return.
CONTEXT_WORD_PATTERN = r"[^ \t\n\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_trigram(ngram: Column | str) -> Column:
    """True when the n-gram, with trailing spaces removed for the test only,
    splits on U+0020 into exactly three parts (empty parts count).

    ``'a b c '`` and ``'a  b'`` pass; ``'a b '`` and ``' a b c'`` do not. A null
    n-gram gives false.
    """
    parts = F.split(F.rtrim(_col(ngram)), " ", -1)
    return F.coalesce(F.size(parts) == 3, F.lit(False))


def context_prefix(ngram: Column | str) -> Column:
    """The two-word context: the n-gram up to, not including, its second space."""
    return F.substring_index(_col(ngram), " ", 2)


def third_word(ngram: Column | str) -> Column:
    """The predicted word: the third U+0020-separated part of the n-gram."""
    return F.get(F.split(_col(ngram), " ", -1), 2)


def trigram_text(prefix: Column | str, w3: Column | str) -> Column:
    """Context and word joined by one space, as the model prints them."""
    return F.concat(_col(prefix), F.lit(" "), _col(w3))


def document_tokens(text: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF.

    Splitting on runs of separators leaves an empty string only before a
    leading or after a trailing separator; removing those gives exactly the
    maximal runs, faster than extracting every match.
    """
    return F.array_remove(F.split(_col(text), DOCUMENT_SEPARATOR_PATTERN, -1), "")


def sliding_trigrams(tokens: Column | str) -> Column:
    """Every three consecutive tokens, joined by single spaces.

    The token array is zipped with itself shifted by one and by two, so each
    window is built from its own three elements; arrays of fewer than three
    tokens give an empty array. Pass a column that holds the tokens (not the
    expression that extracts them), so they are extracted once per document.
    """
    w = _col(tokens)
    n = F.size(w)
    windows = F.arrays_zip(
        F.slice(w, 1, n - 2).alias("a"),
        F.slice(w, 2, n - 2).alias("b"),
        F.slice(w, 3, n - 2).alias("c"),
    )
    joined = F.transform(windows, lambda x: F.concat_ws(" ", x["a"], x["b"], x["c"]))
    return F.when(n >= 3, joined).otherwise(F.array().cast("array<string>"))


def counted_values(values: Column | str) -> Column:
    """The distinct values of an array without nulls, each with its number: an array of
    structs ``value, n``, sorted by value.

    Sorting puts equal values side by side, so each one's number is the distance from its
    first place to the next value's. The sorted array and the places are bound to lambda
    variables (by ``transform`` over an array of one), so they are computed once.
    """

    def count(s: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(s) - 1)
        starts = F.filter(at, lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1)))
        return F.transform(F.array(starts), lambda p: F.transform(
            p,
            lambda i, k: F.struct(
                F.get(s, i).alias("value"),
                (F.coalesce(F.get(p, k + 1), F.size(s)) - i).cast("bigint").alias("n"),
            ),
        ))[0]

    counted = F.transform(F.array(F.sort_array(_col(values))), lambda s: F.when(F.size(s) > 0, count(s)))[0]
    return counted


def context_words(context: Column | str) -> Column:
    """Words of a typed context: maximal runs of characters other than space,
    tab, LF and CR. A null context has no words."""
    c = _col(context)
    return F.when(c.isNull(), F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(c, F.lit(CONTEXT_WORD_PATTERN), 0)
    )


def last_two_words(words: Column | str) -> Column:
    """The lookup prefix of a context: its last two words joined by one space,
    or null when it has fewer than two."""
    w = _col(words)
    n = F.size(w)
    return F.when(n >= 2, F.concat(F.get(w, n - 2), F.lit(" "), F.get(w, n - 1)))
