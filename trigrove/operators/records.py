"""From raw corpus input to ``records`` (ngram, unit, occurrences).

Three inputs feed the model: raw tab-delimited lines
(``ngram<TAB>year<TAB>match_count<TAB>page_count<TAB>volume_count``), the
loaded n-gram table, and free-text documents. Each has an adapter here, plus the
checks that set unusable rows aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.functions import (
    counted_values,
    document_tokens,
    is_trigram,
    sliding_trigrams,
    strict_int,
    strict_long,
)
from trigrove.operators.broadcast import bounded_broadcast

# Document ids that may be broadcast: about 50 MB.
MAX_BROADCAST_IDS = 1_000_000


def _field(value: str, i: int):
    return F.get(F.split(F.col(value), "\t", -1), i)


def parse_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Raw lines to ``ngram, unit, occurrences``, one row per line.

    Field 0 is the n-gram (empty text for an empty line), field 1 the unit,
    verbatim, or null when absent, and field 2 the count as a strict base-10
    64-bit integer, else null. Later fields are ignored; other columns of
    ``lines`` (file and offset) are kept in front.
    """
    keep = [c for c in lines.columns if c != value]
    return lines.select(
        *keep,
        F.coalesce(_field(value, 0), F.lit("")).alias("ngram"),
        _field(value, 1).alias("unit"),
        strict_long(_field(value, 2)).alias("occurrences"),
    )


def convert_lines_to_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Raw lines to the typed corpus table: ``ngram, year, match_count,
    page_count, volume_count``, each number strict and null when invalid."""
    keep = [c for c in lines.columns if c != value]
    return lines.select(
        *keep,
        F.coalesce(_field(value, 0), F.lit("")).alias("ngram"),
        strict_int(_field(value, 1)).alias("year"),
        strict_long(_field(value, 2)).alias("match_count"),
        strict_long(_field(value, 3)).alias("page_count"),
        strict_long(_field(value, 4)).alias("volume_count"),
    )


def records_from_corpus_table(
    table: DataFrame, unit: str = "year", occurrences: str = "match_count"
) -> DataFrame:
    """The loaded n-gram table as records: the unit is the year in decimal
    text (null stays null and hashes as empty), occurrences its match count."""
    return table.select(
        "ngram",
        F.col(unit).cast("string").alias("unit"),
        F.col(occurrences).cast("bigint").alias("occurrences"),
    )


def extract_document_records(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Counted trigram records of free-text documents.

    Tokens are maximal runs of characters other than space, tab, LF, CR and
    FF, unchanged. Every three consecutive tokens of a document (across line
    breaks) form an n-gram; ``unit`` is the document id in decimal text and
    ``occurrences`` how often the n-gram occurs in it.

    A document is counted where it is read, so its trigrams are not shuffled. Only
    documents that share their id with another one are grouped.
    """
    tokens = documents.select(
        F.col(doc_id).cast("string").alias("unit"), *extra, document_tokens(text).alias("_w")
    )
    counted = tokens.select(F.inline(counted_values(sliding_trigrams("_w"))).alias("ngram", "occurrences"), "unit", *extra)
    counted = counted.select("ngram", "unit", "occurrences", *extra)
    ids = documents.groupBy(F.col(doc_id).cast("string").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = ids.filter("_n > 1").select("_id")
    if repeated.isEmpty():
        return counted
    repeated = bounded_broadcast(repeated, MAX_BROADCAST_IDS)
    same = F.col("unit").eqNullSafe(F.col("_id"))
    grouped = counted.join(repeated, same, "left_semi").groupBy("ngram", "unit", *extra).agg(
        F.sum("occurrences").cast("bigint").alias("occurrences")
    )
    return counted.join(repeated, same, "left_anti").unionByName(grouped)


def document_occurrences(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """One record per trigram occurrence of each document (``occurrences`` is
    1), before any grouping.

    Counting by fold sums occurrences per trigram, so it can take these rows
    directly: the fold of an occurrence depends only on its trigram and
    document, exactly as for the grouped records, and one shuffle is saved.
    """
    tokens = documents.select(
        F.col(doc_id).cast("string").alias("unit"), *extra, document_tokens(text).alias("_w")
    )
    return tokens.select(
        F.explode(sliding_trigrams("_w")).alias("ngram"),
        "unit",
        F.lit(1).cast("bigint").alias("occurrences"),
        *extra,
    )


def line_status(value: str = "value"):
    """``empty``, ``not_trigram``, ``bad_count`` or ``ok``: the first that applies."""
    v = F.col(value)
    ngram = F.coalesce(_field(value, 0), F.lit(""))
    return (
        F.when(v.isNull() | (v == ""), F.lit("empty"))
        .when(~is_trigram(ngram), F.lit("not_trigram"))
        .when(strict_long(_field(value, 2)).isNull(), F.lit("bad_count"))
        .otherwise(F.lit("ok"))
    )


def validate_corpus_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every raw line with its ``status``; field 1 is not checked."""
    keep = [c for c in lines.columns if c != value]
    return lines.select(*keep, line_status(value).alias("status"))


def quarantine_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that pass the trigram test but carry an unusable count, unchanged."""
    return lines.filter(line_status(value) == "bad_count")


def quarantine_bad_records(
    table: DataFrame, keys: tuple[str, ...] = ("shard_id", "line_no")
) -> DataFrame:
    """Loaded rows a model build cannot use, once per file position, with
    ``reason``: ``not_trigram``, else ``null_count``."""
    reason = F.when(~is_trigram("ngram"), F.lit("not_trigram")).when(
        F.col("match_count").isNull(), F.lit("null_count")
    )
    return (
        table.select(*keys, "ngram", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(list(keys))
    )


def dedupe_loaded_records(
    table: DataFrame, keys: tuple[str, ...] = ("shard_id", "line_no")
) -> DataFrame:
    """One row per file position: rows loaded twice are identical copies."""
    return table.dropDuplicates(list(keys))
