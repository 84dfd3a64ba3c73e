"""Trigram filter, held-out split, per-fold counts and the corpus total.

``records`` are rows with an ``ngram`` string, a ``unit`` (what tells two
records of one n-gram apart: a year, a document id) and an ``occurrences``
count. Every operator here is a narrow projection or a single hash aggregate
with map-side partial aggregation, so the only shuffle carries one partial row
per distinct trigram and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.functions import DEFAULT_SEED, fold_of, is_trigram


def filter_trigrams(records: DataFrame, ngram: str = "ngram") -> DataFrame:
    """Keep the rows whose n-gram has exactly three U+0020-separated parts.

    Trailing spaces are removed for the test only; the kept rows are unchanged.
    Empty parts count, and only U+0020 separates words.
    """
    return records.filter(is_trigram(ngram))


def assign_folds(
    records: DataFrame,
    seed: int = DEFAULT_SEED,
    unit: str = "unit",
    ngram: str = "ngram",
) -> DataFrame:
    """Add ``fold`` (0 or 1): each record goes whole to one half of the split.

    The fold is a hash of ``seed``, the unit and the n-gram text, so records
    that share both share a fold and the split is reproducible.
    """
    return records.withColumn("fold", fold_of(ngram, unit, seed))


def count_by_fold(
    folded: DataFrame,
    occurrences: str = "occurrences",
    ngram: str = "ngram",
    by: tuple[str, ...] = (),
) -> DataFrame:
    """``ngram, c0, c1``: occurrences per exact n-gram string in each fold.

    A fold without records gives 0, never null. Sums are 64-bit; negative
    counts add as given. ``by`` names columns that split the corpus into
    independent groups (a release, a language), each counted on its own.
    """
    occ = F.col(occurrences).cast("bigint")
    fold = F.col("fold")
    return folded.groupBy(*by, F.col(ngram).alias("ngram")).agg(
        F.coalesce(F.sum(F.when(fold == 0, occ)), F.lit(0)).cast("bigint").alias("c0"),
        F.coalesce(F.sum(F.when(fold == 1, occ)), F.lit(0)).cast("bigint").alias("c1"),
    )


def corpus_total(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``n_total``: the sum of ``c0 + c1`` over all trigrams; one row (0 when
    there are none), or one row per group of ``by``."""
    n_total = F.coalesce(F.sum(F.col("c0") + F.col("c1")), F.lit(0)).cast("bigint")
    if by:
        return counts.groupBy(*by).agg(n_total.alias("n_total"))
    return counts.agg(n_total.alias("n_total"))


def records_total(records: DataFrame, occurrences: str = "occurrences") -> DataFrame:
    """``n_total`` straight from kept records: the same ``N`` as ``corpus_total``
    of their counts, without grouping them by trigram first."""
    n_total = F.coalesce(F.sum(F.col(occurrences).cast("bigint")), F.lit(0)).cast("bigint")
    return records.agg(n_total.alias("n_total"))


def trigram_totals(
    records: DataFrame,
    occurrences: str = "match_count",
    year: str = "year",
    ngram: str = "ngram",
) -> DataFrame:
    """Per kept n-gram string: total occurrences (nulls skipped), the number
    of kept rows (repeats and null counts included) and the year span."""
    kept = filter_trigrams(records, ngram)
    return kept.groupBy(F.col(ngram).alias("ngram")).agg(
        F.coalesce(F.sum(F.col(occurrences)), F.lit(0)).cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min(year).cast("int").alias("first_year"),
        F.max(year).cast("int").alias("last_year"),
    )


def fold_balance(folded: DataFrame, occurrences: str = "occurrences") -> DataFrame:
    """Per fold 0 and 1: records, summed occurrences and distinct n-grams.

    A fold without rows still gets a row of zeros. The distinct count runs as
    a two-level aggregate (by fold and n-gram, then by fold), so a hot n-gram
    never lands whole in one task.
    """
    per_gram = folded.groupBy("fold", "ngram").agg(
        F.count(F.lit(1)).alias("n"), F.sum(occurrences).alias("occ")
    )
    per_fold = per_gram.groupBy("fold").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.coalesce(F.sum("occ"), F.lit(0)).cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("n_trigrams"),
    )
    spark = folded.sparkSession
    folds = spark.range(2).select(F.col("id").cast("int").alias("fold"))
    return folds.join(F.broadcast(per_fold), "fold", "left").select(
        "fold",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_records", "occurrences", "n_trigrams")],
    )
