"""The whole model build as one composition of operators.

    records -> keep trigrams -> folds -> counts ─┬→ class table ─┬→ complete ─┐
                                   (shuffle 1)   │               └→ N (scalar) ┴→ prob per class ─(broadcast)─┐
                                                 └──────────────────────────────────────────────────────────────┴→ model

The counts are written once to the shared checkpoint folder: they feed the
class table and the join, and at scale they are the one result worth keeping
when an executor is lost. The class table is a partial aggregate of them (a few
hundred rows per billion occurrences); ``N`` is summed from it as a scalar
subquery, each complete class gets its probability (and its printed text)
once, and the trigrams join the scored classes by broadcast, the table's size
being known from the write that stores it. The counts are never shuffled a
second time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.functions import DEFAULT_SEED, context_prefix, fold_of
from trigrove.operators.broadcast import join_on_groups
from trigrove.operators.classes import (
    class_stats,
    class_table,
    filter_complete_classes,
    total_from_classes,
)
from trigrove.operators.counting import assign_folds, count_by_fold, filter_trigrams
from trigrove.operators.model import model_order, sort_model, split_prefix
from trigrove.operators.scoring import (
    MAX_BROADCAST_CLASSES,
    class_probabilities,
    join_class_stats,
    score_by_class,
    scored_classes,
)
from trigrove.session import materialize, materialize_counted
from trigrove.sources.text import model_lines


@dataclass(frozen=True)
class ModelBuild:
    """Every stage of one build. ``by`` names the group columns, if any."""

    counts: DataFrame
    total: DataFrame
    stats: DataFrame
    complete: DataFrame
    joined: DataFrame
    scored: DataFrame
    by: tuple[str, ...] = ()

    @property
    def probs(self) -> DataFrame:
        """``[by...,] ngram, prob`` of every scored trigram."""
        return self.scored.select(*self.by, "ngram", "prob")

    @property
    def stats_long(self) -> DataFrame:
        """The class statistics in long form, ``r, stat, value``."""
        return class_stats(self.counts)

    @property
    def model(self) -> DataFrame:
        """The unordered model, ``[by...,] prefix, w3, prob``."""
        return split_prefix(self.probs).select(*self.by, "prefix", "w3", "prob")

    @property
    def model_with_text(self) -> DataFrame:
        """The unordered model with ``prob_text``, each probability's Java
        text (formatted once per class)."""
        return split_prefix(self.scored).select(*self.by, "prefix", "w3", "prob", "prob_text")

    @property
    def ordered_model(self) -> DataFrame:
        """The model in its total order."""
        return sort_model(self.model)

    @property
    def model_lines(self) -> DataFrame:
        """``value``: the ordered model as text lines ``prefix w3<TAB>prob``,
        the probability text taken from its class (no per-row formatting)."""
        return model_lines(self.model_with_text.orderBy(*model_order()), keep=self.by)


def usable_records(records: DataFrame, on_bad_count: str = "skip") -> DataFrame:
    """Kept trigram records whose count is usable.

    ``on_bad_count="skip"`` leaves out kept records without a count;
    ``"raise"`` fails the job on the first one, naming its file position when
    the input carries ``shard_id`` and ``byte_offset`` (or ``line_no``).
    """
    kept = filter_trigrams(records)
    if on_bad_count == "skip":
        return kept.filter(F.col("occurrences").isNotNull())
    if on_bad_count != "raise":
        raise ValueError(f"on_bad_count must be 'skip' or 'raise', not {on_bad_count!r}")
    where = [F.lit("unusable count in a kept corpus line")]
    for c in ("shard_id", "byte_offset", "line_no"):
        if c in records.columns:
            where += [F.lit(f" {c}="), F.col(c).cast("string")]
    return kept.withColumn(
        "occurrences",
        F.when(F.col("occurrences").isNull(), F.raise_error(F.concat(*where))).otherwise(
            F.col("occurrences")
        ),
    )


def count_trigrams(
    records: DataFrame,
    seed: int = DEFAULT_SEED,
    on_bad_count: str = "skip",
    by: tuple[str, ...] = (),
) -> DataFrame:
    """``[by...,] ngram, c0, c1`` from ``records`` (ngram, unit, occurrences)."""
    folded = assign_folds(usable_records(records, on_bad_count), seed)
    return count_by_fold(folded, by=by)


def count_variants(records: DataFrame, variants: list[tuple[int, Column | None]]) -> DataFrame:
    """``ngram, counts`` for several variants of one corpus, from one aggregate.

    Each variant is ``(seed, include)``: its own split seed and an optional row
    filter. Instead of copying every record once per variant, one row per trigram
    is shuffled. ``counts`` has a struct of ``variant`` (its place in the list),
    ``c0`` and ``c1`` for each variant, null where that variant holds none of the
    trigram's usable records.
    """
    occ, aggs, structs = F.col("occurrences"), [], []
    folded = usable_records(records).withColumns(
        {f"_fold_{seed}": fold_of("ngram", "unit", seed) for seed, _ in variants}
    )
    for i, (seed, include) in enumerate(variants):
        fold = F.col(f"_fold_{seed}")
        take = include if include is not None else F.lit(True)
        aggs += [
            F.sum(F.when(take & (fold == 0), occ)).alias(f"_c0_{i}"),
            F.sum(F.when(take & (fold == 1), occ)).alias(f"_c1_{i}"),
        ]
        folds = [F.coalesce(F.col(f"_{c}_{i}"), F.lit(0)).cast("bigint").alias(c) for c in ("c0", "c1")]
        # A usable record has a count, so a variant that holds one has a sum in a fold.
        held = F.col(f"_c0_{i}").isNotNull() | F.col(f"_c1_{i}").isNotNull()
        structs.append(F.when(held, F.struct(F.lit(i).alias("variant"), *folds)))
    wide = folded.groupBy("ngram").agg(*aggs)
    return wide.select("ngram", F.array(*structs).alias("counts"))


def score_variants(
    records: DataFrame,
    variants: list[tuple[int, Column | None]],
    max_broadcast_rows: int = MAX_BROADCAST_CLASSES,
) -> DataFrame:
    """``ngram, probs``: each trigram's probability in every variant of the corpus
    (see ``count_variants``), null where it isn't scored.

    The trigrams are shuffled once, to count them. Each variant's class table is
    then looked up by the trigram's total in it.
    """
    by = ("variant",)
    wide = materialize(count_variants(records, variants), "variant-counts")
    counts = wide.select("ngram", F.inline(F.array_compact("counts")))
    stats, rows = materialize_counted(class_table(counts, by), "class-stats")
    classes = scored_classes(filter_complete_classes(stats), total_from_classes(stats, by), by)
    classes = materialize(classes.select("variant", "r", "prob"), "scored-classes")
    scored = wide
    for i in range(len(variants)):
        total = F.col("counts")[i]["c0"] + F.col("counts")[i]["c1"]
        side = classes.filter(F.col("variant") == i).select(
            F.col("r").alias(f"_r_{i}"), F.col("prob").alias(f"_p_{i}")
        )
        side = F.broadcast(side) if rows <= max_broadcast_rows else side
        scored = scored.join(side, total == F.col(f"_r_{i}"), "left")
    return scored.select("ngram", F.array(*[f"_p_{i}" for i in range(len(variants))]).alias("probs"))


def build_from_counts(
    counts: DataFrame, by: tuple[str, ...] = (), keep: bool = True
) -> ModelBuild:
    """All later stages from per-fold counts.

    With ``keep`` the counts are first written to the shared checkpoint
    folder and read back, so their consumers never recompute them, and the
    class table is written too, its size counted on the way (it decides the
    broadcast). ``N`` comes from the class table, not from the counts.
    """
    known_rows = None
    if keep:
        counts = materialize(counts, "counts")
    stats = class_table(counts, by)
    if keep:
        stats, known_rows = materialize_counted(stats, "class-stats")
    total = total_from_classes(stats, by)
    complete = filter_complete_classes(stats)
    joined = join_class_stats(counts, complete, by=by, known_rows=known_rows)
    classes = scored_classes(complete, total, by)
    scored = score_by_class(counts, classes, by, known_rows)
    return ModelBuild(counts, total, stats, complete, joined, scored, by)


def build_model(
    records: DataFrame,
    seed: int = DEFAULT_SEED,
    on_bad_count: str = "skip",
    by: tuple[str, ...] = (),
    keep: bool = True,
) -> ModelBuild:
    """Corpus records to every stage of the knowledge base.

    ``records`` has ``ngram``, ``unit`` and ``occurrences``; ``by`` builds one
    independent model per group (its own folds, ``N`` and statistics) in a
    single plan.
    """
    return build_from_counts(count_trigrams(records, seed, on_bad_count, by), by, keep)


def model_in_one_shuffle(
    records: DataFrame, seed: int = DEFAULT_SEED, by: tuple[str, ...] = ()
) -> DataFrame:
    """The model of ``build_model`` in its total order (within each group of ``by``),
    ``[by...,] prefix, w3, prob``, for records whose n-grams are mostly different.

    Counting such records before a shuffle saves little and needs much memory, and
    storing and sorting their counts moves the text again. Here the records are
    dealt out by ranges of contexts, which serves the counts and the order alike. The
    class table is counted from the same shuffle. Nothing is stored, so every use of the
    result counts again.

    N-grams must be three words joined by single spaces, so that context and word tell
    them apart. A context is counted by one task.
    """
    folded = assign_folds(usable_records(records), seed)
    # The n-gram moves as one text, which takes less room than context and word apart.
    moved = folded.select("occurrences", "fold", "ngram", *by).repartitionByRange(*by, context_prefix("ngram"))
    dealt = split_prefix(moved).select(*by, "prefix", "w3", "fold", "occurrences")
    counts = count_by_fold(dealt, ngram="w3", by=(*by, "prefix")).withColumnRenamed("ngram", "w3")
    # At most about 2 * sqrt(2 N) rows a group: 110,000 for 1.5 billion occurrences.
    classes = F.broadcast(class_probabilities(class_table(counts, by), by))
    scored = join_on_groups(counts.withColumn("r", F.col("c0") + F.col("c1")), classes, by, ("r",), "inner")
    return scored.select(*by, "prefix", "w3", "prob").orderBy(*by, *model_order())
