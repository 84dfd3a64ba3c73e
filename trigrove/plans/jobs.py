"""Ready-made jobs over a folder of corpus tables.

Each job takes a session and the folder that holds the tables
(``ngram_records``, ``ngram_lines``, ``documents``, ``corpus_shards``,
``corpus_versions``, ``predict_requests``, one Parquet file each) and returns
a DataFrame. Jobs that build a model count the corpus when called: per-fold counts
and class statistics are written once to the shared checkpoint folder. The rest
runs when the result is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.functions import DEFAULT_SEED, is_trigram
from trigrove.operators import (
    classes,
    completion,
    corrections,
    counting,
    deliveries,
    interpolation,
    model,
    overlap,
    phrases,
    pruning,
    records,
    reports,
    scoring,
    serving,
)
from trigrove.operators.broadcast import bounded_broadcast
from trigrove.plans.backtest import backtest_months
from trigrove.plans.build import (
    ModelBuild,
    build_model,
    count_trigrams,
    model_in_one_shuffle,
    score_variants,
    usable_records,
)
from trigrove.plans.maintenance import write_pruned_model
from trigrove.plans.runner import read_model_text, run_model_build
from trigrove.plans.withdrawal import store_counts, withdraw_files
from trigrove.session import materialize, scratch_path
from trigrove.sources import tables
from trigrove.sources.published import read_published


# ---------------------------------------------------------------- inputs


def _records_build(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> ModelBuild:
    return build_model(tables.corpus_records(spark, root), seed)


def _lines_records(spark: SparkSession, root: str) -> DataFrame:
    return records.parse_records(tables.corpus_lines(spark, root))


def _corpus_table(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_table(spark, root, "ngram_records")


# ---------------------------------------------------------------- model builds


def build_model_from_records(spark: SparkSession, root: str) -> DataFrame:
    """The ordered knowledge base of the loaded n-gram table."""
    return _records_build(spark, root).ordered_model


def build_model_from_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ordered knowledge base of raw corpus lines; kept lines with an
    unusable count are set aside, not counted."""
    return build_model(_lines_records(spark, root)).ordered_model


def build_model_from_lines_strict(spark: SparkSession, root: str) -> DataFrame:
    """As ``build_model_from_lines``, but any kept line with an unusable count
    fails the run, naming its file and offset."""
    return build_model(_lines_records(spark, root), on_bad_count="raise").ordered_model


def build_model_from_documents(
    spark: SparkSession, root: str, spread: int | None = None
) -> DataFrame:
    """The ordered knowledge base of a table of free-text documents (``spread``:
    see ``tables.documents``)."""
    docs = tables.documents(spark, root, spread).select("doc_id", "text")
    return model_in_one_shuffle(records.document_occurrences(docs))


# ---------------------------------------------------------------- the five stages


def split_to_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold counts of every kept trigram of the raw lines."""
    return count_trigrams(_lines_records(spark, root))


def split_to_groups_total(spark: SparkSession, root: str) -> DataFrame:
    """``N`` of the raw lines, as a one-row table."""
    return counting.records_total(usable_records(_lines_records(spark, root)))


def calculate_vars(spark: SparkSession, root: str) -> DataFrame:
    """The four statistics per frequency class, in long form."""
    return classes.class_stats(count_trigrams(tables.corpus_records(spark, root)))


def merge_groups_with_vars(spark: SparkSession, root: str) -> DataFrame:
    """Each scored trigram with the statistics of its total-count class."""
    return _records_build(spark, root).joined


def calculate_prob(spark: SparkSession, root: str) -> DataFrame:
    """Each scored trigram with its deleted-estimation probability; a missing
    statistic fails the job."""
    build = _records_build(spark, root)
    return scoring.deleted_estimate(build.joined, build.total)


def sort_model_output(spark: SparkSession, root: str) -> DataFrame:
    """The model with ``pos``, each row's 1-based place in the total order."""
    return model.number_rows(_records_build(spark, root).model)


# ---------------------------------------------------------------- single operators


def parse_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines as typed ``ngram, unit, occurrences`` records."""
    return _lines_records(spark, root)


def filter_trigrams(spark: SparkSession, root: str) -> DataFrame:
    """The loaded rows whose n-gram has exactly three words."""
    return counting.filter_trigrams(_corpus_table(spark, root))


def assign_folds(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows with a count, each with its fold."""
    kept = counting.filter_trigrams(_corpus_table(spark, root)).filter(
        F.col("match_count").isNotNull()
    )
    return counting.assign_folds(kept, unit="year").select(
        "shard_id", "line_no", "ngram", "year", "match_count", "fold"
    )


def count_by_fold(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold counts of the loaded table."""
    return count_trigrams(tables.corpus_records(spark, root))


def corpus_total(spark: SparkSession, root: str) -> DataFrame:
    """``N`` of the loaded table."""
    return counting.records_total(usable_records(tables.corpus_records(spark, root)))


def frequency_of_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, how many trigrams occur exactly ``r`` times."""
    return classes.frequency_of_frequencies(count_by_fold(spark, root))


def heldout_mass(spark: SparkSession, root: str) -> DataFrame:
    """Per fold and class, the trigrams' occurrences in the other fold."""
    return classes.heldout_mass(count_by_fold(spark, root))


def pivot_class_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row per class with its four statistics side by side."""
    return classes.pivot_class_stats(calculate_vars(spark, root))


def filter_complete_classes(spark: SparkSession, root: str) -> DataFrame:
    """The classes seen in both folds."""
    return classes.filter_complete_classes(pivot_class_stats(spark, root))


def split_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct kept trigram with its context and predicted word."""
    return model.split_prefix(count_by_fold(spark, root)).select("ngram", "prefix", "w3")


def extract_document_records(spark: SparkSession, root: str) -> DataFrame:
    """Counted trigram records of the document table."""
    docs = tables.documents(spark, root).select("doc_id", "text")
    return records.extract_document_records(docs)


# ---------------------------------------------------------------- model reports


def unscored_trigrams(spark: SparkSession, root: str) -> DataFrame:
    """The trigrams the model drops, with the reason."""
    build = _records_build(spark, root)
    return scoring.unscored_trigrams(build.counts, build.stats)


def unscored_mass(spark: SparkSession, root: str) -> DataFrame:
    """How many trigrams and occurrences the model drops, per reason."""
    build = _records_build(spark, root)
    return scoring.unscored_mass(scoring.unscored_trigrams(build.counts, build.stats), build.total)


def conditional_probability(spark: SparkSession, root: str) -> DataFrame:
    """The model with probabilities normalised within each context."""
    return model.conditional_probability(_records_build(spark, root).model)


def predict_next_word(spark: SparkSession, root: str) -> DataFrame:
    """The three most probable next words of every context."""
    return model.predict_next_word(_records_build(spark, root).model, 3)


def per_fold_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Every observed trigram scored by per-fold held-out estimates."""
    build = _records_build(spark, root)
    return scoring.per_fold_estimate(build.counts, build.stats, build.total)


def class_probability_table(spark: SparkSession, root: str) -> DataFrame:
    """One probability per complete frequency class."""
    build = _records_build(spark, root)
    return scoring.class_probability_table(build.complete, build.total, build.counts)


def class_estimate_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per complete class, the held-out count each fold predicts for the
    other and the pooled count the model uses."""
    return scoring.class_estimate_agreement(_records_build(spark, root).complete)


def calibrate_on_new_files(spark: SparkSession, root: str) -> DataFrame:
    """The probability of each class beside how often its trigrams occur in the raw
    lines, which the model of the loaded table has not seen."""
    build = _records_build(spark, root)
    return scoring.calibration(build.counts, build.probs, split_to_groups(spark, root))


def prune_model(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the model that shorter contexts can't stand in for. The pruned model,
    its fallback table and a report are stored."""
    build = _records_build(spark, root)
    path = scratch_path(spark, "small-model")
    write_pruned_model(pruning.prune(build.model, build.total), path)
    return read_published(spark, f"{path}/model")


def complete_typed_word(spark: SparkSession, root: str) -> DataFrame:
    """The three best words for each context and the letters typed so far."""
    build = _records_build(spark, root)
    return completion.word_completions(build.model, build.counts)


def write_sharded_model(spark: SparkSession, root: str) -> DataFrame:
    """The model in four shards, each context in one shard."""
    return model.shard_model(_records_build(spark, root).model, 4)


def model_shard_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows, contexts and the largest context of each of the four model files,
    to size the shard count against the hot context."""
    return model.shard_balance(write_sharded_model(spark, root), 4)


def write_model_text(spark: SparkSession, root: str) -> DataFrame:
    """The model as text lines ``prefix w3<TAB>prob``, in its total order."""
    return _records_build(spark, root).model_lines


def resume_model_build(spark: SparkSession, root: str) -> DataFrame:
    """Runs the restartable build into a fresh folder of the shared checkpoint
    location and reads back the model it wrote."""
    report = run_model_build(spark, tables.corpus_records(spark, root), scratch_path(spark, "kb"))
    return read_model_text(spark, report.model_path)


# ---------------------------------------------------------------- corpus quality


def convert_lines_to_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines as the typed corpus table, one row per line."""
    return records.convert_lines_to_records(tables.corpus_lines(spark, root))


def validate_corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line with its status."""
    return records.validate_corpus_lines(tables.corpus_lines(spark, root))


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Loaded rows a build cannot use, with the reason."""
    return records.quarantine_bad_records(_corpus_table(spark, root))


def dedupe_loaded_records(spark: SparkSession, root: str) -> DataFrame:
    """The loaded table without its load copies."""
    return records.dedupe_loaded_records(_corpus_table(spark, root))


def audit_shard_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered file checked against the rows present."""
    return deliveries.audit_shard_deliveries(
        tables.load_table(spark, root, "corpus_shards"),
        _corpus_table(spark, root).select("shard_id"),
        tables.corpus_lines(spark, root).select("shard_id"),
    )


def merge_corpus_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The current corpus: one record per n-gram and year, newest release first."""
    return deliveries.merge_corpus_delivery(
        _corpus_table(spark, root),
        tables.load_table(spark, root, "corpus_shards"),
        tables.load_table(spark, root, "corpus_versions"),
    )


def incremental_count_update(spark: SparkSession, root: str) -> DataFrame:
    """Stored counts of the loaded table plus the counts of the raw lines as a
    new delivery. Both are partial aggregates; their union is reduced once."""
    stored = count_trigrams(tables.corpus_records(spark, root))
    delivery = count_trigrams(_lines_records(spark, root))
    return stored.unionByName(delivery).groupBy("ngram").agg(
        F.sum("c0").cast("bigint").alias("c0"), F.sum("c1").cast("bigint").alias("c1")
    )


def find_overlapping_files(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of files of which the smaller one largely repeats the other."""
    return overlap.overlapping_files(_corpus_table(spark, root).select("shard_id", "ngram", "year"))


def withdraw_resent_files(spark: SparkSession, root: str) -> DataFrame:
    """The stored counts of the loaded table after the files that were sent twice are
    taken out of them."""
    rows = _corpus_table(spark, root).select(
        "shard_id", "ngram", F.col("year").cast("string").alias("unit"), F.col("match_count").alias("occurrences")
    )
    table = scratch_path(spark, "stored-counts")
    store_counts(rows, table)
    return withdraw_files(spark, rows, audit_shard_deliveries(spark, root).filter("resent"), table)


def fold_balance(spark: SparkSession, root: str) -> DataFrame:
    """Records, occurrences and distinct trigrams of each fold."""
    return counting.fold_balance(assign_folds(spark, root), occurrences="match_count")


def model_invariants_check(spark: SparkSession, root: str) -> DataFrame:
    """The counting laws of the split, checked on the whole corpus."""
    counts = materialize(count_trigrams(tables.corpus_records(spark, root)), "counts")
    return reports.model_invariants(
        counts, counting.corpus_total(counts), classes.class_table(counts)
    )


# ---------------------------------------------------------------- corpus reports


def trigram_totals(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences, rows and year span of every kept trigram."""
    return counting.trigram_totals(_corpus_table(spark, root))


def top_trigrams(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent kept trigrams."""
    return reports.top_trigrams(trigram_totals(spark, root), 100)


def context_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Trigrams, occurrences and scored trigrams per two-word context."""
    build = _records_build(spark, root)
    return reports.context_fanout(build.counts, build.complete)


def approx_distinct_trigrams(spark: SparkSession, root: str) -> DataFrame:
    """An estimate of the distinct kept trigrams, from one sketch."""
    kept = counting.filter_trigrams(_corpus_table(spark, root).select("ngram"))
    return reports.approx_distinct_trigrams(kept)


def approx_top_trigrams(spark: SparkSession, root: str) -> DataFrame:
    """The heavy-hitter trigrams and their totals."""
    return reports.heavy_hitters(trigram_totals(spark, root))


def approx_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of the trigram totals."""
    return reports.approx_count_quantiles(count_by_fold(spark, root))


def approx_context_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Distinct continuations per context, to plan the shards of a skewed model."""
    rows = _corpus_table(spark, root).select("ngram", "match_count")
    counted = rows.filter(is_trigram("ngram") & F.col("match_count").isNotNull())
    return reports.approx_context_fanout(counted)


# ---------------------------------------------------------------- model variants


def sampled_model(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A draft model from a Bernoulli sample of the corpus records."""
    sample = tables.corpus_records(spark, root).sample(fraction=fraction, seed=seed)
    return build_model(sample).ordered_model


def build_model_for_years(
    spark: SparkSession, root: str, first_year: int = 1900, last_year: int = 1999
) -> DataFrame:
    """The model of the records published within a span of years (the year
    filter reaches the Parquet scan)."""
    rows = _corpus_table(spark, root).select("ngram", "year", "match_count").filter(
        F.col("year").between(first_year, last_year)
    )
    return build_model(records.records_from_corpus_table(rows)).ordered_model


def _records_with_shards(spark: SparkSession, root: str) -> DataFrame:
    shards = bounded_broadcast(
        tables.load_table(spark, root, "corpus_shards").select(
            "shard_id", "version_id", "delivered_at"
        ),
        deliveries.MAX_BROADCAST_SHARDS,
    )
    rows = _corpus_table(spark, root).select("shard_id", "ngram", "year", "match_count")
    return rows.join(shards, "shard_id", "left")


def build_model_per_version(spark: SparkSession, root: str) -> DataFrame:
    """One model per corpus release, all in one plan (grouped by release)."""
    rows = _records_with_shards(spark, root).filter(F.col("version_id").isNotNull())
    recs = rows.select(
        "version_id",
        "ngram",
        F.col("year").cast("string").alias("unit"),
        F.col("match_count").alias("occurrences"),
    )
    return build_model(recs, by=("version_id",)).model


def build_model_current_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The model of the current corpus: load copies removed, superseded
    records replaced by their newest release."""
    current = merge_corpus_delivery(spark, root)
    return build_model(records.records_from_corpus_table(current)).ordered_model


def model_delta(spark: SparkSession, root: str, cutoff: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Scores before and after the files delivered from ``cutoff`` (an ISO
    instant with its zone, so the session time zone does not matter) on.

    Both models come from one plan and one shuffle of the records: each
    trigram carries its counts over all records and over the earlier ones, and
    looks both scores up in the class tables.
    """
    rows = _records_with_shards(spark, root)
    early = F.coalesce(F.col("delivered_at") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    recs = rows.select(
        "ngram",
        F.col("year").cast("string").alias("unit"),
        F.col("match_count").alias("occurrences"),
        early.alias("_early"),
    )
    scored = score_variants(recs, [(DEFAULT_SEED, F.col("_early")), (DEFAULT_SEED, None)])
    before, after = F.col("probs")[0], F.col("probs")[1]
    return scored.filter(before.isNotNull() | after.isNotNull()).select(
        "ngram", before.alias("prob_before"), after.alias("prob_after")
    )


def multi_seed_estimate(spark: SparkSession, root: str, seeds=(1, 2, 3, 4, 5)) -> DataFrame:
    """Probabilities averaged over several splits, all built from one shuffle
    of the records (each trigram carries its fold counts under every seed)."""
    scored = score_variants(tables.corpus_records(spark, root), [(int(s), None) for s in seeds])
    found = scored.select("ngram", F.array_compact("probs").alias("probs")).filter(F.size("probs") > 0)
    total = F.aggregate("probs", F.lit(0.0), lambda a, p: a + p)
    return found.select(
        "ngram",
        F.size("probs").alias("n_scored"),
        (total / F.size("probs")).alias("mean_prob"),
        F.array_min("probs").alias("min_prob"),
        F.array_max("probs").alias("max_prob"),
    )


def build_model_per_language(spark: SparkSession, root: str) -> DataFrame:
    """One ordered model per document language (null is its own group), in one plan."""
    docs = tables.documents(spark, root).select("doc_id", "text", "lang")
    recs = records.document_occurrences(docs, extra=("lang",))
    return model_in_one_shuffle(recs, by=("lang",))


# ---------------------------------------------------------------- serving


def suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The ranked next words of every context of the loaded table's model."""
    return materialize(
        serving.suggestion_table(_records_build(spark, root).model, 3), "suggestions"
    )


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_table(spark, root, "predict_requests")


def _asked_suggestions(spark: SparkSession, root: str) -> DataFrame:
    found = serving.asked_suggestions(_requests(spark, root), _records_build(spark, root).model)
    return materialize(found, "suggestions")


def answer_prediction_requests(spark: SparkSession, root: str) -> DataFrame:
    """Suggestions for every distinct request."""
    return serving.answer_requests(_requests(spark, root), _asked_suggestions(spark, root))


def prediction_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often the suggestions hold the word typed next, per language."""
    evaluated = serving.evaluated_requests(_requests(spark, root), _asked_suggestions(spark, root))
    return serving.prediction_hit_rate(evaluated)


def request_trigram_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of what users type the model knows."""
    build = _records_build(spark, root)
    evaluated = serving.with_lookup_prefix(
        serving.distinct_requests(_requests(spark, root)).select(
            "request_id", "context", "next_word"
        )
    ).filter(F.col("next_word").isNotNull() & (F.col("n_words") >= 2))
    return serving.request_trigram_coverage(evaluated, build.model)


def next_word_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """How much probability the model gives the word users actually typed
    next, per language (mean negative log, over requests it can score)."""
    build = _records_build(spark, root)
    evaluated = serving.with_lookup_prefix(
        serving.distinct_requests(_requests(spark, root)).select(
            "request_id", "context", "next_word", "lang"
        )
    ).filter(F.col("next_word").isNotNull() & (F.col("n_words") >= 2))
    return serving.next_word_log_loss(evaluated, model.conditional_probability(build.model))


def answer_requests_with_backoff(spark: SparkSession, root: str) -> DataFrame:
    """Three suggestions for every distinct request, from shorter contexts where the
    model doesn't know the last two words."""
    build = _records_build(spark, root)
    requests = _requests(spark, root)
    suggested = materialize(serving.asked_suggestions(requests, build.model), "suggestions")
    return serving.answer_with_backoff(requests, suggested, build.counts)


def _typed_trigrams(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests with a typed next word and at least two words of context."""
    keyed = serving.with_lookup_prefix(serving.distinct_requests(_requests(spark, root)))
    return keyed.filter(F.col("next_word").isNotNull() & (F.col("n_words") >= 2))


def backtest_learning_from_typing(spark: SparkSession, root: str) -> DataFrame:
    """Per month, how often the model's suggestions hold the typed word, with and
    without what users had typed before that month."""
    return backtest_months(_typed_trigrams(spark, root), tables.corpus_records(spark, root))


def fit_interpolation_weights(spark: SparkSession, root: str) -> DataFrame:
    """The weights of long, short and no context that predict typed words best."""
    typed = interpolation.typed_word_probabilities(_typed_trigrams(spark, root), _records_build(spark, root).model)
    fitted = interpolation.fit_weights(materialize(typed, "typed-words")) if typed else None
    rows = [(*map(float, fitted[0]), float(fitted[1]), fitted[2])] if fitted else []
    names = [f"weight_{i} double" for i in (3, 2, 1, 0)]
    return spark.createDataFrame(rows, ", ".join([*names, "mean_log_prob double", "n_eval bigint"]))


def measure_keystroke_savings(spark: SparkSession, root: str) -> DataFrame:
    """Per language, the keystrokes that people save by picking words on offer."""
    build = _records_build(spark, root)
    return completion.keystroke_savings(_typed_trigrams(spark, root), build.model, build.counts)


def suggest_next_phrase(spark: SparkSession, root: str) -> DataFrame:
    """The most probable next three words of every context, taken together."""
    return phrases.likely_phrases(_records_build(spark, root).model)


def correct_typed_words(spark: SparkSession, root: str) -> DataFrame:
    """Typed words that the corpus doesn't know, with the likeliest word meant."""
    counts = count_trigrams(tables.corpus_records(spark, root))
    return corrections.correct_words(_requests(spark, root), counts)
