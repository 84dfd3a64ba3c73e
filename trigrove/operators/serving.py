"""Answering next-word requests from the knowledge base, and measuring it.

A request carries the text typed so far. Its lookup key is the last two words
of that text; its answer is the ranked next words of that context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigrove.functions import context_words, last_two_words, third_word
from trigrove.operators.broadcast import MAX_BROADCAST_CONTEXTS, bounded_broadcast
from trigrove.operators.model import predict_next_word
from trigrove.session import materialize


def suggestion_table(model: DataFrame, k: int = 3) -> DataFrame:
    """``prefix, suggestions``: the ranked next words of every context (at
    most ``k`` per context, so each array is bounded)."""
    top = predict_next_word(model, k)
    ranked = F.array_sort(F.collect_list(F.struct("rank", "w3")))
    return top.groupBy("prefix").agg(F.transform(ranked, lambda x: x["w3"]).alias("suggestions"))


def with_lookup_prefix(requests: DataFrame, context: str = "context") -> DataFrame:
    """Add ``n_words`` and ``prefix`` (last two words, null under two)."""
    words = context_words(context)
    return requests.withColumn("n_words", F.size(words)).withColumn(
        "prefix", last_two_words(words)
    )


def asked_suggestions(
    requests: DataFrame, model: DataFrame, k: int = 3, max_broadcast_rows: int = MAX_BROADCAST_CONTEXTS
) -> DataFrame:
    """``suggestion_table`` of the contexts that ``requests`` end in. The rest of the
    model is left out before any ranking."""
    asked = with_lookup_prefix(requests.select("context")).select("prefix").dropna().distinct()
    return suggestion_table(model.join(bounded_broadcast(asked, max_broadcast_rows), "prefix", "left_semi"), k)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; copies of a request are identical."""
    return requests.dropDuplicates(["request_id"])


def _attach(keyed: DataFrame, table: DataFrame, max_broadcast_rows: int) -> DataFrame:
    side = bounded_broadcast(table, max_broadcast_rows)
    return keyed.join(side, "prefix", "left").withColumn(
        "suggestions",
        F.coalesce(F.col("suggestions"), F.array().cast("array<string>")),
    )


def answer_requests(
    requests: DataFrame,
    suggestions: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_CONTEXTS,
) -> DataFrame:
    """``request_id, suggestions`` for every distinct request; an empty array
    when the context has under two words or an unknown context."""
    keyed = with_lookup_prefix(distinct_requests(requests).select("request_id", "context"))
    return _attach(keyed, suggestions, max_broadcast_rows).select("request_id", "suggestions")


def evaluated_requests(
    requests: DataFrame,
    suggestions: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_CONTEXTS,
) -> DataFrame:
    """Distinct requests with a typed next word and at least two context
    words, with their lookup ``prefix`` and ``suggestions``."""
    keyed = with_lookup_prefix(
        distinct_requests(requests).select("request_id", "context", "next_word", "lang")
    ).filter(F.col("next_word").isNotNull() & (F.col("n_words") >= 2))
    return _attach(keyed, suggestions, max_broadcast_rows)


def hit_counts() -> tuple:
    """Aggregates over evaluated requests: ``n_eval``, and ``hits_at_1`` and
    ``hits_at_3``, those whose next word is the first suggestion or among the
    suggestions (exact comparison)."""
    hit1 = F.coalesce(F.get("suggestions", 0) == F.col("next_word"), F.lit(False))
    hit3 = F.array_contains("suggestions", F.col("next_word"))
    return (
        F.count(F.lit(1)).cast("bigint").alias("n_eval"),
        F.sum(hit1.cast("bigint")).cast("bigint").alias("hits_at_1"),
        F.sum(hit3.cast("bigint")).cast("bigint").alias("hits_at_3"),
    )


def prediction_hit_rate(evaluated: DataFrame) -> DataFrame:
    """Per ``lang`` (null is its own group): ``n_eval, hits_at_1, hits_at_3``."""
    return evaluated.groupBy("lang").agg(*hit_counts())


def request_trigram_coverage(
    evaluated: DataFrame, model: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_CONTEXTS
) -> DataFrame:
    """One row: evaluated requests, those whose context is in the model and
    those whose context and next word form a model trigram.

    The model is first cut down to the contexts requests use (a semi-join
    against the requests' distinct contexts, broadcast when their number is
    small enough), so only those model rows are shuffled to build the lookup
    keys.
    """
    asked = bounded_broadcast(
        evaluated.select("prefix").distinct(), max_broadcast_rows
    )
    hits = model.select("prefix", F.col("w3").alias("next_word")).join(asked, "prefix", "left_semi")
    prefixes = hits.select("prefix").distinct().withColumn("_p", F.lit(1))
    pairs = hits.distinct().withColumn("_t", F.lit(1))
    flagged = evaluated.select("request_id", "prefix", "next_word").join(
        prefixes, "prefix", "left"
    ).join(pairs, ["prefix", "next_word"], "left")
    return flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_eval"),
        F.count("_p").cast("bigint").alias("n_prefix_known"),
        F.count("_t").cast("bigint").alias("n_trigram_known"),
    )


def next_word_log_loss(
    evaluated: DataFrame,
    conditional_model: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_CONTEXTS,
) -> DataFrame:
    """Per ``lang``: evaluated requests, those whose typed word has a positive
    probability given its context, and the mean of ``-ln P(word | context)``
    over those (null when there are none).

    ``P(word | context)`` sums ``cond_prob`` over the model rows of that
    context and word. As for coverage, the model is first cut to the contexts
    the requests use.
    """
    asked = bounded_broadcast(evaluated.select("prefix").distinct(), max_broadcast_rows)
    word_probs = (
        conditional_model.join(asked, "prefix", "left_semi")
        .groupBy("prefix", F.col("w3").alias("next_word"))
        .agg(F.sum("cond_prob").alias("_p"))
    )
    scored = evaluated.select("request_id", "lang", "prefix", "next_word").join(
        word_probs, ["prefix", "next_word"], "left"
    )
    known = F.col("_p") > 0
    return scored.groupBy("lang").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_eval"),
        F.count(F.when(known, F.lit(1))).cast("bigint").alias("n_scored"),
        F.avg(F.when(known, -F.ln("_p"))).alias("mean_neg_log_prob"),
    )


def fallback_words(counts: DataFrame, last_words: DataFrame, k: int = 3) -> tuple[DataFrame, DataFrame]:
    """Suggestions for contexts that the model doesn't know: ``last, following`` for each
    of ``last_words`` (``last``), and one row ``anywhere``, both by total count.

    ``counts`` has ``ngram, c0, c1``. Up to ``2k - 1`` words are listed: ``k - 1`` of
    them may be suggested already. They are the most frequent, then the first in order.
    """
    most = 2 * k - 1
    pairs = counts.groupBy(F.get(F.split("ngram", " ", -1), 1).alias("last"), third_word("ngram").alias("word"))
    pairs = materialize(pairs.agg(F.sum(F.col("c0") + F.col("c1")).alias("n")), "word-pairs")
    order = Window.partitionBy("last").orderBy(F.desc("n"), "word")
    top = pairs.join(last_words, "last", "left_semi").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    ranked = F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda x: x["word"])
    words = pairs.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    listed = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "word")))
    anywhere = words.agg(F.transform(listed, lambda x: x["word"]).alias("anywhere"))
    return top.groupBy("last").agg(ranked.alias("following")), anywhere


def answer_with_backoff(
    requests: DataFrame,
    suggestions: DataFrame,
    counts: DataFrame,
    k: int = 3,
    max_broadcast_rows: int = MAX_BROADCAST_CONTEXTS,
) -> DataFrame:
    """``request_id, suggestions, levels``: ``k`` different words for every distinct
    request, unless the corpus has fewer.

    They are the ``suggestions`` for its last two words, then the words that follow the
    last one most often, then the most frequent words. ``levels`` tells how many words of
    context each one uses.
    """
    keyed = with_lookup_prefix(distinct_requests(requests).select("request_id", "context"))
    words = context_words("context")
    keyed = materialize(
        keyed.select("request_id", "prefix", F.get(words, F.size(words) - 1).alias("last")), "request-contexts"
    )
    last_words = bounded_broadcast(keyed.select("last").dropna().distinct(), max_broadcast_rows)
    following, anywhere = fallback_words(counts, last_words, k)
    following = materialize(following, "following-words")
    found = _attach(keyed, suggestions, max_broadcast_rows).join(
        bounded_broadcast(following, max_broadcast_rows), "last", "left"
    )
    none = F.array().cast("array<string>")
    # One row with a few words.
    found = found.crossJoin(F.broadcast(anywhere)).withColumn("following", F.coalesce("following", none))
    chosen = F.slice(F.array_distinct(F.concat("suggestions", "following", "anywhere")), 1, k)
    level = lambda w: F.when(F.array_contains("suggestions", w), 2).when(F.array_contains("following", w), 1).otherwise(0)
    found = found.withColumn("chosen", chosen).withColumn("levels", F.transform("chosen", level))
    return found.select("request_id", F.col("chosen").alias("suggestions"), "levels")
