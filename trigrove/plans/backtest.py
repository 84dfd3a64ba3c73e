"""Would suggestions get better if the model learned from what users type?

For each month, one model has the corpus alone and another has also every word typed in
requests that had arrived before that month. All models come from one count of the
corpus, in which each trigram carries its counts at the start of each month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.functions import DEFAULT_SEED, trigram_text
from trigrove.operators.broadcast import MAX_BROADCAST_CONTEXTS, bounded_broadcast
from trigrove.operators.model import split_prefix
from trigrove.operators.serving import suggestion_table
from trigrove.plans.build import score_variants
from trigrove.session import materialize

MICROS_PER_DAY = 86_400_000_000


def month_of(time: Column) -> Column:
    """The first day of a timestamp's month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / MICROS_PER_DAY).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def backtest_months(
    evaluated: DataFrame,
    records: DataFrame,
    seed: int = DEFAULT_SEED,
    k: int = 3,
    max_broadcast_rows: int = MAX_BROADCAST_CONTEXTS,
) -> DataFrame:
    """``month, n_eval, base_answered, adapted_answered, base_hits, adapted_hits``.

    ``evaluated`` are distinct requests with their ``prefix`` and the ``next_word``
    typed; ``month`` is that of ``event_time``. A model learns a request if its
    ``received_time`` is before the month. Requests without a time have no month, and
    those without a time of arrival aren't learned.
    """
    requests = materialize(
        evaluated.select(
            "request_id", "prefix", "next_word", month_of(F.col("event_time")).alias("month"), month_of(F.col("received_time")).alias("arrived")
        ),
        "typed-trigrams",
    )
    # One row per month of the requests.
    months = [r["month"] for r in requests.select("month").dropna().distinct().orderBy("month").collect()]
    typed = requests.filter("arrived is not null").select(
        trigram_text("prefix", "next_word").alias("ngram"), F.col("request_id").cast("string").alias("unit"), F.lit(1).cast("bigint").alias("occurrences"), "arrived"
    )
    both = records.select("ngram", "unit", "occurrences", F.lit(None).cast("date").alias("arrived")).unionByName(typed)
    in_corpus = F.col("arrived").isNull()
    variants = [(seed, in_corpus)] + [(seed, in_corpus | (F.col("arrived") < F.lit(m))) for m in months]
    scored = split_prefix(score_variants(both, variants))

    # Variant 0 is the corpus alone, variant i the model of the i-th month. A context is
    # only looked up in variant 0 and in the months of its own requests.
    place = F.array_position(F.array(*[F.lit(m) for m in months]), F.col("month")).cast("int") if months else F.lit(0)
    found = requests.filter("month is not null")
    asked = found.groupBy("prefix").agg(F.array_union(F.array(F.lit(0)), F.collect_set(place)).alias("variants"))
    models = scored.join(bounded_broadcast(asked, max_broadcast_rows), "prefix").select("prefix", "w3", "probs", F.explode("variants").alias("variant"))
    models = models.select("prefix", "w3", "variant", F.get("probs", "variant").alias("prob")).filter("prob is not null")
    key = F.struct("variant", F.col("prefix").alias("words"))
    suggested = materialize(suggestion_table(models.withColumn("prefix", key), k), "monthly-suggestions")
    table = bounded_broadcast(suggested, max_broadcast_rows)
    for name, variant in (("base", F.lit(0)), ("adapted", place)):
        own = table.select(F.col("prefix.variant").alias("variant"), F.col("prefix.words").alias("prefix"), F.col("suggestions").alias(name))
        found = found.withColumn("variant", variant).join(own, ["variant", "prefix"], "left").drop("variant")
    count = lambda condition: F.count(F.when(condition, F.lit(1)))
    return found.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_eval"),
        *[count(F.size(name) > 0).alias(f"{name}_answered") for name in ("base", "adapted")],
        *[count(F.array_contains(name, F.col("next_word"))).alias(f"{name}_hits") for name in ("base", "adapted")],
    )
