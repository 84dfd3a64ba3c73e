"""A smaller model: words that the last word of the context predicts nearly as well are
left to a fallback table.

A row's gain is what the model loses in log probability, over the whole corpus, if the
fallback has to stand in for it. Rows below a given gain go. What they had is spread over
the words that the fallback still has to offer, by one weight per context.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.operators.broadcast import MAX_BROADCAST_CONTEXTS
from trigrove.session import materialize, materialize_counted

LEAST_GAIN = 50.0


@dataclass(frozen=True)
class PrunedModel:
    """``judged`` has every row of the model and whether it is ``kept``; ``fallback``
    has ``last, w3, q``: each word's share after the last word of a context."""

    judged: DataFrame
    fallback: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The rows kept: ``prefix, w3, cond_prob, backoff``."""
        return self.judged.filter("kept").select("prefix", "w3", "cond_prob", "backoff")

    def report(self) -> DataFrame:
        """One row: ``rows_before, rows_after``, and the mean log probability of the
        model's trigrams given their contexts before and after, ``mean_log_before`` and
        ``mean_log_after``, each weighted by its probability."""
        now = F.when(F.col("kept"), F.col("cond_prob")).otherwise(F.col("backoff") * F.col("q"))
        means = [
            (F.sum(F.col("prob") * F.ln(p)) / F.sum("prob")).alias(f"mean_log_{when}")
            for p, when in ((F.col("cond_prob"), "before"), (now, "after"))
        ]
        return self.judged.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if("kept").alias("rows_after"), *means)


def _with_sums(rows: DataFrame, sums: DataFrame, key: str, name: str, max_broadcast_rows: int) -> DataFrame:
    """``rows`` with the columns of ``sums``, which has one row per ``key``."""
    stored, n = materialize_counted(sums, name)
    return rows.join(F.broadcast(stored) if n <= max_broadcast_rows else stored, key)


def prune(
    model: DataFrame, total: DataFrame, least_gain: float = LEAST_GAIN, max_broadcast_rows: int = MAX_BROADCAST_CONTEXTS
) -> PrunedModel:
    """Prunes ``model`` (``prefix, w3, prob``) of a corpus of size ``total`` (one row,
    ``n_total``). Rows without a probability are left out, and those of one context and
    word are summed.

    ``backoff`` makes the probabilities of a context sum to 1: those kept, and
    ``backoff * q`` for every other word that follows the context's last word. It is 0
    where nothing was dropped.
    """
    last = F.get(F.split("prefix", " ", -1), 1).alias("last")
    rows = materialize(
        model.filter("prob > 0").groupBy("prefix", "w3").agg(F.sum("prob").alias("prob")).select("*", last), "model-words"
    )
    after = materialize(rows.groupBy("last", "w3").agg(F.sum("prob").alias("mass")), "following-words")
    of_last = after.groupBy("last").agg(F.sum("mass").alias("last_mass"), F.count(F.lit(1)).alias("last_words"))
    after = _with_sums(after, of_last, "last", "last-words", max_broadcast_rows)
    fallback = materialize(after.select("last", "w3", (F.col("mass") / F.col("last_mass")).alias("q"), "last_words"), "fallback")

    found = materialize(rows.join(fallback, ["last", "w3"]), "model-with-fallback")
    of_context = found.groupBy("prefix").agg(
        F.sum("prob").alias("context_mass"),
        # What the fallback has for words that this context lacks: nothing if it has all.
        F.when(F.count(F.lit(1)) < F.max("last_words"), F.greatest(1 - F.sum("q"), F.lit(0.0))).otherwise(0.0).alias("rest"),
    )
    found = _with_sums(found, of_context, "prefix", "context-sums", max_broadcast_rows)
    n_total = int((total.first() or [0])[0] or 0)
    gain = n_total * F.col("prob") * F.log1p(F.col("rest") / F.col("q"))
    found = materialize(
        found.select("prefix", "w3", "prob", "q", "rest", (F.col("prob") / F.col("context_mass")).alias("cond_prob"), (gain >= least_gain).alias("kept")),
        "judged-words",
    )
    dropped = lambda c: F.coalesce(F.sum(F.when(~F.col("kept"), F.col(c))), F.lit(0.0))
    weight = dropped("cond_prob") / (dropped("q") + F.max("rest"))
    weights = found.groupBy("prefix").agg(F.when(F.count_if(~F.col("kept")) > 0, weight).otherwise(0.0).alias("backoff"))
    judged = _with_sums(found.drop("rest"), weights, "prefix", "backoff-weights", max_broadcast_rows)
    return PrunedModel(materialize(judged, "pruned-model"), fallback.select("last", "w3", "q"))
