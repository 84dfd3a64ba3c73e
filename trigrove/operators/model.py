"""Shaping, ordering and reading the knowledge base.

The model is ``prefix, w3, prob``: the two-word context, the predicted word
and the trigram's probability. Its total order is ``prefix`` ascending (Spark's
default binary string order, which is UTF-8 byte order), ``prob`` descending,
then ``w3``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigrove.functions import context_prefix, third_word
from trigrove.operators.broadcast import MAX_BROADCAST_CONTEXTS
from trigrove.session import materialize, materialize_counted


def model_order() -> tuple:
    """Sort keys of the total order: prefix, prob descending, w3."""
    return (F.col("prefix").asc(), F.col("prob").desc(), F.col("w3").asc())


def split_prefix(scored: DataFrame, ngram: str = "ngram") -> DataFrame:
    """Add ``prefix`` (the n-gram before its second space) and ``w3`` (its
    third part). ``'a b c '`` gives ``('a b', 'c')``; ``' a b'`` gives
    ``(' a', 'b')``."""
    return scored.withColumn("prefix", context_prefix(ngram)).withColumn("w3", third_word(ngram))


def to_model(probs: DataFrame) -> DataFrame:
    """``ngram, prob`` to the unordered model ``prefix, w3, prob``."""
    return split_prefix(probs).select("prefix", "w3", "prob")


def sort_model(model: DataFrame) -> DataFrame:
    """The model in its total order (a range-partitioned global sort, so the
    hot context is split across tasks by probability and word)."""
    return model.orderBy(*model_order())


def shard_model(model: DataFrame, n: int) -> DataFrame:
    """Add ``shard`` (0 to ``n - 1``): a hash of the context, so every row of a
    context shares a shard. A narrow column; no rows move.

    ``plans.maintenance.write_sharded_model`` writes one sorted file per shard.
    """
    return model.withColumn("shard", F.pmod(F.xxhash64("prefix"), F.lit(n)).cast("int"))


def shard_balance(sharded: DataFrame, n: int) -> DataFrame:
    """``shard, rows, contexts, largest_context_rows, row_share``: how the rows
    of a sharded model (``shard_model``) spread over its ``n`` files.

    ``largest_context_rows`` is the hot context of each file, the part that
    no shard count can split. Rows are counted per (shard, context) with a
    partial aggregate, so a hot context reaches the shuffle as one row per
    task; the second step groups one row per context. Every shard from 0 to
    ``n - 1`` is listed, empty ones with zeros.
    """
    per_context = sharded.groupBy("shard", "prefix").agg(F.count(F.lit(1)).alias("_rows"))
    per_shard = per_context.groupBy("shard").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("contexts"),
        F.max("_rows").cast("bigint").alias("largest_context_rows"),
    )
    # per_shard holds at most one row per shard (n of them): a proven bound,
    # so it is broadcast to the spine of all n shard numbers.
    spine = sharded.sparkSession.range(n).select(F.col("id").cast("int").alias("shard"))
    filled = spine.join(F.broadcast(per_shard), "shard", "left").select(
        "shard",
        *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "contexts", "largest_context_rows")),
    )
    total = F.sum("rows").over(Window.partitionBy())
    return filled.withColumn(
        "row_share",
        F.when(total > 0, F.col("rows") / total).otherwise(F.lit(0.0)).cast("double"),
    )


def number_rows(ordered: DataFrame, order: tuple | None = None) -> DataFrame:
    """Add ``pos``, the 1-based place of each row in ``order``.

    No single-partition window: the data is range-sorted, materialised once
    (so the two passes below see the same partitions), and each row's place is
    its partition's offset plus its index in the partition. Only one row per
    partition reaches the small offsets table.
    """
    sorted_df = ordered.orderBy(*(order or model_order())).withColumn(
        "_part", F.spark_partition_id()
    ).withColumn("_mid", F.monotonically_increasing_id())
    frozen = materialize(sorted_df, "numbered")
    sizes = frozen.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    )
    pos = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mid") - F.col("_first")) + 1
    # offsets has one row per partition of the sorted data: a proven bound.
    return (
        frozen.join(F.broadcast(offsets), "_part")
        .withColumn("pos", pos.cast("bigint"))
        .drop("_part", "_mid", "_first", "_before")
    )


def conditional_probability(
    model: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_CONTEXTS
) -> DataFrame:
    """Add ``cond_prob``: ``prob`` over the sum of ``prob`` of its context
    (null where that sum is 0).

    The per-context sums are a partial aggregate, written once and counted on
    the way; when there are few enough contexts they are broadcast, so no model
    row moves. Otherwise the join shuffles by context and adaptive execution
    splits a hot context.
    """
    sums, n_contexts = materialize_counted(
        model.groupBy("prefix").agg(F.sum("prob").alias("_mass")), "context-mass"
    )
    side = F.broadcast(sums) if n_contexts <= max_broadcast_rows else sums
    return model.join(side, "prefix").select(
        "prefix",
        "w3",
        "prob",
        F.when(F.col("_mass") != 0, F.col("prob") / F.col("_mass")).cast("double").alias(
            "cond_prob"
        ),
    )


def predict_next_word(model: DataFrame, k: int = 3) -> DataFrame:
    """``prefix, rank, w3, prob``: the ``k`` most probable distinct next words
    per context, by probability then word.

    The distinct step is a partial aggregate and the rank filter is planned as
    a window group limit, which keeps only ``k`` rows per context in each
    partition before the shuffle, so a hot context costs ``k`` rows per task.
    """
    best = model.groupBy("prefix", "w3").agg(F.max("prob").alias("prob"))
    w = Window.partitionBy("prefix").orderBy(F.col("prob").desc(), F.col("w3").asc())
    return (
        best.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("prefix", F.col("rank").cast("int"), "w3", "prob")
    )
