"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: the share of the result it should make up,
over the share it has. A document is then repeated as often as a Poisson draw
with that mean says, and the draw comes from a hash of its key, so every run,
retry and machine agrees. Rates below one thin a source out, rates above one
repeat it, and the result is shuffled as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.llm.columns import MAX_BROADCAST_IDS, free_name
from trigrove.operators.broadcast import bounded_broadcast
from trigrove.session import materialize

UNIT = 2.0**-53
# The largest mean of one draw; larger ones are sums of several draws.
MAX_RATE = 50


def uniform(*values: Column) -> Column:
    """A number in [0, 1) from a hash of the values."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) * F.lit(UNIT)


def poisson_table(rate: Column) -> Column:
    """P(X <= k) of a Poisson distribution for k = 0, 1, ... up to where the rest
    is below double precision. Logarithms keep large rates from underflow."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("up_to"))

    def add(so_far: Column, k: Column) -> Column:
        log_p = so_far["log_p"] + F.log(rate / k)
        total = F.element_at(so_far["up_to"], -1) + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), F.concat(so_far["up_to"], F.array(total)).alias("up_to"))

    table = F.aggregate(F.sequence(F.lit(1), last), start, add)["up_to"]
    return F.when(rate > 0, table).otherwise(F.array(F.lit(1.0)))


def repetition_rates(
    docs: DataFrame, source: str, weights: Mapping[str, float] | None, total: int | None
) -> DataFrame:
    """Per source: ``source``, ``docs``, ``rate``, how many ``draws`` make it up and the
    ``up_to`` table of one draw.

    ``weights`` gives target shares in any unit; a source that it doesn't name
    gets none. Without weights all sources weigh the same. Documents without a
    source are a source of their own, which ``weights`` names None.
    """
    sizes = materialize(docs.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("docs")), "source-sizes")
    if weights is None:
        weighed = sizes.withColumn("weight", F.lit(1.0))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "name string, weight double"
        )
        match = F.col("source").cast("string").eqNullSafe(F.col("name"))
        weighed = sizes.join(F.broadcast(given), match, "left").drop("name").fillna(0.0, ["weight"])
    sums = weighed.agg(F.sum("weight").alias("all_weight"), F.sum("docs").alias("all_docs")).first()
    size = float(total if total is not None else sums["all_docs"] or 0)
    share = F.col("weight") / F.lit(sums["all_weight"] or 1.0)
    rated = weighed.withColumn("rate", share * F.lit(size) / F.col("docs"))
    rated = rated.withColumn("draws", F.greatest(F.ceil(F.col("rate") / MAX_RATE), F.lit(1)).cast("int"))
    return rated.select("source", "docs", "rate", "draws", poisson_table(F.col("rate") / F.col("draws")).alias("up_to"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    total: int | None = None,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 42,
    copy_column: str | None = None,
) -> DataFrame:
    """``docs`` repeated or thinned out so that sources meet their weights, in
    random order.

    The result has about ``total`` rows (as many as ``docs``, if not given); the
    expected share of each source is exact. ``copy_column`` names an optional
    column that numbers the repeats of a row from 1 (with ``_`` before it if ``docs`` has
    a column of that name). Rows with equal keys are
    repeated alike; a row without key draws by its text. Columns stay as they
    are, null or not. An empty table gives an empty result.
    """
    rates = materialize(repetition_rates(docs, source, weights, total), "source-rates")
    names = {c: free_name(docs, f"mix_{c}") for c in ("source", "up_to", "draws", "copy")}
    rates = rates.select(*[F.col(c).alias(names[c]) for c in ("source", "up_to", "draws")])
    joined = docs.join(
        bounded_broadcast(rates, MAX_BROADCAST_IDS), docs[source].eqNullSafe(rates[names["source"]])
    )
    identity = [docs[key], F.when(docs[key].isNull(), docs[text])]

    def drawn(*turn: Column) -> Column:
        draw = uniform(F.lit(seed), *identity, *turn)
        return F.size(F.filter(F.col(names["up_to"]), lambda p: p <= draw))

    draws = F.col(names["draws"])
    more = F.aggregate(F.sequence(F.lit(2), draws), F.lit(0), lambda n, turn: n + drawn(turn))
    times = drawn() + F.when(draws > 1, more).otherwise(0)
    repeats = F.when(times > 0, F.sequence(F.lit(1), times)).otherwise(F.array().cast("array<int>"))
    copies = joined.select(*[docs[c] for c in docs.columns], F.explode(repeats).alias(names["copy"]))
    place = F.xxhash64(F.lit(seed + 1), copies[key], F.when(copies[key].isNull(), copies[text]), names["copy"])
    # Random partition, then random order within it: a uniform order overall.
    mixed = copies.repartition(place).sortWithinPartitions(place)
    if copy_column:
        return mixed.withColumnRenamed(names["copy"], free_name(docs, copy_column))
    return mixed.drop(names["copy"])
