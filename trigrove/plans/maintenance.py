"""Jobs that store corpus tables: loading, cleaning, merging deliveries,
applying deltas and writing models.

Every table is published through ``sources.published``: written to a new
version folder and committed only when complete, so a rerun replaces rather
than duplicates, readers never see half a table, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.functions import DEFAULT_SEED
from trigrove.operators.deliveries import rank_by_release, upsert_current
from trigrove.operators.model import model_order, shard_model
from trigrove.operators.pruning import PrunedModel
from trigrove.operators.records import (
    convert_lines_to_records,
    dedupe_loaded_records,
    parse_records,
    quarantine_bad_records,
    quarantine_lines,
)
from trigrove.plans.build import count_trigrams
from trigrove.plans.runner import BuildReport, claim_output, run_model_build
from trigrove.sources.published import (
    append_batch,
    batch_committed,
    publish,
    read_published,
)
from trigrove.sources.text import model_lines


def load_lines(lines: DataFrame, table: str) -> str:
    """Raw lines, typed, as a new version of the Parquet table ``table``."""
    return publish(convert_lines_to_records(lines), table)


def store_quarantine(loaded: DataFrame, table: str) -> str:
    """The loaded rows a build cannot use, with the reason, as a new version
    of ``table``."""
    return publish(quarantine_bad_records(loaded), table)


def store_deduplicated(loaded: DataFrame, table: str) -> str:
    """The loaded table without its load copies, as a new version of ``table``."""
    return publish(dedupe_loaded_records(loaded), table)


def upsert_deliveries(
    spark: SparkSession,
    records: DataFrame,
    shards: DataFrame,
    versions: DataFrame,
    table: str,
) -> DataFrame:
    """Merge delivered records into the current corpus at ``table`` (one row
    per ``(ngram, year)``, newest release first) and publish the result.

    The stored table keeps each row's rank (release and delivery time, file
    and line), so merging the same deliveries again publishes the same rows.
    """
    current = read_published(spark, table)
    merged = upsert_current(current, rank_by_release(records, shards, versions))
    publish(merged, table)
    return read_published(spark, table)


def apply_delivery(
    spark: SparkSession,
    lines: DataFrame,
    delivery_id: int,
    counts_table: str,
    quarantine_table: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the fold counts of a delivery of raw lines to the stored counts.

    The stored counts and the delivery's counts are both one row per trigram;
    their union is reduced once by trigram, and the sum equals counting both
    sources together. The commit of the new counts names the delivery, so it is
    applied once, however often a stopped run is repeated. Its unusable lines are a
    batch of ``quarantine_table``; ``read_batches`` reads those of all deliveries.
    """
    if batch_committed(spark, counts_table, delivery_id):
        return read_published(spark, counts_table)
    if not batch_committed(spark, quarantine_table, delivery_id):
        append_batch(quarantine_lines(lines), quarantine_table, delivery_id)
    delta = count_trigrams(parse_records(lines), seed)
    stored = read_published(spark, counts_table)
    merged = delta if stored is None else stored.unionByName(delta)
    summed = merged.groupBy("ngram").agg(
        F.sum("c0").cast("bigint").alias("c0"), F.sum("c1").cast("bigint").alias("c1")
    )
    publish(summed, counts_table, info=str(int(delivery_id)))
    return read_published(spark, counts_table)


def build_lines_model(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    files: str | None = None,
) -> BuildReport:
    """The restartable build over raw lines: kept lines with an unusable count
    go to ``<output>/quarantine`` (or, with ``strict``, fail the run before
    any model is written); the rest build the model. A run that is refused changes
    nothing. ``files``: see ``run_model_build``."""
    records, on_bad_count = parse_records(lines), "raise" if strict else "skip"
    claim_output(spark, records, output, seed, on_bad_count, files)
    if not strict:
        publish(quarantine_lines(lines), f"{output.rstrip('/')}/quarantine")
    return run_model_build(spark, records, output, seed, on_bad_count, files)


def write_models_by_group(model: DataFrame, group: str, path: str) -> None:
    """One ordered text model per group value, in folders ``<group>=<value>``.

    The rows are range-sorted by group and then in model order, which the
    partitioned writer keeps, so each group's files read in name order give its
    model in order. An empty value is written as ``(empty)``: folders named after
    nothing are those of null.
    """
    if dict(model.dtypes)[group] == "string":
        model = model.withColumn(group, F.when(F.col(group) == "", "(empty)").otherwise(F.col(group)))
    ordered = model.orderBy(group, *model_order())
    model_lines(ordered, keep=(group,)).write.mode("errorifexists").partitionBy(group).text(path)


def write_sharded_model(model: DataFrame, path: str, n: int) -> None:
    """``n`` text files, one per shard folder ``shard=<i>``, each sorted in
    model order, every context in one file.

    One file per context set means one writing task per shard: the rows are
    moved once by shard and sorted within each task. That a hot context makes
    its shard's file the largest is inherent to the layout.
    """
    sharded = (
        shard_model(model, n)
        .repartition(n, "shard")
        .sortWithinPartitions("shard", *model_order())
    )
    model_lines(sharded, keep=("shard",)).write.mode("errorifexists").partitionBy("shard").text(
        path
    )


def write_pruned_model(pruned: PrunedModel, path: str) -> DataFrame:
    """The rows kept (``model``), the table that stands in for the others (``fallback``)
    and what that costs (``report``), as published tables under ``path``. Returns the
    report."""
    publish(pruned.fallback, f"{path}/fallback")
    publish(pruned.rows, f"{path}/model")
    publish(pruned.report(), f"{path}/report")
    return read_published(pruned.rows.sparkSession, f"{path}/report")
