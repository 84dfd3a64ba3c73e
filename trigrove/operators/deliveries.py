"""Delivered corpus files: auditing them and merging them into one corpus.

A corpus arrives as files (shards) of releases (versions). Files can be sent
twice, arrive late, or be re-counted by a later release. The shard and release
tables are small (one row per file, one per release); the records are large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigrove.operators.broadcast import bounded_broadcast

# Shard rows that may be broadcast (one row per delivered file).
MAX_BROADCAST_SHARDS = 2_000_000


def audit_shard_deliveries(
    shards: DataFrame, records: DataFrame, lines: DataFrame
) -> DataFrame:
    """Per delivered file: rows actually present (from the table of its
    layout), the declared count, whether they differ, and whether the same
    ``uri`` was delivered earlier (by ``delivered_at``, then ``shard_id``).

    Rows are counted per shard with a partial aggregate, so only one row per
    shard and task is shuffled.
    """
    present = (
        records.groupBy("shard_id").agg(F.count(F.lit(1)).alias("n")).withColumn(
            "layout", F.lit("records")
        )
    ).unionByName(
        lines.groupBy("shard_id").agg(F.count(F.lit(1)).alias("n")).withColumn(
            "layout", F.lit("lines")
        )
    )
    first_of_uri = Window.partitionBy("uri").orderBy(
        F.col("delivered_at").asc_nulls_last(), F.col("shard_id").asc()
    )
    audited = shards.join(present, ["shard_id", "layout"], "left").withColumn(
        "actual_rows", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    return audited.select(
        "shard_id",
        "layout",
        "actual_rows",
        F.col("declared_rows").cast("bigint"),
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") != F.col("actual_rows"))
        .alias("mismatch"),
        (F.row_number().over(first_of_uri) > 1).alias("resent"),
    )


def rank_by_release(
    records: DataFrame, shards: DataFrame, versions: DataFrame
) -> DataFrame:
    """``records`` with ``released_at`` of its release and ``delivered_at`` of
    its file; both null when the file or release is not listed."""
    shard_info = bounded_broadcast(
        shards.select("shard_id", "version_id", "delivered_at"), MAX_BROADCAST_SHARDS
    )
    release_info = bounded_broadcast(
        versions.select("version_id", "released_at"), MAX_BROADCAST_SHARDS
    )
    return (
        records.join(shard_info, "shard_id", "left")
        .join(release_info, "version_id", "left")
        .drop("version_id")
    )


CURRENT_COLUMNS = ("ngram", "year", "match_count", "page_count", "volume_count", "shard_id")
RANK_COLUMNS = ("released_at", "delivered_at", "shard_id", "line_no")


def current_records(ranked: DataFrame) -> DataFrame:
    """One record per ``(ngram, year)``: the newest release wins, then the
    latest delivery, the largest ``shard_id`` and the largest ``line_no``.

    A missing release or file ranks last (nulls are smallest in the struct
    order). ``max`` of a struct is a partial aggregate, so repeated keys are
    reduced before the shuffle; the result keeps the rank columns so that a
    later merge can compare against it.
    """
    payload = [c for c in CURRENT_COLUMNS if c not in ("ngram", "year", "shard_id")]
    best = F.max(F.struct(*[F.col(c) for c in RANK_COLUMNS], *[F.col(c) for c in payload]))
    return ranked.groupBy("ngram", "year").agg(best.alias("w")).select(
        "ngram", "year", *[F.col(f"w.{c}").alias(c) for c in (*RANK_COLUMNS, *payload)]
    )


def merge_corpus_delivery(
    records: DataFrame, shards: DataFrame, versions: DataFrame
) -> DataFrame:
    """The current corpus of all deliveries: ``ngram, year, match_count,
    page_count, volume_count, shard_id``."""
    return current_records(rank_by_release(records, shards, versions)).select(*CURRENT_COLUMNS)


def upsert_current(current: DataFrame | None, ranked_delivery: DataFrame) -> DataFrame:
    """Merge a ranked delivery into a stored current corpus (with its rank
    columns). Merging the same delivery again gives the same table."""
    if current is None:
        return current_records(ranked_delivery)
    cols = ["ngram", "year", *RANK_COLUMNS, "match_count", "page_count", "volume_count"]
    return current_records(current.select(*cols).unionByName(ranked_delivery.select(*cols)))
