"""Stored fold counts that files can be taken out of again.

Next to its fold counts, each n-gram keeps the number of rows behind them. So an n-gram
whose last row goes disappears, and one whose counts merely cancel out stays. The
files withdrawn so far are stored with the counts, under the same commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.functions import DEFAULT_SEED
from trigrove.operators.broadcast import bounded_broadcast
from trigrove.operators.counting import assign_folds
from trigrove.operators.deliveries import MAX_BROADCAST_SHARDS
from trigrove.plans.build import usable_records
from trigrove.sources.published import latest_commit, publish, read_published, write_version


def _counted(records: DataFrame, seed: int) -> DataFrame:
    folded = assign_folds(usable_records(records), seed)
    in_fold = [F.coalesce(F.sum(F.when(F.col("fold") == i, F.col("occurrences"))), F.lit(0)).cast("bigint").alias(f"c{i}") for i in (0, 1)]
    return folded.groupBy("ngram").agg(*in_fold, F.count(F.lit(1)).alias("n_rows"))


def store_counts(records: DataFrame, table: str, seed: int = DEFAULT_SEED) -> None:
    """Counts ``records`` (``ngram, unit, occurrences``) into ``table``, with no file
    withdrawn yet."""
    publish(_counted(records, seed), table)


def withdrawn_files(spark: SparkSession, table: str) -> DataFrame:
    """``shard_id`` of the files taken out of ``table`` so far."""
    commit = latest_commit(spark, table)
    if commit is None or not commit["info"]:
        return spark.createDataFrame([], "shard_id bigint")
    return spark.read.parquet(f"{table}/withdrawn/{commit['info']}")


def withdraw_files(
    spark: SparkSession, records: DataFrame, files: DataFrame, table: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Takes the rows of ``files`` (``shard_id``) out of the stored counts and returns
    those, as ``ngram, c0, c1``.

    ``records`` are the corpus records with their ``shard_id``; only those of the files
    are counted, with the ``seed`` that the stored counts have. Files that were
    withdrawn before are left out, so a repeated or restarted withdrawal changes nothing.
    """
    before = withdrawn_files(spark, table)
    new = files.select("shard_id").distinct().join(
        bounded_broadcast(before, MAX_BROADCAST_SHARDS), "shard_id", "left_anti"
    )
    stored = read_published(spark, table)
    if stored is None:
        raise ValueError(f"no stored counts at {table}")
    if not new.isEmpty():
        version = write_version(before.unionByName(new), f"{table}/withdrawn")
        listed = spark.read.parquet(f"{table}/withdrawn/{version}").join(before, "shard_id", "left_anti")
        gone = records.join(bounded_broadcast(listed, MAX_BROADCAST_SHARDS), "shard_id", "left_semi")
        names = ("c0", "c1", "n_rows")
        less = _counted(gone, seed).select("ngram", *[(-F.col(c)).alias(c) for c in names])
        left = stored.unionByName(less).groupBy("ngram").agg(*[F.sum(c).cast("bigint").alias(c) for c in names])
        publish(left.filter("n_rows > 0"), table, info=version)
        stored = read_published(spark, table)
    return stored.select("ngram", "c0", "c1")
