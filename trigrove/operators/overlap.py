"""Files that repeat each other's n-grams, whatever their names say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigrove.session import materialize

# Up to so many files, an n-gram's files are paired with each other directly.
LONG_LIST = 100


def _ordered_pairs(lists: DataFrame) -> DataFrame:
    """Every two files of each list: ``shard_a``, ``shard_b`` and the list's ``n``."""
    firsts = lists.select("files", "n", F.posexplode("files").alias("_at", "shard_a"))
    later = F.slice("files", F.col("_at") + 2, F.size("files"))
    return firsts.select("shard_a", F.explode(later).alias("shard_b"), "n")


def _with_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    for side in "ab":
        own = [F.col(c).alias(f"{c}_{side}") for c in ("n", "common")]
        pairs = pairs.join(sizes.select(F.col("shard_id").alias(f"shard_{side}"), *own), f"shard_{side}")
    return pairs


def _common_in_pairs(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """How many n-grams of ``lists`` both files of each pair have."""
    members = materialize(lists.select("list", "n", F.explode("files").alias("shard_id")), "common-ngrams")
    of_a = pairs.join(members.withColumnRenamed("shard_id", "shard_a"), "shard_a")
    of_b = members.select("list", F.col("shard_id").alias("shard_b"))
    return of_a.join(of_b, ["list", "shard_b"]).groupBy("shard_a", "shard_b").agg(F.sum("n").alias("_common"))


def overlapping_files(records: DataFrame, min_overlap: float = 0.5, long_list: int = LONG_LIST) -> DataFrame:
    """Pairs of files that share at least ``min_overlap`` of the smaller one's content:
    ``shard_a, shard_b, n_a, n_b, n_shared, overlap``, with ``shard_a < shard_b``.

    A file's content is its set of ``(ngram, year)``; a null year is one value. Counts
    and repeated rows don't matter.

    N-grams in the same files are counted together, so a pair costs one row per list of
    files, not one per n-gram. Lists of more than ``long_list`` files would give too
    many pairs. They are looked at last, and only for pairs that can still reach
    ``min_overlap`` with them: those that share rarer n-grams, and those with a file
    that consists mostly of such common n-grams.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")

    def enough(shared: Column) -> Column:
        return shared / F.least("n_a", "n_b") >= min_overlap

    files = records.groupBy("ngram", "year").agg(F.sort_array(F.collect_set("shard_id")).alias("files"))
    lists = files.groupBy("files").agg(F.count(F.lit(1)).alias("n")).withColumn("list", F.monotonically_increasing_id())
    lists = materialize(lists, "file-lists")
    is_long = F.size("files") > long_list
    sizes = lists.select("n", is_long.alias("long"), F.explode("files").alias("shard_id")).groupBy("shard_id")
    sizes = materialize(
        sizes.agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("long"), F.col("n"))), F.lit(0)).alias("common")), "file-sizes"
    )
    rare = _ordered_pairs(lists.filter(~is_long)).groupBy("shard_a", "shard_b").agg(F.sum("n").alias("n_shared"))
    pairs = _with_sizes(rare, sizes)
    long = lists.filter(is_long)
    if not long.isEmpty():
        possible = pairs.filter(enough(F.col("n_shared") + F.least("common_a", "common_b")))
        mostly_common = sizes.filter(F.col("common") / F.col("n") >= min_overlap).select(F.col("shard_id").alias("_x"))
        members = long.select("files", F.explode("files").alias("_x")).join(mostly_common, "_x")
        met = members.select("_x", F.explode("files").alias("_y")).filter("_x != _y").distinct()
        met = met.select(F.least("_x", "_y").alias("shard_a"), F.greatest("_x", "_y").alias("shard_b")).distinct()
        known = possible.select("shard_a", "shard_b", "n_shared").unionByName(met.withColumn("n_shared", F.lit(0).cast("bigint")))
        known = materialize(known.groupBy("shard_a", "shard_b").agg(F.sum("n_shared").alias("n_shared")), "possible-pairs")
        counted = known.join(_common_in_pairs(known.select("shard_a", "shard_b"), long), ["shard_a", "shard_b"], "left")
        total = F.col("n_shared") + F.coalesce("_common", F.lit(0))
        pairs = _with_sizes(counted.select("shard_a", "shard_b", total.alias("n_shared")), sizes)
    return pairs.filter(enough(F.col("n_shared"))).select(
        "shard_a", "shard_b", "n_a", "n_b", "n_shared", (F.col("n_shared") / F.least("n_a", "n_b")).alias("overlap")
    )
