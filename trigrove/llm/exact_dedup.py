"""Exact duplicates by merging sorted runs of digests in a tree.

Every partition of the input becomes a run: its documents' digests in sorted
order. Runs are then merged ``fan_in`` at a time, round after round, until one is
left; each round keeps, per digest, the count and the document that stays. A
group of copies is thus combined before it moves: it sends one row per run,
however many copies a run holds. The answer goes back down by run, so the
copies of one text never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.llm.columns import MAX_BROADCAST_IDS, free_name
from trigrove.operators.broadcast import bounded_broadcast
from trigrove.session import materialize

FAN_IN = 16
# Two texts are equal when all three agree: the second hash and the length
# verify the digest at every level of the tree.
FINGERPRINT = ("digest", "check", "bytes")


def _text_columns(text: str) -> list:
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return [
        F.unhex(F.sha2(value.cast("binary"), 256)).alias("digest"),
        F.xxhash64(value).alias("check"),
        F.octet_length(value).cast("long").alias("bytes"),
    ]


def group_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.

    Of equal texts the row with the smallest key stays (``keep="largest"``: the
    largest), and exactly one row stays even if keys repeat. Null text counts as
    empty. A null key stays only if its whole group has none. Other columns are
    not read. An empty table gives an empty result.
    """
    best = {"smallest": F.min_by, "largest": F.max_by}[keep]
    runs = materialize(
        docs.select(F.col(key).alias("id"), *_text_columns(text))
        .withColumn("run", F.spark_partition_id())
        .withColumn("row", F.monotonically_increasing_id())
        .sortWithinPartitions(*FINGERPRINT),
        "digest-runs",
    )
    row = F.struct("id", "row")
    # A null key loses against any other one.
    order = F.struct(F.col("id").isNull() if keep == "smallest" else F.col("id").isNotNull(), "id", "row")
    first = runs.groupBy(*FINGERPRINT, "run").agg(best(row, order).alias("stays"), F.count(F.lit(1)).alias("n"))
    merged, width = first, (runs.agg(F.max("run")).first()[0] or 0) + 1
    order = F.struct(
        F.col("stays.id").isNull() if keep == "smallest" else F.col("stays.id").isNotNull(),
        "stays.id",
        "stays.row",
    )
    while width > 1:
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy(*FINGERPRINT, "run")
            .agg(best("stays", order).alias("stays"), F.sum("n").alias("n"))
        )
        width = -(-width // fan_in)
    answer = first.select(*FINGERPRINT, "run").join(merged.drop("run"), list(FINGERPRINT))
    return runs.join(answer, [*FINGERPRINT, "run"]).select(
        F.col("id").alias(key),
        F.col("stays.id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("stays.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Only keys and digests are shuffled; the texts are read a second time.
    """
    groups = materialize(
        group_copies(docs, key, text, keep, fan_in).filter("group_size > 1"), "copies"
    )
    sha, stay, rows = (free_name(docs, name) for name in ("copied_sha", "copied_stay", "copied_rows"))
    copied = groups.groupBy(F.col("text_sha256").alias(sha), F.col("keep_id").alias(stay)).agg(
        F.count_if(F.col(key).eqNullSafe(F.col("keep_id"))).alias(rows)
    )
    digest = F.sha2(F.coalesce(docs[text].cast("string"), F.lit("")).cast("binary"), 256)
    joined = docs.join(bounded_broadcast(copied, MAX_BROADCAST_IDS), digest == F.col(sha), "left")
    stays = F.col(sha).isNull() | docs[key].eqNullSafe(F.col(stay))
    once = joined.filter(stays & (F.coalesce(rows, F.lit(1)) == 1)).select(*[docs[c] for c in docs.columns])
    if copied.filter(F.col(rows) > 1).isEmpty():
        return once
    # Rows that repeat their key as well as their text: one of each stays.
    again = joined.filter(stays & (F.col(rows) > 1)).dropDuplicates([sha])
    return once.unionByName(again.select(*[docs[c] for c in docs.columns]))
