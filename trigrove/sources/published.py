"""Tables that are replaced atomically and never deleted.

A published table is a folder of immutable versions plus a log of commits.
Writing a version never touches earlier ones; a version becomes visible only
when its commit record is written, after all its files are complete. Readers
take the newest committed version, so they never see a half-written table, a
rerun replaces rather than duplicates, and an interrupted write leaves only an
uncommitted folder that nothing reads.

    <path>/<version>/...            data of each version
    <path>/_commits/<seq>-<id>/     one JSON record per committed version
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("seq long, version string, info string").json(
            f"{path}/_commits/*/part-*"
        )
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_commit(spark: SparkSession, path: str) -> dict | None:
    """The newest commit record (``seq``, ``version``, ``info``), or None."""
    commits = _commits(spark, path)
    if commits is None:
        return None
    row = commits.orderBy(F.col("seq").desc()).limit(1).collect()
    return row[0].asDict() if row else None


def write_version(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new, not yet visible version folder; returns its name."""
    version = f"v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).save(f"{path}/{version}")
    return version


def commit_version(spark: SparkSession, path: str, version: str, info: str = "") -> None:
    """Make a written version the newest one of the table at ``path``."""
    previous = latest_commit(spark, path)
    seq = (previous["seq"] + 1) if previous else 0
    record = spark.createDataFrame([(seq, version, info)], "seq long, version string, info string")
    record.coalesce(1).write.json(f"{path}/_commits/{seq:012d}-{uuid.uuid4().hex[:8]}")


def publish(df: DataFrame, path: str, fmt: str = "parquet", info: str = "") -> str:
    """Write ``df`` as a new version of the table at ``path`` and commit it.

    Returns the version folder. ``info`` is stored with the commit.
    """
    version = write_version(df, path, fmt)
    commit_version(df.sparkSession, path, version, info)
    return f"{path}/{version}"


def read_published(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None
) -> DataFrame | None:
    """The newest committed version of the table, or None before the first."""
    commit = latest_commit(spark, path)
    if commit is None:
        return None
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(f"{path}/{commit['version']}")


# ---------------------------------------------------------------- batch logs
#
# A batch log is a table grown one micro-batch at a time. Each batch is written
# to its own folder and then committed under its batch id. A batch replayed
# after a failure is either skipped (already committed) or written again to a
# new folder whose commit then stands for that id, so each id counts once.


def committed_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """``batch_id, version`` of every committed batch (the newest commit of
    each id), or None before the first."""
    commits = _commits(spark, path)
    if commits is None:
        return None
    # Commits that name no batch, such as the first load of a table, don't count.
    named = commits.withColumn("batch_id", F.expr("try_cast(info as bigint)")).filter("batch_id is not null")
    latest = named.groupBy("batch_id").agg(
        F.max(F.struct("seq", "version")).alias("c")
    )
    return latest.select("batch_id", F.col("c.version").alias("version"))


def batch_committed(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether batch ``batch_id`` is already in the log."""
    batches = committed_batches(spark, path)
    return batches is not None and batches.filter(F.col("batch_id") == batch_id).limit(1).count() > 0


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of the log at ``path`` and commit it."""
    publish(df, path, info=str(int(batch_id)))


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of every committed batch, or None before the first."""
    batches = committed_batches(spark, path)
    folders = [f"{path}/{r['version']}" for r in batches.collect()] if batches is not None else []
    return spark.read.parquet(*folders) if folders else None


class BatchLog:
    """Output of a stream written one micro-batch at a time, exactly once.

    Each batch's rows go to a fresh version folder; a record naming the batch
    and its folder is written after them. A replayed batch with a record is
    skipped; one without is written again to a new folder. Readers union the
    folders that records name, so a half-written batch is never read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _records(self) -> list:
        try:
            log = self.spark.read.schema("batch_id long, version string").json(
                f"{self.path}/_batches/*/part-*"
            )
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return log.collect()

    def done(self, batch_id: int) -> bool:
        """Whether batch ``batch_id`` is already recorded."""
        return any(r["batch_id"] == batch_id for r in self._records())

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch's rows, then its record."""
        version = write_version(df, self.path)
        record = self.spark.createDataFrame([(int(batch_id), version)], "batch_id long, version string")
        record.coalesce(1).write.json(
            f"{self.path}/_batches/{int(batch_id):012d}-{uuid.uuid4().hex[:8]}"
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Every recorded batch's rows (one version per batch id), or only those
        of ``batch_id``."""
        latest = {}
        for r in self._records():
            if batch_id is None or r["batch_id"] == batch_id:
                latest[r["batch_id"]] = r["version"]
        if not latest:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{v}" for v in latest.values()]
        )
