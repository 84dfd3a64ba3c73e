"""Session settings and the shared folder for intermediate tables.

Intermediate tables (materialised counts, sorted frames) go to the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can read, so a
lost executor never forces a recomputation from the raw corpus.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises when none is set: a machine-local default would not be visible to
    the executors of a cluster.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/trigrove/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage: later stages that read the result several times
    neither recompute it nor depend on the executors that produced it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def build_session(
    master: str | None = None,
    app_name: str = "trigrove",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs rely on: adaptive execution (with
    skew-join splitting), UTC time and Arrow transfer for pandas helpers."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def materialize_counted(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``materialize`` that also returns the number of rows written, counted
    while writing (no second pass)."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    rows = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    df.observe(rows, F.count(F.lit(1)).alias("n")).write.parquet(path)
    return spark.read.parquet(path), int(rows.get["n"])
