"""Reading the corpus tables by name from a folder of Parquet files.

Each table is ``<root>/<name>.parquet``. Reads are lazy and select only what
the caller names, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigrove.operators.records import records_from_corpus_table


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def corpus_records(spark: SparkSession, root: str) -> DataFrame:
    """The loaded n-gram table as ``ngram, unit, occurrences``."""
    return records_from_corpus_table(
        load_table(spark, root, "ngram_records").select("ngram", "year", "match_count")
    )


def corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw corpus lines: ``shard_id, byte_offset, value``."""
    return load_table(spark, root, "ngram_lines").select("shard_id", "byte_offset", "value")


def documents(spark: SparkSession, root: str, spread: int | None = None) -> DataFrame:
    """The document table.

    ``spread`` deals the rows out to that many partitions before they are
    tokenised. It moves all text, so it only suits a small table in a single row
    group, which Spark would read in one task.
    """
    docs = load_table(spark, root, "documents")
    return docs.repartition(spread) if spread else docs
