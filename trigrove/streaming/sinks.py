"""The exactly-once file sink shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def append_to_parquet(
    df: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append a stream to the Parquet folder ``table``.

    The file sink logs the files of each committed batch under ``table``;
    readers of the folder see exactly those, so a restart from ``checkpoint``
    neither loses nor repeats a row. ``available_now`` processes what has
    arrived, in as many batches as the source allows, and stops.
    """
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sink(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The committed rows of a file-sink table."""
    return spark.read.schema(schema).parquet(table)
