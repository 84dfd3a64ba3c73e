"""Loading arriving corpus files into typed tables, exactly once.

Both jobs are stateless maps over a stream of raw lines, written with Spark's
file sink: the sink's own commit log lists exactly the files of committed
batches, and readers of the output folder see only those, so a restart neither
loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trigrove.operators.records import convert_lines_to_records, quarantine_lines
from trigrove.streaming.sinks import append_to_parquet


def start_records_ingest(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving line, typed, to the corpus table at ``table``."""
    return append_to_parquet(convert_lines_to_records(lines), table, checkpoint, available_now)


def start_line_quarantine(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving kept line with an unusable count, unchanged, to
    the quarantine table at ``table``."""
    return append_to_parquet(quarantine_lines(lines), table, checkpoint, available_now)
