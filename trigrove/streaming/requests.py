"""Next-word requests as a stream: de-duplication, answers and the running
hit rate of the answers.

A client may deliver a request twice, and the copies are identical, received time
included. Each micro-batch is compared with a log of the requests seen before. Only
log files that reach the batch's oldest received time are read, which are the newest
few while requests arrive in order. A request that arrives weeks late is compared
with more of the log instead of being dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trigrove.operators.broadcast import MAX_BROADCAST_CONTEXTS, bounded_broadcast
from trigrove.operators.serving import hit_counts, with_lookup_prefix
from trigrove.sources.published import BatchLog

REQUESTS_SCHEMA = (
    "request_id bigint, device_id bigint, event_time timestamp, received_time timestamp, "
    "context string, next_word string, lang string"
)

# What the jobs on answers keep of a request.
ASKED_SCHEMA = "request_id bigint, received_time timestamp, context string"
TYPED_SCHEMA = f"{ASKED_SCHEMA}, next_word string, lang string"


def take_new_requests(log: BatchLog, batch: DataFrame, batch_id: int) -> DataFrame:
    """The requests of a micro-batch that no earlier batch had, each once.

    They are stored in ``log`` first, so a replayed batch gives the same rows.
    """
    if not log.done(batch_id):
        oldest = batch.agg(F.unix_micros(F.min("received_time"))).first()[0]
        known = F.col("received_time").isNull()
        if oldest is not None:
            known = known | (F.col("received_time") >= F.timestamp_micros(F.lit(oldest)))
        seen = log.read().filter(known).select("request_id")
        log.append(batch.dropDuplicates(["request_id"]).join(seen, "request_id", "left_anti"), batch_id)
    return log.read(batch_id)


def _start(
    requests: DataFrame, process: Callable[[DataFrame, int], object], checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = requests.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_request_dedup(
    requests: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each distinct request, columns unchanged, to the batch log ``table``
    (read it with ``read_requests``)."""
    log = BatchLog(requests.sparkSession, table, REQUESTS_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        take_new_requests(log, batch, batch_id)

    return _start(requests, process, checkpoint, available_now)


def read_requests(spark: SparkSession, table: str) -> DataFrame:
    """Every request committed so far by ``start_request_dedup``."""
    return BatchLog(spark, table, REQUESTS_SCHEMA).read()


ANSWERS_SCHEMA = "request_id bigint, suggestions array<string>"


def with_batch_suggestions(keyed: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Add ``suggestions`` to one micro-batch of keyed requests (an empty
    array for an unknown context or one of under two words).

    The suggestion table is first cut to the contexts this batch asks for (a
    semi-join against the batch's few distinct contexts, broadcast when small
    enough), so the static table is scanned but never shuffled per batch.
    """
    asked = bounded_broadcast(keyed.select("prefix").distinct(), MAX_BROADCAST_CONTEXTS)
    needed = suggestions.join(asked, "prefix", "left_semi")
    return keyed.join(needed, "prefix", "left").withColumn(
        "suggestions",
        F.coalesce(F.col("suggestions"), F.array().cast("array<string>")),
    )


def answer_batch(keyed: DataFrame, suggestions: DataFrame) -> DataFrame:
    """``request_id, suggestions`` for one micro-batch of keyed requests."""
    return with_batch_suggestions(keyed, suggestions).select("request_id", "suggestions")


def start_prediction_answers(
    requests: DataFrame,
    suggestions: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer each distinct request once, appending to the batch log ``table``
    (read it with ``read_answers``).

    ``suggestions`` (``prefix, suggestions``) is a static table built in
    batch. An unknown context or one of under two words gets an empty array.
    """
    asked = requests.select("request_id", "received_time", "context")
    seen = BatchLog(requests.sparkSession, f"{table}/_requests", ASKED_SCHEMA)
    log = BatchLog(requests.sparkSession, table, ANSWERS_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        if not log.done(batch_id):
            new = with_lookup_prefix(take_new_requests(seen, batch, batch_id))
            log.append(answer_batch(new, suggestions), batch_id)

    return _start(asked, process, checkpoint, available_now)


def read_answers(spark: SparkSession, table: str) -> DataFrame:
    """Every answer committed so far by ``start_prediction_answers``."""
    return BatchLog(spark, table, ANSWERS_SCHEMA).read()


HIT_COUNTS_SCHEMA = (
    "batch_id bigint, lang string, received_through timestamp, "
    "n_eval bigint, hits_at_1 bigint, hits_at_3 bigint"
)


def batch_hit_counts(keyed: DataFrame, suggestions: DataFrame, batch_id: int) -> DataFrame:
    """Per ``lang``, the evaluated requests of one micro-batch (a typed next
    word and at least two context words), their hits, and the latest received
    time among them."""
    evaluated = keyed.filter(F.col("n_words") >= 2)
    return (
        with_batch_suggestions(evaluated, suggestions)
        .groupBy("lang")
        .agg(F.max("received_time").alias("received_through"), *hit_counts())
        .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")
    )


def start_hit_rate(
    requests: DataFrame,
    suggestions: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Count, per micro-batch and language, the distinct requests with a typed
    next word and how often the suggestions held it, into the batch log
    ``table`` (read the running rate with ``read_hit_rate``).

    Requests without a next word cannot be evaluated; copies of a request are
    identical, so they are dropped before the log of requests sees them.
    """
    typed = requests.filter(F.col("next_word").isNotNull()).select(
        "request_id", "received_time", "context", "next_word", "lang"
    )
    seen = BatchLog(requests.sparkSession, f"{table}/_requests", TYPED_SCHEMA)
    log = BatchLog(requests.sparkSession, table, HIT_COUNTS_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        if not log.done(batch_id):
            new = with_lookup_prefix(take_new_requests(seen, batch, batch_id))
            log.append(batch_hit_counts(new, suggestions, batch_id), batch_id)

    return _start(typed, process, checkpoint, available_now)


def running_hit_rate(counts: DataFrame) -> DataFrame:
    """``lang, batch_id, received_through, n_eval, hits_at_1, hits_at_3,
    hit_rate_at_1, hit_rate_at_3``: totals per language up to and including
    each micro-batch that evaluated some of its requests.

    ``counts`` holds one row per batch and language, so the window orders a
    language's batches, never its requests.
    """
    upto = (
        Window.partitionBy("lang")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = counts.select(
        "lang",
        "batch_id",
        F.max("received_through").over(upto).alias("received_through"),
        *(F.sum(c).over(upto).cast("bigint").alias(c) for c in ("n_eval", "hits_at_1", "hits_at_3")),
    )
    return totals.withColumn(
        "hit_rate_at_1", (F.col("hits_at_1") / F.col("n_eval")).cast("double")
    ).withColumn("hit_rate_at_3", (F.col("hits_at_3") / F.col("n_eval")).cast("double"))


def read_hit_rate(spark: SparkSession, table: str) -> DataFrame:
    """The running hit rate of every batch committed so far by
    ``start_hit_rate``."""
    return running_hit_rate(BatchLog(spark, table, HIT_COUNTS_SCHEMA).read())
