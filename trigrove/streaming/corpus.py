"""Keeping counts, statistics and the model current as corpus files arrive.

Raw corpus lines are read as a stream of files. Every micro-batch:

1. sets aside the kept lines whose count is unusable (quarantine log);
2. counts the batch's trigrams per fold and appends them to the count log;
3. takes the touched trigrams' earlier counts from the log, and appends to the
   statistics log what moving them to their new classes changes: one
   withdrawal for the old ``(c0, c1)`` and one addition for the new;
4. optionally republishes the whole model, atomically.

Folds depend only on a line's own text, so batch boundaries and arrival order
do not change any result: the counts are the sum of the count log, and the
statistics the sum of the statistics log, whatever the batches were.

Each batch writes its three outputs to fresh folders and then one commit
record naming them. A batch replayed after a restart is skipped when its record
exists, and otherwise written again to fresh folders, so no line is lost or
counted twice. Spark's checkpoint of the stream itself records which files each
batch read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trigrove.functions import DEFAULT_SEED
from trigrove.operators.classes import STAT_NAMES
from trigrove.operators.counting import corpus_total
from trigrove.operators.records import parse_records, quarantine_lines
from trigrove.plans.build import build_from_counts, count_trigrams
from trigrove.session import materialize
from trigrove.sources.published import latest_commit, publish, read_published, write_version

LINES_SCHEMA = "shard_id bigint, byte_offset bigint, value string"
COUNTS_SCHEMA = "ngram string, c0 bigint, c1 bigint"
STATS_DELTA_SCHEMA = "fold int, r bigint, nr bigint, tr bigint"
QUARANTINE_SCHEMA = LINES_SCHEMA
BATCH_RECORD_SCHEMA = (
    "batch_id long, quarantine string, counts string, class_moves string, base boolean"
)


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw corpus lines (Parquet files arriving in ``folder``) as a stream."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _class_moves(old: DataFrame, new: DataFrame) -> DataFrame:
    """``fold, r, nr, tr`` changes when trigrams move from ``old`` counts to
    ``new`` counts (both ``ngram, c0, c1``; a trigram absent from ``old`` is
    new)."""

    def contributions(counts: DataFrame, sign: int) -> DataFrame:
        return counts.select(
            F.inline(
                F.array(
                    F.struct(
                        F.lit(0).alias("fold"),
                        F.col("c0").alias("r"),
                        F.lit(sign).cast("bigint").alias("nr"),
                        (F.lit(sign) * F.col("c1")).cast("bigint").alias("tr"),
                    ),
                    F.struct(
                        F.lit(1).alias("fold"),
                        F.col("c1").alias("r"),
                        F.lit(sign).cast("bigint").alias("nr"),
                        (F.lit(sign) * F.col("c0")).cast("bigint").alias("tr"),
                    ),
                )
            )
        )

    moves = contributions(old, -1).unionByName(contributions(new, 1))
    return (
        moves.groupBy("fold", "r")
        .agg(F.sum("nr").alias("nr"), F.sum("tr").alias("tr"))
        .filter((F.col("nr") != 0) | (F.col("tr") != 0))
        .select(F.col("fold").cast("int"), "r", "nr", "tr")
    )


@dataclass
class CorpusStream:
    """The incremental build. ``output`` holds its logs and published model:

    ``quarantine/``, ``counts/`` and ``class_moves/`` hold one version folder
    per micro-batch; ``_batches/`` holds one commit record per micro-batch
    naming its three folders, written last; ``model/`` is a published table,
    replaced after every batch when ``refresh_model``. A folder no record names
    (a batch stopped half way) is never read.

    Every ``compact_every`` batches the counts and class changes recorded so
    far are summed into one base version (a base record), so later batches
    and readers read the base plus the batches after it, not the whole history.

    Without ``track_classes`` step 3 is left out: a batch then costs the same however
    long the history is, and ``class_stats`` can't be asked for.
    """

    spark: SparkSession
    output: str
    seed: int = DEFAULT_SEED
    refresh_model: bool = False
    compact_every: int = 20
    track_classes: bool = True

    @property
    def _out(self) -> str:
        return self.output.rstrip("/")

    def _records(self) -> list:
        """One commit record per finished micro-batch (metadata only)."""
        try:
            log = self.spark.read.schema(BATCH_RECORD_SCHEMA).json(
                f"{self._out}/_batches/*/part-*"
            )
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return log.collect()

    @staticmethod
    def _live(records: list, log: str) -> list:
        """The records to read for ``log``: the newest base (if any) and the
        batches after it; quarantine has no base and keeps every batch."""
        if log == "quarantine":
            return [r for r in records if not r["base"]]
        bases = [r for r in records if r["base"]]
        if not bases:
            return records
        base = max(bases, key=lambda r: r["batch_id"])
        return [base] + [r for r in records if not r["base"] and r["batch_id"] > base["batch_id"]]

    def _read(self, log: str, schema: str, records: list) -> DataFrame:
        versions = [f"{self._out}/{log}/{r[log]}" for r in self._live(records, log)]
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*versions)

    def _write_record(self, batch_id: int, quarantine, counts, moves, base: bool) -> None:
        record = self.spark.createDataFrame(
            [(int(batch_id), quarantine, counts, moves, base)], BATCH_RECORD_SCHEMA
        )
        kind = "base" if base else "batch"
        record.coalesce(1).write.json(
            f"{self._out}/_batches/{int(batch_id):012d}-{kind}-{uuid.uuid4().hex[:8]}"
        )

    def compact(self) -> None:
        """Sum every recorded batch into one base version of the counts and of
        the class changes. Batch folders stay; readers stop opening them."""
        records = self._records()
        batches = [r for r in records if not r["base"]]
        if not batches:
            return
        last = max(r["batch_id"] for r in batches)
        counts = write_version(self.counts(records), f"{self._out}/counts")
        moves_version = None
        if self._classes_known(records):
            moves = self._read("class_moves", STATS_DELTA_SCHEMA, records).groupBy("fold", "r").agg(
                F.sum("nr").alias("nr"), F.sum("tr").alias("tr")
            ).filter((F.col("nr") != 0) | (F.col("tr") != 0))
            moves_version = write_version(moves, f"{self._out}/class_moves")
        self._write_record(last, None, counts, moves_version, base=True)

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of raw lines into the logs."""
        records = self._records()
        if any(r["batch_id"] == batch_id and not r["base"] for r in records):
            self._refresh(batch_id)
            return
        earlier = [r for r in records if r["batch_id"] < batch_id]
        batch = lines.select("shard_id", "byte_offset", "value")
        quarantine = write_version(quarantine_lines(batch), f"{self._out}/quarantine")
        counts = write_version(
            count_trigrams(parse_records(batch), self.seed), f"{self._out}/counts"
        )
        moves = self._write_moves(counts, earlier) if self.track_classes else None
        # The record is written last: it alone marks the batch as done.
        self._write_record(batch_id, quarantine, counts, moves, base=False)
        done = sum(1 for r in records if not r["base"]) + 1
        if self.compact_every and done % self.compact_every == 0:
            self.compact()
        self._refresh(batch_id)

    def _classes_known(self, records: list) -> bool:
        """Whether every batch that counts has its class changes."""
        return all(r["class_moves"] for r in self._live(records, "class_moves"))

    def _write_moves(self, counts: str, earlier: list) -> str:
        """Store what the version ``counts`` changes in the class statistics."""
        delta = self.spark.read.schema(COUNTS_SCHEMA).parquet(f"{self._out}/counts/{counts}")
        # Earlier counts of the touched trigrams only: a semi-join of the
        # count log against the batch's keys, then one aggregate.
        old = (
            self._read("counts", COUNTS_SCHEMA, earlier)
            .join(delta.select("ngram"), "ngram", "left_semi")
            .groupBy("ngram")
            .agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1"))
        )
        new = (
            old.unionByName(delta)
            .groupBy("ngram")
            .agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1"))
        )
        return write_version(_class_moves(old, new), f"{self._out}/class_moves")

    def _refresh(self, batch_id: int) -> None:
        """Publish the model as of ``batch_id``, unless that or a later one is out. A
        run stopped before this step makes up for it when the batch is replayed."""
        if not self.refresh_model:
            return
        newest = latest_commit(self.spark, f"{self._out}/model")
        if newest is None or int(newest["info"] or -1) < batch_id:
            publish(self.model_of_counts(), f"{self._out}/model", info=str(int(batch_id)))

    def start(
        self, lines: DataFrame, checkpoint: str, available_now: bool = True
    ) -> StreamingQuery:
        """Run the incremental build over a stream of raw lines."""
        writer = lines.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    # ------------------------------------------------------------ readers

    def counts(self, records: list | None = None) -> DataFrame:
        """``ngram, c0, c1`` of every line consumed so far."""
        log = self._read("counts", COUNTS_SCHEMA, self._records() if records is None else records)
        return log.groupBy("ngram").agg(
            F.sum("c0").cast("bigint").alias("c0"), F.sum("c1").cast("bigint").alias("c1")
        )

    def total(self) -> DataFrame:
        """One row, ``n_total``, over every line consumed so far."""
        return corpus_total(self._read("counts", COUNTS_SCHEMA, self._records()))

    def class_stats(self) -> DataFrame:
        """``r, nr0, nr1, tr01, tr10`` as of every line consumed so far; no
        row for a class no trigram holds any more."""
        records = self._records()
        if not self._classes_known(records):
            raise ValueError(f"{self.output} has batches that ran without track_classes")
        moves = self._read("class_moves", STATS_DELTA_SCHEMA, records)
        summed = (
            moves.groupBy("fold", "r")
            .agg(F.sum("nr").alias("nr"), F.sum("tr").alias("tr"))
            .filter(F.col("nr") != 0)
        )
        wide = summed.groupBy("r").agg(
            F.max(F.when(F.col("fold") == 0, F.col("nr"))).alias("nr0"),
            F.max(F.when(F.col("fold") == 1, F.col("nr"))).alias("nr1"),
            F.max(F.when(F.col("fold") == 0, F.col("tr"))).alias("tr01"),
            F.max(F.when(F.col("fold") == 1, F.col("tr"))).alias("tr10"),
        )
        return wide.select("r", *[F.col(s).cast("bigint").alias(s) for s in STAT_NAMES])

    def quarantine(self) -> DataFrame:
        """Kept lines with an unusable count, as they arrived."""
        return self._read("quarantine", QUARANTINE_SCHEMA, self._records())

    def model_of_counts(self) -> DataFrame:
        """The model of every line consumed so far. The count log is summed once."""
        return build_from_counts(materialize(self.counts(), "stream-counts"), keep=False).model

    def published_model(self) -> DataFrame | None:
        """The newest complete model, or None before the first batch."""
        return read_published(self.spark, f"{self._out}/model")
