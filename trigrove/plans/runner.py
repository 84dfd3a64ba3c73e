"""The model build as a restartable job that writes its stage tables.

    run_model_build(spark, records, "s3a://bucket/kb", seed=42)

writes under the output folder:

    counts/        per-fold counts          (published table)
    class_stats/   statistics per class     (published table, long form)
    probs/         scored trigrams          (published table, with the text of
                                            each probability)
    model/         the ordered knowledge base as text: ``prefix w3<TAB>prob``
                   (published too; its committed version folder is the model)

Each stage table is published only when complete (see ``sources.published``),
so a run stopped between or inside stages can be started again with the same
arguments: committed stages are reused as they are, and a stage stopped
mid-write is redone into a fresh version folder, never appended to. The
uncommitted folder of the stopped attempt is left for the operator to remove;
no reader ever opens it. Nothing is ever written over: every version goes to a
new folder. The folder belongs to one job: its seed, error mode and input are
recorded first, and a run with other ones is refused.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.functions import DEFAULT_SEED, trigram_text
from trigrove.operators.classes import class_stats, filter_complete_classes, pivot_class_stats
from trigrove.operators.counting import corpus_total
from trigrove.operators.model import model_order, split_prefix
from trigrove.operators.scoring import score_by_class, scored_classes
from trigrove.plans.build import count_trigrams
from trigrove.sources.published import commit_version, latest_commit, publish, read_published


@dataclass(frozen=True)
class BuildReport:
    """What a finished build reports: ``N`` and where the model is."""

    n_total: int
    model_path: str
    reused: tuple[str, ...]


def _stage(spark: SparkSession, path: str, make) -> tuple[DataFrame, str, bool]:
    """Reuse the committed version at ``path`` or publish a new one."""
    commit = latest_commit(spark, path)
    if commit is not None:
        return spark.read.parquet(f"{path}/{commit['version']}"), commit["info"], True
    publish(make(), path)
    return read_published(spark, path), "", False


def _input_identity(records: DataFrame, files: str | None) -> str:
    """Tells the rows of ``records`` from others: what is taken from which files, and
    their sizes and times. Rows that come from no file are hashed."""
    spark = records.sparkSession
    plan = records._jdf.queryExecution().analyzed().canonicalized().toString()
    paths = [files] if files else records.inputFiles()
    if paths:
        # The content isn't among the columns, so it isn't read.
        rows = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    else:
        rows = records
    found = rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*rows.columns))).first()
    return f"{hashlib.sha256(plan.encode()).hexdigest()} {found[0]} {found[1]}"


def _claim(spark: SparkSession, path: str, job: dict[str, str]) -> None:
    """Record ``job`` at ``path``, or raise if another one is recorded there."""
    commit = latest_commit(spark, path)
    if commit is None:
        commit_version(spark, path, "job", json.dumps(job, sort_keys=True))
        return
    stored = json.loads(commit["info"])
    changed = sorted(k for k in job if stored.get(k) != job[k])
    if changed:
        raise ValueError(f"{path} belongs to a build with another {', '.join(changed)}; choose a new output folder")


def claim_output(
    spark: SparkSession, records: DataFrame, output: str, seed: int, on_bad_count: str, files: str | None = None
) -> None:
    """Reserve ``output`` for one build, before anything is written there. Raises
    ``ValueError`` if it belongs to another seed, error mode or input."""
    job = {"seed": str(seed), "error mode": on_bad_count, "input": _input_identity(records, files)}
    _claim(spark, f"{output.rstrip('/')}/job", job)


def run_model_build(
    spark: SparkSession,
    records: DataFrame,
    output: str,
    seed: int = DEFAULT_SEED,
    on_bad_count: str = "skip",
    files: str | None = None,
) -> BuildReport:
    """Build the model of ``records`` (``ngram, unit, occurrences``) into
    ``output``, reusing stages a stopped run of the same job completed.

    Raises ``ValueError`` if ``output`` holds stages of another seed, error mode or
    input. Other rows of the same files, and files that were written again, count as
    another input. ``files`` names the folder of records that were read from sequence
    files; their rows are read once more without it, to tell them from others."""
    out = output.rstrip("/")
    claim_output(spark, records, out, seed, on_bad_count, files)
    reused = []

    counts, _, again = _stage(
        spark, f"{out}/counts", lambda: count_trigrams(records, seed, on_bad_count)
    )
    if again:
        reused.append("counts")
    # N is a partial aggregate of the stored counts: cheap to take again.
    n_total = int(corpus_total(counts).first()["n_total"])
    n_text = str(n_total)
    stats_long, _, again = _stage(spark, f"{out}/class_stats", lambda: class_stats(counts))
    if again:
        reused.append("class_stats")

    def score() -> DataFrame:
        complete = filter_complete_classes(pivot_class_stats(stats_long))
        total = spark.createDataFrame([(n_total,)], "n_total bigint")
        return score_by_class(counts, scored_classes(complete, total))

    probs, _, again = _stage(spark, f"{out}/probs", score)
    if again:
        reused.append("probs")
    done = latest_commit(spark, f"{out}/model")
    if done is None:
        ordered = split_prefix(probs).orderBy(*model_order())
        lines = ordered.select(
            F.concat(trigram_text("prefix", "w3"), F.lit("\t"), F.col("prob_text")).alias("value")
        )
        model_path = publish(lines, f"{out}/model", fmt="text", info=n_text)
    else:
        model_path = f"{out}/model/{done['version']}"
        reused.append("model")
    return BuildReport(n_total, model_path, tuple(reused))


def read_model_text(spark: SparkSession, path: str) -> DataFrame:
    """A written model back as ``prefix, w3, prob`` (the order of the files)."""
    lines = spark.read.option("lineSep", "\n").text(path)
    gram = F.substring_index("value", "\t", 1)
    return lines.select(
        F.substring_index(gram, " ", 2).alias("prefix"),
        F.get(F.split(gram, " ", -1), 2).alias("w3"),
        F.substring_index("value", "\t", -1).cast("double").alias("prob"),
    )
