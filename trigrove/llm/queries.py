"""The operators applied to a folder of tables, with production settings.

Each function takes ``(spark, folder)``, reads whole tables and returns its full
result. Models learn from the rows outside one fold of five, so the rows inside
it show how well they do on unseen texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.llm import (
    archive,
    exact_dedup,
    language,
    licenses,
    mixing,
    near_dedup,
    packing,
    quality,
    ranked_search,
    repeats,
    toxicity,
    vector_search,
)
from trigrove.llm.license_templates import PHRASES
from trigrove.sources.tables import load_table

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text."""
    docs, labels = load_table(spark, folder, "documents"), load_table(spark, folder, "labels")
    held_out = quality.held_out(F.col("doc_id"))
    model = quality.learn_quality(docs.filter(~held_out), labels.filter(~held_out & (F.col("quality") == 1)))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    docs = load_table(spark, folder, "documents")
    held_out = quality.held_out(F.col("doc_id"))
    profiles = language.learn_profiles(docs.filter(~held_out))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), profiles).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts; the largest doc_id stays."""
    return exact_dedup.group_copies(load_table(spark, folder, "documents"), keep="largest")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = load_table(spark, folder, "embeddings")
    found = vector_search.top_vectors(vectors, F.col("vec_id") % 100 == 0, k=10)
    return found.select("query_id", "rank", "vec_id", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated or thinned out so that every source has the same
    share, in random order."""
    return mixing.mix_sources(load_table(spark, folder, "documents"), copy_column="copy")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of a document in training sequences."""
    return packing.pack_documents(load_table(spark, folder, "documents"), tokenizer_path())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages written to web archives and read back through their index."""
    pages = load_table(spark, folder, "pages")
    archives = archive.archive_folder(pages)
    index = archive.write_archives(pages, archives)
    return archive.read_records(index, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs, labels = load_table(spark, folder, "documents"), load_table(spark, folder, "labels")
    held_out = quality.held_out(F.col("doc_id"))
    model = toxicity.learn_toxicity(docs, labels.filter(~held_out).select("doc_id", "toxic"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return near_dedup.near_duplicates(load_table(spark, folder, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: their number, the longest one (or nulls),
    and digests of all runs and of the text without repetitions."""
    found = repeats.collapse_runs(docs)
    # The longest run; among equals the first, then the one with the shortest period.
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    longest = found.withColumn("longest", F.array_max(ranked)["run"])
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes. The score is the share of its
    words that do so."""
    found = licenses.find_licenses(load_table(spark, folder, "documents"))
    names = [t.name for t in PHRASES]
    phrases = found.withColumn("phrases", F.filter("places", lambda p: p["template"].isin(names)))
    starts = F.transform("phrases", lambda p: p["start"])
    labels = [F.array_join(F.array_sort(F.array_distinct(F.col(c)["license"])), ",") for c in ("phrases", "places")]
    return phrases.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels[0].alias("base_labels"),
        labels[1].alias("labels"),
        F.when(F.col("n_words") > 0, F.col("n_license_words") / F.col("n_words")).otherwise(0.0).alias("score"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.search(load_table(spark, folder, "benchmark"), load_table(spark, folder, "documents"), k=50)
