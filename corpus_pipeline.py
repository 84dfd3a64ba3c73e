"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written
as Parquet and read again as the next one's input. All but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.llm import exact_dedup, language, mixing, near_dedup, packing
from trigrove.llm.columns import free_name
from trigrove.llm.queries import tokenizer_path
from trigrove.session import materialize
from trigrove.sources.tables import load_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in a language; null texts and those without a letter go."""
    found = free_name(docs, "found_language")
    profiles = language.learn_profiles(docs)
    named = docs.withColumn(found, language.language_of(F.col("text"), profiles)["lang"])
    return named.filter(F.col(found) != language.UNDETERMINED).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned out until every source has the same share."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of a document in training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("source mix", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents`` in ``folder``."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
