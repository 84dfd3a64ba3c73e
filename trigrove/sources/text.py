"""Tab-delimited text in the layouts of the original MapReduce jobs.

Text is never quoted, escaped or trimmed, so the CSV reader and writer (which
quote and trim) are not used: lines are built with ``concat_ws`` and written
with the text writer, and read back with the text reader and a pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trigrove.functions import java_double_text, java_whole_double_text, trigram_text

# A finite double as Java prints it, and the names of the class statistics.
_FINITE = r"-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?"
_STAT = "nr0|nr1|tr01|tr10"
# A stored class statistic: r, a tab, the statistic's name, a tab, the value as
# a Java double, and a trailing tab.
STAGE_STATS_PATTERN = rf"^(-?[0-9]+)\t({_STAT})\t({_FINITE})\t$"


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column frame of lines as text files, with no header.

    Refuses to write over an existing path.
    """
    lines.write.mode("errorifexists").text(path)


def model_lines(model: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``value``: ``prefix w3<TAB>prob``, prob printed as Java prints a double
    (after the columns named in ``keep``).

    A model that carries ``prob_text`` (as ``ModelBuild.model_with_text`` does,
    formatted once per class) is printed with it; otherwise each batch's
    distinct probabilities are formatted.
    """
    text = F.col("prob_text") if "prob_text" in model.columns else java_double_text("prob")
    return model.select(
        *keep, F.concat(trigram_text("prefix", "w3"), F.lit("\t"), text).alias("value")
    )


def count_lines(counts: DataFrame) -> DataFrame:
    """``value``: ``ngram<TAB>c0<TAB>c1``."""
    return counts.select(
        F.concat_ws("\t", "ngram", F.col("c0").cast("string"), F.col("c1").cast("string")).alias(
            "value"
        )
    )


def class_stat_lines(stats_long: DataFrame) -> DataFrame:
    """``value``: ``r<TAB>stat<TAB>value<TAB>``, the value as a Java double."""
    return stats_long.select(
        F.concat(
            F.col("r").cast("string"),
            F.lit("\t"),
            F.col("stat"),
            F.lit("\t"),
            java_whole_double_text("value"),
            F.lit("\t"),
        ).alias("value")
    )


def joined_lines(joined: DataFrame) -> DataFrame:
    """``value``: four lines per trigram, ``ngram<TAB>value<TAB>stat``."""
    stats = ("nr0", "nr1", "tr01", "tr10")
    unpivoted = joined.select(
        "ngram",
        F.inline(
            F.array(*[F.struct(F.col(s).alias("v"), F.lit(s).alias("stat")) for s in stats])
        ),
    )
    return unpivoted.select(
        F.concat_ws("\t", "ngram", java_whole_double_text("v"), "stat").alias("value")
    )


def prob_lines(probs: DataFrame) -> DataFrame:
    """``value``: ``ngram<TAB>prob`` with Java double text."""
    return probs.select(F.concat(F.col("ngram"), F.lit("\t"), java_double_text("prob")).alias("value"))


def read_stage_stats(spark: SparkSession, path: str) -> DataFrame:
    """Stored class statistics back as ``r, stat, value``.

    Each line must be ``r<TAB>stat<TAB>value<TAB>`` with a whole-number value;
    any other line fails the read.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    ok = F.col("value").rlike(STAGE_STATS_PATTERN)
    number = F.regexp_extract("value", STAGE_STATS_PATTERN, 3).try_cast("double")
    whole = ok & (number == F.floor(number))
    checked = F.when(
        whole, F.col("value")
    ).otherwise(F.raise_error(F.concat(F.lit("malformed class statistic line: "), F.col("value"))))
    parsed = lines.select(checked.alias("value"))
    return parsed.select(
        F.regexp_extract("value", STAGE_STATS_PATTERN, 1).cast("bigint").alias("r"),
        F.regexp_extract("value", STAGE_STATS_PATTERN, 2).alias("stat"),
        F.regexp_extract("value", STAGE_STATS_PATTERN, 3).cast("double").cast("bigint").alias(
            "value"
        ),
    )


def read_corpus(spark: SparkSession, path: str, layout: str = "sequence") -> DataFrame:
    """The line values of corpus files, keys discarded.

    ``layout="sequence"`` reads Hadoop sequence files of (offset, text)
    records; ``"text"`` reads plain text files, one value per line. Sequence
    files have no DataFrame reader, so the RDD reader's records are made into rows.
    That happens within the JVM; no Python worker sees them.
    """
    if layout == "text":
        return spark.read.option("lineSep", "\n").text(path)
    if layout != "sequence":
        raise ValueError(f"layout must be 'sequence' or 'text', not {layout!r}")
    pairs = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text"
    )
    # What createDataFrame does with an RDD, but without its Python step for each row.
    schema = StructType().add("offset", "long").add("value", "string")
    rows = spark._jvm.SerDeUtil.toJavaArray(pairs._to_java_object_rdd())
    return DataFrame(spark._jsparkSession.applySchemaToPythonRDD(rows.rdd(), schema.json()), spark).select("value")


# Layouts of the stored stage tables: the pattern of one line and the typed
# columns it yields.
STAGE_LAYOUTS = {
    "counts": r"^([^\t]*)\t(-?[0-9]+)\t(-?[0-9]+)$",
    "stats_long": STAGE_STATS_PATTERN,
    "joined": rf"^([^\t]*)\t({_FINITE})\t({_STAT})$",
    "probs": rf"^([^\t]*)\t({_FINITE}|NaN|-?Infinity)$",
}


def read_table(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A stored stage table back in typed columns.

    ``kind`` is ``counts`` (``ngram, c0, c1``), ``stats_long``
    (``r, stat, value``), ``joined`` (``ngram, nr0, nr1, tr01, tr10``, from
    four lines per trigram) or ``probs`` (``ngram, prob``). A line that does
    not have the layout fails the read.
    """
    if kind == "stats_long":
        return read_stage_stats(spark, path)
    if kind not in STAGE_LAYOUTS:
        raise ValueError(f"kind must be one of {sorted(STAGE_LAYOUTS)}, not {kind!r}")
    pattern = STAGE_LAYOUTS[kind]
    lines = spark.read.option("lineSep", "\n").text(path)
    checked = lines.select(
        F.when(F.col("value").rlike(pattern), F.col("value"))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {kind} line: "), F.col("value"))))
        .alias("value")
    )

    def group(i: int):
        return F.regexp_extract("value", pattern, i)

    if kind == "counts":
        return checked.select(
            group(1).alias("ngram"), group(2).cast("bigint").alias("c0"),
            group(3).cast("bigint").alias("c1"),
        )
    if kind == "probs":
        return checked.select(group(1).alias("ngram"), group(2).cast("double").alias("prob"))
    long_form = checked.select(
        group(1).alias("ngram"), group(3).alias("stat"),
        group(2).cast("double").cast("bigint").alias("value"),
    )
    return long_form.groupBy("ngram").pivot("stat", ["nr0", "nr1", "tr01", "tr10"]).agg(
        F.first("value")
    )


# Line builders of the stored layouts, by kind.
LINE_LAYOUTS = {
    "counts": count_lines,
    "stats_long": class_stat_lines,
    "joined": joined_lines,
    "probs": prob_lines,
    "model": model_lines,
}


def write_table(df: DataFrame, path: str, kind: str) -> None:
    """Write a stage table or the model as tab-delimited text in its stored
    layout (``counts``, ``stats_long``, ``joined``, ``probs`` or ``model``):
    no header, no quoting, and never over an existing path. The rows keep
    their order, so an ordered model gives files that read in order."""
    if kind not in LINE_LAYOUTS:
        raise ValueError(f"kind must be one of {sorted(LINE_LAYOUTS)}, not {kind!r}")
    write_text_lines(LINE_LAYOUTS[kind](df), path)
