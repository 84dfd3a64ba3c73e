"""Column functions: the trigram test, the context split, strict numbers and
Java number text."""

from __future__ import annotations

import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from trigrove.functions import (
    context_prefix,
    is_trigram,
    java_double_repr,
    java_double_text,
    java_whole_double_text,
    strict_int,
    strict_long,
    third_word,
)

NBSP = "\u00a0"


def test_trigram_test_and_split(spark):
    cases = [
        ("a b c", True, "a b", "c"),
        ("a b c ", True, "a b", "c"),
        ("a  b", True, "a ", "b"),
        (" a b", True, " a", "b"),
        ('" , .', True, '" ,', "."),
        ("a b ", False, None, None),
        (" a b c", False, None, None),
        ("a  b c", False, None, None),
        ("", False, None, None),
        ("   ", False, None, None),
        (f"a{NBSP}b c", False, None, None),
        ("a\tb c", False, None, None),
        ("שלום עולם טוב", True, "שלום עולם", "טוב"),
        ("a b c\r", True, "a b", "c\r"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ngram string")
    got = df.select(
        "ngram", is_trigram("ngram").alias("k"), context_prefix("ngram").alias("p"),
        third_word("ngram").alias("w"),
    ).collect()
    by_gram = {r["ngram"]: r for r in got}
    for gram, kept, prefix, w3 in cases:
        r = by_gram[gram]
        assert r["k"] is kept, gram
        if kept:
            assert (r["p"], r["w"]) == (prefix, w3), gram


def test_null_ngram_is_not_a_trigram(spark):
    df = spark.createDataFrame([(None,)], "ngram string")
    assert df.select(is_trigram("ngram")).first()[0] is False


def test_strict_numbers(spark):
    cases = {
        "5": 5, " 5": 5, "5 ": 5, "\t+5\r": 5, "-5": -5, "+5": 5, "007": 7,
        "5.0": None, "x": None, "": None, "+-5": None, "- 5": None, "5 5": None,
        "\x015": None, "2147483648": 2147483648, "9223372036854775807": 9223372036854775807,
        "9223372036854775808": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: (r["l"], r["i"]) for r in df.select(
        "t", strict_long("t").alias("l"), strict_int("t").alias("i")).collect()}
    for text, expected in cases.items():
        assert got[text][0] == expected, repr(text)
        small = expected if expected is not None and -(2**31) <= expected < 2**31 else None
        assert got[text][1] == small, repr(text)


def test_java_double_layout():
    assert java_double_repr(0.001) == "0.001"
    assert java_double_repr(0.0001) == "1.0E-4"
    assert java_double_repr(2.5e-7) == "2.5E-7"
    assert java_double_repr(0.0) == "0.0"
    assert java_double_repr(0.05) == "0.05"
    assert java_double_repr(1.0) == "1.0"
    assert java_double_repr(1234567.0) == "1234567.0"
    assert java_double_repr(1.0e7) == "1.0E7"
    assert java_double_repr(12345678.0) == "1.2345678E7"
    assert java_double_repr(2.0**-44) == "5.684341886080802E-14"
    assert java_double_repr(0.1 + 0.2) == "0.30000000000000004"


def _parse_java(text: str) -> float:
    return float(text)


@settings(max_examples=400, deadline=None)
@given(st.floats(min_value=0.0, max_value=1e300, allow_nan=False, allow_infinity=False))
def test_java_double_text_reads_back_and_is_shortest(value):
    text = java_double_repr(value)
    assert _parse_java(text) == value
    mantissa = text.split("E")[0].replace(".", "").lstrip("0").rstrip("0") or "0"
    # No shorter digit string names the same double.
    shortest = repr(value).split("e")[0].replace(".", "").lstrip("0").rstrip("0") or "0"
    assert len(mantissa) == len(shortest)
    if 1e-3 <= value < 1e7:
        assert "E" not in text and "." in text
    elif value != 0.0:
        assert "E" in text


def test_java_double_text_column(spark):
    values = [0.001, 0.0001, 2.5e-7, 0.0, 0.05, None, 2.0**-44]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r[0] for r in df.select(java_double_text("p")).collect()]
    assert got == [None if v is None else java_double_repr(v) for v in values]


def test_java_whole_double_text(spark):
    values = [0, 3, 4, 9999999, 10000000, 12345678, 1200000000, -5, -12345678]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r[0] for r in df.select(java_whole_double_text("v")).collect()]
    assert got == [java_double_repr(float(v)) for v in values]
    assert got[5] == "1.2345678E7"


def test_random_doubles_in_unit_interval_format_like_repr():
    for bits in range(0x3F000000_00000000, 0x3F000000_00000000 + 2000, 7):
        value = struct.unpack("<d", struct.pack("<Q", bits))[0]
        assert float(java_double_repr(value)) == value
        assert not math.isnan(value)


def test_document_tokens_and_windows(spark):
    from trigrove.functions import document_tokens, sliding_trigrams

    texts = [
        ("  a\tb\n\nc\r\fd  ", ["a", "b", "c", "d"], ["a b c", "b c d"]),
        ("one two", ["one", "two"], []),
        ("", [], []),
        ("\t \n", [], []),
        (f"x{NBSP}y z w", [f"x{NBSP}y", "z", "w"], [f"x{NBSP}y z w"]),
        ("É é é é", ["É", "é", "é", "é"], ["É é é", "é é é"]),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in texts], "text string")
    tokens = df.select("text", document_tokens("text").alias("w"))
    got = {r["text"]: (r["w"], r["g"]) for r in tokens.select(
        "text", "w", sliding_trigrams("w").alias("g")).collect()}
    for text, words, grams in texts:
        assert got[text] == (words, grams), repr(text)


def test_document_records_are_counted_without_moving_them(spark, capsys):
    from trigrove.operators.records import extract_document_records

    rows = [(1, "a b c a b c a"), (2, "a b c"), (3, None), (4, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = extract_document_records(docs)
    expected = {("a b c", "1", 2), ("b c a", "1", 2), ("c a b", "1", 1), ("a b c", "2", 1)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    # Documents of one id, or without one, are counted together.
    more = docs.union(spark.createDataFrame([(1, "a b c"), (None, "x y z"), (None, "x y z")], docs.schema))
    expected = expected - {("a b c", "1", 2)} | {("a b c", "1", 3), ("x y z", None, 2)}
    assert sorted(map(tuple, extract_document_records(more).collect()), key=str) == sorted(expected, key=str)
