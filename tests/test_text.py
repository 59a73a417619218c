"""Column helpers for answer text."""

from __future__ import annotations

import re
import string
import sys

from pyspark.sql import functions as F

from tallyloom.functions.text import WHITESPACE, WHITESPACE_CLASS, has_content, null_if_marker, split_tokens, strip_ws


def test_whitespace_is_exactly_what_str_strip_removes():
    assert set(WHITESPACE) == {chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()}


def test_the_regex_class_matches_exactly_the_white_space():
    one = re.compile(f"[{WHITESPACE_CLASS}]")
    assert {chr(c) for c in range(sys.maxunicode + 1) if one.match(chr(c))} == set(WHITESPACE)


def test_every_punctuation_mark_separates_literally(spark):
    marks = [c for c in string.punctuation]
    row = spark.range(1).select(*(split_tokens(F.lit(f"a{c} b{c}{c}c"), c).alias(f"m{i}") for i, c in enumerate(marks))).first()
    assert [tokens for tokens in row] == [["a", "b", "c"]] * len(marks)


def test_helpers_on_tricky_values(spark):
    df = spark.createDataFrame(
        [("\u3000a b\t",), ("NA",), ("NA;Go",), (";",), (" ",), (None,), (" x ;; y\xa0;",)], "v STRING"
    )
    rows = df.select(strip_ws("v"), null_if_marker("v"), has_content("v"), split_tokens("v")).collect()
    assert [tuple(r) for r in rows] == [
        ("a b", "\u3000a b\t", True, ["a b"]),
        ("NA", None, True, ["NA"]),
        ("NA;Go", "NA;Go", True, ["NA", "Go"]),
        (";", ";", True, []),
        ("", " ", False, []),
        (None, None, False, []),
        ("x ;; y\xa0;", " x ;; y\xa0;", True, ["x", "y"]),
    ]


def test_padding_is_only_stripped_where_it_may_be(spark):
    texts = [f"a{x};{y}b c{z}" for c in WHITESPACE for x, y, z in ((c, "", ""), ("", c, ""), ("", "", c))] + [f"{c}a;b" for c in WHITESPACE]
    df = spark.createDataFrame([(t,) for t in [*texts, "a;b c", ""]], "v STRING")
    found = df.select("v", split_tokens("v"))
    assert all(r[1] == [t.strip() for t in r[0].split(";") if t.strip()] for r in found.collect())
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple")
    assert 0 <= plan.find("CASE WHEN RLIKE") < plan.find("regexp_replace")


def test_split_on_a_white_space_separator(spark):
    df = spark.createDataFrame([("a\tb \t c\t\t",)], "v STRING")
    assert df.select(split_tokens("v", "\t")).first()[0] == ["a", "b", "c"]


def test_percent_labels_round_the_exact_binary_value_half_up(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from tallyloom.functions.labels import percent_label, percent_label_whole

    ratios = sorted({c / b for b in range(1, 301) for c in range(0, b + 1)})
    df = spark.createDataFrame([(r,) for r in ratios], "r DOUBLE")
    got = [(r[0], r[1]) for r in df.orderBy("r").select(percent_label("r"), percent_label_whole("r")).collect()]
    expected = []
    for r in ratios:
        v = Decimal(r * 100)
        expected.append((f"{v.quantize(Decimal('0.1'), ROUND_HALF_UP)}%", f"{v.quantize(Decimal('1'), ROUND_HALF_UP)}%"))
    assert got == expected
