"""Tokenizers against hand-derived cases and a plain-Python model of
regular-expression splitting (trailing empty strings dropped, one empty token for
an empty line)."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchlens.functions.tokenize import (
    delimiter_tokens, nonword_tokens, normalized_tokens, whitespace_tokens,
    with_token_frequencies,
)

CASES = [
    ("", [""], [], [""]),
    (" ", [], [], []),
    (" a b ", ["", "a", "b"], ["a", "b"], ["", "a", "b"]),
    ("a b.", ["a", "b."], ["a", "b."], ["a", "b"]),
    ("...", ["..."], ["..."], []),
    (".a", [".a"], [".a"], ["", "a"]),
    ("a,b A", ["a,b", "A"], ["a,b", "A"], ["a", "b", "A"]),
    ("café é x_1", ["café", "é", "x_1"], ["café", "é", "x_1"], ["caf", "x_1"]),
    ("a\u000bb", ["a", "b"], ["a\u000bb"], ["a", "b"]),
    ("\ta b", ["", "a b"], ["a b"], ["", "a", "b"]),
]


def split_model(line: str, pattern: str) -> list[str]:
    if line == "":
        return [""]
    parts = re.split(pattern, line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def collect_tokens(spark, lines, fn):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = df.select("i", fn("line").alias("t")).collect()
    return [r["t"] for r in sorted(got, key=lambda r: r["i"])]


def test_hand_cases(spark):
    lines = [c[0] for c in CASES]
    assert collect_tokens(spark, lines, whitespace_tokens) == [c[1] for c in CASES]
    assert collect_tokens(spark, lines, delimiter_tokens) == [c[2] for c in CASES]
    assert collect_tokens(spark, lines, nonword_tokens) == [c[3] for c in CASES]


ALPHABET = st.sampled_from(list("ab_Z09 .,\t\n\x0b\x0c\r éü-") + ["ab", "  "])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=30))
def test_matches_split_model(spark, lines):
    assert collect_tokens(spark, lines, nonword_tokens) == [split_model(x, r"[^A-Za-z0-9_]+") for x in lines]
    assert collect_tokens(spark, lines, whitespace_tokens) == [split_model(x, r"[ \t\n\x0b\x0c\r]+") for x in lines]
    assert collect_tokens(spark, lines, delimiter_tokens) == [
        [t for t in re.split(r"[ \t\n\r\x0c]+", x) if t] for x in lines]


def test_normalized(spark):
    got = collect_tokens(spark, ["Hello, World! (Don’t) “Quote” a—b ÉCOLE ...", "."],
                         normalized_tokens)
    assert got == [["hello", "world!", "dont", "quote", "ab", "école", ""], [""]]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c", "", "dd", "é"]), max_size=15), min_size=1, max_size=20))
def test_token_frequencies(spark, arrays):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, t array<string>")
    got = with_token_frequencies(df, "t").orderBy("i").collect()
    for row, arr in zip(got, arrays):
        expected = sorted({w: arr.count(w) for w in arr}.items())
        assert [(e["word"], e["tf"]) for e in row["words"]] == expected


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(F.size(nonword_tokens("line"))).first()[0] in (-1, None)


@pytest.mark.parametrize("fn", [whitespace_tokens, nonword_tokens])
def test_leading_empty_only_once(spark, fn):
    assert collect_tokens(spark, ["  ..  x  ..  "], fn)[0][0] == ""
