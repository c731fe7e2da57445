"""Tokenizers for text lines, as array-valued column expressions.

Three splitting rules are supported, each matching a classic line tokenizer exactly:

* ``whitespace``: split on runs of space, tab, line feed, vertical tab, form feed and
  carriage return. A leading empty token is kept when the line is empty, or starts
  with a separator and holds something else; trailing empty tokens never occur.
* ``delimiters``: split on space, tab, line feed, carriage return and form feed; no
  empty token ever occurs. A vertical tab is part of a token.
* ``nonword``: split on runs of anything but ASCII letters, digits and underscore, so
  ``café`` gives ``caf``. The leading empty token follows the same rule as above.

Spark's ``split`` keeps trailing empty strings, so the rules are written with
``regexp_extract_all`` over the token pattern plus an explicit leading empty token.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Character classes of the three rules (Java regular-expression syntax).
WHITESPACE_CHARS = r" \t\n\x0B\f\r"
DELIMITER_CHARS = r" \t\n\r\f"
WORD_CHARS = "A-Za-z0-9_"

# Characters removed from lower-cased tokens by the normalized word count:
# ( ) , ; . : " ' and the curly quotes, dash and apostrophe U+201C U+201D U+2014 U+2019.
NORMALIZE_REMOVED = "(),;.:\"'“”—’"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _runs_with_leading_empty(line: Column, token_class: str) -> Column:
    runs = F.regexp_extract_all(line, F.lit(f"[{token_class}]+"), 0)
    leading = (F.size(runs) > 0) & ~line.rlike(f"^[{token_class}]")
    return (F.when(line == "", F.array(F.lit("")))
            .when(leading, F.concat(F.array(F.lit("")), runs))
            .otherwise(runs))


def whitespace_tokens(line: Column | str = "line") -> Column:
    """Tokens separated by runs of the six whitespace characters."""
    return _runs_with_leading_empty(_col(line), f"^{WHITESPACE_CHARS}")


def delimiter_tokens(line: Column | str = "line") -> Column:
    """Non-empty tokens separated by space, tab, line feed, carriage return, form feed."""
    return F.regexp_extract_all(_col(line), F.lit(f"[^{DELIMITER_CHARS}]+"), 0)


def nonword_tokens(line: Column | str = "line") -> Column:
    """Maximal runs of ASCII letters, digits and underscore, with the leading empty token."""
    return _runs_with_leading_empty(_col(line), WORD_CHARS)


def normalized_tokens(line: Column | str = "line") -> Column:
    """Whitespace tokens, lower-cased, with common punctuation removed anywhere."""
    removed = "[" + NORMALIZE_REMOVED.replace("\\", "\\\\") + "]"
    return F.transform(whitespace_tokens(line), lambda t: F.regexp_replace(F.lower(t), removed, ""))


TOKENIZERS: dict[str, Callable[[Column | str], Column]] = {
    "whitespace": whitespace_tokens,
    "delimiters": delimiter_tokens,
    "nonword": nonword_tokens,
    "normalized": normalized_tokens,
}


def tokenize(line: Column | str, rule: str | Callable[[Column | str], Column] = "nonword") -> Column:
    """Token array of a line under a named rule (or a custom tokenizer)."""
    fn = TOKENIZERS[rule] if isinstance(rule, str) else rule
    return fn(line)


def with_token_frequencies(df: DataFrame, tokens: Column | str, out_col: str = "words") -> DataFrame:
    """Add the distinct tokens of an array column with their counts, ordered by token.

    ``out_col`` is ``array<struct<word: string, tf: int>>``. The array is sorted once
    and the runs of equal tokens are measured, so a line of n tokens costs
    O(n log n). Every lambda reads only its own arguments; the sorted array is a
    column of an earlier projection, so it is never re-evaluated per element.
    """
    sorted_col, marks = f"_{out_col}_sorted", f"_{out_col}_marks"
    df = df.withColumn(sorted_col, F.array_sort(_col(tokens)))
    s = F.col(sorted_col)
    n = F.size(s)
    prev = F.slice(F.concat(F.array(F.lit(None).cast("string")), s), 1, n)
    pairs = F.zip_with(s, prev, lambda w, p: F.struct(w.alias("w"), p.alias("p")))
    indexed = F.transform(pairs, lambda e, k: F.struct(e["w"].alias("w"), e["p"].alias("p"), k.alias("i")))
    starts = F.filter(indexed, lambda e: e["p"].isNull() | (e["w"] != e["p"]))
    df = df.withColumn(marks, starts).withColumn(f"_{out_col}_n", n)
    m = F.col(marks)
    ends = F.slice(F.concat(F.slice(F.transform(m, lambda e: e["i"]), 2, F.size(m)),
                            F.array(F.col(f"_{out_col}_n"))), 1, F.size(m))
    entries = F.zip_with(m, ends, lambda e, end: F.struct(e["w"].alias("word"), (end - e["i"]).cast("int").alias("tf")))
    return df.withColumn(out_col, entries).drop(sorted_col, marks, f"_{out_col}_n")
