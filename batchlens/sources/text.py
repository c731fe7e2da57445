"""Line-oriented text sources: a corpus scan and a word-list side input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.columns import control_trim


def read_lines(spark: SparkSession, paths: str | Sequence[str], with_path: bool = False) -> DataFrame:
    """Scan text files into one row per line (``line``; plus ``path`` when asked).

    Lines keep every character, including leading and trailing blanks; only the line
    terminator is removed.
    """
    df = spark.read.text(list(paths) if not isinstance(paths, str) else paths)
    df = df.withColumnRenamed("value", "line")
    if with_path:
        df = df.select(F.input_file_name().alias("path"), "line")
    return df


def word_list(lines: DataFrame, column: str = "line") -> DataFrame:
    """Turn word-list lines into a set of words (``word``).

    Each line is trimmed of characters U+0000 to U+0020 at both ends, nothing else
    changes (case is kept, a comment line is an ordinary entry, a blank line gives
    the empty word), and duplicates collapse.
    """
    return lines.select(control_trim(column).alias("word")).distinct()


def read_word_list(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Load a word-list file as a set of trimmed, distinct words (``word``)."""
    return word_list(read_lines(spark, paths))
