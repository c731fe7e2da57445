"""An inverted index of text files: for every word the files that hold it and where."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.tokenize import tokenize, with_token_frequencies

# Folders that the words of a stored index are dealt over by hash.
PARTS = 64


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def postings(lines: DataFrame, rule: str = "nonword") -> DataFrame:
    """``word, path, n, offsets``: how often each file holds a word, and the byte offsets of its lines that do.

    A line sends each of its words once, with its count, so one shuffle brings a word's lines together.
    """
    words = with_token_frequencies(lines, F.filter(tokenize("line", rule), lambda word: word != ""))
    return (words.select("path", "byte_offset", F.explode_outer("words").alias("found")).filter("found is not null")
            .groupBy("found.word", "path")
            .agg(F.sum("found.tf").alias("n"), F.array_sort(F.collect_set("byte_offset")).alias("offsets")))


def write_index(index: DataFrame, path: str) -> None:
    """Store an index for lookup by word: a word lies in one folder, and sorted within its files."""
    (index.withColumn("part", _part(F.col("word"))).hint("rebalance", "part").sortWithinPartitions("part", "word", "path")
     .write.partitionBy("part").parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored index."""
    return spark.read.parquet(path).select("word", "path", "n", "offsets")


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files that hold a word: ``path, n, offsets``. Only the word's own folder is read."""
    return (spark.read.parquet(path).filter((F.col("part") == _part(F.lit(word))) & (F.col("word") == word))
            .select("path", "n", "offsets"))
