"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode documents.

``STAGES`` lists the steps in order. Each takes the session, the documents the step before it kept, and
the table folder; each but the last returns documents with the columns it was given. ``run`` applies
them to the folder's ``documents`` and stores every result, so a later step reads files instead of
repeating the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm import decontaminate, pieces, repeats, similar, toxicity
from batchlens.llm.documents import free_name
from batchlens.sources.tables import TableFolder, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, judged by the labelled ones among them."""
    model = toxicity.learn(docs, TableFolder(spark, data_dir).table("labels"))
    score, evidence = free_name(docs, "toxicity"), free_name(docs, "toxicity_evidence")
    scored = toxicity.score_documents(docs, model, score=score, evidence=evidence)
    return scored.filter(F.col(score) < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of documents with almost the same text."""
    return similar.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have. One that has nothing left goes."""
    removed = free_name(docs, "removed_spans")
    left = repeats.remove_repeats(docs, removed=removed)
    emptied = (F.size(removed) > 0) & (F.trim("text") == "")
    return _with_length(left.filter(~F.coalesce(emptied, F.lit(False)))).select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.without_benchmark(docs, TableFolder(spark, data_dir).table("benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their subword pieces."""
    return pieces.encode(docs, pieces.load_pieces(pieces.model_path()))


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring the column ``n_chars``, if there is one, in line with the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_benchmark),
    ("subword pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded documents that pass all stages."""
    docs = TableFolder(spark, data_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), purpose="corpus")
    return docs
