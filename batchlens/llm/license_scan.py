"""Find licence notices in texts, whole or edited.

Every run of ``k`` words of a text is looked up among the runs of the notice templates. A
match votes for the offset between the text's and the template's position: the words of a
copied notice all vote for one offset, its diagonal. An inserted or dropped word moves the
rest to a diagonal nearby, so neighbouring diagonals are merged. A merged span counts when
it holds enough of its template, by share or by length. Licences borrow from one another, so a
span within that of another notice is taken as a part of it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.llm.documents import document_key, lower_ascii
from batchlens.llm.license_texts import NOTICES
from batchlens.sources.tables import TableFolder

# Phrases that name a licence outright, with the label each stands for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def license_words(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    pieces = F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-/:-`{-\x7F]+")
    return F.filter(pieces, lambda w: w != "")


def word_runs(words: Column, k: int) -> Column:
    """Hashes of every ``k`` consecutive words, by first word."""
    return F.when(F.size(words) >= k, F.transform(
        F.sequence(F.lit(0), F.size(words) - k),
        lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(k)])))


def phrase_places(words: Column, phrase: str) -> Column:
    """Positions of the first word of every occurrence of ``phrase``."""
    parts = phrase.split()
    places = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda i: F.forall(F.array(*[F.get(words, i + j) == w for j, w in enumerate(parts)]),
                           lambda same: F.coalesce(same, F.lit(False))))
    # Only texts that hold the rarest-looking word at all are searched place by place.
    held = F.array_contains(words, max(parts, key=len))
    return F.when(held, places).otherwise(F.array().cast("array<int>"))


def template_runs(spark: SparkSession, notices: Sequence[tuple[str, str]], k: int) -> DataFrame:
    """The templates' runs: ``run, notice, label, at, runs`` (position and number of runs)."""
    rows = F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(label).alias("label"), F.lit(text).alias("text"))
                     for n, (label, text) in enumerate(notices)])
    return (spark.range(1).select(F.inline(rows))
            .select("notice", "label", license_words(F.col("text")).alias("words"))
            .select("notice", "label", word_runs(F.col("words"), k).alias("grams"))
            .select("notice", "label", F.size("grams").alias("runs"), F.posexplode("grams").alias("at", "run")))


def find_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, k: int = 3,
                 max_shift: int = 3, min_coverage: float = 0.6, min_runs: int = 30, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Spans of texts that hold at least ``min_coverage`` of a notice's runs of ``k`` words, or
    ``min_runs`` of them, which is enough of a long notice.

    Columns: ``doc`` (see ``document_key``), ``label, notice, first_word, last_word,
    coverage``. Diagonals up to ``max_shift`` words apart are one span. Of notices that fit the same
    span, the one with the largest coverage counts. Null and empty texts
    and texts of fewer than ``k`` words have none; notices need at least ``k`` words.
    """
    runs = (docs.select(document_key(doc_id, text).alias("doc"), license_words(F.col(text)).alias("words"))
            .select("doc", word_runs(F.col("words"), k).alias("grams"))
            .select("doc", F.posexplode_outer("grams").alias("place", "run")))
    # The templates are written in the program, so their size does not grow with the data.
    templates = F.broadcast(template_runs(docs.sparkSession, notices, k))
    diagonal = F.col("place") - F.col("at")
    votes = (runs.join(templates, "run")
             .groupBy("doc", "notice", "label", "runs", diagonal.alias("diagonal"))
             .agg(F.collect_set("at").alias("met"), F.min("place").alias("low"), F.max("place").alias("high")))
    line = Window.partitionBy("doc", "notice").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > max_shift, F.lit(False))
    spans = (votes.withColumn("far", far.cast("int"))
             .withColumn("span", F.sum("far").over(line))
             .groupBy("doc", "notice", "label", "runs", "span")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("met")))).alias("met"),
                  F.min("low").alias("first_word"), (F.max("high") + k - 1).alias("last_word"))
             .withColumn("coverage", F.col("met") / F.col("runs"))
             .filter((F.col("coverage") >= min_coverage) | (F.col("met") >= min_runs)))
    longest_first = (Window.partitionBy("doc").orderBy("first_word", F.desc("last_word"), F.desc("coverage"), "notice")
                     .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.coalesce(F.max("last_word").over(longest_first), F.lit(-1))
    return (spans.withColumn("reached", reached).filter("last_word > reached")
            .select("doc", "label", "notice", "first_word", "last_word", "coverage"))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document with its licence labels.

    Columns: the document's id, ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (the smallest and largest of these places, null without
    any), ``base_labels``, ``labels`` (with those of the notices found) and ``score``: 1 with
    a phrase, else the largest coverage of a notice, else 0. Null texts count as empty.
    """
    key = document_key(doc_id, text)
    found = (find_notices(docs, notices, doc_id=doc_id, text=text).groupBy("doc")
             .agg(F.collect_set("label").alias("found"), F.max("coverage").alias("coverage")))
    places = [phrase_places(F.col("words"), p) for p in phrases]
    base = (docs.select(F.col(doc_id), key.alias("doc"), license_words(F.col(text)).alias("words"))
            .select(doc_id, "doc", F.size("words").alias("n_words"), F.array(*places).alias("places"))
            .select(doc_id, "doc", "n_words", F.flatten("places").alias("all"),
                    F.array_sort(F.array_distinct(F.filter(
                        F.array(*[F.when(F.size(F.get("places", F.lit(i))) > 0, label)
                                  for i, label in enumerate(phrases.values())]),
                        lambda x: x.isNotNull()))).alias("named")))
    labels = F.array_sort(F.array_union("named", F.coalesce("found", F.array().cast("array<string>"))))
    return base.join(found, "doc", "left").select(
        doc_id, F.col("n_words").cast("long").alias("n_words"), F.size("all").cast("long").alias("n_base"),
        F.array_min("all").cast("long").alias("first_word"), F.array_max("all").cast("long").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.size("named") > 0, 1.0).otherwise(F.coalesce("coverage", F.lit(0.0))).alias("score"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document of the table folder."""
    return scan_licenses(TableFolder(spark, data_dir).table("documents").select("doc_id", "text"))
