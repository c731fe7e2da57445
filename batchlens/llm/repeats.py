"""Remove passages that an earlier document already has.

Texts are cut into units, lines and the sentences in them. A unit is known by a hash of its
words in lower case, so spacing and punctuation do not matter. All units of one hash are grouped
over the whole corpus; the earliest is kept and all others are removed, however short they are.
What is removed is kept as spans of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.llm.documents import document_key, free_name
from batchlens.llm.words import ALPHANUMERIC, mix, slices, split_words, text_bytes
from batchlens.sources.tables import TableFolder, materialize

UNITS = "unit int, first_char int, last_char int, n_words int, digest long"


def cut_units(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Units of a run of texts: text number, unit number, character span, words and digest.

    A unit ends after a line feed, and after blanks that follow ``.``, ``!`` or ``?``. Units without
    a word are left out and not numbered, so blank lines do not part a passage.
    """
    data, bounds = text_bytes(texts)
    found = split_words(texts, ALPHANUMERIC)
    ends = data == 10
    ends[1:] |= (data[1:] == 32) & np.isin(data[:-1], [33, 46, 63])
    begins = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], np.flatnonzero(ends[:-1]) + 1]))
    if not len(found.start):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    unit = np.searchsorted(begins, found.start, side="right") - 1
    head = np.flatnonzero(np.diff(unit, prepend=-1))
    size = np.diff(head, append=len(unit))
    place = np.arange(len(unit)) - np.repeat(head, size)
    digest = np.add.reduceat(mix(found.hashes() + mix(place.astype(np.uint64))), head)
    unit = unit[head]
    # Characters, not bytes: count the bytes that do not continue a character.
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    doc = found.text[head]
    stop = np.append(begins, len(data))[unit + 1]
    base = chars[bounds[doc]]
    number = np.arange(len(doc)) - np.searchsorted(doc, doc)
    return doc, number, chars[begins[unit]] - base, chars[stop] - base, size, digest.view(np.int64)


def text_units(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` (see ``document_key``) and the units of every document, one row each."""
    keyed = docs.select(document_key(doc_id, text).alias("doc"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                doc, *columns, digest = cut_units(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + row)), *[pa.array(c.astype(np.int32)) for c in columns],
                     pa.array(digest)],
                    names=["doc", "unit", "first_char", "last_char", "n_words", "digest"])

    return keyed.mapInArrow(cut, f"doc {keyed.schema['doc'].dataType.simpleString()}, {UNITS}")


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, first_char, last_char, n_words`` of every passage that an earlier place already has.

    Places are ranked by document id, then by position. ``last_char`` is exclusive.
    """
    units = materialize(text_units(docs, doc_id, text), purpose="units")
    place = F.struct("doc", "unit")
    # A digest that stands once needs no more care, and those are most. Counting is summed
    # before the shuffle, so a line in every document costs one row a task.
    first = (units.groupBy("digest").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").select("digest", "kept"))
    again = units.join(first, "digest").filter(place != F.col("kept"))
    line = Window.partitionBy("doc").orderBy("unit")
    # A document listed twice has each unit twice, and one of the two is enough.
    listed = F.coalesce(F.lag("unit").over(line) == F.col("unit"), F.lit(False))
    return (again.withColumns({"run": F.col("unit") - F.dense_rank().over(line), "listed": listed})
            .filter("not listed")
            .groupBy("doc", "run")
            .agg(F.min("first_char").alias("first_char"), F.max("last_char").alias("last_char"),
                 F.sum("n_words").alias("n_words"))
            .select("doc", "first_char", "last_char", "n_words"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str = "removed") -> DataFrame:
    """Documents without the passages that an earlier document, or place, already has.

    All columns stay; ``text`` is what is left, and ``removed`` lists the spans taken out as
    ``first_char, last_char`` (exclusive) ``, n_words`` of the original text. A column of that name
    is replaced. Of several equal documents the first keeps its text and the others are emptied.
    Rows that agree in id and text are one document listed twice, and both get the same result.
    Null texts stay null; empty ones stay empty.
    """
    docs = docs.drop(removed)
    doc = free_name(docs, "_doc")
    spans = (repeated_spans(docs, doc_id, text)
             .groupBy(F.col("doc").alias(doc))
             .agg(F.array_sort(F.collect_list(F.struct("first_char", "last_char", "n_words"))).alias(removed)))
    joined = docs.withColumn(doc, document_key(doc_id, text)).join(spans, doc, "left").drop(doc)
    # What is kept lies between the end of one removed span and the start of the next.
    starts = F.concat(F.array(F.lit(0)), F.col(removed)["last_char"])
    stops = F.concat(F.col(removed)["first_char"], F.array(F.char_length(text)))
    rest = F.array_join(F.zip_with(starts, stops, lambda a, b: F.substring(F.col(text), a + 1, b - a)), "")
    none = F.array().cast(spans.schema[removed].dataType)
    return joined.withColumns({text: F.when(F.col(removed).isNull(), F.col(text)).otherwise(rest),
                               removed: F.coalesce(removed, none)})


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with repeated passages taken out: ``doc_id, text, removed``."""
    return remove_repeats(TableFolder(spark, data_dir).table("documents").select("doc_id", "text"))
