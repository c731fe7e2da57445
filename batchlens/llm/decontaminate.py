"""Find benchmark passages in documents through a positional inverted index.

The index is split by documents. Each of its rows covers a block of documents and lists, for
every distinct word of the block, the places where it stands. A benchmark passage is looked up
window by window: the list of the window's rarest word gives the possible places, and the lists
of the other words, shifted by their offset in the window, confirm or refute them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.documents import document_key, free_name
from batchlens.llm.words import ALPHANUMERIC, slices, split_words
from batchlens.sources.tables import TableFolder, materialize

# Words of a window, and text bytes of a block.
WINDOW = 10
BLOCK_BYTES = 1 << 22
# Free places between two documents of a block, so that no window reaches across.
GAP = 64
# Text bytes of the benchmark that are sent to the tasks at once.
PIECE_BYTES = 16 << 20

INDEX = "lengths array<int>, words array<long>, ends array<int>, places array<int>"


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings of every word of every document: one row for each block of documents with
    ``ids``, the documents' ``lengths`` in words, the sorted distinct ``words`` as hashes, where
    each word's list ``ends``, and the ``places`` of all lists. Null texts have no words."""
    id_type = docs.schema[doc_id].dataType
    return docs.select(doc_id, text).mapInArrow(index_blocks, f"ids array<{id_type.simpleString()}>, {INDEX}")


def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``build_index``, one at a time, for batches of ids and texts."""
    for batch in batches:
        ids = batch.column(0)
        for row, texts in slices(batch.column(1), BLOCK_BYTES):
            found = split_words(texts, ALPHANUMERIC)
            value = found.hashes().view(np.int64)
            place = np.arange(len(value)) + GAP * found.text
            order = np.argsort(value, kind="stable")
            words, first = np.unique(value[order], return_index=True)
            columns = [found.counts.astype(np.int32), words, np.append(first[1:], len(value))[:len(words)]
                       .astype(np.int32), place[order].astype(np.int32)]
            own = ids.slice(row, len(texts))
            own = pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own)
            yield pa.RecordBatch.from_arrays([own, *[pa.array([c]) for c in columns]],
                                             names=["ids", "lengths", "words", "ends", "places"])


class Windows:
    """The windows of some texts: word hashes by place, and the number of the text of each."""

    def __init__(self, text: pa.ChunkedArray, size: int):
        found = split_words(text, ALPHANUMERIC)
        value = found.hashes().view(np.int64)
        number = np.where(found.counts >= size, found.counts - size + 1, np.minimum(found.counts, 1))
        at = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number - found.first[:-1], number)
        self.item = np.repeat(np.arange(len(number)), number)
        self.length = np.repeat(np.minimum(found.counts, size), number)
        spread = np.minimum(at[:, None] + np.arange(size), max(len(value) - 1, 0))
        self.words = value[spread] if len(value) else np.zeros((0, size), np.int64)

    def find(self, words: np.ndarray, ends: np.ndarray, places: np.ndarray,
             slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows that occur, the place of each occurrence, and whether any word of it is
        moved by up to ``slack`` places. The rarest word of a window is at its place."""
        none = np.zeros(0, np.int64)
        if not len(words) or not len(self.words):
            return none, none, none.astype(bool)
        number = np.minimum(np.searchsorted(words, self.words), len(words) - 1)
        size = np.diff(ends, prepend=0)
        used = np.arange(self.words.shape[1]) < self.length[:, None]
        whole = ((words[number] == self.words) | ~used).all(1)
        rarity = np.where(used, size[number], np.iinfo(np.int64).max)
        order = np.argsort(rarity, axis=1, kind="stable")
        window = np.flatnonzero(whole)
        rarest = number[window, order[window, 0]]
        count = size[rarest]
        pick = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        start = places[np.repeat(ends[rarest] - count, count) + pick] - np.repeat(order[window, 0], count)
        window = np.repeat(window, count)
        moved = np.zeros(len(window), bool)
        # Postings as one sorted list of (word, place), so that one search serves all words.
        posting = (np.repeat(np.arange(len(words)), size) << 32) + places
        for k in range(1, self.words.shape[1]):
            offset = order[window, k]
            want = (number[window, offset] << 32) + start + offset
            last = len(posting) - 1
            near = posting[np.minimum(np.searchsorted(posting, want - slack), last)]
            exact = posting[np.minimum(np.searchsorted(posting, want), last)] == want
            idle = k >= self.length[window]
            keep = idle | ((near >= want - slack) & (near <= want + slack))
            moved |= ~(exact | idle)
            window, start, moved = window[keep], start[keep], moved[keep]
        return window, start, moved


def _joined(item, doc, moved, first, last):
    """Merge overlapping and touching spans of the same document, item and kind."""
    order = np.lexsort((first, moved, item, doc))
    item, doc, moved, first, last = (x[order] for x in (item, doc, moved, first, last))
    # Spans of one kind come in order of their start and hardly differ in length, so a
    # span begins a new run exactly when it starts behind the end of the one before.
    new = np.ones(len(item), bool)
    new[1:] = ((item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (moved[1:] != moved[:-1])
               | (first[1:] > last[:-1] + 1))
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(item)) - 1 if len(item) else begin
    return item[begin], doc[begin], moved[begin], first[begin], last[end]


def search_index(index: DataFrame, items: pa.Table, window: int, slack: int, last: bool) -> DataFrame:
    """Look up some benchmark items in an index of ``build_index``.

    Adds their matches to the column ``matches``, one array for each document of the block. The
    ``last`` of several searches gives one row per document instead: ``id, n_words, matches``.
    """
    match_type = index.schema["matches"].dataType.elementType.simpleString()
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    return index.mapInArrow(block_search(index.sparkSession, items, window, slack, last),
                            f"id {id_type}, n_words long, matches {match_type}" if last else index.schema)


def block_search(spark: SparkSession, items: pa.Table, window: int, slack: int,
                 last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What ``search_index`` does to the rows of an index. Without a column ``matches`` there are none yet."""
    asked = spark.sparkContext.broadcast((items["item_id"].combine_chunks(), Windows(items["text"], window)))

    def matches(lengths: np.ndarray, row: dict) -> pa.ListArray:
        ids, windows = asked.value
        places = row["places"].to_numpy().astype(np.int64)
        number, start, moved = windows.find(row["words"].to_numpy(), row["ends"].to_numpy().astype(np.int64),
                                            places, slack)
        base = np.cumsum(lengths) - lengths + GAP * np.arange(len(lengths))
        doc = np.searchsorted(base, start + np.minimum(slack, windows.length[number] - 1), side="right") - 1
        first = np.maximum(start - base[doc], 0)
        final = np.minimum(start - base[doc] + windows.length[number], lengths[doc]) - 1
        item, doc, moved, first, final = _joined(windows.item[number], doc, moved, first, final)
        found = pa.StructArray.from_arrays(
            [ids.take(pa.array(item)), pa.array(first.astype(np.int32)), pa.array(final.astype(np.int32)),
             pa.array(moved)], names=["item_id", "first_word", "last_word", "moved"])
        bounds = np.searchsorted(doc, np.arange(len(lengths) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), found)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].values for name in batch.schema.names}
                lengths = row["lengths"].to_numpy().astype(np.int64)
                found = matches(lengths, row)
                if row.get("matches") is not None:
                    before = row["matches"].to_pylist()
                    found = pa.array([x + y for x, y in zip(before, found.to_pylist(), strict=True)], found.type)
                if last:
                    yield pa.RecordBatch.from_arrays([row["ids"], pa.array(lengths), found],
                                                     names=["id", "n_words", "matches"])
                else:
                    whole = pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found)
                    yield batch.slice(at, 1).set_column(batch.schema.get_field_index("matches"), "matches", whole)

    return search


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = 2,
                   doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """One row per document: ``id, n_words, matches``.

    A match is a span of words that hold windows of one item: ``item_id, first_word, last_word,
    moved``. ``moved`` is false for exact phrases, and true where words of a window stand up to
    ``slack`` places from where the benchmark has them. A window is ``window`` consecutive words
    of an item; a shorter item is one window, an item without words has none. Null texts have no
    words. Items without an id match too, with a null id.

    The benchmark is read in pieces of about ``piece_bytes``, each sent to all tasks, so one of any
    size fits: the stored index is searched once for each piece. With a single piece each block is
    searched as soon as it is indexed, so a task holds one block and not all blocks of its files.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = 1 + size // piece_bytes
    match = f"array<struct<item_id:{id_type},first_word:int,last_word:int,moved:boolean>>"
    if pieces == 1:
        search = block_search(docs.sparkSession, items.toArrow(), window, slack, last=True)
        return docs.select(doc_id, text).mapInArrow(
            lambda batches: search(index_blocks(batches)),
            f"id {docs.schema[doc_id].dataType.simpleString()}, n_words long, matches {match}")
    found = (materialize(build_index(docs, doc_id, text), purpose="postings")
             .withColumn("matches", F.lit(None).cast(f"array<{match}>")))
    for piece in range(pieces):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(pieces)) == piece).toArrow()
        found = search_index(found, part, window, slack, last=piece == pieces - 1)
    return found


def covered(spans: Column) -> Column:
    """Number of words in any of the spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["first_word"].alias("a"), (s["last_word"] + 1).alias("b")))),
        start, lambda acc, s: F.struct(
            F.greatest(acc["end"], s["b"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(acc["end"], s["a"]))).alias("n")),
        lambda acc: acc["n"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and the items concerned.

    ``n_hit`` counts words inside exact matches; ``items_sha256`` digests the sorted ids of the
    ``n_items`` items. ``n_near`` counts words in matches with moved words.
    """
    tables = TableFolder(spark, data_dir)
    found = find_benchmark(tables.table("documents"), tables.table("benchmark"))
    exact = F.filter("matches", lambda m: ~m["moved"])
    ids = F.transform(F.filter("exact", lambda m: m["item_id"].isNotNull()), lambda m: m["item_id"].cast("string"))
    return (found.withColumn("exact", exact)
            .withColumn("items", F.array_sort(F.array_distinct(ids)))
            .select(F.col("id").alias("doc_id"), "n_words", covered(F.col("exact")).cast("long").alias("n_hit"),
                    F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.size("exact") > 0).alias("contaminated"),
                    covered(F.filter("matches", lambda m: m["moved"])).cast("long").alias("n_near")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no window of the benchmark. Rows that agree in id and text are judged
    alike; null and empty texts stay."""
    key = free_name(docs, "_doc")
    keyed = docs.withColumn(key, document_key(doc_id, text))
    found = find_benchmark(keyed, benchmark, doc_id=key, text=text)
    hit = found.filter(F.exists("matches", lambda m: ~m["moved"])).select(F.col("id").alias(key)).distinct()
    return keyed.join(hit, key, "left_anti").drop(key)
