"""Remove long strings that stand more than once, wherever they begin.

Positions of the corpus are compared by the string that follows them, in rounds of growing
length: a position whose string is unique leaves, the others go on to the next length, and what
is left at the threshold is repeated. The first round only looks at sampled positions. They are
chosen by content, the smallest hash in reach, so two equal strings of the threshold's length
hold the same sample at the same place, and a string whose sample is unique is unique itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.lookup import (BitField, block_texts, block_totals, corpus_totals, count_shards, marked,
                                  repeated_bits, text_blocks, with_totals)
from batchlens.llm.words import text_bytes, window_hashes
from batchlens.sources.tables import TableFolder

THRESHOLD = 400
# Length of the sampled strings.
SAMPLE = 200
# Bits that remember which samples repeat. A sample that shares its bit with another only sends
# positions to the next round in vain.
FILTER_BITS = 1 << 28
# Text bytes in a block: hashes of all positions take many times as much memory.
BLOCK_BYTES = 1 << 21


def _sliding(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``size`` consecutive values."""
    n = len(values) - size + 1
    padded = np.resize(values, -(-len(values) // size) * size)
    padded[len(values):] = values[-1]
    rows = padded.reshape(-1, size)
    ahead = choose.accumulate(rows, axis=1).ravel()
    back = choose.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return choose(back[:n], ahead[size - 1:size - 1 + n])


def _windows(data: np.ndarray, bounds: np.ndarray, threshold: int, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all strings of ``threshold`` bytes that lie in one text, and the least sample hash
    in each."""
    if len(data) < threshold:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = _sliding(window_hashes(data, sample), threshold - sample + 1, np.minimum)
    ends = bounds[1:-1]
    spoiled = np.zeros(len(least) + 1, np.int64)
    np.add.at(spoiled, np.clip(ends - threshold + 1, 0, len(least)), 1)
    np.add.at(spoiled, np.clip(ends, 0, len(least)), -1)
    inside = np.cumsum(spoiled[:-1]) == 0
    start = np.flatnonzero(inside)
    return start, least[start]


def repeated_samples(blocks: DataFrame, threshold: int, sample: int, bits: int = FILTER_BITS) -> BitField:
    """A bit field that marks the samples standing at two or more places."""
    reach = threshold - sample + 1

    def choose(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row in range(batch.num_rows):
            data, bounds = text_bytes(block_texts(batch, row))
            start, least = _windows(data, bounds, threshold, sample)
            if len(start):
                # A position is a sample if it has the least hash of any string around it.
                hashes = window_hashes(data, sample)
                around = np.zeros(len(hashes) + reach - 1, np.uint64)
                around[start + reach - 1] = least
                yield hashes[hashes == _sliding(around, reach, np.maximum)]

    return repeated_bits(blocks.select("bounds", "texts"), choose, bits)


def remove_long_repeats(docs: DataFrame, threshold: int = THRESHOLD, sample: int = SAMPLE,
                        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc`` (see ``document_key``), ``n_bytes``, the removed byte spans
    ``removed`` (``first, last``, the last exclusive) and the ``kept`` bytes.

    Every byte goes that is covered by a string of ``threshold`` bytes standing at two or more places
    of the corpus; no place is spared. Strings never reach from one text into another. Null texts count
    as empty, and texts shorter than the threshold stay whole. Strings are compared by 64-bit hashes.
    """
    blocks = text_blocks(docs, doc_id, text, BLOCK_BYTES)
    shards = count_shards(blocks)
    sent = docs.sparkSession.sparkContext.broadcast(repeated_samples(blocks, threshold, sample))

    def candidates(texts: pa.Array) -> tuple[np.ndarray, ...]:
        data, bounds = text_bytes(texts)
        start, least = _windows(data, bounds, threshold, sample)
        start = start[marked(sent.value, least)]
        del least
        value = window_hashes(data, threshold)[start]
        order = np.argsort(value)
        value = value[order]
        head = np.flatnonzero(np.append(True, value[1:] != value[:-1])) if len(value) else np.zeros(0, np.int64)
        return data, bounds, start[order], value[head], np.diff(head, append=len(value))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, bounds, start, value, count = candidates(block_texts(batch, row))
                again = start[np.repeat(block_totals(batch, row, value, shards) > 1, count)]
                cover = np.zeros(len(data) + 1, np.int32)
                np.add.at(cover, again, 1)
                np.add.at(cover, again + threshold, -1)
                gone = np.cumsum(cover[:-1]) > 0
                spans, kept = [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    edge = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).reshape(-1, 2)
                    spans.append([{"first": x, "last": y} for x, y in edge.tolist()])
                    kept.append(data[a:b][~gone[a:b]].tobytes())
                kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("docs")[row].values, pa.array(np.diff(bounds)), pa.array(spans, kind),
                     pa.array(kept, pa.binary())], names=["doc", "n_bytes", "removed", "kept"])

    totals = corpus_totals(blocks, shards, lambda texts, _: candidates(texts)[3:], enough=2)
    doc_type = blocks.schema["docs"].dataType.elementType.simpleString()
    return with_totals(blocks, totals).mapInArrow(
        cut, f"doc {doc_type}, n_bytes long, removed array<struct<first:long,last:long>>, kept binary")


def long_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What long repeats take from every document, and a digest of what they leave."""
    docs = TableFolder(spark, data_dir).table("documents").select("doc_id", "text")
    return remove_long_repeats(docs).select(
        F.col("doc.id").alias("doc_id"), "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
