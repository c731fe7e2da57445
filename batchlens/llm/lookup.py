"""Count values over a whole corpus and tell every block of texts the counts of its own values.

Texts are stored in blocks. A block sends its distinct values, dealt to shards by value, and a
shard adds up what all blocks sent. The answer holds only the totals, in the order in which the
values came, so a block that derives its values anew from its texts knows which total is whose.
Neither the values nor the texts ever meet in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.documents import document_key
from batchlens.llm.words import slices, text_bytes
from batchlens.sources.tables import materialize

# Text bytes in a block, and text bytes for each shard.
BLOCK_BYTES = 1 << 22
SHARD_BYTES = 1 << 23
# A value's last bits may tell kinds of values apart.
CLASSES = 4


# Bits of one part of a bit field.
SEGMENT_BITS = 1 << 21


def _pack(array: np.ndarray, level: int = 1) -> bytes:
    """Compressed values, all first bytes before all second bytes and so on: bytes of one rank are alike."""
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
    return pa.Codec("zstd", compression_level=level).compress(planes.tobytes(), asbytes=True)


def _unpack(data: pa.Scalar, size: int, dtype) -> np.ndarray:
    """``size`` values of the type; ``data`` is what ``_pack`` gave."""
    width = np.dtype(dtype).itemsize
    raw = pa.decompress(data.as_buffer(), size * width, "zstd")
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, size).T).view(dtype).ravel()


def text_blocks(docs: DataFrame, doc_id: str, text: str, size: int = BLOCK_BYTES) -> DataFrame:
    """Store documents in blocks of ``size`` bytes: ``block, docs`` (their keys), ``bounds, texts``
    (compressed well, for they are stored and then sent once).

    Null texts count as empty.
    """
    keyed = docs.select(document_key(doc_id, text).alias("doc"), F.col(text).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1), size):
                data, bounds = text_bytes(texts)
                own = batch.column(0).slice(row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
                     pa.array([bounds]), pa.array([_pack(data, 9)], pa.binary())], names=["docs", "bounds", "texts"])

    doc_type = keyed.schema["doc"].dataType.simpleString()
    rows = keyed.mapInArrow(pack, f"docs array<{doc_type}>, bounds array<long>, texts binary")
    # The number is fixed by being stored.
    return materialize(rows.withColumn("block", F.monotonically_increasing_id()), purpose="blocks")


def block_texts(batch: pa.RecordBatch, row: int) -> pa.Array:
    """The texts of a block."""
    bounds = batch.column("bounds")[row].values
    data = pa.decompress(batch.column("texts")[row].as_buffer(), bounds[-1].as_py(), "zstd")
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, bounds.buffers()[1], data],
                                 offset=bounds.offset)


def count_shards(blocks: DataFrame) -> int:
    size = blocks.agg(F.sum(F.element_at("bounds", -1))).first()[0] or 0
    return 1 + size // SHARD_BYTES


def corpus_totals(blocks: DataFrame, shards: int,
                  values: Callable[[pa.Array, pa.Array], tuple[np.ndarray, np.ndarray]],
                  enough: int | None = None) -> DataFrame:
    """Totals of the values of every block: ``block, totals`` (one entry for each shard) and, in
    rows without a block, ``kinds`` and ``total`` of each shard.

    ``values(texts, docs)`` gives the block's sorted distinct 64-bit values and a count for each,
    which may be 0 to ask only. ``kinds`` is the number of distinct values with a total above 0, and
    ``total`` the sum of all counts, both for each class, the value modulo ``CLASSES``. Answers may stop
    at ``enough`` where the caller only asks whether a total reaches it.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value, count = values(block_texts(batch, row), batch.column("docs")[row].values)
                for shard, (a, b) in enumerate(shard_bounds(value, shards)):
                    if b > a:
                        # Gaps between sorted values are small, and compress.
                        gaps = np.diff(value[a:b], prepend=np.uint64(0))
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("block").slice(row, 1), pa.array([shard], pa.int32()),
                             pa.array([b - a], pa.int32()), pa.array([_pack(gaps)], pa.binary()),
                             pa.array([_pack(count[a:b].astype(np.int32))], pa.binary())],
                            names=["block", "shard", "size", "gaps", "counts"])

    def add(table: pa.Table) -> pa.Table:
        size = table["size"].to_pylist()
        value = np.concatenate([np.cumsum(_unpack(g, n, np.uint64)) for g, n in zip(table["gaps"], size, strict=True)])
        count = np.concatenate([_unpack(c, n, np.int32) for c, n in zip(table["counts"], size, strict=True)])
        order = np.argsort(value, kind="stable")
        value = value[order]
        new = np.append(True, value[1:] != value[:-1])
        total = np.add.reduceat(count[order].astype(np.int64), np.flatnonzero(new))
        kind = (value[new] % np.uint64(CLASSES)).astype(np.int64)
        answer = np.empty(len(value), np.int64)
        answer[order] = (total if enough is None else np.minimum(total, enough))[np.cumsum(new) - 1]
        parts = np.split(answer, np.cumsum(size)[:-1])
        return pa.table({
            "block": pa.concat_arrays([table["block"].combine_chunks(), pa.array([None], pa.int64())]),
            "shard": pa.concat_arrays([table["shard"].combine_chunks(), pa.array([None], pa.int32())]),
            "totals": pa.array([*map(_pack, parts), None], pa.binary()),
            "kinds": pa.array([None] * len(size) + [np.bincount(kind, total > 0, CLASSES).astype(np.int64)],
                              pa.list_(pa.int64())),
            "total": pa.array([None] * len(size) + [np.bincount(kind, total, CLASSES).astype(np.int64)],
                              pa.list_(pa.int64()))})

    sent = blocks.select("block", "docs", "bounds", "texts").mapInArrow(
        send, "block long, shard int, size int, gaps binary, counts binary")
    return materialize(sent.groupBy("shard").applyInArrow(
        add, "block long, shard int, totals binary, kinds array<long>, total array<long>"), purpose="totals")


def shard_bounds(value: np.ndarray, shards: int) -> list[tuple[int, int]]:
    """Where each shard's share of some sorted values begins and ends."""
    step = (1 << 64) // shards
    cuts = np.searchsorted(value, np.array([step * s for s in range(1, shards)], np.uint64))
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(value)], strict=True))


def with_totals(blocks: DataFrame, totals: DataFrame) -> DataFrame:
    """Blocks with their totals in one array ``answers``, sorted by shard."""
    answers = (totals.filter("block is not null").groupBy("block")
               .agg(F.array_sort(F.collect_list(F.struct("shard", "totals"))).alias("answers")))
    return blocks.join(answers, "block", "left").select("docs", "bounds", "texts", F.col("answers.totals").alias("answers"))


def block_totals(batch: pa.RecordBatch, row: int, value: np.ndarray, shards: int) -> np.ndarray:
    """The totals of a block's values, which must be those it sent."""
    size = [b - a for a, b in shard_bounds(value, shards) if b > a]
    answers = batch.column("answers")[row]
    parts = [_unpack(x, n, np.int64) for x, n in zip(answers.values if size else [], size, strict=True)]
    return np.concatenate([*parts, np.zeros(0, np.int64)])


class BitField:
    """Packed segments of a bit field. Broadcast, it arrives as one array of bytes; the driver never holds that."""

    def __init__(self, segments: list[tuple[int, bytes]], bits: int, size: int):
        self.parts = segments, bits, size

    def __reduce__(self) -> tuple:
        return join_segments, self.parts


def join_segments(segments: list[tuple[int, bytes]], bits: int, size: int) -> np.ndarray:
    field = np.zeros((bits // size, size // 8), np.uint8)
    for segment, data in segments:
        field[segment] = np.frombuffer(pa.decompress(data, size // 8, "zstd"), np.uint8)
    return field.ravel()


def repeated_bits(sets: DataFrame, find: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> BitField:
    """A bit field of fixed size that marks every 64-bit value that ``find`` gives twice or more.

    Values that share a bit are marked as well, so an unmarked value is unique for certain and a marked
    one may be. Only the numbers of bits travel, as sorted lists.
    """
    size = min(bits, SEGMENT_BITS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in find(batch):
                bit = np.sort((value % np.uint64(bits)).astype(np.uint32))
                cuts = np.searchsorted(bit, np.arange(0, bits + 1, size))
                part = np.flatnonzero(np.diff(cuts))
                lists = [_pack(np.diff(bit[cuts[p]:cuts[p + 1]] - p * size, prepend=0).astype(np.uint32))
                         for p in part.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.astype(np.int32)), pa.array(np.diff(cuts)[part].astype(np.int32)),
                     pa.array(lists, pa.binary())], names=["segment", "size", "gaps"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Batches come one by one, so a segment takes the same memory however much was sent.
        count = np.zeros(size, np.uint8)
        for batch in batches:
            lists = [np.cumsum(_unpack(gaps, n, np.uint32), dtype=np.int64)
                     for gaps, n in zip(batch.column("gaps"), batch.column("size").to_pylist(), strict=True)]
            own = np.bincount(np.concatenate(lists), minlength=size)
            count = np.minimum(count + np.minimum(own, 2), 2).astype(np.uint8)
            segment = batch.column("segment").slice(0, 1)
        yield pa.RecordBatch.from_arrays([segment, pa.array([_pack(np.packbits(count > 1))], pa.binary())],
                                         names=["segment", "bits"])

    parts = (sets.mapInArrow(send, "segment int, size int, gaps binary")
             .groupBy("segment").applyInArrow(mark, "segment int, bits binary"))
    return BitField([(segment, bytes(data)) for segment, data in parts.collect()], bits, size)


def marked(field: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Which values are marked in a bit field."""
    bit = value % np.uint64(len(field) * 8)
    return (field[(bit >> np.uint64(3)).astype(np.int64)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1 == 1
