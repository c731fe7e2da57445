"""Encode texts as subword pieces of a SentencePiece model, and decode them.

A word's possible pieces form a lattice: an edge for every substring that is a piece. The best path
through it has the largest sum of piece scores. For the words that a corpus uses most, Spark builds
the lattice as a relation: substrings of bounded length are exploded, joined to the piece table and
grouped by word, and a higher-order ``aggregate`` folds the edges into the best path. The result is a
dictionary of bounded size that every task holds. Words beyond it go through the same lattice inside
the task that meets them, so texts never move.

Texts are handled as UTF-8 bytes. A byte that belongs to no piece is a byte piece, so every text can
be encoded, and decoding gives it back exactly.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from batchlens.llm.documents import free_name
from batchlens.llm.words import _BYTE_VALUE, mix, powers, slices, text_bytes
from batchlens.sources.tables import TableFolder

# Words in the dictionary, and the longest of them in bytes.
DICTIONARY = 1 << 16
LONGEST = 64
# Bytes of text, and of words outside of the dictionary, that are worked on at once.
RUN_BYTES = 1 << 20
LATTICE_BYTES = 1 << 17
# Scores are whole numbers, so that equal paths tie exactly wherever they are added up.
UNIT = 10_000
BYTE_SCORE = -30 * UNIT


@dataclass
class Pieces:
    """A piece table: the bytes, id and score of each piece, sorted by hash."""

    content: list[bytes]
    ids: np.ndarray
    scores: np.ndarray

    def __post_init__(self):
        self.longest = max(map(len, self.content))
        hashes = hash_all(self.content)
        order = np.argsort(hashes)
        self.hashes, self.ids, self.scores = hashes[order], self.ids[order], self.scores[order]
        self.content = [self.content[i] for i in order]

    def by_id(self) -> list[bytes]:
        """The bytes of each piece at the place of its id."""
        found = dict(zip(self.ids.tolist(), self.content, strict=True))
        return [found.get(i, b"") for i in range(max(found) + 1)]


def load_pieces(model_file: str) -> Pieces:
    """The pieces of a SentencePiece model, with blanks in place of the model's blank mark.

    A BPE model ranks its pieces and gives no probabilities. By Zipf's law the piece of rank r is taken
    to have a probability in proportion to 1 / (r + 2). Pieces with a blank after another character or
    with a line break are left out: no word holds them.
    """
    model = SentencePieceProcessor(model_file=model_file)
    found: dict[bytes, tuple[int, int]] = {}
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            continue
        if model.is_byte(i):
            content, score = bytes([int(model.id_to_piece(i)[3:5], 16)]), BYTE_SCORE
        else:
            content = model.id_to_piece(i).replace("▁", " ").encode()
            score = model.get_score(i)
            score = round(UNIT * (-math.log(2 - score) if score == int(score) else score))
        if (b" " in content.lstrip(b" ") or b"\n" in content) and len(content) > 1:
            continue
        if content not in found or found[content][1] < score:
            found[content] = i, score
    return Pieces(list(found), np.array([x[0] for x in found.values()]), np.array([x[1] for x in found.values()]))


def hash_spans(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit value for each span of bytes, the same for equal content."""
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[:-1], out=total[1:])
    return mix((total[start + size] - total[start]) * inverse[start] + size.astype(np.uint64))


def hash_all(content: list[bytes]) -> np.ndarray:
    size = np.array([len(c) for c in content], np.int64)
    return hash_spans(np.frombuffer(b"".join(content), np.uint8), np.cumsum(size) - size, size)


def cut_words(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words begin: at each text, at a blank after another character, and at and after a line
    break. No piece reaches over such a place."""
    begins = np.zeros(len(data) + 1, bool)
    begins[bounds[:-1]] = True
    blank, line = data == 32, data == 10
    begins[1:-1] |= (blank[1:] & ~blank[:-1]) | line[1:] | line[:-1]
    return np.flatnonzero(begins[:-1])


def best_paths(data: np.ndarray, start: np.ndarray, size: np.ndarray, pieces: Pieces) -> pa.ListArray:
    """The piece ids of each word, found step by step for all words at once."""
    words = len(start)
    # Words side by side, so that a place is a number in one range.
    offset = np.cumsum(size) - size
    place = np.arange(size.sum())
    word = np.repeat(np.arange(words), size)
    own = data[place - offset[word] + start[word]]
    left = (offset + size)[word] - place
    edges = []
    power, inverse = powers(len(own) + 1)
    total = np.zeros(len(own) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[own] * power[:-1], out=total[1:])
    for length in range(1, min(pieces.longest, int(size.max(initial=0))) + 1):
        at = np.flatnonzero(left >= length)
        value = mix((total[at + length] - total[at]) * inverse[at] + np.uint64(length))
        number = np.minimum(np.searchsorted(pieces.hashes, value), len(pieces.hashes) - 1)
        hit = pieces.hashes[number] == value
        edges.append(np.stack([at[hit] + length - offset[word[at[hit]]], word[at[hit]], at[hit], number[hit]]))
    end, word, begin, number = np.concatenate([np.zeros((4, 0), np.int64), *edges], axis=1)
    order = np.lexsort((begin, word, end))
    end, word, begin, number = end[order], word[order], begin[order], number[order]
    # best[p] is the best score of the word up to place p; each word has one place more than bytes.
    shift = np.arange(words)
    best = np.zeros(len(own) + words, np.int64)
    via = np.full(len(best), -1)
    cuts = np.searchsorted(end, np.arange(1, size.max(initial=0) + 2))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        w = word[a:b]
        score = best[begin[a:b] + w] + pieces.scores[number[a:b]]
        first = np.lexsort((begin[a:b], -score, w))
        first = first[np.append(True, w[first][1:] != w[first][:-1])] if b > a else first
        target = begin[a:b][first] + w[first] + (end[a:b] - begin[a:b] + offset[w])[first]
        best[target], via[target] = score[first], first + a
    # Walk back from the end of all words together.
    steps, at, alive = [], offset + size + shift, np.flatnonzero(size > 0)
    while len(alive):
        edge = via[at[alive]]
        steps.append((alive, pieces.ids[number[edge]]))
        at[alive] = begin[edge] + alive
        alive = alive[at[alive] > offset[alive] + alive]
    owner = np.concatenate([np.zeros(0, np.int64), *[s[0] for s in steps]][::-1])
    ids = np.concatenate([np.zeros(0, np.int64), *[s[1] for s in steps]][::-1])
    order = np.argsort(owner, kind="stable")
    bounds = np.append(0, np.cumsum(np.bincount(owner, minlength=words)))
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids[order].astype(np.int32)))


def frequent_words(texts: DataFrame, limit: int) -> DataFrame:
    """About the ``limit`` most frequent words of a column of texts, as binary ``word``. Words that are
    rare in every run of texts are not counted; any choice of words gives the same encoding."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, run in slices(batch.column(0)):
                data, bounds = text_bytes(run)
                start = cut_words(data, bounds)
                size = np.diff(start, append=len(data))
                _, first, n = np.unique(hash_spans(data, start, size), return_index=True, return_counts=True)
                often = (n > 3) & (size[first] <= LONGEST)
                words = [data[a:a + b].tobytes() for a, b in zip(start[first[often]], size[first[often]], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n[often])], names=["word", "n"])

    return (texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "word").limit(limit).select("word"))


def lattice_paths(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``word, ids``: the best path of each distinct binary ``word`` of 1 to ``LONGEST`` bytes."""
    spark = words.sparkSession
    table = spark.createDataFrame(pa.table({"piece": pa.array(pieces.content, pa.binary()), "id": pieces.ids.astype(np.int32),
                                            "score": pieces.scores}))
    size = F.octet_length("word")
    edges = (words.withColumn("start", F.explode(F.sequence(F.lit(0), size - 1)))
             .withColumn("length", F.explode(F.sequence(F.lit(1), F.least(F.lit(pieces.longest), size - F.col("start")))))
             .withColumn("piece", F.expr("substring(word, start + 1, length)"))
             # The piece table belongs to the model and does not grow with the texts.
             .join(F.broadcast(table), "piece")
             .groupBy("word")
             .agg(F.array_sort(F.collect_list(F.struct((F.col("start") + F.col("length")).alias("stop"), "start",
                                                       "score", "id"))).alias("edges")))
    # One entry for each place of the word: the best score so far, and its pieces.
    begin = "named_struct('score', 0L, 'ids', cast(array() AS array<int>))"
    fold = f"""
        aggregate(edges, array_repeat({begin}, octet_length(word) + 1), (best, e) -> transform(best, (x, at) ->
            if(at = e.stop AND (size(x.ids) = 0 OR best[e.start].score + e.score > x.score),
               named_struct('score', best[e.start].score + e.score, 'ids', array_append(best[e.start].ids, e.id)),
               x)), best -> element_at(best, -1).ids)"""
    return edges.select("word", F.expr(fold).alias("ids"))


def paths_in_parts(data: np.ndarray, start: np.ndarray, size: np.ndarray, pieces: Pieces) -> pa.Array:
    """``best_paths`` of any number of words, worked on in parts, as each byte has several edges."""
    cuts = np.flatnonzero(np.diff((np.cumsum(size) - size) // LATTICE_BYTES)) + 1
    return pa.concat_arrays([best_paths(data, a, b, pieces) for a, b in zip(np.split(start, cuts), np.split(size, cuts), strict=True)])


def join_pieces(ids: pa.ListArray, content: list[bytes]) -> list[str | None]:
    """The text that each list of piece ids stands for."""
    texts = []
    for row in ids:
        text = None
        if row.is_valid:
            known = row.values.to_numpy(zero_copy_only=False)
            known = known[(known >= 0) & (known < len(content))].astype(np.int64)
            text = b"".join([content[i] for i in known.tolist()]).decode(errors="replace").removeprefix(" ")
        texts.append(text)
    return texts


def encode(docs: DataFrame, pieces: Pieces, text: str = "text", dictionary: int = DICTIONARY,
           restored: str | None = None) -> DataFrame:
    """Add ``piece_ids`` to documents, replacing a column of that name, and if ``restored`` names one a column
    that says whether decoding the pieces gives the text back.

    A blank is put before a text, as the model does, and ``decode`` takes it away. Of equally good paths
    the one with the longest last piece wins, then the longest before it. Empty texts have no pieces, and
    null texts a null list.
    """
    docs = docs.drop("piece_ids", *([restored] if restored else []))
    at_text = docs.columns.index(text)
    spaced = free_name(docs, "_spaced")
    docs = docs.withColumn(spaced, F.when(F.col(text) != "", F.concat(F.lit(" "), text)).otherwise(F.col(text)))
    known = lattice_paths(frequent_words(docs.select(spaced), dictionary), pieces).toArrow()
    value = hash_all(known["word"].to_pylist())
    order = np.argsort(value)
    sent = docs.sparkSession.sparkContext.broadcast(
        (pieces, value[order], known["ids"].combine_chunks().take(pa.array(order))))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, value, paths = sent.value
        content = pieces.by_id()
        for batch in batches:
            for row, texts in slices(batch.column(batch.num_columns - 1), RUN_BYTES):
                data, bounds = text_bytes(texts)
                start = cut_words(data, bounds) if len(data) else np.zeros(0, np.int64)
                size = np.diff(start, append=len(data))
                own, first, number = np.unique(hash_spans(data, start, size), return_index=True, return_inverse=True)
                at = np.minimum(np.searchsorted(value, own), max(len(value) - 1, 0))
                held = value[at] == own if len(value) else np.zeros(len(own), bool)
                rest = first[~held]
                both = pa.concat_arrays([paths.take(pa.array(at[held])), paths_in_parts(data, start[rest], size[rest], pieces)])
                place = np.empty(len(own), np.int64)
                place[held], place[~held] = np.arange(held.sum()), np.arange(len(rest)) + held.sum()
                words = both.take(pa.array(place[number]))
                ends = words.offsets.to_numpy()[np.searchsorted(start, bounds)]
                lists = pa.ListArray.from_arrays(pa.array(ends), words.values, mask=texts.is_null())
                columns = [*[c.slice(row, len(texts)) for c in batch.columns[:-1]], lists]
                if restored:
                    same = zip(join_pieces(lists, content), columns[at_text].to_pylist(), strict=True)
                    columns.append(pa.array([a == b for a, b in same], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = docs.drop(spaced).withColumn("piece_ids", F.lit(None).cast("array<int>")).schema
    if restored:
        schema = schema.add(restored, "boolean")
    return docs.mapInArrow(split, schema)


def decode(docs: DataFrame, pieces: Pieces, piece_ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """Add the text that a column of piece ids stands for. Ids without a piece add nothing; bytes that
    make no character are replaced by the replacement character. Null lists give null."""
    docs = docs.drop(into)
    sent = docs.sparkSession.sparkContext.broadcast(pieces.by_id())
    at = docs.columns.index(piece_ids)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(into, pa.array(join_pieces(batch.column(at), sent.value), pa.string()))

    return docs.mapInArrow(join, docs.withColumn(into, F.lit(None).cast("string")).schema)


def model_path(model_file: str | None = None) -> str:
    """The given file, or the piece model in the folder that TOKENIZER_DIR names."""
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's pieces, and whether decoding gives its text back: ``doc_id, n_pieces,
    piece_ids, restored``."""
    pieces = load_pieces(model_path(model_file))
    docs = TableFolder(spark, data_dir).table("documents").select("doc_id", "text")
    return encode(docs, pieces, restored="restored").select(
        "doc_id", F.coalesce(F.array_size("piece_ids"), F.lit(0)).alias("n_pieces"), "piece_ids", "restored")
