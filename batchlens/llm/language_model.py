"""Score texts by a word n-gram model in the form of a weighted backoff automaton.

Every n-gram seen in training is a state. Reading a word follows the arc to the n-gram that the word
makes with the state's context; where there is none, a failure arc leads to the next shorter context
and charges the weight of backing off. One pass from left to right carries the state along and adds up
log-probabilities.

The model grows with the corpus and is never gathered. A block of texts learns the counts of its own
n-grams, and these are all the states its texts can reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.documents import id_bucket
from batchlens.llm.lookup import (CLASSES, block_texts, block_totals, corpus_totals, count_shards, text_blocks,
                                  with_totals)
from batchlens.llm.words import NON_SPACE, mix, split_words
from batchlens.sources.tables import TableFolder

ORDER = 3
# Words' worth of belief in the shorter context, and the count added to every single word.
PRIOR = 20.0
ADDED = 0.1
# Distance of the values of n-grams of two and more words.
GRAM_STEP = 1 << 8
END = mix(np.array([1], np.uint64))[0]


def token_grams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Values of the 1- to ``order``-grams that end at each token, and the texts' bounds in tokens.

    Tokens are lower-cased words and one end for each text. An n-gram that would begin before its text
    has the value of the longest one that does not.
    """
    words = split_words(texts, NON_SPACE)
    first = words.first + np.arange(len(words.first))
    token = np.empty(first[-1], np.uint64)
    token[first[1:] - 1] = END
    inside = np.ones(len(token), bool)
    inside[first[1:] - 1] = False
    token[inside] = words.hashes()
    place = np.arange(len(token)) - np.repeat(first[:-1], np.diff(first))
    grams = [token]
    for n in range(1, order):
        longer = grams[-1].copy()
        at = np.flatnonzero(place >= n)
        longer[at] = mix(grams[-1][at] ^ mix(token[at - n] + np.uint64(n)))
        grams.append(longer)
    return grams, first


def walk(counts: np.ndarray, first: np.ndarray, size: int, kinds: int) -> np.ndarray:
    """The log10-probability of each text.

    ``counts[n, i]`` is how often training saw the (n+1)-gram that ends at token ``i``, ``size`` and
    ``kinds`` the number of all and of distinct training tokens. With ``k`` words of context a word has
    the probability (count + PRIOR * p) / (context + PRIOR), where ``p`` is that with one word less; for
    an unseen n-gram this is the failure arc's weight times ``p``.
    """
    order, tokens = counts.shape
    place = np.arange(tokens) - np.repeat(first[:-1], np.diff(first))
    # The state after a token is the longest n-gram that ends there and was seen. Its counts tell it, so all
    # states of a block are known at once, and each token is read in the state before it.
    state = np.zeros(tokens, np.int64)
    for k in range(1, order):
        state[(counts[k - 1] > 0) & (state == k - 1) & (place >= k - 1)] = k
    context = np.where(place > 0, np.roll(state, 1), 0)
    chance = (counts[0] + ADDED) / (size + ADDED * (kinds + 1))
    for k in range(1, order):
        longer = (counts[k] + PRIOR * chance) / (np.roll(counts[k - 1], 1) + PRIOR)
        chance = np.where(context >= k, longer, chance)
    return np.add.reduceat(np.log10(chance), first[:-1])


def score_texts(docs: DataFrame, learn: Callable[[Column], Column], order: int = ORDER, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """One row per document: ``doc`` (see ``document_key``), ``n_tokens, n_known`` (seen in training),
    ``train_tokens, base_score`` and ``score``.

    The model learns from the documents whose id meets the condition ``learn``. ``base_score`` uses
    single words only. Null texts count as empty: their one token is the end.
    """
    marked = F.transform("docs", lambda d: F.struct(
        d.alias("doc"), F.coalesce(learn(d["id"]), F.lit(False)).alias("learn")))
    blocks = text_blocks(docs, doc_id, text).withColumn("docs", marked)
    shards = count_shards(blocks)

    def distinct(texts: pa.Array, docs: pa.Array) -> tuple[np.ndarray, ...]:
        """Distinct n-grams with their counts in training, the number of each token's n-grams among
        them, and the texts' bounds in tokens."""
        grams, first = token_grams(texts, order)
        used = np.repeat(docs.field("learn").to_numpy(zero_copy_only=False), np.diff(first))
        place = np.arange(len(used)) - np.repeat(first[:-1], np.diff(first))
        # The number of words is the value's class, so the totals tell words from longer n-grams.
        # Longer n-grams are many, and are told apart by 56 bits to send less.
        value = np.concatenate([gram & ~np.uint64(GRAM_STEP - 1 if n else CLASSES - 1) | np.uint64(n)
                                for n, gram in enumerate(grams)])
        count = np.concatenate([used & (place >= n) for n in range(order)])
        value, number = np.unique(value, return_inverse=True)
        return value, np.bincount(number, count, len(value)), number.reshape(order, -1), first

    totals = corpus_totals(blocks, shards, lambda texts, docs: distinct(texts, docs)[:2])
    known = totals.agg(F.sum(F.col("kinds")[0]).alias("kinds"), F.sum(F.col("total")[0]).alias("size")).first()
    kinds, size = known["kinds"] or 0, known["size"] or 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs = batch.column("docs")[row].values
                value, _, number, first = distinct(block_texts(batch, row), docs)
                counts = block_totals(batch, row, value, shards)[number]
                base = np.log10((counts[0] + ADDED) / (size + ADDED * (kinds + 1)))
                yield pa.RecordBatch.from_arrays(
                    [docs.field("doc"), pa.array(np.diff(first)),
                     pa.array(np.add.reduceat((counts[0] > 0).astype(np.int64), first[:-1])),
                     pa.array(np.full(len(docs), size, np.int64)), pa.array(np.add.reduceat(base, first[:-1])),
                     pa.array(walk(counts, first, size, kinds))],
                    names=["doc", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    doc_type = blocks.schema["docs"].dataType.elementType["doc"].dataType.simpleString()
    return with_totals(blocks, totals).mapInArrow(
        score, f"doc {doc_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document, learned from nine tenths of them by a hash of the id."""
    docs = TableFolder(spark, data_dir).table("documents").select("doc_id", "text")
    return score_texts(docs, lambda doc_id: id_bucket(doc_id, 10) != 0).select(
        F.col("doc.id").alias("doc_id"), (id_bucket(F.col("doc.id"), 10) == 0).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")
