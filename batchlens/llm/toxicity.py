"""Score texts for toxicity by their nearest labelled examples.

Examples and texts are TF-IDF vectors over all their words; those found more often in toxic
examples than chance would put them weigh more, the surer the more. The nearest examples by cosine
vote, the closer the more. How often a vote of a certain height is right is measured on the examples
themselves, each judged by the others, and this turns votes into probabilities.

The nearest examples are exact. Examples lie in blocks, and the index keeps the largest weight of each word
in each block, so blocks that can't hold a near example are passed over. Words that many examples have lie
in a dense table, so that one matrix product serves many texts; the others have postings.
"""

from __future__ import annotations

import gzip
import io
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from batchlens.llm.documents import free_name, id_bucket
from batchlens.llm.words import ALPHANUMERIC, slices, split_words
from batchlens.sources.tables import TableFolder, materialize

# Labelled texts that are learned from, a sample by a hash of the id where there are more, and the sum of
# their distinct words.
MAX_EXAMPLES = 12_000
MAX_WORDS = 5_000_000
NEIGHBOURS = 15
# A word in this share of the examples or more is common, and lies in the dense table.
COMMON = 0.1
# Standard deviations that toxic examples with a word may lie above chance before it weighs more.
SURE = 2.0
# Examples that share largest weights, and what sums may be off by.
BLOCK = 64
ROUNDING = 1e-4
# Texts compared at once, and bytes of text split into words at once.
ROWS = 64
RUN_BYTES = 1 << 19
# Tasks that judge the examples, and bytes of the index in one row.
JUDGES = 32
CHUNK = 1 << 22


class ExampleIndex:
    """Unit vectors of the examples, by word, with the largest weight of each word in each block of examples."""

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, examples: int, terms: int):
        self.examples = examples
        self.heads = np.arange(0, max(examples, 1), BLOCK)
        common = np.bincount(term, minlength=terms) >= max(COMMON * examples, 1)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.dense = np.zeros((np.count_nonzero(common), max(examples, 1)), np.float32)
        often = np.flatnonzero(common[term])
        self.dense[self.row[term[often]], example[often]] = weight[often]
        self.dense_top = np.maximum.reduceat(self.dense, self.heads, axis=1)
        rest = np.flatnonzero(~common[term])
        rest = rest[np.lexsort((example[rest], term[rest]))]
        self.postings = self._by_term(term[rest], terms), example[rest].astype(np.int32), weight[rest]
        term, block, weight = term[rest], example[rest] // BLOCK, weight[rest]
        head = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        top = np.maximum.reduceat(weight, head) if len(head) else weight
        self.posting_tops = self._by_term(term[head], terms), block[head].astype(np.int32), top

    @staticmethod
    def _by_term(term: np.ndarray, terms: int) -> np.ndarray:
        return np.append(0, np.cumsum(np.bincount(term, minlength=terms))).astype(np.int32)

    @staticmethod
    def _add(out: np.ndarray, lists: tuple, text: np.ndarray, term: np.ndarray, weight: np.ndarray) -> None:
        """Add the products of texts with posting lists."""
        first, column, value = lists
        low, size = first[term], first[term + 1] - first[term]
        bounds = np.searchsorted(text, np.arange(len(out) + 1))
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            n = size[a:b]
            posting = np.repeat(low[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
            out[i] += np.bincount(column[posting], value[posting] * np.repeat(weight[a:b], n), out.shape[1])

    def cosines(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, texts: int, k: int) -> np.ndarray:
        """The products of some texts with the examples, one row for each text.

        A block can't hold one of a text's ``k`` nearest if the sum of its largest weights stays below the
        ``k`` nearest found so far. A block that this rules out for all of these texts stays 0.
        """
        row = self.row[term]
        often = row >= 0
        own = np.zeros((texts, len(self.dense)), np.float32)
        own[text[often], row[often]] = weight[often]
        rare = text[~often], term[~often], weight[~often]
        bound = own @ self.dense_top
        self._add(bound, self.posting_tops, *rare)
        out = np.zeros((texts, self.examples), np.float32)
        self._add(out, self.postings, *rare)
        block = np.arange(self.examples) // BLOCK
        # The most promising block of each text first.
        first = np.isin(block, bound.argmax(axis=1))
        out[:, first] += own @ self.dense[:, :self.examples][:, first]
        found = out[:, first]
        least = np.partition(found, -k, axis=1)[:, -k] if found.shape[1] >= k else np.zeros(texts)
        open_blocks = (bound >= least[:, None] - ROUNDING).any(axis=0)
        rest = open_blocks[block] & ~first
        if rest.sum() > self.examples / 2:
            others = own @ self.dense[:, :self.examples]
            out[:, ~first] += others[:, ~first]
        else:
            out[:, rest] += own @ self.dense[:, :self.examples][:, rest]
            out[:, ~(rest | first)] = 0
        # Sums in another order differ in their last digits.
        return np.minimum(out.round(5), 1)


def nearest(cosine: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` examples with the largest cosines above 0, largest first and then by number."""
    least = np.partition(cosine, -k)[-k] if len(cosine) > k else 0
    near = np.flatnonzero((cosine >= least) & (cosine > 0))
    return near[np.lexsort((near, -cosine[near]))[:k]]


def calibrate(vote: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function from votes to shares of toxic examples that fits best (pool
    adjacent violators), with one clean and one toxic example added to soften both ends."""
    levels, place = np.unique(vote, return_inverse=True)
    runs: list[list[float]] = []
    for level, n, hits in zip(levels, np.bincount(place), np.bincount(place, toxic), strict=True):
        runs.append([level, n, hits])
        while len(runs) > 1 and runs[-2][2] * runs[-1][1] >= runs[-1][2] * runs[-2][1]:
            _, n, hits = runs.pop()
            runs[-1][1] += n
            runs[-1][2] += hits
    steps = np.array(runs).reshape(-1, 3)
    return steps[:, 0], (steps[:, 2] + steps[:, 2] / np.maximum(steps[:, 1], 1)) / (steps[:, 1] + 1)


def telling(hits: np.ndarray, n: np.ndarray, rate: float) -> np.ndarray:
    """What the weights of words are multiplied by, given in how many of their ``n`` examples are toxic.

    It is 1 up to SURE standard deviations above chance and grows with the square of what goes beyond.
    """
    rate = min(max(rate, 1e-9), 1 - 1e-9)
    deviation = (hits - n * rate) / np.sqrt(n * rate * (1 - rate))
    return 1 + np.maximum(deviation - SURE, 0) ** 2


class Examples:
    """The examples with all their words. ``MAX_EXAMPLES`` and ``MAX_WORDS`` bound its size."""

    def __init__(self, table: pa.Table, k: int):
        self.k = k
        lists, counts = table["terms"].combine_chunks(), table["counts"].combine_chunks().flatten().to_numpy()
        n, first, value = len(lists), lists.offsets.to_numpy(), lists.flatten().to_numpy()
        toxic = table["toxic"].to_numpy().astype(float)
        self.terms = np.unique(value)
        # There are millions of entries, so they are kept small and worked on in parts.
        parts = [(int(first[i]), int(first[min(i + 1000, n)])) for i in range(0, n, 1000)]
        example = np.repeat(np.arange(n, dtype=np.int32), np.diff(first))
        term = np.empty(len(value), np.int32)
        found, hits = np.zeros(len(self.terms), np.int64), np.zeros(len(self.terms), np.int64)
        for a, b in parts:
            term[a:b] = np.searchsorted(self.terms, value[a:b])
            np.add.at(found, term[a:b], 1)
            np.add.at(hits, term[a:b], toxic[example[a:b]].astype(np.int64))
        # The last weight is that of all words no example has.
        self.idf = 1 + np.log((1 + n) / (1 + np.append(found, 0)))
        self.idf[:-1] *= telling(hits, found, toxic.mean() if n else 0)
        weight = np.empty(len(value), np.float32)
        for a, b in parts:
            weight[a:b] = self.weigh(example[a:b], term[a:b], counts[a:b], n)
        # Examples with the same heaviest word lie side by side, so that few blocks hold what is near a text.
        heaviest = np.full(n, -1)
        order = np.lexsort((weight, example))
        last = order[first[1:][np.diff(first) > 0] - 1]
        heaviest[example[last]] = term[last]
        order = np.lexsort((heaviest, toxic))
        place = np.empty(n, np.int32)
        place[order] = np.arange(n)
        self.ids, self.toxic = table["id"].combine_chunks().take(pa.array(order)), toxic[order]
        digest = table["digest"].to_numpy()
        self.by_digest = np.argsort(digest)
        self.digest, self.by_digest = digest[self.by_digest], place[self.by_digest]
        self.index = ExampleIndex(place[example], term, weight, n, len(self.terms))

    def number(self, value: np.ndarray) -> np.ndarray:
        """The numbers of words; those no example has share the last."""
        at = np.searchsorted(self.terms, value)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == value[known]
        return np.where(known, at, len(self.terms))

    def weigh(self, text: np.ndarray, term: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
        weight = (1 + np.log(count)) * self.idf[term]
        return weight / np.sqrt(np.bincount(text, weight * weight, texts))[text]

    def with_digest(self, digest: np.ndarray) -> np.ndarray:
        """The examples that have the given digests, or -1."""
        at = np.searchsorted(self.digest, digest)
        same = at < len(self.digest)
        same[same] = self.digest[at[same]] == digest[same]
        return np.where(same, self.by_digest[np.where(same, at, 0)] if len(self.digest) else -1, -1)

    def votes(self, text: np.ndarray, value: np.ndarray, count: np.ndarray, digest: np.ndarray) -> Iterator[tuple]:
        """For each text, given as its words and their counts, the share of toxic votes, or -1 without any, and
        the examples that voted with their cosines. An example with the text's own digest has no vote."""
        term = self.number(value)
        weight = self.weigh(text, term, count, len(digest))
        without = self.with_digest(digest)
        for low in range(0, len(without), ROWS):
            left = without[low:low + ROWS]
            a, b = np.searchsorted(text, np.array([low, low + len(left)], text.dtype))
            known = a + np.flatnonzero(term[a:b] < len(self.terms))
            cosines = self.index.cosines(text[known] - low, term[known], weight[known], len(left), self.k + 1)
            out = np.flatnonzero(left >= 0)
            cosines[out, left[out]] = 0
            for row in cosines:
                near = nearest(row, self.k)
                cosine = row[near].astype(float)
                say = 1 / (1.05 - cosine)
                yield float((say * self.toxic[near]).sum() / say.sum()) if len(near) else -1.0, near, cosine


def pack(value: object) -> bytes:
    """The value, compressed. It is never held whole in a form between the two; nor is it by ``unpack``."""
    out = io.BytesIO()
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1) as file:
        pickle.dump(value, file, protocol=5)
    return out.getvalue()


def unpack(data: bytes | bytearray) -> object:
    with gzip.GzipFile(fileobj=io.BytesIO(data)) as file:
        return pickle.load(file)


class Packed:
    """A packed object, which is only unpacked on the executors that receive it."""

    def __init__(self, data: bytes | bytearray):
        self.data = data

    def __reduce__(self) -> tuple:
        return unpack, (self.data,)


class Model:
    """Examples for the executors, and how often a vote of each height is right."""

    def __init__(self, examples: Broadcast, id_type: DataType, levels: np.ndarray, chance: np.ndarray):
        self.examples, self.id_type, self.levels, self.chance = examples, id_type, levels, chance


def chances(vote: np.ndarray, levels: np.ndarray, chance: np.ndarray) -> np.ndarray:
    if not len(levels):
        return np.zeros(len(vote))
    return chance[np.maximum(np.searchsorted(levels, vote, side="right") - 1, 0)]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each text: text number, word and count."""
    found = split_words(texts, ALPHANUMERIC)
    text, value = found.text, found.hashes().view(np.int64)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    head = np.flatnonzero(new)
    return text[head], value[head], np.diff(head, append=len(text))


def _lists(text: np.ndarray, values: np.ndarray, texts: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)),
                                    pa.array(values))


def labelled_examples(docs: DataFrame, labels: DataFrame, max_examples: int, doc_id: str, text: str,
                      label: str) -> DataFrame:
    """Distinct labelled texts with their words: ``digest, toxic, id, terms, counts``."""
    known = (labels.filter(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
             .groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("toxic")))
    share = min(1.0, max_examples / max(known.count(), 1))
    sample = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The sample is bounded by max_examples, so it can be sent to every task.
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(sample), "id").select("id", "toxic", F.xxhash64("text").alias("digest"), "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(3)):
                text, value, count = _terms(texts)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(row, len(texts)) for c in range(3)],
                     _lists(text, value, len(texts)), _lists(text, count.astype(np.int32), len(texts))],
                    names=["id", "toxic", "digest", "terms", "counts"])

    id_type = rows.schema["id"].dataType.simpleString()
    cut_rows = rows.mapInArrow(cut, f"id {id_type}, toxic int, digest long, terms array<long>, counts array<int>")
    return (cut_rows.groupBy("digest").agg(F.max(F.struct("toxic", "id", "terms", "counts")).alias("x"))
            .select("digest", "x.*"))


def learn(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, max_words: int = MAX_WORDS,
          k: int = NEIGHBOURS, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn from the labelled documents, or from a sample of ``max_examples`` of them that have ``max_words``
    distinct words, each text's counted apart. Copies of a text count once.

    Executors build the index and judge every example by the others; the driver passes the index on.
    """
    examples = labelled_examples(docs, labels, max_examples, doc_id, text, label)
    # The sample is bounded, so one task can add up its words.
    so_far = F.sum(F.size("terms")).over(Window.orderBy("digest").rowsBetween(Window.unboundedPreceding, 0))
    examples = materialize(examples.withColumn("so_far", so_far).filter(F.col("so_far") <= max_words).drop("so_far"),
                           purpose="examples")

    def build(table: pa.Table) -> pa.Table:
        data = pack(Examples(table.sort_by("digest"), k))
        cuts = range(0, len(data), CHUNK)
        return pa.table({"data": pa.array([data[i:i + CHUNK] for i in cuts], pa.binary())})

    data = bytearray()
    for part in examples.groupBy().applyInArrow(build, "data binary").toLocalIterator():
        data += part.data
    sent = docs.sparkSession.sparkContext.broadcast(Packed(data or pack(Examples(examples.limit(0).toArrow(), k))))
    del data

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digest, toxic, terms, counts = batch.columns
            text = np.repeat(np.arange(len(terms)), np.diff(terms.offsets.to_numpy()))
            found = sent.value.votes(text, terms.flatten().to_numpy(), counts.flatten().to_numpy(), digest.to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([vote for vote, _, _ in found], pa.float64()), toxic], names=["vote", "toxic"])

    votes = (examples.select("digest", "toxic", "terms", "counts").repartition(JUDGES)
             .mapInArrow(judge, "vote double, toxic int").toArrow())
    levels, chance = calibrate(votes["vote"].to_numpy(), votes["toxic"].to_numpy().astype(float))
    return Model(sent, examples.schema["id"].dataType, levels, chance)


def score_documents(docs: DataFrame, model: Model, text: str = "text", score: str = "score",
                    evidence: str = "evidence") -> DataFrame:
    """Add ``score`` (the probability that a text is toxic) and ``evidence`` (the three nearest
    examples: ``id, cosine, toxic``) to documents.

    Columns of these names are replaced. A text is never judged by an example with the same text.
    One that shares no word with an example, null and empty texts included, gets the lowest score, and
    no evidence.
    """
    docs = docs.drop(score, evidence)
    sent, levels, chance = model.examples, model.levels, model.chance
    digest = free_name(docs, "_digest")
    near = F.array(F.struct(F.lit(None).cast(model.id_type).alias("id"), F.lit(0.0).alias("cosine"), F.lit(0).alias("toxic")))
    schema = docs.withColumns({score: F.lit(0.0), evidence: near}).schema
    at = docs.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = sent.value
        for batch in batches:
            own = batch.column(batch.num_columns - 1).to_numpy()
            for row, texts in slices(batch.column(at), RUN_BYTES):
                n = len(texts)
                found = list(examples.votes(*_terms(texts), own[row:row + n]))
                vote = np.array([v for v, _, _ in found])
                near = [(ids[:3], cosine[:3]) for _, ids, cosine in found]
                size = np.append(0, [len(ids) for ids, _ in near])
                ids, cosine = (np.concatenate(x) for x in zip(*near, strict=True))
                found = pa.StructArray.from_arrays(
                    [examples.ids.take(pa.array(ids)), pa.array(cosine), pa.array(examples.toxic[ids].astype(np.int32))],
                    names=["id", "cosine", "toxic"])
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(size).astype(np.int32)), found)
                columns = [c.slice(row, n) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(chances(vote, levels, chance)), lists],
                                                 names=schema.names)

    return docs.withColumn(digest, F.xxhash64(text)).mapInArrow(judge, schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document: ``doc_id, held_out, score, predicted, evidence``.

    Labels are learned from the documents that are not held out; a fifth is, by a hash of the id.
    """
    tables = TableFolder(spark, data_dir)
    docs = tables.table("documents").select("doc_id", "text")
    labels = tables.table("labels").select("doc_id", "toxic")
    model = learn(docs, labels.filter(id_bucket(F.col("doc_id"), 5) != 0))
    return score_documents(docs, model).select(
        "doc_id", (id_bucket(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
