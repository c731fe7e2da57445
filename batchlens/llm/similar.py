"""Link documents that share most of their word sequences, and name each linked class.

Two documents are linked when their sets of ``size``-word shingles have a Jaccard similarity of
3/4 or more. Order the shingles of all documents in one way, rare ones first: then two linked
documents share a shingle among the first quarter of each, their prefixes.

Documents with the same prefix and set size form one group, so copies cost one group however
many they are. Groups that share a prefix shingle are candidates. Candidates are gathered into
clusters through the smallest group of each shingle, which takes one pair for each group and
shingle and not one for each two groups. Inside a cluster the members' sets are compared, but
never two that are linked already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.documents import document_key, free_name
from batchlens.llm.lookup import block_texts, block_totals, corpus_totals, count_shards, text_blocks, with_totals
from batchlens.llm.words import NON_SPACE, mix, shingles, slices, split_words
from batchlens.operators.graph import connected_components
from batchlens.operators.relational import broadcast_if_small
from batchlens.sources.tables import TableFolder, materialize

SHINGLE = 5
# Bits of a shingle's hash by which documents are counted. Shingles that agree in them have one count, which
# only touches the order, and any order gives the same result.
COUNTED = ~np.uint64((1 << 24) - 1)
# Shingles compared in one task. A cluster with more is compared in parts, two at a time.
TILE = 2_000_000


def text_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    value, first = shingles(split_words(texts, NON_SPACE), size)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        own = np.sort(value[a:b])
        sets.append(own[np.append(True, own[1:] != own[:-1])] if b - a > 1 else own)
    return sets


def prefix_length(n: int) -> int:
    """How many first shingles of a set of ``n`` every linked set shares one of."""
    return n - -(-3 * n // 4) + 1 if n else 0


def _described(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """Members ``doc, n_shingles, digest, grp`` of all documents. The first copy in a block that shares a prefix
    shingle with others also has its ``text``, and the first of its group those shingles, ``repeats``.

    Every block learns how many documents have each of its shingles, so the order is that of the whole
    corpus however large it is. Most documents have enough shingles of their own to fill their prefix,
    and need no comparison at all.
    """
    blocks = text_blocks(docs, doc_id, text)
    shards = count_shards(blocks)

    def distinct(sets: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        return np.unique(np.concatenate(sets) & COUNTED, return_inverse=True, return_counts=True)

    def ask(texts: pa.Array, _: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        value, _, count = distinct(text_sets(texts, size))
        return value, count

    def name(values: np.ndarray, n: int) -> int:
        with np.errstate(over="ignore"):
            return int(mix(np.array([mix(values).sum() + np.uint64(n)]))[0].view(np.int64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts = block_texts(batch, row)
                sets = text_sets(texts, size)
                value, number, _ = distinct(sets)
                often = np.split(block_totals(batch, row, value, shards)[number], np.cumsum([len(s) for s in sets])[:-1])
                digests, groups, repeats, first = [], [], [], []
                copies, listed = set(), set()
                for own, count in zip(sets, often, strict=True):
                    order = np.argsort(count, kind="stable")[:prefix_length(len(own))]
                    digests.append(name(own, 0) if len(own) else None)
                    groups.append(name(own[order], len(own)) if len(own) else None)
                    shared = own[order[count[order] > 1]]
                    first.append(len(shared) > 0 and digests[-1] not in copies)
                    repeats.append(shared.view(np.int64) if len(shared) and groups[-1] not in listed else None)
                    copies.add(digests[-1])
                    listed.add(groups[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("docs")[row].values, pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests, pa.int64()), pa.array(groups, pa.int64()),
                     pa.array(repeats, pa.list_(pa.int64())),
                     pc.if_else(pa.array(first, pa.bool_()), texts, None).cast(pa.binary())],
                    names=["doc", "n_shingles", "digest", "grp", "repeats", "text"])

    doc_type = blocks.schema["docs"].dataType.elementType.simpleString()
    return with_totals(blocks, corpus_totals(blocks, shards, ask)).mapInArrow(
        describe, f"doc {doc_type}, n_shingles long, digest long, grp long, repeats array<long>, text binary")


def linked_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """The classes that pairs of sets with a Jaccard similarity of 3/4 or more connect: each set
    but the first of its class, paired with that first one."""
    size = np.array([len(s) for s in sets])
    first = np.append(0, np.cumsum(size))
    values, ids, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(values))
    shared = np.empty(len(values), bool)
    shared[rank] = often > 1
    ids = rank[ids]
    prefixes = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        ids[a:b].sort()
        prefixes.append(ids[a:a + prefix_length(b - a)])
    owner = np.repeat(np.arange(len(sets)), [len(p) for p in prefixes])
    flat = np.concatenate(prefixes)
    order = np.argsort(flat, kind="stable")
    posting, start = owner[order], np.searchsorted(flat[order], np.arange(len(values) + 1))
    label, mark = np.arange(len(sets)), np.zeros(len(values), bool)
    for x, prefix in enumerate(prefixes):
        lists = [posting[start[p]:start[p + 1]] for p in prefix[shared[prefix]].tolist()]
        if not lists:
            continue
        near = np.zeros(len(sets), bool)
        for others in lists:
            near[others] = True
        near &= (label != label[x]) & (4 * np.minimum(size, size[x]) >= 3 * np.maximum(size, size[x]))
        mark[ids[first[x]:first[x + 1]]] = True
        for y in np.flatnonzero(near).tolist():
            if label[y] != label[x]:
                common = np.count_nonzero(mark[ids[first[y]:first[y + 1]]])
                if 7 * common >= 3 * (size[x] + size[y]):
                    label[label == label[y]] = label[x]
        mark[ids[first[x]:first[x + 1]]] = False
    _, lead, own = np.unique(label, return_index=True, return_inverse=True)
    return [(x, y) for x, y in enumerate(lead[own].tolist()) if x != y]


def _compare(texts: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """Pairs ``id, fr`` that connect linked digests of ``candidates`` (``doc, digest, n_shingles, cluster``), whose
    texts are among ``texts`` (``doc, text``)."""
    weight = candidates.groupBy("cluster").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("sets"))
    weight = materialize(weight.filter("sets > 1"), purpose="clusters")
    homes = 1 + (weight.agg(F.sum("weight")).first()[0] or 0) // TILE
    parts = F.ceil(F.col("weight") / TILE).cast("int")
    part = F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")
    placed = (candidates.join(weight.select("cluster", parts.alias("parts")), "cluster")
              .withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("doc", "digest", "cluster",
                      # Small clusters share a task; a large one has a task for each two parts.
                      F.when(F.col("parts") == 1, F.pmod("cluster", F.lit(homes))).otherwise(F.col("cluster"))
                      .alias("home"),
                      F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        cluster, digest = table["cluster"].to_numpy(), table["digest"].to_numpy()
        sets = [s for _, run in slices(table["text"]) for s in text_sets(run, size)]
        order = np.lexsort((digest, cluster))
        cuts = np.flatnonzero(np.diff(cluster[order])) + 1
        links = []
        for own in np.split(order, cuts):
            links += [(digest[own[a]], digest[own[b]]) for a, b in linked_sets([sets[i] for i in own])]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"id": pairs[:, 0], "fr": pairs[:, 1]})

    return (texts.join(placed, "doc").select("home", "low", "high", "cluster", "digest", "text")
            .groupBy("home", "low", "high").applyInArrow(compare, "id long, fr long"))


def similar_classes(docs: DataFrame, size: int = SHINGLE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc`` (see ``document_key``), its id, ``n_shingles``,
    ``component_id``, the smallest id of all documents that links lead to, its own included, and
    ``first_doc``, the first of these documents by id and text, those without an id last.

    Words are what blanks, tabs and line breaks separate, with A-Z in lower case. A text of fewer
    than ``size`` words has one shingle, all its words; null and empty texts have none and are
    linked with nothing. Sets and groups are known by 64-bit hashes.
    """
    members = materialize(_described(docs, doc_id, text, size), purpose="members")
    entries = members.select("grp", F.explode("repeats").alias("shingle"))
    compared = members.filter("text is not null")
    # The smallest group of a shingle stands for all its groups.
    lists = (entries.groupBy("shingle").agg(F.min("grp").alias("lead"), F.max("grp").alias("last"))
             .filter("lead < last").select("shingle", "lead"))
    stars = entries.join(lists, "shingle").filter("grp != lead").select(F.col("grp").alias("id"), F.col("lead").alias("fr"))
    clusters = connected_components(materialize(stars.distinct(), purpose="stars"))
    sets = (compared.groupBy("digest", "grp")
            .agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n_shingles"))
            .join(clusters, F.col("grp") == F.col("user_id"), "left")
            .withColumn("cluster", F.coalesce("component", "grp"))
            .select("doc", "digest", "n_shingles", "cluster"))
    links = materialize(_compare(compared.select("doc", "text"), materialize(sets, purpose="sets"), size), purpose="links")
    classes = connected_components(links).select(F.col("user_id").alias("digest"), F.col("component").alias("root"))
    named = members.select("doc", "n_shingles", "digest").join(classes, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    least = named.filter("root is not null").groupBy("root").agg(
        F.min("doc.id").alias("least"),
        F.min(F.struct(F.col("doc.id").isNull().alias("unnamed"), "doc")).alias("first"))
    return named.join(least, "root", "left").select(
        "doc", F.col("doc.id").alias(doc_id), "n_shingles", F.coalesce("least", "doc.id").alias("component_id"),
        F.coalesce("first.doc", "doc").alias("first_doc"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class of linked documents: the first by id, then by text, those without an id
    last. Of rows that agree in id and text one stays. Documents without words all stay."""
    doc = free_name(docs, "_doc")
    # Most documents stand alone in their class and are listed once; only the others are looked at again.
    others = materialize(
        similar_classes(docs, doc_id=doc_id, text=text).filter("n_shingles > 0").groupBy(F.col("doc").alias(doc))
        .agg(F.min(F.col("doc") == F.col("first_doc")).alias("stays"), F.count("*").alias("n"))
        .filter("NOT stays OR n > 1"), purpose="others")
    # Broadcast, where they are few, they leave the documents where they are.
    others = broadcast_if_small(others)
    keyed = docs.withColumn(doc, document_key(doc_id, text))
    again = keyed.join(others.filter("stays").select(doc), doc, "left_semi").dropDuplicates([doc])
    return keyed.join(others.select(doc), doc, "left_anti").unionByName(again).drop(doc)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar documents that each document belongs to."""
    docs = TableFolder(spark, data_dir).table("documents").select("doc_id", "text")
    return similar_classes(docs).select("doc_id", "n_shingles", "component_id")
