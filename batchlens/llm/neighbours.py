"""Largest inner products over vectors, with one vantage-point tree for each shard.

Adding one coordinate makes all vectors of a shard equally long, and then the largest inner
product is the smallest Euclidean distance. A vantage-point tree splits the vectors of a
shard by their distance from a chosen one. By the triangle inequality a search may leave out
a side that is farther away than the k-th best found so far. Dividing that distance by
``relax`` leaves out more: 1 gives the exact answer, larger values are faster and may miss.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.sources.tables import TableFolder

INDEX = ("size int, shard int, ids array<long>, vectors array<double>, "
         "pivot array<double>, node array<long>, radius array<double>")


def usable_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id, vector, size`` of the rows that can be compared: an id, and a vector that is not
    null, empty or zero and has finite components only."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & v.isNotNull())
            .filter(finite & F.exists(v, lambda x: x != 0))
            .withColumn("size", F.size("vector")))


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two sets of vectors. Equal vectors get equal values wherever
    they stand, which a blocked matrix product does not promise; ties depend on it."""
    return np.einsum("id,jd->ij", a, b, optimize=False)


class Tree:
    """A vantage-point tree. ``node`` holds, for each inner node, the bounds of its vectors
    and where the far side begins; leaves are the ranges that no node splits."""

    def __init__(self, ids, vectors, pivot, node, radius):
        self.ids, self.vectors, self.pivot = ids, vectors, pivot
        self.node = {(lo, hi): (n, mid) for n, (lo, mid, hi) in enumerate(node.tolist())}
        self.radius = radius
        self.longest = float((vectors * vectors).sum(1).max(initial=0))

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf: int) -> Tree:
        length = (vectors * vectors).sum(1)
        level = np.column_stack([vectors, np.sqrt(np.maximum(length.max(initial=0) - length, 0))])
        order = np.argsort(ids, kind="stable")
        pivots, nodes, radii, todo = [], [], [], [(0, len(ids))]
        while todo:
            lo, hi = todo.pop()
            if hi - lo <= leaf:
                continue
            own = order[lo:hi]
            # The vector farthest from the first one sits at the edge, which splits better.
            start = level[own[0]]
            pivot = level[own[np.argmax(((level[own] - start) ** 2).sum(1))]]
            away = np.sqrt(((level[own] - pivot) ** 2).sum(1))
            radius = np.median(away)
            near = away <= radius
            if near.all():
                near = away < radius
            if not near.any() or near.all():
                continue  # all equally far, such as copies of one vector: a leaf of any size
            order[lo:hi] = np.concatenate([own[near], own[~near]])
            mid = lo + int(near.sum())
            pivots.append(pivot)
            nodes.append((lo, mid, hi))
            radii.append((away[near].max(), away[~near].min()))
            todo += [(lo, mid), (mid, hi)]
        return cls(ids[order], vectors[order], np.array(pivots).reshape(-1, level.shape[1]),
                   np.array(nodes, np.int64).reshape(-1, 3), np.array(radii).reshape(-1, 2))

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest to each query but those with its own
        id, by product and then id. Unfilled places have a product of minus infinity."""
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        square = (queries * queries).sum(1) + self.longest

        def reach(q):
            # Distance within which a vector would still be among the k best.
            return np.sqrt(np.maximum(square[q] - 2 * best[q, -1], 0)) / relax + 1e-7

        def visit(lo, hi, q):
            if not len(q) or hi <= lo:
                return
            if (lo, hi) not in self.node:
                for at in range(lo, hi, 1024):
                    score(at, min(at + 1024, hi), q)
                return
            n, mid = self.node[lo, hi]
            inmost, outmost = self.radius[n]
            pivot = self.pivot[n]
            away = np.sqrt(np.maximum(square[q] - 2 * (queries[q] @ pivot[:-1]), 0))
            closer = away <= (inmost + outmost) / 2
            a, b = q[closer], q[~closer]
            visit(lo, mid, a)
            visit(mid, hi, a[away[closer] + reach(a) >= outmost])
            visit(mid, hi, b)
            visit(lo, mid, b[away[~closer] - reach(b) <= inmost])

        def score(lo, hi, q):
            value = inner(queries[q], self.vectors[lo:hi])
            value[self.ids[lo:hi][None, :] == own[q][:, None]] = -np.inf
            better = (value >= best[q, -1:]).any(1)
            q, value = q[better], value[better]
            value = np.concatenate([best[q], value], 1)
            ids = np.concatenate([found[q], np.broadcast_to(self.ids[lo:hi], (len(q), hi - lo))], 1)
            order = np.lexsort((ids, -value), axis=1)[:, :k]
            best[q], found[q] = np.take_along_axis(value, order, 1), np.take_along_axis(ids, order, 1)

        visit(0, len(self.ids), np.arange(len(queries)))
        return found, best


def build_index(vectors: DataFrame, shard_rows: int = 8192, leaf: int = 128) -> DataFrame:
    """One row for each shard of about ``shard_rows`` vectors, holding its tree. Vectors are
    dealt to shards by a hash of their id, so copies of one vector spread over all shards."""
    shards = max(1, -(-vectors.count() // shard_rows))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        size = key[0].as_py()
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        tree = Tree.build(table["id"].to_numpy(), flat.reshape(-1, size), leaf)
        node = np.array([(lo, mid, hi) for (lo, hi), (_, mid) in tree.node.items()], np.int64)
        columns = [tree.ids, tree.vectors.ravel(), tree.pivot.ravel(), node.ravel(), tree.radius.ravel()]
        return pa.table([pa.array([size], pa.int32()), pa.array([key[1].as_py()], pa.int32()),
                         *[pa.array([c]) for c in columns]],
                        names=["size", "shard", "ids", "vectors", "pivot", "node", "radius"])

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    return vectors.withColumn("shard", shard).groupBy("size", "shard").applyInArrow(build, INDEX)


def search_index(index: DataFrame, queries: DataFrame, k: int, relax: float, block: int = 1024) -> DataFrame:
    """The ``k`` nearest in every shard for each query: ``query_id, vec_id, score``.

    Queries travel in blocks, and each block meets every shard once.
    """
    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch.column(name)[row].values for name in batch.schema.names
                      if pa.types.is_list(batch.schema.field(name).type)}
                size = batch.column("size")[row].as_py()
                tree = Tree(at["ids"].to_numpy(), at["vectors"].to_numpy().reshape(-1, size),
                            at["pivot"].to_numpy().reshape(-1, size + 1),
                            at["node"].to_numpy().reshape(-1, 3), at["radius"].to_numpy().reshape(-1, 2))
                own = at["queries"].field("id").to_numpy()
                asked = at["queries"].field("vector").flatten().to_numpy().reshape(-1, size)
                ids, score = tree.search(own, asked, k, relax)
                real = score.ravel() > -np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, k)[real]), pa.array(ids.ravel()[real]), pa.array(score.ravel()[real])],
                    names=["query_id", "vec_id", "score"])

    blocks = max(1, -(-queries.count() // block))
    packed = (queries.groupBy("size", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list(F.struct("id", "vector")).alias("queries")))
    shards = index.select("size", "shard")
    return (packed.join(shards, "size").join(index, ["size", "shard"])
            .select("size", "ids", "vectors", "pivot", "node", "radius", "queries")
            .mapInArrow(search, "query_id long, vec_id long, score double"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, nearest first.

    Columns: ``query_id, rank, vec_id, score``; ties go to the smaller id. Rows that carry
    the query's own id are no candidates. Only vectors of equal length are compared. Rows
    without an id, and vectors that are null, empty, zero or not finite, take no part.
    """
    # A repeated query row would fill its list twice.
    asked = usable_vectors(queries, vec_id, vector).dropDuplicates(["id", "size"])
    found = search_index(build_index(usable_vectors(vectors, vec_id, vector)), asked, k, relax)
    line = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(line)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    table = TableFolder(spark, data_dir).table("embeddings").select("vec_id", "embedding")
    return nearest(table, table.filter(F.col("vec_id") % 20 == 0), k=20, relax=1.0)
