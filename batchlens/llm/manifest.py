"""A Merkle manifest of a table: one digest for all rows, and for each row the proof that it belongs to it.

The rows of a group, such as a source, are the leaves of a tree whose nodes hash up to ``FANOUT``
consecutive nodes below them; the groups' roots are the leaves of one more such tree, and its root
stands for the whole table. Whoever knows the root can tell from a row and its proof alone whether the
row was changed.

Trees are cut into blocks of a few levels, and the roots of the blocks are the leaves of the next round,
so a tree of any size is built from pieces that fit in a task. A block keeps its nodes in van Emde Boas
order: the tree is split at half its height, the upper part is stored first and then each lower part,
and all parts in the same way. Nodes that are hashed or proved together then lie together, whatever the
size of a page or cache line.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from batchlens.sources.tables import materialize

FANOUT = 16
# Levels that one block hashes: it has FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 3
STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
PATH = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))


def record_digest(*fields: Column) -> Column:
    """The SHA-256 of a row's fields as lower-case hex digits. A field is written as its length in UTF-8
    bytes, a colon and its text, a null as ``-``, so no two different rows read alike."""
    texts = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def tree_size(levels: int) -> int:
    """Nodes of a full tree."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of a depth lie in the van Emde Boas order of a full tree."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    part, inner = np.divmod(index, FANOUT ** (depth - upper))
    return tree_size(upper) + part * tree_size(levels - upper) + address(levels - upper, depth - upper, inner)


def rise(total: int, levels: int) -> int:
    """Levels that a block of a tree with ``total`` leaves hashes: all that are left, or ``levels``."""
    return next((step for step in range(levels) if FANOUT**step >= total), levels)


def hash_block(leaves: np.ndarray, steps: int) -> np.ndarray:
    """The nodes over some leaves, one row of 32 bytes each, in van Emde Boas order; the root comes first."""
    used = address(steps + 1, steps, np.array([len(leaves) - 1]))[0] + 1
    nodes = np.zeros((used, 32), np.uint8)
    for depth in range(steps, -1, -1):
        nodes[address(steps + 1, depth, np.arange(len(leaves)))] = leaves
        text = leaves.tobytes().hex().encode()
        run = 64 * FANOUT
        leaves = np.frombuffer(b"".join(sha256(text[i:i + run]).digest() for i in range(0, len(text), run)),
                               np.uint8).reshape(-1, 32)
    return nodes


def sibling_paths(nodes: np.ndarray, leaves: int, steps: int, above: pa.Array) -> pa.ListArray:
    """For each leaf of a block, from the leaf upwards, the digests to the left and right of its path in
    the run that is hashed with it. The path ``above`` the block follows."""
    found, places, offset, count = [], [], 0, leaves
    for step in range(steps):
        level = nodes[address(steps + 1, steps - step, np.arange(count))].tobytes().hex()
        head = [p - p % FANOUT for p in range(count)]
        found.append(pa.StructArray.from_arrays(
            [pa.array([level[64 * h:64 * p] for p, h in enumerate(head)], pa.string()),
             pa.array([level[64 * p + 64:64 * (h + FANOUT)] for p, h in enumerate(head)], pa.string())],
            names=["left", "right"]))
        places.append(np.arange(leaves) // FANOUT**step + offset)
        offset += count
        count = -(-count // FANOUT)
    places += [np.full(leaves, offset + i) for i in range(len(above))]
    steps += len(above)
    flat = pa.concat_arrays([*found, above.cast(STEP)])
    order = np.stack(places, axis=1).ravel() if places else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(leaves + 1, dtype=np.int32) * steps), flat.take(pa.array(order)))


def number_leaves(leaves: DataFrame) -> DataFrame:
    """Add ``place``, each leaf's number in its ``tree`` from 0 by ``key`` and digest, and ``total``, the
    tree's number of leaves. Ranges of leaves are counted on their own, so a tree may hold most rows."""
    order = ["tree", "key", "digest"]
    dealt = materialize(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"part": F.spark_partition_id(), "seq": F.monotonically_increasing_id()}), purpose="leaves")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (dealt.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("seq").alias("first"))
            .select(F.col("tree").alias("own"), F.col("part").alias("run"), F.sum("n").over(tree).alias("total"),
                    (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (dealt.join(runs, F.col("tree").eqNullSafe(F.col("own")) & (F.col("part") == F.col("run")))
            .select("tree", "total", (F.col("seq") + F.col("shift")).alias("place"), "digest", "row"))


def hash_trees(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The stored blocks of all trees, one table for each round: ``tree, total, block, rows, nodes, top``."""
    span = FANOUT**levels
    rounds = []
    while True:
        row = leaves.schema["row"].dataType
        schema = StructType([leaves.schema["tree"], StructField("total", LongType()), StructField("block", LongType()),
                             StructField("rows", ArrayType(row)), StructField("nodes", BinaryType()),
                             StructField("top", BinaryType())])

        def pack(key: tuple, table: pa.Table) -> pa.Table:
            table = table.take(pa.array(np.argsort(table["place"].to_numpy())))
            digests = np.frombuffer(b"".join(table["digest"].to_pylist()), np.uint8).reshape(-1, 32)
            nodes = hash_block(digests, rise(key[1].as_py(), levels))
            rows = pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table["row"].combine_chunks())
            return pa.Table.from_arrays(
                [*[pa.array([k.as_py()], k.type) for k in key], rows, pa.array([nodes.tobytes()], pa.binary()),
                 pa.array([nodes[0].tobytes()], pa.binary())],
                names=["tree", "total", "block", "rows", "nodes", "top"])

        blocks = materialize(leaves.withColumn("block", F.floor(F.col("place") / span))
                             .groupBy("tree", "total", "block").applyInArrow(pack, schema), purpose="blocks")
        rounds.append(blocks)
        leaves = blocks.filter(F.col("total") > span).select(
            "tree", F.ceil(F.col("total") / span).alias("total"), F.col("block").alias("place"),
            F.col("top").alias("digest"), F.struct("block").alias("row"))
        if leaves.isEmpty():
            return rounds


def leaf_paths(rounds: Sequence[DataFrame], levels: int) -> DataFrame:
    """``tree, row, path`` of every leaf, found from the roots down: a block hands the path above it on to
    the blocks that it hashes."""
    paths = None
    for blocks in reversed(rounds):
        if paths is None:
            above = blocks.withColumn("path", F.array().cast(PATH))
        else:
            upper = paths.select(F.col("tree").alias("own"), F.col("row.block").alias("part"), "path")
            above = (blocks.join(upper, F.col("tree").eqNullSafe(F.col("own")) & (F.col("block") == F.col("part")), "left")
                     .withColumn("path", F.coalesce("path", F.array().cast(PATH))))

        def unpack(table: pa.Table) -> pa.Table:
            block = table.combine_chunks().to_batches()[0]
            rows = block.column("rows").flatten()
            nodes = np.frombuffer(block.column("nodes")[0].as_py(), np.uint8).reshape(-1, 32)
            path = sibling_paths(nodes, len(rows), rise(block.column("total")[0].as_py(), levels),
                                 block.column("path").flatten())
            tree = block.column("tree").take(pa.array(np.zeros(len(rows), np.int64)))
            return pa.Table.from_arrays([tree, rows, path], names=["tree", "row", "path"])

        schema = StructType([blocks.schema["tree"], StructField("row", blocks.schema["rows"].dataType.elementType),
                             StructField("path", PATH)])
        paths = (above.select("tree", "total", "block", "rows", "nodes", "path")
                 .groupBy("tree", "block").applyInArrow(unpack, schema))
    return paths


def prove(leaves: DataFrame, digest: str = "leaf", group: str = "source", order: Sequence[str] = ("doc_id",),
          levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, the root of the row's group, ``root``, that of the whole table, and ``path``, the
    proof, to rows that have a hex ``digest``.

    Leaves stand by ``order`` in their group, nulls first and equal ones by digest, and groups by name, a
    null group first. ``path`` has a step for each level, upwards: the digests ``left`` and ``right`` of the
    row's own in what is hashed together, as text. Rows listed twice are two leaves. The rows' other columns
    are carried along, so give only those that are needed later, not the texts; columns named like the new
    ones are replaced. An empty table has no root and gives no rows.
    """
    leaves = leaves.drop("subroot", "root", "path")
    inner = hash_trees(number_leaves(leaves.select(
        F.col(group).alias("tree"), F.struct(*order).alias("key"), F.unhex(digest).alias("digest"),
        F.struct(*leaves.columns).alias("row"))), levels)
    roots = inner[0].filter(F.col("total") <= FANOUT**levels).select("tree", "top")
    for blocks in inner[1:]:
        roots = roots.unionByName(blocks.filter(F.col("total") <= FANOUT**levels).select("tree", "top"))
    outer = hash_trees(number_leaves(roots.select(
        F.lit(0).alias("tree"), F.struct("tree").alias("key"), F.col("top").alias("digest"),
        F.struct("tree", "top").alias("row"))), levels)
    root = outer[-1].select(F.lower(F.hex("top")).alias("root"))
    groups = (leaf_paths(outer, levels).crossJoin(F.broadcast(root))  # one row
              .select(F.col("row.tree").alias("own"), F.lower(F.hex("row.top")).alias("subroot"), "root",
                      F.col("path").alias("above")))
    return (leaf_paths(inner, levels).join(groups, F.col("tree").eqNullSafe(F.col("own")))
            .select("row.*", "subroot", "root", F.concat("path", "above").alias("path")))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to. It is the table's root unless the row was changed."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for a whole path: that of its digests in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
