"""The manifest against a plain recursive version. All rows are made up for the tests."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchlens.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def root_and_proofs(leaves):
    """The root of a list of digests, and the siblings of each with the place among them, level by level."""
    paths, owner, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for leaf, at in enumerate(owner):
            run, place = runs[at // 16], at % 16
            paths[leaf].append(("".join(run[:place]), "".join(run[place + 1:])))
        owner, level = [at // 16 for at in owner], [digest("".join(run)) for run in runs]
    return level[0], paths


def test_addresses_fill_a_tree_and_keep_lower_parts_together():
    for levels in range(1, 5):
        places = [manifest.address(levels, d, np.arange(16**d)) for d in range(levels)]
        assert sorted(np.concatenate(places).tolist()) == list(range(manifest.tree_size(levels)))
    # A leaf run and its parent are one stretch.
    leaves, parent = manifest.address(4, 3, np.arange(32, 48)), manifest.address(4, 2, np.array([2]))
    assert np.concatenate([parent, leaves]).tolist() == list(range(parent[0], parent[0] + 17))


@pytest.mark.parametrize("levels", [1, 2])
def test_proofs_equal_a_recursive_version(spark, levels):
    rows = [(i, "big", f"Text {i} é") for i in range(300)] + [(i, "sixteen", "a") for i in range(16)]
    rows += [(i, "seventeen", "b") for i in range(17)] + [(1, "one", None), (None, None, ""), (None, None, ""), (3, None, "x")]
    rows += [(i, f"s{i}", "small") for i in range(20)] + [(7, "Zebra", "UPPER"), (8, "émile", "long " * 50_000)]
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append((row[0], digest("".join(map(written, row)))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = {g: root_and_proofs([leaf for _, leaf in groups[g]]) for g in order}
    root, above = root_and_proofs([below[g][0] for g in order])
    want = sorted((str(g), str(i), leaf, below[g][0], root, path + above[n]) for n, g in enumerate(order)
                  for (i, leaf), path in zip(groups[g], below[g][1], strict=True))

    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)
    fields = [F.col(c) for c in table.columns]
    leaves = table.select("doc_id", "source", manifest.record_digest(*fields).alias("leaf"), F.lit(5).alias("root"))
    proved = manifest.prove(leaves, levels=levels)
    assert proved.columns == ["doc_id", "source", "leaf", "subroot", "root", "path"]
    got = proved.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert sorted((str(r.source), str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got) == want
    assert {r.folded for r in got} == {root}


def test_a_changed_row_leads_to_another_root_and_an_empty_table_to_none(spark):
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proved = manifest.prove(rows)
    changed = F.when(F.col("doc_id") == 3, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    wrong = proved.filter(manifest.fold(changed, F.col("path")) != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [3]
    lone = manifest.prove(rows.limit(1)).first()
    assert (lone.subroot, lone.root, lone.path) == (lone.leaf, lone.leaf, [])
    assert manifest.prove(rows.limit(0)).collect() == []
