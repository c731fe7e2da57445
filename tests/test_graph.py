"""Graph operators on small edge files and random graphs, checked against
brute-force versions in plain Python."""

import random
from collections import defaultdict, deque
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from batchlens.operators import graph as ops
from batchlens.plans import graph as jobs
from batchlens.session import checkpoint_root
from batchlens.sources.delimited import read_edges
from tests.conftest import rows

SMALL = "1\t2\n1\t3\n1\t3\n2\t1\n\t4\n5\tx\n\t\n"


def small_edges(spark, scratch, text=SMALL):
    path = f"{scratch}/edges.tsv"
    with open(path, "w") as fh:
        fh.write(text)
    return read_edges(spark, path)


def test_split_and_degrees(spark, scratch):
    edges = small_edges(spark, scratch)
    valid, rejected = ops.split_edges(edges)
    assert valid.count() == 4
    assert rows(rejected) == [(None, None), (None, 4), (5, None)]
    assert rows(ops.follower_counts(edges)) == [(1, 3), (2, 1)]
    assert rows(ops.following_counts(edges)) == [(1, 1), (2, 1), (3, 2)]
    assert rows(ops.follower_outliers(edges)) == [(2, 1)]
    assert rows(ops.degree_histogram(edges)) == [(1, 1), (3, 1)]


def test_follower_job_writes_reports(spark, scratch):
    small_edges(spark, scratch)
    out = f"{scratch}/out"
    followers = jobs.follower_report_from_text(spark, f"{scratch}/edges.tsv", out)
    assert rows(followers) == [(1, 3), (2, 1)]
    read = lambda name: sorted(r[0] for r in spark.read.text(f"{out}/{name}").collect())
    assert read("followers") == ["1\t3", "2\t1"]
    assert read("followings") == ["1\t1", "2\t1", "3\t2"]
    assert read("outliers") == ["2\t1"]
    assert read("rejected") == ["\t", "\t4", "5\t"]


def random_edges(seed, nodes=40, count=120):
    rnd = random.Random(seed)
    edges = [(rnd.randrange(nodes), rnd.randrange(nodes)) for _ in range(count)]
    edges += edges[:10]
    edges += [(7, 7), (100, 101), (102, 102)]
    return edges


def edge_df(spark, edges):
    return spark.createDataFrame([(i, f) for i, f in edges] + [(None, 1), (2, None)], "id bigint, fr bigint")


def test_mutual_follows(spark):
    edges = random_edges(1)
    expected = sorted({(min(a, b), max(a, b)) for a, b in edges if a != b and (b, a) in set(edges)})
    assert rows(ops.mutual_follows(edge_df(spark, edges))) == expected


def brute_pagerank(edges, damping=0.85, iters=300, restart=None):
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    out = defaultdict(float)
    for dst, src in edges:
        out[src] += 1
    share = {v: (1 / n if restart is None else float(v == restart)) for v in nodes}
    rank = dict(share)
    for _ in range(iters):
        dangling = sum(r for v, r in rank.items() if out[v] == 0)
        new = {v: ((1 - damping) + damping * dangling) * share[v] for v in nodes}
        for dst, src in edges:
            new[dst] += damping * rank[src] / out[src]
        rank = new
    return rank


@pytest.mark.parametrize("seed", [1, 2])
def test_pagerank_matches_power_iteration(spark, seed):
    edges = random_edges(seed)
    expected = brute_pagerank(edges)
    got = {r["user_id"]: r["rank"] for r in ops.pagerank(edge_df(spark, edges)).collect()}
    assert got.keys() == expected.keys()
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] - r) <= 1e-3 * r for v, r in expected.items())


def test_personalized_pagerank_matches_power_iteration(spark):
    edges = random_edges(6)
    df = edge_df(spark, edges)
    top = ops.most_followed(df)
    expected = brute_pagerank(edges, restart=top)
    got = {r["user_id"]: r["rank"] for r in ops.pagerank(df, restart=top).collect()}
    assert got.keys() == expected.keys()
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] - r) <= 1e-3 * r + 1e-12 for v, r in expected.items())


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in {x for e in edges for x in e}}


@pytest.mark.parametrize("seed", [3, 4])
def test_components_match_union_find(spark, seed):
    edges = random_edges(seed, nodes=80, count=60)
    chain = [(200 + i, 201 + i) for i in range(30)]
    edges += chain[::-1]
    expected = brute_components(edges)
    got = dict(rows(ops.connected_components(edge_df(spark, edges))))
    assert got == expected


def brute_hops(edges, target):
    followers = defaultdict(set)
    for dst, src in edges:
        followers[dst].add(src)
    dist = {target: 0}
    queue = deque([target])
    while queue:
        v = queue.popleft()
        for u in followers[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                queue.append(u)
    return dist


def test_hops_match_bfs(spark):
    edges = random_edges(5, nodes=60, count=90)
    df = edge_df(spark, edges)
    top = ops.most_followed(df)
    counts = defaultdict(int)
    for dst, _ in edges:
        counts[dst] += 1
    assert top == min(counts, key=lambda v: (-counts[v], v))
    assert dict(rows(ops.hops_to(df, top))) == brute_hops(edges, top)


def test_approx_distinct_followers(spark, data_root):
    edges = spark.read.parquet(f"{data_root}/sf0.01/follow_edges.parquet")
    exact = ops.valid_edges(edges).groupBy("id").agg(F.countDistinct("fr").alias("exact"))
    joined = ops.approx_distinct_followers(edges).join(exact, "id")
    assert joined.count() == exact.count()
    assert joined.filter(F.abs(F.col("distinct_followers") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_replaced_rounds_are_deleted(spark):
    root = Path(checkpoint_root(spark).removeprefix("file:"), "batchlens", "components")
    before = set(root.glob("*/*"))
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "id bigint, fr bigint")
    assert {c for _, c in rows(ops.connected_components(chain))} == {0}
    assert len(set(root.glob("*/*")) - before) == 1


def test_suggestions_through_a_hub_equal_those_without_parts(spark):
    """User 0 has 300 followers and follows 12 accounts; edges repeat, and some users follow themselves."""
    from batchlens.operators.graph import follow_suggestions

    edges = [(0, u) for u in range(1, 301)] + [(w, 0) for w in range(500, 512)] + [(505, 1), (505, 1), (7, 1), (505, 7), (3, 3), (None, 1), (1, None)]
    table = spark.createDataFrame(edges, "id long, fr long").repartition(5)
    follows = {(f, i) for i, f in edges if i is not None and f is not None}
    out = {}
    for u, x in follows:
        out.setdefault(u, set()).add(x)
    want = []
    for u in out:
        via = {}
        for x in out[u]:
            for w in out.get(x, ()):
                if w != u and w not in out[u]:
                    via[w] = via.get(w, 0) + 1
        best = sorted(via.items(), key=lambda e: (-e[1], e[0]))[:10]
        want += [(u, n, w, c) for n, (w, c) in enumerate(best, 1)]
    assert rows(follow_suggestions(table, hub=16)) == sorted(want) == rows(follow_suggestions(table))


def test_suggestions_take_more_tasks_for_more_paths(spark, monkeypatch):
    monkeypatch.setattr(ops, "TASK_PATHS", 2)
    edges = spark.createDataFrame([(2, 1), (3, 1), (4, 2), (4, 3), (5, 2), (5, 4)], "id long, fr long")
    found = ops.follow_suggestions(edges)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert rows(found) == [(1, 1, 4, 2), (1, 2, 5, 1), (3, 1, 5, 1)]
