"""Follower-graph analytics over an edge list ``(id, fr)``: user ``fr`` follows ``id``.

Valid edges have both ends present. Repeated edges and self-follows are kept and
count each time, because nothing in the source data removes them.

The iterative algorithms (PageRank, connected components, follow distance) store their
state as a table in the session's checkpoint folder, after every round or, for PageRank,
every few rounds. Plans never hold the lineage of earlier rounds, and a lost executor
costs the rounds since the last table at most.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.relational import (BROADCAST_MAX_ROWS, broadcast_if_small, estimated_distinct, top_k,
                                            top_k_per_group)
from batchlens.session import work_dir
from batchlens.sources.tables import Rounds, materialize

DAMPING = 0.85


def is_valid_edge() -> F.Column:
    return F.col("id").isNotNull() & F.col("fr").isNotNull()


def split_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid edges (both ends present) and rejected ones (any end missing)."""
    ok = is_valid_edge()
    return edges.filter(ok).select("id", "fr"), edges.filter(~ok).select("id", "fr")


def valid_edges(edges: DataFrame) -> DataFrame:
    return split_edges(edges)[0]


def rejected_edges(edges: DataFrame) -> DataFrame:
    return split_edges(edges)[1]


def follower_counts(edges: DataFrame) -> DataFrame:
    """Followers per followed user: ``id, followers`` (repeats count)."""
    return valid_edges(edges).groupBy("id").agg(F.count(F.lit(1)).alias("followers"))


def following_counts(edges: DataFrame) -> DataFrame:
    """Accounts followed per user: ``fr, followings`` (repeats count)."""
    return valid_edges(edges).groupBy("fr").agg(F.count(F.lit(1)).alias("followings"))


def follower_outliers(edges: DataFrame, below: int = 3) -> DataFrame:
    """Users with at least one but fewer than ``below`` followers."""
    return follower_counts(edges).filter(F.col("followers") < below)


def degree_histogram(edges: DataFrame) -> DataFrame:
    """How many users have each follower count: ``followers, users``."""
    return follower_counts(edges).groupBy("followers").agg(F.count(F.lit(1)).alias("users"))


def approx_distinct_followers(edges: DataFrame) -> DataFrame:
    """Estimated distinct followers per user, from a sketch that is exact for small counts."""
    return valid_edges(edges).groupBy("id").agg(estimated_distinct("fr").alias("distinct_followers"))


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs of different users who follow each other: ``user_a < user_b``.

    Each edge is keyed by its unordered pair with one bit for its direction; a pair
    is mutual when both bits are set. One aggregation, no self-join, so a heavily
    followed account does not multiply rows.
    """
    e = valid_edges(edges).filter(F.col("id") != F.col("fr"))
    keyed = e.select(F.least("id", "fr").alias("user_a"), F.greatest("id", "fr").alias("user_b"),
                     F.when(F.col("fr") < F.col("id"), 1).otherwise(2).alias("direction"))
    return (keyed.groupBy("user_a", "user_b").agg(F.bit_or("direction").alias("directions"))
            .filter(F.col("directions") == 3).select("user_a", "user_b"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every user at either end of a valid edge: ``user_id``."""
    e = valid_edges(edges)
    return e.select(F.col("id").alias("user_id")).union(e.select(F.col("fr").alias("user_id"))).distinct()


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-4,
             max_iter: int = 200, rounds_per_job: int = 5, restart=None) -> DataFrame:
    """PageRank with rank flowing from follower to followed.

    Each valid edge is one link ``fr -> id``; repeats add weight, self-follows are
    links. Users without links out spread their rank evenly over all users. Ranks
    sum to 1. Iterates until no positive rank changes by more than ``tol`` relative
    to its value over ``rounds_per_job`` rounds, and fails if ``max_iter`` rounds do
    not get there.

    With ``restart`` (a user id), the random surfer restarts at that user instead of
    at a uniformly chosen one, and users without links out send their rank there:
    personalized PageRank, ranking users by their closeness to ``restart``.

    Rank that users without links out hold restarts where the surfer does, so it
    only scales all ranks alike. The rounds leave it out and the end divides by the
    total, which lets several rounds run as one job without a global sum between
    them. Each job's ranks are written to the checkpoint folder, so a lost executor
    recomputes at most that many rounds.
    """
    rounds = Rounds(edges.sparkSession, "ranks")
    links = valid_edges(edges).groupBy(F.col("fr").alias("src"), F.col("id").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("w"))
    out_w = links.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = materialize(links.join(out_w, "src").select(
        "src", "dst", (F.lit(damping) * F.col("w") / F.col("out_w")).alias("p")), purpose="links")
    share = (F.lit(1.0) if restart is None
             else F.when(F.col("user_id") == F.lit(restart), F.lit(1.0)).otherwise(F.lit(0.0)))
    stored = rounds.store(graph_nodes(edges).select("user_id", share.alias("rank")))
    for _ in range(rounds_per_job, max_iter + 1, rounds_per_job):
        # The stored ranks keep users without inflow in every round, and show the change.
        own = stored.select("user_id", F.lit(0.0).alias("inflow"), F.col("rank").alias("prev"))
        ranks = stored
        for _ in range(rounds_per_job):
            inflow = (links.join(ranks.select(F.col("user_id").alias("src"), "rank"), "src")
                      .select(F.col("dst").alias("user_id"), (F.col("rank") * F.col("p")).alias("inflow"),
                              F.lit(None).cast("double").alias("prev")))
            ranks = (inflow.union(own).groupBy("user_id")
                     .agg(F.sum("inflow").alias("inflow"), F.max("prev").alias("prev"))
                     .select("user_id", (share + F.col("inflow")).alias("rank"), "prev"))
        stored = rounds.store(ranks)
        stats = stored.agg(
            F.max(F.try_divide(F.abs(F.col("rank") - F.col("prev")), F.col("rank"))).alias("change"),
            F.sum("rank").alias("total")).first()
        if stats["change"] is None or stats["change"] < tol:
            return stored.select("user_id", (F.col("rank") / F.lit(stats["total"])).alias("rank"))
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} rounds")


def _edge_checksum(e: DataFrame):
    row = e.agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Weakly connected components, each labelled by its smallest user id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (SoCC 2014), which converge in a
    logarithmic number of rounds. Each step is a group-by minimum and a join, so a
    hub with millions of followers is aggregated with partial minimums and never
    gathered into one task. Columns: ``user_id, component``.
    """
    rounds = Rounds(edges.sparkSession, "components")
    e = valid_edges(edges).filter(F.col("id") != F.col("fr"))
    cur = rounds.store(e.select(F.greatest("id", "fr").alias("u"), F.least("id", "fr").alias("v")).distinct())
    prev = _edge_checksum(cur)
    while True:
        # Large star: link every larger neighbour of u to the minimum of u's
        # closed neighbourhood.
        both = cur.select("u", "v").union(cur.select(F.col("v").alias("u"), F.col("u").alias("v")))
        mins = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.filter(F.col("v") > F.col("u")).join(mins, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # Small star: link u and its smaller neighbours to the minimum of them.
        smins = large.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        small = (large.join(smins, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .union(smins.select(F.col("u").alias("a"), F.col("m").alias("b")))
                 .filter(F.col("a") != F.col("b"))
                 .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
        cur = rounds.store(small)
        now = _edge_checksum(cur)
        if now == prev:
            break
        prev = now
    labels = cur.groupBy("u").agg(F.min("v").alias("component"))
    return (graph_nodes(edges).join(labels.withColumnRenamed("u", "user_id"), "user_id", "left")
            .select("user_id", F.coalesce("component", "user_id").alias("component")))


def most_followed(edges: DataFrame):
    """The id with the most followers, the smaller id among equals (None if no edge)."""
    row = top_k(follower_counts(edges), "followers", ["id"], 1).first()
    return None if row is None else row["id"]


def hops_to(edges: DataFrame, target) -> DataFrame:
    """Least number of follow steps from every user to ``target``.

    Breadth-first search backwards along the edges, one join per distance. The
    frontier is broadcast while its counted size is small and shuffled otherwise.
    Users who cannot reach the target have no row. Columns: ``user_id, hops``.
    """
    spark = edges.sparkSession
    base = work_dir(spark, "hops")
    if target is None:
        return spark.createDataFrame([], "user_id bigint, hops int")
    follows = materialize(valid_edges(edges).select("fr", "id").distinct(), f"{base}/edges")
    # Every distance is one folder of the visited users, so a round only adds its own.
    frontier = materialize(spark.createDataFrame([(int(target),)], "user_id bigint"), f"{base}/visited/hops=0")
    size = 1
    for step in count(1):
        visited = spark.read.schema("user_id bigint, hops int").parquet(f"{base}/visited")
        side = F.broadcast(frontier) if size <= BROADCAST_MAX_ROWS else frontier
        reached = (follows.join(side.withColumnRenamed("user_id", "id"), "id")
                   .select(F.col("fr").alias("user_id")).distinct()
                   .join(visited.select("user_id"), "user_id", "left_anti"))
        frontier = materialize(reached, f"{base}/visited/hops={step}")
        size = frontier.count()
        if size == 0:
            return visited


# Followers of an account that one task sends on.
HUB_FOLLOWERS = 10_000


# Paths over a followed account that a task finds or adds up.
TASK_PATHS = 1 << 19


def follow_suggestions(edges: DataFrame, k: int = 10, hub: int = HUB_FOLLOWERS) -> DataFrame:
    """Up to ``k`` accounts for each user that most of the accounts they follow also follow:
    ``user_id, rank, account, via``. Repeated edges count once.

    An account with many followers passes what it follows on to all of them. Its followers are dealt over
    parts of ``hub`` users, and each part gets a copy of what it follows. There are many more paths than
    edges, so the number of tasks follows the paths.
    """
    follows = materialize(valid_edges(edges).select(F.col("fr").alias("user_id"), F.col("id").alias("account")).distinct(),
                          purpose="follows")
    hubs = (follows.groupBy("account").agg(F.ceil(F.count(F.lit(1)) / hub).alias("parts")).filter("parts > 1")
            .withColumnRenamed("account", "x"))
    hubs = broadcast_if_small(hubs)
    through = (follows.groupBy(F.col("account").alias("x")).agg(F.count(F.lit(1)).alias("n_in"))
               .join(follows.groupBy(F.col("user_id").alias("x")).agg(F.count(F.lit(1)).alias("n_out")), "x"))
    tasks = 1 + (through.agg(F.sum(F.col("n_in") * F.col("n_out"))).first()[0] or 0) // TASK_PATHS
    parts = F.coalesce("parts", F.lit(1))
    followers = (follows.withColumnRenamed("account", "x").join(hubs, "x", "left")
                 .select("x", "user_id", F.pmod(F.xxhash64("user_id"), parts).alias("part")))
    followed = (follows.withColumnRenamed("user_id", "x").join(hubs, "x", "left")
                .select("x", "account", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")))
    paths = (followers.repartition(tasks, "x", "part").join(followed.repartition(tasks, "x", "part"), ["x", "part"])
             .filter("user_id != account"))
    # Accounts that a user follows already are marked in the same aggregation that counts the others.
    counted = (paths.select("user_id", "account", F.lit(1).alias("via"), F.lit(0).alias("known"))
               .unionByName(follows.select("user_id", "account", F.lit(0).alias("via"), F.lit(1).alias("known")))
               .repartition(tasks, "user_id", "account").groupBy("user_id", "account").agg(F.sum("via").alias("via"), F.max("known").alias("known"))
               .filter("known = 0"))
    return (top_k_per_group(counted, ["user_id"], "via", ["account"], k, rank_col="rank")
            .select("user_id", "rank", "account", "via"))


# Links of one user that a task pairs with one another.
CIRCLE_PART = 1_000


def clustering(edges: DataFrame, part: int = CIRCLE_PART) -> DataFrame:
    """The triangles around each user and the share of their contacts who are linked to each other:
    ``user_id, contacts, triangles, clustering`` (null with one contact). The direction of edges,
    repeats and self-follows don't matter.

    Each triangle is found once, from its user with the fewest contacts. Only links towards users with more
    contacts are paired, of which nobody has more than the square root of twice the number of links, so
    even the most followed account has few. Longer lists are paired in parts.
    """
    e = valid_edges(edges).filter(F.col("id") != F.col("fr"))
    links = materialize(e.select(F.least("id", "fr").alias("a"), F.greatest("id", "fr").alias("b")).distinct(),
                        purpose="links")
    contacts = (links.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("contacts")))
    sized = (links.join(contacts.toDF("a", "n_a"), "a").join(contacts.toDF("b", "n_b"), "b"))
    few, many = F.struct(F.col("n_a"), F.col("a").alias("user")), F.struct(F.col("n_b").alias("n_a"), F.col("b").alias("user"))
    upward = materialize(sized.select(F.least(few, many)["user"].alias("x"), F.greatest(few, many)["user"].alias("y")),
                         purpose="upward")
    parts = upward.groupBy("x").agg(F.ceil(F.count(F.lit(1)) / part).alias("parts")).filter("parts > 1")
    split = (upward.join(parts, "x", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1).cast("long"))))
    one = split.select("x", F.col("y").alias("a"), F.pmod(F.xxhash64("y"), "parts").alias("part"))
    other = split.select("x", F.col("y").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    closed = one.join(other, ["x", "part"]).filter("a < b").join(links, ["a", "b"], "left_semi")
    around = (closed.select(F.explode(F.array("x", "a", "b")).alias("user_id")).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("triangles")))
    pairs = F.col("contacts") * (F.col("contacts") - 1) / 2
    return (contacts.join(around, "user_id", "left")
            .select("user_id", "contacts", F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles"))
            .withColumn("clustering", F.try_divide(F.col("triangles"), pairs)))
