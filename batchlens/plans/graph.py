"""Follower-graph jobs: edge cleaning, degree reports, mutual follows, PageRank,
components and follow distance.

Input is the ``follow_edges`` table, or tab-separated ``id, fr`` lines read with
the declared schema (``batchlens.sources.read_edges``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import graph as ops
from batchlens.plans.common import output_dir, store, tables
from batchlens.sources.delimited import read_edges
from batchlens.sources.sinks import write_tsv
from batchlens.sources.tables import materialize

OUTLIER_BELOW = 3


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir).edges()


def edges_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow edges whose two ends are both present, repeats kept."""
    return ops.valid_edges(_edges(spark, data_dir))


def edges_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow edges with a missing end, repeats kept."""
    return ops.rejected_edges(_edges(spark, data_dir))


def follower_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Followers per user, stored as a tab-separated report."""
    return store(ops.follower_counts(_edges(spark, data_dir)), output_dir(spark, out_dir, "followers"))


def following_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts followed per user, stored as a tab-separated report."""
    return store(ops.following_counts(_edges(spark, data_dir)), output_dir(spark, out_dir, "followings"))


def follower_outliers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users with fewer than three followers, stored as a tab-separated report."""
    return store(ops.follower_outliers(_edges(spark, data_dir), OUTLIER_BELOW),
                 output_dir(spark, out_dir, "follower_outliers"))


def follower_job(edges: DataFrame, out_dir: str, below: int = OUTLIER_BELOW) -> DataFrame:
    """Clean the graph, count followers and followings, flag users with fewer than
    ``below`` followers; stores four folders and returns the followers report.

    The split edges are stored once, so the three counts read the cleaned table
    instead of re-parsing the input.
    """
    valid, rejected = ops.split_edges(edges)
    write_tsv(rejected, f"{out_dir}/rejected")
    clean = materialize(valid, f"{out_dir}/_valid")
    write_tsv(ops.following_counts(clean), f"{out_dir}/followings")
    followers = store(ops.follower_counts(clean), f"{out_dir}/_followers", reports={})
    write_tsv(followers, f"{out_dir}/followers")
    write_tsv(followers.filter(followers["followers"] < below), f"{out_dir}/outliers")
    return followers


def follower_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three follower reports over the edge table; returns followers per user."""
    return follower_job(_edges(spark, data_dir), output_dir(spark, out_dir, "follower_report"))


def follower_report_from_text(spark: SparkSession, paths, out_dir: str) -> DataFrame:
    """The three follower reports over tab-separated edge files."""
    return follower_job(read_edges(spark, paths), output_dir(spark, out_dir, "followers"))


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users who follow each other."""
    return ops.mutual_follows(_edges(spark, data_dir))


def follower_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users with each follower count."""
    return ops.degree_histogram(_edges(spark, data_dir))


def follower_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every user, rank flowing from follower to followed."""
    return ops.pagerank(_edges(spark, data_dir))


def pagerank_from_top_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personalized PageRank restarting at the most followed account: how close each
    user is to it along follow links."""
    edges = _edges(spark, data_dir)
    return ops.pagerank(edges, restart=ops.most_followed(edges))


def follower_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components labelled by their smallest user id."""
    return ops.connected_components(_edges(spark, data_dir))


def hops_to_top_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow distance from every user to the most followed account."""
    edges = _edges(spark, data_dir)
    return ops.hops_to(edges, ops.most_followed(edges))


def approx_distinct_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct followers per user."""
    return ops.approx_distinct_followers(_edges(spark, data_dir))


# ---------------------------------------------------------------- results stated in SQL
# The same results in plain SQL over the ``follow_edges`` table (DuckDB dialect).

_VALID = "SELECT id, fr FROM follow_edges WHERE id IS NOT NULL AND fr IS NOT NULL"
EDGES_VALID_SQL = _VALID
EDGES_REJECTED_SQL = "SELECT id, fr FROM follow_edges WHERE id IS NULL OR fr IS NULL"
FOLLOWER_COUNTS_SQL = f"SELECT id, count(*) AS followers FROM ({_VALID}) GROUP BY id"
FOLLOWER_REPORT_SQL = FOLLOWER_COUNTS_SQL
FOLLOWING_COUNTS_SQL = f"SELECT fr, count(*) AS followings FROM ({_VALID}) GROUP BY fr"
FOLLOWER_OUTLIERS_SQL = f"SELECT * FROM ({FOLLOWER_COUNTS_SQL}) WHERE followers < 3"
FOLLOWER_DEGREE_HISTOGRAM_SQL = (f"SELECT followers, count(*) AS users FROM ({FOLLOWER_COUNTS_SQL}) "
                                 "GROUP BY followers")
MUTUAL_FOLLOWS_SQL = f"""
SELECT DISTINCT a.fr AS user_a, a.id AS user_b
FROM ({_VALID}) a JOIN ({_VALID}) b ON a.fr = b.id AND a.id = b.fr
WHERE a.fr < a.id
"""


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten accounts for each user that most of the accounts they follow also follow."""
    return ops.follow_suggestions(_edges(spark, data_dir))


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT fr, id FROM follow_edges WHERE fr IS NOT NULL AND id IS NOT NULL),
     p AS (SELECT a.fr AS user_id, b.id AS account, count(*) AS via FROM e a JOIN e b ON a.id = b.fr
           WHERE a.fr <> b.id GROUP BY ALL),
     r AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY via DESC, account) AS INT) AS rank, account, via
           FROM p WHERE NOT EXISTS (SELECT 1 FROM e WHERE fr = user_id AND id = account))
SELECT * FROM r WHERE rank <= 10
"""


def follower_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely knit each user's circle is."""
    return ops.clustering(_edges(spark, data_dir))


FOLLOWER_CLUSTERING_SQL = """
WITH l AS (SELECT DISTINCT id AS a, fr AS b FROM follow_edges WHERE id <> fr
           UNION SELECT DISTINCT fr, id FROM follow_edges WHERE id <> fr),
     c AS (SELECT a AS user_id, count(*) AS contacts FROM l GROUP BY a),
     t AS (SELECT x.a AS user_id, count(*) AS triangles FROM l x JOIN l y ON x.a = y.a AND x.b < y.b
           JOIN l z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT user_id, contacts, coalesce(triangles, 0) AS triangles,
       CASE WHEN contacts > 1 THEN coalesce(triangles, 0) / (contacts * (contacts - 1) / 2) END AS clustering
FROM c LEFT JOIN t USING (user_id)
"""
