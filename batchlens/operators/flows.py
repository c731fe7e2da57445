"""TCP flow-log analytics: connections per endpoint, domain filters, the client-year
cube, payload bytes and top uploaders.

A connection count is the number of rows with a non-null client address (the
bag-count rule on the record's first field), so a null ``ip_c`` group shows 0.
Addresses and host names are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.columns import utc_hour_start, utc_month, utc_year
from batchlens.operators.relational import estimated_distinct, top_k, top_k_per_group

SIDES = {"client": "ip_c", "server": "ip_s"}


def connection_counts(flows: DataFrame, side: str = "client") -> DataFrame:
    """Connections per client (``ip_c``) or server (``ip_s``), null address included."""
    key = SIDES[side]
    return flows.groupBy(key).agg(F.count("ip_c").alias("connections"))


def connection_counts_both(flows: DataFrame) -> DataFrame:
    """Client and server connection counts from one pass, stacked.

    Every record becomes a client row and a server row before a single aggregation,
    so the log is scanned and shuffled once. Columns: ``side, ip, connections``.
    """
    stacked = flows.selectExpr(
        "stack(2, 'client', ip_c, ip_c, 'server', ip_s, ip_c) AS (side, ip, counted)")
    return stacked.groupBy("side", "ip").agg(F.count("counted").alias("connections"))


def domain_clients(flows: DataFrame, fqdn: str) -> DataFrame:
    """Connections per client to one exact server name (case-sensitive, untrimmed)."""
    return connection_counts(flows.filter(F.col("fqdn") == F.lit(fqdn)), "client")


def client_bytes(flows: DataFrame) -> DataFrame:
    """Payload bytes sent per client; null values are skipped, all-null gives null."""
    return flows.groupBy("ip_c").agg(F.sum("data_bytes_c").alias("bytes"))


def top_clients(flows: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` clients that sent the most bytes, null bytes last, ties by address."""
    return top_k(client_bytes(flows), "bytes", ["ip_c"], k)


def top_clients_per_server(flows: DataFrame, k: int = 3) -> DataFrame:
    """For each server, the ``k`` clients that sent it the most payload bytes."""
    pairs = flows.groupBy("ip_s", "ip_c").agg(F.sum("data_bytes_c").alias("bytes"))
    return top_k_per_group(pairs, ["ip_s"], "bytes", ["ip_c"], k).select("ip_s", "ip_c", "bytes")


def with_year(flows: DataFrame) -> DataFrame:
    """Add the UTC calendar ``year`` of ``first_time_abs`` unless already present."""
    if "year" in flows.columns:
        return flows
    return flows.withColumn("year", utc_year("first_time_abs"))


def connection_cube(flows: DataFrame) -> DataFrame:
    """Connection counts over all four grouping sets of (client, year).

    ``grouping_id`` is 2 when the client is rolled up plus 1 when the year is, which
    tells a rolled-up null from a real one. Every row of a cell counts.
    """
    return (with_year(flows).cube("ip_c", "year")
            .agg(F.grouping_id().alias("grouping_id"), F.count(F.lit(1)).alias("connections"))
            .select("ip_c", "year", F.col("grouping_id").cast("bigint"), "connections"))


def connection_cube_by_month(flows: DataFrame) -> DataFrame:
    """Connection counts over all eight grouping sets of (client, UTC year, month).

    ``grouping_id`` has bit 4 for a rolled-up client, 2 for year and 1 for month.
    The cube is expanded in memory and counted partially before the shuffle, so
    what crosses the network is one partial count per cell and task.
    """
    df = with_year(flows).withColumn("month", utc_month("first_time_abs"))
    return (df.cube("ip_c", "year", "month")
            .agg(F.grouping_id().alias("grouping_id"), F.count(F.lit(1)).alias("connections"))
            .select("ip_c", "year", "month", F.col("grouping_id").cast("bigint"), "connections"))


def server_distinct_clients(flows: DataFrame) -> DataFrame:
    """Connections and exact distinct non-null clients per server.

    Written as two aggregations: (server, client) pairs first, with partial counts
    before the shuffle, then per server. A busy server is spread over many tasks
    in the first step instead of being deduplicated in one.
    """
    pairs = flows.groupBy("ip_s", "ip_c").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.groupBy("ip_s").agg(F.sum("rows").alias("connections"),
                                      F.count("ip_c").alias("clients"))


def approx_server_distinct_clients(flows: DataFrame) -> DataFrame:
    """Estimated distinct non-null clients per server."""
    return flows.groupBy("ip_s").agg(estimated_distinct("ip_c").alias("clients"))


def domain_traffic(flows: DataFrame) -> DataFrame:
    """Connections, distinct clients and client payload bytes per server name."""
    pairs = flows.groupBy("fqdn", "ip_c").agg(F.count(F.lit(1)).alias("rows"),
                                              F.sum("data_bytes_c").alias("bytes"))
    return pairs.groupBy("fqdn").agg(F.sum("rows").alias("connections"),
                                     F.count("ip_c").alias("clients"),
                                     F.sum("bytes").alias("bytes"))


def hourly_connections(flows: DataFrame) -> DataFrame:
    """Connections per UTC start hour of ``first_time_abs``; empty hours have no row."""
    return (flows.groupBy(utc_hour_start("first_time_abs").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("connections")))


def server_port_connections(flows: DataFrame) -> DataFrame:
    """Connections and distinct clients per server port, counted like
    ``server_distinct_clients`` so that a busy port is spread over many tasks."""
    pairs = flows.groupBy("port_s", "ip_c").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.groupBy("port_s").agg(F.sum("rows").alias("connections"), F.count("ip_c").alias("clients"))
