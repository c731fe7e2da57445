"""Flow-log jobs: connection reports, the client-year cube, domain filters and
payload rankings.

Input is the ``tcp_flows`` table, or space-separated log lines read with the
declared 113-field schema (``batchlens.sources.read_flows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import flows as ops
from batchlens.operators import quality, timelines
from batchlens.plans.common import output_dir, store, tables
from batchlens.sources.delimited import read_flows

# Server name whose clients the domain job counts.
DOMAIN = "search.example.it"


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir).flows()


def client_connection_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Connections per client address, stored as a tab-separated report."""
    return store(ops.connection_counts(_flows(spark, data_dir), "client"),
                 output_dir(spark, out_dir, "client_connections"))


def server_connections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Connections per server address, stored as a tab-separated report."""
    return store(ops.connection_counts(_flows(spark, data_dir), "server"),
                 output_dir(spark, out_dir, "server_connections"))


def connection_report(flows: DataFrame, out_dir: str) -> DataFrame:
    """Client and server connection counts from one pass; two stored reports."""
    reports = {side: (lambda t, side=side: t.filter(F.col("side") == side).select("ip", "connections"))
               for side in ("client", "server")}
    return store(ops.connection_counts_both(flows), out_dir, reports)


def client_server_connection_report(spark: SparkSession, data_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Connections per client and per server, stacked; the two reports are stored."""
    return connection_report(_flows(spark, data_dir), output_dir(spark, out_dir, "connection_report"))


def client_server_connection_report_from_logs(spark: SparkSession, paths, out_dir: str) -> DataFrame:
    """The two-report connection job over space-separated flow log files."""
    return connection_report(read_flows(spark, paths), output_dir(spark, out_dir, "connection_report"))


def client_connection_counts_from_logs(spark: SparkSession, paths, out_dir: str) -> DataFrame:
    """Connections per client address over space-separated flow log files."""
    return store(ops.connection_counts(read_flows(spark, paths), "client"),
                 output_dir(spark, out_dir, "client_connections"))


def connection_cube(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Connections over every grouping of client and UTC year, stored as a report."""
    return store(ops.connection_cube(_flows(spark, data_dir)), output_dir(spark, out_dir, "connection_cube"))


def connection_cube_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections over every grouping of client, UTC year and month, for monthly
    trend reports."""
    return ops.connection_cube_by_month(_flows(spark, data_dir))


def domain_clients(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   fqdn: str = DOMAIN) -> DataFrame:
    """Connections per client to one exact server name, stored as a report."""
    return store(ops.domain_clients(_flows(spark, data_dir), fqdn), output_dir(spark, out_dir, "domain_clients"))


def client_bytes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payload bytes sent per client, stored as a report."""
    return store(ops.client_bytes(_flows(spark, data_dir)), output_dir(spark, out_dir, "client_bytes"))


def domain_clients_from_logs(spark: SparkSession, paths, out_dir: str, fqdn: str = DOMAIN) -> DataFrame:
    """Connections per client to one exact server name over space-separated flow log files."""
    return store(ops.domain_clients(read_flows(spark, paths), fqdn), output_dir(spark, out_dir, "domain_clients"))


def client_bytes_from_logs(spark: SparkSession, paths, out_dir: str) -> DataFrame:
    """Payload bytes sent per client over space-separated flow log files."""
    return store(ops.client_bytes(read_flows(spark, paths)), output_dir(spark, out_dir, "client_bytes"))


def top_clients_by_bytes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 100 clients that sent the most payload bytes, stored as a report."""
    return store(ops.top_clients(_flows(spark, data_dir), 100), output_dir(spark, out_dir, "top_clients"))


def top_clients_per_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three clients that sent each server the most payload bytes."""
    return ops.top_clients_per_server(_flows(spark, data_dir), 3)


def server_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections and distinct clients per server."""
    return ops.server_distinct_clients(_flows(spark, data_dir))


def approx_server_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clients per server from a sketch."""
    return ops.approx_server_distinct_clients(_flows(spark, data_dir))


def domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections, distinct clients and client payload bytes per server name."""
    return ops.domain_traffic(_flows(spark, data_dir))


def hourly_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections started in each UTC hour."""
    return ops.hourly_connections(_flows(spark, data_dir))


# ---------------------------------------------------------------- results stated in SQL
# The same results in plain SQL over the ``tcp_flows`` table (DuckDB dialect).

CLIENT_CONNECTION_COUNTS_SQL = "SELECT ip_c, count(ip_c) AS connections FROM tcp_flows GROUP BY ip_c"
SERVER_CONNECTIONS_SQL = "SELECT ip_s, count(ip_c) AS connections FROM tcp_flows GROUP BY ip_s"
CLIENT_SERVER_CONNECTION_REPORT_SQL = (
    "SELECT 'client' AS side, ip_c AS ip, count(ip_c) AS connections FROM tcp_flows GROUP BY ip_c "
    "UNION ALL "
    "SELECT 'server' AS side, ip_s AS ip, count(ip_c) AS connections FROM tcp_flows GROUP BY ip_s")
CONNECTION_CUBE_SQL = """
SELECT ip_c, year, CAST(grouping(ip_c, year) AS BIGINT) AS grouping_id, count(*) AS connections
FROM (SELECT ip_c, CAST(year(make_timestamp(CAST(floor(first_time_abs / 86400000) AS BIGINT)
                                           * 86400000000)) AS INT) AS year
      FROM tcp_flows)
GROUP BY CUBE (ip_c, year)
"""
DOMAIN_CLIENTS_SQL = (f"SELECT ip_c, count(ip_c) AS connections FROM tcp_flows "
                      f"WHERE fqdn = '{DOMAIN}' GROUP BY ip_c")
CLIENT_BYTES_SQL = "SELECT ip_c, CAST(sum(data_bytes_c) AS BIGINT) AS bytes FROM tcp_flows GROUP BY ip_c"
TOP_CLIENTS_BY_BYTES_SQL = (f"SELECT * FROM ({CLIENT_BYTES_SQL}) "
                            "ORDER BY bytes DESC NULLS LAST, ip_c ASC NULLS LAST LIMIT 100")
TOP_CLIENTS_PER_SERVER_SQL = """
SELECT ip_s, ip_c, bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY ip_s ORDER BY bytes DESC NULLS LAST,
                                                          ip_c ASC NULLS LAST) AS rn
  FROM (SELECT ip_s, ip_c, CAST(sum(data_bytes_c) AS BIGINT) AS bytes FROM tcp_flows
        GROUP BY ip_s, ip_c))
WHERE rn <= 3
"""
SERVER_DISTINCT_CLIENTS_SQL = ("SELECT ip_s, count(*) AS connections, count(DISTINCT ip_c) AS clients "
                               "FROM tcp_flows GROUP BY ip_s")
DOMAIN_TRAFFIC_SQL = ("SELECT fqdn, count(*) AS connections, count(DISTINCT ip_c) AS clients, "
                      "CAST(sum(data_bytes_c) AS BIGINT) AS bytes FROM tcp_flows GROUP BY fqdn")
HOURLY_CONNECTIONS_SQL = """
SELECT make_timestamp(CAST(floor(first_time_abs / 3600000) AS BIGINT) * 3600000000) AS hour_start,
       count(*) AS connections
FROM tcp_flows GROUP BY 1
"""
CONNECTION_CUBE_BY_MONTH_SQL = """
SELECT ip_c, year, month, CAST(grouping(ip_c, year, month) AS BIGINT) AS grouping_id,
       count(*) AS connections
FROM (SELECT ip_c,
             CAST(year(make_timestamp(CAST(floor(first_time_abs / 86400000) AS BIGINT) * 86400000000)) AS INT) AS year,
             CAST(month(make_timestamp(CAST(floor(first_time_abs / 86400000) AS BIGINT) * 86400000000)) AS INT) AS month
      FROM tcp_flows)
GROUP BY CUBE (ip_c, year, month)
"""


def server_port_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections and distinct clients per server port."""
    return ops.server_port_connections(_flows(spark, data_dir))


SERVER_PORT_CONNECTIONS_SQL = """
SELECT port_s, count(*) AS connections, count(DISTINCT ip_c) AS clients FROM tcp_flows GROUP BY port_s
"""


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's connections in sessions parted by more than 30 minutes without a new one."""
    return timelines.client_sessions(_flows(spark, data_dir))


def server_peak_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most connections that each server held open at one moment, and when."""
    return timelines.server_peaks(_flows(spark, data_dir))


CLIENT_SESSIONS_SQL = """
SELECT ip_c, session, min(first_time_abs) AS start_ms, max(first_time_abs) AS last_start_ms, count(*) AS connections,
       count(DISTINCT ip_s) AS servers, CAST(sum(data_bytes_c) AS BIGINT) AS bytes
FROM (SELECT *, CAST(sum(CASE WHEN pause <= 1800000 THEN 0 ELSE 1 END)
                     OVER (PARTITION BY ip_c ORDER BY first_time_abs ROWS UNBOUNDED PRECEDING) AS BIGINT) AS session
      FROM (SELECT *, first_time_abs - lag(first_time_abs) OVER (PARTITION BY ip_c ORDER BY first_time_abs) AS pause
            FROM tcp_flows WHERE ip_c IS NOT NULL AND isfinite(first_time_abs)))
GROUP BY ip_c, session
"""
SERVER_PEAK_CONNECTIONS_SQL = """
WITH c AS (SELECT ip_s, first_time_abs AS a, first_time_abs + completion_time AS b FROM tcp_flows
           WHERE isfinite(first_time_abs) AND isfinite(completion_time) AND completion_time >= 0),
     e AS (SELECT ip_s, a AS ms, 0 AS ends, 1 AS change FROM c UNION ALL SELECT ip_s, b, 1, -1 FROM c),
     r AS (SELECT ip_s, ms, ends, sum(change) OVER (PARTITION BY ip_s ORDER BY ms, ends) AS held FROM e),
     p AS (SELECT *, row_number() OVER (PARTITION BY ip_s ORDER BY held DESC, ms) AS place FROM r WHERE ends = 0)
SELECT p.ip_s, n.connections, CAST(held AS BIGINT) AS peak, ms AS peak_ms
FROM p JOIN (SELECT ip_s, count(*) AS connections FROM c GROUP BY ip_s) n ON p.ip_s IS NOT DISTINCT FROM n.ip_s
WHERE place = 1
"""


def service_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per server name; connections without one take the name last seen on their server."""
    return timelines.service_traffic(_flows(spark, data_dir))


def server_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip times and retransmissions of each server and month, to find those that get worse."""
    return quality.server_quality(_flows(spark, data_dir))


SERVICE_TRAFFIC_SQL = """
WITH f AS (SELECT row_number() OVER () AS r, ip_s, ip_c, data_bytes_c AS c, data_bytes_s AS s,
                  CASE WHEN isfinite(first_time_abs) THEN first_time_abs END AS ms,
                  nullif(regexp_replace(trim(lower(fqdn), ' '), '[.]$', ''), '') AS name FROM tcp_flows),
     n AS (SELECT ip_s, ms, min(name) AS name FROM f
           WHERE name IS NOT NULL AND ip_s IS NOT NULL AND ms IS NOT NULL GROUP BY ip_s, ms),
     t AS (SELECT u.r, n.name FROM (SELECT * FROM f WHERE name IS NULL AND ms IS NOT NULL) u
           ASOF JOIN n ON u.ip_s = n.ip_s AND u.ms >= n.ms)
SELECT coalesce(f.name, t.name) AS service, count(*) AS connections, count(t.name) AS inferred,
       count(DISTINCT ip_c) AS clients, CAST(sum(c) AS BIGINT) AS bytes_sent, CAST(sum(s) AS BIGINT) AS bytes_received
FROM f LEFT JOIN t USING (r) GROUP BY 1
"""
SERVER_QUALITY_REPORT_SQL = """
WITH f AS (SELECT *, CAST(date_trunc('month', make_timestamp(CAST(floor(first_time_abs / 1000) AS BIGINT) * 1000000)) AS DATE) AS month
           FROM tcp_flows WHERE first_time_abs >= -62135596800000 AND first_time_abs < 253402300800000),
     g AS (SELECT ip_s, month, count(*) AS connections,
                  sum(rexmit_pkts_s) FILTER (data_pkts_s IS NOT NULL) / nullif(sum(data_pkts_s) FILTER (rexmit_pkts_s IS NOT NULL), 0)
                  AS resent_share
           FROM f GROUP BY ip_s, month),
     v AS (SELECT ip_s, month, average_rtt_c AS rtt, row_number() OVER (PARTITION BY ip_s, month ORDER BY average_rtt_c) AS place,
                  count(*) OVER (PARTITION BY ip_s, month) AS n
           FROM f WHERE rtt_count_c > 0 AND isfinite(average_rtt_c)),
     q AS (SELECT ip_s, month, min(rtt) FILTER (place * 100 >= n * 50) AS median_rtt, min(rtt) FILTER (place * 100 >= n * 95) AS p95_rtt
           FROM v GROUP BY ip_s, month),
     m AS (SELECT g.*, median_rtt, p95_rtt FROM g LEFT JOIN q ON g.ip_s IS NOT DISTINCT FROM q.ip_s AND g.month = q.month)
SELECT m.ip_s, m.month, m.connections, m.median_rtt, m.p95_rtt, m.resent_share, m.p95_rtt / nullif(b.p95_rtt, 0) AS p95_change
FROM m LEFT JOIN m b ON m.ip_s IS NOT DISTINCT FROM b.ip_s AND b.month = m.month - INTERVAL 1 MONTH
"""
