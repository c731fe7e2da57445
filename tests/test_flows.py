"""Flow operators on a small space-separated log."""

from datetime import datetime

from batchlens.operators import flows as ops
from batchlens.plans import flows as jobs
from batchlens.sources.delimited import read_flows
from batchlens.sources.schemas import FLOW_FIELDS
from tests.conftest import rows

COLUMNS = [name for name, _ in FLOW_FIELDS]


def flow_line(ip_c, ip_s, data_bytes_c, first_time_abs, fqdn):
    fields = ["0"] * 113
    values = {"ip_c": ip_c, "ip_s": ip_s, "data_bytes_c": data_bytes_c,
              "first_time_abs": first_time_abs, "fqdn": fqdn}
    for name, value in values.items():
        fields[COLUMNS.index(name)] = value
    return " ".join(fields)


SMALL = [
    flow_line("c1", "s1", "100", "1300000000000", "google.it"),
    flow_line("c1", "s2", "50", "1340000000000", "www.google.it"),
    flow_line("c2", "s1", "150", "1300000000000", "google.it"),
    flow_line("c3", "s1", "-", "1340000000000", "-"),
]


def small_flows(spark, scratch, lines=SMALL):
    path = f"{scratch}/log.txt"
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_flows(spark, path)
    # "-" marks a missing value in this made-up log; unreadable numbers are null.
    return df.replace("-", None, subset=["fqdn"])


def test_reader_schema(spark, scratch):
    df = small_flows(spark, scratch)
    assert df.columns == COLUMNS and df.count() == 4
    assert df.filter("data_bytes_c IS NULL").count() == 1


def test_short_line_pads_with_nulls(spark, scratch):
    df = small_flows(spark, scratch, SMALL + ["c9 1.2.3.4"])
    short = df.filter("ip_c = 'c9'").first()
    assert short["port_c"] is None and short["ip_s"] is None and short["fqdn"] is None


def test_connection_counts(spark, scratch):
    df = small_flows(spark, scratch)
    assert rows(ops.connection_counts(df, "client")) == [("c1", 2), ("c2", 1), ("c3", 1)]
    assert rows(ops.connection_counts(df, "server")) == [("s1", 3), ("s2", 1)]
    both = rows(ops.connection_counts_both(df))
    assert both == [("client", "c1", 2), ("client", "c2", 1), ("client", "c3", 1),
                    ("server", "s1", 3), ("server", "s2", 1)]


def test_server_count_skips_null_client(spark, scratch):
    df = small_flows(spark, scratch, SMALL + [flow_line("", "s1", "10", "1300000000000", "x.it")])
    assert df.filter("ip_c IS NULL").count() == 1
    assert dict(rows(ops.connection_counts(df, "server")))["s1"] == 3
    assert dict(rows(ops.connection_counts(df, "client")))[None] == 0


def test_domain_bytes_top(spark, scratch):
    df = small_flows(spark, scratch)
    assert rows(ops.domain_clients(df, "google.it")) == [("c1", 1), ("c2", 1)]
    assert rows(ops.client_bytes(df)) == [("c1", 150), ("c2", 150), ("c3", None)]
    assert ops.top_clients(df, 1).collect() == [("c1", 150)]
    assert ops.top_clients(df, 5).collect() == [("c1", 150), ("c2", 150), ("c3", None)]
    assert rows(ops.top_clients_per_server(df, 1)) == [("s1", "c2", 150), ("s2", "c1", 50)]


def test_cube(spark, scratch):
    cube = rows(ops.connection_cube(small_flows(spark, scratch)))
    assert len(cube) == 10
    assert (None, None, 3, 4) in cube
    assert ("c1", 2011, 0, 1) in cube and (None, 2012, 2, 2) in cube and ("c1", None, 1, 2) in cube


def test_distinct_and_hourly(spark, scratch):
    df = small_flows(spark, scratch)
    assert rows(ops.server_distinct_clients(df)) == [("s1", 3, 3), ("s2", 1, 1)]
    assert rows(ops.domain_traffic(df)) == [(None, 1, 1, None), ("google.it", 2, 2, 250),
                                            ("www.google.it", 1, 1, 50)]
    hours = rows(ops.hourly_connections(df))
    assert hours == [(datetime(2011, 3, 13, 7, 0), 2), (datetime(2012, 6, 18, 6, 0), 2)]


def test_connection_report_job(spark, scratch):
    small_flows(spark, scratch)
    out = f"{scratch}/out"
    result = jobs.client_server_connection_report_from_logs(spark, f"{scratch}/log.txt", out)
    assert result.count() == 5
    clients = sorted(r[0] for r in spark.read.text(f"{out}/client").collect())
    assert clients == ["c1\t2", "c2\t1", "c3\t1"]


def test_client_jobs_over_log_files(spark, scratch):
    small_flows(spark, scratch)
    log = f"{scratch}/log.txt"
    assert rows(jobs.domain_clients_from_logs(spark, log, f"{scratch}/google", "google.it")) == [("c1", 1), ("c2", 1)]
    assert rows(jobs.client_bytes_from_logs(spark, log, f"{scratch}/bytes")) == [("c1", 150), ("c2", 150), ("c3", None)]
