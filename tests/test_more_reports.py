"""Reports by distance and port, and adjacent words, with answers worked out by hand."""

import duckdb
import pytest

from batchlens.operators import flights, flows, text
from batchlens.plans import flights as flight_jobs
from batchlens.plans import flows as flow_jobs
from tests.conftest import rows


def test_delays_by_distance(spark):
    legs = spark.createDataFrame([(2005, 249, 15), (2005, 0, 14), (2006, 250, None), (None, None, None), (2030, 700, 99)],
                                 "year int, dist int, arrdelay int")
    assert rows(flights.delay_rates_by_distance(legs)) == [
        (None, 0, 0, None), (0, 2, 1, 0.5), (250, 1, 0, 0.0), (500, 1, 1, 1.0)]


def test_connections_by_port(spark):
    log = spark.createDataFrame([(80, "a"), (80, "a"), (80, None), (443, "a"), (None, None)], "port_s int, ip_c string")
    assert rows(flows.server_port_connections(log)) == [(None, 1, 0), (80, 3, 1), (443, 1, 1)]


def test_adjacent_words(spark):
    lines = spark.createDataFrame([("a a b",), ("a a b",), (" a",), ("",), ("...",), ("x",)], "line string")
    assert rows(text.adjacent_pairs(lines)) == [("", "a", 1), ("a", "a", 2), ("a", "b", 2)]


@pytest.mark.parametrize("job, sql, table", [
    (flight_jobs.delay_by_distance_band, flight_jobs.DELAY_BY_DISTANCE_BAND_SQL, "airline_ontime"),
    (flow_jobs.server_port_connections, flow_jobs.SERVER_PORT_CONNECTIONS_SQL, "tcp_flows")])
def test_reports_match_sql(spark, data_root, job, sql, table):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_root}/odd/{table}.parquet'")
    got = {r[0]: tuple(r) for r in job(spark, f"{data_root}/odd").collect()}
    assert got == {r[0]: r for r in con.execute(sql).fetchall()}


def test_far_users_and_long_chains_are_complete(spark):
    from batchlens.operators.graph import connected_components, hops_to

    chain = spark.createDataFrame([(i, i + 1) for i in range(12)], "id long, fr long")
    assert rows(hops_to(chain, 0)) == [(i, i) for i in range(13)]
    assert {r.component for r in connected_components(chain).collect()} == {0}


def test_existing_output_folder_is_refused(spark, data_root, scratch):
    from batchlens.plans.text import word_count_whitespace

    with pytest.raises(FileExistsError):
        word_count_whitespace(spark, f"{data_root}/odd", scratch)
