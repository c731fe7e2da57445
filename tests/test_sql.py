"""Each job against the SQL stated beside it, run by DuckDB over the same Parquet
tables: the sf0.01 tables and the small tables with nulls, repeated rows and
repeated keys. Quadratic co-occurrence jobs use the smallest scale, where the SQL's
position-by-position self-join stays small."""

import math

import duckdb
import pytest

from batchlens.plans import flights, flows, graph, text
from batchlens.streaming import jobs as streaming

TABLES = ["airline_ontime", "tcp_flows", "corpus_lines", "stop_list", "follow_edges"]

CHECKS = [
    (flights.airport_traffic_out, flights.AIRPORT_TRAFFIC_OUT_SQL),
    (flights.airport_traffic_in, flights.AIRPORT_TRAFFIC_IN_SQL),
    (flights.airport_traffic_total, flights.AIRPORT_TRAFFIC_TOTAL_SQL),
    (flights.airport_monthly_out, flights.AIRPORT_MONTHLY_OUT_SQL),
    (flights.airport_monthly_in, flights.AIRPORT_MONTHLY_IN_SQL),
    (flights.airport_monthly_total, flights.AIRPORT_MONTHLY_TOTAL_SQL),
    (flights.top_airports_out, flights.TOP_AIRPORTS_OUT_SQL),
    (flights.top_airports_in, flights.TOP_AIRPORTS_IN_SQL),
    (flights.top_airports_total, flights.TOP_AIRPORTS_TOTAL_SQL),
    (flights.top_airport_months_out, flights.TOP_AIRPORT_MONTHS_OUT_SQL),
    (flights.top_airport_months_in, flights.TOP_AIRPORT_MONTHS_IN_SQL),
    (flights.top_airport_months_total, flights.TOP_AIRPORT_MONTHS_TOTAL_SQL),
    (flights.busiest_airports_report, flights.BUSIEST_AIRPORTS_REPORT_SQL),
    (flights.busiest_airport_months_report, flights.BUSIEST_AIRPORT_MONTHS_REPORT_SQL),
    (flights.delay_by_hour, flights.DELAY_BY_HOUR_SQL),
    (flights.delay_by_actual_hour, flights.DELAY_BY_ACTUAL_HOUR_SQL),
    (flights.delay_by_day, flights.DELAY_BY_DAY_SQL),
    (flights.delay_by_dow, flights.DELAY_BY_DOW_SQL),
    (flights.delay_by_month, flights.DELAY_BY_MONTH_SQL),
    (flights.delay_by_year, flights.DELAY_BY_YEAR_SQL),
    (flights.carrier_delay_by_hour, flights.CARRIER_DELAY_BY_HOUR_SQL),
    (flights.carrier_delay_by_month, flights.CARRIER_DELAY_BY_MONTH_SQL),
    (flights.carrier_delay_by_year, flights.CARRIER_DELAY_BY_YEAR_SQL),
    (flights.delay_rate_report, flights.DELAY_RATE_REPORT_SQL),
    (flights.carrier_delay_report, flights.CARRIER_DELAY_REPORT_SQL),
    (flights.carrier_yearly_volume, flights.CARRIER_YEARLY_VOLUME_SQL),
    (flights.route_counts, flights.ROUTE_COUNTS_SQL),
    (flights.route_delay_rates, flights.ROUTE_DELAY_RATES_SQL),
    (flights.origin_delay_rates, flights.ORIGIN_DELAY_RATES_SQL),
    (flights.top_routes_per_carrier, flights.TOP_ROUTES_PER_CARRIER_SQL),
    (flights.carrier_monthly_share, flights.CARRIER_MONTHLY_SHARE_SQL),
    (flights.knock_on_delays, flights.KNOCK_ON_DELAYS_SQL),
    (flights.disruption_causes, flights.DISRUPTION_CAUSES_SQL),
    (flights.missed_transfers, flights.MISSED_TRANSFERS_SQL),
    (flows.service_traffic, flows.SERVICE_TRAFFIC_SQL),
    (flows.server_quality_report, flows.SERVER_QUALITY_REPORT_SQL),
    (graph.follower_clustering, graph.FOLLOWER_CLUSTERING_SQL),
    (flows.client_sessions, flows.CLIENT_SESSIONS_SQL),
    (flows.server_peak_connections, flows.SERVER_PEAK_CONNECTIONS_SQL),
    (flows.client_connection_counts, flows.CLIENT_CONNECTION_COUNTS_SQL),
    (flows.server_connections, flows.SERVER_CONNECTIONS_SQL),
    (flows.client_server_connection_report, flows.CLIENT_SERVER_CONNECTION_REPORT_SQL),
    (flows.connection_cube, flows.CONNECTION_CUBE_SQL),
    (flows.connection_cube_by_month, flows.CONNECTION_CUBE_BY_MONTH_SQL),
    (flows.domain_clients, flows.DOMAIN_CLIENTS_SQL),
    (flows.client_bytes, flows.CLIENT_BYTES_SQL),
    (flows.top_clients_by_bytes, flows.TOP_CLIENTS_BY_BYTES_SQL),
    (flows.top_clients_per_server, flows.TOP_CLIENTS_PER_SERVER_SQL),
    (flows.server_distinct_clients, flows.SERVER_DISTINCT_CLIENTS_SQL),
    (flows.domain_traffic, flows.DOMAIN_TRAFFIC_SQL),
    (flows.hourly_connections, flows.HOURLY_CONNECTIONS_SQL),
    (streaming.streaming_client_usage, streaming.CLIENT_USAGE_SQL),
    (graph.edges_valid, graph.EDGES_VALID_SQL),
    (graph.edges_rejected, graph.EDGES_REJECTED_SQL),
    (graph.follower_counts, graph.FOLLOWER_COUNTS_SQL),
    (graph.following_counts, graph.FOLLOWING_COUNTS_SQL),
    (graph.follower_outliers, graph.FOLLOWER_OUTLIERS_SQL),
    (graph.follower_report, graph.FOLLOWER_REPORT_SQL),
    (graph.follower_degree_histogram, graph.FOLLOWER_DEGREE_HISTOGRAM_SQL),
    (graph.mutual_follows, graph.MUTUAL_FOLLOWS_SQL),
    (graph.follow_suggestions, graph.FOLLOW_SUGGESTIONS_SQL),
    (text.inverted_index, text.INVERTED_INDEX_SQL),
    (flights.flight_table_load, flights.FLIGHT_TABLE_LOAD_SQL),
    (text.stop_words, text.STOP_WORDS_SQL),
    (text.word_count_whitespace, text.WORD_COUNT_WHITESPACE_SQL),
    (text.word_count_delimiters, text.WORD_COUNT_DELIMITERS_SQL),
    (text.word_count_nonword, text.WORD_COUNT_NONWORD_SQL),
    (text.word_count_excluding_stopwords, text.WORD_COUNT_EXCLUDING_STOPWORDS_SQL),
    (text.word_count_normalized, text.WORD_COUNT_NORMALIZED_SQL),
    (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    (text.word_file_frequency, text.WORD_FILE_FREQUENCY_SQL),
    (text.top_words_per_file, text.TOP_WORDS_PER_FILE_SQL),
    (text.approx_top_words, text.APPROX_TOP_WORDS_SQL),
]

PAIR_CHECKS = [
    (text.cooccurrence_pairs, text.COOCCURRENCE_PAIRS_SQL),
    (text.cooccurrence_excluding_stopwords, text.COOCCURRENCE_EXCLUDING_STOPWORDS_SQL),
    (text.relative_frequencies, text.RELATIVE_FREQUENCIES_SQL),
    (text.stripe_relative_frequencies, text.STRIPE_RELATIVE_FREQUENCIES_SQL),
    (text.top_neighbors_per_word, text.TOP_NEIGHBORS_PER_WORD_SQL),
    (text.cooccurrence_stripes, text.COOCCURRENCE_STRIPES_SQL),
    (text.write_stripes_tsv, text.WRITE_STRIPES_TSV_SQL),
    (text.partition_sorted_pairs, text.PARTITION_SORTED_PAIRS_SQL),
    (text.cooccurrence_report, text.COOCCURRENCE_REPORT_SQL),
    (text.word_associations, text.WORD_ASSOCIATIONS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _sorted(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v) for v in r))


_CONNECTIONS = {}


def duck(folder):
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


def _check(spark, folder, job, sql):
    got = _sorted(job(spark, folder).collect())
    expected = _sorted(duck(folder).execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CHECKS, ids=[j.__name__ for j, _ in CHECKS])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    _check(spark, f"{data_root}/{scale}", job, sql)


@pytest.mark.parametrize("job,sql", PAIR_CHECKS, ids=[j.__name__ for j, _ in PAIR_CHECKS])
def test_pair_job_matches_sql(spark, data_root, job, sql):
    _check(spark, f"{data_root}/sf0.001", job, sql)
