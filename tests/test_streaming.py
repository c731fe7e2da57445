"""Streaming jobs: results equal the batch jobs over all rows, across several
batches and a stop and restart."""

from batchlens.operators import flights, flows, graph, text
from batchlens.streaming import jobs
from batchlens.streaming.upsert import read_upserts
from tests.conftest import rows


def _stream_in_two_steps(spark, scratch, table, run, keys, schema, data_root):
    source = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
    folder = f"{scratch}/{table}"
    first, second = source.randomSplit([0.5, 0.5], seed=7)
    first.repartition(2).write.parquet(folder)
    out = f"{scratch}/out"

    def once():
        started = run(jobs.read_table_stream(spark, folder, max_files_per_trigger=1), out)
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()
        return read_upserts(spark, f"{out}/table", keys, schema)

    partial = rows(once())
    second.repartition(2).write.mode("append").parquet(folder)
    final = rows(once())
    again = rows(once())
    return source, partial, final, again


def test_client_connections_restart(spark, scratch, data_root):
    source, partial, final, again = _stream_in_two_steps(
        spark, scratch, "tcp_flows", jobs.run_client_connections, ["ip_c"],
        "ip_c string, connections bigint", data_root)
    expected = rows(flows.connection_counts(source, "client"))
    assert final == expected and again == expected and partial != expected


def test_airport_traffic_restart(spark, scratch, data_root):
    source, _, final, again = _stream_in_two_steps(
        spark, scratch, "airline_ontime", jobs.run_airport_traffic, ["airport"],
        "airport string, flights bigint", data_root)
    expected = rows(flights.airport_traffic(source, "total"))
    assert final == expected and again == expected


def test_follower_counts_restart_and_rejects(spark, scratch, data_root):
    source, _, final, again = _stream_in_two_steps(
        spark, scratch, "follow_edges", jobs.run_follower_counts, ["id"],
        "id bigint, followers bigint", data_root)
    expected = rows(graph.follower_counts(source))
    assert final == expected and again == expected
    rejected = spark.read.parquet(f"{scratch}/out/rejected")
    assert rows(rejected) == rows(graph.rejected_edges(source))


def test_word_count_restart(spark, scratch, data_root):
    source, _, final, again = _stream_in_two_steps(
        spark, scratch, "corpus_lines", jobs.run_word_count, ["word"], "word string, n bigint", data_root)
    expected = rows(text.word_count(source, "nonword"))
    assert final == expected and again == expected


def test_table_folder_jobs(spark, data_root):
    got = rows(jobs.streaming_airport_traffic(spark, f"{data_root}/sf0.001"))
    source = spark.read.parquet(f"{data_root}/sf0.001/airline_ontime.parquet")
    assert got == rows(flights.airport_traffic(source, "total"))


def test_upserts_keep_latest_epoch(spark, scratch):
    from batchlens.streaming.upsert import upsert_batch
    table = f"{scratch}/t"
    upsert_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v bigint"), 0, table)
    upsert_batch(spark.createDataFrame([("a", 5)], "k string, v bigint"), 1, table)
    upsert_batch(spark.createDataFrame([("a", 5)], "k string, v bigint"), 1, table)
    assert rows(read_upserts(spark, table, ["k"], "k string, v bigint")) == [("a", 5), ("b", 1)]
    assert read_upserts(spark, f"{scratch}/none", ["k"], "k string, v bigint").count() == 0
