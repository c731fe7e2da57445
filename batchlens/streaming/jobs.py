"""Streaming jobs: airport traffic, client connections and daily usage, follower counts, word counts.

Each ``run_*`` function starts a query over a file stream and returns its
``StreamingQuery``; each ``streaming_*`` function processes everything available in
a table folder (``availableNow``), waits for it and returns the result table. The
state store and stream progress live in ``<out_dir>/checkpoint``; the result table
lives in ``<out_dir>/table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchlens.functions.columns import utc_date
from batchlens.operators.graph import is_valid_edge
from batchlens.operators.text import tokens
from batchlens.session import work_dir
from batchlens.streaming.merged import MERGE_EVERY, MergedTable
from batchlens.streaming.upsert import read_upserts, upsert_batch


def read_table_stream(spark: SparkSession, folder: str, name_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of a folder read as a stream of appended files.

    ``name_glob`` keeps only the files whose name matches (for a folder that holds
    several tables). The schema is taken from the files already present.
    """
    batch = spark.read
    reader = spark.readStream
    if name_glob:
        batch = batch.option("pathGlobFilter", name_glob)
        reader = reader.option("pathGlobFilter", name_glob)
    reader = reader.schema(batch.parquet(folder).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _table_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger) -> DataFrame:
    # A pattern matches a table stored as one file as well as a folder of part files.
    return read_table_stream(spark, f"{data_dir}/{table}.parque[t]", None, max_files_per_trigger)


def _start(counts: DataFrame, out_dir: str, name: str, finish=None, side=None,
           available_now: bool = True) -> StreamingQuery:
    table = f"{out_dir}/table"

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        upsert_batch(finish(batch) if finish else batch, epoch_id, table)

    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", f"{out_dir}/checkpoint/{name}")
              .foreachBatch(each_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_airport_traffic(flights: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep departures plus arrivals per airport; an airport is upserted once it has
    been seen both as an origin and as a destination."""
    stacked = flights.selectExpr("stack(2, true, ocode, false, dcode) AS (is_out, airport)") \
        .filter(F.col("airport").isNotNull())
    counts = stacked.groupBy("airport").agg(
        F.count(F.when(F.col("is_out"), 1)).alias("departures"),
        F.count(F.when(~F.col("is_out"), 1)).alias("arrivals"))

    def finish(batch: DataFrame) -> DataFrame:
        both = (F.col("departures") > 0) & (F.col("arrivals") > 0)
        return batch.filter(both).select("airport", (F.col("departures") + F.col("arrivals")).alias("flights"))

    return _start(counts, out_dir, "airport_traffic", finish, available_now=available_now)


def run_client_connections(flows: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep connections per client address (rows with a non-null ``ip_c``)."""
    counts = flows.groupBy("ip_c").agg(F.count("ip_c").alias("connections"))
    return _start(counts, out_dir, "client_connections", available_now=available_now)


def run_follower_counts(edges: DataFrame, out_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Keep followers per user from valid edges; rejected edges are appended to
    ``<out_dir>/rejected`` by a second query over the same stream."""
    counts = edges.filter(is_valid_edge()).groupBy("id").agg(F.count(F.lit(1)).alias("followers"))
    rejected = (edges.filter(~is_valid_edge()).writeStream.format("parquet")
                .option("path", f"{out_dir}/rejected")
                .option("checkpointLocation", f"{out_dir}/checkpoint/rejected"))
    rejected = rejected.trigger(availableNow=True) if available_now else rejected
    return [_start(counts, out_dir, "follower_counts", available_now=available_now), rejected.start()]


def run_word_count(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep word-token counts (ASCII letters, digits and underscore runs)."""
    words = tokens(lines, "nonword")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, out_dir, "word_count", available_now=available_now)


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else work_dir(spark, job)


def streaming_airport_traffic(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the flight table to completion and return total traffic per airport."""
    out = _out(spark, out_dir, "streaming_airport_traffic")
    _wait(run_airport_traffic(_table_stream(spark, data_dir, "airline_ontime", max_files_per_trigger), out))
    return read_upserts(spark, f"{out}/table", ["airport"], "airport string, flights bigint")


def streaming_client_connections(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the flow table to completion and return connections per client."""
    out = _out(spark, out_dir, "streaming_client_connections")
    _wait(run_client_connections(_table_stream(spark, data_dir, "tcp_flows", max_files_per_trigger), out))
    return read_upserts(spark, f"{out}/table", ["ip_c"], "ip_c string, connections bigint")


def streaming_follower_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the edge table to completion and return followers per user."""
    out = _out(spark, out_dir, "streaming_follower_counts")
    _wait(run_follower_counts(_table_stream(spark, data_dir, "follow_edges", max_files_per_trigger), out))
    return read_upserts(spark, f"{out}/table", ["id"], "id bigint, followers bigint")


def streaming_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the corpus table to completion and return word-token counts."""
    out = _out(spark, out_dir, "streaming_word_count")
    _wait(run_word_count(_table_stream(spark, data_dir, "corpus_lines", max_files_per_trigger), out))
    return read_upserts(spark, f"{out}/table", ["word"], "word string, n bigint")


CLIENT_USAGE = "ip_c string, day date, connections bigint, bytes_sent bigint, bytes_received bigint"


def client_usage_table(spark: SparkSession, out_dir: str, merge_every: int = MERGE_EVERY) -> MergedTable:
    """The result table of ``run_client_usage``, to read at any time, also while the stream runs."""
    return MergedTable(spark, f"{out_dir}/table", ["ip_c", "day"], CLIENT_USAGE, merge_every)


def run_client_usage(flows: DataFrame, table: MergedTable, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep connections and bytes per client and UTC day. A row counts on its own day however late it
    arrives, so the totals of all days stay in the state store, on disk."""
    counts = flows.groupBy("ip_c", utc_date("first_time_abs").alias("day")).agg(
        F.count(F.lit(1)).alias("connections"), F.sum("data_bytes_c").alias("bytes_sent"),
        F.sum("data_bytes_s").alias("bytes_received"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/checkpoint/client_usage")
              .foreachBatch(table.upsert))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def streaming_client_usage(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the flow table to completion and return each client's daily traffic."""
    out = _out(spark, out_dir, "streaming_client_usage")
    table = client_usage_table(spark, out)
    _wait(run_client_usage(_table_stream(spark, data_dir, "tcp_flows", max_files_per_trigger), table, out))
    table.wait()
    return table.read()


CLIENT_USAGE_SQL = """
SELECT ip_c, CASE WHEN first_time_abs >= -62135596800000 AND first_time_abs < 253402300800000
                  THEN DATE '1970-01-01' + CAST(floor(first_time_abs / 86400000) AS INT) END AS day,
       count(*) AS connections, CAST(sum(data_bytes_c) AS BIGINT) AS bytes_sent, CAST(sum(data_bytes_s) AS BIGINT) AS bytes_received
FROM tcp_flows GROUP BY ALL
"""
