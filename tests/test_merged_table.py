"""A streaming result that is merged while the stream and its readers go on. Rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from batchlens.streaming import jobs
from batchlens.streaming.merged import MergedTable
from tests.conftest import rows


@pytest.fixture()
def make_table(spark, scratch):
    return lambda every=100: MergedTable(spark, f"{scratch}/table", ["k"], "k string, v long", every)


def batch(spark, **values):
    return spark.createDataFrame([(None if k == "none" else k, v) for k, v in values.items()], "k string, v long")


def test_readers_find_every_total_once_before_during_and_after_a_merge(spark, scratch, make_table):
    table = make_table()
    assert rows(table.read()) == []
    table.upsert(batch(spark, a=1, b=1, none=1), 0)
    table.upsert(batch(spark, a=2), 1)
    early = table.read()
    want = [(None, 1), ("a", 2), ("b", 1)]
    table.merge(1)
    assert rows(table.read()) == want == rows(early)
    table.upsert(batch(spark, b=5, c=1), 2)
    late = table.read()
    table.merge(2)
    # The first merge's batches are gone, but a reader that began after that merge still finds its files.
    assert not os.path.exists(f"{scratch}/table/epochs/0")
    want = [(None, 1), ("a", 2), ("b", 5), ("c", 1)]
    assert rows(late) == want == rows(table.read())
    assert len(table.read().inputFiles()) == len(spark.read.parquet(table._sources()[0]).inputFiles())


def test_a_merge_that_was_cut_off_is_not_read(spark, scratch, make_table):
    first = make_table()
    first.upsert(batch(spark, a=1), 0)
    first.upsert(batch(spark, a=2, b=1), 1)
    # What a run that ended in the middle of a merge and of a batch leaves behind.
    batch(spark, a=77).selectExpr("*", "9L AS epoch").write.parquet(f"{scratch}/table/merged/9-cut")
    os.remove(f"{scratch}/table/merged/9-cut/_SUCCESS")
    batch(spark, a=66).selectExpr("*", "2L AS epoch").write.parquet(f"{scratch}/table/epochs/2")
    os.remove(f"{scratch}/table/epochs/2/_SUCCESS")
    second = make_table()
    assert rows(second.read()) == [("a", 2), ("b", 1)]
    second.upsert(batch(spark, a=3), 2)
    second.merge(2)
    second.upsert(batch(spark, b=4), 3)
    second.merge(3)
    assert rows(second.read()) == [("a", 3), ("b", 4)]
    # A run deletes only what it made itself.
    assert os.path.exists(f"{scratch}/table/epochs/0") and not os.path.exists(f"{scratch}/table/epochs/2")


def test_usage_over_many_batches_and_a_restart(spark, scratch):
    day = 86_400_000.0
    log = [(None if i % 11 == 0 else f"c{i % 7}", (i * 37 % 5) * day + i if i % 13 else None, i if i % 3 else None, None)
           for i in range(240)] + [("far", 1e18, 1, 1), ("nan", float("nan"), 1, 1)]
    flows = spark.createDataFrame(log, "ip_c string, first_time_abs double, data_bytes_c long, data_bytes_s long")
    want = rows(flows.withColumn("day", F.when(F.col("first_time_abs") < 1e15, F.expr("date_from_unix_date(int(floor(first_time_abs / 86400000)))")))
                .groupBy("ip_c", "day").agg(F.count("*"), F.sum("data_bytes_c"), F.sum("data_bytes_s")))
    first, second = flows.randomSplit([0.6, 0.4], seed=5)
    first.repartition(5).write.parquet(f"{scratch}/log")
    for more in (second, None):
        table = jobs.client_usage_table(spark, scratch, merge_every=2)
        query = jobs.run_client_usage(jobs.read_table_stream(spark, f"{scratch}/log", max_files_per_trigger=1), table, scratch)
        while query.isActive:
            keys = [r[:2] for r in rows(table.read())]
            assert len(keys) == len(set(keys))
        query.awaitTermination()
        table.wait()
        if more is not None:
            more.repartition(4).write.mode("append").parquet(f"{scratch}/log")
    assert rows(table.read()) == want
    assert os.listdir(f"{scratch}/table/merged")
