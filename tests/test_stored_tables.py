"""Tables that jobs keep: the flight table by year, the search index and the delay model. Rows are made up."""

import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from batchlens.operators import search_index
from batchlens.operators.prediction import late_arrival_chance
from batchlens.plans import flights as flight_jobs
from batchlens.plans import flows, graph, text
from batchlens.plans.flights import late_arrival_prediction
from batchlens.sources.flight_table import flight_table, load_flight_files, load_flights, quarantined_flights
from batchlens.sources.schemas import FLIGHT_SCHEMA
from tests.conftest import rows


def legs(spark, dated):
    fields = FLIGHT_SCHEMA.fieldNames()
    row = dict.fromkeys(fields)
    return spark.createDataFrame([tuple({**row, **d}[f] for f in fields) for d in dated], FLIGHT_SCHEMA)


def day(y, m, d, **more):
    return {"year": y, "month": m, "day": d, **more}


def files(folder):
    return {os.path.join(base, n): os.stat(os.path.join(base, n)).st_mtime_ns
            for base, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def test_a_year_is_replaced_alone(spark, scratch):
    first = legs(spark, [day(2005, 2, 28, ocode="A"), day(2005, 2, 28, ocode="A"), day(2005, 2, 28, ocode="a "), day(2005, 2, 29),
                         day(2004, 2, 29), day(1900, 2, 29), day(2005, 13, 1), day(2005, 0, 1), day(0, 1, 1), day(2005, 1, None),
                         day(10000, 1, 1), {"carrier": "UniqueCarrier"}])
    loaded = load_flights(first, scratch, "first")
    found = rows(loaded.select(F.col("flight_date").cast("string"), "year", "ocode"))
    assert found == [("2004-02-29", 2004, None), ("2005-02-28", 2005, "A"), ("2005-02-28", 2005, "a ")]
    assert loaded.columns == ["flight_date", *FLIGHT_SCHEMA.fieldNames()]
    assert quarantined_flights(spark, scratch).count() == 8
    before = files(f"{scratch}/flights/year=2004")

    load_flights(legs(spark, [day(2005, 3, 1, ocode="B"), {"tn": "TailNum"}]), scratch, "second")
    assert rows(flight_table(spark, scratch).select("year", "ocode")) == [(2004, None), (2005, "B")]
    assert before and files(f"{scratch}/flights/year=2004") == before
    assert quarantined_flights(spark, scratch).groupBy("load").count().orderBy("load").collect() == [("first", 8), ("second", 1)]

    again = rows(load_flights(first, scratch, "first"))
    assert again == rows(load_flights(first, scratch, "first")) and len(again) == 3
    assert quarantined_flights(spark, scratch).count() == 9


def test_files_are_loaded_with_their_header_lines_apart(spark, scratch):
    header = ",".join(FLIGHT_SCHEMA.fieldNames())
    line = "2005,1,2,7,900,855,1100,1050,XE,12,N1,120,115,100,10,5,IAH,AUS,140,5,15,0,,0,0,0,0,0,0"
    spark.createDataFrame([(header,), (line,), (line,)], "value string").coalesce(1).write.text(f"{scratch}/2005.csv")
    table = load_flight_files(spark, f"{scratch}/2005.csv", f"{scratch}/table", "2005")
    assert [(str(r.flight_date), r.ocode, r.latedelay) for r in table.collect()] == [("2005-01-02", "IAH", 0)]
    assert [(r.year, r.ocode, r.load) for r in quarantined_flights(spark, f"{scratch}/table").collect()] == [(None, "ocode", "2005")]


def test_a_word_is_looked_up_in_its_own_folder(spark, scratch):
    lines = spark.createDataFrame([("f", 0, "the cat the"), ("f", 12, "cat"), ("f", 12, "cat"), ("g", 0, "The café"), ("g", 9, "..."), ("g", 12, "")],
                                  "path string, byte_offset long, line string")
    search_index.write_index(search_index.postings(lines), f"{scratch}/index")
    assert rows(search_index.read_index(spark, f"{scratch}/index")) == [
        ("The", "g", 1, [0]), ("caf", "g", 1, [0]), ("cat", "f", 3, [0, 12]), ("the", "f", 2, [0])]
    found = search_index.look_up(spark, f"{scratch}/index", "cat")
    assert rows(found) == [("f", 3, [0, 12])]
    read = {os.path.basename(os.path.dirname(f)) for f in found.inputFiles()}
    assert len(read) <= 4
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "EqualTo(word,cat)" in plan
    assert rows(search_index.look_up(spark, f"{scratch}/index", "dog")) == []


def log_loss(pairs):
    return -sum(math.log(p if late else 1 - p) for late, p in pairs) / len(pairs)


def test_the_delay_model_halves_the_loss_of_the_base_rate(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    found = late_arrival_prediction(spark, folder, f"{scratch}/delays")
    flights = spark.read.parquet(f"{folder}/airline_ontime.parquet").filter("arrdelay is not null")
    latest = flights.agg(F.max("year")).first()[0]
    assert found.count() == flights.filter(F.col("year") == latest).count()
    rate = flights.filter(F.col("year") < latest).agg(F.avg((F.col("arrdelay") >= 15).cast("int"))).first()[0]
    pairs = [(r.late, r.probability) for r in found.collect()]
    assert all(0 < p < 1 for _, p in pairs)
    assert log_loss(pairs) <= 0.5 * log_loss([(late, rate) for late, _ in pairs])
    # The stored model gives the same chances.
    model = PipelineModel.load(f"{scratch}/delays/model")
    again = late_arrival_chance(model, flights.filter(F.col("year") == latest)).collect()
    assert sorted(r.probability for r in again) == sorted(p for _, p in pairs)


def test_one_year_has_nothing_to_learn_from(spark, scratch):
    legs(spark, [day(2005, 1, 1, arrdelay=3)]).write.parquet(f"{scratch}/airline_ontime.parquet")
    assert late_arrival_prediction(spark, scratch).collect() == []


FILE_JOBS = [
    (text.word_count_from_files, {"rule": "whitespace"}), (flight_jobs.busiest_airports_from_csv, {}),
    (flight_jobs.delay_rate_report_from_csv, {}), (flight_jobs.carrier_yearly_volume_from_csv, {}),
    (flows.client_server_connection_report_from_logs, {}), (flows.client_connection_counts_from_logs, {}),
    (flows.domain_clients_from_logs, {}), (flows.client_bytes_from_logs, {}), (graph.follower_report_from_text, {})]


@pytest.mark.parametrize("job, options", FILE_JOBS, ids=[job.__name__ for job, _ in FILE_JOBS])
def test_jobs_over_files_refuse_a_folder_that_exists(spark, scratch, job, options):
    with open(f"{scratch}/input.txt", "w") as file:
        file.write("a line\n")
    os.mkdir(f"{scratch}/out")
    with pytest.raises(FileExistsError):
        job(spark, f"{scratch}/input.txt", out_dir=f"{scratch}/out", **options)
    assert os.listdir(f"{scratch}/out") == []


def test_delays_and_volume_of_flight_files(spark, scratch):
    lines = ["2005,1,2,7,900,855,1100,1050,XE,12,N1,120,115,100,15,5,IAH,AUS,140,5,15,0,,0,0,0,0,0,0",
             "2005,1,3,1,900,855,1100,1050,XE,12,N1,120,115,100,14,5,IAH,AUS,140,5,15,0,,0,0,0,0,0,0"]
    with open(f"{scratch}/2005.csv", "w") as file:
        file.write("\n".join(lines))
    delays = flight_jobs.delay_rate_report_from_csv(spark, f"{scratch}/2005.csv", f"{scratch}/delays")
    assert rows(delays.filter("dimension in ('day', 'year')")) == [("day", 2, 1, 1, 1.0), ("day", 3, 1, 0, 0.0), ("year", 2005, 2, 1, 0.5)]
    volume = flight_jobs.carrier_yearly_volume_from_csv(spark, [f"{scratch}/2005.csv"], f"{scratch}/volume")
    assert [tuple(r) for r in volume.collect()] == [(2005, "XE", math.log10(2))]
