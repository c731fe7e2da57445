"""Flight operators on a small comma-separated file with a header, NA values and
empty fields."""

from pyspark.sql import functions as F

from batchlens.operators import flights as ops
from batchlens.plans import flights as jobs
from batchlens.sources.delimited import read_flights
from tests.conftest import rows

HEADER = ("Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,"
          "FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,"
          "Distance,TaxiIn,TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,"
          "NASDelay,SecurityDelay,LateAircraftDelay")


def record(year, month, day, dow, sdep, carrier, arrdelay, ocode, dcode):
    fields = [""] * 29
    fields[0:4] = [year, month, day, dow]
    fields[5], fields[8], fields[14], fields[16], fields[17] = sdep, carrier, arrdelay, ocode, dcode
    return ",".join(str(f) for f in fields)


SMALL = [
    record(2005, 1, 3, 1, 905, "AA", 15, "JFK", "LAX"),
    record(2005, 1, 3, 1, 959, "AA", 14, "JFK", "LAX"),
    record(2005, 1, 4, 2, 2400, "UA", "NA", "LAX", "JFK"),
    record(2005, 2, 1, 2, 5, "UA", 60, "SFO", "JFK"),
]


def small_flights(spark, scratch, lines=SMALL, name="2005.csv"):
    path = f"{scratch}/{name}"
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return read_flights(spark, path)


def test_reader_keeps_header_row_and_na(spark, scratch):
    df = small_flights(spark, scratch, [HEADER] + SMALL)
    assert len(df.columns) == 29
    header = df.filter(F.col("year").isNull()).first()
    assert header["carrier"] == "UniqueCarrier" and header["ocode"] == "Origin"
    assert df.filter(F.col("arrdelay").isNull()).count() == 2
    assert read_flights(spark, f"{scratch}/2005.csv", header=True).count() == 4


def test_airport_traffic(spark, scratch):
    df = small_flights(spark, scratch)
    assert rows(ops.airport_traffic(df, "out")) == [("JFK", 2), ("LAX", 1), ("SFO", 1)]
    assert rows(ops.airport_traffic(df, "in")) == [("JFK", 2), ("LAX", 2)]
    assert rows(ops.airport_traffic(df, "total")) == [("JFK", 4), ("LAX", 3)]
    assert rows(ops.airport_traffic(df, "total", by_month=True)) == [("JFK", 1, 3), ("LAX", 1, 3)]


def test_null_code_group_counts_zero(spark, scratch):
    df = small_flights(spark, scratch, SMALL + [record(2006, 3, 1, 1, 100, "AA", 0, "", "JFK")])
    out = dict((a, n) for a, n in rows(ops.airport_traffic(df, "out")))
    assert out[None] == 0 and out["JFK"] == 2
    assert rows(ops.airport_traffic(df, "total")) == [("JFK", 5), ("LAX", 3)]


def test_codes_compare_exactly(spark, scratch):
    df = small_flights(spark, scratch, SMALL + [record(2005, 1, 3, 1, 905, "AA", 1, "jfk", "JFK "),
                                                record(2005, 1, 3, 1, 905, "AA", 1, "JFK ", "jfk")])
    total = dict(rows(ops.airport_traffic(df, "total")))
    assert total["jfk"] == 2 and total["JFK "] == 2 and total["JFK"] == 4


def test_top_airports_ties(spark, scratch):
    df = small_flights(spark, scratch)
    assert ops.top_airports(df, "out", k=2).collect() == [("JFK", 2), ("LAX", 1)]


def test_delay_rates(spark, scratch):
    df = small_flights(spark, scratch, [HEADER] + SMALL)
    by_hour = {r[0]: tuple(r[1:]) for r in ops.delay_rates(df, ["hour"]).collect()}
    assert by_hour[9] == (2, 1, 0.5) and by_hour[0] == (2, 1, 0.5) and by_hour[None] == (0, 0, None)
    by_month = {r[0]: tuple(r[1:]) for r in ops.delay_rates(df, ["month"]).collect()}
    assert by_month[1] == (3, 1, 1 / 3) and by_month[2] == (1, 1, 1.0)


def test_stacked_report_equals_single_reports(spark, scratch):
    df = small_flights(spark, scratch, [HEADER] + SMALL)
    stacked = ops.delay_rates_stacked(df, jobs.DELAY_DIMENSIONS)
    for dim in jobs.DELAY_DIMENSIONS:
        single = rows(ops.delay_rates(df, [dim]))
        part = rows(stacked.filter(F.col("dimension") == dim).drop("dimension"))
        assert part == single


def test_carrier_volume_and_routes(spark, scratch):
    df = small_flights(spark, scratch, [HEADER] + SMALL)
    vol = {(r[0], r[1]): r[2] for r in ops.carrier_volume(df).collect()}
    assert abs(vol[(2005, "AA")] - 0.30103) < 1e-5 and vol[(None, "UniqueCarrier")] is None
    assert rows(ops.route_counts(df)) == [("JFK", "LAX", 2), ("LAX", "JFK", 1), ("Origin", "Dest", 1),
                                          ("SFO", "JFK", 1)]


def test_multi_year_files_read_as_one(spark, scratch):
    small_flights(spark, scratch, SMALL[:2], "2005.csv")
    small_flights(spark, scratch, [record(2006, 1, 1, 1, 905, "AA", 1, "JFK", "LAX")], "2006.csv")
    df = read_flights(spark, f"{scratch}/{{2005,2006}}.csv")
    assert rows(df.groupBy("year").count()) == [(2005, 2), (2006, 1)]


def test_busiest_airports_job_writes_three_reports(spark, scratch):
    small_flights(spark, scratch)
    out = f"{scratch}/out"
    total = jobs.busiest_airports_from_csv(spark, f"{scratch}/2005.csv", out)
    assert total.collect() == [("JFK", 4), ("LAX", 3)]
    read = lambda name: sorted(r[0] for r in spark.read.text(f"{out}/{name}").collect())
    assert read("departures") == ["JFK\t2", "LAX\t1", "SFO\t1"]
    assert read("arrivals") == ["JFK\t2", "LAX\t2"]
    assert read("total") == ["JFK\t4", "LAX\t3"]


def test_monthly_share_sums_to_one(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/airline_ontime.parquet")
    sums = ops.carrier_monthly_share(df).groupBy("year", "month").agg(F.sum("share").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_quantiles_within_rank_error(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/airline_ontime.parquet")
    got = {r["carrier"]: r for r in ops.arrdelay_quantiles(df).collect()}
    values = {}
    for r in df.select("carrier", "arrdelay").collect():
        if r["arrdelay"] is not None:
            values.setdefault(r["carrier"], []).append(r["arrdelay"])
    for carrier, row in got.items():
        vals = sorted(values.get(carrier, []))
        assert row["n"] == len(vals)
        if not vals:
            assert row["p50"] is None and row["p90"] is None
            continue
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1
