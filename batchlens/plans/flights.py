"""Flight jobs: busiest airports, delay rates, carrier volume and routes.

Input is the ``airline_ontime`` table, or comma-separated yearly files read with
the declared 29-field schema (``batchlens.sources.read_flights``).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.columns import departure_hour
from batchlens.operators import flights as ops
from batchlens.operators import timelines
from batchlens.operators.prediction import is_late, late_arrival_chance, learn_late_arrivals
from batchlens.operators.relational import top_k
from batchlens.operators.transfers import missed_transfers as count_missed_transfers
from batchlens.plans.common import output_dir, store, tables
from batchlens.session import work_dir
from batchlens.sources.delimited import read_flights
from batchlens.sources.flight_table import load_flights
from batchlens.sources.sinks import write_reports
from batchlens.sources.tables import materialize

TOP_K = 20


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir).flights()


# ---------------------------------------------------------------- airport traffic

def airport_traffic_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departing flights per origin airport (null origin: its own group, 0 flights)."""
    return ops.airport_traffic(_flights(spark, data_dir), "out")


def airport_traffic_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving flights per destination airport (null destination: 0 flights)."""
    return ops.airport_traffic(_flights(spark, data_dir), "in")


def airport_traffic_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures plus arrivals of airports seen both as origin and as destination."""
    return ops.airport_traffic(_flights(spark, data_dir), "total")


def airport_monthly_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departing flights per origin airport and month number, years pooled."""
    return ops.airport_traffic(_flights(spark, data_dir), "out", by_month=True)


def airport_monthly_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving flights per destination airport and month number, years pooled."""
    return ops.airport_traffic(_flights(spark, data_dir), "in", by_month=True)


def airport_monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traffic per (airport, month) cell seen on both sides."""
    return ops.airport_traffic(_flights(spark, data_dir), "total", by_month=True)


def _top(spark, data_dir, direction, by_month, out_dir, job):
    result = ops.top_airports(_flights(spark, data_dir), direction, by_month, TOP_K)
    return store(result, output_dir(spark, out_dir, job))


def top_airports_out(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 20 airports with the most departures, stored as a tab-separated report."""
    return _top(spark, data_dir, "out", False, out_dir, "top_airports_out")


def top_airports_in(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 20 airports with the most arrivals, stored as a tab-separated report."""
    return _top(spark, data_dir, "in", False, out_dir, "top_airports_in")


def top_airports_total(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 20 airports with the most departures plus arrivals (the flagship report)."""
    return _top(spark, data_dir, "total", False, out_dir, "top_airports_total")


def top_airport_months_out(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 20 (airport, month) cells with the most departures, overall."""
    return _top(spark, data_dir, "out", True, out_dir, "top_airport_months_out")


def top_airport_months_in(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 20 (airport, month) cells with the most arrivals, overall."""
    return _top(spark, data_dir, "in", True, out_dir, "top_airport_months_in")


def top_airport_months_total(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 20 (airport, month) cells with the most total traffic, overall."""
    return _top(spark, data_dir, "total", True, out_dir, "top_airport_months_total")


def busiest_airports(flights: DataFrame, out_dir: str, by_month: bool = False, k: int = TOP_K) -> DataFrame:
    """Rank airports (or airport-month cells) by departures, arrivals and total
    traffic, store the three top-``k`` reports and return the total report.

    One scan and one shuffle produce both directions; the per-airport counts are
    stored once and the three small rankings are computed from them.
    """
    keys = ["airport", "month"] if by_month else ["airport"]
    sides = materialize(ops.airport_sides(flights, by_month), f"{out_dir}/_sides")
    write_reports(sides, {
        f"{out_dir}/departures": lambda s: top_k(ops.side_from_sides(s, "out", by_month), "flights", keys, k),
        f"{out_dir}/arrivals": lambda s: top_k(ops.side_from_sides(s, "in", by_month), "flights", keys, k),
    })
    total = top_k(ops.total_from_sides(sides, by_month), "flights", keys, k)
    return store(total, out_dir, {"total": lambda t: t})


def busiest_airports_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 20 airports by departures, arrivals and total; three stored reports."""
    return busiest_airports(_flights(spark, data_dir), output_dir(spark, out_dir, "busiest_airports"))


def busiest_airport_months_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 20 (airport, month) cells by departures, arrivals and total; three reports."""
    return busiest_airports(_flights(spark, data_dir),
                            output_dir(spark, out_dir, "busiest_airport_months"), by_month=True)


def busiest_airports_from_csv(spark: SparkSession, paths, out_dir: str, by_month: bool = False) -> DataFrame:
    """The busiest-airports job over comma-separated yearly files."""
    return busiest_airports(read_flights(spark, paths), output_dir(spark, out_dir, "busiest_airports"), by_month)


# ---------------------------------------------------------------- delay rates

DELAY_DIMENSIONS = ["hour", "day", "dow", "month", "year"]
CARRIER_DIMENSIONS = ["hour", "month", "year"]


def _delay(spark, data_dir, by, out_dir, job):
    result = ops.delay_rates(_flights(spark, data_dir), by)
    return store(result, output_dir(spark, out_dir, job))


def delay_by_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay rate per scheduled departure hour (2400 counts as hour 0)."""
    return _delay(spark, data_dir, ["hour"], out_dir, "delay_by_hour")


def delay_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay rate per day of month."""
    return _delay(spark, data_dir, ["day"], out_dir, "delay_by_day")


def delay_by_dow(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay rate per day of week (1 is Monday)."""
    return _delay(spark, data_dir, ["dow"], out_dir, "delay_by_dow")


def delay_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay rate per month number, years pooled."""
    return _delay(spark, data_dir, ["month"], out_dir, "delay_by_month")


def delay_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay rate per year; header rows form the null group with 0 flights."""
    return _delay(spark, data_dir, ["year"], out_dir, "delay_by_year")


def delay_by_actual_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate per actual departure hour (from ``deptime``, 2400 as hour 0).

    Set beside the scheduled-hour report, it shows how much the reading of the hour
    changes the picture; cancelled flights have no actual time and form the null
    group.
    """
    flights = _flights(spark, data_dir).withColumn("hour", departure_hour("deptime"))
    return ops.delay_rates(flights, ["hour"])


def carrier_delay_by_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay rate per carrier and scheduled departure hour."""
    return _delay(spark, data_dir, ["carrier", "hour"], out_dir, "carrier_delay_by_hour")


def carrier_delay_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay rate per carrier and month number, years pooled."""
    return _delay(spark, data_dir, ["carrier", "month"], out_dir, "carrier_delay_by_month")


def carrier_delay_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay rate per carrier and year."""
    return _delay(spark, data_dir, ["carrier", "year"], out_dir, "carrier_delay_by_year")


def _stacked_report(flights: DataFrame, out_dir: str, dims, fixed) -> DataFrame:
    stacked = ops.delay_rates_stacked(flights, dims, fixed)
    cols = [*fixed, "value", "flights", "delayed", "delay_rate"]
    reports = {f"by_{d}": (lambda s, d=d: s.filter(F.col("dimension") == d).select(*cols)) for d in dims}
    return store(stacked, out_dir, reports)


def delay_rate_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay rates by hour, day, day of week, month and year: five stored reports
    from one grouping-sets aggregation, returned stacked."""
    return _stacked_report(_flights(spark, data_dir), output_dir(spark, out_dir, "delay_rates"),
                           DELAY_DIMENSIONS, [])


def carrier_delay_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay rates per carrier by hour, month and year: three stored reports, stacked."""
    return _stacked_report(_flights(spark, data_dir), output_dir(spark, out_dir, "carrier_delays"),
                           CARRIER_DIMENSIONS, ["carrier"])


def delay_rate_report_from_csv(spark: SparkSession, paths, out_dir: str) -> DataFrame:
    """The five-report delay job over comma-separated flight files."""
    return _stacked_report(read_flights(spark, paths), output_dir(spark, out_dir, "delay_rates"), DELAY_DIMENSIONS, [])


# ---------------------------------------------------------------- carriers and routes

def carrier_yearly_volume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """log10 of flights per year and carrier, stored as a tab-separated report."""
    result = ops.carrier_volume(_flights(spark, data_dir))
    return store(result, output_dir(spark, out_dir, "carrier_volume"))


def carrier_yearly_volume_from_csv(spark: SparkSession, year_paths, out_dir: str) -> DataFrame:
    """The carrier-volume job over several yearly files read as one input."""
    return store(ops.carrier_volume(read_flights(spark, year_paths)), output_dir(spark, out_dir, "carrier_volume"))


def route_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flights per directed route, stored as a tab-separated report."""
    return store(ops.route_counts(_flights(spark, data_dir)), output_dir(spark, out_dir, "routes"))


def route_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate per directed route."""
    return ops.delay_rates(_flights(spark, data_dir), ["ocode", "dcode"])


def origin_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate of departing flights per origin airport."""
    rates = ops.delay_rates(_flights(spark, data_dir), ["ocode"])
    return rates.withColumnRenamed("ocode", "airport")


def top_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest directed routes of each carrier."""
    return ops.top_routes_per_carrier(_flights(spark, data_dir), 5)


def carrier_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of all flights in each calendar month."""
    return ops.carrier_monthly_share(_flights(spark, data_dir))


def approx_arrdelay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier."""
    return ops.arrdelay_quantiles(_flights(spark, data_dir))


# ---------------------------------------------------------------- results stated in SQL
# The same results stated in plain SQL over the ``airline_ontime`` table (DuckDB
# dialect), used by the tests as an independent check of each job.

_OUT = "SELECT ocode AS airport, count(ocode) AS flights FROM airline_ontime GROUP BY ocode"
_IN = "SELECT dcode AS airport, count(dcode) AS flights FROM airline_ontime GROUP BY dcode"
_OUT_M = ("SELECT ocode AS airport, month, count(ocode) AS flights FROM airline_ontime "
          "GROUP BY ocode, month")
_IN_M = ("SELECT dcode AS airport, month, count(dcode) AS flights FROM airline_ontime "
         "GROUP BY dcode, month")
_TOTAL = (f"SELECT o.airport, o.flights + i.flights AS flights FROM ({_OUT}) o "
          f"JOIN ({_IN}) i ON o.airport = i.airport")
_TOTAL_M = (f"SELECT o.airport, o.month, o.flights + i.flights AS flights FROM ({_OUT_M}) o "
            f"JOIN ({_IN_M}) i ON o.airport = i.airport AND o.month = i.month")
_ORDER = " ORDER BY flights DESC NULLS LAST, airport ASC NULLS LAST LIMIT 20"
_ORDER_M = " ORDER BY flights DESC NULLS LAST, airport ASC NULLS LAST, month ASC NULLS LAST LIMIT 20"

AIRPORT_TRAFFIC_OUT_SQL = _OUT
AIRPORT_TRAFFIC_IN_SQL = _IN
AIRPORT_TRAFFIC_TOTAL_SQL = _TOTAL
AIRPORT_MONTHLY_OUT_SQL = _OUT_M
AIRPORT_MONTHLY_IN_SQL = _IN_M
AIRPORT_MONTHLY_TOTAL_SQL = _TOTAL_M
TOP_AIRPORTS_OUT_SQL = f"SELECT * FROM ({_OUT})" + _ORDER
TOP_AIRPORTS_IN_SQL = f"SELECT * FROM ({_IN})" + _ORDER
TOP_AIRPORTS_TOTAL_SQL = f"SELECT * FROM ({_TOTAL})" + _ORDER
TOP_AIRPORT_MONTHS_OUT_SQL = f"SELECT * FROM ({_OUT_M})" + _ORDER_M
TOP_AIRPORT_MONTHS_IN_SQL = f"SELECT * FROM ({_IN_M})" + _ORDER_M
TOP_AIRPORT_MONTHS_TOTAL_SQL = f"SELECT * FROM ({_TOTAL_M})" + _ORDER_M
BUSIEST_AIRPORTS_REPORT_SQL = TOP_AIRPORTS_TOTAL_SQL
BUSIEST_AIRPORT_MONTHS_REPORT_SQL = TOP_AIRPORT_MONTHS_TOTAL_SQL

_HOUR = "CAST(floor(sdeptime / 100) AS BIGINT) % 24"
_DELAY_AGGS = ("count(year) AS flights, "
               "count(CASE WHEN arrdelay >= 15 THEN year END) AS delayed")
_RATE = "CASE WHEN flights = 0 THEN NULL ELSE delayed::DOUBLE / flights END AS delay_rate"


def _delay_sql(select_keys: str, group_keys: str) -> str:
    return (f"SELECT *, {_RATE} FROM (SELECT {select_keys}, {_DELAY_AGGS} "
            f"FROM airline_ontime GROUP BY {group_keys})")


DELAY_BY_HOUR_SQL = _delay_sql(f"CAST({_HOUR} AS INT) AS hour", "1")
DELAY_BY_ACTUAL_HOUR_SQL = _delay_sql("CAST(CAST(floor(deptime / 100) AS BIGINT) % 24 AS INT) AS hour", "1")
DELAY_BY_DAY_SQL = _delay_sql("day", "day")
DELAY_BY_DOW_SQL = _delay_sql("dow", "dow")
DELAY_BY_MONTH_SQL = _delay_sql("month", "month")
DELAY_BY_YEAR_SQL = _delay_sql("year", "year")
CARRIER_DELAY_BY_HOUR_SQL = _delay_sql(f"carrier, CAST({_HOUR} AS INT) AS hour", "1, 2")
CARRIER_DELAY_BY_MONTH_SQL = _delay_sql("carrier, month", "carrier, month")
CARRIER_DELAY_BY_YEAR_SQL = _delay_sql("carrier, year", "carrier, year")
ROUTE_DELAY_RATES_SQL = _delay_sql("ocode, dcode", "ocode, dcode")
ORIGIN_DELAY_RATES_SQL = _delay_sql("ocode AS airport", "ocode")

DELAY_RATE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST(v AS INT) AS value, flights, delayed, delay_rate "
    f"FROM ({_delay_sql(f'{expr} AS v', '1')})"
    for d, expr in [("hour", _HOUR), ("day", "day"), ("dow", "dow"), ("month", "month"),
                    ("year", "year")])

CARRIER_DELAY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, carrier, CAST(v AS INT) AS value, flights, delayed, delay_rate "
    f"FROM ({_delay_sql(f'carrier, {expr} AS v', '1, 2')})"
    for d, expr in [("hour", _HOUR), ("month", "month"), ("year", "year")])

CARRIER_YEARLY_VOLUME_SQL = (
    "SELECT year, carrier, CASE WHEN count(year) = 0 THEN NULL ELSE log10(count(year)) END "
    "AS log10_flights FROM airline_ontime GROUP BY year, carrier")

ROUTE_COUNTS_SQL = ("SELECT ocode, dcode, count(ocode) AS flights FROM airline_ontime "
                    "GROUP BY ocode, dcode")

TOP_ROUTES_PER_CARRIER_SQL = """
SELECT carrier, CAST(rank AS INT) AS rank, ocode, dcode, flights FROM (
  SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY flights DESC,
         ocode ASC NULLS LAST, dcode ASC NULLS LAST) AS rank
  FROM (SELECT carrier, ocode, dcode, count(ocode) AS flights FROM airline_ontime
        GROUP BY carrier, ocode, dcode))
WHERE rank <= 5
"""

CARRIER_MONTHLY_SHARE_SQL = """
SELECT year, month, carrier, flights,
       flights::DOUBLE / sum(flights) OVER (PARTITION BY year, month) AS share
FROM (SELECT year, month, carrier, count(*) AS flights FROM airline_ontime
      WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month, carrier)
"""


def delay_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of late arrivals per 250-mile band of route distance."""
    return ops.delay_rates_by_distance(tables(spark, data_dir).flights())


DELAY_BY_DISTANCE_BAND_SQL = _delay_sql("CAST(floor(dist / 250.0) * 250 AS INT) AS band_start", "1")


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often late departures follow a late arrival of the same aircraft, per airport."""
    return timelines.knock_on_delays(_flights(spark, data_dir))


def disruption_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes and cancelled flights of each carrier by cause."""
    return ops.disruption_causes(_flights(spark, data_dir))


KNOCK_ON_DELAYS_SQL = """
WITH f AS (SELECT tn, (year, month, day, sdeptime) AS stop, ocode, depdelay >= 15 AS late_out, arrdelay >= 15 AS late_in
           FROM airline_ontime WHERE tn IS NOT NULL AND tn <> '0' AND year IS NOT NULL AND month IS NOT NULL
             AND day IS NOT NULL AND sdeptime IS NOT NULL AND depdelay IS NOT NULL),
     s AS (SELECT tn, stop, lag(coalesce(bool_or(late_in), false)) OVER (PARTITION BY tn ORDER BY stop) AS after
           FROM f GROUP BY tn, stop)
SELECT ocode AS airport, count(*) AS flights, count(*) FILTER (after) AS after_late,
       count(*) FILTER (late_out) AS late_departures, count(*) FILTER (late_out AND after) AS knock_on,
       count(*) FILTER (late_out AND after) / nullif(count(*) FILTER (late_out), 0) AS knock_on_share
FROM f JOIN s USING (tn, stop) WHERE after IS NOT NULL GROUP BY ocode
"""
DISRUPTION_CAUSES_SQL = """
WITH causes(cause, code) AS (VALUES ('carrier', 'A'), ('weather', 'B'), ('nas', 'C'), ('security', 'D'),
                                    ('late_aircraft', NULL), ('unknown', '')),
     r AS (SELECT carrier, cause, code,
                  CASE cause WHEN 'carrier' THEN cdelay WHEN 'weather' THEN wdelay WHEN 'nas' THEN ndelay
                             WHEN 'security' THEN secdelay WHEN 'late_aircraft' THEN latedelay END AS minutes,
                  cancelled = '1' AND CASE WHEN ccode IN ('A', 'B', 'C', 'D') THEN ccode ELSE '' END = code AS hit
           FROM airline_ontime, causes),
     g AS (SELECT carrier, cause, CAST(sum(minutes) AS BIGINT) AS delay_minutes, count(*) FILTER (hit) AS cancelled_flights
           FROM r GROUP BY carrier, cause)
SELECT carrier, cause, delay_minutes, delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY carrier), 0) AS delay_share,
       cancelled_flights FROM g
"""


def flight_table_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The flight records loaded into a table by year, undated rows apart in its quarantine. Without
    ``table_dir`` it is a new table; ``batchlens.sources.flight_table`` loads files into an existing one."""
    return load_flights(_flights(spark, data_dir), table_dir or work_dir(spark, "flight_table"), load="airline_ontime")


def late_arrival_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chance of a late arrival for every flight of the latest year, by a model of the years before.

    The model is stored in ``<out_dir>/model`` and scores what is read back. Without earlier years there
    is nothing to learn from and no row.
    """
    fields = ["year", "month", "day", "sdeptime", "carrier", "fn", "ocode", "dcode", "depdelay"]
    flights = (_flights(spark, data_dir).filter("year is not null and arrdelay is not null")
               .select(*fields, "touttime", "setime", "dist", "arrdelay"))
    latest = flights.agg(F.max("year")).first()[0]
    past = flights.filter(F.col("year") < F.lit(latest))
    if past.isEmpty():
        return past.select(*fields, is_late().alias("late"), F.lit(0.5).alias("probability"))
    model_dir = f"{output_dir(spark, out_dir, 'late_arrivals')}/model"
    learn_late_arrivals(past).write().save(model_dir)
    scored = late_arrival_chance(PipelineModel.load(model_dir), flights.filter(F.col("year") == latest))
    return scored.select(*fields, is_late().alias("late"), "probability")


FLIGHT_TABLE_LOAD_SQL = """
SELECT DISTINCT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS flight_date, *
FROM airline_ontime
WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
  AND TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NOT NULL
"""


def missed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """At which airports delays and cancellations break passengers' transfers."""
    return count_missed_transfers(_flights(spark, data_dir))


MISSED_TRANSFERS_SQL = """
WITH f AS (SELECT *, sdeptime - 40 * CAST(floor(sdeptime / 100) AS BIGINT) AS leaves,
                  sarrtime - 40 * CAST(floor(sarrtime / 100) AS BIGINT) AS lands
           FROM airline_ontime WHERE ocode IS NOT NULL AND dcode IS NOT NULL),
     t AS (SELECT o.ocode AS airport, o.leaves - i.lands AS gap, o.depdelay - i.arrdelay AS shift
           FROM f i JOIN f o ON i.year = o.year AND i.month = o.month AND i.day = o.day AND i.dcode = o.ocode
           WHERE o.dcode <> i.ocode AND i.lands >= i.leaves AND o.lands IS NOT NULL AND o.leaves - i.lands BETWEEN 30 AND 180)
SELECT airport, count(*) AS transfers, count(*) FILTER (shift IS NULL) AS not_flown, count(*) FILTER (gap + shift < 30) AS missed,
       count(*) FILTER (shift IS NULL OR gap + shift < 30) / count(*) AS broken_share
FROM t GROUP BY airport
"""
