"""Airline on-time analytics: airport traffic, delay rates, carrier volume, routes.

Counting follows the bag-count rule of dataflow scripts: a group's count skips rows
whose counted field is null. So a null airport forms a group with 0 flights, and
delay statistics count only rows with a non-null ``year``. Codes are compared
exactly as stored (case and trailing blanks kept).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.columns import departure_hour
from batchlens.operators.relational import top_k, top_k_per_group

DELAY_THRESHOLD = 15
DIRECTIONS = {"out": "ocode", "in": "dcode"}


def _keys(by_month: bool) -> list[str]:
    return ["airport", "month"] if by_month else ["airport"]


def directional_traffic(flights: DataFrame, direction: str, by_month: bool = False) -> DataFrame:
    """Departures (``"out"``, by origin) or arrivals (``"in"``, by destination).

    One row per distinct code (and month), null included: ``airport[, month], flights``.
    """
    code = DIRECTIONS[direction]
    keys = [F.col(code).alias("airport")] + ([F.col("month")] if by_month else [])
    return flights.groupBy(*keys).agg(F.count(code).alias("flights"))


def airport_sides(flights: DataFrame, by_month: bool = False) -> DataFrame:
    """Departures and arrivals of every airport from a single pass.

    Each record is stacked into an origin row and a destination row and aggregated
    once, so both directions share one scan and one shuffle and no join is needed.
    Columns: ``airport[, month], out_rows, departures, in_rows, arrivals`` where the
    ``*_rows`` count appearances (null codes included) and the others follow the
    bag-count rule.
    """
    extra = ", month" if by_month else ""
    stacked = flights.selectExpr(
        f"stack(2, true, ocode{extra}, false, dcode{extra}) AS (is_out, airport{extra})")
    return stacked.groupBy(*_keys(by_month)).agg(
        F.count(F.when(F.col("is_out"), 1)).alias("out_rows"),
        F.count(F.when(F.col("is_out"), F.col("airport"))).alias("departures"),
        F.count(F.when(~F.col("is_out"), 1)).alias("in_rows"),
        F.count(F.when(~F.col("is_out"), F.col("airport"))).alias("arrivals"),
    )


def total_from_sides(sides: DataFrame, by_month: bool = False) -> DataFrame:
    """Departures plus arrivals for non-null airports (and months) seen on both sides."""
    keys = _keys(by_month)
    both = (F.col("departures") > 0) & (F.col("arrivals") > 0)
    for k in keys:
        both = both & F.col(k).isNotNull()
    return sides.filter(both).select(*keys, (F.col("departures") + F.col("arrivals")).alias("flights"))


def side_from_sides(sides: DataFrame, direction: str, by_month: bool = False) -> DataFrame:
    """The one-direction counts, recovered from ``airport_sides``."""
    rows, count = ("out_rows", "departures") if direction == "out" else ("in_rows", "arrivals")
    return sides.filter(F.col(rows) > 0).select(*_keys(by_month), F.col(count).alias("flights"))


def airport_traffic(flights: DataFrame, direction: str = "total", by_month: bool = False) -> DataFrame:
    """Flights per airport (and month): ``"out"``, ``"in"`` or ``"total"``.

    Total traffic keeps only airports seen both as an origin and as a destination
    (an inner match of the two counts).
    """
    if direction == "total":
        return total_from_sides(airport_sides(flights, by_month), by_month)
    return directional_traffic(flights, direction, by_month)


def top_airports(flights: DataFrame, direction: str = "total", by_month: bool = False,
                 k: int = 20) -> DataFrame:
    """The ``k`` busiest airports (or airport-month cells overall, not per month)."""
    return top_k(airport_traffic(flights, direction, by_month), "flights", _keys(by_month), k)


def with_hour(flights: DataFrame) -> DataFrame:
    """Add the scheduled departure ``hour`` unless the input already has one."""
    if "hour" in flights.columns:
        return flights
    return flights.withColumn("hour", departure_hour("sdeptime"))


def _delay_aggs(threshold: int):
    late = F.col("arrdelay") >= F.lit(threshold)
    return [F.count("year").alias("flights"),
            F.count(F.when(late, F.col("year"))).alias("delayed")]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("delay_rate", F.try_divide(F.col("delayed"), F.col("flights")).cast("double"))


def delay_rates(flights: DataFrame, by: Sequence[str], threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Share of flights arriving ``threshold`` or more minutes late, per group.

    ``flights`` counts rows with a non-null year, ``delayed`` those of them with
    ``arrdelay >= threshold`` (a null delay is never delayed but stays in
    ``flights``), ``delay_rate`` is their ratio, null for an empty group. ``hour`` may
    be named in ``by`` and is derived from ``sdeptime`` when absent.
    """
    df = with_hour(flights) if "hour" in by else flights
    return _with_rate(df.groupBy(*by).agg(*_delay_aggs(threshold)))


def delay_rates_stacked(flights: DataFrame, dimensions: Sequence[str],
                        fixed: Sequence[str] = (), threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Delay rates for several dimensions at once, stacked into one table.

    One grouping set per dimension (each together with the ``fixed`` columns), so a
    single scan and a single shuffle produce every report. Columns: ``dimension``,
    the fixed columns, ``value`` (the group value, an int), ``flights``, ``delayed``,
    ``delay_rate``. A real null group value is kept apart from the rolled-up columns.
    """
    dims = list(dimensions)
    df = with_hour(flights) if "hour" in dims else flights
    sets = [list(fixed) + [d] for d in dims]
    agg = df.groupingSets(sets, *fixed, *dims).agg(
        *_delay_aggs(threshold), *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("int")
    for d in reversed(dims):
        chosen = F.col(f"_g_{d}") == 0
        dimension = F.when(chosen, F.lit(d)).otherwise(dimension)
        value = F.when(chosen, F.col(d).cast("int")).otherwise(value)
    stacked = agg.select(dimension.alias("dimension"), *fixed, value.alias("value"),
                         "flights", "delayed")
    return _with_rate(stacked)


def carrier_volume(flights: DataFrame) -> DataFrame:
    """Base-10 log of the number of flights per year and carrier.

    The count skips rows with a null year, and the log of 0 is null (not minus
    infinity), as for header rows read as records.
    """
    return flights.groupBy("year", "carrier").agg(
        F.log10(F.count("year")).alias("log10_flights"))


def route_counts(flights: DataFrame) -> DataFrame:
    """Flights per directed route ``ocode -> dcode``; a null-origin route shows 0."""
    return flights.groupBy("ocode", "dcode").agg(F.count("ocode").alias("flights"))


def top_routes_per_carrier(flights: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest directed routes of each carrier, ranked 1..k."""
    routes = flights.groupBy("carrier", "ocode", "dcode").agg(F.count("ocode").alias("flights"))
    ranked = top_k_per_group(routes, ["carrier"], "flights", ["ocode", "dcode"], k, rank_col="rank")
    return ranked.select("carrier", "rank", "ocode", "dcode", "flights")


def carrier_monthly_share(flights: DataFrame) -> DataFrame:
    """Each carrier's share of the flights of each calendar month (year, month)."""
    counted = (flights.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
               .groupBy("year", "month", "carrier").agg(F.count(F.lit(1)).alias("flights")))
    month_total = F.sum("flights").over(Window.partitionBy("year", "month"))
    return counted.withColumn("share", (F.col("flights") / month_total).cast("double"))


def arrdelay_quantiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier.

    Uses Spark's mergeable quantile sketch; ``accuracy`` bounds the rank error at
    ``1 / accuracy`` of the group size. ``n`` is exact.
    """
    q = F.percentile_approx("arrdelay", [0.5, 0.9], accuracy)
    return (flights.groupBy("carrier")
            .agg(F.count("arrdelay").alias("n"), q.alias("_q"))
            .select("carrier", "n",
                    F.get(F.col("_q"), 0).cast("int").alias("p50"),
                    F.get(F.col("_q"), 1).cast("int").alias("p90")))


def delay_rates_by_distance(flights: DataFrame, band: int = 250, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """``delay_rates`` per route distance band, named by its least distance ``band_start``."""
    start = (F.floor(F.col("dist") / band) * band).cast("int")
    return delay_rates(flights.withColumn("band_start", start), ["band_start"], threshold)


# Causes of a disruption with the column of their delay minutes and their cancellation code.
CAUSES = [("carrier", "cdelay", "A"), ("weather", "wdelay", "B"), ("nas", "ndelay", "C"), ("security", "secdelay", "D"),
          ("late_aircraft", "latedelay", None), ("unknown", None, None)]


def disruption_causes(flights: DataFrame) -> DataFrame:
    """Why each carrier's flights run late or are cancelled, a row for each carrier and cause:
    ``carrier, cause, delay_minutes, delay_share, cancelled_flights``.

    Cancelled flights without one of the codes count as unknown. All causes are summed up in one
    aggregation, and only its one row per carrier is taken apart.
    """
    cancelled = F.col("cancelled") == "1"
    codes = [code for _, _, code in CAUSES if code]
    sums = []
    for cause, minutes, code in CAUSES:
        hit = F.col("ccode") == code if code else ~F.coalesce(F.col("ccode").isin(codes), F.lit(False)) & F.lit(cause == "unknown")
        sums.append(F.struct(F.lit(cause).alias("cause"), (F.sum(minutes) if minutes else F.lit(None).cast("long")).alias("delay_minutes"),
                             F.count_if(cancelled & hit).alias("cancelled_flights")))
    whole = F.aggregate(F.filter("causes.delay_minutes", lambda m: m.isNotNull()), F.lit(0).cast("long"), lambda a, m: a + m)
    return (flights.groupBy("carrier").agg(F.array(*sums).alias("causes")).withColumn("whole", whole)
            .select("carrier", "whole", F.inline("causes"))
            .select("carrier", "cause", "delay_minutes",
                    F.when(F.col("whole") != 0, F.col("delay_minutes") / F.col("whole")).alias("delay_share"), "cancelled_flights"))
