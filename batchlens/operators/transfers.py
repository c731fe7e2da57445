"""Transfers between flights that the timetable allows, and those that delays break.

An airport with many flights has far more transfers than flights, so transfers are counted without being
listed. Flights that are alike in time and delay are one row with a count, and two such rows stand for the
product of their counts. Transfers that would lead straight back are counted the same way and taken off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minutes between the scheduled arrival and departure of a transfer, and what passengers need.
SHORTEST, LONGEST = 30, 180
# Minutes of departures that are compared at once with the arrivals before them.
SLOT = 60
DATE = ["year", "month", "day"]


def minute_of_day(hhmm: str) -> Column:
    return F.col(hhmm) - 40 * F.floor(F.col(hhmm) / 100)


def _pairs(arrivals: DataFrame, departures: DataFrame, same: list[str]) -> DataFrame:
    """Counted transfers between flights that are alike in the columns ``same``."""
    lands = arrivals.groupBy(*same, F.col("minute").alias("lands"), F.col("delay").alias("in_delay")).agg(
        F.count(F.lit(1)).alias("n_in"))
    leaves = departures.groupBy(*same, F.col("minute").alias("leaves"), F.col("delay").alias("out_delay")).agg(
        F.count(F.lit(1)).alias("n_out"))
    slots = F.sequence(F.floor((F.col("lands") + SHORTEST) / SLOT), F.floor((F.col("lands") + LONGEST) / SLOT))
    gap = F.col("leaves") - F.col("lands")
    left = gap + F.col("out_delay") - F.col("in_delay")
    n = F.col("n_in") * F.col("n_out")
    return (lands.withColumn("slot", F.explode(slots))
            .join(leaves.withColumn("slot", F.floor(F.col("leaves") / SLOT)), [*same, "slot"])
            .filter(gap.between(SHORTEST, LONGEST)).groupBy("airport")
            .agg(F.sum(n).alias("transfers"), F.sum(F.when(left.isNull(), n).otherwise(0)).alias("not_flown"),
                 F.sum(F.when(left < SHORTEST, n).otherwise(0)).alias("missed")))


def missed_transfers(flights: DataFrame) -> DataFrame:
    """How many transfers each airport's timetable offers and how many of them break:
    ``airport, transfers, not_flown, missed, broken_share``.

    A transfer is an arrival and a departure of one day, 30 to 180 minutes apart, that don't lead straight
    back. One is not flown if either flight lacks its actual time, and missed if fewer than 30 minutes are left.
    """
    known = F.lit(True)
    for field in [*DATE, "ocode", "dcode", "sdeptime", "sarrtime"]:
        known &= F.col(field).isNotNull()
    legs = flights.filter(known)
    leaves, lands = minute_of_day("sdeptime"), minute_of_day("sarrtime")
    arrivals = legs.filter(lands >= leaves).select(
        *DATE, F.col("dcode").alias("airport"), F.col("ocode").alias("other"), lands.alias("minute"), F.col("arrdelay").alias("delay"))
    departures = legs.select(
        *DATE, F.col("ocode").alias("airport"), F.col("dcode").alias("other"), leaves.alias("minute"), F.col("depdelay").alias("delay"))
    counts = ["transfers", "not_flown", "missed"]
    back = _pairs(arrivals, departures, [*DATE, "airport", "other"])
    net = (_pairs(arrivals, departures, [*DATE, "airport"]).unionByName(back.select("airport", *[(-F.col(c)).alias(c) for c in counts]))
           .groupBy("airport").agg(*[F.sum(c).alias(c) for c in counts]).filter("transfers > 0"))
    return net.withColumn("broken_share", (F.col("missed") + F.col("not_flown")) / F.col("transfers"))
