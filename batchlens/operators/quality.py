"""Round-trip times and retransmissions of servers, month by month.

The quantiles are exact for servers of any size. Values fall into bins by their magnitude; the counts of the
bins tell which one holds a quantile and at which place, and only the values of that bin are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.columns import utc_date
from batchlens.operators.timelines import is_finite

# Bins for each factor of e. Neighbouring bins differ by about one percent.
BINS = 100
# Keeps the bins of positive values above zero: the logarithm of the smallest double is above -746.
LOWEST = 746 * BINS


def magnitude_bin(value: str) -> Column:
    """A whole number that never falls while the value grows."""
    size = F.floor(F.log(F.abs(value)) * BINS) + LOWEST
    return F.coalesce(F.signum(value).cast("long") * size, F.lit(0).cast("long"))


def exact_quantiles(values: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """For each group the smallest values that at least so many percent of its values do not exceed:
    ``keys`` and one column for each name in ``percents``. Null keys are groups, null values are left out.
    """
    same = [F.struct(*keys).alias("key")]
    rows = values.filter(F.col(value).isNotNull()).select(*same, F.col(value).alias("value"), magnitude_bin(value).alias("bin"))
    group = Window.partitionBy("key")
    so_far = group.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent")) for name, p in percents.items()]))
    bins = (rows.groupBy("key", "bin").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("upto", F.sum("n").over(so_far)).withColumn("whole", F.sum("n").over(group))
            .select("*", wanted.alias("q"))
            .withColumn("place", F.ceil(F.col("whole") * F.col("q.percent") / 100) - F.col("upto") + F.col("n"))
            .filter("place between 1 and n").select("key", "bin", "q.name", "place"))
    in_bin = (Window.partitionBy("key", "bin").orderBy("value")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # One row for each different value, however often it stands.
    ordered = (rows.join(bins.select("key", "bin").distinct(), ["key", "bin"], "left_semi")
               .groupBy("key", "bin", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("upto", F.sum("n").over(in_bin)))
    found = ordered.join(bins, ["key", "bin"]).filter("upto >= place")
    return (found.groupBy("key").agg(*[F.min(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in percents])
            .select("key.*", *percents))


def server_quality(flows: DataFrame) -> DataFrame:
    """How fast and how reliably each server answered in each UTC month, and how that changed:
    ``ip_s, month, connections, median_rtt, p95_rtt, resent_share, p95_change``.

    ``p95_change`` divides by the value of the calendar month before. Connections without a date are left out.
    """
    rows = (flows.withColumn("month", F.trunc(utc_date("first_time_abs"), "month")).filter("month is not null")
            .select("ip_s", "month",
                    F.when((F.col("rtt_count_c") > 0) & is_finite("average_rtt_c"), F.col("average_rtt_c")).alias("rtt"),
                    F.when(F.col("data_pkts_s").isNotNull(), F.col("rexmit_pkts_s")).alias("resent"),
                    F.when(F.col("rexmit_pkts_s").isNotNull(), F.col("data_pkts_s")).alias("sent")))
    counts = (rows.groupBy("ip_s", "month")
              .agg(F.count(F.lit(1)).alias("connections"), F.try_divide(F.sum("resent"), F.sum("sent")).alias("resent_share")))
    times = exact_quantiles(rows, ["ip_s", "month"], "rtt", {"median_rtt": 50, "p95_rtt": 95})
    joined = counts.alias("c").join(
        times.alias("t"), F.col("c.ip_s").eqNullSafe(F.col("t.ip_s")) & (F.col("c.month") == F.col("t.month")), "left")
    server = Window.partitionBy("ip_s").orderBy("month")
    before = F.when(F.lag("month").over(server) == F.add_months("month", -1), F.lag("p95_rtt").over(server))
    return (joined.select("c.*", "median_rtt", "p95_rtt").withColumn("p95_change", F.try_divide("p95_rtt", before))
            .select("ip_s", "month", "connections", "median_rtt", "p95_rtt", "resent_share", "p95_change"))
