"""What depends on the order of events in time, for keys of any size.

One client or server may have a large share of all rows, so no task orders all events of a key. Timelines
are cut into slices by time. Slices are worked on apart, and what must be known of the slices before them is
one row for each slice and key, whose number depends on the time span and not on the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A pause longer than this begins a new session.
SESSION_GAP_MS = 1_800_000
# Width of a slice.
SLICE_MS = 900_000


def time_slice(ms: Column | str, width: int = SLICE_MS) -> Column:
    """The number of the slice that a time in milliseconds falls in, in the order of time.

    Times so far off that slices are finer than a double can tell are slices of their own.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.when(F.abs(ms) < 1e15, F.rint(ms / width)).otherwise(ms)


def is_finite(value: str) -> Column:
    """Neither null nor infinite nor NaN, which Spark puts after all numbers."""
    return (F.col(value) > F.lit(float("-inf"))) & (F.col(value) < F.lit(float("inf")))


def client_sessions(flows: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each client's connections in sessions, which a pause of more than ``gap_ms`` parts:
    ``ip_c, session, start_ms, last_start_ms, connections, servers, bytes``.

    Starts in one slice of half the gap are never parted, so a client's connections are summed up by slice
    and server first, and sessions are found among the slices.
    """
    start = "first_time_abs"
    cells = (flows.filter(F.col("ip_c").isNotNull() & is_finite(start))
             .groupBy("ip_c", time_slice(start, gap_ms // 2).alias("slice"), "ip_s")
             .agg(F.min(start).alias("start_ms"), F.max(start).alias("last_start_ms"),
                  F.count(F.lit(1)).alias("connections"), F.sum("data_bytes_c").alias("bytes")))
    client = Window.partitionBy("ip_c").orderBy("slice")
    slices = (cells.groupBy("ip_c", "slice").agg(F.min("start_ms").alias("first"), F.max("last_start_ms").alias("last"))
              .withColumn("pause", F.col("first") - F.lag("last").over(client))
              .withColumn("session", F.sum(F.when(F.col("pause") <= gap_ms, 0).otherwise(1)).over(client))
              .select("ip_c", "slice", "session"))
    by_server = (cells.join(slices, ["ip_c", "slice"]).groupBy("ip_c", "session", "ip_s")
                 .agg(F.min("start_ms").alias("start_ms"), F.max("last_start_ms").alias("last_start_ms"),
                      F.sum("connections").alias("connections"), F.sum("bytes").alias("bytes")))
    return (by_server.groupBy("ip_c", "session")
            .agg(F.min("start_ms").alias("start_ms"), F.max("last_start_ms").alias("last_start_ms"),
                 F.sum("connections").alias("connections"), F.count("ip_s").alias("servers"), F.sum("bytes").alias("bytes")))


def server_peaks(flows: DataFrame) -> DataFrame:
    """The most connections that each server had open at one moment, and the first such moment:
    ``ip_s, connections, peak, peak_ms``. A connection is open from its start to its end, both included.

    Starts and ends are counted within slices. A slice's peak is its own highest count on top of the
    connections that are still open from earlier slices.
    """
    start, length = F.col("first_time_abs"), F.col("completion_time")
    events = (flows.filter(is_finite("first_time_abs") & is_finite("completion_time") & (length >= 0))
              .select("ip_s", F.explode(F.array(
                  F.struct(start.alias("ms"), F.lit(1).alias("opens"), F.lit(0).alias("closes")),
                  F.struct((start + length).alias("ms"), F.lit(0).alias("opens"), F.lit(1).alias("closes")))).alias("e"))
              .select("ip_s", "e.*").withColumn("slice", time_slice("ms")))
    # Both frames take in all events of the moment. Connections that end then are still open.
    moment = Window.partitionBy("ip_s", "slice").orderBy("ms")
    now = moment.rangeBetween(Window.currentRow, Window.currentRow)
    opened = F.sum("opens").over(moment) - F.sum("closes").over(moment) + F.sum("closes").over(now)
    slices = (events.withColumn("open", opened).groupBy("ip_s", "slice")
              .agg(F.sum("opens").alias("connections"), (F.sum("opens") - F.sum("closes")).alias("left"),
                   F.max(F.when(F.col("opens") > 0, F.struct("open", (-F.col("ms")).alias("ago")))).alias("top")))
    earlier = Window.partitionBy("ip_s").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.sum("left").over(earlier), F.lit(0))
    top = F.when(F.col("top").isNotNull(), F.struct((F.col("top.open") + F.col("held")).alias("peak"), "top.ago"))
    return (slices.withColumn("held", held).groupBy("ip_s")
            .agg(F.sum("connections").alias("connections"), F.max(top).alias("top"))
            .select("ip_s", "connections", "top.peak", (-F.col("top.ago")).alias("peak_ms")))


def knock_on_delays(flights: DataFrame, late: int = 15) -> DataFrame:
    """How many late departures follow a late arrival of the same aircraft, per departure airport:
    ``airport, flights, after_late, late_departures, knock_on, knock_on_share``.

    An aircraft's flights stand by scheduled departure; those of one time are one stop, which was late if
    any of them arrived late. Months are the slices: only a month's first stop looks at the month before it.
    """
    stop = ["year", "month", "day", "sdeptime"]
    known = F.col("tn").isNotNull() & (F.col("tn") != "0")
    for field in [*stop, "depdelay"]:
        known &= F.col(field).isNotNull()
    arrived_late = F.coalesce((F.col("arrdelay") >= late).cast("int"), F.lit(0))
    cells = (flights.filter(known).groupBy("tn", *stop, "ocode")
             .agg(F.count(F.lit(1)).alias("flights"), F.max(arrived_late).alias("late"),
                  F.sum((F.col("depdelay") >= late).cast("int")).alias("late_departures")))
    month = Window.partitionBy("tn", "year", "month")
    numbered = cells.withColumn("stop", F.dense_rank().over(month.orderBy("day", "sdeptime")))
    before = F.max("late").over(month.orderBy("stop").rangeBetween(-1, -1))
    last = (cells.groupBy("tn", "year", "month").agg(F.max(F.struct("day", "sdeptime", "late")).alias("last"))
            .select("tn", "year", "month",
                    F.lag("last.late").over(Window.partitionBy("tn").orderBy("year", "month")).alias("carried")))
    return (numbered.withColumn("before", before).join(last, ["tn", "year", "month"])
            .withColumn("after", F.coalesce("before", "carried")).filter("after is not null")
            .groupBy(F.col("ocode").alias("airport"))
            .agg(F.sum("flights").alias("flights"), F.sum(F.col("flights") * F.col("after")).alias("after_late"),
                 F.sum("late_departures").alias("late_departures"),
                 F.sum(F.col("late_departures") * F.col("after")).alias("knock_on"))
            .withColumn("knock_on_share", F.when(F.col("late_departures") > 0, F.col("knock_on") / F.col("late_departures"))))


def server_name(fqdn: Column | str = "fqdn") -> Column:
    """A logged server name in lower case without blanks around it and without its closing dot, or null."""
    fqdn = F.col(fqdn) if isinstance(fqdn, str) else fqdn
    lowered = F.translate(fqdn, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.nullif(F.regexp_replace(F.trim(lowered), r"\.\z", ""), F.lit(""))


def service_traffic(flows: DataFrame) -> DataFrame:
    """Traffic for each server name: ``service, connections, inferred, clients, bytes_sent, bytes_received``.

    A connection logged without a name takes the one last seen on its server, the smallest of several
    seen at that moment; ``inferred`` counts these. A server's timeline is searched within slices, and one row
    for each slice tells the next ones the name to begin with.
    """
    log = flows.select("ip_s", "ip_c", F.col("first_time_abs").alias("ms"), server_name().alias("name"),
                       F.col("data_bytes_c").alias("sent"), F.col("data_bytes_s").alias("received"))
    placed = F.col("ip_s").isNotNull() & F.coalesce(is_finite("ms"), F.lit(False))
    named = F.col("name").isNotNull()
    seen = (log.filter(placed & named).groupBy("ip_s", time_slice("ms").alias("slice"), "ms")
            .agg(F.min("name").alias("seen")))
    unnamed = log.filter(placed & ~named).withColumn("slice", time_slice("ms")).withColumn("asks", F.lit(True))
    events = unnamed.unionByName(seen, allowMissingColumns=True)
    # Each moment has one row with a name at most, and the frame ends with all rows of the moment.
    until_now = (Window.partitionBy("ip_s", "slice").orderBy("ms")
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("ip_s").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = (events.groupBy("ip_s", "slice").agg(F.max(F.when(F.col("seen").isNotNull(), F.struct("ms", "seen"))).alias("last"))
              .select("ip_s", "slice", F.last("last.seen", ignorenulls=True).over(earlier).alias("carried")))
    answered = (events.withColumn("recent", F.last("seen", ignorenulls=True).over(until_now)).filter("asks")
                .join(begins, ["ip_s", "slice"])
                .select(F.coalesce("recent", "carried").alias("service"), "ip_c", "sent", "received"))
    told = log.filter(named | ~placed).select(F.col("name").alias("service"), "ip_c", "sent", "received")
    by_client = (told.withColumn("taken", F.lit(0))
                 .unionByName(answered.withColumn("taken", F.col("service").isNotNull().cast("int")))
                 .groupBy("service", "ip_c")
                 .agg(F.count(F.lit(1)).alias("connections"), F.sum("taken").alias("inferred"),
                      F.sum("sent").alias("sent"), F.sum("received").alias("received")))
    return by_client.groupBy("service").agg(
        F.sum("connections").alias("connections"), F.sum("inferred").alias("inferred"), F.count("ip_c").alias("clients"),
        F.sum("sent").alias("bytes_sent"), F.sum("received").alias("bytes_received"))
