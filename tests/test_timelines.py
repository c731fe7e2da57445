"""Sessions, peaks and knock-on delays: worked by hand, and split so that slices matter. Rows are made up."""

import random
import re

from batchlens.operators import timelines
from tests.conftest import rows

MIN = 60_000.0


def test_sessions_end_after_the_gap(spark):
    nan, inf = float("nan"), float("inf")
    log = [("a", 0.0, "s", 5), ("a", 30 * MIN, "s", None), ("a", 30 * MIN, "t", 1), ("a", 60 * MIN + 1, None, 2),
           ("a", -5 * MIN, "s", 1), ("b", 7.5, None, None), ("a", nan, "s", 1), ("a", inf, "s", 1), ("a", None, "s", 1),
           (None, 1.0, "s", 1), ("c", 1e300, "s", 1), ("c", 1.1e300, "s", 1)]
    flows = spark.createDataFrame(log, "ip_c string, first_time_abs double, ip_s string, data_bytes_c long").repartition(4)
    assert rows(timelines.client_sessions(flows)) == [
        ("a", 1, -5 * MIN, 30 * MIN, 4, 2, 7), ("a", 2, 60 * MIN + 1, 60 * MIN + 1, 1, 0, 2),
        ("b", 1, 7.5, 7.5, 1, 0, None), ("c", 1, 1e300, 1e300, 1, 1, 1), ("c", 2, 1.1e300, 1.1e300, 1, 1, 1)]


def test_peaks_count_ends_that_meet_starts(spark):
    log = [("s", 0.0, 10.0), ("s", 10.0, 5.0), ("s", 10.0, 0.0), ("s", 11.0, 1.0), ("s", 12.0, 9.0), ("s", 5.0, -1.0), ("s", None, 1.0),
           ("t", 3.0, 0.0), ("t", 90 * MIN, 1.0), (None, 1.0, float("inf")), (None, 2.0, 2.0)]
    flows = spark.createDataFrame(log, "ip_s string, first_time_abs double, completion_time double").repartition(4)
    assert rows(timelines.server_peaks(flows)) == [(None, 1, 1, 2.0), ("s", 5, 3, 10.0), ("t", 2, 1, 3.0)]


def test_peaks_of_long_connections_equal_a_count_at_every_start(spark):
    rng = random.Random(3)
    log = [(rng.choice("xy"), float(rng.randrange(40) * 10 * MIN), float(rng.choice([0, 5, 50, 400]) * MIN)) for _ in range(300)]
    want = []
    for server in "xy":
        own = [(a, a + n) for s, a, n in log if s == server]
        peak, ago = max((sum(a <= t <= b for a, b in own), -t) for t, _ in own)
        want.append((server, len(own), peak, -ago))
    flows = spark.createDataFrame(log, "ip_s string, first_time_abs double, completion_time double")
    assert rows(timelines.server_peaks(flows)) == want


def test_rows_are_dealt_by_key_and_time(spark, data_root):
    """Only slices, not rows, are gathered by client or server alone."""
    flows = spark.read.parquet(f"{data_root}/sf0.001/tcp_flows.parquet")
    for result in (timelines.client_sessions(flows), timelines.server_peaks(flows)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        # The last exchange of the text is the one above the scan.
        keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)[-1]
        assert keys.startswith("ip_") and keys.count(",") >= 1


def test_knock_on_delays(spark):
    leg = "tn string, year int, month int, day int, sdeptime int, depdelay int, arrdelay int, ocode string"
    legs = [("N1", 2005, 1, 31, 900, 0, 20, "A"), ("N1", 2005, 1, 31, 900, 0, 0, "A"),  # two at one time, one late
            ("N1", 2005, 3, 1, 800, 30, None, "B"),  # the stop before is in January
            ("N1", 2005, 3, 1, 1000, 15, 99, "B"),  # a null arrival was not late
            ("N1", 2005, 3, 2, 700, 14, 0, None), ("N1", 2005, 3, 2, 700, 40, 0, "B"),
            ("0", 2005, 3, 2, 700, 40, 0, "B"), (None, 2005, 3, 2, 701, 40, 0, "B"), ("N1", 2005, 3, 3, None, 40, 0, "B")]
    got = rows(timelines.knock_on_delays(spark.createDataFrame(legs, leg)))
    assert got == [(None, 1, 1, 0, 0, None), ("B", 3, 2, 3, 2, 2 / 3)]
