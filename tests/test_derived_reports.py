"""Service names, server quality, transfers, triangles and word associations. All rows are made up."""

import math
import random
from collections import Counter
from itertools import combinations

from batchlens.operators import graph, quality, text, timelines, transfers
from batchlens.plans.text import cooccurrence_from_files
from tests.conftest import rows

HOUR = 3_600_000.0


def test_connections_take_the_name_last_seen_on_their_server(spark):
    nan = float("nan")
    log = [("s", "a", 0.0, None, 1, 1),  # before any name
           ("s", "a", 5.0, " WWW.x.", 1, None), ("s", "b", 5.0, "mail.x", None, None), ("s", "c", 5.0, None, 2, 2),
           ("s", "c", 50 * HOUR, "", 4, None),  # many slices later
           ("s", "d", 51 * HOUR, "www.x", 8, 8), ("s", None, 52 * HOUR, ".", 16, 16),
           ("s", "a", nan, None, 1, 1), ("s", "a", None, "late.x", 1, 1), (None, "a", 60 * HOUR, None, 1, 1),
           (None, "a", 59 * HOUR, "nowhere.x", 1, 1), ("t", "a", 60 * HOUR, None, 1, 1)]
    flows = spark.createDataFrame(log, "ip_s string, ip_c string, first_time_abs double, fqdn string, "
                                       "data_bytes_c long, data_bytes_s long").repartition(4)
    assert rows(timelines.service_traffic(flows)) == [
        (None, 4, 0, 1, 4, 4), ("late.x", 1, 0, 1, 1, 1), ("mail.x", 3, 2, 2, 6, 2), ("nowhere.x", 1, 0, 1, 1, 1),
        ("www.x", 3, 1, 2, 25, 24)]


def test_quantiles_equal_sorted_values(spark):
    rng = random.Random(5)
    groups = {"hot": [rng.choice([0.0, -1.5, 2.0, 1e-300, 1e300, rng.gauss(50, 20)]) for _ in range(997)],
              None: [7.0], "few": [3.0, 1.0], "same": [4.25] * 20}
    values = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs] + [("few", None), ("none", None)], "k string, v double")
    want = [(k, sorted(vs)[math.ceil(len(vs) * 0.5) - 1], sorted(vs)[math.ceil(len(vs) * 95 / 100) - 1]) for k, vs in groups.items()]
    got = rows(quality.exact_quantiles(values, ["k"], "v", {"half": 50, "most": 95}))
    assert got == sorted(want, key=lambda r: (r[0] is not None, r[0]))


def test_quality_is_compared_with_the_month_before(spark):
    jan, feb, apr = 0.0, 31 * 24 * HOUR, 90 * 24 * HOUR
    log = [("s", jan, 10.0, 1, 1, 4), ("s", jan, 99.0, 0, None, 4), ("s", feb, 15.0, 2, 1, None), ("s", apr, 30.0, 1, 0, 0),
           (None, jan, 2.0, 1, 1, 2), (None, feb, 1.0, 1, 1, 2), ("s", None, 1.0, 1, 1, 1), ("s", float("nan"), 1.0, 1, 1, 1)]
    flows = spark.createDataFrame(log, "ip_s string, first_time_abs double, average_rtt_c double, rtt_count_c int, "
                                       "rexmit_pkts_s int, data_pkts_s int")
    got = [(s, m.month, *rest) for s, m, *rest in rows(quality.server_quality(flows))]
    assert got == [(None, 1, 1, 2.0, 2.0, 0.5, None), (None, 2, 1, 1.0, 1.0, 0.5, 0.5),
                   ("s", 1, 2, 10.0, 10.0, 0.25, None), ("s", 2, 1, 15.0, 15.0, None, 1.5), ("s", 4, 1, 30.0, 30.0, None, None)]


def test_transfers(spark):
    leg = "year int, month int, day int, ocode string, dcode string, sdeptime int, sarrtime int, depdelay int, arrdelay int"
    day = (2005, 1, 1)
    legs = [(*day, "A", "H", 800, 1000, 0, 0), (*day, "A", "H", 800, 1000, 0, 45), (*day, "A", "H", 2300, 10, 0, 0),
            (*day, "H", "B", 1030, 1100, 0, 0),  # 30 minutes: one arrival is late
            (*day, "H", "B", 1300, 1400, None, None),  # 180 minutes, never flown
            (*day, "H", "B", 1301, 1400, 0, 0), (*day, "H", "B", 1029, 1100, 0, 0), (*day, "H", "A", 1100, 1200, 0, 0),
            (2005, 1, 2, "H", "B", 1100, 1200, 0, 0), (*day, "H", None, 1100, 1200, 0, 0)]
    got = rows(transfers.missed_transfers(spark.createDataFrame(legs, leg)))
    assert got == [("H", 4, 2, 1, 0.75)]


def test_triangles_equal_a_search_of_all_triples(spark):
    rng = random.Random(8)
    edges = [(0, rng.randrange(1, 30)) for _ in range(60)] + [(rng.randrange(30), rng.randrange(30)) for _ in range(120)] + [(98, 99)]
    linked = {frozenset(e) for e in edges if e[0] != e[1]}
    contacts = Counter(u for e in linked for u in e)
    around = Counter(u for t in combinations(sorted(contacts), 3) if all(frozenset(p) in linked for p in combinations(t, 2)) for u in t)
    want = [(u, n, around[u], around[u] / (n * (n - 1) / 2) if n > 1 else None) for u, n in sorted(contacts.items())]
    df = spark.createDataFrame([*edges, (None, 1), (1, None)], "id long, fr long")
    assert rows(graph.clustering(df, part=2)) == want


def test_associated_words(spark):
    rng = random.Random(2)
    lines = ["new york" if i % 10 == 0 else " ".join(rng.choices("the a of to in york".split(), k=4)) for i in range(200)] + [""]
    held = [set(line.split()) for line in lines]
    n, want = len(lines), {}
    for a, b in combinations(sorted(set().union(*held)), 2):
        cells = Counter((a in h, b in h) for h in held)
        side = [Counter(w in h for h in held) for w in (a, b)]
        score = 2 * sum(k * math.log(k * n / (side[0][x] * side[1][y])) for (x, y), k in cells.items())
        both = cells[True, True]
        if both >= 5 and both * n > side[0][True] * side[1][True] and score >= 10.83:
            want[a, b] = (side[0][True], side[1][True], both, round(score, 6))
    got = text.word_associations(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert ("new", "york") in want
    assert {(r.word_a, r.word_b): (r.lines_a, r.lines_b, r.lines_both, round(r.score, 6)) for r in got} == want


def test_cooccurrence_reports_hold_the_same_pairs(spark, scratch):
    source = f"{scratch}/in"
    spark.createDataFrame([("a b b",), ("b c",), ("a",)], "line string").coalesce(1).write.text(source)
    got = rows(cooccurrence_from_files(spark, source, f"{scratch}/out", files=1))
    assert got == [("a", "b", 2, 1.0), ("b", "a", 2, 2 / 3), ("b", "c", 1, 1 / 3), ("c", "b", 1, 1.0)]

    def stored(name):
        table = spark.read.text(f"{scratch}/out/{name}")
        assert len(table.inputFiles()) == 1
        return sorted(r.value for r in table.collect())

    assert stored("pairs") == ["a\tb\t2", "b\ta\t2", "b\tc\t1", "c\tb\t1"]
    assert stored("stripes") == ["a\t{b=2}", "b\t{a=2, c=1}", "c\t{b=1}"]
    assert [line.split("\t")[:2] for line in stored("frequencies")] == [["a", "b"], ["b", "a"], ["b", "c"], ["c", "b"]]
