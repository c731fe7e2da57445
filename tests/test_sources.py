"""Readers and writers: round trips through the delimited formats, the word-list
trim rule, the partitioned layout and refusal of existing folders."""

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from batchlens.sources.delimited import read_edges, read_flights, read_flows
from batchlens.sources.schemas import FLIGHT_FIELDS, FLOW_FIELDS
from batchlens.sources.sinks import write_partitioned_sorted, write_tsv
from batchlens.sources.text import read_lines, read_word_list
from tests.conftest import rows


def _text(value):
    return "" if value is None else str(value)


def _blank_to_null(row):
    return tuple(None if v == "" else v for v in row)


def test_flights_round_trip(spark, scratch, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/airline_ontime.parquet")
    original = table.collect()
    path = f"{scratch}/2005.csv"
    with open(path, "w") as fh:
        for r in original:
            fh.write(",".join(_text(v) for v in r) + "\n")
    back = read_flights(spark, path)
    assert back.columns == [name for name, _ in FLIGHT_FIELDS]
    key = lambda r: tuple((v is not None, str(v)) for v in r)
    assert sorted(map(_blank_to_null, back.collect()), key=key) == \
        sorted(map(_blank_to_null, (tuple(r) for r in original)), key=key)


def test_flows_round_trip(spark, scratch, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/tcp_flows.parquet").drop("dropbox_id")
    strings = [name for name, kind in FLOW_FIELDS if kind == "string"]
    # Space-separated text cannot carry a value holding a space or an empty value.
    clean = table.filter(F.expr(" AND ".join(
        f"({c} IS NULL OR ({c} NOT LIKE '% %' AND {c} <> ''))" for c in strings)))
    original = clean.collect()
    path = f"{scratch}/log.txt"
    with open(path, "w") as fh:
        for r in original:
            # An empty field stands in for the binary dropbox_id, the next-to-last field.
            fields = [_text(v) for v in r]
            fh.write(" ".join(fields[:-1] + ["", fields[-1]]) + "\n")
    back = read_flows(spark, path).drop("dropbox_id")
    assert len(original) > 100
    key = lambda r: tuple((v is not None, str(v)) for v in r)
    assert sorted((tuple(r) for r in back.collect()), key=key) == sorted((tuple(r) for r in original), key=key)


def test_edges_reader_keeps_blank_and_tab_lines(spark, scratch):
    path = f"{scratch}/edges.tsv"
    with open(path, "w") as fh:
        fh.write("1\t2\n\n\t\n3\t\n\t4\n5\tx\n 6\t7\n")
    assert rows(read_edges(spark, path)) == [(None, None), (None, None), (None, 4), (1, 2), (3, None),
                                            (5, None), (6, 7)]


def test_word_list_trim(spark, scratch):
    path = f"{scratch}/stop.txt"
    with open(path, "w", newline="") as fh:
        fh.write("the\n the\nthe \n\tthe\nThe\n\nto\r\n   \n for\n#comment\n")
    got = sorted(r["word"] for r in read_word_list(spark, path).collect())
    assert got == ["", "#comment", "The", "the", "to", " for"]


def test_read_lines_keeps_blanks(spark, scratch):
    path = f"{scratch}/text.txt"
    with open(path, "w") as fh:
        fh.write("  lead\n\ntrail  \n")
    assert sorted(r["line"] for r in read_lines(spark, path).collect()) == ["", "  lead", "trail  "]


def test_write_tsv_renders_nulls_maps_and_refuses_existing(spark, scratch):
    df = spark.createDataFrame([("a", 1, 0.5, {"y": 2, "x": 1}), (None, None, None, None), ("", 3, 1.0, {})],
                               "s string, i int, d double, m map<string,bigint>")
    out = f"{scratch}/report"
    write_tsv(df, out)
    got = sorted(r[0] for r in spark.read.text(out).collect())
    assert got == sorted(["\t3\t1.0\t{}", "\t\t\t", "a\t1\t0.5\t{x=1, y=2}"])
    with pytest.raises(AnalysisException):
        write_tsv(df, out)


def test_write_tsv_reducer_count_places_keys(spark, scratch):
    df = spark.range(200).select((F.col("id") % 37).cast("string").alias("word"), F.col("id").alias("n"))
    out = f"{scratch}/counts"
    write_tsv(df, out, num_files=3, key=["word"])
    files = glob.glob(f"{out}/part-*")
    assert 1 <= len(files) <= 3
    seen = {}
    for path in files:
        for line in open(path):
            seen.setdefault(line.split("\t")[0], set()).add(path)
    assert len(seen) == 37 and all(len(v) == 1 for v in seen.values())


def test_partitioned_sorted_layout(spark, scratch):
    pairs = spark.createDataFrame([(f"w{i % 13}", f"n{(i * 7) % 11}", i) for i in range(300)],
                                  "word string, neighbor string, n bigint").dropDuplicates(["word", "neighbor"])
    out = f"{scratch}/layout"
    write_partitioned_sorted(pairs, out, 4, ["word"], ["word", "neighbor"])
    files = [p for p in glob.glob(f"{out}/part-*") if os.path.getsize(p) > 0]
    assert 1 <= len(files) <= 4
    owner = {}
    total = 0
    for path in files:
        keys = [tuple(line.rstrip("\n").split("\t")[:2]) for line in open(path)]
        assert keys == sorted(keys)
        total += len(keys)
        for w, _ in keys:
            assert owner.setdefault(w, path) == path
    assert total == pairs.count()
