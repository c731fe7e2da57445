"""Text operators on small hand-made corpora, and co-occurrence properties
checked against a brute-force count over positions."""

from collections import Counter
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchlens.operators import text as ops
from batchlens.plans import text as jobs
from tests.conftest import rows

LINES = ["a b a c", "a b.", "d d"]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, f"f{i % 2}", x) for i, x in enumerate(lines)],
                                 "line_id bigint, path string, line string")


def brute_pairs(lines):
    import re
    counts = Counter()
    for line in lines:
        toks = re.split(r"[^A-Za-z0-9_]+", line) if line else [""]
        while line and toks and toks[-1] == "":
            toks.pop()
        for i, a in enumerate(toks):
            for j, b in enumerate(toks):
                if a != b:
                    counts[(a, b)] += 1
    return sorted((a, b, n) for (a, b), n in counts.items())


def test_word_counts(spark):
    df = lines_df(spark, LINES)
    expected = [("a", 3), ("b", 1), ("b.", 1), ("c", 1), ("d", 2)]
    assert rows(ops.word_count(df, "whitespace")) == expected
    assert rows(ops.word_count(df, "delimiters")) == expected
    assert rows(ops.word_count(df, "nonword")) == [("a", 3), ("b", 2), ("c", 1), ("d", 2)]


def test_whitespace_and_delimiters_differ(spark):
    df = lines_df(spark, [" x", "", "a\u000bb"])
    assert rows(ops.word_count(df, "whitespace")) == [("", 2), ("a", 1), ("b", 1), ("x", 1)]
    assert rows(ops.word_count(df, "delimiters")) == [("a\u000bb", 1), ("x", 1)]


def test_excluding_stop_words(spark):
    df = lines_df(spark, LINES)
    stop = spark.createDataFrame([(" a\t",), ("B",), ("a",)], "line string")
    assert rows(ops.word_count_excluding(df, stop)) == [("b", 2), ("c", 1), ("d", 2)]


def test_pairs_small(spark):
    got = rows(ops.cooccurrence_pairs(lines_df(spark, LINES)))
    assert got == [("a", "b", 3), ("a", "c", 2), ("b", "a", 3), ("b", "c", 1), ("c", "a", 2), ("c", "b", 1)]


def test_stripes_and_merge(spark):
    df = lines_df(spark, LINES)
    stripes = {r["word"]: dict(r["stripe"]) for r in ops.cooccurrence_stripes(df).collect()}
    assert stripes == {"a": {"b": 3, "c": 2}, "b": {"a": 3, "c": 1}, "c": {"a": 2, "b": 1}}
    per_line = None
    for i in range(len(LINES)):
        one = ops.cooccurrence_stripes(df.filter(F.col("line_id") == i))
        per_line = one if per_line is None else per_line.unionByName(one)
    merged = {r["word"]: dict(r["stripe"]) for r in ops.merge_stripes(per_line).collect()}
    assert merged == stripes


def test_stripe_lines(spark):
    df = lines_df(spark, LINES + [".x y"])
    got = sorted(r["line"] for r in ops.stripe_lines(ops.cooccurrence_stripes(df)).collect())
    assert got == ["\t{x=1, y=1}", "a\t{b=3, c=2}", "b\t{a=3, c=1}", "c\t{a=2, b=1}",
                   "x\t{=1, y=1}", "y\t{=1, x=1}"]


def test_relative_frequencies_small(spark):
    got = {(r[0], r[1]): r[2] for r in ops.relative_frequencies(lines_df(spark, LINES)).collect()}
    expected = {("a", "b"): 0.6, ("a", "c"): 0.4, ("b", "a"): 0.75, ("b", "c"): 0.25,
                ("c", "a"): 2 / 3, ("c", "b"): 1 / 3}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - v) < 1e-12 for k, v in expected.items())


WORDS = st.sampled_from(["a", "b", "c", "dd", "E", "e", "_", "9"])
SEPS = st.sampled_from([" ", ", ", ".", "\t", " é "])


@st.composite
def corpus(draw):
    lines = []
    for _ in range(draw(st.integers(1, 12))):
        words = draw(st.lists(WORDS, max_size=14))
        seps = draw(st.lists(SEPS, min_size=len(words) + 1, max_size=len(words) + 1))
        line = seps[0] if draw(st.booleans()) else ""
        line += "".join(w + s for w, s in zip(words, seps[1:]))
        lines.append(line)
    if draw(st.booleans()):
        lines += lines[:2]
    return lines


@settings(max_examples=15, deadline=None)
@given(corpus())
def test_pairs_match_brute_force_with_small_chunks(spark, lines):
    df = lines_df(spark, lines)
    expected = brute_pairs(lines)
    assert rows(ops.cooccurrence_pairs(df, chunk_size=2)) == expected
    assert rows(ops.cooccurrence_pairs(df)) == expected
    totals = Counter()
    for a, _, n in expected:
        totals[a] += n
    assert rows(ops.cooccurrence_marginals(df)) == sorted(totals.items())


def test_long_line_is_split_into_chunks(spark):
    line = " ".join(f"w{i % 700}" for i in range(2000))
    df = lines_df(spark, [line, line, "w1 w2"])
    pairs = ops.cooccurrence_pairs(df, chunk_size=64)
    assert pairs.count() == 700 * 699
    got = {(r[0], r[1]): r[2] for r in pairs.filter("word = 'w1' AND neighbor IN ('w2', 'w3')").collect()}
    # In the long line the words w0..w599 occur three times and w600..w699 twice.
    assert got == {("w1", "w2"): 2 * 9 + 1, ("w1", "w3"): 2 * 9}


def test_pair_laws(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/corpus_lines.parquet")
    pairs = ops.cooccurrence_pairs(df).cache()
    assert pairs.filter("word = neighbor").count() == 0
    mirrored = pairs.select(F.col("neighbor").alias("word"), F.col("word").alias("neighbor"), "n")
    assert pairs.exceptAll(mirrored).count() == 0
    freq = ops.relative_frequencies(df)
    sums = freq.groupBy("word").agg(F.sum("frequency").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    stripes = ops.stripes_from_pairs(pairs)
    exploded = stripes.select("word", F.explode("stripe").alias("neighbor", "n"))
    assert exploded.exceptAll(pairs).count() == 0 and pairs.exceptAll(exploded).count() == 0
    pairs.unpersist()


def test_stop_words_removed_before_pairing(spark):
    df = lines_df(spark, ["the cat the dog", "cat"])
    stop = spark.createDataFrame([("the",)], "word string")
    assert rows(ops.cooccurrence_pairs(df, stop=stop)) == [("cat", "dog", 1), ("dog", "cat", 1)]


def test_per_file_jobs(spark):
    df = lines_df(spark, ["a a b", "b c", "a", "..."])
    assert rows(ops.word_file_frequency(df)) == [("a", 1, 3), ("b", 2, 2), ("c", 1, 1)]
    assert rows(ops.top_words_per_file(df, 2)) == [("f0", 1, "a", 3), ("f0", 2, "b", 1),
                                                   ("f1", 1, "b", 1), ("f1", 2, "c", 1)]
    got = {r[0]: r[1] for r in ops.approx_distinct_words_per_file(df).collect()}
    assert got == {"f0": 2.0, "f1": 2.0}


def test_heavy_hitters_band(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/corpus_lines.parquet")
    counts = {r["word"]: r["n"] for r in ops.word_count(df).collect()}
    total = sum(counts.values())
    got = {r["word"]: r["est_n"] for r in ops.heavy_hitters(df, 0.001).collect()}
    assert {w for w, n in counts.items() if n >= 0.001 * total} <= set(got)
    assert all(counts[w] >= 0.0005 * total and abs(v - counts[w]) <= 0.01 * counts[w] for w, v in got.items())


def test_tokenize_lines_positions(spark):
    df = lines_df(spark, [".a b", "", "..."])
    assert rows(ops.tokenize_lines(df)) == [(0, 0, ""), (0, 1, "a"), (0, 2, "b"), (1, 0, "")]


def test_pairs_without_stop_words(spark):
    df = lines_df(spark, ["a the b a", "a the b a", "the the", "b c", "the c", None, ""])
    stop = spark.createDataFrame([("the",), ("missing",)], "word string")
    assert rows(ops.cooccurrence_pairs(df, stop=stop)) == [("a", "b", 4), ("b", "a", 4), ("b", "c", 1), ("c", "b", 1)]
    assert rows(ops.cooccurrence_pairs(df, stop=stop.limit(0))) == rows(ops.cooccurrence_pairs(df))


def test_results_do_not_depend_on_partition_count(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/corpus_lines.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((rows(ops.cooccurrence_pairs(df.repartition(int(parts)))),
                            rows(ops.word_count(df, "whitespace"))))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_heavy_hitter_threshold_is_exact(spark):
    # 100 tokens, "a" exactly 7% of them: 0.07 * 100 is 7.000000000000001 as a float.
    df = lines_df(spark, ["a " * 7 + "b " * 93])
    assert rows(ops.heavy_hitters(df, 0.07)) == [("a", 7.0), ("b", 93.0)]


def test_word_count_job_over_files(spark, scratch):
    import glob

    import pytest
    from pyspark.errors import AnalysisException

    from batchlens.plans.text import word_count_from_files

    with open(f"{scratch}/a.txt", "w") as fh:
        fh.write("a b a c\nthe b.\n\n")
    with open(f"{scratch}/stop.txt", "w") as fh:
        fh.write(" the\n")
    out = f"{scratch}/counts"
    counts = word_count_from_files(spark, f"{scratch}/a.txt", "nonword", out, reducers=3,
                                   stop_paths=f"{scratch}/stop.txt")
    assert rows(counts) == [("", 1), ("a", 2), ("b", 2), ("c", 1)]
    files = glob.glob(f"{out}/report/part-*")
    assert 1 <= len(files) <= 3
    lines = sorted(line.rstrip("\n") for path in files for line in open(path))
    assert lines == ["\t1", "a\t2", "b\t2", "c\t1"]
    with pytest.raises(AnalysisException):
        word_count_from_files(spark, f"{scratch}/a.txt", "nonword", out)


def test_pair_reports_have_as_many_files_as_asked(spark, data_root, scratch):
    for job in (jobs.cooccurrence_pairs, jobs.cooccurrence_stripes, jobs.relative_frequencies):
        out = f"{scratch}/{job.__name__}"
        stored = job(spark, f"{data_root}/sf0.001", out, reducers=3)
        assert len(list(Path(out, "report").glob("part-*"))) == 3
        assert spark.read.text(f"{out}/report").count() == stored.count()


def exchanges(df):
    import re

    return re.findall(r"Exchange hashpartitioning\((\w+)#", df._jdf.queryExecution().executedPlan().toString())


def test_pairs_are_shuffled_as_packed_counts(spark):
    assert exchanges(ops.cooccurrence_pairs(lines_df(spark, ["a b c", "b c"]))) == ["part"]


def test_merge_shuffles_stripes_once(spark):
    stripes = spark.createDataFrame([("a", {"b": 1}), ("a", {"b": 2, "c": 1})], "word string, stripe map<string,bigint>")
    merged = ops.merge_stripes(stripes)
    assert exchanges(merged) == ["word"]
    assert [(r["word"], dict(r["stripe"])) for r in merged.collect()] == [("a", {"b": 3, "c": 1})]


def test_neighbours_are_gathered_by_the_shuffle_of_packed_counts(spark):
    lines = lines_df(spark, ["a b c", "b c", "c d"])
    assert exchanges(ops.cooccurrence_stripes(lines)) == ["part"]
    assert [x for x in exchanges(ops.top_neighbors(lines, 2)) if x != "word"] == ["part"]


def test_pair_layout_keeps_words_together_and_in_order(spark, data_root, scratch):
    pairs = jobs.partition_sorted_pairs(spark, f"{data_root}/sf0.001", f"{scratch}/layout")
    files = [[tuple(line.split("\t")[:2]) for line in path.read_text().splitlines()]
             for path in Path(scratch, "layout", "report").glob("part-*")]
    assert len(files) <= 4 and all(f == sorted(f) for f in files)
    assert sum(map(len, files)) == pairs.count()
    words = [{word for word, _ in f} for f in files]
    assert sum(map(len, words)) == len(set().union(*words))


def test_pair_jobs_store_their_rows_once(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    corpus = spark.read.parquet(f"{folder}/corpus_lines.parquet")
    stripes = ops.stripe_lines(ops.cooccurrence_stripes(corpus))
    for job, expected in ((jobs.cooccurrence_pairs, ops.cooccurrence_pairs(corpus)), (jobs.write_stripes_tsv, stripes),
                          (jobs.relative_frequencies, ops.relative_frequencies(corpus))):
        out = f"{scratch}/{job.__name__}"
        got = job(spark, folder, out)
        assert [path.name for path in Path(out).iterdir()] == ["report"]
        assert got.dtypes == expected.dtypes and rows(got) == rows(expected)
