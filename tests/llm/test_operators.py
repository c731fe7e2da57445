"""Each operator against a brute-force version, over small rows with nulls, empty and long texts,
copies, near copies and repeated rows. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from batchlens.llm import (decontaminate, language_model, license_scan, long_repeats, neighbours, pieces, repeats,
                           similar, toxicity, url_filter, words)

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "né") for b in ("la", "mo", "x", "zé", "n", "st")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


PASSAGE = prose(99, 60)
BASE = prose(1, 80)
TEXTS = [(1, BASE), (2, BASE), (3, BASE.replace("bala", "BALA", 2)), (4, "new " + BASE), (5, None), (6, ""),
         (7, "one two"), (8, "one two"), (9, prose(2, 70) + "\n" + PASSAGE + "\n" + prose(3, 40)),
         (10, prose(4, 30) + "\n" + PASSAGE), (11, prose(5, 4000)), (12, " \t\n"), (None, "no id here at all"),
         (13, "x"), (13, "x"), (14, PASSAGE + " ▁ 漢字 \n\n  end ")]


def lowered(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, score int")


def test_linked_sets_name_the_classes_of_all_pairs():
    rng = np.random.default_rng(5)
    bases = [rng.choice(10_000, 40, replace=False) for _ in range(6)]
    sets = []
    for i in range(120):
        own = bases[i % 6].copy()
        own[rng.choice(40, rng.integers(0, 12), replace=False)] = rng.integers(10_000, 20_000)
        sets.append(np.unique(own).astype(np.uint64))
    root = list(range(len(sets)))
    for x in range(len(sets)):
        for y in range(x):
            common = len(np.intersect1d(sets[x], sets[y]))
            if 4 * common >= 3 * (len(sets[x]) + len(sets[y]) - common):
                low, high = sorted((root[x], root[y]))
                root = [low if r == high else r for r in root]
    assert similar.linked_sets(sets) == [(x, r) for x, r in enumerate(root) if x != r]


def test_similar_classes(docs):
    sets = []
    for i, t in TEXTS:
        w = lowered(t, r"[^\x20\x09-\x0D]+")
        sets.append((i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    root = list(range(len(sets)))
    for _ in sets:
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    expected = sorted((i or 0, len(x), min((sets[k][0] for k in range(len(sets)) if root[k] == root[n] and sets[k][0]),
                                           default=0)) for n, (i, x) in enumerate(sets))
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similar.similar_classes(docs).collect())
    assert got == expected


def test_common_passages_do_not_make_documents_candidates(spark):
    common = prose(50, 60)
    rows = [(n, f"{prose(100 + n, 40)} {common}") for n in range(30)]
    copy = (30, rows[0][1] + " end")
    told = similar._described(spark.createDataFrame([*rows, copy], "doc_id int, text string"), "doc_id", "text", 5)
    assert sorted(r.doc.id for r in told.collect() if r.text is not None) == [0, 30]


def test_one_of_each_class_stays(docs):
    kept = [r.doc_id for r in similar.keep_one_of_each(docs).collect()]
    assert {1, 5, 6, 7, 9, 10, 11, 12, None} <= set(kept) and not {2, 3, 4, 8} & set(kept)


def test_one_row_of_each_class_stays_when_ids_repeat(spark):
    rows = [(1, BASE), (1, BASE), (1, BASE + " end"), (2, BASE), (None, BASE), (1, PASSAGE), (3, ""), (3, "")]
    kept = similar.keep_one_of_each(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.text[:len(PASSAGE)] == PASSAGE, r.text == "") for r in kept) == [
        (1, False, False), (1, True, False), (3, False, True), (3, False, True)]


def test_long_repeats(docs):
    size = 120
    data = [(t or "").encode() for _, t in TEXTS]
    seen = Counter(b[k:k + size] for b in data for k in range(len(b) - size + 1))
    expected = []
    for b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - size + 1):
            if seen[b[k:k + size]] > 1:
                gone[k:k + size] = b"\1" * size
        expected.append((len(b), bytes(x for x, g in zip(b, gone, strict=True) if not g)))
    got = long_repeats.remove_long_repeats(docs, threshold=size, sample=40).collect()
    assert sorted((r.n_bytes, bytes(r.kept)) for r in got) == sorted(expected)


def test_repeated_passage_stays_in_the_first_document(docs):
    left = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert PASSAGE in left[9].text and PASSAGE not in left[10].text
    assert left[10].text == prose(4, 30) + "\n"
    span = left[10].removed[0]
    assert dict(TEXTS)[10][span.first_char:span.last_char] == PASSAGE
    assert left[5].text is None and left[6].text == "" and left[1].text == BASE and left[2].text == ""


def test_short_repeats_go_and_blank_lines_do_not_part_them(spark):
    lines = [prose(s, 3) for s in (11, 12, 13)]
    rows = [(1, "\n\n".join(lines)), (2, "Own start here.\n" + "\n\n".join(lines) + "\nown end"),
            (3, "Fresh words. " + lines[1]), (3, "Fresh words. " + lines[1])]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.text, [s.n_words for s in r.removed]) for r in got) == [
        (1, rows[0][1], []), (2, "Own start here.\nown end", [9]), (3, "Fresh words. ", [3]), (3, "Fresh words. ", [3])]


def test_benchmark_passages(spark, docs):
    items = [(1, PASSAGE[:200]), (2, "one two"), (3, None), (4, "never seen here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = []
    for i, t in TEXTS:
        w, hit, found = lowered(t, pattern), set(), set()
        for item, text in items:
            b = lowered(text, pattern)
            for k in range(max(1, len(b) - 9) if b else 0):
                for at in range(len(w) - len(b[k:k + 10]) + 1):
                    if w[at:at + len(b[k:k + 10])] == b[k:k + 10]:
                        hit |= set(range(at, at + len(b[k:k + 10])))
                        found.add(item)
        expected.append((i or 0, len(w), len(hit), sorted(found)))
    for piece_bytes in (1 << 20, 60):  # at once, and in several pieces
        got = decontaminate.find_benchmark(docs, benchmark, piece_bytes=piece_bytes).collect()
        rows = []
        for r in got:
            exact = [m for m in r.matches if not m.moved]
            hit = {p for m in exact for p in range(m.first_word, m.last_word + 1)}
            rows.append((r.id or 0, r.n_words, len(hit), sorted({m.item_id for m in exact})))
        assert sorted(rows) == sorted(expected)


def test_probabilities_of_next_words_sum_to_one():
    # Training text "a b a c": counts of a, b, c and the end, and of the pairs that begin with a.
    single, pair = {"a": 2, "b": 1, "c": 1, "end": 1, "new": 0}, {"b": 1, "c": 1}
    total = 0
    for word, n in single.items():
        counts = np.array([[2, n], [0, pair.get(word, 0)]])
        both = language_model.walk(counts, np.array([0, 2]), 5, 4)[0]
        total += 10 ** (both - math.log10(2.1 / 5.5))
    assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_follow_the_automaton_token_by_token(docs, order):
    texts = [[*lowered(t, r"[^\x20\x09-\x0D]+"), None] for _, t in TEXTS]
    learned = [i is not None and i % 3 != 0 for i, _ in TEXTS]
    seen = Counter(tuple(ws[k - n:k]) for ws, used in zip(texts, learned, strict=True) if used
                   for n in range(1, order + 1) for k in range(n, len(ws) + 1))
    size, kinds = sum(c for g, c in seen.items() if len(g) == 1), sum(len(g) == 1 for g in seen)

    def score(ws):
        total, state = 0.0, ()
        for w in ws:
            chance = (seen[w,] + 0.1) / (size + 0.1 * (kinds + 1))
            for k in range(1, len(state) + 1):
                held = state[len(state) - k:]
                chance = (seen[*held, w] + language_model.PRIOR * chance) / (seen[held] + language_model.PRIOR)
            total += math.log10(chance)
            state = (*state, w)[-(order - 1):]
            while state and not all(seen[state[n:]] for n in range(len(state))):
                state = state[1:]
        return total

    got = language_model.score_texts(docs, lambda i: i % 3 != 0, order=order).collect()
    assert sorted(r.score for r in got) == pytest.approx(sorted(map(score, texts)))


def test_base_scores(docs):
    tokens = [lowered(t, r"[^\x20\x09-\x0D]+") + [None] for _, t in TEXTS]
    seen = Counter(w for ws in tokens for w in ws)
    size = sum(seen.values())
    expected = sorted((len(ws), sum(math.log10((seen[w] + 0.1) / (size + 0.1 * (len(seen) + 1))) for w in ws))
                      for ws in tokens)
    got = sorted((r.n_tokens, r.base_score) for r in
                 language_model.score_texts(docs, lambda i: i.isNull() | i.isNotNull()).collect())
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert [g[1] for g in got] == pytest.approx([e[1] for e in expected])


def test_pieces_restore_every_text(docs):
    table = pieces.load_pieces(pieces.model_path())
    for size in (0, 1000):  # without and with a dictionary
        got = pieces.decode(pieces.encode(docs, table, dictionary=size), table).collect()
        assert all(r.decoded == r.text for r in got) and len(got) == len(TEXTS)


def test_lattice_finds_the_paths_of_the_dictionary(spark):
    table = pieces.load_pieces(pieces.model_path())
    words = sorted({(" " + w).encode() for w in WORDS} | {b"\n", "漢".encode()})
    frame = spark.createDataFrame([(bytearray(w),) for w in words], "word binary")
    relational = {bytes(r.word): r.ids for r in pieces.lattice_paths(frame, table).collect()}
    size = np.array([len(w) for w in words])
    direct = pieces.best_paths(np.frombuffer(b"".join(words), np.uint8), np.cumsum(size) - size, size, table)
    assert relational == dict(zip(words, direct.to_pylist(), strict=True))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 8)).round(1)
    vectors[100:300] = vectors[100]  # copies, so that ids decide
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(700, None), (701, [0.0] * 8), (702, [float("nan")] * 8), (703, [None] * 8), (None, [1.0] * 8), (704, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, frame.filter("vec_id % 50 = 0"), k=7).collect()
    product = neighbours.inner(vectors, vectors)
    expected = {(q, n + 1, int(v)) for q in range(0, 600, 50)
                for n, v in enumerate([v for v in np.lexsort((np.arange(600), -product[q])) if v != q][:7])}
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == expected and len(got) == len(expected)


def test_license_notices(spark):
    notice = dict(license_scan.NOTICES)["bsd"]
    rows = [(1, "x MIT License y mit license"), (2, "see: " + notice.replace("source and", "source code and")), (3, None),
            (4, "")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 1, 4, "mit")
    assert got[2].labels == "bsd" and got[2].base_labels == "" and 0.6 <= got[2].score < 1
    assert (got[3].n_words, got[3].labels, got[3].first_word, got[4].n_words) == (0, "", None, 0)


def test_edited_and_partial_notices_keep_their_labels(spark):
    rows = [(label, "Our own words first. " + " ".join(w for n, w in enumerate(text.split()) if n % 23 != 11) + " and after it")
            for label, text in license_scan.NOTICES]
    mit = dict(license_scan.NOTICES)["mit"]
    rows += [("mit", mit[mit.index("The software is provided"):]), ("cc-by-nc", "Licensed under CC BY-NC 3.0"),
             ("mit,mpl", mit + " " + dict(license_scan.NOTICES)["mpl"]),
             ("", "The software is provided to any person who wants to use it, and the author of this work may not be used.")]
    frame = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id int, text string")
    found = {r.doc_id: r.labels for r in license_scan.find_notices(frame).groupBy("doc.id").agg(
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels")).toDF("doc_id", "labels").collect()}
    assert [found.get(i, "") for i in range(len(rows))] == [label for label, _ in rows]


def test_urls(spark):
    urls = ["http://a.example.org/es/1", "HTTP://X.ORG/a?b", "http://x.org", None, "no scheme", "https://b.com/de/3#x",
            "http://b.com/en/2", "http://notexample.org/es/"]
    frame = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.filter_urls(frame).collect()}
    assert got == {0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("x.org", "/a", "org/"), 2: ("x.org", "", None),
                   3: ("", "", None), 4: ("", "", None), 5: ("b.com", "/de/3", "com/de/"),
                   6: ("b.com", "/en/2", None), 7: ("notexample.org", "/es/", "org/")}


def test_toxicity_of_texts_held_out(spark):
    # "grault" marks the made-up toxic texts.
    rows = [(i, prose(i, 25) + (" grault" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame([*rows, (400, None, 0), (401, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.learn(frame, frame.filter("doc_id < 300"))
    got = toxicity.score_documents(frame.filter("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in got) and len(got) == 102
    assert all(0 <= r.score <= 1 for r in got)


def test_passing_over_blocks_loses_no_near_example():
    rng = np.random.default_rng(8)
    examples, terms = 500, 300
    sets = [np.unique(np.concatenate([rng.zipf(1.6, 12) % terms, [200 + i // 40]])) for i in range(examples)]
    def flat(sets):
        text = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        weight = rng.random(len(text)) + (np.concatenate(sets) >= 200) * 5
        return text, np.concatenate(sets), (weight / np.sqrt(np.bincount(text, weight**2))[text]).astype(np.float32)
    example, term, weight = flat(sets)
    index = toxicity.ExampleIndex(example, term, weight, examples, terms)
    full = np.zeros((examples, terms))
    full[example, term] = weight
    passed = 0
    for low in range(0, 400, 8):
        text, word, own = flat(sets[low:low + 8])
        queries = np.zeros((8, terms))
        queries[text, word] = own
        want = queries @ full.T
        got = index.cosines(text, word, own, 8, 5)
        best = np.sort(want, axis=1)[:, -5]
        near = want >= best[:, None]
        assert np.allclose(got[near], want[near], atol=2e-5) and (got <= want + 2e-5).all()
        passed += (got == 0).mean()
    # Most blocks share no heavy word with the texts.
    assert passed > 25


def test_near_copy_of_a_toxic_text_with_few_labels(spark):
    # The toxic texts are made up for the test and share no word that marks them.
    rows = [(i, prose(i, 25) + f" own{i} only{i} here{i} said{i}", int(i % 4 == 0)) for i in range(24)]
    copy = (100, rows[8][1] + " more", 1)
    frame = spark.createDataFrame([*rows, copy], "doc_id long, text string, toxic int")
    model = toxicity.learn(frame, frame.filter("doc_id < 100"))
    nearest = toxicity.score_documents(frame.filter("doc_id = 100"), model).first().evidence[0]
    assert (nearest.id, nearest.toxic) == (8, 1) and nearest.cosine > 0.8


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert similar.similar_classes(none).count() == 0
    assert long_repeats.remove_long_repeats(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert language_model.score_texts(none, lambda i: i.isNotNull()).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    model = toxicity.learn(none, none.selectExpr("doc_id", "0 AS toxic"))
    assert toxicity.score_documents(docs, model).filter("score = 0").count() == len(TEXTS)


def test_benchmark_search_stores_no_index(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "two three")], "item_id long, text string")
    found = decontaminate.find_benchmark(docs, items)
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()
    assert [m["item_id"] for m in found.first()["matches"]] == [7]


def test_packing_the_examples_takes_no_second_copy_of_them():
    import tracemalloc

    value = [np.arange(1_000_000) % 1000 for _ in range(8)]
    size = sum(x.nbytes for x in value)
    tracemalloc.start()
    try:
        data = toxicity.pack(value)
        assert tracemalloc.get_traced_memory()[1] < size / 2
        tracemalloc.reset_peak()
        found = toxicity.unpack(data)
        assert tracemalloc.get_traced_memory()[1] < 1.5 * size
    finally:
        tracemalloc.stop()
    assert all(map(np.array_equal, found, value))


def test_hashing_words_takes_little_more_than_their_text():
    import tracemalloc

    texts = pa.array([f"word{i} and another, " * 9000 for i in range(20)])
    found = words.split_words(texts, words.NON_SPACE)
    tracemalloc.start()
    try:
        value = found.hashes()
        assert tracemalloc.get_traced_memory()[1] < 8 * len(found.data)
    finally:
        tracemalloc.stop()
    alone = [words.split_words(texts.slice(i, 1), words.NON_SPACE).hashes()[:3] for i in range(20)]
    assert np.array_equal(value.reshape(20, -1)[:, :3], alone)
    assert len(np.unique(value)) == 22
