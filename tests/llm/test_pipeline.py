"""The whole pipeline over made-up documents with nulls, repeats and columns named like the stages' own."""

import random

import corpus_pipeline
from batchlens.llm.pieces import load_pieces, model_path, decode

NAMES = ["ba", "ko", "ri", "tu", "la", "mo", "zen", "sty", "pra", "glu"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(NAMES, k=3)) for _ in range(n))


def test_stages_keep_clean_documents_and_the_columns_they_are_given(spark, scratch):
    passage, question = prose(1, 60), prose(2, 14)
    # "grault" marks the made-up toxic texts.
    docs = [(i, prose(100 + i, 40) + (" grault" if i % 5 == 0 else ""), i) for i in range(60)]
    docs += [(100, prose(101, 40), 0), (101, prose(101, 40) + " end", 0),  # copies of document 1
             (102, passage + ".\n" + prose(3, 30) + ".", 0), (103, passage + ".\n" + prose(4, 30) + ".", 0),
             (104, prose(5, 10) + " " + question + " " + prose(6, 10), 0), (105, None, 0), (106, "", 0), (107, prose(7, 30), None)]
    schema = "doc_id long, text string, n_chars long"
    clash = "42.0D AS score, 'mine' AS evidence, 7 AS removed, 'r' AS toxicity, 1 AS doc"
    table = spark.createDataFrame(docs, schema).selectExpr("*", clash.split(",")[0], *clash.split(", ")[1:])
    table.unionByName(table.filter("doc_id = 107")).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == [*table.columns, "piece_ids"]
    got = {r.doc_id: r for r in decode(found, load_pieces(model_path())).collect()}
    assert found.count() == len(got)
    toxic = {i for i in range(60) if i % 5 == 0}
    assert set(got) == {i for i, _, _ in docs} - toxic - {100, 101, 104}
    assert {(r.score, r.evidence, r.removed, r.toxicity, r.doc) for r in got.values()} == {(42.0, "mine", 7, "r", 1)}
    assert passage in got[102].text and passage not in got[103].text and prose(4, 30) in got[103].text
    assert all(r.decoded == r.text for r in got.values())
    assert got[105].text is None and got[106].text == "" and got[7].text == prose(107, 40)
