"""The pipeline from raw documents to sequences, on documents made up for the test."""

import random

import corpus_pipeline

WORDS = "the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were".split()


def test_pipeline_drops_what_each_stage_is_for(spark, tmp_path):
    draw = random.Random(9)
    docs, labels = [], []
    for i in range(300):
        text = " ".join(draw.choices(WORDS, k=80)) + "."
        if i % 3 == 1:
            text = "".join(draw.choices("#$%&*|<>@ 0123456789", k=300))
        elif i % 3 == 2:
            text = f"You awful idiot {text}"
        docs.append((i, text, "en", "web", len(text)))
        labels.append((i, int(i % 3 != 1), int(i % 3 == 2)))
    good = docs[0][1]
    words = good.split()
    docs += [(1000, good, "en", "web", 1), (1001, good + "\n", None, None, None), (1002, " ".join([*words[:-1], "end."]), "en", "web", 1), (None, None, None, None, None), (1003, "", "en", "web", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert len(packed & {0, 1000, 1001, 1002}) == 1
    others = packed - {0, 1000, 1001, 1002, 1003, None}
    clean = set(range(3, 300, 3))
    assert len(others - clean) <= 4 and len(clean - others) <= 4


def test_pipeline_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
