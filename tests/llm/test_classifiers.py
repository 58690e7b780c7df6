"""Held-out accuracy of the quality and toxicity models, and odd input; made-up rows are marked."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from datadirs import sf_dir
from lendscope.llm import quality, toxicity

MODELS = [(quality.score_quality, "quality", 0.3, 0.9), (toxicity.score_toxicity, "toxic", 0.7, 0.9)]


@pytest.mark.parametrize("score,label,threshold,accuracy", MODELS)
def test_held_out_accuracy(spark, score, label, threshold, accuracy):
    docs, labels = (spark.read.parquet(os.path.join(sf_dir("sf0.1"), f"{t}.parquet")) for t in ("documents", "labels"))
    scored = score(docs, labels).drop("row")
    rows = scored.join(labels, "doc_id").where("held_out").select("score", "predicted", F.col(label).alias("label")).collect()
    assert np.mean([r.predicted == r.label for r in rows]) > accuracy
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= threshold) for r in rows)


@pytest.mark.parametrize("score,label,threshold,accuracy", MODELS)
def test_odd_input(spark, score, label, threshold, accuracy):
    made_up = [(1, None), (1, ""), (None, "no id"), (2, "12 34"), (3, "word " * 50_000)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string").withColumn("label", F.lit("x"))
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0)], f"doc_id long, {label} int")
    assert score(docs, labels).count() == len(made_up)
    assert score(docs, labels.limit(0)).count() == len(made_up)
    assert score(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("score,label,threshold,accuracy", MODELS)
def test_input_columns_named_like_results_stay(spark, score, label, threshold, accuracy):
    made_up = [(i, f"text {i}", -7.0, "x", None, "y") for i in range(4)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string, score double, predicted string, held_out int, `a.b` string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1)], f"doc_id long, {label} int")
    scored = score(docs, labels)
    assert scored.where("score BETWEEN 0 AND 1").count() == 4
    assert sorted(scored.select("row.*").collect()) == sorted(docs.collect())


def test_a_sample_of_labels_keeps_the_mix_of_classes(spark):
    made_up = [(i, "same words", int(i % 10 > 0)) for i in range(4000)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string, quality int")
    scores = [quality.score_quality(docs, docs, sample).first().score for sample in (10_000, 100)]
    assert scores == pytest.approx([0.9, 0.9], abs=0.02)


def test_held_out_labels_do_not_change_toxicity_scores(spark):
    made_up = [(i, f"{'awful' if i % 4 == 0 else 'kind'} words about thing{i % 7}", int(i % 4 == 0)) for i in range(120)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string, toxic int")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = [
        {r.doc_id: r.score for r in toxicity.score_toxicity(docs.select("doc_id", "text"), labels).collect()}
        for labels in (docs, docs.withColumn("toxic", F.when(held_out, 1).otherwise(F.col("toxic"))))
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
