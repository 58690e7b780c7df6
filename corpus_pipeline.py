"""From raw documents to training sequences: filters, deduplication and packing, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.llm import exact_dedup, near_dedup, packing, quality, toxicity
from lendscope.llm.common import read_table, shared_copy


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return quality.score_quality(docs, read_table(spark, sf_dir, "labels")).where("predicted = 1").select("row.*")


def drop_toxic_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels")).where("predicted = 0").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text up to white space."""
    return exact_dedup.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    kept = near_dedup.near_components(docs).where("kept").select("doc_id").distinct()
    named = kept.withColumnRenamed("doc_id", "kept_id")
    return docs.join(named, docs["doc_id"].eqNullSafe(named["kept_id"]), "left_semi")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents in sequences of 2048."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before it has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = shared_copy(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
