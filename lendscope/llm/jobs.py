"""Text jobs over whole tables: one function per query, each taking ``(spark, root)``."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from . import chat, divergence, exact_dedup, line_dedup, main_text, near_dedup, packing, quality, sentence_pieces, toxicity, url_rules, whitening
from .common import read_table

#: Rules for the URLs of crawled pages: host, start of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def chat_formatting(spark: SparkSession, root: str) -> DataFrame:
    """Logged conversations as training text, without snapshots that a longer log continues."""
    return chat.render_chats(read_table(spark, root, "conversations"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the later occurrences of passages of three or more lines."""
    return line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which one stays of all with the same text up to white space."""
    return exact_dedup.mark_equal_texts(read_table(spark, root, "documents")).drop("row_id")


def sentence_piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document encoded with the 32k piece vocabulary and decoded again."""
    encoded = sentence_pieces.encode_texts(read_table(spark, root, "documents"), sentence_pieces.model_path())
    return sentence_pieces.digests(encoded)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packing.piece_digests(packing.pack_documents(read_table(spark, root, "documents"), packing.tokenizer_path()))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, directly or through others."""
    return near_dedup.near_components(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page, without menus, adverts and other boilerplate."""
    return main_text.extract_pages(read_table(spark, root, "pages"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be labelled as good text."""
    scored = quality.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be labelled as toxic."""
    scored = toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in the directions of their eight largest principal components, scaled to variance one."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which URL rule decides for every crawled page, and how."""
    rules = pa.table(dict(zip(("host", "path", "verdict"), zip(*URL_RULES))))
    return url_rules.apply_rules(read_table(spark, root, "pages"), spark.createDataFrame(rules))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that stand out in each."""
    return divergence.compare_sources(read_table(spark, root, "documents"))
