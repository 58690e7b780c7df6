"""Exact deduplication by sorting the content.

Texts are range-partitioned by their normalised content and sorted, so that equal ones are neighbours, and
these are compared in full.  Splitters come from Spark's sample of the range keys, which are a short
prefix and a digest, so that long texts never travel to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WHITE_SPACE, shared_copy, text_or_empty

#: A text with more copies than this is sorted in several parts of about as many rows.
TOGETHER = 500


def content_digest(content: str) -> Column:
    """Orders texts that begin alike; equality never rests on it."""
    return F.sha2(content, 256)


def _content() -> Column:
    return F.regexp_replace(text_or_empty(), WHITE_SPACE, "")


def mark_equal_texts(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``, the row that stays for its group of equal texts.

    Texts are equal when identical after all ASCII white space is deleted.  The row with the most
    code points in its original text stays, then the smallest ``doc_id``.  NULL counts as an
    empty text; empty texts are equal to one another.  Of repeated rows with one ``doc_id``
    exactly one stays.  Returns ``row_id, doc_id, keep_id, group_size, kept, text_sha256``.

    A group of copies may hold much of the table.  Such a group is sorted in parts; each part names its best
    row, and these few rows meet again with their texts.
    """
    counted = docs.select(F.xxhash64(_content()).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    frequent = shared_copy(counted.where(F.col("n") > TOGETHER), "equal-frequent")
    rows = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row_id"),
        F.char_length(text_or_empty()).cast("long").alias("n_chars"),
        _content().alias("content"),
    ).withColumn("hash", F.xxhash64("content"))
    parts = F.ceil(F.coalesce("n", F.lit(1)) / TOGETHER)
    placed = rows.join(frequent, "hash", "left").select(
        "doc_id", "row_id", "n_chars", "content",
        F.substring("content", 1, 16).alias("head"),
        content_digest("content").alias("text_sha256"),
        F.pmod(F.xxhash64("row_id"), parts).alias("part"),
        F.col("n").isNotNull().alias("spread"),
    )
    key = ["head", "text_sha256", "part"]
    equal = Window.partitionBy(*key, "content")
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id", "row_id")).over(equal)
    sorted_ = placed.repartitionByRange(*key).withColumns({"best": best, "size": F.count(F.lit(1)).over(equal)})
    again = F.when(F.col("spread") & (F.col("row_id") == F.col("best.row_id")), F.col("content"))
    local = shared_copy(sorted_.select("doc_id", "row_id", "text_sha256", "spread", "best", "size", again.alias("content")), "equal-texts")

    whole = Window.partitionBy("content")
    joined = local.where("content IS NOT NULL").select(
        F.col("row_id").alias("part_row"), F.min("best").over(whole).alias("keep"), F.sum("size").over(whole).alias("group_size")
    )
    spread = local.where("spread").join(joined, F.col("best.row_id") == F.col("part_row"))
    together = local.where("NOT spread").withColumns({"keep": F.col("best"), "group_size": F.col("size")})
    columns = ["row_id", "doc_id", "keep", "group_size", "text_sha256"]
    return together.select(columns).union(spread.select(columns)).select(
        "row_id",
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("keep.row_id")).alias("kept"),
        "text_sha256",
    )


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of repeated rows with one doc_id one stays."""
    kept = mark_equal_texts(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    content = F.sha2(_content(), 256)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select("doc_id", content.alias("content"), F.char_length(text_or_empty()).alias("n"), row)
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("content") == F.col("text_sha256"))
    longest = rows.join(kept, same, "left_semi").groupBy("doc_id", "content").agg(F.max_by("row", "n").alias("row"))
    return longest.select("row.*")
