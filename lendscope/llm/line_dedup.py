"""Removal of passages that repeat across documents, found as windows of three lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import salt_count, text_or_empty

WINDOW = 3
#: White space around a line, carriage returns of other line ends among it.
OUTER = " \t\v\f\r"


def _windows(docs: DataFrame) -> DataFrame:
    """One row per three consecutive non-blank lines: the document's key, the lines' places and a 128-bit hash."""
    bare = F.transform(F.split(text_or_empty(), "\n"), lambda text: F.trim(text, F.lit(OUTER)))
    line = F.transform(
        bare, lambda text, i: F.struct(i.alias("at"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"), (text != "").alias("full"))
    )
    lines = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("text_key"), F.filter(line, lambda x: x["full"]).alias("lines"))
    shifted = [F.slice("lines", k + 1, F.greatest(F.size("lines") - (WINDOW - 1), F.lit(0))) for k in range(WINDOW)]
    zipped = F.arrays_zip(*[x.alias(f"l{k}") for k, x in enumerate(shifted)])
    return lines.where(F.size("lines") >= WINDOW).select("doc_id", "text_key", F.explode(zipped).alias("w")).select(
        "doc_id",
        "text_key",
        F.array(*[F.col(f"w.l{k}.at") for k in range(WINDOW)]).alias("places"),
        F.xxhash64(*[F.col(f"w.l{k}.a") for k in range(WINDOW)]).alias("hash_a"),
        F.xxhash64(*[F.col(f"w.l{k}.b") for k in range(WINDOW)]).alias("hash_b"),
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Delete later occurrences of every window of three lines that occurs more than once.

    The occurrence with the smallest ``doc_id``, then the earliest place, is the first and stays.
    Lines are compared without outer white space; blank lines are skipped when windows are formed
    and stay in the text.  Overlapping windows are merged: a line goes if any later occurrence
    covers it; one that overlaps the first occurrence only loses what lies beyond that.  Documents of fewer than three lines, empty and NULL texts (which become empty)
    are unchanged; repeated rows with one ``doc_id`` and text are treated as one document.
    Returns ``doc_id, text, n_lines, n_removed``, one row for each input row.

    A window may occur in much of the table.  Occurrences are counted in parts before they meet,
    and matched back part by part, so no task receives all of them.
    """
    parts = salt_count(docs.sparkSession)
    windows = _windows(docs).withColumn("part", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(parts)))
    key = ["hash_a", "hash_b"]
    order = F.struct("doc_id", "text_key", "places")
    partial = windows.groupBy(*key, "part").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    repeated = partial.groupBy(*key).agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first < last")
    by_part = partial.select(*key, "part").join(repeated.drop("last"), key)
    later = windows.join(by_part, [*key, "part"]).where(order > F.col("first"))
    overlapping = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    going = F.when(overlapping, F.array_except("places", "first.places")).otherwise(F.col("places"))
    covered = later.groupBy(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text")).agg(
        F.array_distinct(F.flatten(F.collect_set(going))).alias("covered")
    )
    texts = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("text_key"), F.split(text_or_empty(), "\n").alias("lines"))
    joined = texts.join(covered, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text")), "left")
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    kept_text = F.array_join(F.transform(staying, lambda i: F.get("lines", i)), "\n")
    return joined.select(
        "doc_id",
        F.when(F.col("covered").isNull(), F.array_join("lines", "\n")).otherwise(kept_text).alias("text"),
        F.size("lines").alias("n_lines"),
        F.coalesce(F.size("covered"), F.lit(0)).alias("n_removed"),
    )
