"""Helpers shared by the text operators."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import checkpoint_root
from ..sources.tables import table_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python workers may not have it installed."""
    sc = spark.sparkContext
    if sc.applicationId not in _SHIPPED:
        package = Path(__file__).resolve().parents[1]
        target = Path(tempfile.mkdtemp()) / package.name
        sc.addPyFile(shutil.make_archive(str(target), "zip", package.parent, package.name))
        _SHIPPED.add(sc.applicationId)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``root``, with all its columns."""
    return spark.read.parquet(table_path(root, name))


def shared_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: whatever is built on the copy, also twice or after the loss of an
    executor, reads files instead of repeating the work.  The copies lie beside Spark's own
    checkpoints and share their lifetime, since the returned DataFrame is lazy.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def salt_count(spark: SparkSession) -> int:
    """Into how many parts a hot group is split: as many as a shuffle has partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str = "text") -> F.Column:
    return F.coalesce(F.col(column), F.lit(""))


def in_fold(n: int, k: int) -> F.Column:
    """Whether a document is in fold ``k`` of ``n``, by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n == k


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, label, weight``: about ``rows`` labelled documents of each class at most, chosen by a hash of their doc_id.

    ``weight`` is how many documents of its class each of them stands for.
    A document with several labels counts by its smallest.  Rows without an id or label are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.xxhash64("doc_id", F.lit(label)) / F.lit(2.0**64) + 0.5
    chosen = [(F.col("label") == k) & (share < rows / n) for k, n in counts.items()]
    weight = F.lit(1.0)
    for k, n in counts.items():
        weight = F.when(F.col("label") == k, max(1.0, n / rows)).otherwise(weight)
    return known.where(chosen[0] | chosen[-1] if chosen else F.lit(False)).withColumn("weight", weight)


def as_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of each document, and all its columns in ``row``, where no result can overwrite them."""
    return docs.select("doc_id", text_or_empty().alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
