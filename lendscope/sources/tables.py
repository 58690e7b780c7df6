"""Scans of the input tables.

A root is either a folder holding one Parquet dataset per table, or
``catalog:<database>`` (``catalog:`` alone for the current database) to read
tables registered in the session catalog.  Either way the declared schema is
enforced, so every job sees the same column names and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import INPUTS


CATALOG = "catalog:"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, cols: list[str] | None = None) -> DataFrame:
    """Read one input with its declared schema, optionally projecting ``cols``.

    The schema is declared, not inferred: Parquet columns are matched by name
    and a type mismatch fails at the scan; catalog tables are cast to the
    declared types.  Projection and filters written after this call are
    pushed into the reader by Catalyst.
    """
    schema = INPUTS[name]
    if root.startswith(CATALOG):
        database = root[len(CATALOG):].strip(".")
        table = spark.table(f"{database}.{name}" if database else name)
        df = table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    else:
        df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*cols) if cols else df


class Tables:
    """Lazy access to every input under one root: ``Tables(spark, root).proposals``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUTS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A view of the same inputs where some tables are replaced (e.g. by persisted, pre-scoped slices)."""
        other = Tables(self.spark, self.root)
        other._cache = {**self._cache, **frames}
        return other
