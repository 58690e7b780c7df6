"""Relational building blocks that need more than one Spark call.

Single-call operations (``where``, ``isin``, ``join``, ``distinct``) are
used directly in the operators; only blocks with real logic live here.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col, date_lit, month_start


def top1(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (QUALIFY ROW_NUMBER() = 1).

    Spark plans ``row_number() = 1`` as a WindowGroupLimit on both sides of the
    shuffle, so a hot key is cut to one row per map task before it moves.
    ``order`` must be total for deterministic results.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def join_flag(df: DataFrame, keys_df: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """Left join to a distinct key set and keep only a boolean presence flag."""
    marker = keys_df.select(*on).distinct().withColumn(name, F.lit(True))
    return df.join(marker, list(on), "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def join_band(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_day: str,
    right_day: str,
    days: int,
    how: str = "left_semi",
) -> DataFrame:
    """Equi-join on ``keys`` with ``right_day <= left_day <= right_day + days``.

    Planned as a hash/sort-merge join on the equal keys with the band as a
    residual condition, never a nested loop.
    """
    cond = [left[a] == right[b] for a, b in keys]
    cond.append(left[left_day].between(right[right_day], F.date_add(right[right_day], days)))
    return left.join(right, cond, how)


def active_months(
    df: DataFrame, lo: str | Column, hi: str | Column, start: dt.date, end: dt.date, name: str = "month"
) -> DataFrame:
    """One row per month touched by the inclusive day range [lo, hi] inside [start, end].

    Replaces a theta join against a calendar table: bounds are clamped to the
    window, empty or reversed ranges and NULL bounds are dropped, and the
    months are generated with ``sequence``, so no calendar scan or nested
    loop is needed and each input row yields at most the window's months.
    """
    lo_c = F.greatest(col(lo), date_lit(start))
    hi_c = F.least(col(hi), date_lit(end))
    return (
        df.where(col(lo).isNotNull() & col(hi).isNotNull())
        .withColumn("_lo", lo_c)
        .withColumn("_hi", hi_c)
        .where(F.col("_lo") <= F.col("_hi"))
        .withColumn(name, F.explode(F.sequence(month_start("_lo"), month_start("_hi"), F.expr("INTERVAL 1 MONTH"))))
        .drop("_lo", "_hi")
    )


def explode_structs(df: DataFrame, keys: Sequence[str], rows: Sequence[dict]) -> DataFrame:
    """Unpivot: each input row becomes one output row per dict of ``rows`` (field name -> Column).

    A generator over a literal-sized array, so it never joins or shuffles.
    """
    structs = [F.struct(*[c.alias(name) for name, c in r.items()]) for r in rows]
    fields = list(rows[0].keys())
    out = df.select(*keys, F.explode(F.array(*structs)).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{f}").alias(f) for f in fields])
