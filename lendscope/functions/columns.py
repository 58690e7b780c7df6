"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MONTH_NAMES_ES


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_key(c: str | Column) -> Column:
    """Customer id as decimal text, the join form shared by ids typed as numbers or text."""
    return col(c).cast("string")


def to_day(c: str | Column) -> Column:
    return F.to_date(col(c))


def month_start(c: str | Column) -> Column:
    """First day of the month as a DATE (``trunc`` keeps the date type)."""
    return F.trunc(col(c), "month")


def month_end(c: str | Column) -> Column:
    return F.last_day(col(c))


def month_id(c: str | Column) -> Column:
    """yyyymm integer key of a date."""
    return (F.year(col(c)) * 100 + F.month(col(c))).cast("int")


def month_from_id(c: str | Column) -> Column:
    """First day of the month of a yyyymm integer."""
    return F.make_date((col(c) / 100).cast("int"), (col(c) % 100).cast("int"), F.lit(1))


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def in_window(c: str | Column, start: dt.date, end: dt.date) -> Column:
    """Inclusive date range test; both bounds are literals so Parquet can skip row groups."""
    return col(c).between(date_lit(start), date_lit(end))


def map_codes(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Exact lookup of a code in a literal map; unmapped codes and NULL give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col(c))


def is_one_json_value(c: str | Column) -> Column:
    """True for a text that holds one JSON value and nothing after it; NULL or false for any other."""
    return F.json_array_length(F.concat(F.lit("["), col(c), F.lit("]"))) == 1


def json_scalar(c: str | Column, path: str) -> Column:
    """Scalar at a JSON path; NULL for a NULL, truncated or unparsable document, or one with text after it."""
    return F.when(is_one_json_value(c), F.get_json_object(col(c), path))


def json_scalar_is(c: str | Column, path: str, value: str) -> Column:
    """Whether ``json_scalar`` gives ``value``; only texts that match are checked for being one whole document."""
    return (F.get_json_object(col(c), path) == value) & is_one_json_value(c)


def normalize_code(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def round_units(c: str | Column) -> Column:
    """Round half away from zero to units (``round``, not banker's ``bround``)."""
    return F.round(col(c), 0)


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is NULL or zero."""
    return F.try_divide(col(a), col(b))


def _exact(c: str | Column) -> Column:
    """A count or an amount as an exact decimal, so ratios round half-way cases exactly.

    DECIMAL(24,4) keeps quotients at scale 10 after Spark's precision rules,
    far finer than any rounding applied to them.
    """
    return col(c).cast("decimal(24,4)")


def percent(a: str | Column, b: str | Column, digits: int, default=None) -> Column:
    """a * 100 / b rounded half away from zero, as a double; ``default`` (or NULL) when b is 0 or NULL.

    The division is done in decimals: a quotient that ends exactly on a
    half rounds away from zero, as it would by hand.
    """
    value = F.round(F.try_divide(_exact(a) * 100, F.when(_exact(b) != 0, _exact(b))), digits).cast("double")
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def ratio(a: str | Column, b: str | Column, digits: int | None = None, default=0.0) -> Column:
    """a / b as a double, optionally rounded half away from zero; ``default`` when b is 0 or NULL."""
    value = F.try_divide(_exact(a), F.when(_exact(b) != 0, _exact(b)))
    if digits is not None:
        value = F.round(value, digits)
    value = value.cast("double")
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def round_clamp(c: str | Column, hi: float = 100.0) -> Column:
    """Rounded and at most ``hi``; NULL stays NULL."""
    return F.when(col(c).isNotNull(), F.least(F.round(col(c)), F.lit(hi)))


def null_default(c: str | Column, value) -> Column:
    return F.coalesce(col(c), F.lit(value))


def contains_any(c: str | Column, parts: Iterable[str]) -> Column:
    """True when the text contains any of ``parts``; a NULL text contains nothing."""
    s = F.coalesce(col(c), F.lit(""))
    out = F.lit(False)
    for p in parts:
        out = out | s.contains(p)
    return out


def strip_rank_prefix(c: str | Column) -> Column:
    """'2.SMB' -> 'SMB': drops the leading ordering digits and dot of a label."""
    return F.regexp_replace(col(c), r"^\d+\.", "")


def month_name(c: str | Column) -> Column:
    """Spanish month name of a date, '?' when the date is NULL."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_ES])
    return F.coalesce(F.try_element_at(names, F.month(col(c))), F.lit("?"))


def borrower_kind(c: str | Column) -> Column:
    """'new', 'returning' or NULL from a first-credit or user-status flag."""
    v = normalize_code(c)
    return F.when(v.isin("NEW", "1"), F.lit("new")).when(v.isin("OLD", "0"), F.lit("returning"))
